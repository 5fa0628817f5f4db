"""Segments of two periods and the flows between them."""

from __future__ import annotations

from collections import Counter

from tillscope.plans import lines, migration

SEGMENT = "product_code string, segment_group string, cluster int"


def test_flows_count_products_with_the_same_move(spark, scratch_dir):
    earlier = spark.createDataFrame([("a", "general", 0), ("b", "general", 0), ("c", "excise", 2)], SEGMENT)
    later = spark.createDataFrame([("b", "general", 1), ("c", "general", 1), ("d", "general", 1), ("e", "general", 1)], SEGMENT)
    moves = migration.count_flows(migration.segment_flows(earlier, later), f"{scratch_dir}/flows")
    assert sorted(tuple(r) for r in moves.collect()) == [
        ("a", "general", 0, None, None, 1),
        ("b", "general", 0, "general", 1, 1),
        ("c", "excise", 2, "general", 1, 1),
        ("d", None, None, "general", 1, 2),
        ("e", None, None, "general", 1, 2),
    ]
    none = migration.segment_flows(earlier.limit(0), later.limit(0))
    assert migration.count_flows(none, f"{scratch_dir}/no_flows").isEmpty()


def test_quarters_are_segmented_by_their_own_lines(spark, tiny, scratch_dir):
    moves = migration.segment_migration(spark, tiny, output_dir=scratch_dir).collect()
    sold: dict[int, set[str]] = {1: set(), 2: set()}
    for r in lines.clean_transactions(spark, tiny).select("product_code", "transaction_datetime").collect():
        quarter = (r.transaction_datetime.month + 2) // 3
        if quarter in sold:
            sold[quarter].add(r.product_code)
    assert {r.product_code for r in moves if r.earlier_cluster is not None} == sold[1]
    assert {r.product_code for r in moves if r.later_cluster is not None} == sold[2]
    assert len(moves) == len(sold[1] | sold[2])
    flows = Counter(tuple(r)[1:5] for r in moves)
    assert all(flows[tuple(r)[1:5]] == r.flow_products for r in moves)
    for name, quarter in (("earlier", 1), ("later", 2)):
        profiles = spark.read.parquet(f"{scratch_dir}/segment_migration/{name}/cluster_profiles").collect()
        assert sum(p.n_products for p in profiles) == len(sold[quarter])
