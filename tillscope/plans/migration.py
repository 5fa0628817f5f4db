"""How products move between segments from one quarter to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features, segmentation
from ..session import stage_dir, written
from ..sources.stages import read_parquet_stage, write_parquet_stage
from . import lines

# First months of the quarters compared, and the first month after each.
EARLIER = ("2025-01-01", "2025-04-01")
LATER = ("2025-04-01", "2025-07-01")

FLOW = ["earlier_group", "earlier_cluster", "later_group", "later_cluster"]


def segment_period(clean: DataFrame, period: tuple[str, str], folder: str) -> DataFrame:
    """Segment the products sold within a period by its lines alone: product_code, segment_group, cluster.

    Writes the run's labels, k scores and segment profiles to ``folder``.
    """
    start, end = (F.lit(f"{day} 00:00:00").cast("timestamp_ntz") for day in period)
    sold = clean.filter((F.col("transaction_datetime") >= start) & (F.col("transaction_datetime") < end))
    products = written(features.product_features(sold))
    run = segmentation.run_segmentation(products, by_excise=True)
    write_parquet_stage(run.labels.select("product_code", "segment_group", "cluster"), f"{folder}/labels")
    write_parquet_stage(run.scores, f"{folder}/cluster_scores")
    if run.labelled is not None:
        run.labelled.unpersist()
    labels = read_parquet_stage(clean.sparkSession, f"{folder}/labels", "labels")
    write_parquet_stage(segmentation.profiles(products, labels, with_group=True), f"{folder}/cluster_profiles")
    return labels


def segment_flows(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Each product's segment in two runs, null where a run lacks it."""
    sides = [run.select("product_code", F.col("segment_group").alias(f"{name}_group"), F.col("cluster").alias(f"{name}_cluster")) for name, run in (("earlier", earlier), ("later", later))]
    return sides[0].join(sides[1], "product_code", "full").select("product_code", *FLOW)


def count_flows(moves: DataFrame, path: str) -> DataFrame:
    """Write the number of products in every flow between segments, and add it to each product's row."""
    write_parquet_stage(moves.groupBy(*FLOW).agg(F.count(F.lit(1)).alias("flow_products")), path)
    flows = read_parquet_stage(moves.sparkSession, path, "flows").withColumnsRenamed({c: f"flow_{c}" for c in FLOW})
    same = F.lit(True)
    for name in FLOW:
        same = same & F.col(name).eqNullSafe(F.col(f"flow_{name}"))
    # A flow is a pair of clusters, and each run has at most ten in each group.
    return moves.join(F.broadcast(flows), same).select("product_code", *FLOW, "flow_products")


def segment_migration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, earlier: tuple[str, str] = EARLIER, later: tuple[str, str] = LATER
) -> DataFrame:
    """Segment the products of two periods separately and show which segment each left and joined.

    Writes the flows and each run's labels, scores and profiles. Cluster numbers are
    free in each run: equal numbers do not mean equal segments.
    """
    folder = f"{stage_dir(spark, output_dir)}/segment_migration"
    clean = written(lines.clean_lines(spark, data_dir))
    runs = [segment_period(clean, period, f"{folder}/{name}") for name, period in (("earlier", earlier), ("later", later))]
    return count_flows(written(segment_flows(*runs)), f"{folder}/flows")
