"""Results that must not depend on partitioning or the session time zone, and plan shape."""

from __future__ import annotations

import contextlib
import io
import re

from tillscope.plans import lines, receipts

from .compare import assert_same_rows


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_features_survive_partitioning_and_time_zone(spark, sf001):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone")}
    results = []
    try:
        for partitions, zone in (("8", "UTC"), ("3", "Asia/Jakarta"), ("17", "America/Los_Angeles")):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(lines.product_features(spark, sf001).collect()))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    # Doubles may differ in the last bit: partial aggregates merge in a
    # partition-dependent order.
    assert_same_rows(results[0], results[1])
    assert_same_rows(results[0], results[2])


def test_line_jobs_stay_in_the_jvm(spark, tiny):
    jobs = [
        lines.clean_transactions(spark, tiny),
        lines.cleaning_report(spark, tiny),
        lines.aggregate_products(spark, tiny),
        lines.station_daily_summary(spark, tiny),
        lines.describe_transactions(spark, tiny),
        receipts.extract_line_items(spark, tiny),
        receipts.receipt_totals(spark, tiny),
    ]
    for df in jobs:
        plan = physical_plan(df)
        # No row-at-a-time Python UDF anywhere on the line-level path.
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        # Every window over lines is partitioned.
        for window in re.findall(r"Window \[.*", plan):
            assert "windowspecdefinition(" not in window or re.search(r"windowspecdefinition\([^,]+,", window)


def test_other_years_are_left_out_at_the_scan(spark, tiny):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        lines.clean_transactions(spark, tiny).explain("formatted")
    assert "StringStartsWith(transaction_datetime,2025-)" in out.getvalue()
