"""Each query against its plain-SQL statement, on regular and odd data."""

from __future__ import annotations

import pytest

from tillscope.operators import sql_equivalents as Q
from tillscope.plans import clusters, lines, pipeline, receipts

from .compare import assert_same_rows, duck

CASES = [
    ("coerce", lines.coerce_transaction_types, Q.COERCED_LINES_SQL),
    ("flags", lines.normalize_flags, Q.FLAG_SPELLINGS_SQL),
    ("distinct", lines.drop_duplicate_lines, Q.DISTINCT_COERCED_LINES_SQL),
    ("complete", lines.drop_incomplete_lines, Q.COMPLETE_LINES_SQL),
    ("quantity", lines.filter_valid_quantity, Q.POSITIVE_QUANTITY_LINES_SQL),
    ("price", lines.filter_valid_price, Q.VALID_PRICE_LINES_SQL),
    ("year", lines.filter_analysis_year, Q.YEAR_LINES_SQL),
    ("clean", lines.clean_transactions, Q.CLEAN_LINES_SQL),
    ("audit", lines.cleaning_report, Q.CLEANING_AUDIT_SQL),
    ("summary", lines.dataset_summary, Q.CLEAN_LINE_COUNTS_SQL),
    ("sums", lines.aggregate_products, Q.PRODUCT_SUMS_SQL),
    ("names", lines.dominant_product_name, Q.DOMINANT_NAMES_SQL),
    ("ratios", lines.ratio_features, Q.PRODUCT_RATIOS_SQL),
    ("active", lines.active_days, Q.ACTIVE_DAYS_SQL),
    ("recency", lines.recency_days, Q.RECENCY_DAYS_SQL),
    ("cv", lines.monthly_cv, Q.MONTHLY_CV_SQL),
    ("weekend", lines.weekend_ratio, Q.WEEKEND_RATIO_SQL),
    ("features", lines.product_features, Q.PRODUCT_FEATURES_SQL),
    ("variants", lines.product_name_variants, Q.NAME_VARIANTS_SQL),
    ("top_units", lines.top_products_by_quantity, Q.TOP_PRODUCTS_BY_UNITS_SQL),
    ("top_revenue", lines.top_products_by_revenue, Q.TOP_PRODUCTS_BY_REVENUE_SQL),
    ("station_days", lines.station_daily_summary, Q.STATION_DAYS_SQL),
    ("product_days", lines.product_daily_sales, Q.PRODUCT_DAYS_SQL),
    ("product_months", lines.monthly_product_quantity, Q.PRODUCT_MONTHS_SQL),
    ("together", lines.products_bought_together, Q.PRODUCT_PAIRS_SQL),
    ("promotions", lines.promotion_effect, Q.PROMOTION_EFFECT_SQL),
    ("validate", clusters.validate_features, Q.FEATURE_CHECKS_SQL),
    ("correlation", clusters.feature_correlation, Q.FEATURE_PAIR_CORRELATION_SQL),
    ("scaled", clusters.scale_features, Q.SCALED_FEATURES_SQL),
    ("box", clusters.feature_box_stats, Q.SCALED_BOX_STATS_SQL),
    ("stage", clusters.read_stage_table, Q.FEATURE_STAGE_SQL),
    ("late", receipts.late_file_deliveries, Q.LATE_DELIVERIES_SQL),
    ("logs", receipts.scan_receipt_logs, Q.CURRENT_LOG_FILES_SQL),
    ("describe", lines.describe_transactions, Q.COLUMN_DESCRIPTION_SQL),
    ("clean_stage", pipeline.raw_stage_to_clean_stage, Q.CLEAN_LINES_SQL),
    ("feature_stage", pipeline.clean_stage_to_feature_stage, Q.PRODUCT_FEATURES_SQL),
]

ORDERED = {"features", "top_units", "top_revenue", "stage", "feature_stage"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql):
    from .conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    got = job(spark, data_dir).collect()
    expected = duck(data_dir, sql)
    assert_same_rows(got, expected, ordered=name in ORDERED)
