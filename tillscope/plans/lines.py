"""Jobs over an exported transactions stage (``line_exports``, all text).

Each job takes a session and the folder holding the tables and returns a
DataFrame; the year defaults to 2025, the trading year of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import baskets, cleaning, demand, features, promotions, reports
from ..session import cut_lineage, read_table

YEAR = 2025


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "line_exports")


def clean_lines(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Clean rows of the exported transactions stage."""
    return cleaning.clean_transactions(_lines(spark, data_dir), year)


def shared_clean_lines(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Clean rows materialised once in the shared checkpoint folder.

    For the description of every column, which reads them in several branches: Spark
    rewrites each branch differently, so they would not share one cleaning shuffle.
    """
    return cut_lineage(clean_lines(spark, data_dir, year))


def coerce_transaction_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported line with its working types."""
    return cleaning.coerce_transaction_types(_lines(spark, data_dir))


def normalize_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw spelling of the excise flag, its reading and its row count."""
    return cleaning.normalize_flags(_lines(spark, data_dir))


def drop_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerced lines without exact repeats."""
    return cleaning.drop_duplicate_lines(cleaning.coerce_transaction_types(_lines(spark, data_dir)))


def drop_incomplete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerced lines with every required field."""
    kept = cleaning.drop_incomplete_lines(cleaning.coerce_transaction_types(_lines(spark, data_dir)))
    return kept.select(
        "transaction_uid",
        "transaction_datetime",
        "product_code",
        "product_name",
        "quantity",
        "unit_price",
        "line_total",
        "line_discount",
        "is_excise",
    )


def filter_valid_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerced lines with a positive quantity, truncated."""
    kept = cleaning.filter_valid_quantity(cleaning.coerce_transaction_types(_lines(spark, data_dir)))
    return kept.select("transaction_uid", "product_code", "quantity", "unit_price", "line_total")


def filter_valid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerced lines with non-negative price and total."""
    kept = cleaning.filter_valid_price(cleaning.coerce_transaction_types(_lines(spark, data_dir)))
    return kept.select("transaction_uid", "product_code", "quantity", "unit_price", "line_total")


def filter_analysis_year(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Coerced lines timed in the analysis year."""
    kept = cleaning.filter_analysis_year(cleaning.coerce_transaction_types(_lines(spark, data_dir)), year)
    return kept.select("source_file", "transaction_uid", "transaction_datetime", "product_code")


def clean_transactions(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """The clean transactions stage."""
    return clean_lines(spark, data_dir, year)


def cleaning_report(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """The one-row cleaning audit."""
    return cleaning.cleaning_report(_lines(spark, data_dir), year)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts of the clean lines."""
    return reports.line_summary(clean_lines(spark, data_dir))


def describe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column description of the clean lines."""
    return reports.describe_lines(shared_clean_lines(spark, data_dir))


def aggregate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product sums and counts."""
    return features.aggregate_products(clean_lines(spark, data_dir))


def dominant_product_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name of each product code."""
    return features.dominant_product_name(clean_lines(spark, data_dir))


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-receipt and per-line ratios of each product."""
    return features.ratio_features(clean_lines(spark, data_dir))


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sale days of each product."""
    return features.active_days(clean_lines(spark, data_dir))


def recency_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since each product's last sale."""
    return features.recency_days(clean_lines(spark, data_dir))


def monthly_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-month variation of each product's units."""
    return features.monthly_cv(clean_lines(spark, data_dir))


def weekend_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend share of each product's units."""
    return features.weekend_ratio(clean_lines(spark, data_dir))


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product feature table."""
    return features.product_features(clean_lines(spark, data_dir))


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes printed under several names."""
    return features.product_name_variants(clean_lines(spark, data_dir))


def top_products_by_quantity(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The n best-selling products by units."""
    return reports.top_products_by_quantity(product_features(spark, data_dir), n)


def top_products_by_revenue(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The n best-earning products."""
    return reports.top_products_by_revenue(product_features(spark, data_dir), n)


def station_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per station and day."""
    return features.station_daily_summary(clean_lines(spark, data_dir))


def product_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per product and day."""
    return features.product_daily_sales(clean_lines(spark, data_dir))


def monthly_product_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per product and month."""
    return features.monthly_product_quantity(clean_lines(spark, data_dir))


def approx_distinct_receipts_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct receipts per product."""
    return reports.approx_distinct_receipts(clean_lines(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products on the same receipt, as candidates for bundles."""
    return baskets.products_bought_together(clean_lines(spark, data_dir))


def promotion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's receipts with a discount on it beside those without."""
    return promotions.promotion_effect(clean_lines(spark, data_dir))


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of each product expected in the next four weeks, and on held-out days."""
    return demand.forecast_product_demand(clean_lines(spark, data_dir))


def flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which 15 products earned the most in the year."""
    return top_products_by_revenue(spark, data_dir).orderBy(F.col("rank"))
