"""Declared schemas and column lists of every stage table."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a transactions stage, in stage order.
LINE_COLUMNS = [
    "source_file",
    "station",
    "transaction_id",
    "transaction_uid",
    "transaction_datetime",
    "product_code",
    "product_name",
    "quantity",
    "unit_price",
    "line_total",
    "line_discount",
    "is_excise",
]

# The raw stage as the receipt-log extraction writes it.
RAW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("transaction_uid", T.StringType()),
        T.StructField("transaction_datetime", T.TimestampNTZType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", T.LongType()),
        T.StructField("line_total", T.LongType()),
        T.StructField("line_discount", T.LongType()),
        T.StructField("is_excise", T.BooleanType()),
    ]
)

# A transactions stage exported as text: every column is a string.
TEXT_LINES_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LINE_COLUMNS])

# The eight clustering features, in the order every matrix uses.
CLUSTER_FEATURES = [
    "total_quantity_sold",
    "total_revenue",
    "transaction_count",
    "average_price",
    "average_quantity_per_transaction",
    "revenue_per_transaction",
    "active_days",
    "monthly_cv",
]

# The product feature stage (sixteen columns, in stage order).
PRODUCT_FEATURES_SCHEMA = T.StructType(
    [
        T.StructField("product_code", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("total_quantity_sold", T.LongType()),
        T.StructField("total_revenue", T.LongType()),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("average_price", T.DoubleType()),
        T.StructField("average_quantity_per_transaction", T.DoubleType()),
        T.StructField("revenue_per_transaction", T.DoubleType()),
        T.StructField("active_days", T.LongType()),
        T.StructField("monthly_cv", T.DoubleType()),
        T.StructField("discount_frequency", T.DoubleType()),
        T.StructField("average_discount", T.DoubleType()),
        T.StructField("sales_frequency_per_day", T.DoubleType()),
        T.StructField("recency_days", T.LongType()),
        T.StructField("weekend_ratio", T.DoubleType()),
        T.StructField("is_excise", T.BooleanType()),
    ]
)
PRODUCT_FEATURE_COLUMNS = [f.name for f in PRODUCT_FEATURES_SCHEMA.fields]

# The listing of delivered receipt-log files (a binary-file listing).
RECEIPT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# The cleaning audit.
CLEANING_REPORT_COLUMNS = [
    "rows_in",
    "duplicates_removed",
    "missing_removed",
    "invalid_quantity_removed",
    "invalid_price_removed",
    "out_of_scope_year_removed",
    "rows_out",
]

# Segment profile columns shared by the all-products and segmented runs.
PROFILE_COLUMNS = [
    "cluster",
    "n_products",
    "avg_quantity_sold",
    "avg_revenue",
    "avg_price",
    "avg_transaction_count",
    "avg_qty_per_txn",
    "avg_revenue_per_txn",
    "total_revenue",
    "revenue_share",
]
