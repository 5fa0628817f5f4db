"""Jobs over delivered receipt logs (``receipt_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, extraction, features, reports, tills
from ..schemas import LINE_COLUMNS
from ..session import read_table, stage_dir
from ..sources import receipt_logs
from ..sources.log_folders import read_log_folders
from ..sources.stages import read_parquet_stage, write_parquet_stage

YEAR = 2025


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery listing table."""
    return read_table(spark, data_dir, "receipt_files")


def scan_receipt_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every log file."""
    return receipt_logs.scan_receipt_logs(deliveries(spark, data_dir)).select(
        "source_file", "station", "path", "content"
    )


def decode_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered text lines of every current log file."""
    return receipt_logs.decode_receipt_lines(receipt_logs.scan_receipt_logs(deliveries(spark, data_dir)))


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return receipt_logs.decoded_files(receipt_logs.scan_receipt_logs(deliveries(spark, data_dir)))


def extract_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product lines before promotions."""
    return extraction.extract_line_items(_files(spark, data_dir))


def apply_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product lines after promotions."""
    items = extraction.apply_promotions(extraction.line_items(_files(spark, data_dir)))
    return items.select(
        "source_file",
        "line_no",
        "transaction_uid",
        "product_code",
        "quantity",
        "unit_price",
        "line_total",
        "line_discount",
        "is_excise",
    )


def raw_lines(logs: DataFrame) -> DataFrame:
    """Raw-stage rows from current log files (``scan_receipt_logs`` output)."""
    items = extraction.apply_promotions(extraction.line_items(receipt_logs.decoded_files(logs)))
    return items.select(*LINE_COLUMNS)


def write_raw_stage(logs: DataFrame, path: str) -> DataFrame:
    """Write the raw transactions stage at ``path`` and return it as read back.

    Raises ``ValueError``, and leaves an earlier stage as it was, when the logs
    hold no product line at all.
    """
    lines = raw_lines(logs)
    if lines.isEmpty():
        raise ValueError("the receipt logs hold no product line")
    write_parquet_stage(lines, path)
    return read_parquet_stage(logs.sparkSession, path, "transactions_raw")


def receipt_logs_to_raw_stage(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The extraction job: logs to the raw transactions stage, replacing it."""
    logs = receipt_logs.scan_receipt_logs(deliveries(spark, data_dir))
    return write_raw_stage(logs, f"{stage_dir(spark, output_dir)}/transactions_raw")


def log_folders_to_raw_stage(spark: SparkSession, folders: list[str], output_dir: str | None = None) -> DataFrame:
    """The extraction job for folders of log files: writes the raw transactions stage, replacing it."""
    return write_raw_stage(read_log_folders(spark, folders), f"{stage_dir(spark, output_dir)}/transactions_raw")


def reconcile_printed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every receipt's printed total beside the sum of the lines extracted from it."""
    logs = receipt_logs.scan_receipt_logs(deliveries(spark, data_dir))
    return extraction.reconcile_printed_totals(receipt_logs.decoded_files(logs, keep=["path"]))


def till_payments_and_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every till's day closed: payments, change and taxes against the printed totals."""
    logs = receipt_logs.scan_receipt_logs(deliveries(spark, data_dir))
    return tills.till_payments_and_tax(receipt_logs.decoded_files(logs, keep=["path"]))


def unread_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale and promotion lines of the logs that give no product line, with the reason."""
    logs = receipt_logs.scan_receipt_logs(deliveries(spark, data_dir))
    return extraction.unread_sale_lines(receipt_logs.decoded_files(logs, keep=["path"]))


def redact_member_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current log files without the names of members."""
    return receipt_logs.redact_member_names(receipt_logs.scan_receipt_logs(deliveries(spark, data_dir)))


def redelivered_file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths delivered more than once."""
    return receipt_logs.redelivered_file_versions(deliveries(spark, data_dir))


def late_file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current log files delivered after their trading day."""
    return receipt_logs.late_file_deliveries(receipt_logs.scan_receipt_logs(deliveries(spark, data_dir)))


def receipt_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-receipt totals of the extracted lines."""
    logs = receipt_logs.scan_receipt_logs(deliveries(spark, data_dir))
    return extraction.receipt_totals(raw_lines(logs))


def raw_stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts of the extracted lines."""
    logs = receipt_logs.scan_receipt_logs(deliveries(spark, data_dir))
    return reports.line_summary(raw_lines(logs))


def receipt_logs_to_product_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = YEAR
) -> DataFrame:
    """Logs to the product feature table, writing raw, clean, audit and feature stages."""
    out = stage_dir(spark, output_dir)
    logs = receipt_logs.scan_receipt_logs(deliveries(spark, data_dir))
    raw = write_raw_stage(logs, f"{out}/transactions_raw")
    clean, report = cleaning.clean_with_report(raw, year)
    write_parquet_stage(clean, f"{out}/transactions")
    write_parquet_stage(report, f"{out}/cleaning_report")
    clean = read_parquet_stage(spark, f"{out}/transactions", "transactions")
    write_parquet_stage(features.product_features(clean), f"{out}/product_features")
    return read_parquet_stage(spark, f"{out}/product_features", "product_features").orderBy(
        F.desc("total_revenue"), F.asc("product_code")
    )
