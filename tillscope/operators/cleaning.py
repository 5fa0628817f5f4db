"""Cleaning of a transactions stage, and the audit of what cleaning removed.

Steps, in order: coerce types; drop exact repeats (before the excise flag is
normalised); drop incomplete lines; keep positive quantities; keep
non-negative prices and totals; keep the analysis year; then truncate
quantities and normalise the flag.

Both the clean rows and the audit come from one grouping of identical coerced
rows (``n`` copies each). Each distinct row gets the first step that rejects
it, so the audit and the clean table always agree. The grouping runs with
map-side partial aggregation, so even a single row repeated a billion times
crosses the shuffle once per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import strip_ws
from ..functions.values import excise_flag_from_text, plain_decimal, stage_wallclock
from ..schemas import CLEANING_REPORT_COLUMNS, LINE_COLUMNS

AMOUNT_COLUMNS = ["quantity", "unit_price", "line_total", "line_discount"]
REQUIRED_COLUMNS = [
    "transaction_uid",
    "transaction_datetime",
    "product_code",
    "product_name",
    "quantity",
    "unit_price",
    "line_total",
]

# Reasons, in the order the steps run.
MISSING, INVALID_QUANTITY, INVALID_PRICE, OUT_OF_YEAR = "missing", "quantity", "price", "year"


def _present_columns(df: DataFrame) -> list[str]:
    """Stage columns present in ``df``, in stage order, then any extra ones."""
    known = [c for c in LINE_COLUMNS if c in df.columns]
    return known + [c for c in df.columns if c not in LINE_COLUMNS]


def coerce_transaction_types(lines: DataFrame) -> DataFrame:
    """Give a transactions stage its working types; unreadable values become null.

    Text codes stay text; names lose outer Unicode white space; text times
    must read ``yyyy-MM-dd HH:mm:ss`` and name a real calendar time; text
    amounts must be plain decimal numbers. Columns that are already typed
    (as in a stage extracted from receipt logs) keep their values, amounts
    becoming doubles. ``is_excise`` and other columns pass through.
    """
    types = dict(lines.dtypes)
    changes: dict[str, Column] = {}
    if "product_code" in types:
        changes["product_code"] = F.col("product_code").cast("string")
    if "product_name" in types:
        changes["product_name"] = strip_ws(F.col("product_name").cast("string"))
    if "transaction_datetime" in types:
        if types["transaction_datetime"] == "string":
            changes["transaction_datetime"] = stage_wallclock("transaction_datetime")
        else:
            changes["transaction_datetime"] = F.col("transaction_datetime").cast("timestamp_ntz")
    for name in AMOUNT_COLUMNS:
        if name in types:
            if types[name] == "string":
                changes[name] = plain_decimal(name)
            elif types[name] in ("double", "float"):
                changes[name] = F.when(~F.isnan(name), F.col(name))
    return lines.withColumns(changes).select(*_present_columns(lines))


def normalize_excise(col: Column | str, dtype: str) -> Column:
    """Excise flag as boolean: booleans pass through, text by its spelling."""
    col = F.col(col) if isinstance(col, str) else col
    if dtype == "boolean":
        return F.coalesce(col, F.lit(False))
    return excise_flag_from_text(col.cast("string"))


def normalize_flags(lines: DataFrame) -> DataFrame:
    """Every raw spelling of the excise flag with its boolean reading and row count."""
    return (
        lines.groupBy(F.col("is_excise").cast("string").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw_value", excise_flag_from_text("raw_value").alias("flag"), "rows")
    )


def drop_duplicate_lines(coerced: DataFrame) -> DataFrame:
    """One row per distinct coerced row; null equals null."""
    return coerced.dropDuplicates()


def _complete(df: DataFrame) -> Column:
    cond = F.lit(True)
    for name in REQUIRED_COLUMNS:
        if name in df.columns:
            cond = cond & F.col(name).isNotNull()
    return cond & (F.length("product_name") > 0)


def _valid_quantity() -> Column:
    return F.col("quantity") > 0


def _valid_price() -> Column:
    return (F.col("unit_price") >= 0) & (F.col("line_total") >= 0)


def _year_bounds(year: int) -> tuple[Column, Column]:
    start = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    return start, end


def _in_year(year: int) -> Column:
    start, end = _year_bounds(year)
    ts = F.col("transaction_datetime")
    return (ts >= start) & (ts < end)


def drop_incomplete_lines(coerced: DataFrame) -> DataFrame:
    """Rows with every required field present and a non-empty name."""
    return coerced.filter(_complete(coerced))


def filter_valid_quantity(coerced: DataFrame) -> DataFrame:
    """Rows with quantity > 0, the quantity truncated to whole units."""
    return coerced.filter(_valid_quantity()).withColumn("quantity", F.col("quantity").try_cast("long"))


def filter_valid_price(coerced: DataFrame) -> DataFrame:
    """Rows whose unit price and line total are not negative."""
    return coerced.filter(_valid_price())


def filter_analysis_year(coerced: DataFrame, year: int = 2025) -> DataFrame:
    """Rows whose receipt wall-clock time lies in ``year``; the file name plays no part."""
    return coerced.filter(_in_year(year))


def _rejection_reason(df: DataFrame, year: int) -> Column:
    """First cleaning step that rejects a (distinct) coerced row, or null."""
    return (
        F.when(~_complete(df), F.lit(MISSING))
        .when(~F.coalesce(_valid_quantity(), F.lit(False)), F.lit(INVALID_QUANTITY))
        .when(~F.coalesce(_valid_price(), F.lit(False)), F.lit(INVALID_PRICE))
        .when(~F.coalesce(_in_year(year), F.lit(False)), F.lit(OUT_OF_YEAR))
    )


def graded_lines(lines: DataFrame, year: int = 2025) -> DataFrame:
    """Distinct coerced rows with their copy count ``n`` and rejection ``reason``."""
    coerced = coerce_transaction_types(lines)
    columns = coerced.columns
    grouped = coerced.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    return grouped.withColumn("reason", _rejection_reason(grouped, year))


def finish_clean(graded: DataFrame, columns: list[str], flag_type: str) -> DataFrame:
    """Kept rows of :func:`graded_lines`, with whole quantities and boolean flags."""
    # The test reads the group count, so it stays after the grouping: pushed
    # below it, it would inline every coercion (regular expressions and all)
    # into a second per-row evaluation before the shuffle.
    kept = graded.filter(F.when(F.col("n") > 0, F.col("reason").isNull()))
    changes = {"quantity": F.col("quantity").try_cast("long")}
    if "is_excise" in columns:
        changes["is_excise"] = normalize_excise("is_excise", flag_type)
    return kept.withColumns(changes).select(*columns)


def _possibly_in_year(lines: DataFrame, year: int) -> DataFrame:
    """Leave out lines that a look at the stored time shows to lie outside the year.

    The test reads the column as it is stored, text or timestamp, so it reaches the
    scan and no coercion is evaluated for it. Repeats share their stored year, so
    taking whole years out before repeats are removed changes nothing.
    """
    if "transaction_datetime" not in lines.columns:
        return lines
    if dict(lines.dtypes)["transaction_datetime"] == "string":
        return lines.filter(F.col("transaction_datetime").startswith(f"{year:04d}-"))
    return filter_analysis_year(lines, year)


def clean_transactions(lines: DataFrame, year: int = 2025) -> DataFrame:
    """The clean transactions stage: every cleaning step, in order."""
    graded = graded_lines(_possibly_in_year(lines, year), year)
    columns = [c for c in graded.columns if c not in ("n", "reason")]
    return finish_clean(graded, columns, dict(lines.dtypes).get("is_excise", "string"))


def report_from_graded(graded: DataFrame) -> DataFrame:
    """One-row cleaning audit from :func:`graded_lines` output."""
    reason = F.col("reason")
    return graded.agg(
        F.sum("n").alias("rows_in"),
        F.sum(F.col("n") - 1).alias("duplicates_removed"),
        F.count_if(reason == MISSING).alias("missing_removed"),
        F.count_if(reason == INVALID_QUANTITY).alias("invalid_quantity_removed"),
        F.count_if(reason == INVALID_PRICE).alias("invalid_price_removed"),
        F.count_if(reason == OUT_OF_YEAR).alias("out_of_scope_year_removed"),
        F.count_if(reason.isNull()).alias("rows_out"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast(T.LongType()).alias(c) for c in CLEANING_REPORT_COLUMNS])


def cleaning_report(lines: DataFrame, year: int = 2025) -> DataFrame:
    """Rows in, rows out and rows removed by each step, each counted once."""
    return report_from_graded(graded_lines(lines, year))


def clean_with_report(lines: DataFrame, year: int = 2025) -> tuple[DataFrame, DataFrame]:
    """Clean rows and audit from one grouping; persist the result to reuse it."""
    graded = graded_lines(lines, year)
    columns = [c for c in graded.columns if c not in ("n", "reason")]
    clean = finish_clean(graded, columns, dict(lines.dtypes).get("is_excise", "string"))
    return clean, report_from_graded(graded)
