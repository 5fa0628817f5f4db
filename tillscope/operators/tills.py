"""Closing a till's day: what its log says was paid, given back and taxed.

A log's headers and amount lines are picked out of its array of lines and folded in
order, so each file is closed within its own row and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import WS
from ..functions.values import dotted_amount
from .extraction import HEADER

AMOUNT_LABELS = {
    "cash": "PEMBAYARAN TUNAI",
    "emoney": "PEMBAYARAN E-MONEY",
    "voucher": "PEMBAYARAN VOUCHER",
    "change_given": "KEMBALI",
    "vat": "PPN",
    "tax_base": "DPP",
    "excise": "Cukai",
}
"""What the log prints before each amount."""

TOTAL_LABELS = ["TOTAL", "TOTAL BELANJA"]
AMOUNT_LINE = rf"^{WS}*({'|'.join([*AMOUNT_LABELS.values(), *TOTAL_LABELS])}){WS}*:{WS}*(-?[0-9.]+){WS}*$"


def _entries(lines: Column) -> Column:
    """Headers, with an empty label, and amount lines, in order: array of (label, amount)."""
    zero = F.lit(0).cast("long")

    def entry(line: Column) -> Column:
        amount = F.coalesce(dotted_amount(F.regexp_extract(line, AMOUNT_LINE, 2)), zero)
        found = F.when(line.rlike(HEADER), F.struct(F.lit("").alias("label"), zero.alias("amount")))
        return found.when(line.rlike(AMOUNT_LINE), F.struct(F.regexp_extract(line, AMOUNT_LINE, 1).alias("label"), amount.alias("amount")))

    return F.filter(F.transform(F.filter(lines, lambda line: line.contains(":")), entry), lambda e: e.isNotNull())


def till_payments_and_tax(files: DataFrame) -> DataFrame:
    """One row per log file: its receipts, payments by kind, change, taxes and printed totals.

    Input: ``path, source_file, station, lines``. Every amount line below the first
    header counts, repeated ones too; of a receipt's total lines only the first does.
    ``difference`` is what was paid, less change, beyond the printed totals. A file
    without receipts has 0 everywhere.
    """
    zero = F.lit(0).cast("long")
    sums = [*AMOUNT_LABELS, "printed_total"]
    start = F.struct(zero.alias("receipts"), F.lit(False).alias("totalled"), *[zero.alias(name) for name in sums])

    def add(day: Column, entry: Column) -> Column:
        header, total = entry["label"] == "", entry["label"].isin(TOTAL_LABELS)
        counts = {name: entry["label"] == label for name, label in AMOUNT_LABELS.items()} | {"printed_total": total & ~day["totalled"]}
        return F.struct(
            (day["receipts"] + header.cast("long")).alias("receipts"),
            (~header & (day["totalled"] | total)).alias("totalled"),
            *[(day[name] + F.when((day["receipts"] > 0) & counts[name], entry["amount"]).otherwise(zero)).alias(name) for name in sums],
        )

    days = files.select("path", "source_file", "station", F.aggregate(_entries(F.col("lines")), start, add).alias("day"))
    paid = F.col("cash") + F.col("emoney") + F.col("voucher") - F.col("change_given")
    return days.select("path", "source_file", "station", "day.*").drop("totalled").withColumn("difference", paid - F.col("printed_total"))
