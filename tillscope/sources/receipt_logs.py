"""Receipt-log files: listing, current versions, delivery audits and decoding.

A delivery listing has the shape of Spark's ``binaryFile`` source:
``path, modification_time, length, content``, one row per delivery, so a path
may repeat. Log files that lie in folders are read by :mod:`.log_folders`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import (
    BREAK_CHARACTERS,
    INLINE_WS,
    decode_log_bytes,
    encode_log_text,
    file_base_name,
    split_lines,
    station_of,
)
from ..functions.values import utc_date
from ..session import written

LOG_SUFFIX = ".TXT"
# A line that names the receipt's member, with the break before it; the group ends at the colon.
# A match can begin at line breaks only, which spares the rest of the text a closer look.
MEMBER_LINE = rf"([{BREAK_CHARACTERS}]{INLINE_WS}*(?i:Nama Anggota){INLINE_WS}*:)[^{BREAK_CHARACTERS}]*"


def _version_key() -> Column:
    """Ordering of deliveries of one path: latest time, then longer, then greater bytes."""
    return F.struct(
        F.col("modification_time").alias("modification_time"),
        F.octet_length("content").alias("size"),
        F.col("content").alias("content"),
        F.col("length").alias("length"),
    )


def _kept_by_aggregate(deliveries: DataFrame) -> DataFrame:
    """Kept delivery per path by one grouping and their bytes."""
    kept = deliveries.groupBy("path").agg(F.max(_version_key()).alias("v"))
    return kept.select(
        "path",
        F.col("v.modification_time").alias("modification_time"),
        F.col("v.length").alias("length"),
        F.col("v.content").alias("content"),
    )


def current_versions(deliveries: DataFrame) -> DataFrame:
    """The kept delivery of every path: one row per path.

    Versions are ranked on ``(path, modification_time, length)`` alone, a read
    that skips the file contents. The keys of deliveries that something is amiss
    with, as a later one replaces them or an equally late and long one exists, are
    written out first. Their measured size then decides how they are joined, so
    contents stay where they are read unless most files were delivered again. Only
    equally late and long deliveries are grouped to compare their bytes.
    """
    key = ["path", "modification_time", "length"]
    versions = deliveries.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
    newest = F.max(F.struct("modification_time", "length")).alias("newest")
    repeated = versions.groupBy("path").agg(newest, F.sum("copies").alias("deliveries")).filter(F.col("deliveries") > 1)
    is_newest = F.struct("modification_time", "length") == F.col("newest")
    doubtful = written(
        versions.join(repeated, "path").filter(~is_newest | (F.col("copies") > 1)).select(*key, is_newest.alias("tied"))
    )
    kept = deliveries.select(*key, "content")
    if doubtful.isEmpty():
        return kept
    sure = kept.join(doubtful, key, "left_anti")
    tied = doubtful.filter("tied")
    if tied.isEmpty():
        return sure
    return sure.unionByName(_kept_by_aggregate(kept.join(tied, key, "left_semi")).select(*sure.columns))


def is_log_file(path: Column | str) -> Column:
    """Base name ends in ``.TXT`` (case-sensitive)."""
    return file_base_name(path).endswith(LOG_SUFFIX)


def scan_receipt_logs(deliveries: DataFrame, check_not_empty: bool = True) -> DataFrame:
    """Current version of every ``.TXT`` log file, tagged with file name and station.

    Raises ``FileNotFoundError`` when no delivery is a log file.
    """
    logs = deliveries.filter(is_log_file("path"))
    if check_not_empty and logs.select("path").isEmpty():
        raise FileNotFoundError("no .TXT receipt log file among the deliveries")
    current = current_versions(logs)
    name = file_base_name("path")
    return current.select(
        name.alias("source_file"),
        station_of(name).alias("station"),
        "path",
        "content",
        "modification_time",
    )


def redelivered_file_versions(deliveries: DataFrame) -> DataFrame:
    """Paths delivered more than once, and whether earlier copies prefix the kept one.

    Counts and the kept time and length come from keys and content digests
    computed where the files are read; only the deliveries of repeated paths
    are compared byte for byte.
    """
    keys = deliveries.select("path", "modification_time", "length", F.sha2("content", 256).alias("digest"))
    per_path = keys.groupBy("path").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("digest").alias("distinct_contents"),
        F.max(F.struct("modification_time", "length")).alias("kept"),
    )
    repeated = per_path.filter(F.col("deliveries") > 1)
    copies = deliveries.join(repeated.select("path"), "path", "left_semi")
    kept = current_versions(copies).select("path", F.col("content").alias("kept_content"))
    prefix = (
        copies.join(kept, "path")
        .groupBy("path")
        .agg(F.bool_and(F.startswith(F.col("kept_content"), F.col("content"))).alias("earlier_are_prefixes"))
    )
    return repeated.join(prefix, "path").select(
        "path",
        "deliveries",
        "distinct_contents",
        F.col("kept.modification_time").alias("kept_time"),
        F.col("kept.length").alias("kept_length"),
        "earlier_are_prefixes",
    )


def late_file_deliveries(logs: DataFrame) -> DataFrame:
    """Current log files delivered a calendar day or more after their trading day."""
    digits = F.regexp_extract("source_file", r"^[^-]*-([0-9]{8})", 1)
    file_date = F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))
    dated = logs.select(
        "path",
        "source_file",
        file_date.alias("file_date"),
        utc_date("modification_time").alias("delivered_date"),
    )
    return (
        dated.withColumn("days_late", F.date_diff("delivered_date", "file_date").cast(T.IntegerType()))
        .filter(F.col("days_late") >= 1)
    )


def decoded_files(logs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each log file's text split into lines: ``source_file, station, encoding, lines``.

    Columns named in ``keep`` are carried along.
    """
    keep = keep or []
    decoded = logs.select("source_file", "station", *keep, decode_log_bytes("content").alias("d"))
    return decoded.select(
        "source_file",
        "station",
        *keep,
        F.col("d.encoding").alias("encoding"),
        split_lines(F.col("d.text")).alias("lines"),
    )


def decode_receipt_lines(logs: DataFrame) -> DataFrame:
    """One row per text line of each log file, numbered from 0, with its encoding."""
    files = decoded_files(logs)
    # The outer form keeps Spark from inferring a "non-empty array" filter
    # below the generator, which would decode every file twice.
    return (
        files.select("source_file", F.posexplode_outer("lines").alias("line_no", "line"), "encoding")
        .filter(F.col("line_no").isNotNull())
        .select("source_file", F.col("line_no").cast("long"), "line", "encoding")
    )


def redact_member_names(logs: DataFrame) -> DataFrame:
    """Log files with whatever member lines say after their colon taken out.

    Columns: path, source_file, content, member_lines. Text is changed in the
    file's own encoding, so every other byte, line ends included, stays as it was,
    and a file without member lines keeps its very content.
    """
    decoded = logs.select("path", "source_file", "content", decode_log_bytes("content").alias("d"))
    opened = F.concat(F.lit("\n"), F.col("d.text"))  # so that the first line, too, follows a break
    counted = decoded.select("path", "source_file", "content", opened.alias("text"), "d.encoding").withColumn("member_lines", F.regexp_count("text", F.lit(MEMBER_LINE)).cast("long"))
    redacted = counted.withColumn("text", F.substr(F.regexp_replace("text", MEMBER_LINE, "$1"), F.lit(2)))
    content = F.when(F.col("member_lines") > 0, encode_log_text("text", "encoding")).otherwise(F.col("content"))
    return redacted.select("path", "source_file", content.alias("content"), "member_lines")
