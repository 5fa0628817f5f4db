"""Exact duplicates by deterministic block naming, in DataFrame operations alone.

Each text is cut into blocks of a fixed number of characters. Distinct blocks
are parted by hash, sorted within each part and numbered, so equal blocks have equal
names and different blocks different ones, and no block leaves the executors. Names of neighbouring blocks are then paired, and the distinct
pairs sorted and numbered in turn, until one name stands for each whole text:
two texts have the same name exactly when they are identical, whatever their
hashes do.

A text whose length and checksum no other text has can equal none, and needs no
name; only texts that share both are cut up. That keeps the bulk of a corpus out
of the shuffles, and the names settle the rest without relying on the checksum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.storage import written

BLOCK_CHARACTERS = 4_096


def _numbered(distinct: DataFrame, columns: list[str]) -> DataFrame:
    """Give each distinct row an integer, its part's number and its place there in sort order, and fix it against recomputation."""
    return written(distinct.sortWithinPartitions(*columns).withColumn("name", F.monotonically_increasing_id()))


def text_names(texts: DataFrame, block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """Collision-free integer identity of each text: columns doc_id and name, for input doc_id and text (not null)."""
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_characters}}}"), F.lit(0))
    blocks = texts.select("doc_id", F.posexplode(F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(cut)).alias("place", "block"))
    names = _numbered(blocks.select("block").distinct(), ["block"])
    named = written(blocks.join(names, "block").select("doc_id", "place", "name"))
    while named.agg(F.max("place")).first()[0]:
        side = lambda odd: F.max(F.when(F.col("place") % 2 == odd, F.col("name")))
        pairs = named.groupBy("doc_id", F.floor(F.col("place") / 2).alias("place")).agg(side(0).alias("left"), F.coalesce(side(1), F.lit(-1)).alias("right"))
        names = _numbered(pairs.select("left", "right").distinct(), ["left", "right"])
        named = written(pairs.join(names, ["left", "right"]).select("doc_id", "place", "name"))
    return named.select("doc_id", "name")


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str | Column = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of identical texts the document with the largest id is kept. A null text
    counts as empty, and empty texts equal each other. A document is an id, which
    may be null, with a text: rows that repeat both are reported as one. Other
    columns are ignored.
    """
    given = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).alias("text"))
    texts = given.select(F.struct("id", F.xxhash64("text").alias("checksum")).alias("doc_id"), "text")
    marks = written(texts.select("doc_id", F.octet_length("text").alias("size"), F.sha2("text", 256).alias("text_sha256")).distinct())
    shared = marks.groupBy("size", "doc_id.checksum").agg(F.count("*").alias("n")).where("n > 1").select("size", "checksum")
    suspects = marks.withColumn("checksum", F.col("doc_id.checksum")).join(shared, ["size", "checksum"], "left_semi").select("doc_id")
    named = text_names(written(texts.join(suspects, "doc_id", "left_semi"))).distinct()
    groups = named.groupBy("name").agg(F.max("doc_id").alias("keep"), F.count("*").alias("group_size"))
    copies = named.join(groups, "name").select("doc_id", "keep", "group_size")
    keep = F.coalesce("keep", "doc_id")
    return marks.join(copies, "doc_id", "left").select(
        F.col("doc_id.id").alias("doc_id"), keep["id"].alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"), (keep == F.col("doc_id")).alias("kept"), "text_sha256"
    )
