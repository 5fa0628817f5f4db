"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on all the stage before kept.
All but the last return documents with their columns unchanged; the last returns
the pieces of the training sequences. ``run`` writes each stage's result to the
shared folder and reads it again for the next, so a lost executor costs one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import benchmark_leaks, exact_copies, language, near_copies, packing
from tillscope.llm.storage import written
from tillscope.llm.subwords import tokenizer_folder


RAW_BITS = 8.0
"""Bits a byte takes without any model; a text that costs more is in none of the languages."""

LEAST_FOREIGN_BYTES = 32
"""Shorter texts, which pay for their first bytes above all, are not held to be foreign."""


def _mark(sha256: Column) -> Column:
    """What tells texts apart where ids may be null or repeated."""
    return F.xxhash64(sha256)


def _marked(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text_mark", _mark(F.sha2(F.coalesce("text", F.lit("")), 256)))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose text's mark is not listed; the list is written first, so its size decides how it is joined."""
    return _marked(docs).join(written(dropped.select("text_mark").distinct()), "text_mark", "left_anti").select(docs.columns)


def _rows_once(docs: DataFrame) -> DataFrame:
    """One row of those that repeat both an id and its text; only repeated rows are shuffled."""
    rows = _marked(docs)
    repeated = written(rows.groupBy("doc_id", "text_mark").agg(F.count("*").alias("n")).where("n > 1").select(F.col("doc_id").alias("id"), F.col("text_mark").alias("mark")))
    if repeated.isEmpty():
        return docs
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_mark") == F.col("mark"))
    once = rows.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text_mark"])
    return rows.join(repeated, same, "left_anti").union(once).select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the corpus is labelled with, and those that are null or have no letter.

    A text is in none of them when every language's model takes more bits for it than
    its plain bytes have. Where no document has a language to learn from, those with a letter are kept.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_languages(_marked(docs), model, doc_id="text_mark")
    wordless = found.lang_pred == language.UNDETERMINED
    rejected = written(found.where(wordless | (found.bits_per_byte > RAW_BITS)).select(F.col("doc_id").alias("mark"), wordless.alias("wordless")).distinct())
    same = (F.col("text_mark") == F.col("mark")) & (F.col("wordless") | (F.octet_length("text") >= LEAST_FOREIGN_BYTES))
    return _marked(docs).join(rejected, same, "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of identical documents keep one row, of the largest id."""
    copies = exact_copies.exact_copies(docs).where("not kept")
    dropped = written(copies.select(F.col("doc_id").alias("id"), _mark(F.col("text_sha256")).alias("mark")))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_mark") == F.col("mark"))
    return _rows_once(_marked(docs).join(dropped, same, "left_anti").select(docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by a similarity of 0.8 on five-word shingles keep the one with the smallest id.

    The texts must be distinct. Null ids come last.
    """
    marked = _marked(docs)
    found = near_copies.near_copies(marked, doc_id="text_mark").select(F.col("doc_id").alias("text_mark"), "component_id")
    members = written(found.join(marked.select("text_mark", "doc_id"), "text_mark"))
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_mark")).alias("first"))
    return _without(docs, members.join(first.select("first.text_mark"), "text_mark", "left_anti"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a ten-word window of a benchmark item, or consist of items for half of their words.

    A shorter item, such as a single common word, is thus no reason by itself.
    """
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    hits = benchmark_leaks.benchmark_hits(_marked(docs), items, doc_id="text_mark")
    window = F.exists("spans", lambda s: s.end - s.first >= benchmark_leaks.WINDOW_WORDS)
    return _without(docs, hits.where("contaminated").where(window | (2 * F.col("n_hit") >= F.col("n_words"))).select(F.col("doc_id").alias("text_mark")))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut what is left into training sequences of at most 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(tokenizer_folder(), "byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir))
    return docs
