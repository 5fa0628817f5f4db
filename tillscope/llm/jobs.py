"""Corpus jobs over a data folder: each takes (spark, data_dir) and returns one table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import benchmark_leaks, chat_format, conversation_trie, exact_copies, language, licenses, near_copies, packing, text_scores, token_alignment, token_files, url_filter, warc
from tillscope.llm.storage import fresh_folder, written
from tillscope.llm.subwords import tokenizer_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices found in every document."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from fitting."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit_languages(docs.where(~held_out))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"), "lang_pred", "score", "bits_per_byte")


def identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are identical, and the one of each group that stays."""
    return exact_copies.exact_copies(_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 on four-word shingles."""
    return near_copies.near_copies(_table(spark, data_dir, "documents"), shingle_words=4, percent=85)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in ten-word windows of benchmark items."""
    hits = benchmark_leaks.benchmark_hits(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise all documents into token-id files and list what the files hold."""
    docs = _table(spark, data_dir, "documents")
    manifest = token_files.write_token_files(docs, fresh_folder(docs, "token-files"), os.path.join(tokenizer_folder(), "word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files, read the captures back and list their payloads."""
    pages = _table(spark, data_dir, "pages")
    folder = fresh_folder(pages, "archives")
    warc.write_archives(pages, folder)
    captures = warc.assemble_captures(warc.read_records(spark, folder))
    stored = F.col("response.type") == "response"
    told = F.regexp_extract("response.http_head", r"(?im)^content-length:\s*(\d+)", 1).cast("long")
    rows = captures.select(
        F.regexp_extract("metadata.fields", r"source-id: (-?\d+)", 1).cast("long").alias("page_id"),
        F.when(stored, F.octet_length("response.payload")).otherwise(told).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha1("response.payload")).otherwise(F.regexp_replace("response.payload_digest", "^sha1:", "")).alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.col("response.record_id").alias("record_id"),
        F.col("response.refers_to").alias("original"),
    )
    rows = written(rows)
    originals = rows.join(rows.select(F.col("original").alias("record_id")).distinct(), "record_id", "left_semi").select(F.col("record_id").alias("original"), F.col("page_id").alias("refers_to"))
    return rows.join(originals, "original", "left").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens; one row per piece."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), os.path.join(tokenizer_folder(), "byte_bpe_50k.json"), end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations given a row per turn, and describe what is read back from the training texts."""
    records = conversations.select("conv_id", "turn", F.to_variant_object(F.struct("role", "text")).alias("record"))
    chats = chat_format.format_chats(chat_format.join_turns(chat_format.canonical_turns(records), "conv_id", "turn"))
    read = chats.select("conv_id", "formatted", chat_format.read_chats(F.col("formatted")).alias("turns"), chat_format.trained_text(F.col("segments")).alias("trained"))
    line = lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from nine tenths of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = text_scores.score_texts(docs, docs.where(~held_out), os.path.join(tokenizer_folder(), "byte_bpe_50k.json"))
    return scores.withColumn("held_out", held_out)


def judged_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep every page by its address: rules first, then the words of host and path."""
    return url_filter.judge_addresses(_table(spark, data_dir, "pages"))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a sentence-piece tokenizer cut every document, and how usual the tokens are that end together."""
    files = (os.path.join(tokenizer_folder(), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = token_alignment.align_tokens(_table(spark, data_dir, "documents"), *files)
    groups = F.col("groups")
    n_groups = F.size("a_linked").cast("long").alias("n_groups")
    digest = F.when(groups == "", "").otherwise(F.sha2(groups, 256)).alias("groups_sha256")
    weighed = token_alignment.weigh_links(written(aligned.select("doc_id", "n_a", "n_b", n_groups, digest, "a_linked", "b_linked")))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix trie of conversations, one row per node, with a digest of those that end there."""
    paths = conversation_trie.trie_paths(conversation_trie.numbered_turns(turns), conversations)
    nodes = conversation_trie.conversation_trie(paths).join(conversation_trie.ending_digests(paths), conversation_trie.KEY, "left")
    digest = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", digest)
