"""Language-model scores of whole documents.

Two models score every text. The base is a smoothed count of words over all
training documents. The other predicts each subword id from those before it: how
often it followed the id before it in all training documents is mixed with what a
causal self-attention model says (:mod:`tillscope.llm.attention`). The fewer
different ids followed the one before, the more the counts weigh (Witten-Bell
smoothing). The attention network starts from a few documents and then learns from
every training text: each task trains it on its own texts, and the parameters are
averaged by the number of ids they were learned from.

Counting and scoring run in tasks over the texts where they lie. The most frequent
words and pairs of ids are looked up in tables of fixed size that every task has;
only the rest are joined with the full counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.attention import AttentionModel, Units
from tillscope.llm.storage import written
from tillscope.llm.subwords import SubwordEncoder
from tillscope.llm.words import NOT_SPACE, Chunk, HashIndex, mix, split_words, text_chunks

SAMPLE_DOCUMENTS = 1_500
"""Training documents that the attention network starts from, at most, before it learns from all."""

FREQUENT_WORDS = 500_000
"""Words whose counts are sent to all tasks, at most (about 12 MB)."""

FREQUENT_PAIRS = 1_000_000
"""Pairs of ids whose counts are sent to all tasks, at most (about 16 MB)."""

HELD_KEYS = 1 << 22
"""Keys that a task holds before it adds up their counts."""

WORD, SUBWORD, TEXT, PAIR = 0, 1, 2, 3
SMOOTHING = 0.1


def _counted(kind: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind), pa.int32()), pa.array(keys.astype(np.int64)), pa.array(counts)], ["kind", "key", "n"])


class _Tally:
    """Counts of the keys of one kind in a task, given out whenever too many are distinct to be held."""

    def __init__(self, kind: int):
        self.kind, self.keys, self.counts, self.size = kind, [], [], 0

    def add(self, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        found, n = np.unique(keys, return_counts=True)
        self.keys.append(found)
        self.counts.append(n)
        self.size += len(found)
        if self.size > HELD_KEYS:
            summed = self.summed()
            if len(summed[0]) > HELD_KEYS // 2:
                yield _counted(self.kind, *summed)
                summed = summed[0][:0], summed[1][:0]
            self.keys, self.counts, self.size = [summed[0]], [summed[1]], len(summed[0])

    def summed(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.keys:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        distinct, inverse = np.unique(np.concatenate(self.keys), return_inverse=True)
        return distinct, np.bincount(inverse, np.concatenate(self.counts), len(distinct)).astype(np.int64)


def corpus_counts(docs: DataFrame, tokenizer: str, text: str) -> DataFrame:
    """Counts of words (by fingerprint), of subword ids, of pairs of neighbouring ids and of texts: columns kind, key, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SubwordEncoder.of(tokenizer)
        subwords, texts = np.zeros(encoder.tokenizer.get_vocab_size(), np.int64), 0
        words, pairs = _Tally(WORD), _Tally(PAIR)
        for batch in batches:
            texts += batch.num_rows
            for chunk in text_chunks(batch.column(0)):
                inputs, targets, _, _ = _stream(encoder, chunk)
                subwords += np.bincount(targets, minlength=len(subwords))
                yield from pairs.add(_pair_keys(inputs, targets, len(subwords)))
                yield from words.add(split_words(chunk, NOT_SPACE).hashes)
        for tally in (words, pairs):
            yield _counted(tally.kind, *tally.summed())
        yield _counted(SUBWORD, np.flatnonzero(subwords), subwords[subwords > 0])
        yield _counted(TEXT, np.zeros(1, np.int64), np.array([texts]))

    rows = docs.select(F.col(text).cast("string")).mapInArrow(count, "kind int, key long, n long")
    return written(rows.groupBy("kind", "key").agg(F.sum("n").alias("n")))


def _pair_keys(inputs: np.ndarray, targets: np.ndarray, vocabulary: int) -> np.ndarray:
    return inputs.astype(np.uint64) * np.uint64(vocabulary) + targets.astype(np.uint64)


def _stream(encoder: SubwordEncoder, chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, targets and text numbers of the chunk's texts laid end to end, and where each begins."""
    ids, counts = encoder.encode(chunk)
    end = encoder.tokenizer.get_vocab_size() - 1
    targets = np.insert(ids, np.cumsum(counts), end)
    starts = np.cumsum(counts + 1) - counts - 1
    inputs = np.roll(targets, 1)
    inputs[starts] = end
    return inputs, targets, np.repeat(np.arange(chunk.rows), counts + 1), starts


def fit_attention(docs: DataFrame, counts: DataFrame, tokenizer: str, doc_id: str, text: str) -> tuple[Units, AttentionModel]:
    """Units from the corpus counts, and a network trained on all texts.

    It starts from whole texts chosen by a hash of their ids, whose units are all that
    reaches the driver of any text, so that every task improves the same network.
    """
    encoder = SubwordEncoder.of(tokenizer)
    size = encoder.tokenizer.get_vocab_size()
    found = counts.where(F.col("kind") == SUBWORD).select("key", "n").toArrow()
    total = np.zeros(size)
    total[found["key"].to_numpy()] = found["n"].to_numpy()
    units = Units([encoder.tokenizer.id_to_token(i) or "" for i in range(size)], total)
    unit_of = units.of

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                _, targets, _, starts = _stream(SubwordEncoder.of(tokenizer), chunk)
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in np.split(unit_of[targets], starts[1:])], pa.binary())], ["units"])

    picked = F.broadcast(docs.select(F.col(doc_id).alias("picked")).orderBy(F.xxhash64(doc_id), "picked").limit(SAMPLE_DOCUMENTS))
    sample = docs.join(picked, F.col(doc_id) == F.col("picked")).select(F.col(text).cast("string")).mapInArrow(encode, "units binary").orderBy("units").toArrow()["units"]
    texts = [np.frombuffer(x.as_py(), unit_of.dtype) for x in sample] or [unit_of[-1:]]
    inputs = np.concatenate([np.roll(x, 1) for x in texts])  # every text ends with the end, which also stands before it
    first = AttentionModel().fit(inputs, np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(x) for x in texts]))
    return units, _learned_everywhere(docs.select(F.col(text).cast("string")), units, first, tokenizer)


def _learned_everywhere(texts: DataFrame, units: Units, first: AttentionModel, tokenizer: str) -> AttentionModel:
    """The network after every task has trained it on its texts, with the parameters averaged."""
    shared = texts.sparkSession.sparkContext.broadcast((units.of, first))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit_of, model = shared.value
        model, encoder, learned = deepcopy(model), SubwordEncoder.of(tokenizer), 0
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                inputs, targets, owner, _ = _stream(encoder, chunk)
                model.learn(unit_of[inputs], unit_of[targets], owner)
                learned += len(targets)
        if learned:
            values = np.concatenate([x.ravel() for x in model.p.values()]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values * learned), pa.array(np.full(len(values), learned))], ["place", "value", "n"])

    found = written(texts.mapInArrow(learn, "place long, value double, n long").groupBy("place").agg((F.sum("value") / F.sum("n")).alias("value"))).orderBy("place").toArrow()
    if len(found):
        ends = np.cumsum([x.size for x in first.p.values()])
        values = np.split(found["value"].to_numpy().astype(np.float32), ends[:-1])
        first.p = {name: x.reshape(old.shape) for (name, old), x in zip(first.p.items(), values, strict=True)}
    return first


def _frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of the most frequent ones, as many as fit with all of equal count."""
    sizes = sorted(counts.groupBy("n").agg(F.count("*").alias("keys")).collect(), key=lambda r: -r.n)
    fits = np.cumsum([r["keys"] for r in sizes]) <= most
    if not fits.any():
        return np.zeros(0, np.uint64), np.zeros(0)
    found = counts.where(F.col("n") >= sizes[int(fits.sum()) - 1].n).select("key", "n").toArrow()
    return found["key"].to_numpy().view(np.uint64), found["n"].to_numpy()


def _followers(pairs: DataFrame, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """By id, how many different ids followed it, at least 1, and the log of that plus how often any did."""
    found = pairs.groupBy(F.floor(F.col("key") / vocabulary).alias("id")).agg(F.count("*").alias("different"), F.sum("n").alias("n")).toArrow()
    different, total = np.ones(vocabulary), np.ones(vocabulary)
    at = found["id"].to_numpy()
    different[at] = found["different"].to_numpy()
    total[at] = different[at] + found["n"].to_numpy()
    return different, np.log(total)


def score_texts(docs: DataFrame, training: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Tokens of the base are the words between ASCII white space, lower-cased in A-Z,
    and one end of text. ``n_known`` of them occur in training. Both scores are
    log10 probabilities of the text with its end. A null text is empty: its end
    alone is scored. Ids must be distinct and not null; other columns are ignored.
    """
    counts = corpus_counts(training, tokenizer, text)
    words, pairs = (counts.where(F.col("kind") == kind) for kind in (WORD, PAIR))
    ids = SubwordEncoder.of(tokenizer).tokenizer.get_vocab_size()
    texts = counts.where(F.col("kind") == TEXT).agg(F.sum("n")).first()[0] or 0
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    tokens, vocabulary = size.tokens + texts, size.words + (texts > 0)
    shared = docs.sparkSession.sparkContext.broadcast(
        (_frequent(words, FREQUENT_WORDS), _frequent(pairs, FREQUENT_PAIRS), _followers(pairs, ids), fit_attention(training, counts, tokenizer, doc_id, text))
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (keys, often), (pair_keys, pair_counts), (different, log_total), (units, model) = shared.value
        index, pair_index, encoder = HashIndex.of(keys), HashIndex.of(mix(pair_keys)), SubwordEncoder.of(tokenizer)
        pair_counts = np.append(pair_counts, 0)  # the last is for pairs that are not in the table
        logs = np.append(np.log10(often + SMOOTHING), 0.0)  # the last is for words that are not in the table
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                found = split_words(chunk, NOT_SPACE)
                at = index.find(found.hashes)
                row = np.repeat(np.arange(chunk.rows), found.counts)
                rare = at < 0
                ends = np.append(0, np.cumsum(np.bincount(row[rare], minlength=chunk.rows)))
                inputs, targets, owner, starts = _stream(encoder, chunk)
                logp = model.log_probabilities(units.of[inputs], units.of[targets], owner) + units.log_within[targets]
                share = different[inputs] * np.exp(logp.astype(np.float64))
                pair = _pair_keys(inputs, targets, ids)
                pair_at = pair_index.find(mix(pair))
                open_ = pair_at < 0
                logp = np.where(open_, 0.0, np.log(pair_counts[pair_at] + share)) - log_total[inputs]
                open_ends = np.append(0, np.cumsum(np.bincount(owner[open_], minlength=chunk.rows)))
                open_pairs = pa.StructArray.from_arrays([pa.array(pair[open_].view(np.int64)), pa.array(share[open_])], ["key", "share"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(chunk.first, chunk.rows),
                        pa.array(found.counts + 1),
                        pa.array(np.bincount(row[~rare], minlength=chunk.rows)),
                        pa.array(np.bincount(row, logs[at], chunk.rows)),
                        pa.array(np.add.reduceat(logp, starts) / np.log(10)),
                        pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(found.hashes[rare].view(np.int64))),
                        pa.ListArray.from_arrays(pa.array(open_ends.astype(np.int32)), open_pairs),
                    ],
                    ["doc_id", "n_tokens", "known", "logs", "score", "rare", "pairs"],
                )

    columns = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string"))
    scored = written(columns.mapInArrow(score, "doc_id long, n_tokens long, known long, logs double, score double, rare array<long>, pairs array<struct<key:long,share:double>>"))
    rare = scored.select("doc_id", F.explode("rare").alias("key")).join(words.select("key", "n"), "key", "left")
    n = F.coalesce("n", F.lit(0))
    looked_up = rare.groupBy("doc_id").agg(F.count("n").alias("rare_known"), F.sum(F.log10(n + SMOOTHING)).alias("rare_logs"))
    open_pairs = scored.select("doc_id", F.inline("pairs")).join(pairs.select("key", "n"), "key", "left")
    mixed = open_pairs.groupBy("doc_id").agg(F.sum(F.log10(n + F.col("share"))).alias("pair_logs"))
    end_log = float(np.log10(texts + SMOOTHING))
    norm = float(np.log10(tokens + SMOOTHING * (vocabulary + 1)))
    return scored.join(looked_up, "doc_id", "left").join(mixed, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + end_log - F.col("n_tokens") * norm).alias("base_score"),
        (F.col("score") + F.coalesce("pair_logs", F.lit(0.0))).alias("score"),
    )
