"""Language identification by prediction by partial matching over bytes.

For each language a context tree of variable order holds how often each byte
followed the up to three bytes before it. A byte unseen in its longest known
context pays that context's escape probability and is coded in the next shorter
one, down to a uniform code. The counts are frozen after fitting, so a text's
code length in a language is the plain sum of its bytes' costs, and the language
that codes a text in the fewest bits is the prediction.

A byte's cost depends on it and the three bytes before it alone. The costs of
all such four-byte runs of the fitting texts are therefore worked out once for
all languages; runs never seen are priced when they are first met.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.subwords import SubwordEncoder
from tillscope.llm.words import LOWER, Chunk, HashIndex, mix, text_chunks

ORDER = 3
SAMPLE_DOCUMENTS = 400
"""Documents of each language that a model is fitted on, at most; they are read whole."""

UNDETERMINED = "und"


def _runs(data: np.ndarray, order: int) -> np.ndarray:
    """Each byte with the ``order`` bytes before it, as one integer; shorter at the start, where zeros stand in."""
    out = np.zeros(len(data), np.uint64)
    for back in range(order, -1, -1):
        out <<= np.uint64(8)
        if back:
            out[back:] |= data[:-back]
        else:
            out |= data
    return out


def _text_runs(chunk: Chunk) -> np.ndarray:
    """The four-byte runs of all texts of a chunk; a text's first bytes have shorter contexts."""
    runs = _runs(LOWER[chunk.data], ORDER)
    for back in range(ORDER):
        at = chunk.offsets[:-1][np.diff(chunk.offsets) > back] + back
        runs[at] &= np.uint64((1 << (8 * (back + 1))) - 1)
    return runs


class ContextTree:
    """Frozen byte counts of one language for all context orders, with escapes."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray):
        """Fit on how often each distinct four-byte run occurs; shorter runs are the ends of these."""
        self.orders = []
        for order in range(ORDER + 1):
            known, inverse = np.unique(runs & np.uint64((1 << (8 * (order + 1))) - 1), return_inverse=True)
            often = np.bincount(inverse, counts)
            contexts, inverse = np.unique(known >> np.uint64(8), return_inverse=True)
            total, distinct = np.bincount(inverse, often), np.bincount(inverse)
            self.orders.append((known, np.log2((total + distinct)[inverse] / often), contexts, np.log2((total + distinct) / distinct)))

    def bits(self, runs: np.ndarray) -> np.ndarray:
        """Code length of the last byte of each four-byte run after the other three."""
        out, open_ = np.zeros(len(runs)), np.arange(len(runs))
        for order in range(ORDER, -1, -1):
            known, cost, contexts, escape = self.orders[order]
            run = runs[open_] & np.uint64((1 << (8 * (order + 1))) - 1)
            at = np.minimum(np.searchsorted(known, run), len(known) - 1)
            hit = known[at] == run
            out[open_[hit]] += cost[at[hit]]
            open_, run = open_[~hit], run[~hit] >> np.uint64(8)
            at = np.minimum(np.searchsorted(contexts, run), len(contexts) - 1)
            seen = contexts[at] == run
            out[open_[seen]] += escape[at[seen]]
        out[open_] += 8.0
        return out


class LanguageModel:
    """One context tree per language, and the joint price list of four-byte runs."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        self.trees = [ContextTree(*counts[x]) for x in self.languages]
        if not counts:
            return
        runs = np.unique(np.concatenate([tree.orders[ORDER][0] for tree in self.trees]))
        self.runs, self.prices = runs, self._price(runs)
        self.index: HashIndex | None = None

    def _price(self, runs: np.ndarray) -> np.ndarray:
        return np.stack([tree.bits(runs) for tree in self.trees], 1).astype(np.float32)

    def bits(self, chunk: Chunk) -> np.ndarray:
        """Code length of each text of the chunk in each language."""
        if self.index is None:
            self.index = HashIndex.of(mix(self.runs))
        runs = _text_runs(chunk)
        found = self.index.find(mix(runs))
        costs = self.prices[found]
        new = np.flatnonzero(found < 0)
        if len(new):
            distinct, inverse = np.unique(runs[new], return_inverse=True)
            costs[new] = self._price(distinct)[inverse]
        out = np.zeros((chunk.rows, len(self.languages)))
        full = np.flatnonzero(np.diff(chunk.offsets))
        if len(full):
            out[full] = np.add.reduceat(costs, chunk.offsets[:-1][full], axis=0, dtype=np.float64)
        return out


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id") -> LanguageModel:
    """Fit one context tree per value of ``lang`` on a bounded sample of the labelled rows.

    At most ``SAMPLE_DOCUMENTS`` documents of each language are chosen by a hash of
    their id. Their whole texts are counted where they lie, and the driver receives the
    counts of distinct four-byte runs. Rows without a language, and languages without a
    text, are left out. Without any the model knows no language.
    """
    rows = labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    names = sorted(r[0] for r in rows.select(lang).distinct().collect())
    turn = rows.select(F.col(doc_id).alias("picked"), F.col(lang).alias("picked_lang"), F.xxhash64(doc_id).alias("turn"))
    picks = [turn.where(F.col("picked_lang") == x).orderBy("turn", "picked").limit(SAMPLE_DOCUMENTS) for x in names]
    if not picks:
        return LanguageModel({})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                runs = _text_runs(chunk)
                number = pc.index_in(batch.column(0).slice(chunk.first, chunk.rows), pa.array(names)).to_numpy()
                language = np.repeat(number, np.diff(chunk.offsets))
                for i, name in enumerate(names):
                    distinct, n = np.unique(runs[language == i], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(distinct), pa.string()), pa.array(distinct.astype(np.int64)), pa.array(n)], ["lang", "run", "n"])

    chosen = F.broadcast(reduce(DataFrame.unionByName, picks))
    sample = rows.join(chosen, F.col(doc_id).eqNullSafe(F.col("picked")) & (F.col(lang) == F.col("picked_lang"))).select("picked_lang", F.col(text).cast("string"))
    found = sample.mapInArrow(count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n")).toPandas()
    return LanguageModel({name: (part["run"].to_numpy().astype(np.uint64), part["n"].to_numpy()) for name, part in found.groupby("lang")})


def identify_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Predicted language of every document from its whole text: doc_id, lang_pred, score, bits_per_byte.

    ``score`` is the posterior share of the best language when all are equally
    likely beforehand and evidence counts per hundred bytes at most, so it stays
    comparable between long and short texts. ``bits_per_byte`` is the best code
    length. A null text and one without a letter get ``und``, score 0 and null bits,
    and so does every text when the model knows no language. Repeated rows are each
    reported; other columns are ignored.
    """
    if not model.languages:
        unknown = [F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits_per_byte")]
        return docs.select(F.col(doc_id).cast("long").alias("doc_id"), *unknown)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        SubwordEncoder.release()  # earlier jobs may have left theirs in the worker
        fitted = shared.value
        names = np.array(fitted.languages, dtype=object)
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                bits, size = fitted.bits(chunk), np.diff(chunk.offsets)
                best = bits.argmin(1)
                least = bits[np.arange(len(best)), best]
                gap = (bits - least[:, None]) * np.minimum(1, 100 / np.maximum(size, 1))[:, None]
                texts = batch.column(1).slice(chunk.first, chunk.rows)
                letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(chunk.first, chunk.rows),
                        pa.array(np.where(letters, names[best], UNDETERMINED), pa.string()),
                        pa.array(np.where(letters, 1 / np.exp2(-gap).sum(1), 0.0)),
                        pa.array(least / np.maximum(size, 1), mask=~letters),
                    ],
                    ["doc_id", "lang_pred", "score", "bits_per_byte"],
                )

    columns = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string"))
    return columns.mapInArrow(identify, "doc_id long, lang_pred string, score double, bits_per_byte double")
