"""Benchmark decontamination: windows of test items looked up in every training text.

Every run of ``window`` consecutive words of an item is hashed into a set that is
sent to the tasks, which slide over the words of all documents. A hash hit is
confirmed on the words themselves. Benchmarks are small next to a corpus; one
whose windows exceed ``WINDOWS_AT_ONCE`` is taken in several passes of that size,
so what a task holds is bounded for any benchmark.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.words import ALPHANUMERIC, LOWER, Chunk, HashIndex, plain_words, run_hashes, split_words, text_chunks

WINDOW_WORDS = 10
WINDOWS_AT_ONCE = 1_000_000

_SPAN = pa.struct([("first", pa.int64()), ("end", pa.int64())])
_HITS = "doc_id long, n_words long, spans array<struct<first:long, end:long>>, items array<string>"


class WindowSet:
    """Windows of some benchmark items by length, with the items that have each."""

    def __init__(self, windows: dict[tuple[str, ...], set[str]]):
        by_length = defaultdict(list)
        for words in windows:
            by_length[len(words)].append(words)
        self.lengths = {}
        for n, runs in by_length.items():
            hashes = np.array([run_hashes(split_words(next(text_chunks(pa.array([" ".join(run)]))), ALPHANUMERIC).hashes, n)[0] for run in runs], np.uint64)
            keys, first = np.unique(hashes, return_index=True)
            self.lengths[n] = (HashIndex.of(keys), [(" ".join(runs[i]).encode(), sorted(windows[runs[i]])) for i in first])


def _window_sets(items: DataFrame, item_id: str, text: str, window: int, at_once: int) -> Iterator[WindowSet]:
    """The items' windows in sets of about ``at_once``, read item by item."""
    windows: dict[tuple[str, ...], set[str]] = {}
    for item, passage in items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.col(text).cast("string")).toLocalIterator():
        words = [w for w in plain_words(passage, ALPHANUMERIC) if w]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(tuple(words[i : i + window]), set()).add(item)
        if len(windows) >= at_once:
            yield WindowSet(windows)
            windows = {}
    yield WindowSet(windows)


def _chunk_hits(chunk: Chunk, ids: pa.Array, sought: WindowSet) -> pa.RecordBatch:
    words = split_words(chunk, ALPHANUMERIC)
    cover, items = np.zeros(len(words.hashes) + 1, np.int64), defaultdict(set)
    lower = None
    for n, (index, runs) in sought.lengths.items():
        found = index.find(run_hashes(words.hashes, n))
        at = np.flatnonzero(found >= 0)
        rows = np.searchsorted(words.first, at, "right") - 1
        for place, row in zip(at.tolist(), rows.tolist(), strict=True):
            if place + n > words.first[row + 1]:
                continue
            lower = LOWER[chunk.data].tobytes() if lower is None else lower
            run, owners = runs[found[place]]
            if b" ".join(lower[words.starts[i] : words.ends[i]] for i in range(place, place + n)) == run:
                cover[place] += 1
                cover[place + n] -= 1
                items[row].update(owners)
    spans = [[] for _ in range(chunk.rows)]
    covered = np.cumsum(cover) > 0
    for row in items:
        start, end = int(words.first[row]), int(words.first[row + 1])
        edges = np.flatnonzero(np.diff(covered[start:end].astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
        spans[row] = [{"first": a, "end": b} for a, b in edges.tolist()]
    return pa.RecordBatch.from_arrays([ids, pa.array(words.counts, pa.int64()), pa.array(spans, pa.list_(_SPAN)), pa.array([sorted(items.get(r, ())) for r in range(chunk.rows)], pa.list_(pa.string()))], ["doc_id", "n_words", "spans", "items"])


def benchmark_hits(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, at_once: int = WINDOWS_AT_ONCE, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items, items, spans (word positions) and contaminated.

    A word is hit when it lies in any occurrence of a window. An item shorter than
    a window is one window as a whole; null and wordless items and texts match
    nothing. Rows that share an id are reported as one. Other columns are ignored.
    """
    columns = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string"))

    def scanned(sought: WindowSet) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(sought)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in text_chunks(batch.column(1)):
                    yield _chunk_hits(chunk, batch.column(0).slice(chunk.first, chunk.rows), shared.value)

        return columns.mapInArrow(scan, _HITS)

    passes = reduce(DataFrame.unionByName, [scanned(x) for x in _window_sets(items, item_id, item_text, window, at_once)])
    merged = passes.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    seen = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    hit = F.aggregate("spans", seen, lambda a, x: F.struct((a.n + F.greatest(F.lit(0), x.end - F.greatest(a.end, x.first))).alias("n"), F.greatest(a.end, x.end).alias("end")), lambda a: a.n)
    return merged.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), "items", "spans", (F.size("spans") > 0).alias("contaminated"))
