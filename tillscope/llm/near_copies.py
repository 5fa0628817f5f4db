"""Near copies by an exact Jaccard join on word shingles, without emitting all pairs.

Shingles are ordered by how many texts share them, rare ones first. Two
sets that are similar enough must then share one of the first few shingles of
each (prefix filter), be of similar size (length filter), and have enough
shingles left from the shared one on (positional filter). Counts of the shingles
in 256 ranges bound the overlap of what is left once more (suffix filter). Pairs
that pass are compared in full, once each.

Documents with equal sets are taken together first. Where many sets meet at one
shingle, a few of them are held against all others, links are merged into
components, and only sets that are still apart are compared further. A group of
a thousand near copies thus costs about a thousand comparisons, and no link
between different texts is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.components import components
from tillscope.llm.storage import written
from tillscope.llm.subwords import SubwordEncoder
from tillscope.llm.words import NOT_SPACE, mix, run_hashes, split_words, text_chunks

ORDER_BITS = 1 << 27
"""Bits that mark frequent shingles. Collisions change the order of shingles, never the result."""

FREQUENT_SHINGLES = 1 << 23
"""Most shingles that are marked, the most frequent ones, so few bits collide."""

BLOCK_SHINGLES = 1 << 22
"""Repeats are counted among so many shingles of a task at a time."""

FILTER_BITS = 1 << 23
"""Bits of the filter that keeps texts without a candidate from being shingled twice."""

SUFFIX_RANGES = 256

PART_ROWS = 512
"""Texts whose sets a task holds at a time."""


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(0, batch.num_rows, PART_ROWS):
            yield batch.slice(row, PART_ROWS)


def _shingles(text_column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and shingle fingerprints, with repeats, of every text; a shorter text is one shingle."""
    for chunk in text_chunks(text_column):
        words = split_words(chunk, NOT_SPACE)
        runs = run_hashes(words.hashes, size)
        for row, (start, end) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
            yield chunk.first + row, runs[start : end - size + 1] if end - start >= size else run_hashes(words.hashes[start:end], max(1, end - start))


def frequent_shingles(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """Bits of the shingles that different texts share most, told by their fingerprints' top bits.

    Every task counts in how many of its texts a shingle occurs, leaving out exact
    copies; the counts above one are added up over all tasks.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        SubwordEncoder.release()  # earlier jobs may have left theirs in the worker
        block, filled, texts = np.empty(BLOCK_SHINGLES, np.uint64), 0, set()
        for batch in batches:
            for _, shingles in _shingles(batch.column(0), size):
                mark = (len(shingles), int(shingles.sum(dtype=np.uint64)))
                if mark in texts:
                    continue
                texts.add(mark)
                left = np.unique(shingles)
                while len(left):
                    part, left = left[: len(block) - filled], left[len(block) - filled :]
                    block[filled : filled + len(part)] = part
                    filled += len(part)
                    if filled == len(block):
                        yield _repeated(block)
                        filled = 0
                        texts.clear()
        yield _repeated(block[:filled])

    counts = written(docs.select(F.col(text).cast("string")).mapInArrow(count, "slot int, n int").groupBy("slot").agg(F.sum("n").alias("n")))
    sizes = counts.groupBy("n").agg(F.count("*").alias("slots")).orderBy(F.desc("n")).toArrow()
    fits = int((np.cumsum(sizes["slots"].to_numpy()) <= FREQUENT_SHINGLES).sum())
    least = sizes["n"][fits - 1].as_py() if fits else 1 << 62
    word = F.shiftright("slot", 5)
    words = counts.where(F.col("n") >= least).groupBy(word.alias("word")).agg(F.expr("bit_or(shiftleft(1, slot & 31))").alias("bits")).toArrow()
    marks = np.zeros(ORDER_BITS // 32, np.uint32)
    marks[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint32)
    return marks


def _repeated(shingles: np.ndarray) -> pa.RecordBatch:
    """The shingles that occur several times, by their slot, with their number; sorts the array in place."""
    shingles.sort()
    again = shingles[1:] == shingles[:-1]
    first, last = np.flatnonzero(np.diff(again, prepend=False, append=False)).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(_slot(shingles[first]).astype(np.int32)), pa.array((last - first + 1).astype(np.int32))], ["slot", "n"])


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(65 - ORDER_BITS.bit_length())).astype(np.int64)


def _ordered_set(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Distinct shingles as 63-bit integers, those that many texts share last."""
    slot = _slot(shingles)
    last = (frequent[slot >> 5] >> (slot & 31).astype(np.uint32)) & np.uint32(1)
    return np.unique((last.astype(np.uint64) << np.uint64(62)) | (shingles & np.uint64((1 << 62) - 1)))


def shingle_sets(docs: DataFrame, frequent: Broadcast, text: str, doc_id: str, size: int, percent: int) -> DataFrame:
    """Per document the size, a 128-bit signature and the prefix of its shingle set."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            sizes, first, second, prefixes = [], [], [], []
            for _, shingles in _shingles(batch.column(1), size):
                ranked = _ordered_set(shingles, frequent.value)
                n = len(ranked)
                sizes.append(n)
                first.append(int(mix(ranked).sum(dtype=np.uint64).view(np.int64)))
                second.append(int(mix(ranked ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64)))
                prefixes.append(ranked[: n - -(-percent * n // 100) + 1].view(np.int64) if n else ranked.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()), pa.array(prefixes, pa.list_(pa.int64()))], ["doc_id", "n", "mark1", "mark2", "prefix"])

    columns = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string"))
    return columns.mapInArrow(profile, "doc_id long, n long, mark1 long, mark2 long, prefix array<long>")


def _full_sets(docs: DataFrame, wanted: DataFrame, frequent: Broadcast, text: str, doc_id: str, size: int) -> DataFrame:
    """Whole shingle sets, and their counts by range, of the documents listed in ``wanted`` (column node)."""
    wanted = written(wanted)
    bit = F.pmod(F.xxhash64(F.col(doc_id).cast("long")), F.lit(FILTER_BITS))
    bits = wanted.select(F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS)).alias("bit")).distinct().toArrow()["bit"].to_numpy()
    passed = np.zeros(FILTER_BITS // 8, np.uint8)
    np.bitwise_or.at(passed, bits >> 3, (1 << (bits & 7)).astype(np.uint8))
    shared = docs.sparkSession.sparkContext.broadcast(passed)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            at = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((shared.value[at >> 3] >> (at & 7)) & 1 == 1))
            sets = [_ordered_set(shingles, frequent.value) for _, shingles in _shingles(batch.column(1), size)]
            ranges = [np.bincount((mix(x) >> np.uint64(56)).astype(np.int64), minlength=SUFFIX_RANGES).astype(np.int32) for x in sets]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64())), pa.array(ranges, pa.list_(pa.int32()))], ["node", "shingles", "ranges"])

    found = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string"), bit).mapInArrow(expand, "node long, shingles array<long>, ranges array<int>")
    return written(found.join(wanted, "node", "left_semi"))


def _with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """The pairs with this column of both sets, as left and right; only sets that are in a pair move."""
    left, right = (pairs.join(sets.select(F.col("node").alias(end), F.col(column).alias(name)), end) for end, name in (("a", "left"), ("b", "right")))
    return left.join(right, ["a", "b"])


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the threshold: first by their counts in ranges, then in full."""
    summed = lambda counts: F.aggregate(counts, F.lit(0).cast("long"), lambda x, y: x + y)
    shared = summed(F.zip_with("left", "right", lambda x, y: F.least(x, y)))
    total = summed("left") + summed("right")
    possible = written(_with_both(pairs, sets, "ranges").where((100 + percent) * shared >= percent * total).select("a", "b"))
    overlap = F.size(F.array_intersect("left", "right"))
    return _with_both(possible, sets, "shingles").where((100 + percent) * overlap >= percent * (F.size("left") + F.size("right"))).select("a", "b")


def _of_similar_size(members: DataFrame, percent: int) -> DataFrame:
    """Part the sets at each shingle by size, and leave out those without another of similar size.

    Size classes grow by the threshold's ratio and each set is in two neighbouring
    ones, so any two sets that the length filter lets pass share a class.
    """
    size_class = F.floor(F.log("n") / F.log(F.lit(100 / percent)) if percent < 100 else F.col("n"))
    parts = written(members.withColumn("size_class", F.explode(F.array(size_class, size_class + 1))).withColumn("shingle", F.xxhash64("shingle", "size_class")).drop("size_class"))
    shared = parts.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1").select("shingle")
    return parts.join(shared, "shingle", "left_semi")


def _labels(members: DataFrame, full_sets: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame | None:
    """The components of all similar sets, given where each set (node) stands at its prefix shingles.

    In every step a few sets at each shingle, those with the lowest ids, are held
    against all others there that are not yet in their component, and are then done
    with. ``full_sets`` gives the whole sets of some nodes. None without any link.
    """
    sets, links, labels, pivots_each = None, [], None, 1
    members = written(members.withColumn("label", F.col("node")))
    while not members.isEmpty():
        parts = members.withColumn("part", F.pmod(F.xxhash64("node"), F.lit(pivots_each)))
        pivots = parts.groupBy("shingle", "part").agg(F.min(F.struct("node", "n", "place", "label")).alias("p"))
        pivots = pivots.select("shingle", *[F.col(f"p.{c}").alias(f"p_{c}") for c in ("node", "n", "place", "label")])
        left = F.least(F.col("n") - F.col("place"), F.col("p_n") - F.col("p_place"))
        near = (F.col("label") != F.col("p_label")) & (100 * F.least("n", "p_n") >= percent * F.greatest("n", "p_n")) & ((100 + percent) * left >= percent * (F.col("n") + F.col("p_n")))
        met = members.join(pivots, "shingle").where(near)
        pairs = written(met.select(F.least("node", "p_node").alias("a"), F.greatest("node", "p_node").alias("b")).distinct())
        if not pairs.isEmpty():
            nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
            new = full_sets(nodes if sets is None else nodes.join(sets, "node", "left_anti"))
            sets = new if sets is None else sets.union(new)
            found = written(_similar(pairs, sets, percent))
            if not found.isEmpty():
                links.append(found)
                labels = components(reduce(DataFrame.union, links))
        rest = parts.join(parts.groupBy("shingle", "part").agg(F.min("node").alias("pivot")), ["shingle", "part"]).where("node > pivot").drop("part", "pivot")
        if labels is not None:
            rest = rest.drop("label").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        apart = rest.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("shingle")
        members = written(rest.join(apart, "shingle", "left_semi").select("shingle", "node", "n", "place", "label"))
        pivots_each *= 16
    return labels


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest id reachable by links.

    Words are lower-cased in A-Z and parted by ASCII white space; a text of fewer
    words than a shingle is one shingle. Two documents link when their sets'
    Jaccard similarity is at least ``percent`` hundredths. A null or wordless text
    has no shingles and links with nothing. Ids must be distinct and not null;
    other columns are ignored.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, text, shingle_words))
    profiles = written(shingle_sets(docs, frequent, text, doc_id, shingle_words, percent))
    marks = ["mark1", "mark2", "n"]
    groups = written(profiles.where("n > 0").groupBy(*marks).agg(F.min("doc_id").alias("node")))
    prefixes = profiles.join(groups.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    places = prefixes.select(F.col("doc_id").alias("node"), "n", F.posexplode("prefix").alias("place", "shingle"))
    common = places.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1").select("shingle")
    members = _of_similar_size(places.join(common, "shingle"), percent)
    labels = _labels(members, lambda nodes: _full_sets(docs, nodes, frequent, text, doc_id, shingle_words), percent)
    named = groups
    if labels is not None:
        named = groups.join(labels, "node", "left").withColumn("node", F.coalesce("label", "node"))
    return profiles.select("doc_id", *marks).join(named.select(*marks, "node"), marks, "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("node", "doc_id").alias("component_id"))
