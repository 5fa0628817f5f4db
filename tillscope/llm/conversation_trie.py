"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node stands for the first turns of one or more conversations, and its identity is
two 64-bit sums over these turns and their places. Nodes, members and children are
counted by Spark on rows that hold such identities in place of texts.

Totals over subtrees are worked out by time-forward processing. Sorted by reverse
level order, every node comes before its parent and sends it its totals through a
priority queue, which spills to the task's temporary files. The trie is cut into
shards for that. A node with over a thousandth of all conversations is heavy; the
subtrees below heavy nodes are light enough for one task each. Heavy nodes, at most a
thousand on a level, come last and take up the totals of the shards' roots. A node of
a single conversation needs no such work: below it lie one leaf and nothing to save.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.llm.storage import written

SHARDS = 1_000
HELD_MESSAGES = 200_000
"""Totals on their way to parents that a task holds in memory."""

KEY = ["depth", "k1", "k2"]
PARENT = ["parent_depth", "p1", "p2"]


def _carried(rows: DataFrame, total: Column, join: Column) -> DataFrame:
    """Add ``carry`` to rows in ranges (``part``): what ``total`` comes to over the same conversation's earlier ranges.

    Only conversations that go on from one range to the next have one, so there are
    fewer than ranges and the list can be broadcast.
    """
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("conv_id", "part").agg(total.alias("value")).withColumn("carry", join.over(earlier)).where("carry is not null")
    return rows.join(F.broadcast(sums.drop("value")), ["conv_id", "part"], "left").withColumn("carry", F.coalesce("carry", F.lit(0)))


def numbered_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Turns with their place in the conversation, from 1: conv_id, place, role, text and part.

    They are ordered by ``turn``, nulls first, then by role and text. A null role or
    text becomes empty, and turns without a conversation are left out. The table is
    sorted as a whole and cut into ranges, so a conversation of any length is numbered
    by many tasks; ``part`` is the range.
    """
    given = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text")))
    )
    order = ["turn", "role", F.substring("text", 1, 64), F.xxhash64("text"), "spread"]
    ranges = given.withColumn("spread", F.monotonically_increasing_id()).repartitionByRange("conv_id", *order)
    ranged = written(ranges.withColumn("part", F.spark_partition_id()))
    local = ranged.withColumn("at", F.row_number().over(Window.partitionBy("part", "conv_id").orderBy(*order)))
    place = (F.col("at") + F.col("carry")).alias("place")
    return _carried(local, F.count(F.lit(1)), F.sum("value")).select("conv_id", place, "role", "text", "part")


def trie_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes on each conversation's path, from the root on: conv_id, key, parent's key, bytes of the last text.

    ``turns`` are those of :func:`numbered_turns`; ``conversations`` may name further
    ones that have none (conv_id).
    """
    own = [F.xxhash64(F.lit(seed), "place", "role", "text").alias(f"own{seed}") for seed in (1, 2)]
    rows = written(turns.select("conv_id", "part", F.col("place").cast("long").alias("depth"), *own, F.octet_length("text").cast("long").alias("bytes")))
    running = Window.partitionBy("part", "conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    for seed in (1, 2):
        summed = _carried(rows.withColumn(f"k{seed}", F.bit_xor(f"own{seed}").over(running)), F.bit_xor(f"own{seed}"), F.bit_xor("value"))
        rows = summed.withColumn(f"k{seed}", F.col(f"k{seed}").bitwiseXOR(F.col("carry"))).drop("carry")
    parent = [(F.col("depth") - 1).alias("parent_depth"), *(F.col(f"k{s}").bitwiseXOR(F.col(f"own{s}")).alias(f"p{s}") for s in (1, 2))]
    everyone = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id").where("conv_id is not null"))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = everyone.distinct().select("conv_id", *(zero.alias(c) for c in KEY), *(none.alias(c) for c in PARENT), zero.alias("bytes"))
    return written(rows.select("conv_id", *KEY, *parent, "bytes").union(roots))


class _Messages:
    """Totals sent to nodes, taken out in the nodes' order; what does not fit in memory lies in sorted runs on disk."""

    def __init__(self, held: int):
        self.held, self.heap, self.in_memory, self.runs = held, [], 0, []

    def send(self, key: tuple, leaves: int, saved: int) -> None:
        heapq.heappush(self.heap, (key, leaves, saved, -1))
        self.in_memory += 1
        if self.in_memory > self.held:
            self._spill()

    def _spill(self) -> None:
        run = tempfile.TemporaryFile()
        for message in sorted(m for m in self.heap if m[3] < 0):
            pickle.dump(message[:3], run)
        run.seek(0)
        self.heap = [m for m in self.heap if m[3] >= 0]
        heapq.heapify(self.heap)
        self.runs.append(run)
        self.in_memory = 0
        self._next_of(len(self.runs) - 1)

    def _next_of(self, run: int) -> None:
        try:
            heapq.heappush(self.heap, (*pickle.load(self.runs[run]), run))
        except EOFError:
            self.runs[run].close()

    def received(self, key: tuple) -> tuple[int, int]:
        """All that was sent to this node, added up."""
        leaves = saved = 0
        while self.heap and self.heap[0][0] <= key:
            _, more_leaves, more_saved, run = heapq.heappop(self.heap)
            leaves, saved = leaves + more_leaves, saved + more_saved
            if run < 0:
                self.in_memory -= 1
            else:
                self._next_of(run)
        return leaves, saved


def _subtree_totals(nodes: DataFrame, held: int = HELD_MESSAGES) -> DataFrame:
    """Totals of every node from its own and its descendants' in the same partition: key, parent's key, leaves, saved, is_top.

    ``nodes`` are sorted by falling depth, then key, within each partition.
    """

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        messages = _Messages(held)
        for batch in batches:
            leaves, saved = [], []
            columns = (batch[c].to_pylist() for c in (*KEY, *PARENT, "leaves", "saved", "is_top"))
            for depth, k1, k2, parent_depth, p1, p2, own_leaves, own_saved, is_top in zip(*columns, strict=True):
                below = messages.received((-depth, k1, k2))
                leaves.append(own_leaves + below[0])
                saved.append(own_saved + below[1])
                if not is_top:
                    messages.send((-parent_depth, p1, p2), leaves[-1], saved[-1])
            kept = [batch[c] for c in (*KEY, *PARENT)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(leaves, pa.int64()), pa.array(saved, pa.int64()), batch["is_top"]], [*KEY, *PARENT, "leaves", "saved", "is_top"])

    columns = [*KEY, *PARENT, "leaves", "saved", "is_top"]
    return nodes.select(columns).mapInArrow(total, ", ".join(f"{c} long" for c in columns[:-1]) + ", is_top boolean")


def conversation_trie(paths: DataFrame) -> DataFrame:
    """Per node: its key (depth, k1, k2), conv_id, parent_conv_id, n_convs, n_children, n_leaves and saved_tokens.

    ``paths`` are those of :func:`trie_paths`. ``conv_id`` is the smallest of the
    ``n_convs`` conversations that begin this way. ``n_leaves`` counts the childless nodes
    of the subtree, and ``saved_tokens`` adds up, over the subtree, the bytes of each node's
    last text times the conversations beyond the first that need not store it again.
    Without a conversation there is no node.
    """
    merged = paths.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *(F.any_value(c).alias(c) for c in (*PARENT, "bytes")))
    nodes = written(merged)
    children = nodes.where("parent_depth is not null").groupBy(*PARENT).agg(F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single"))
    nodes = written(
        nodes.join(children.toDF(*KEY, "n_children", "single"), KEY, "left").withColumns({c: F.coalesce(c, F.lit(0)) for c in ("n_children", "single")})
    )
    heaviest = nodes.agg(F.max("n_convs")).first()[0] or 0
    heavy = F.col("n_convs") > heaviest / SHARDS
    leaves = F.col("single") + F.when(F.col("n_children") == 0, 1).otherwise(0)
    shared = nodes.where("n_convs > 1").select(*KEY, *PARENT, "conv_id", heavy.alias("heavy"), leaves.alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    heavy_keys = written(nodes.where(heavy).select(KEY))
    # Where each conversation's path leaves the heavy nodes, its shard begins.
    tops = paths.join(heavy_keys, KEY, "left_anti").groupBy("conv_id").agg(F.min(F.struct(*KEY)).alias("top"))
    light = shared.where("not heavy").join(tops, "conv_id").withColumn("is_top", F.col("depth") == F.col("top.depth"))
    in_order = [F.desc("depth"), "k1", "k2"]
    below = written(_subtree_totals(light.repartition("top").sortWithinPartitions(*in_order)))
    roots = below.where("is_top").groupBy(*PARENT).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")).toDF(*KEY, "more_leaves", "more_saved")
    above = shared.where("heavy").join(roots, KEY, "left").withColumns(
        {"leaves": F.col("leaves") + F.coalesce("more_leaves", F.lit(0)), "saved": F.col("saved") + F.coalesce("more_saved", F.lit(0)), "is_top": F.col("depth") == 0}
    )
    totals = below.union(_subtree_totals(above.repartition(1).sortWithinPartitions(*in_order))).select(*KEY, "leaves", "saved")
    parents = nodes.select(*(F.col(c).alias(p) for c, p in zip(KEY, PARENT, strict=True)), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(totals, KEY, "left").join(parents, PARENT, "left").select(
        *KEY, "conv_id", "parent_conv_id", "n_convs", "n_children", F.coalesce("leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved", F.lit(0)).alias("saved_tokens")
    )


def ending_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node: key and ends_sha256.

    The ids are digested as they stream past in order, so no list of them is held.
    """
    ends = paths.groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("node")).select("node.*", "conv_id")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *key, conv_id in zip(*(batch[c].to_pylist() for c in (*KEY, "conv_id")), strict=True):
                if key == current:
                    state.update(b",%d" % conv_id)
                    continue
                if current:
                    done.append((*current, state.hexdigest()))
                current, state = key, hashlib.sha256(b"%d" % conv_id)
            yield _digest_rows(done)
        yield _digest_rows([(*current, state.hexdigest())] if current else [])

    return ends.repartition(*KEY).sortWithinPartitions(*KEY, "conv_id").mapInArrow(digest, "depth long, k1 long, k2 long, ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], [*KEY, "ends_sha256"])
