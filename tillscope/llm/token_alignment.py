"""How two tokenizers cut the same texts, and which of their tokens go together.

Tokens of both are laid over the bytes of a text. Wherever a token of each ends at
the same byte, the text can be cut for both, and between two such cuts lies a group:
the fewest neighbouring tokens of the one that cover the same bytes as some of the
other. The cuts are found by divide and conquer. Of an interval between known cuts,
the shared end nearest to the middle is searched by bisecting the one tokenizer's
ends for the other's; it splits the interval in two, and an interval without one is
a group. All intervals of one depth are searched together, in NumPy.

The last tokens of a group end together, which links them. How often two ids are
linked in the whole corpus tells which token of one vocabulary stands for which of
the other. Those counts are added up by Spark. Frequent ones are looked up in a table
of fixed size that every task has, the rest by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.frequencies import frequent_rows
from tillscope.llm.storage import written
from tillscope.llm.subwords import SubwordEncoder
from tillscope.llm.words import Chunk, HashIndex, mix, text_chunks

FREQUENT_PAIRS = 1_000_000
"""Pairs of linked ids whose counts are sent to all tasks, at most (about 16 MB)."""

BYTES_AT_ONCE = 1 << 17
"""Bytes of text that a task aligns together; a longer text is taken alone."""

LINKS_AT_ONCE = 1 << 18
"""Links that a task looks up together; a document with more is taken alone."""

_SPACE_SIGN = "▁"
_loaded: dict[tuple[str, str], Tokenizers] = {}


class ByteTable:
    """A byte string for each of a range of integers, strung together for whole arrays at once."""

    def __init__(self, entries: list[bytes]):
        self.data = np.frombuffer(b"".join(entries), np.uint8)
        self.sizes = np.fromiter(map(len, entries), np.int64, len(entries))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def joined(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entries of these numbers one after another, and where each ends."""
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        return self.data[np.repeat(self.starts[numbers] - ends + sizes, sizes) + np.arange(total)], ends


def _byte_characters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones are themselves, others follow U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """A byte-level tokenizer (A) and a sentence-piece one (B), with the bytes of all their tokens."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor

        self.a = SubwordEncoder.of(byte_level)
        self.b = SentencePieceProcessor(model_file=pieces)
        byte_of = _byte_characters()
        a_entries = [self.a.tokenizer.id_to_token(i) or "" for i in range(self.a.tokenizer.get_vocab_size())]
        self.a_bytes = ByteTable([bytes(byte_of.get(c, 0x3F) for c in entry) for entry in a_entries])
        b_entries = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = ByteTable([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(_SPACE_SIGN, " ").encode() for i, p in enumerate(b_entries)])
        self.decimals = ByteTable([b"%d," % i for i in range(max(len(a_entries), len(b_entries)))])

    @classmethod
    def of(cls, byte_level: str, pieces: str) -> Tokenizers:
        """The worker's tokenizers of these files, loaded once."""
        if (byte_level, pieces) not in _loaded:
            _loaded[byte_level, pieces] = cls(byte_level, pieces)
        return _loaded[byte_level, pieces]

    @staticmethod
    def release() -> None:
        """Free the worker's tokenizers and the words they remember, when it goes on to other work."""
        _loaded.clear()
        SubwordEncoder.release()

    def encode(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids and their number per text, by A and by B; a text that its tokens do not spell out has none."""
        sizes = np.diff(chunk.offsets)
        filled = sizes > 0
        data = np.insert(chunk.data, chunk.offsets[:-1][filled], 0x20)
        offsets = chunk.offsets + np.append(0, np.cumsum(filled))
        a_ids, a_counts = self.a.encode(Chunk(chunk.first, data, offsets))
        texts = [chunk.data[start:end].tobytes().decode() for start, end in zip(chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist(), strict=True)]
        found = self.b.encode(texts, num_threads=1)
        b_counts = np.fromiter(map(len, found), np.int64, len(found))
        b_ids = np.fromiter((i for ids in found for i in ids), np.int64, int(b_counts.sum()))
        whole = filled & _spelled(self.a_bytes, a_ids, a_counts, data, offsets) & _spelled(self.b_bytes, b_ids, b_counts, data, offsets)
        return a_ids[np.repeat(whole, a_counts)], a_counts * whole, b_ids[np.repeat(whole, b_counts)], b_counts * whole


def _spelled(table: ByteTable, ids: np.ndarray, counts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts their tokens' bytes give exactly."""
    row = np.repeat(np.arange(len(counts)), counts)
    right = np.bincount(row, table.sizes[ids], len(counts)).astype(np.int64) == np.diff(offsets)
    spelled, _ = table.joined(ids[right[row]])
    given = np.repeat(right, np.diff(offsets))
    wrong = np.flatnonzero(given)[spelled != data[given]]
    right[np.searchsorted(offsets, wrong, "right") - 1] = False
    return right


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All ends that both have, ascending. ``bounds`` are some of them, each interval's limits, from 0 on."""
    cuts = [bounds[1:]]
    a_ends, b_ends = np.append(0, a_ends), np.append(0, b_ends)
    low, high = bounds[:-1], bounds[1:]
    while len(low):
        middle = a_ends[(np.searchsorted(a_ends, low) + np.searchsorted(a_ends, high)) // 2]
        cut = _nearest_shared(a_ends, b_ends, middle, forward=True)
        beyond = cut >= high  # none from the middle on: look before it, and leave out what lies after
        cut[beyond] = _nearest_shared(a_ends, b_ends, middle[beyond], forward=False)
        found = cut > low
        low, high, cut, beyond = low[found], high[found], cut[found], beyond[found]
        cuts.append(cut)
        low, high = np.concatenate([low, cut[~beyond]]), np.concatenate([cut, high[~beyond]])
        order = np.argsort(low)
        low, high = low[order], high[order]
    return np.sort(np.concatenate(cuts))


def _nearest_shared(a_ends: np.ndarray, b_ends: np.ndarray, start: np.ndarray, forward: bool) -> np.ndarray:
    """From each start the next end that both have, by bisecting one's ends for the other's in turn."""
    at = start.copy()
    open_ = np.arange(len(at))
    while len(open_):
        sought = at[open_]
        for ends in (b_ends, a_ends):
            sought = ends[np.searchsorted(ends, sought)] if forward else ends[np.searchsorted(ends, sought, "right") - 1]
        moved = sought != at[open_]
        at[open_] = sought
        open_ = open_[moved]
    return at


def _group_texts(tokenizers: Tokenizers, a_ids: np.ndarray, b_ids: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups written as ``a,a|b,b;`` one after another, and where each ends."""
    a_group = np.searchsorted(a_last, np.arange(len(a_ids)))
    b_group = np.searchsorted(b_last, np.arange(len(b_ids)))
    a_place = np.arange(len(a_ids)) + np.append(0, b_last + 1)[a_group]
    b_place = np.arange(len(b_ids)) + a_last[b_group] + 1
    order = np.empty(len(a_ids) + len(b_ids), np.int64)
    order[a_place], order[b_place] = a_ids, b_ids
    written_out, ends = tokenizers.decimals.joined(order)
    written_out[ends[a_place[a_last]] - 1] = ord("|")
    written_out[ends[b_place[b_last]] - 1] = ord(";")
    return written_out, ends[b_place[b_last]]


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: doc_id, n_a, n_b, groups, and the ids a_linked and b_linked that end each group.

    ``byte_level`` and ``pieces`` are the files of tokenizers A and B. Both read the
    text with a space before it, and special tokens' strings inside it as ordinary
    text. ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of A and B, group by group. A text
    that is null, empty, or not spelled out by its tokens has none. Repeated rows are
    each reported; other columns are ignored.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = Tokenizers.of(byte_level, pieces)
        for batch in batches:
            for chunk in text_chunks(batch.column(1), BYTES_AT_ONCE):
                a_ids, a_counts, b_ids, b_counts = both.encode(chunk)
                a_ends, b_ends = np.cumsum(both.a_bytes.sizes[a_ids]), np.cumsum(both.b_bytes.sizes[b_ids])
                text_ends = np.append(0, a_ends)[np.cumsum(a_counts)]
                cuts = shared_cuts(a_ends, b_ends, np.unique(np.append(0, text_ends)))
                a_last, b_last = np.searchsorted(a_ends, cuts), np.searchsorted(b_ends, cuts)
                groups, group_ends = _group_texts(both, a_ids, b_ids, a_last, b_last)
                firsts = np.append(0, np.searchsorted(cuts, text_ends, "right"))  # each text's first group
                edges = np.append(0, group_ends)[firsts].tolist()
                raw, offsets = groups.tobytes(), pa.array(firsts.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(chunk.first, chunk.rows),
                        pa.array(a_counts),
                        pa.array(b_counts),
                        pa.array([raw[start : max(start, end - 1)].decode() for start, end in zip(edges[:-1], edges[1:], strict=True)], pa.string()),
                        pa.ListArray.from_arrays(offsets, pa.array(a_ids[a_last].astype(np.int32))),
                        pa.ListArray.from_arrays(offsets, pa.array(b_ids[b_last].astype(np.int32))),
                    ],
                    ["doc_id", "n_a", "n_b", "groups", "a_linked", "b_linked"],
                )

    columns = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string"))
    return columns.mapInArrow(align, "doc_id long, n_a long, n_b long, groups string, a_linked array<int>, b_linked array<int>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all documents: a, b, n."""
    links = aligned.select(F.explode(F.arrays_zip("a_linked", "b_linked")).alias("link"))
    return links.groupBy(F.col("link.a_linked").alias("a"), F.col("link.b_linked").alias("b")).agg(F.count(F.lit(1)).alias("n"))


def _keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix((a.astype(np.uint64) << np.uint64(32)) | b.astype(np.uint64))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of at most ``LINKS_AT_ONCE`` links, or one document."""
    for batch in batches:
        ends, start = batch["a_linked"].offsets.to_numpy(), 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + LINKS_AT_ONCE, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def weigh_links(aligned: DataFrame) -> DataFrame:
    """The aligned documents, written before, with n_links, n_best and count_sum in place of the links.

    ``count_sum`` adds up the counts of a document's links, each as often as it occurs,
    and ``n_best`` is how many of them have the highest count of their B id, ties included.
    """
    counts = written(link_counts(aligned))
    # One row for each id of B.
    best = counts.groupBy("b").agg(F.max("n").alias("n")).toArrow()
    highest = np.zeros(int(max(best["b"].to_pylist(), default=0)) + 1, np.int64)
    highest[best["b"].to_numpy()] = best["n"].to_numpy()
    frequent = frequent_rows(counts, FREQUENT_PAIRS).toArrow()
    shared = aligned.sparkSession.sparkContext.broadcast((_keys(frequent["a"].to_numpy(), frequent["b"].to_numpy()), frequent["n"].to_numpy(), highest))
    kept = [c for c in aligned.columns if c not in ("a_linked", "b_linked")]
    types = ", ".join(f"{name} {kind}" for name, kind in aligned.select(kept).dtypes)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        Tokenizers.release()
        keys, often, top = shared.value
        index = HashIndex.of(keys)
        for batch in _slices(batches):
            a, b = batch["a_linked"], batch["b_linked"]
            sizes = np.diff(a.offsets.to_numpy())
            row = np.repeat(np.arange(batch.num_rows), sizes)
            a_ids, b_ids = a.flatten().to_numpy(), b.flatten().to_numpy()
            at = index.find(_keys(a_ids, b_ids))
            held = at >= 0
            n = often[at[held]]
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], row[held], n)
            np.add.at(sums[1], row[held], n == top[b_ids[held]])
            rare = pa.StructArray.from_arrays([pa.array(a_ids[~held]), pa.array(b_ids[~held])], ["a", "b"])
            rare_ends = np.append(0, np.cumsum(np.bincount(row[~held], minlength=batch.num_rows))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(sizes.astype(np.int64)), pa.array(sums[0]), pa.array(sums[1]), pa.ListArray.from_arrays(pa.array(rare_ends), rare)],
                [*kept, "n_links", "held_sum", "held_best", "rare"],
            )

    weighed = aligned.mapInArrow(weigh, f"{types}, n_links long, held_sum long, held_best long, rare array<struct<a:int,b:int>>")
    weighed = written(weighed.withColumn("row", F.monotonically_increasing_id()))
    looked_up = weighed.select("row", F.inline("rare")).join(counts, ["a", "b"]).join(F.broadcast(counts.groupBy("b").agg(F.max("n").alias("top"))), "b")
    rest = looked_up.groupBy("row").agg(F.sum("n").alias("rare_sum"), F.count_if(F.col("n") == F.col("top")).alias("rare_best"))
    added = lambda held, rare: F.col(held) + F.coalesce(rare, F.lit(0))
    return weighed.join(rest, "row", "left").select(*kept, "n_links", added("held_best", "rare_best").alias("n_best"), added("held_sum", "rare_sum").alias("count_sum"))
