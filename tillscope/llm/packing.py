"""Packing of documents into training sequences of a fixed size.

Documents follow each other as they are stored. A dynamic program over the
document ends, sentence ends and, in long sentences, positions in between picks
the cuts that minimise padding plus a penalty for every document or sentence cut
short. Costs only depend on the best earlier cut within reach, which a monotone
queue yields in constant time, so the work is linear in the number of sentences.

Every task packs its own share of the rows, holding one chunk of texts at a time
and passing the open sequence on to the next; nothing is shuffled. Each task ends
with one sequence that may be short.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.subwords import SubwordEncoder
from tillscope.llm.words import text_chunks

SEQUENCE_TOKENS = 1_024
SENTENCE_CUT = 4
"""Cost of a cut between two sentences of a document, in tokens of padding."""

INNER_CUT = 12
"""Cost of a cut inside a sentence."""

INNER_STEP = 16
"""Inside long sentences there is a possible cut every so many tokens."""

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def choose_cuts(places: list[int], costs: list[int], size: int) -> list[int]:
    """The places that end a window so that padding plus cut costs are least.

    ``places`` ascend from 0, are at most ``size`` apart, and the last one always ends
    a window. A window costs its full size whatever it holds, so what is minimised
    is the windows' total size plus the costs of the places chosen.
    """
    best, back = [0] * len(places), [0] * len(places)
    queue = deque([0])
    for j in range(1, len(places)):
        while places[j] - places[queue[0]] > size:
            queue.popleft()
        back[j] = queue[0]
        best[j] = best[queue[0]] + size + costs[j]
        while queue and best[queue[-1]] >= best[j]:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(places[j])
        j = back[j]
    return cuts[::-1]


def _sentence_marks(encoder: SubwordEncoder) -> tuple[np.ndarray, np.ndarray]:
    """By token id, whether it ends a sentence and whether it begins with white space."""
    space = ("Ġ", "Ċ", "▁", " ", "\n")
    tokens = [encoder.tokenizer.id_to_token(i) or "" for i in range(encoder.tokenizer.get_vocab_size())]
    return np.array([t.endswith((".", "!", "?", "Ċ")) for t in tokens]), np.array([t.startswith(space) for t in tokens])


def _candidates(ids: np.ndarray, doc_ends: np.ndarray, marks: tuple[np.ndarray, np.ndarray]) -> tuple[list[int], list[int]]:
    """Places where a window may end, and their costs."""
    ends, opens = marks
    sentences = np.flatnonzero(ends[ids[:-1]] & opens[ids[1:]]) + 1
    natural = np.union1d(np.union1d([0], sentences), doc_ends)
    inner = (np.diff(natural) - 1) // INNER_STEP
    steps = np.arange(int(inner.sum())) - np.repeat(np.cumsum(inner) - inner, inner) + 1
    within = np.repeat(natural[:-1], inner) + steps * INNER_STEP
    places = np.union1d(natural, within)
    costs = np.full(len(places), INNER_CUT)
    costs[np.searchsorted(places, natural)] = SENTENCE_CUT
    costs[np.searchsorted(places, doc_ends)] = 0
    return places.tolist(), costs.tolist()


class _Stream:
    """Tokens of a task that are not yet in a finished sequence."""

    def __init__(self, marks: tuple[np.ndarray, np.ndarray], size: int, first_sequence: int):
        self.marks, self.size, self.sequence = marks, size, first_sequence
        self.ids = np.zeros(0, np.uint32)
        self.docs = pa.array([], pa.int64())
        self.starts, self.before, self.totals = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, docs: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        starts = np.cumsum(counts) - counts + len(self.ids)
        self.ids, self.docs = np.concatenate([self.ids, ids]), pa.concat_arrays([self.docs, docs])
        self.starts = np.concatenate([self.starts, starts])
        self.before = np.concatenate([self.before, np.zeros(len(counts), np.int64)])
        self.totals = np.concatenate([self.totals, counts])

    def pack(self, last: bool = False) -> pa.RecordBatch:
        """Pieces of all sequences but the open last one, which is kept unless this is the end."""
        ends = np.append(self.starts[1:], len(self.ids))
        windows = np.array([0, *(choose_cuts(*_candidates(self.ids, ends, self.marks), self.size) if len(self.ids) else [])], np.int64)
        done = len(self.ids) if last else int(windows[max(len(windows) - 2, 0)])
        cuts = np.union1d(windows[windows < done], self.starts[self.starts < done])
        lengths = np.diff(np.append(cuts, done)) if len(cuts) else cuts
        doc = np.searchsorted(self.starts, cuts, "right") - 1
        window = np.searchsorted(windows, cuts, "right") - 1
        offsets = pa.py_buffer((np.append(cuts, done) * 4).astype(np.int32))
        pieces = pa.RecordBatch.from_arrays(
            [
                self.docs.take(pa.array(doc)),
                pa.array(cuts - self.starts[doc] + self.before[doc]),
                pa.array(lengths),
                pa.array(self.totals[doc]),
                pa.array(self.sequence + window),
                pa.array(cuts - windows[window]),
                pa.Array.from_buffers(pa.binary(), len(cuts), [None, offsets, pa.py_buffer(self.ids.astype("<u4"))]),
            ],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
        )
        self.sequence += max(len(windows) - 2, 0)
        open_ = max(int(np.searchsorted(self.starts, done, "right")) - 1, 0)
        self.before[open_ : open_ + 1] += np.maximum(done - self.starts[open_ : open_ + 1], 0)
        self.ids, self.docs, self.before, self.totals = self.ids[done:], self.docs[open_:], self.before[open_:], self.totals[open_:]
        self.starts = np.maximum(self.starts[open_:] - done, 0)
        return pieces


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = SEQUENCE_TOKENS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens, one row per piece.

    A document is the ids of its text by the tokenizer file, then ``end_id``; a null
    or empty text is that id alone. A piece has its place in the document (``start``,
    ``length``), in its sequence (``sequence_id``, ``offset``) and its ``ids`` as
    little-endian 32-bit integers. Repeated rows are packed each; a null id stays null.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SubwordEncoder.of(tokenizer)
        stream = _Stream(_sentence_marks(encoder), size, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                ids, counts = encoder.encode(chunk)
                stream.add(batch.column(0).slice(chunk.first, chunk.rows), np.insert(ids, np.cumsum(counts), end_id), counts + 1)
                yield stream.pack()
        yield stream.pack(last=True)

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(pack, PIECES)
