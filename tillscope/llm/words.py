"""Words, shingles and their 64-bit fingerprints, computed on whole Arrow columns.

Texts are handled as one run of UTF-8 bytes per chunk of rows, so splitting,
lower-casing A-Z and hashing are a few NumPy passes instead of a Python loop
over words. A fingerprint depends on the word's bytes alone; two different
words share one with a probability of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
"""Rows are taken together up to this many bytes; a longer text is a chunk of its own."""

_SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[list(_SPACES)] = False
"""Word bytes when words are whatever stands between ASCII white space."""

ALPHANUMERIC = np.zeros(256, dtype=bool)
for _low, _high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    ALPHANUMERIC[_low : _high + 1] = True
"""Word bytes when words are runs of digits, letters and non-ASCII characters."""

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_CODES = _BYTE_CODES[LOWER]
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept between calls up to the chunk size."""
    known = _powers[base]
    if len(known) < n:
        size = max(n, CHUNK_BYTES + 1)
        known = np.full(size, base, np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if size == CHUNK_BYTES + 1:
            _powers[base] = known
    return known[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Fingerprints of the byte spans ``starts:ends``, optionally with A-Z taken as a-z.

    Running sums of byte codes times powers of an odd base give every span's
    polynomial by one subtraction.
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, len(data))[starts])


class HashIndex:
    """Positions of up to 2**(bits-1) distinct 64-bit keys, looked up for whole arrays at once."""

    def __init__(self, bits: int):
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.slots = np.full(1 << bits, -1, np.int32)
        self.keys = np.zeros(1 << (bits - 1), np.uint64)
        self.size = 0

    @classmethod
    def of(cls, keys: np.ndarray) -> HashIndex:
        """An index of these distinct keys in their order."""
        index = cls(max(8, int(len(keys)).bit_length() + 1))
        index.add(keys)
        return index

    @property
    def room(self) -> int:
        return len(self.keys) - self.size

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's position, -1 where it is unknown."""
        slots = (keys >> self.shift).astype(np.int64)
        found = self.slots[slots]
        wrong = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        while len(wrong):
            slots[wrong] = (slots[wrong] + 1) & self.mask
            again = self.slots[slots[wrong]]
            found[wrong] = again
            wrong = wrong[(again >= 0) & (self.keys[again] != keys[wrong])]
        return found

    def add(self, keys: np.ndarray) -> None:
        """Append distinct keys that are not yet in the index; ``room`` bounds their number."""
        position = np.arange(self.size, self.size + len(keys), dtype=np.int32)
        self.keys[position] = keys
        self.size += len(keys)
        slots = (keys >> self.shift).astype(np.int64)
        while len(slots):
            free = self.slots[slots] < 0
            self.slots[slots[free]] = position[free]
            left = self.slots[slots] != position
            slots, position = (slots[left] + 1) & self.mask, position[left]


@dataclass
class Chunk:
    """Texts of rows ``first`` .. ``first + len(offsets) - 2`` of a batch, as bytes."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_chunks(column: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string column into chunks of whole texts; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(ends, ends[row] + limit, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield Chunk(row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row])
        row = stop


@dataclass
class Words:
    """Words of a chunk in text order; ``first[i]:first[i+1]`` are those of its row i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(chunk: Chunk, word_bytes: np.ndarray) -> Words:
    """The words of every text of the chunk, lower-cased in A-Z, with fingerprints."""
    data, offsets = chunk.data, chunk.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64))
    inside = word_bytes[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(span_hashes(data, starts, ends, lower=True), starts, ends, np.searchsorted(starts, offsets))


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Fingerprints of all runs of ``n`` consecutive words; a run's length is part of it."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(count, n, np.uint64)
    for i in range(n):
        out *= np.uint64(_BASE)
        out += hashes[i : i + count]
    return mix(out)


def plain_words(text: str | None, word_bytes: np.ndarray) -> list[str]:
    """The words of one text as strings, for exact comparisons of the few texts that need it."""
    data = LOWER[np.frombuffer((text or "").encode(), np.uint8)]
    return np.where(word_bytes[data], data, 0x20).astype(np.uint8).tobytes().decode().split(" ") if len(data) else []
