"""Elias-Fano coding of non-decreasing integers: about two bits a value more than the least possible.

Each value's low bits are stored as they are; the high bits as a bit vector with
one set bit a value, at its high part plus its rank. The value of a rank is then
found by selecting the set bit of that rank. A sample of bit positions, one in
512, lets a selection read a few bytes, with no table of 64-bit offsets.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE = 512
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)
_HEAD = struct.Struct("<QBQQQ")


class EliasFano:
    """A coded sequence; index it for single values or call ``all`` for every one."""

    def __init__(self, n: int, width: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.n, self.width, self.low, self.high, self.samples = n, width, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        if not n:
            return cls(0, 0, np.zeros(0, np.uint8), np.zeros(0, np.uint8), np.zeros(0, np.uint32))
        width = max(0, (int(values[-1]) // n).bit_length() - 1)
        bits = ((values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
        places = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1, np.uint8)
        high[places] = 1
        return cls(n, width, np.packbits(bits.ravel(), bitorder="little"), np.packbits(high, bitorder="little"), places[::SAMPLE].astype(np.uint32))

    def _low(self, rank: int) -> int:
        start = rank * self.width
        part = self.low[start >> 3 : (start + self.width + 7) >> 3].tobytes()
        return (int.from_bytes(part, "little") >> (start & 7)) & ((1 << self.width) - 1)

    def __getitem__(self, rank: int) -> int:
        if not 0 <= rank < self.n:
            raise IndexError(rank)
        place = int(self.samples[rank // SAMPLE])
        left, at = rank % SAMPLE, place >> 3
        byte = int(self.high[at]) & (0xFF << (place & 7)) & 0xFF
        while left >= _ONES[byte]:
            left -= int(_ONES[byte])
            at += 1
            byte = int(self.high[at])
        for _ in range(left):
            byte &= byte - 1
        place = at * 8 + (byte & -byte).bit_length() - 1
        return ((place - rank) << self.width) | self._low(rank)

    def all(self) -> np.ndarray:
        """Every value, as 64-bit integers."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        low = np.unpackbits(self.low, bitorder="little")[: self.n * self.width].reshape(self.n, self.width).astype(np.uint64)
        return ((places - np.arange(self.n)).astype(np.uint64) << np.uint64(self.width)) | (low << np.arange(self.width, dtype=np.uint64)).sum(1, dtype=np.uint64)

    def to_bytes(self) -> bytes:
        return _HEAD.pack(self.n, self.width, len(self.low), len(self.high), len(self.samples)) + self.low.tobytes() + self.high.tobytes() + self.samples.astype("<u4").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, width, low, high, samples = _HEAD.unpack_from(data)
        a = _HEAD.size
        return cls(n, width, np.frombuffer(data, np.uint8, low, a), np.frombuffer(data, np.uint8, high, a + low), np.frombuffer(data, "<u4", samples, a + low + high))
