"""Subword ids of whole Arrow columns, calling the tokenizer once per distinct word.

Tokenizers that end every piece before a space followed by a visible character
(byte-level and word-end BPE do) give a word the same ids wherever it stands.
A batch is therefore cut there, each distinct word is encoded once, and the ids
of the texts are gathered from those of their words. Words met early in a task
are remembered up to a fixed number.
"""

from __future__ import annotations

import os

import numpy as np

from tillscope.llm.words import Chunk, HashIndex, span_hashes

REMEMBERED_BITS = 22
"""A worker remembers the ids of up to 2**(bits-1) distinct words, in about 100 MB."""

_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[0x21:0x7F] = True
_VISIBLE[0xC3:0xF5] = True
_VISIBLE[[0xE1, 0xE2, 0xE3]] = False
"""First bytes of characters that are surely no white space in any script."""

_loaded: dict[str, SubwordEncoder] = {}


def tokenizer_folder() -> str:
    """The folder of tokenizer files named by TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]


class SubwordEncoder:
    """Encodes chunks of texts; strings of special tokens inside texts are ordinary text."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.words = HashIndex(REMEMBERED_BITS)
        self.starts = np.zeros(len(self.words.keys) + 1, np.int64)
        self.ids = np.zeros(1 << 16, np.uint16 if self.tokenizer.get_vocab_size() < 1 << 16 else np.uint32)

    @classmethod
    def of(cls, path: str) -> SubwordEncoder:
        """The worker's encoder of this file, loaded once."""
        if path not in _loaded:
            _loaded[path] = cls(path)
        return _loaded[path]

    @staticmethod
    def release() -> None:
        """Free the worker's encoders."""
        _loaded.clear()

    def encode(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the chunk's texts in order, and each text's number of ids."""
        data, offsets = chunk.data, chunk.offsets
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(chunk.rows, np.int64)
        cut = np.zeros(len(data), dtype=bool)
        cut[:-1] = (data[:-1] == 0x20) & _VISIBLE[data[1:]]
        cut[offsets[offsets < len(data)]] = True
        cuts = np.flatnonzero(cut)
        ends = np.append(cuts[1:], len(data))
        hashes = span_hashes(data, cuts, ends)
        which = self.words.find(hashes).astype(np.int64)
        ids, starts = self.ids, self.starts
        unknown = np.flatnonzero(which < 0)
        if len(unknown):
            new, first, inverse = np.unique(hashes[unknown], return_index=True, return_inverse=True)
            raw, first = data.tobytes(), unknown[first]
            texts = [raw[a:b].decode() for a, b in zip(cuts[first].tolist(), ends[first].tolist(), strict=True)]
            which[unknown] = self.words.size + inverse
            ids, starts = self._encode_words(new, texts)
        sizes = starts[which + 1] - starts[which]
        before = np.cumsum(sizes) - sizes
        total = int(sizes.sum())
        out = ids[np.repeat(starts[which] - before, sizes) + np.arange(total)].astype(np.uint32)
        return out, np.diff(np.append(before, total)[np.searchsorted(cuts, offsets)])

    def _encode_words(self, hashes: np.ndarray, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and starts of the remembered words followed by the new ones; remembers those there is room for."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        size, used = self.words.size, int(self.starts[self.words.size])
        new_ends = used + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        new_ids = np.fromiter((i for ids in found for i in ids), self.ids.dtype, int(new_ends[-1]) - used)
        kept = min(len(texts), self.words.room)
        if kept < len(texts):
            return np.concatenate([self.ids[:used], new_ids]), np.concatenate([self.starts[: size + 1], new_ends])
        if new_ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(int(new_ends[-1]), self.ids.dtype)])
        self.ids[used : new_ends[-1]] = new_ids
        self.starts[size + 1 : size + 1 + kept] = new_ends
        self.words.add(hashes)
        return self.ids, self.starts
