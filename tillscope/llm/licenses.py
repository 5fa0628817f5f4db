"""License scan: exact set-similarity join of text blocks with license templates.

Every document is covered by half-overlapping blocks of words, sized per
template so that a passage as long as the template lies whole in some block. A
block matches when it holds at least ``threshold`` of the template's distinct
words. Template words are ordered by their frequency in the corpus, rarest
first: a matching block must hold one of the first few (prefix filter), enough
words (length filter), and enough of the words from there on (positional
filter). Only what passes all three is compared in full, so every match is
found without comparing every block with every template.

Exact phrases are looked for besides. Templates and phrases are small constants
or arguments, sent to the tasks; documents are read twice and never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.words import ALPHANUMERIC, Chunk, HashIndex, Words, split_words, text_chunks

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
"""Phrases whose words must stand side by side, and their labels."""

TEMPLATES = [
    ("mit", "released under the MIT license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial License"),
]
"""Labels and the license notices that earn them."""

THRESHOLD = 0.9

SCAN_SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "blocks array<struct<label:string, first_word:long, words:long, containment:double>>"
)
_BLOCK = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("words", pa.int64()), ("containment", pa.float64())])


def _hashes(text: str) -> np.ndarray:
    return split_words(next(text_chunks(pa.array([text]))), ALPHANUMERIC).hashes


class Template:
    """One notice: its distinct words rarest first, and the size of the blocks it is held against."""

    def __init__(self, label: str, text: str, frequency: dict[int, int], threshold: float):
        words = sorted({int(h) for h in _hashes(text)}, key=lambda h: (frequency.get(h, 0), h))
        self.label, self.words = label, np.array(words, np.uint64)
        self.needed = math.ceil(threshold * len(words) - 1e-9)
        self.prefix = self.words[: len(words) - self.needed + 1]
        self.half = 1 << max(3, (len(_hashes(text)) - 1).bit_length())

    def containment(self, block: np.ndarray) -> float:
        """Share of the template's words in the block, 0 when the filters rule out a match."""
        if len(block) < self.needed:
            return 0.0
        first = np.flatnonzero(np.isin(self.prefix, block))
        if not len(first):
            return 0.0
        distinct = len(np.unique(block))
        if min(len(self.words) - first[0], distinct) < self.needed:
            return 0.0
        return float(np.isin(self.words[first[0] :], block).sum()) / len(self.words)


def template_word_counts(docs: DataFrame, templates: list[tuple[str, str]], text: str = "text") -> dict[int, int]:
    """How often each template word occurs in the whole corpus, by fingerprint."""
    vocabulary = np.unique(np.concatenate([_hashes(t) for _, t in templates]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, total = HashIndex.of(vocabulary), np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                total += np.bincount(index.find(split_words(chunk, ALPHANUMERIC).hashes) + 1, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary.view(np.int64)), pa.array(total[1:])], ["word", "n"])

    rows = docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {int(np.int64(r.word).view(np.uint64)): r.n for r in rows}


def scan_licenses(
    docs: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    phrases: dict[str, str] = PHRASES,
    threshold: float = THRESHOLD,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """License labels of every document, one row each, with the matching blocks.

    ``n_base`` counts the places of all phrases, ``first_word`` and ``last_word``
    are their smallest and largest start (null without any), ``base_labels`` the
    phrases' labels and ``labels`` those and the templates'. ``score`` is the
    best containment found, 1 for a phrase, 0 for nothing. A null or empty text
    has no words; repeated rows are each reported; other columns are ignored.
    """
    frequency = template_word_counts(docs, templates, text)
    sought = [Template(label, t, frequency, threshold) for label, t in templates]
    wanted = [(_hashes(phrase), label) for phrase, label in phrases.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                yield _scan_chunk(batch.column(0).slice(chunk.first, chunk.rows), chunk, sought, wanted)

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(scan, SCAN_SCHEMA)


def _phrase_places(words: Words, phrase: np.ndarray) -> np.ndarray:
    """Positions in the chunk where the phrase's words follow each other within one text."""
    at = np.flatnonzero(words.hashes[: max(0, len(words.hashes) - len(phrase) + 1)] == phrase[0])
    for i, word in enumerate(phrase[1:], 1):
        at = at[words.hashes[at + i] == word]
    row = np.searchsorted(words.first, at, "right") - 1
    return at[at + len(phrase) <= words.first[row + 1]]


def _matching_blocks(words: Words, template: Template) -> Iterator[tuple[int, dict]]:
    """The row and description of every block that holds enough of the template."""
    at = np.flatnonzero(np.isin(words.hashes, template.prefix))
    rows = np.searchsorted(words.first, at, "right") - 1
    step = (at - words.first[rows]) // template.half
    blocks = np.unique(np.concatenate([np.stack([rows, step], 1), np.stack([rows, np.maximum(step - 1, 0)], 1)]), axis=0)
    for row, i in blocks.tolist():
        start = int(words.first[row]) + i * template.half
        end = min(start + 2 * template.half, int(words.first[row + 1]))
        share = template.containment(words.hashes[start:end])
        if share * len(template.words) >= template.needed - 1e-6:
            yield row, {"label": template.label, "first_word": i * template.half, "words": end - start, "containment": share}


def _scan_chunk(ids: pa.Array, chunk: Chunk, templates: list[Template], phrases: list[tuple[np.ndarray, str]]) -> pa.RecordBatch:
    words = split_words(chunk, ALPHANUMERIC)
    places, base, blocks = defaultdict(list), defaultdict(set), defaultdict(list)
    for phrase, label in phrases:
        at = _phrase_places(words, phrase)
        for row, place in zip((np.searchsorted(words.first, at, "right") - 1).tolist(), at.tolist(), strict=True):
            places[row].append(place - int(words.first[row]))
            base[row].add(label)
    for template in templates:
        for row, block in _matching_blocks(words, template):
            blocks[row].append(block)
    rows = range(chunk.rows)
    return pa.RecordBatch.from_arrays(
        [
            ids,
            pa.array(words.counts, pa.int64()),
            pa.array([len(places.get(r, ())) for r in rows], pa.int64()),
            pa.array([min(places[r]) if r in places else None for r in rows], pa.int64()),
            pa.array([max(places[r]) if r in places else None for r in rows], pa.int64()),
            pa.array([",".join(sorted(base.get(r, ()))) for r in rows], pa.string()),
            pa.array([",".join(sorted({*base.get(r, ()), *(b["label"] for b in blocks.get(r, ()))})) for r in rows], pa.string()),
            pa.array([1.0 if r in base else max((b["containment"] for b in blocks.get(r, ())), default=0.0) for r in rows], pa.float64()),
            pa.array([blocks.get(r, []) for r in rows], pa.list_(_BLOCK)),
        ],
        ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "blocks"],
    )
