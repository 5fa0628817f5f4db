"""Exact copies, near copies and benchmark overlap against brute force."""

from __future__ import annotations

import hashlib
import tracemalloc
from collections import defaultdict

import numpy as np
import pytest

from tillscope.llm.benchmark_leaks import benchmark_hits
from tillscope.llm.components import components
from tillscope.llm.exact_copies import exact_copies, text_names
from tillscope.llm.near_copies import _repeated, near_copies

from .texts import ALPHANUMERIC, NOT_SPACE, corpus, frame, lower, prose


def test_exact_copies(spark):
    texts, groups = corpus(), defaultdict(list)
    for i, t in texts.items():
        groups[t or ""].append(i)
    expected = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {r[0]: tuple(r[1:]) for r in exact_copies(frame(spark, texts)).collect()} == expected


def test_exact_copies_of_repeated_rows_and_null_ids(spark):
    rows = [(1, "a")] * 3 + [(2, "a"), (None, "a"), (None, "b"), (None, "b"), (2, "c"), (4, None), (4, "")]
    found = exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).drop("text_sha256").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False), (None, None, 1, True), (2, 2, 1, True), (4, 4, 1, True)], key=str)


def test_names_tell_texts_apart_without_checksums(spark):
    texts = {i: t or "" for i, t in corpus().items()} | {400: "a" * 23, 401: "a" * 24, 402: "a" * 23 + "b", 403: "a" * 24}
    names = {r.doc_id: r.name for r in text_names(frame(spark, texts).select("doc_id", "text"), block_characters=8).collect()}
    assert len(names) == len(texts)
    assert len({(names[i], t) for i, t in texts.items()}) == len(set(names.values())) == len(set(texts.values()))


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (4, 85)])
def test_near_copies(spark, size, percent):
    texts, sets = corpus(), {}
    for i, t in texts.items():
        words = NOT_SPACE.findall(lower(t))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    label = {i: i for i in texts}
    for a in sorted(texts):
        for b in texts:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(frame(spark, texts), size, percent).collect()}
    assert found == {i: (len(sets[i]), label[i]) for i in texts}
    assert len({label[i] for i in range(100, 130)}) == 1


def test_repeats_are_counted_in_place():
    shingles = np.random.default_rng(5).integers(0, 1 << 20, 1 << 20).astype(np.uint64) << np.uint64(40)
    values, counts = np.unique(shingles, return_counts=True)
    tracemalloc.start()
    try:
        found = _repeated(shingles)
        assert tracemalloc.get_traced_memory()[1] < 1.5 * shingles.nbytes
    finally:
        tracemalloc.stop()
    assert found["n"].to_pylist() == counts[counts > 1].tolist()
    assert found["slot"].to_pylist() == (values[counts > 1] >> np.uint64(37)).tolist()


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(500, i) for i in range(501, 540)] + [(7, 7)]
    found = {r.node: r.label for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {i: 500 for i in range(500, 540)}


def test_benchmark_overlap(spark):
    texts = corpus()
    items = [("a", prose(1000, 25)), ("b", prose(1001, 12)), ("10", "ok"), ("n", None), ("e", " "), ("a2", prose(1000, 25))]
    texts |= {500: prose(1, 50) + " " + prose(1000, 25).upper() + " " + prose(2, 9), 501: prose(1001, 12), 502: " ".join(prose(1000, 25).split()[:9])}
    windows = defaultdict(set)
    for item, passage in items:
        words = ALPHANUMERIC.findall(lower(passage))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k : k + 10])].add(item)
    expected = {}
    for i, t in texts.items():
        words, hit, found = ALPHANUMERIC.findall(lower(t)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if owners := windows.get(tuple(words[k : k + n])):
                    hit.update(range(k, k + n))
                    found |= owners
        expected[i] = (len(words), len(hit), sorted(found), bool(hit))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for at_once in (1_000_000, 5):  # in one pass and in several
        rows = benchmark_hits(frame(spark, texts), benchmark, at_once=at_once).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows} == expected


def test_empty_tables(spark):
    none = frame(spark, corpus()).limit(0)
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert exact_copies(none).isEmpty() and near_copies(none).isEmpty() and benchmark_hits(none, benchmark).isEmpty()
    assert benchmark_hits(frame(spark, corpus()), benchmark).where("contaminated").isEmpty()
