"""Subword ids, token-id files, packing and document scores."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillscope.llm.attention import UNITS, AttentionModel
from tillscope.llm.elias_fano import EliasFano
from tillscope.llm.packing import choose_cuts, pack_documents
from tillscope.llm.subwords import SubwordEncoder, tokenizer_folder
from tillscope.llm.text_scores import corpus_counts, fit_attention, score_texts
from tillscope.llm.token_files import Shard, read_token_files, write_token_files
from tillscope.llm.words import text_chunks

from .texts import NOT_SPACE, corpus, frame, lower, prose

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def path(name: str) -> str:
    return os.path.join(tokenizer_folder(), name)


def expected_ids(name: str, texts: list[str]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path(name))
    tokenizer.encode_special_tokens = True
    return [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=60, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from("ab  \n\té'st1!  ́İΣς中😀<|endoftext|>")), min_size=1, max_size=30))
def test_ids_equal_those_of_whole_texts(name, texts):
    encoder, found = SubwordEncoder.of(path(name)), []
    for chunk in text_chunks(pa.array(texts), 40):
        ids, counts = encoder.encode(chunk)
        found += [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == expected_ids(name, texts)


@given(st.lists(st.integers(0, 10**12)).map(sorted))
@settings(deadline=None)
def test_elias_fano_round_trip(values):
    coded = EliasFano.from_bytes(EliasFano.encode(np.array(values, np.uint64)).to_bytes())
    assert coded.all().tolist() == values == [coded[i] for i in range(len(values))]


def test_elias_fano_is_small_and_selects_across_samples():
    values = np.cumsum(np.random.default_rng(1).integers(1, 2000, 50_000))
    coded = EliasFano.encode(values)
    assert len(coded.to_bytes()) * 8 / len(values) < 2 + math.log2(1000) + 1
    assert [coded[i] for i in range(0, 50_000, 777)] == values[::777].tolist()


def test_token_files_round_trip(spark, scratch_dir):
    texts = corpus()
    manifest = write_token_files(frame(spark, texts), f"file://{scratch_dir}/ids", path(FILES[0]), end_id=2)
    order, start = sorted(texts), 0
    rows = {r.doc_id: r for r in read_token_files(manifest).collect()}
    assert len(rows) == len(texts)
    for i, ids in zip(order, expected_ids(FILES[0], [texts[i] or "" for i in order]), strict=True):
        assert (rows[i].start, rows[i].n_tokens, np.frombuffer(rows[i].ids, "<u4").tolist()) == (start, len(ids) + 1, [*ids, 2])
        start += len(ids) + 1
    shard = Shard(manifest.orderBy("shard").first().path)
    assert shard.document(1).tolist() == np.frombuffer(rows[shard.doc_ids()[1].as_py()].ids, "<u4").tolist()


def test_cuts_have_the_least_cost():
    draw = np.random.default_rng(5)
    for _ in range(50):
        places = [0, *np.cumsum(draw.integers(1, 5, 12)).tolist()]
        costs = draw.integers(0, 4, 13).tolist()
        best = {0: 0}
        for j in range(1, 13):
            best[j] = min(best[i] + 9 + costs[j] for i in range(j) if places[j] - places[i] <= 9)
        cuts = choose_cuts(places, costs, 9)
        assert sum(9 + costs[places.index(c)] for c in cuts) == best[12] and cuts[-1] == places[-1]
        assert max(np.diff([0, *cuts])) <= 9


def test_packing_keeps_every_token_once(spark):
    texts = corpus()
    rows = pack_documents(frame(spark, texts), path(FILES[1]), end_id=0, size=128).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.length, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, ids in zip(texts, expected_ids(FILES[1], [t or "" for t in texts.values()]), strict=True):
        assert sum((p[2] for p in sorted(pieces[i])), []) == [*ids, 0]
        assert all(p[3] == len(ids) + 1 and p[1] == len(p[2]) > 0 for p in pieces[i])
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert sum(r.length for r in rows) > 0.93 * 128 * len(sequences)


def test_attention_learns_a_pattern_and_sums_to_one():
    # Triples of 7 5 7 or 9 5 9 at random: after a 5 comes what stood before it.
    units = np.repeat(np.random.default_rng(3).choice([7, 9], 4000), 3)
    units[1::3] = 5
    inputs, owner = np.roll(units, 1), np.repeat(np.arange(120), 100)
    model = AttentionModel().fit(inputs, units, owner, steps=300)
    assert model.log_probabilities(inputs, units, owner)[2::3].mean() > -0.1
    every = [model.log_probabilities(inputs[:30], np.where(np.arange(30) == 20, u, units[:30]), owner[:30])[20] for u in range(UNITS)]
    assert np.exp(every).sum() == pytest.approx(1, abs=1e-4)


def test_scores_of_texts(spark):
    texts = corpus()
    docs = frame(spark, texts)
    rows = {r.doc_id: r for r in score_texts(docs, docs.where("doc_id % 4 <> 0"), path(FILES[1])).collect()}
    tokens = {i: [*NOT_SPACE.findall(lower(t)), None] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if i % 4 for w in ws)
    total = sum(counts.values())
    assert set(rows) == set(texts)
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert rows[i].base_score == pytest.approx(base) and rows[i].score < 0


def test_scores_know_what_followed_what_late_in_long_texts(spark, monkeypatch):
    late = " ".join(f"{a} {b}" for a, b in [("apple", "river"), ("stone", "music")] * 20)
    training = frame(spark, {i: prose(i, 1500) + " " + late for i in range(8)})
    docs = frame(spark, {1: "apple river stone music " * 5, 2: "river river apple apple music music stone stone " * 2 + "apple apple river stone"})
    found = {r.doc_id: r.score for r in score_texts(docs, training, path(FILES[1])).collect()}
    assert found[1] > found[2] + 15
    monkeypatch.setattr("tillscope.llm.text_scores.FREQUENT_PAIRS", 3)  # nearly all pairs are joined
    assert {r.doc_id: r.score for r in score_texts(docs, training, path(FILES[1])).collect()} == pytest.approx(found)


def test_the_network_learns_from_all_texts(spark, monkeypatch):
    monkeypatch.setattr("tillscope.llm.text_scores.SAMPLE_DOCUMENTS", 1)
    docs = frame(spark, {i: prose(i, 300) for i in range(40)})
    others = frame(spark, {i: "river stone " * 300 if i % 2 else prose(i, 300) for i in range(40)})
    counts = corpus_counts(docs.union(others), path(FILES[1]), "text")
    start = docs.orderBy(F.xxhash64("doc_id"), "doc_id").first().doc_id
    same_start = others.where(F.col("doc_id") != start).union(docs.where(F.col("doc_id") == start))
    models = [fit_attention(x, counts, path(FILES[1]), "doc_id", "text") for x in (docs, same_start)]
    ids = np.array(expected_ids(FILES[1], ["river stone " * 50])[0])
    plain, taught = (m.log_probabilities(u.of[ids[:-1]], u.of[ids[1:]], np.zeros(len(ids) - 1, int)).mean() for u, m in models)
    assert taught > plain + 0.1


def test_empty_tables(spark, scratch_dir):
    none = frame(spark, corpus()).limit(0)
    assert pack_documents(none, path(FILES[1]), 0).isEmpty() and score_texts(none, none, path(FILES[1])).isEmpty()
    assert read_token_files(write_token_files(none, f"file://{scratch_dir}/none", path(FILES[0]), 2)).isEmpty()
