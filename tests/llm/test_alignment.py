"""Two tokenizers side by side, against a token-by-token alignment of whole texts."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from tillscope.llm import token_alignment
from tillscope.llm.storage import written
from tillscope.llm.subwords import tokenizer_folder

from .texts import corpus, frame

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups of ids of both tokenizers, found by walking over the common ends."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    if not text:
        return []
    if not plain_groups.__dict__:
        plain_groups.a = Tokenizer.from_file(os.path.join(tokenizer_folder(), FILES[0]))
        plain_groups.a.encode_special_tokens = True
        plain_groups.b = SentencePieceProcessor(model_file=os.path.join(tokenizer_folder(), FILES[1]))
    a, b = plain_groups.a.encode(" " + text, add_special_tokens=False), plain_groups.b.encode(text)
    assert ByteLevel().decode(a.tokens) == " " + text
    pieces = [plain_groups.b.id_to_piece(i) for i in b]
    b_bytes = [bytes([int(p[1:-1], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode() for p in pieces]
    if b"".join(b_bytes) != (" " + text).encode():
        return []
    characters = token_alignment._byte_characters()
    assert sorted(characters.values()) == list(range(256)) and characters["Ġ"] == 0x20 and characters["Ċ"] == 0x0A
    a_ends, b_ends = list(accumulate(map(len, a.tokens))), list(accumulate(map(len, b_bytes)))
    groups, i, j = [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        i2, j2 = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
        groups.append((a.ids[i:i2], b[j:j2]))
        i, j = i2, j2
    return groups


def test_shared_cuts_are_all_common_ends():
    draw = np.random.default_rng(7)
    for _ in range(500):
        n = int(draw.integers(1, 50))
        bounds = np.unique(np.append(draw.integers(1, n + 1, 2), n))
        a, b = (np.union1d(bounds, draw.integers(1, n + 1, draw.integers(0, 40))) for _ in range(2))
        assert token_alignment.shared_cuts(a, b, np.append(0, bounds)).tolist() == np.intersect1d(a, b).tolist()


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT_PAIRS, 40])
def test_groups_and_link_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    texts = corpus() | {
        400: "<|endoftext|> <s> </s> <unk> <0x41> ▁ sign", 401: " ", 402: "  two  spaces \n\n\t tabs  ", 403: "é ﬁ ½ 👩‍👩‍👧 \x00\x01 　 \xa0", 404: "a" * 3000,
        405: "▁", 406: "unspaced" * 50, 407: " lead", 408: "日本語のテキスト、한국어 텍스트",
    }
    del texts[300]
    texts[300] = texts[30] * 20
    files = [os.path.join(tokenizer_folder(), name) for name in FILES]
    aligned = written(token_alignment.align_tokens(frame(spark, texts), *files))
    got = {r.doc_id: r for r in token_alignment.weigh_links(aligned).collect()}
    expected = {i: plain_groups(text) for i, text in texts.items()}
    links = Counter((a[-1], b[-1]) for groups in expected.values() for a, b in groups)
    best: dict[int, int] = defaultdict(int)
    for (_, b), n in links.items():
        best[b] = max(best[b], n)
    assert got.keys() == expected.keys()
    for i, groups in expected.items():
        counts = [(links[a[-1], b[-1]], best[b[-1]]) for a, b in groups]
        told = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        row = got[i]
        assert row.groups == told, i
        assert (row.n_a, row.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert (row.n_links, row.count_sum, row.n_best) == (len(groups), sum(n for n, _ in counts), sum(n == top for n, top in counts))
    assert not expected[400] and not expected[405] and expected[401] and expected[403]


def test_no_documents_and_repeated_ones(spark):
    files = [os.path.join(tokenizer_folder(), name) for name in FILES]
    none = written(token_alignment.align_tokens(frame(spark, {1: "x"}).where("doc_id = 2"), *files))
    assert token_alignment.weigh_links(none).isEmpty()
    twice = frame(spark, {1: "one two"})
    rows = token_alignment.weigh_links(written(token_alignment.align_tokens(twice.union(twice), *files))).collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0].count_sum == 2 * rows[0].n_links
