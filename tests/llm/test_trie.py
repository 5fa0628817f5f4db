"""The prefix trie of made-up conversations against one built in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tillscope.llm import conversation_trie, jobs

SCHEMA = "conv_id long, turn long, role string, text string, depth string, part double"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    totals = {}
    for path in sorted(members, key=len, reverse=True):
        children = [p for p in members if len(p) == len(path) + 1 and p[:-1] == path]
        saved = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        totals[path] = (len(children), sum(totals[c][1] for c in children) or 1, saved + sum(totals[c][2] for c in children))
    digest = lambda path: hashlib.sha256(",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path)).encode()).hexdigest()
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), *totals[p], digest(p)) for p, m in members.items()}


@pytest.fixture()
def uncoalesced(spark):
    """Keeps small tables in as many partitions as large ones have."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize(("shards", "held"), [(1000, 200_000), (3, 2)])
def test_trie_matches_one_in_memory(spark, uncoalesced, monkeypatch, shards, held):
    monkeypatch.setattr(conversation_trie, "SHARDS", shards)
    monkeypatch.setattr(conversation_trie._subtree_totals, "__defaults__", (held,))
    draw = random.Random(5)
    say = lambda: (draw.choice(["user", "assistant", None]), draw.choice(["hi", "ñ", None, "", "ok"]))
    rows, plain = [], {}
    for conv in range(-3, 60):
        turns = [say() for _ in range(draw.randint(1, 5))] if conv % 4 else [("user", "hi"), ("assistant", "ok"), ("user", "bye")][: 1 + conv % 3]
        rows += [(conv, None if i == 0 else 10 * i, role, text, "x", 0.0) for i, (role, text) in enumerate(turns)]
        plain[conv] = [(role or "", text or "") for role, text in turns]
    long = [("user", str(i % 7)) for i in range(3000)]  # most turns belong to one conversation
    rows += [(99, i, role, text, "x", 0.0) for i, (role, text) in enumerate(long)] + [(None, 1, "user", "lost", "x", 0.0)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    numbered = conversation_trie.numbered_turns(turns.where("conv_id = 99"))
    assert [(r.role, r.text) for r in sorted(numbered.collect(), key=lambda r: r.place)] == long
    assert numbered.select("part").distinct().count() > 1
    plain |= {99: long[:40], 100: []}
    nodes = jobs.shared_openings(turns.where("conv_id is null or conv_id <> 99 or turn < 40"), spark.createDataFrame([(100,), (5,), (None,)], "conv_id long")).collect()
    assert len(nodes) == len(set(nodes)) and {tuple(r) for r in nodes} == plain_trie(plain)


def test_repeated_turns_and_no_conversation(spark):
    row = (1, 2, "user", "again", "x", 0.0)
    nodes = {(r.depth, r.n_convs, r.saved_tokens) for r in jobs.shared_openings(spark.createDataFrame([row, row, (2, *row[1:])], SCHEMA)).collect()}
    assert nodes == {(0, 2, 5), (1, 2, 5), (2, 1, 0)}
    assert jobs.shared_openings(spark.createDataFrame([], SCHEMA)).isEmpty()
