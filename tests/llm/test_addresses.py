"""Page addresses: parts, word splitting, rules and verdicts, on made-up pages."""

from __future__ import annotations

import itertools
import math

import pytest

from tillscope.llm import url_filter
from tillscope.llm.url_filter import DICTIONARY_SHARE, Rules, WordSplitter

SCHEMA = "page_id long, url string, html string, rule int, host double"


def pages(spark, urls: list[str | None], html: str | None = "<p>free garden news and wood works to win</p><script>casino()</script>"):
    return spark.createDataFrame([(i, url, html, 1, 0.5) for i, url in enumerate(urls)], SCHEMA)


def test_words_are_split_at_least_cost():
    shares = {"the": 0.3, "rap": 0.1, "ist": 0.01, "therapist": 0.001, "t": 0.05, "he": 0.2, "rapist": 1e-5}
    splitter = WordSplitter(shares, ["bets"])
    cost = lambda word: -math.log10(shares[word]) if word in shares else -math.log10(DICTIONARY_SHARE) + (0 if word == "bets" else len(word))
    for letters in ("therapist", "therap", "bets", "thebets", "zzthe", "q"):
        ways = []
        for cuts in itertools.product([0, 1], repeat=len(letters) - 1):
            at = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(letters)]
            ways.append([letters[a:b] for a, b in itertools.pairwise(at)])
        found = splitter.split(letters)
        assert "".join(found) == letters
        assert sum(map(cost, found)) == pytest.approx(min(sum(map(cost, way)) for way in ways))
    assert splitter.split("a" * 64) == ("a" * 64,)


def test_longest_rule_wins_for_host_and_subdomains():
    rules = Rules(url_filter.RULES)
    assert rules.fitting("a.net", "/") == ("net/", "block")
    assert rules.fitting("m.example.net", "/en/5") == ("example.net/en/", "allow")
    assert rules.fitting("example.com", "/de/") == ("example.com/de/", "block")
    assert rules.fitting("x.org", "/fr/1") == ("org/fr/", "allow")
    for host, path in (("a.net", ""), ("anet", "/"), ("badexample.com", "/de/"), ("example.com", "/de"), ("net.org", "/en/"), ("", ""), ("a.net:80", "/")):
        assert rules.fitting(host, path) is None
    assert Rules([]).fitting("a.net", "/") is None


def test_verdicts_and_odd_addresses(spark):
    clean = [f"http://{name}.example.com/en/{i}" for i, name in enumerate(["gardennews", "woodworks", "freewood", "newsgarden"] * 20)]
    unwanted = [f"https://M.free-bets.Example.org/en/{i}?q=://x" for i in range(5)] + ["http://wincasino.example.com/"]
    odd = [None, "", "no scheme/en", "://", "ftp://Ünï.ORG#://a/b", "http://a.net/x", "x://" + "a." * 50_000 + "org/fr/" + "b" * 100_000, "http://h?/p"]
    rows = {r.page_id: r for r in url_filter.judge_addresses(pages(spark, clean + unwanted + odd)).collect()}
    assert len(rows) == len(clean + unwanted + odd)
    assert {rows[i].verdict for i in range(80)} == {"allow"}
    assert {rows[i].verdict for i in range(80, 86)} == {"block"}
    assert (rows[80].host, rows[80].path) == ("m.free-bets.example.org", "/en/0")
    assert rows[0].words[:2] == ["garden", "news"] and rows[85].words[:2] == ["win", "casino"]
    assert [(rows[i].host, rows[i].path) for i in range(86, 91)] == [("", "")] * 4 + [("Ünï.org", "")]
    assert (rows[91].rule, rows[91].verdict, rows[92].rule, rows[93].host, rows[93].path) == ("net/", "block", "org/fr/", "h", "")


def test_empty_and_repeated_pages(spark):
    assert url_filter.judge_addresses(pages(spark, [])).isEmpty()
    again = pages(spark, ["http://a.org/"], None)
    assert [r.verdict for r in url_filter.judge_addresses(again.union(again)).collect()] == ["allow", "allow"]
