"""Which pages a crawl should keep, judged by their addresses.

Rules decide first: a rule names a host, which covers its subdomains, and the
start of a path. All other addresses are judged by their words. Host names run
words together, so they are first split by the unigram model that explains them
best (a Viterbi search over word frequencies of the pages' own text). A multinomial
naive Bayes model then weighs the words of host and path. It learns from the
addresses themselves: those that hold a word of ``UNWANTED_WORDS`` count as
examples to block, all others as examples to keep, so words that keep such company
come to count against an address too.

Every page and address is counted. What the tasks receive is bounded whatever the
corpus: the dictionary holds words above a fixed share of all words, and the word
weights lie in a fixed number of hashed places.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.storage import written

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
"""Host and start of the path, with what they decide; the longest rule that fits an address wins."""

UNWANTED_WORDS = [
    "ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "loans", "lottery", "nude",
    "phishing", "pills", "poker", "porn", "sex", "slots", "spam", "torrent", "viagra", "warez", "xxx",
]
"""Words whose presence makes an address an example of what to block."""

DICTIONARY_SHARE = 1e-6
"""A word is in the dictionary if at least this share of all words are it, so there are at most a million."""

LONGEST_WORD = 24
LONGEST_LABEL = 63
"""Letters that a host label can have; longer runs, which only paths hold, are left as they are."""

PLACES = 1 << 18
"""Word weights are kept in this many places; words that share one share its weight."""

SMOOTHING = 0.1
"""Times that each word counts as seen before any address is read."""

_RUNS = re.compile(r"[0-9]+|(?:[a-z]|[^\x00-\x7f])+")

def address_parts(url: Column | str) -> tuple[Column, Column]:
    """Host, lower-cased in A-Z, and path of an address; both empty if it is null or has no ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    after = F.when(url.contains("://"), F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    after = F.coalesce(after, F.lit(""))
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def word_shares(pages: DataFrame, html: str = "html") -> dict[str, float]:
    """The dictionary: which part of all words on the pages each frequent word is."""
    visible = F.regexp_replace(F.col(html), r"(?is)<script\b.*?</script>|<style\b.*?</style>|<[^>]*>", " ")
    words = pages.select(F.explode(F.split(F.lower(visible), r"[^\p{L}]+")).alias("word")).where(F.col("word") != "")
    counts = written(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    usable = F.col("word").rlike(f"^[a-z]{{1,{LONGEST_WORD}}}$") & (F.col("n") >= total * DICTIONARY_SHARE)
    return {r.word: r.n / total for r in counts.where(usable).collect()}


class WordSplitter:
    """Splits a run of letters into its most probable words.

    ``known`` words are in the dictionary whether or not the pages use them. A run
    of letters that is no word costs more than any word, and the more the longer it is.
    """

    def __init__(self, shares: dict[str, float], known: list[str]):
        self.unknown = -math.log10(DICTIONARY_SHARE)
        self.costs = dict.fromkeys(known, self.unknown) | {word: -math.log10(share) for word, share in shares.items()}
        self.split = lru_cache(maxsize=1 << 16)(self._search)

    def __reduce__(self):
        return _splitter_of_costs, (self.costs,)

    def _search(self, letters: str) -> tuple[str, ...]:
        if len(letters) > LONGEST_LABEL:
            return (letters,)
        best = [(0.0, 0)]
        for end in range(1, len(letters) + 1):
            starts = range(max(0, end - LONGEST_WORD), end)
            best.append(min((best[start][0] + self.costs.get(letters[start:end], self.unknown + end - start), start) for start in starts))
        words, end = [], len(letters)
        while end:
            start = best[end][1]
            words.append(letters[start:end])
            end = start
        return tuple(reversed(words))


def _splitter_of_costs(costs: dict[str, float]) -> WordSplitter:
    splitter = WordSplitter({}, [])
    splitter.costs = costs
    return splitter


def address_words(host: str, path: str, splitter: WordSplitter) -> list[str]:
    """The words of an address in order; every number reads 0, and those of the path begin with a slash."""
    out = []
    for part, mark in ((host, ""), (path.lower(), "/")):
        for run in _RUNS.findall(part):
            if not run.isascii():
                out.append(mark + run)
            elif run[0].isdigit():
                out.append(mark + "0")
            else:
                out += [mark + word for word in splitter.split(run)]
    return out


def _places(words: list[str]) -> list[int]:
    """Each word's place, once however often it is repeated, so no single long address outweighs the others."""
    return [zlib.crc32(word.encode()) % PLACES for word in dict.fromkeys(words)]


def word_weights(addresses: DataFrame, splitter: Broadcast[WordSplitter], unwanted: list[str]) -> tuple[float, np.ndarray]:
    """What speaks for blocking before any word is seen, and how much each word's place adds, as natural logarithms."""
    sought = frozenset(unwanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, PLACES + 1), np.int64)  # the last place counts addresses
        for batch in batches:
            for host, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = address_words(host, path, splitter.value)
                example = int(any(word.lstrip("/") in sought for word in words))
                np.add.at(seen[example], [*_places(words), PLACES], 1)
        used = np.flatnonzero(seen.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[0, used]), pa.array(seen[1, used])], ["place", "keep", "block"])

    tasks = addresses.select("host", "path").mapInArrow(count, "place long, keep long, block long")
    found = tasks.groupBy("place").agg(F.sum("keep").alias("keep"), F.sum("block").alias("block")).toArrow()
    counts = np.zeros((2, PLACES + 1))
    for i, name in enumerate(("keep", "block")):
        counts[i, found["place"].to_numpy()] = found[name].to_numpy()
    used = counts[:, :PLACES].any(0)  # what no address holds says nothing
    smoothed = (counts[:, :PLACES] + SMOOTHING) * used
    logs = np.log(smoothed[:, used] / smoothed.sum(1, keepdims=True))
    weights = np.zeros(PLACES, np.float32)
    weights[used] = logs[1] - logs[0]
    keep, block = counts[:, PLACES] + SMOOTHING
    return math.log(block / keep), weights


class Rules:
    """Rules found by host, so that a long list costs no more than a short one."""

    def __init__(self, rules: list[tuple[str, str]]):
        self.by_host: dict[str, list[tuple[str, str]]] = {}
        for rule, decision in rules:
            name, slash, start = rule.partition("/")
            self.by_host.setdefault(name, []).append((slash + start, decision))
        self.labels = max((name.count(".") + 1 for name in self.by_host), default=0)

    def fitting(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits an address, and what it decides."""
        labels = host.rsplit(".", self.labels)
        names = [".".join(labels[-n:]) for n in range(1, min(self.labels, len(labels)) + 1)]
        fits = [(name + start, decision) for name in names for start, decision in self.by_host.get(name, ()) if path.startswith(start)]
        return max(fits, key=lambda rule: (len(rule[0]), rule), default=None)


def judge_addresses(
    pages: DataFrame,
    rules: list[tuple[str, str]] = RULES,
    unwanted: list[str] = UNWANTED_WORDS,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Per page: page_id, host, path, rule, verdict, score and words.

    ``rule`` is the rule that decided, else null. ``score`` is the model's probability
    that the address should be blocked, given for all; above a half it blocks where no
    rule fits. An address that is null or has no ``://`` has no words, and the share of
    examples decides. Repeated rows are each reported; a null page_id stays null;
    other columns are ignored, and an empty table gives no rows.
    """
    host, path = address_parts(url)
    addresses = pages.select(F.col(page_id).cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    context = pages.sparkSession.sparkContext
    splitter = context.broadcast(WordSplitter(word_shares(pages, html), unwanted))
    model = context.broadcast((Rules(rules), *word_weights(addresses, splitter, unwanted)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ruled, prior, weights = model.value
        for batch in batches:
            found = []
            for host, path in zip(batch["host"].to_pylist(), batch["path"].to_pylist(), strict=True):
                words = address_words(host, path, splitter.value)
                odds = prior + float(weights[_places(words)].sum())
                rule, verdict = ruled.fitting(host, path) or (None, "block" if odds > 0 else "allow")
                found.append((rule, verdict, 0.5 * (1 + math.tanh(odds / 2)), words))
            rule, verdict, score, words = zip(*found, strict=True) if found else ([], [], [], [])
            columns = [pa.array(rule, pa.string()), pa.array(verdict, pa.string()), pa.array(score, pa.float64()), pa.array(words, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], ["page_id", "host", "path", "rule", "verdict", "score", "words"])

    return addresses.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string, score double, words array<string>")
