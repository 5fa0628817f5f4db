"""Made-up documents for the tests, with odd rows among them."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, labels int, score string"
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NOT_SPACE = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = [a + b + c for a in ("ka", "lo", "mé", "tu") for b in ("ri", "san", "Do") for c in ("", "n", "ve", "x1")]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "", ",", ".\n", ". "]) for _ in range(words))


def corpus() -> dict[int, str | None]:
    """Texts by id: prose, exact and near copies, a long text, and null, empty, blank and wordless ones."""
    texts = {i: prose(i, 30 + 7 * i) for i in range(40)}
    for i in range(30):  # copies of one text, each with one word changed
        words = prose(99, 120).split(" ")
        words[4 * i] = f"changed{i}"
        texts[100 + i] = " ".join(words)
    texts |= {200 + i: texts[3] for i in range(5)} | {300: prose(7, 40_000), 301: None, 302: "", 303: " \n\t", 304: "$$ -- ##", 305: "ok", 306: "OK", 307: "日本語 текст ñ"}
    return texts


def frame(spark, texts: dict[int, str | None]):
    """The texts as documents, with extra columns named like results."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], SCHEMA).repartition(3)
