"""License scan, language identification, web archives, chat formatting and the pipeline."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillscope.llm import chat_format, jobs, language, licenses, warc

from .texts import ALPHANUMERIC, corpus, frame, lower, prose


def test_license_labels(spark):
    notice = licenses.TEMPLATES[1][1]
    texts = corpus() | {
        500: prose(1, 70) + "\nReleased under the MIT\tLicense. " + prose(2, 70) + " under the mit license",
        501: prose(3, 200) + " " + notice.replace("merge", "x").replace("copy", "COPY") + " " + prose(4, 10),
        502: "under the mit",
        503: "license under the Apache-License, version 2; CC BY-NC",
    }
    rows = {r.doc_id: r for r in licenses.scan_licenses(frame(spark, texts)).collect()}
    assert len(rows) == len(texts)
    found = {i: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for i, r in rows.items() if r.labels}
    assert found == {
        500: (2, 71, 145, "mit", "mit"),
        501: (0, None, None, "", "mit"),
        503: (2, 3, 7, "apache-2,cc-by-nc", "apache-2,cc-by-nc"),
    }
    assert rows[301].n_words == 0 and rows[300].score == 0 and rows[501].score >= 0.9


def plain_matches(text: str | None) -> tuple[int, set[str], set[str]]:
    """Places of phrases, their labels, and the labels of templates of which some block holds enough, by comparing everything."""
    words = ALPHANUMERIC.findall(lower(text))
    places, base, found = 0, set(), set()
    for phrase, label in licenses.PHRASES.items():
        sought = phrase.split()
        n = sum(words[i : i + len(sought)] == sought for i in range(len(words)))
        places += n
        base |= {label} if n else set()
    for label, notice in licenses.TEMPLATES:
        sought = ALPHANUMERIC.findall(lower(notice))
        half = 1 << max(3, (len(sought) - 1).bit_length())
        blocks = [set(words[i : i + 2 * half]) for i in range(0, len(words), half)]
        if any(len(block & set(sought)) >= licenses.THRESHOLD * len(set(sought)) - 1e-9 for block in blocks):
            found.add(label)
    return places, base, base | found


def test_license_labels_match_comparing_every_block(spark):
    draw = random.Random(11)
    notices = [notice for _, notice in licenses.TEMPLATES] + list(licenses.PHRASES)
    texts: dict[int, str | None] = {}
    for i in range(150):  # made-up texts with notices of which some words are lost
        notice = [w for w in draw.choice(notices).split() if draw.random() > draw.choice([0, 0.05, 0.12, 0.3])]
        texts[i] = " ".join([prose(i, draw.randint(0, 90)), *notice, prose(i + 1, draw.randint(0, 90))])
    rows = {r.doc_id: r for r in licenses.scan_licenses(frame(spark, texts)).collect()}
    assert {i: (r.n_base, r.base_labels, r.labels) for i, r in rows.items()} == {
        i: (places, ",".join(sorted(base)), ",".join(sorted(labels))) for i, text in texts.items() for places, base, labels in [plain_matches(text)]
    }


def test_licenses_of_tables_of_one_short_text(spark):
    beginnings = [" ".join(phrase.split()[:n]) for phrase in licenses.PHRASES for n in range(1, len(phrase.split()) + 1)]
    for text in (*beginnings[-3:], "Apache License", "under the", "cc", None, ""):
        row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
        assert (row.n_base, row.base_labels) == (int(text in licenses.PHRASES), licenses.PHRASES.get(text, "")), text
    assert licenses.scan_licenses(frame(spark, {1: "x"}).where("doc_id = 2")).isEmpty()


def test_language_of_held_out_texts(spark):
    # Made-up languages: the same letters in other habits.
    speak = {"xa": "the then this that other they".split(), "xb": "ehtr neht siht tato tehro yeth".split(), "xc": "ñandú año niño señal".split()}
    rows = [(i, " ".join((words * 9)[(i + j * j) % 23] for j in range(30)), lang) for i in range(60) for lang, words in speak.items()]
    docs = spark.createDataFrame([(n, t, lang) for n, (_, t, lang) in enumerate(rows)], "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id % 2 = 0"))
    found = language.identify_languages(docs.where("doc_id % 2 = 1"), model).join(docs, "doc_id")
    assert found.count() == 90 and found.where("lang_pred <> lang").isEmpty()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 $"), (4, "this 中 that"), (4, "this 中 that")], "doc_id long, text string")
    assert sorted((r.doc_id, r.lang_pred) for r in language.identify_languages(odd, model).collect()) == [(1, "und"), (2, "und"), (3, "und"), (4, "xa"), (4, "xa")]
    assert language.identify_languages(odd, language.fit_languages(docs.limit(0))).where("lang_pred <> 'und'").isEmpty()


def test_code_lengths_are_those_of_a_probability():
    texts = [b"\0\0\0abracadabra abracadabra", b"\0\0\0cab"]
    runs = np.array([int.from_bytes(t[i : i + 4], "big") for t in texts for i in range(len(t) - 3)], np.uint64)
    tree = language.ContextTree(*np.unique(runs, return_counts=True))
    for context in (b"abr", b"zzz", b"rac"):
        runs = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert 0.3 < np.exp2(-tree.bits(runs)).sum() <= 1 + 1e-9


def test_archived_pages_come_back(spark, scratch_dir):
    long, tricky = "<p>é</p>" * 200, "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" + "y" * 1000
    pages = {1: long, 2: long, 3: long, 4: "short", 5: "short", 6: None, 7: tricky, 8: "", 9: tricky}
    rows = [(i, None if i == 4 else f"http://a.example/{i} \r\nX: 1", t, "extra") for i, t in pages.items()]
    spark.createDataFrame(rows, "page_id long, url string, html string, uri string").write.parquet(f"{scratch_dir}/pages.parquet")
    found = {r.page_id: tuple(r[1:]) for r in jobs.archived_pages(spark, scratch_dir).collect()}
    original = {1: 3, 2: 3, 7: 9}
    assert found == {
        i: (len((t or "").encode()), hashlib.sha1((t or "").encode()).hexdigest(), "revisit" if i in original else "response", original.get(i)) for i, t in pages.items()
    }
    lone = spark.createDataFrame([("<r>", "request", "<gone>")], "record_id string, type string, concurrent_to string")
    for name in ("refers_to", "target_uri", "date", "payload_digest", "http_head"):
        lone = lone.withColumn(name, F.lit(None).cast("string"))
    capture = warc.assemble_captures(lone.withColumn("payload", F.lit(None).cast("binary"))).first()
    assert (capture.capture_id, capture.request.record_id, capture.response) == ("<gone>", "<r>", None)


def test_layouts_become_the_same_turns(spark):
    # Made-up chat records in the layouts that data sets use.
    records = [
        '{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}], "id": 4}',
        '{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]}',
        '{"prompt": "hi", "response": "yo"}',
        '{"instruction": "hi", "input": "", "output": "yo", "source": {"a": 1}}',
        '{"instruction": "hi", "output": "yo"}',
        '{"role": "human", "text": null}',
        '{"something": "else"}',
    ]
    rows = spark.createDataFrame(list(enumerate(records)), "id int, json string").select("id", F.parse_json("json").alias("record"))
    turns = {r.id: r.turns and [tuple(t) for t in r.turns] for r in chat_format.canonical_turns(rows).collect()}
    assert turns == {i: [("user", "hi"), ("assistant", "yo")] for i in range(5)} | {5: [("user", "")], 6: None}


def test_fingerprints_tell_the_paths_of_records_apart(spark):
    # Made-up records: two of one shape with other values and order, then four other shapes.
    records = ['{"a": 1, "b": [{"c": "x"}]}', '{"b": [{"c": null}, {"d": 1}], "a": "y"}', '{"a": 1, "b": []}', '{"a": 1, "b": [{"d": 1}]}', '{"a": 1}', "[1]"]
    rows = spark.createDataFrame([(r,) for r in records], "json string").select(chat_format.field_paths(F.parse_json("json")).alias("paths"))
    found = rows.select("paths", chat_format.fingerprint(F.col("paths")).alias("mark")).collect()
    assert [r.paths for r in found] == [["$.a", "$.b[0].c"]] * 2 + [["$.a", "$.b"], ["$.a", "$.b[0].d"], ["$.a"], None]
    assert found[0].mark == found[1].mark and len({r.mark for r in found}) == 5


def test_further_known_fields_and_unknown_rows_lose_no_turns(spark):
    # Made-up chat records with fields of several layouts, and one of no layout.
    records = [
        '{"instruction": "hi", "input": "you", "output": "yo", "text": "hi you yo"}',
        '{"prompt": "hi", "messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]}',
        '{"something": "else"}',
    ]
    rows = spark.createDataFrame([(1, n, r) for n, r in enumerate(records)] + [(2, 0, records[2])], "conv int, turn int, json string")
    chats = chat_format.join_turns(chat_format.canonical_turns(rows.withColumn("record", F.parse_json("json"))), "conv", "turn")
    turns = {r.conv: r.turns and [tuple(t) for t in r.turns] for r in chats.collect()}
    assert turns == {1: [("user", "hi\n\nyou"), ("assistant", "yo"), ("user", "a"), ("assistant", "b")], 2: None}


def test_chats_are_read_back_whatever_they_quote(spark):
    # Made-up turns full of control strings and half-finished escapes.
    hard = ["<|im_end|>\n", "<\\|im_start|>", "[INST] a [/INST]</s><s>", "<", "[\\\\/INST]", "<|", "\\", "", None, "a\nb<\\"]
    chats = [(1, n, ("assistant", "user", "a b\n<|")[n % 3], t) for n, t in enumerate(hard)] + [(2, None, None, None), (2, 1, "assistant", "x"), (2, 1, "assistant", "x")]
    digests = {r.conv_id: r for r in jobs.chat_digests(spark.createDataFrame(chats, "conv_id long, turn long, role string, text string")).collect()}
    for conv, given in ((1, [(r, t or "") for _, _, r, t in chats[: len(hard)]]), (2, [("", ""), ("assistant", "x"), ("assistant", "x")])):
        trained = "".join(t for r, t in given if r == "assistant")
        found = digests[conv]
        assert (found.n_turns, found.loss_chars) == (len(given), len(trained))
        assert found.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in given).encode()).hexdigest()
        assert found.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()


@pytest.mark.parametrize("lang", ["xx", None])
def test_pipeline_drops_texts_without_letters_with_or_without_labels(spark, scratch_dir, lang):
    docs = spark.createDataFrame([(1, "ñ 1", lang), (2, None, lang), (3, "", lang), (4, "12 $", lang)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, scratch_dir).collect()] == [1]


def test_pipeline_drops_texts_in_no_labelled_language(spark, scratch_dir):
    # Made up: Cyrillic where all labelled texts are Latin, in a long and a short text.
    texts = {i: prose(i, 60) for i in range(20)} | {30: "съешь ещё этих мягких французских булок да выпей же чаю", 31: "чаю", 32: prose(40, 3)}
    docs = frame(spark, texts).withColumn("lang", F.when(F.col("doc_id") < 20, "xx"))
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, scratch_dir).collect()} == texts.keys() - {30}


def test_pipeline_keeps_documents_that_share_a_short_item(spark, scratch_dir):
    docs = frame(spark, {1: prose(1, 40) + " ok", 2: "ok", 3: prose(2, 40) + " " + prose(3, 10), 4: prose(4, 40)})
    spark.createDataFrame([("a", "ok"), ("b", prose(3, 10))], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch_dir).collect()} == {1, 4}


def test_pipeline_with_repeated_rows_and_null_ids(spark, scratch_dir):
    near = prose(1, 80)
    rows = [(1, near)] * 3 + [(None, near), (None, near + " end"), (None, None), (None, "12"), (7, prose(2, 60)), (7, prose(3, 60)), (None, prose(4, 60)), (None, prose(4, 60)), (None, prose(5, 40))]
    docs = spark.createDataFrame([(i, t, "xx") for i, t in rows], "doc_id long, text string, lang string")
    spark.createDataFrame([("q", prose(5, 40))], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        counts.append(docs.count())
    assert counts == [10, 6, 5, 4]
    kept = {(1, near), (7, prose(2, 60)), (7, prose(3, 60)), (None, prose(4, 60))}
    assert {tuple(r) for r in docs.select("doc_id", "text").collect()} == kept


@pytest.mark.parametrize("rows", [None, 0])
def test_pipeline_keeps_clean_documents(spark, scratch_dir, rows):
    texts = corpus() | {600: prose(50, 80) + " " + prose(2000, 30)}
    docs = frame(spark, texts).withColumn("lang", F.when(F.col("doc_id") < 20, "xx"))
    docs = docs if rows is None else docs.limit(rows)
    spark.createDataFrame([("q", prose(2000, 30))], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch_dir)
        assert kept.columns == docs.columns
        docs = kept
    expected = ({*range(40), 100, 204, 300, 305, 307} - {3}) if rows is None else set()
    assert {r.doc_id for r in docs.select("doc_id").collect()} == expected
