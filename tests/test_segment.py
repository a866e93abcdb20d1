"""Sentence segmentation: hand-derived small cases and operator equivalences."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from textloom.operators import segment as seg

# (doc_id, text, expected sentences) — each case pins one rule of the cutter.
CASES = [
    (0, "今天天气很好。我们去公园吧！好。", ["今天天气很好。", "我们去公园吧！"]),
    (1, "abc.abcd.", ["abcd."]),
    (2, "Hello. abc.", ["Hello.", "abc."]),
    (3, "Hello\nworld.", ["Helloworld."]),
    (4, "Really? Yes! Fine.", ["Really? Yes! Fine."]),
    (5, "Hello. ok", ["Hello.", "ok"]),
    (6, "Pi is 3.14 today.", ["Pi is 3.", "14 today."]),
    (7, "他想了很久……然后走了？", ["他想了很久…", "然后走了？"]),
    (8, "\u3000\u3000你好\u3000世界。", ["你好 世界。"]),
    (9, " \n\t\n", []),
    (10, "one\r\n\r\n\ttwo\xa0\rthree.", ["onetwothree."]),
    (11, "\U0001F600\U0001F600\U0001F600.\U0001F600\U0001F600\U0001F600\U0001F600.", ["\U0001F600" * 4 + "."]),
    (12, "\ufeffabc.", ["\ufeffabc."]),
    (13, "Hello.    .", ["Hello.", "."]),
    (14, "Wait... what", ["Wait.", "what"]),
    (15, "", []),
    (16, None, []),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(d, t) for d, t, _ in CASES], "doc_id long, text string")


def _by_doc(rows):
    out: dict[int, list[str]] = {}
    for r in rows:
        out.setdefault(r["doc_id"], []).append((r["sent_id"], r["sentence"]))
    return {d: [s for _, s in sorted(v)] for d, v in out.items()}


def test_segment_sentences_cases(docs):
    got = _by_doc(seg.segment_sentences(docs).collect())
    for doc_id, _, expected in CASES:
        assert got.get(doc_id, []) == expected, doc_id


def test_step_operators_equal_one_pass(docs):
    one_pass = {tuple(r) for r in seg.segment_sentences(docs).select("doc_id", F.col("sent_id").cast("int"), "sentence").collect()}
    steps = seg.drop_short_segments(seg.split_segments(docs))
    assert {tuple(r) for r in steps.collect()} == one_pass
    lines = seg.drop_blank_lines(seg.normalize_lines(docs))
    regrouped = seg.drop_short_segments(seg.segments_from_lines(lines))
    assert {tuple(r) for r in regrouped.collect()} == one_pass


def test_count_sentences_counts_empty_documents(docs):
    rows = seg.count_sentences(docs.withColumn("g", F.lit("all")), by=("g",)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["n_docs"] == len(CASES)
    assert r["n_sentences"] == sum(len(e) for _, _, e in CASES)
    assert r["n_empty_docs"] == sum(1 for _, _, e in CASES if not e)


def test_normalize_lines_keeps_empty_and_trailing_lines(spark):
    docs = spark.createDataFrame([(1, "a\r\n\r b \n"), (2, "")], "doc_id long, text string")
    rows = sorted(tuple(r) for r in seg.normalize_lines(docs).collect())
    assert rows == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (1, 3, ""), (2, 0, "")]


def test_custom_terminators(spark):
    docs = spark.createDataFrame([(1, "Really? Yes! Fine.")], "doc_id long, text string")
    got = [r["sentence"] for r in seg.segment_sentences(docs, "？！。….?!").orderBy("sent_id").collect()]
    assert got == ["Really?", "Yes!", "Fine."]
