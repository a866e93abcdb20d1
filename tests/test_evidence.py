"""Names in Chinese text and sentences behind triples, against plain Python."""

from __future__ import annotations

import re

from textloom.operators import evidence
from textloom.plans import corpus, runs
from textloom.sources.lookups import load_lookups
from textloom.sources.tables import triples


def _edges(spark, data_dir):
    return [(r.source, r.edge, r.target) for r in triples(spark, data_dir).collect() if None not in (r.source, r.target)
            and not (r.line_no == 1 and (r.source.removeprefix("﻿"), r.target, r.edge) == ("source", "target", "edge"))]


def _longest_from_left(sentence, names):
    longest, at = max(map(len, names), default=0), 0
    while at < len(sentence):
        name = next((sentence[at : at + n] for n in range(longest, 1, -1) if sentence[at : at + n] in names and at + n <= len(sentence)), None)
        if name:
            yield at, name
        at += len(name or "x")


def test_names_in_chinese_text(spark, sf001):
    names = {v for s, _, t in _edges(spark, sf001) for v in (s, t) if re.fullmatch("[一-鿿]{2,}", v)}
    want = {(r.doc_id, r.sent_id, *m) for r in corpus.corpus_sentences(spark, sf001).collect() for m in _longest_from_left(r.sentence, names)}
    found = runs.chinese_text_mentions(spark, sf001).collect()
    assert want and {tuple(r) for r in found} == want and len(found) == len(want)


def test_names_that_overlap_or_stand_apart(spark):
    names = spark.createDataFrame([(n,) for n in ("北京", "北京大学", "大学生", "学生", "a北京", "北")], "name string")
    texts = ["北京大学生去北京", "北 京𝄞北京大学", "", "大学学生"]
    sentences = spark.createDataFrame([(1, i, t) for i, t in enumerate(texts)], "doc_id long, sent_id int, sentence string")
    found = evidence.find_names(sentences, evidence.han_names(names)).collect()
    assert {tuple(r)[1:] for r in found} == {(0, 0, "北京大学"), (0, 6, "北京"), (1, 4, "北京大学"), (3, 2, "学生")}
    assert evidence.find_names(sentences, names.limit(0)).isEmpty()
