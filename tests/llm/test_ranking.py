"""Ranked search against scores of all pairs, over small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from textloom.llm import ranking

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(documents, queries, k=10):
    counts = {i: Counter(_terms(t)) for i, t in enumerate(t for _, t in documents)}
    n = sum(bool(c) for c in counts.values())
    length = sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    rows = []
    for item, text in set(queries):
        scores = []
        for (doc_id, _), c in zip(documents, counts.values()):
            m = 100 - 75 + ((75 * c.total() * n) // length)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m)) for t in _terms(text))
            scores.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(s for s in scores if s[0])[:k], 1)]
    return sorted(rows, key=repr)


@pytest.mark.parametrize(("shard", "per_pass"), [(4096, 2000), (50, 7)])
def test_ranking(spark, monkeypatch, shard, per_pass):
    for name, value in (("SHARD", shard), ("QUERIES", per_pass)):
        monkeypatch.setattr(ranking, name, value)
    rnd = random.Random(6)

    def word():
        return f"w{int(rnd.paretovariate(0.5)) % 900}"

    texts = [" ".join(word() for _ in range(rnd.choice([2, 30, 200]))) for _ in range(400)]
    texts += [texts[0]] * 30 + [None, "", " .,! ", "W1 w1 W1-w1", "Ünï Ü", "w2 " * 5000]
    documents = [(7 * i % 1009, t) for i, t in enumerate(texts)]
    queries = [(i, " ".join(word() for _ in range(rnd.choice([1, 4, 25])))) for i in range(20)]
    queries += [queries[0], (50, texts[0]), (51, None), (52, "?"), (53, "unheard"), (54, "ünï Ünï w1"), (None, "w3 w4")]
    frame = spark.createDataFrame([(i, t, "clash", 1) for i, t in documents], "doc_id long, text string, terms string, score int")
    found = ranking.rank_documents(frame.repartition(3), spark.createDataFrame(queries, "item_id long, text string")).collect()
    assert sorted(map(tuple, found), key=repr) == _ranked(documents, queries)


def test_no_documents_and_no_queries(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.rank_documents(documents.limit(0), queries).isEmpty()
    assert ranking.rank_documents(documents, queries.limit(0)).isEmpty()
