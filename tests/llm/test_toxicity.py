"""The toxicity model on made-up texts whose labels follow a known rule."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from textloom.llm import toxicity

SCHEMA = "doc_id long, text string, score string, toxic string"


def _texts(n: int) -> list[tuple[int, str, int]]:
    """Made-up texts, toxic if and only if they hold both "rude" and the name of a group."""
    rnd = random.Random(4)
    rows = []
    for i in range(n):
        rude, group = rnd.random() < 0.5, rnd.random() < 0.5
        words = [f"w{rnd.randrange(200)}" for _ in range(30)] + ["rude"] * rude + ["martians"] * group
        rnd.shuffle(words)
        rows.append((i, " ".join(words), int(rude and group)))
    return rows


def test_products_of_terms_are_those_of_all_pairs():
    rnd = np.random.default_rng(1)
    terms = toxicity.hashed_terms("one two three four")
    machine = toxicity.Machine(terms, rnd.normal(size=len(terms)), rnd.normal(size=(len(terms), 3)), 0.2)
    held = np.flatnonzero(np.isin(terms, toxicity.hashed_terms("Two, three! five two")))
    margin = 0.2 + machine.weights[held].sum() + sum(machine.factors[i] @ machine.factors[j] for i, j in combinations(held, 2))
    assert machine.score("Two, three! five two") == pytest.approx(1 / (1 + np.exp(-margin)))
    assert machine.score(None) == machine.score("") == machine.score("five") == pytest.approx(1 / (1 + np.exp(-0.2)))


def test_pairs_of_terms_are_learned_and_held_out_labels_are_not(spark):
    rows = _texts(1500)
    texts = [(i, t, "clash", "clash") for i, t, _ in rows] + [(5000, None, None, None), (5001, "", None, None), (5002, "rude martians " * 20_000, None, None), (5002, "rude", None, None)]
    documents = spark.createDataFrame(texts, SCHEMA).repartition(4)
    # the held-out labels are wrong: learning from them would show
    labels = spark.createDataFrame([(i, y if i % 5 else 1 - y) for i, _, y in rows] + [(7, None)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(documents, labels, F.col("doc_id") % 5 == 0).collect()
    assert len(found) == len(texts) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) and r.held_out == (r.doc_id % 5 == 0) for r in found)
    predicted = {r.doc_id: r.predicted for r in found if r.doc_id < 5000}
    assert np.mean([predicted[i] == y for i, _, y in rows if i % 5 == 0]) > 0.97
    assert sorted(r.predicted for r in found if r.doc_id == 5002) == [0, 1]


def test_without_labels_of_both_kinds(spark):
    documents = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for given in (labels, labels.limit(0)):
        assert all(r.score < 0.01 and r.predicted == 0 for r in toxicity.score_toxicity(documents, given, F.lit(False)).collect())
    assert toxicity.score_toxicity(documents.limit(0), labels, F.lit(False)).isEmpty()
