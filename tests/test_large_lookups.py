"""Lexicons and gazetteers that are too large for literals give the same results by joins."""

from __future__ import annotations

from pyspark.sql import functions as F

from textloom.operators import mentions as mn
from textloom.plans import graph
from textloom.sources import lookups


def test_gazetteer_of_a_million_names(spark):
    names = spark.range(1_000_000).select(F.concat(F.lit("place "), "id").alias("name"), F.lit("GPE").alias("label"), F.lit("N").alias("agreement"))
    docs = spark.createDataFrame([(1, "We left Place 77 for Place 1000000. Ann stayed.")], "doc_id long, text string")
    # a number is no part of a name for the word-shape rules, so the lexicon says that these are
    lk = lookups.Lookups(lexicon={"77": "NNP", "1000000": "NNP", "we": "PRP"}, gazetteer_table=names)
    found = mn.chunk_entities(mn.annotate(docs, lk), with_agreement=True).orderBy("sent_id", "start_tok").collect()
    assert [(r["name"], r.label, r.agreement) for r in found] == [("Place 77", "GPE", "N"), ("Place 1000000", "ENTITY", None), ("Ann", "ENTITY", None)]


def test_relation_pairs_with_a_joined_gazetteer(spark, sf001, monkeypatch):
    expected = graph.relation_pairs_by_label(spark, sf001).collect()
    monkeypatch.setattr(graph, "load_lookups", lambda spark, data_dir: lookups.load_lookups(spark, data_dir, 10))
    assert sorted(graph.relation_pairs_by_label(spark, sf001).collect()) == sorted(expected)
