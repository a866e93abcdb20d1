"""English pipeline: sentences, tokens, tags, mentions, resolution and clusters."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from textloom.operators import mentions as mn
from textloom.sources.lookups import Lookups, load_lookups

# Small hand-made lookup tables for the cases below.
LOOKUPS = Lookups(
    abbreviations=("mr.", "mrs.", "ms.", "dr.", "prof.", "e.g.", "i.e."),
    lexicon={
        **{w: "PRP" for w in ["he", "she", "it", "they", "him", "her", "them"]},
        **{w: "PRP$" for w in ["his", "its", "their"]},
        **{w: "DT" for w in ["the", "a", "an", "this", "that"]},
        **{w: "IN" for w in ["of", "in", "on", "for", "with", "by", "as", "at", "from"]},
        **{w: "CC" for w in ["and", "or"]},
        "to": "TO",
        **{w: "VB" for w in ["is", "was", "be", "are", "have", "been"]},
        **{w: "RB" for w in ["also", "now", "recently"]},
    },
    gazetteer_label={"alice": "PERSON", "mary": "PERSON", "bob": "PERSON", "john": "PERSON", "new york": "GPE"},
    gazetteer_agreement={"alice": "F", "mary": "F", "bob": "M", "john": "M", "new york": "N"},
    pronouns={
        **{w: "M" for w in ["he", "him", "his"]},
        **{w: "F" for w in ["she", "her"]},
        **{w: "N" for w in ["it", "its"]},
        **{w: "PL" for w in ["they", "them", "their"]},
    },
)

TEXTS = [
    (1, "Mary grows beans. The rabbits ate them, but John built her a fence. It holds. She paid him in soup."),
    (2, "In New York it snowed. Bob slipped."),
    (3, "Heather left. Bob met Michelle and Chen. He stayed."),
    (4, "It rained. nobody came."),
    (5, "Mary paid 3.50 in New York, e.g. for tea! Was it good? Mary said so."),
]


@pytest.fixture(scope="module")
def annotated(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    return mn.annotate(docs, LOOKUPS).cache()


def test_sentence_counts(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    rows = mn.split_english_sentences(docs, LOOKUPS).groupBy("doc_id").count().collect()
    assert {r["doc_id"]: r["count"] for r in rows} == {1: 4, 2: 2, 3: 3, 4: 2, 5: 3}


def test_mentions(annotated):
    got = {}
    for r in mn.chunk_entities(annotated).collect():
        got.setdefault(r["doc_id"], []).append((r["name"], r["sent_id"], r["start_tok"], r["label"]))
    assert sorted(got[1]) == [("John", 1, 6, "PERSON"), ("Mary", 0, 0, "PERSON")]
    assert sorted(got[3]) == sorted(
        [("Heather", 0, 0, "ENTITY"), ("Bob", 1, 0, "PERSON"), ("Michelle", 1, 2, "ENTITY"), ("Chen", 1, 4, "ENTITY")]
    )
    assert 4 not in got
    assert sorted(got[5]) == [("Mary", 0, 0, "PERSON"), ("Mary", 2, 0, "PERSON"), ("New York", 0, 6, "GPE")]


def test_extract_mentions_keeps_empty_sentences(annotated):
    rows = mn.extract_mentions(annotated).filter("doc_id = 4").collect()
    assert [len(r["mentions"]) for r in rows] == [0, 0]


def test_tokens_split_abbreviations_and_decimals(annotated):
    toks = [r["token"] for r in mn.tokenize(annotated).filter("doc_id = 5 and sent_id = 0").orderBy("tok_id").collect()]
    assert toks[:4] == ["Mary", "paid", "3", "."]
    assert "e" in toks and toks[toks.index("e") + 1 : toks.index("e") + 4] == [".", "g", "."]
    tags = {r["token"]: r["pos"] for r in mn.tag_tokens(annotated).filter("doc_id = 5").collect()}
    assert tags["3"] == "CD" and tags["paid"] == "NN" and tags["Mary"] == "NNP" and tags["!"] == "PUNCT"


EXPECTED_RESOLUTIONS = [
    (1, 1, 3, "them", "Mary", None),
    (1, 1, 8, "her", "John", "Mary"),
    (1, 2, 0, "It", "John", None),
    (1, 3, 0, "She", "John", "Mary"),
    (1, 3, 2, "him", "John", "John"),
    (2, 0, 3, "it", "New York", "New York"),
    (3, 2, 0, "He", "Bob", "Bob"),
    (4, 0, 0, "It", None, None),
    (5, 1, 1, "it", "Mary", "New York"),
]
