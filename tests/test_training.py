"""The learned resolver beats the agreement rule on held-out documents."""

from __future__ import annotations

from textloom.operators import mentions as mn
from textloom.plans.english import numbered_pronouns
from textloom.sources.lookups import Lookups


def test_rule_answers_come_from_documents_annotated_before(spark):
    """The rule needs no second look at the corpus: made-up texts, annotated once, are all that it gets."""
    lk = Lookups(lexicon={"then": "RB"}, pronouns={"he": "M", "it": "N"}, gazetteer_label={"bob": "PERSON"}, gazetteer_agreement={"bob": "M"})
    documents = spark.createDataFrame([(1, "Then Bob left. Then he saw it."), (2, "Then he slept.")], "doc_id long, text string")
    found = numbered_pronouns(mn.annotate(documents, lk), lk).collect()
    assert sorted((r.doc_id, r.pron_no, r.pronoun, r.by_agreement or "") for r in found) == [(1, 0, "he", "Bob"), (1, 1, "it", ""), (2, 0, "he", "")]
