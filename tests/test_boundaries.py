"""Learned sentence boundaries: abbreviations and starters come from the corpus."""

from __future__ import annotations

from textloom.operators import boundaries as bd

# Made-up English: a title always written with a period, a pronoun that
# always ends its sentence, and "He" that starts sentences.
TEXTS = [
    (i, f"Dr. Vale met him. He left early. Dr. Orn saw the dock with him. Soon, he waved to Vale{i}.")
    for i in range(8)
]


def test_learns_titles_not_pronouns(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    model = bd.learn(docs)
    abbreviations, starters = ({r["type"] for r in t.collect()} for t in (model.abbreviations, model.starters))
    assert "dr" in abbreviations
    assert "him" not in abbreviations
    assert "he" in starters
    got = [r["sentence"] for r in bd.learned_sentences(docs.filter("doc_id = 0"), model).orderBy("sent_id").collect()]
    assert got == ["Dr. Vale met him.", "He left early.", "Dr. Orn saw the dock with him.", "Soon, he waved to Vale0."]
