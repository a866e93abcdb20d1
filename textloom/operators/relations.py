"""Relations between the entities of a sentence, read off the verbs between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.functions.arrays import explode_rows, let
from textloom.operators.coref import DEFAULT_LOOKBACK, resolutions
from textloom.sources.lookups import Lookups

VERB_TAGS = ("VB", "VBD")


def entities(sents: Column, resolved: Column) -> Column:
    """A document's mentions and resolved pronouns in order, as (sent_id, start_tok, end_tok, name).

    A pronoun has the name of its antecedent; one inside a mention is left out.
    """

    def entity(sent_id: Column, start: Column, end: Column, name: Column) -> Column:
        return F.struct(sent_id.cast("int").alias("sent_id"), start.cast("int").alias("start_tok"), end.cast("int").alias("end_tok"), name.alias("name"))

    named = F.flatten(F.transform(sents, lambda s, i: F.transform(s["mentions"], lambda m: entity(i, m["start_tok"], m["end_tok"], m["name"]))))

    def stands_alone(r: Column) -> Column:
        inside = F.exists(F.get(sents, r["sent_id"])["mentions"], lambda m: r["tok_id"].between(m["start_tok"], m["end_tok"]))
        return r["by_agreement"].isNotNull() & ~inside

    pronouns = F.transform(F.filter(resolved, stands_alone), lambda r: entity(r["sent_id"], r["tok_id"], r["tok_id"], r["by_agreement"]))
    return F.array_sort(F.concat(named, pronouns))


def _verb_between(sent: Column, left: Column, right: Column) -> Column:
    """The first verb between two entities of a sentence in lower case, or null."""
    first, last = left["end_tok"] + 1, right["start_tok"] - 1
    places = F.when(first <= last, F.sequence(first, last))
    return F.lower(F.get(sent["tokens"], F.get(F.filter(places, lambda i: F.get(sent["tags"], i).isin(*VERB_TAGS)), F.lit(0))))


def extract_relations(annotated: DataFrame, lk: Lookups, lookback: int = DEFAULT_LOOKBACK) -> DataFrame:
    """One row per relation found: doc_id, sent_id, source, target, edge.

    Two neighbouring entities of a sentence with different names (ignoring
    case) are related by the first verb between them. A document is one
    projection, linear in its length.
    """

    def pairs(sents: Column) -> Column:
        def related(found: Column) -> Column:
            def pair(left: Column, i: Column) -> Column:
                right = F.get(found, i + 1)
                near = (left["sent_id"] == right["sent_id"]) & (F.lower(left["name"]) != F.lower(right["name"]))
                verb = F.when(near, _verb_between(F.get(sents, left["sent_id"]), left, right))
                return F.struct(left["sent_id"].alias("sent_id"), left["name"].alias("source"), right["name"].alias("target"), verb.alias("edge"))

            return F.filter(F.transform(found, pair), lambda p: p["edge"].isNotNull())

        return let(entities(sents, resolutions(sents, lk, lookback)), related)

    return explode_rows(annotated, ["doc_id"], let(F.col("sents"), pairs), "r").select("doc_id", "r.*")


def count_relations(relations: DataFrame) -> DataFrame:
    """One row per distinct (source, edge, target): n_found, and n_docs with the relation."""
    per_document = relations.groupBy("source", "edge", "target", "doc_id").agg(F.count("*").alias("n"))
    return per_document.groupBy("source", "edge", "target").agg(F.sum("n").alias("n_found"), F.count("*").alias("n_docs"))
