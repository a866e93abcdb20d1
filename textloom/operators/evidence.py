"""Where texts mention the names of a graph: names in text without spaces, and sentences behind triples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.functions.arrays import explode_rows, let
from textloom.operators.coref import DEFAULT_LOOKBACK, resolutions
from textloom.operators.relations import entities
from textloom.sources.lookups import Lookups

#: Characters of Chinese names.
HAN = "[一-鿿]"


def han_names(vertices: DataFrame) -> DataFrame:
    """The distinct names of two or more Chinese characters and nothing else."""
    return vertices.where(F.col("name").rlike(rf"\A{HAN}{{2,}}\z")).select("name").distinct()


def _leftmost(matches: Column) -> Column:
    """Of matches (start, shorter, name) in order, those that start behind the last one taken."""
    none = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,name:string>>").alias("taken"))

    def step(state: Column, m: Column) -> Column:
        taken = F.concat(state["taken"], F.array(F.struct(m["start"].alias("start"), m["name"].alias("name"))))
        return F.when(m["start"] >= state["end"], F.struct((m["start"] + F.length(m["name"])).alias("end"), taken.alias("taken"))).otherwise(state)

    return F.aggregate(matches, none, step, lambda state: state["taken"])


def find_names(sentences: DataFrame, names: DataFrame) -> DataFrame:
    """Mentions of Chinese names, read from left to right with the longest name first: doc_id, sent_id, start, name.

    ``names`` are those of ``han_names``, any number of them. Each place in a sentence
    is joined by its first two characters with the lengths of names that start so, and what
    has such a length with the names themselves. Few names are broadcast by their size.
    """
    longest = names.agg(F.coalesce(F.max(F.length("name")), F.lit(0))).first()[0]
    lengths = names.groupBy(F.substring("name", 1, 2).alias("head")).agg(F.collect_set(F.length("name")).alias("lengths"))

    def places(chars: Column) -> Column:
        def rest(c: Column, i: Column) -> Column:
            following = F.regexp_extract(F.array_join(F.slice(chars, i + 1, longest), ""), rf"\A{HAN}{{2,}}", 0)
            return F.struct(i.alias("start"), F.when(c.between("一", "鿿"), following).otherwise("").alias("rest"))

        return F.filter(F.transform(chars, rest), lambda p: p["rest"] != "")

    starts = explode_rows(sentences, ["doc_id", "sent_id"], let(F.split("sentence", ""), places), "p").select("doc_id", "sent_id", "p.*")
    tried = starts.withColumn("head", F.substring("rest", 1, 2)).join(lengths, "head").withColumn("n", F.explode("lengths"))
    tried = tried.where(F.length("rest") >= F.col("n")).select("doc_id", "sent_id", "start", F.expr("left(rest, n)").alias("name"))
    match = F.struct("start", (-F.length("name")).alias("shorter"), "name")
    found = tried.join(names, "name").groupBy("doc_id", "sent_id").agg(F.array_sort(F.collect_list(match)).alias("matches"))
    return explode_rows(found, ["doc_id", "sent_id"], _leftmost(F.col("matches")), "m").select("doc_id", "sent_id", "m.start", "m.name")


def _pair(source: Column, target: Column) -> list[Column]:
    """Both names in lower case and in order, so that a triple and its reverse have one key."""
    return [F.least(F.lower(source), F.lower(target)).alias("a"), F.greatest(F.lower(source), F.lower(target)).alias("b")]


def find_evidence(triples: DataFrame, annotated: DataFrame, sentences: DataFrame, lk: Lookups, lookback: int = DEFAULT_LOOKBACK) -> DataFrame:
    """For each triple (source, edge, target) the sentences with both names: n_sentences, n_docs, and the first one.

    A pronoun counts under its antecedent's name. Sentences are reduced to pairs of names that the
    triples link and counted per pair, so a name with many triples or
    many sentences is never joined row by row.
    """
    linked = triples.select(*_pair(F.col("source"), F.col("target"))).distinct()
    known = linked.select(F.col("a").alias("name")).union(linked.select("b")).distinct()
    found = explode_rows(annotated, ["doc_id"], let(F.col("sents"), lambda s: entities(s, resolutions(s, lk, lookback))), "e")
    found = found.select("doc_id", "e.sent_id", F.lower("e.name").alias("name")).join(known, "name", "left_semi")
    together = found.groupBy("doc_id", "sent_id").agg(F.array_sort(F.collect_set("name")).alias("names")).where(F.size("names") > 1)
    left = together.select("doc_id", "sent_id", "names", F.posexplode("names").alias("i", "a"))
    pairs = left.select("doc_id", "sent_id", "a", F.explode(F.slice("names", F.col("i") + 2, F.size("names"))).alias("b")).join(linked, ["a", "b"], "left_semi")
    per_document = pairs.groupBy("a", "b", "doc_id").agg(F.count("*").alias("n"), F.min("sent_id").alias("sent_id"))
    counts = per_document.groupBy("a", "b").agg(F.sum("n").alias("n_sentences"), F.count("*").alias("n_docs"), F.min(F.struct("doc_id", "sent_id")).alias("first"))
    counts = counts.select("a", "b", "n_sentences", "n_docs", "first.*").join(sentences, ["doc_id", "sent_id"])
    backed = triples.select("source", "edge", "target", *_pair(F.col("source"), F.col("target"))).join(counts, ["a", "b"], "left")
    none = F.lit(0).cast("long")
    return backed.select("source", "edge", "target", F.coalesce("n_sentences", none).alias("n_sentences"), F.coalesce("n_docs", none).alias("n_docs"), "doc_id", "sent_id", "sentence")
