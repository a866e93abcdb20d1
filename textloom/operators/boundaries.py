"""Unsupervised English sentence boundaries learned from the corpus itself.

The model is learned from word statistics in the spirit of Kiss and
Strunk's Punkt (2006):

- **Abbreviations**: a word type (lower case, without leading symbols,
  closing quotes or final periods) that is written with a final period in
  at least ``min_period_share`` of its occurrences, at least ``min_count``
  times, and either has a period inside ("e.g") or is a short title: at
  most ``max_abbrev_letters`` letters and capitalised in at least half of
  its occurrences (a short lower-case word that always ends a sentence,
  such as an object pronoun, is not an abbreviation).
- **Sentence starters**: a word type that also occurs in lower case, and
  whose capitalised occurrences follow an unambiguous boundary (a word
  ending in ? or !, or a period on a word that is not an abbreviation) in
  at least ``min_starter_share`` of cases. Names, never written in lower
  case, give no cue.

A word ends a sentence when it ends in . ? or ! (closing quotes and
brackets allowed), unless it is a learned abbreviation and the next word
is not a capitalised sentence starter. The last word always ends a
sentence.

Learning is a pair of partial aggregates over (word, next word) pairs made
inside each document's row. The learned word lists are tables of any size: each
document gets the words of its own that are in them by a join, and is cut
with those.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.functions.arrays import explode_rows, let, posexplode_rows
from textloom.functions.english import SENTENCE_END, words
from textloom.session import new_run_dir

CLOSERS = "[\"')\\]]*"
UPPER_INITIAL = r"\A\p{Lu}"


@dataclass(frozen=True)
class BoundaryParams:
    min_count: int = 3
    min_period_share: float = 0.9
    max_abbrev_letters: int = 4
    min_starter_share: float = 0.8
    min_starter_count: int = 5


def _type_of(word: Column) -> Column:
    """Lower case without leading symbols, closing quotes/brackets or final periods."""
    bare = F.regexp_replace(F.lower(word), r"\A[^\p{L}\p{N}]+|" + CLOSERS + r"\z", "")
    return F.regexp_replace(bare, r"\.+\z", "")


def word_pairs(docs: DataFrame) -> DataFrame:
    """Every word with the word after it (null at the end): word, next."""
    def pairs(ws: Column) -> Column:
        return F.transform(ws, lambda w, i: F.struct(w.alias("word"), F.get(ws, i + 1).alias("next")))

    return explode_rows(docs, [], let(words(F.col("text")), pairs), "p").select("p.word", "p.next")


def learn_abbreviations(pairs: DataFrame, params: BoundaryParams = BoundaryParams()) -> DataFrame:
    """Learned abbreviation types: type, n, n_period."""
    bare = F.regexp_replace(F.col("word"), CLOSERS + r"\z", "")
    capital = F.regexp_replace(F.col("word"), r"\A[^\p{L}\p{N}]+", "").rlike(r"\A\p{Lu}")
    stats = (
        pairs.select(
            _type_of(F.col("word")).alias("type"), bare.endswith(".").alias("period"), capital.alias("capital")
        )
        .filter(F.col("type").rlike(r"\p{L}"))
        .groupBy("type")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("period").cast("long")).alias("n_period"),
            F.sum(F.col("capital").cast("long")).alias("n_capital"),
        )
    )
    letters = F.length(F.regexp_replace("type", r"[^\p{L}]", ""))
    short_title = (letters <= params.max_abbrev_letters) & (F.col("n_capital") * 2 >= F.col("n"))
    return stats.filter(
        (F.col("n_period") >= params.min_count)
        & (F.col("n_period") >= F.col("n") * params.min_period_share)
        & (short_title | F.col("type").contains("."))
    )


def learn_starters(pairs: DataFrame, abbreviations: DataFrame, params: BoundaryParams = BoundaryParams()) -> DataFrame:
    """Learned sentence-starter types: type, n, n_after_boundary.

    Pairs are counted before the abbreviations are joined, so the join sees word types and not words.
    """
    period = F.col("word").rlike(r"\." + CLOSERS + r"\z")
    after = (
        pairs.filter(F.col("next").isNotNull() & F.col("next").rlike(UPPER_INITIAL))
        .groupBy(
            F.lower(F.col("next")).alias("type"),
            F.col("word").rlike(r"[?!]" + CLOSERS + r"\z").alias("clear"),
            F.when(period, _type_of(F.col("word"))).alias("before"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = abbreviations.select(F.col("type").alias("before"), F.lit(True).alias("abbreviated"))
    starts = F.col("clear") | (F.col("before").isNotNull() & F.col("abbreviated").isNull())
    stats = after.join(known, "before", "left").groupBy("type").agg(
        F.sum("n").alias("n"), F.sum(F.when(starts, F.col("n")).otherwise(0)).alias("n_after_boundary")
    )
    lower_seen = (
        pairs.filter(F.col("word").rlike(r"\A\p{Ll}"))
        .select(F.col("word").alias("type"))
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("n_lower"))
    )
    return stats.join(lower_seen, "type").filter(
        (F.col("n_after_boundary") >= params.min_starter_count)
        & (F.col("n_after_boundary") >= F.col("n") * params.min_starter_share)
    )


@dataclass(frozen=True)
class BoundaryModel:
    """Two written tables with a column ``type``."""

    abbreviations: DataFrame
    starters: DataFrame


def learn(docs: DataFrame, params: BoundaryParams = BoundaryParams()) -> BoundaryModel:
    spark, pairs = docs.sparkSession, word_pairs(docs)
    run_dir = new_run_dir(spark, "sentence_boundaries")

    def written(types: DataFrame, name: str) -> DataFrame:
        types.select("type").write.parquet(f"{run_dir}/{name}")
        return spark.read.parquet(f"{run_dir}/{name}")

    abbreviations = written(learn_abbreviations(pairs, params), "abbreviations")
    return BoundaryModel(abbreviations, written(learn_starters(pairs, abbreviations, params), "starters"))


def _learned_words(docs: DataFrame, model: BoundaryModel) -> DataFrame:
    """doc_id, abbreviations, starters: the learned types among each document's words."""
    def candidates(ws: Column) -> Column:
        ends = F.transform(F.filter(ws, lambda w: w.rlike(SENTENCE_END)), lambda w: F.struct(F.lit("abbreviation").alias("kind"), _type_of(w).alias("type")))
        starts = F.transform(F.filter(ws, lambda w: w.rlike(UPPER_INITIAL)), lambda w: F.struct(F.lit("starter").alias("kind"), F.lower(w).alias("type")))
        return F.array_distinct(F.concat(ends, starts))

    learned = model.abbreviations.withColumn("kind", F.lit("abbreviation")).unionByName(model.starters.withColumn("kind", F.lit("starter")))
    found = explode_rows(docs, ["doc_id"], let(words(F.col("text")), candidates), "w").select("doc_id", "w.*").join(learned, ["kind", "type"])
    return found.groupBy("doc_id").agg(
        *(F.collect_set(F.when(F.col("kind") == kind, F.col("type"))).alias(f"{kind}s") for kind in ("abbreviation", "starter"))
    )


def learned_sentences(docs: DataFrame, model: BoundaryModel) -> DataFrame:
    """doc_id, sent_id, sentence: documents (doc_id, text) cut with a learned model (words joined by one space)."""
    none = F.array().cast("array<string>")
    abbrs, starters = F.coalesce("abbreviations", none), F.coalesce("starters", none)

    def cut(ws: Column) -> Column:
        last = F.size(ws) - 1

        def mark(w: Column, i: Column) -> Column:
            nxt = F.get(ws, i + 1)
            starter_next = nxt.rlike(UPPER_INITIAL) & F.array_contains(starters, F.lower(nxt))
            ends = (
                w.rlike(SENTENCE_END) & (~F.array_contains(abbrs, _type_of(w)) | F.coalesce(starter_next, F.lit(False)))
            ) | (i == last)
            return F.when(ends, F.concat(w, F.lit("\n"))).otherwise(w)

        pieces = F.split(F.array_join(F.transform(ws, mark), " "), "\n ?", -1)
        return F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0)))

    joined = docs.select("doc_id", "text").join(_learned_words(docs, model), "doc_id", "left")
    return posexplode_rows(joined, ["doc_id"], let(words(F.col("text")), cut), "sent_id", "sentence").withColumn(
        "sent_id", F.col("sent_id").cast("int")
    )
