"""Corpus queries: segmentation reports over the current version of every document.

Each public function takes a Spark session and the folder holding the input
tables, and returns a lazy DataFrame. The current corpus is computed once
per query (one shuffle on doc_id); everything after it is per-document
array work or a small partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions import text as tx
from textloom.functions.arrays import explode_rows
from textloom.operators import segment as seg
from textloom.operators.ranking import global_rank
from textloom.session import new_run_dir
from textloom.sources.corpus import current_documents
from textloom.sources.tables import deliveries

# Characters a sentence can end with; anything else is reported as 'none'.
ENDINGS = list(tx.DEFAULT_TERMINATORS)


def current_corpus(spark: SparkSession, data_dir: str, keep: Sequence[str] = ("path", "site", "channel", "lang")) -> DataFrame:
    """Current documents: doc_id, fetched_at, *keep, n_deliveries, text."""
    return current_documents(deliveries(spark, data_dir), keep)


def corpus_sentences(spark: SparkSession, data_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """Sentences of the current corpus: doc_id, *keep, sent_id, sentence."""
    docs = current_corpus(spark, data_dir, keep)
    return seg.segment_sentences(docs, keep=keep)


def corpus_sentence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, sentences and sentence-less documents per language and channel."""
    docs = current_corpus(spark, data_dir, ("channel", "lang")).withColumn(
        "lang_norm", tx.normalize_lang(F.col("lang"))
    )
    return seg.count_sentences(docs, by=("lang_norm", "channel")).select(
        "lang_norm", "channel", "n_docs", "n_sentences", "n_empty_docs"
    )


def sentence_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, sent_id, sentence of the current corpus (the sentence-file rows)."""
    return corpus_sentences(spark, data_dir).select(
        "doc_id", F.col("sent_id").cast("int"), "sentence"
    )


def normalize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = current_corpus(spark, data_dir, ())
    return seg.normalize_lines(docs).select("doc_id", F.col("line_no").cast("int"), "line")


def drop_blank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.drop_blank_lines(normalize_lines(spark, data_dir))


def split_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = current_corpus(spark, data_dir, ())
    return seg.split_segments(docs).select(
        "doc_id", F.col("seg_no").cast("int"), "segment", "terminated"
    )


def drop_short_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.drop_short_segments(split_segments(spark, data_dir))


# Terminators for English-aware segmentation: the defaults plus ASCII ? and !.
ENGLISH_AWARE_TERMINATORS = tx.DEFAULT_TERMINATORS + "?!"


def segment_with_terminators(
    spark: SparkSession,
    data_dir: str,
    terminators: str = ENGLISH_AWARE_TERMINATORS,
    min_chars: int = tx.DEFAULT_MIN_CHARS,
) -> DataFrame:
    docs = current_corpus(spark, data_dir, ())
    return seg.segment_sentences(docs, terminators, min_chars).select(
        "doc_id", F.col("sent_id").cast("int"), "sentence"
    )


def sentences_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current document: sentence count, total and largest sentence length."""
    docs = current_corpus(spark, data_dir, ("site", "channel"))
    lens = F.transform(tx.sentences(F.col("text")), lambda s: F.length(s))
    return docs.select("doc_id", "site", "channel", lens.alias("_lens")).select(
        "doc_id",
        "site",
        "channel",
        F.size("_lens").cast("long").alias("n_sentences"),
        F.aggregate("_lens", F.lit(0).cast("long"), lambda acc, x: acc + x).alias("n_chars"),
        F.array_max("_lens").cast("int").alias("max_sentence_chars"),
    )


def _sentence_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = current_corpus(spark, data_dir, ("lang",))
    return explode_rows(
        docs, [tx.normalize_lang(F.col("lang")).alias("lang_norm")],
        F.transform(tx.sentences(F.col("text")), lambda s: F.length(s)), "len",
    )


def sentence_length_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, extremes and exact median of sentence length per language.

    The exact median uses ``percentile``, whose buffer is a count per distinct
    length, so its memory is bounded by the longest sentence, not by rows.
    """
    return (
        _sentence_lengths(spark, data_dir)
        .groupBy("lang_norm")
        .agg(
            F.count(F.lit(1)).alias("n_sentences"),
            F.min("len").cast("int").alias("min_len"),
            F.max("len").cast("int").alias("max_len"),
            F.avg("len").cast("double").alias("mean_len"),
            F.percentile("len", 0.5).cast("double").alias("median_len"),
        )
    )


def approx_sentence_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 2000) -> DataFrame:
    """p50, p90 and p99 of sentence length per language in one pass (rank error 1/accuracy)."""
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return (
        _sentence_lengths(spark, data_dir)
        .groupBy("lang_norm")
        .agg(F.count(F.lit(1)).alias("n_sentences"), q.alias("_q"))
        .select(
            "lang_norm",
            "n_sentences",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences found in two or more current documents.

    Counted first per (sentence, doc_id), which spreads a hot boilerplate
    sentence over many tasks, then per sentence; both steps combine map-side.
    """
    per_doc = (
        corpus_sentences(spark, data_dir)
        .groupBy("sentence", "doc_id")
        .agg(F.count(F.lit(1)).alias("_occ"))
    )
    return (
        per_doc.groupBy("sentence")
        .agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.sum("_occ").cast("long").alias("n_occurrences"),
            F.min("doc_id").alias("first_doc_id"),
        )
        .filter(F.col("n_docs") >= 2)
    )


def terminator_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = current_corpus(spark, data_dir, ("lang",))
    last = F.substring(F.col("sentence"), -1, 1)
    return (
        explode_rows(docs, [tx.normalize_lang(F.col("lang")).alias("lang_norm")], tx.sentences(F.col("text")), "sentence")
        .select("lang_norm", F.when(last.isin(ENDINGS), last).otherwise(F.lit("none")).alias("ending"))
        .groupBy("lang_norm", "ending")
        .agg(F.count(F.lit(1)).alias("n_sentences"))
    )


def dropped_fragment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document with segments: how many short terminated fragments were dropped."""
    docs = current_corpus(spark, data_dir, ())
    dropped = F.filter(
        "_segs", lambda p: tx.is_terminated(p) & (F.length(p) < tx.DEFAULT_MIN_CHARS)
    )
    return (
        docs.select("doc_id", tx.segments(F.col("text")).alias("_segs"))
        .filter(F.size("_segs") > 0)
        .select(
            "doc_id",
            F.size("_segs").cast("long").alias("n_segments"),
            dropped.alias("_dropped"),
        )
        .select(
            "doc_id",
            "n_segments",
            F.size("_dropped").cast("long").alias("n_dropped"),
            F.aggregate("_dropped", F.lit(0).cast("long"), lambda acc, p: acc + F.length(p)).alias("dropped_chars"),
        )
    )


def site_sentence_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and sentences per site, the site's share of all sentences, and its rank."""
    docs = current_corpus(spark, data_dir, ("site",))
    path = new_run_dir(spark, "site_volume")
    seg.count_sentences(docs, by=("site",)).write.parquet(path)  # the ranking reads these counts, not the corpus, again
    per_site = spark.read.parquet(path)
    # The corpus total as a scalar subquery: computed once, no join needed.
    total = per_site.select(F.sum("n_sentences")).scalar()
    with_share = per_site.select(
        "site",
        "n_docs",
        "n_sentences",
        F.when(total > 0, F.col("n_sentences") / total).otherwise(F.lit(0.0)).cast("double").alias("share"),
    )
    return global_rank(with_share, "n_sentences", descending=True).select(
        "site", "n_docs", "n_sentences", "share", "rank"
    )


def approx_distinct_sentences(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact sentence count and a HyperLogLog++ estimate of distinct sentences per site."""
    return (
        corpus_sentences(spark, data_dir, keep=("site",))
        .groupBy("site")
        .agg(
            F.count(F.lit(1)).alias("n_sentences"),
            F.approx_count_distinct("sentence", rsd).cast("long").alias("approx_distinct"),
        )
    )


def documents_without_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current documents with no sentence, and why: empty, blank or fragments only."""
    docs = current_corpus(spark, data_dir, ("path",))
    reason = (
        F.when(F.col("text") == "", F.lit("empty"))
        .when(tx.glued_text(F.col("text")) == "", F.lit("blank"))
        .otherwise(F.lit("fragments_only"))
    )
    return docs.filter(F.size(tx.sentences(F.col("text"))) == 0).select("doc_id", "path", reason.alias("reason"))
