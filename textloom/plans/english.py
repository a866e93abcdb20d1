"""English queries: sentences, tokens, mentions, pronoun resolution and clusters.

English documents are current documents whose declared language, trimmed
and lower-cased, is 'en'. Lookup tables are read once per query and used as
literal maps. All per-document work happens in one projection over the
current corpus; the only shuffles are the current-corpus dedup and the
final report aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions import text as tx
from textloom.functions.arrays import posexplode_rows
from textloom.operators import coref as cr
from textloom.operators import mentions as mn
from textloom.operators.ranking import top_k_per_group
from textloom.plans.corpus import current_corpus
from textloom.session import new_run_dir
from textloom.sources.lookups import Lookups, load_lookups
from textloom.sources.tables import read_table

ENGLISH = "en"


def english_documents(spark: SparkSession, data_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """Current documents declared English: doc_id, *keep, text."""
    docs = current_corpus(spark, data_dir, tuple(dict.fromkeys(("lang", *keep))))
    return docs.filter(tx.normalize_lang(F.col("lang")) == ENGLISH).select("doc_id", *keep, "text")


def annotated_documents(spark: SparkSession, data_dir: str, keep: Sequence[str] = (), lk: Lookups | None = None) -> DataFrame:
    lk = lk or load_lookups(spark, data_dir)
    return mn.annotate(english_documents(spark, data_dir, keep), lk, keep)


def split_english_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    lk = load_lookups(spark, data_dir)
    return mn.split_english_sentences(english_documents(spark, data_dir), lk)


def tokenize_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return mn.tokenize(annotated_documents(spark, data_dir))


def tag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return mn.tag_tokens(annotated_documents(spark, data_dir))


def chunk_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return mn.chunk_entities(annotated_documents(spark, data_dir))


def mention_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per English sentence with its ordered mention list."""
    return mn.extract_mentions(annotated_documents(spark, data_dir))


def mention_counts(mentions: DataFrame) -> DataFrame:
    """Per lower-cased name: label, n_mentions, n_docs, n_spellings."""
    return (
        mentions.withColumn("name_key", F.lower("name"))
        .groupBy("name_key")
        .agg(
            F.max("label").alias("label"),
            F.count(F.lit(1)).alias("n_mentions"),
            F.countDistinct("doc_id").alias("n_docs"),
            F.countDistinct("name").alias("n_spellings"),
        )
    )


def mention_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return mention_counts(chunk_entities(spark, data_dir))


# How many names per label the top-names report keeps.
TOP_NAMES_PER_LABEL = 20


def top_mentioned_names(spark: SparkSession, data_dir: str, k: int = TOP_NAMES_PER_LABEL) -> DataFrame:
    freq = mention_frequency(spark, data_dir)
    order = [F.col("n_docs").desc(), F.col("n_mentions").desc(), F.col("name_key").asc()]
    return top_k_per_group(freq, ["label"], order, k, bucket_key=["name_key"]).select(
        "label", "rank", "name_key", "n_docs", "n_mentions"
    )


# A name missing from the gazetteer is reported once it appears in this many documents.
MIN_UNKNOWN_NAME_DOCS = 3


def unknown_entity_names(spark: SparkSession, data_dir: str, min_docs: int = MIN_UNKNOWN_NAME_DOCS) -> DataFrame:
    return (
        chunk_entities(spark, data_dir)
        .filter(F.col("label") == "ENTITY")
        .withColumn("name_key", F.lower("name"))
        .groupBy("name_key")
        .agg(
            F.countDistinct("doc_id").alias("n_docs"),
            F.count(F.lit(1)).alias("n_mentions"),
            F.min("name").alias("example"),
        )
        .filter(F.col("n_docs") >= min_docs)
    )


def mentions_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    mentions = mn.chunk_entities(annotated_documents(spark, data_dir, keep=("site",)), keep=("site",))
    return mentions.groupBy("site", "label").agg(
        F.count(F.lit(1)).alias("n_mentions"),
        F.countDistinct("doc_id").alias("n_docs"),
        F.countDistinct(F.lower("name")).alias("n_names"),
    )


# The term searched for by the mention-search report.
DEFAULT_TERM = "He"


def find_term_mentions(spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    return cr.find_last_mention(annotated_documents(spark, data_dir), term)


def resolution_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    lk = load_lookups(spark, data_dir)
    return cr.resolution_candidates(annotated_documents(spark, data_dir, lk=lk), lk)


def pronoun_resolutions(spark: SparkSession, data_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """Every pronoun occurrence with both choices: by_distance and by_agreement."""
    lk = load_lookups(spark, data_dir)
    return cr.resolve_pronouns(annotated_documents(spark, data_dir, keep, lk=lk), lk, keep=keep)


def resolve_pronouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, sent_id, tok_id, pronoun, antecedent (distance rule)."""
    return pronoun_resolutions(spark, data_dir).select(
        "doc_id", "sent_id", "tok_id", "pronoun", F.col("by_distance").alias("antecedent")
    )


def coreference_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    lk = load_lookups(spark, data_dir)
    return cr.coref_clusters(annotated_documents(spark, data_dir, lk=lk), lk)


def pronoun_agreement_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pronoun_resolutions(spark, data_dir).filter(
        ~F.col("by_distance").eqNullSafe(F.col("by_agreement"))
    ).select("doc_id", "sent_id", "tok_id", "pronoun", "by_distance", "by_agreement")


def unresolved_pronoun_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        pronoun_resolutions(spark, data_dir, keep=("channel",))
        .withColumn("form", F.lower("pronoun"))
        .groupBy("channel", "form")
        .agg(
            F.count(F.lit(1)).alias("n_pronouns"),
            F.sum(F.when(F.col("by_distance").isNull(), 1).otherwise(0)).cast("long").alias("n_unresolved"),
        )
        .withColumn("share", (F.col("n_unresolved") / F.col("n_pronouns")).cast("double"))
    )


def cluster_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        coreference_clusters(spark, data_dir)
        .groupBy("n_members")
        .agg(F.count(F.lit(1)).alias("n_clusters"), F.countDistinct("doc_id").alias("n_docs"))
    )


def labelled_documents(spark: SparkSession, data_dir: str, lk: Lookups) -> DataFrame:
    """Annotation of the English documents that have hand-labelled referents; no others are annotated."""
    labelled = read_table(spark, data_dir, "coref_gold").select("doc_id").distinct()
    return mn.annotate(english_documents(spark, data_dir).join(labelled, "doc_id", "left_semi"), lk)


def numbered_pronouns(annotated: DataFrame, lk: Lookups) -> DataFrame:
    """Pronouns of annotated documents, numbered per document in (sent_id, tok_id) order: doc_id, pron_no, ..."""
    return posexplode_rows(annotated, ["doc_id"], cr.resolutions(F.col("sents"), lk), "pron_no", "r").select(
        "doc_id", F.col("pron_no").cast("int"), "r.sent_id", "r.tok_id", "r.pronoun", "r.by_distance", "r.by_agreement"
    )


def _same_referent(predicted: str, referent: str = "referent"):
    return F.lower(F.col(predicted)).eqNullSafe(F.lower(F.col(referent)))


def resolution_accuracy_vs_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the distance and agreement resolvers against hand labels."""
    gold = read_table(spark, data_dir, "coref_gold").select("doc_id", "pron_no", "referent")
    lk = load_lookups(spark, data_dir)
    scored = gold.join(numbered_pronouns(labelled_documents(spark, data_dir, lk), lk), ["doc_id", "pron_no"], "left")
    methods = F.explode(
        F.array(
            F.struct(F.lit("distance").alias("method"), F.col("by_distance").alias("predicted")),
            F.struct(F.lit("agreement").alias("method"), F.col("by_agreement").alias("predicted")),
        )
    )
    return (
        scored.select("referent", F.col("sent_id").isNotNull().alias("matched"), methods.alias("m"))
        .select("referent", "matched", "m.method", "m.predicted")
        .groupBy("method")
        .agg(
            F.count(F.lit(1)).alias("n_labelled"),
            F.sum(F.col("matched").cast("long")).alias("n_matched"),
            F.sum((F.col("matched") & _same_referent("predicted")).cast("long")).alias("n_correct"),
        )
        .withColumn("accuracy", (F.col("n_correct") / F.col("n_labelled")).cast("double"))
    )


def learned_sentence_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """English sentences cut by boundaries learned from the English corpus itself."""
    from textloom.operators import boundaries as bd

    path = new_run_dir(spark, "english_documents")
    english_documents(spark, data_dir).write.parquet(path)  # read once for each pass of the learning
    docs = spark.read.parquet(path)
    return bd.learned_sentences(docs, bd.learn(docs))
