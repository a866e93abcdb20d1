"""Whole jobs run as queries: each run writes into a fresh folder under the
session's shared folder and returns its main table read back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.operators import mentions as mn
from textloom.plans import incremental, jobs
from textloom.plans.english import mention_counts
from textloom.session import new_run_dir
from textloom.sources.lookups import Lookups, load_lookups
from textloom.sources.tables import deliveries, stream_table, triples
from textloom.streaming import documents as doc_stream
from textloom.streaming import graph as graph_stream


def corpus_sentence_files(spark: SparkSession, data_dir: str) -> DataFrame:
    _, table = jobs.sentence_files_job(spark, data_dir, new_run_dir(spark, "sentence_files"))
    return table


def corpus_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    _, audit = jobs.delivery_audit_job(spark, data_dir, new_run_dir(spark, "delivery_audit"))
    return audit


def upsert_current_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries into a new document table, then rerun the same run (a no-op)."""
    table_dir = new_run_dir(spark, "current_documents")
    incremental.upsert_documents(spark, deliveries(spark, data_dir), table_dir, "corpus_docs")
    return incremental.upsert_documents(spark, deliveries(spark, data_dir), table_dir, "corpus_docs")


def extract_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    _, table = jobs.mention_table_job(spark, data_dir, new_run_dir(spark, "mentions"))
    return table


def resolve_pronouns(spark: SparkSession, data_dir: str) -> DataFrame:
    _, table = jobs.resolution_table_job(spark, data_dir, new_run_dir(spark, "resolutions"))
    return table


def coreference_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    _, table = jobs.cluster_table_job(spark, data_dir, new_run_dir(spark, "clusters"))
    return table


def triple_graph_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rows = jobs.full_refresh_job(spark, data_dir, new_run_dir(spark, "graph"))
    return rows.select("kind", "id", "label", "name", "chapter", "src", "type", "dst")


def csv_file_graph_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rows = jobs.csv_refresh_job(spark, data_dir, new_run_dir(spark, "csv_graph"))
    return rows.select("kind", "id", "label", "name", "chapter", "src", "type", "dst")


def incremental_graph_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every batch into a new stored graph, then run again (nothing pending)."""
    graph_dir = new_run_dir(spark, "incremental_graph")
    t = triples(spark, data_dir)
    incremental.merge_batches(spark, t, graph_dir)
    incremental.merge_batches(spark, t, graph_dir)
    return incremental.stored_graph(spark, graph_dir).select(
        "kind", "id", "label", "name", "chapter", "src", "type", "dst", "first_batch", "last_batch"
    )


def layout_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.triple_layout_job(spark, data_dir, new_run_dir(spark, "layout"))


def edge_list_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    _, out = jobs.edge_list_layout_job(spark, data_dir, new_run_dir(spark, "edge_list_layout"))
    return out


def stream_sentences(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Sentences of streamed documents: doc_id, *keep, sent_id, sentence."""
    from textloom.functions import text as tx
    from textloom.functions.arrays import posexplode_rows

    return posexplode_rows(docs, ["doc_id", *keep], tx.sentences(F.col("text")), "sent_id", "sentence").withColumn(
        "sent_id", F.col("sent_id").cast("int")
    )


def stream_sentence_segmentation(spark: SparkSession, data_dir: str, files_at_once: int | None = None) -> DataFrame:
    """Sentences of the current documents, from deliveries that arrive file by file in any order."""
    out_dir = new_run_dir(spark, "stream_sentences")
    stream = stream_table(spark, data_dir, "corpus_docs", files_at_once)
    doc_stream.start(spark, stream, out_dir, stream_sentences, f"{out_dir}/_checkpoint").awaitTermination()
    return doc_stream.current_rows(spark, out_dir).select("doc_id", "sent_id", "sentence")


def stream_mentions(lk: Lookups) -> doc_stream.Derive:
    """Mentions of streamed documents that are English: doc_id, the kept columns, name, label."""
    from textloom.functions import text as tx

    def mentions_of(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
        english = docs.filter(tx.normalize_lang(F.col("lang")) == "en")
        return mn.chunk_entities(mn.annotate(english, lk, keep), keep).select("doc_id", *keep, "name", "label")

    return mentions_of


def stream_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = new_run_dir(spark, "stream_mentions")
    stream = stream_table(spark, data_dir, "corpus_docs")
    doc_stream.start(spark, stream, out_dir, stream_mentions(load_lookups(spark, data_dir)), f"{out_dir}/_checkpoint").awaitTermination()
    return mention_counts(doc_stream.current_rows(spark, out_dir)).select(
        "name_key", "label", "n_mentions", "n_docs", "n_spellings"
    )


def stream_graph_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    graph_dir = new_run_dir(spark, "stream_graph")
    stream = stream_table(spark, data_dir, "kg_triples")
    graph_stream.start(spark, stream, graph_dir, f"{graph_dir}/_checkpoint").awaitTermination()
    return incremental.stored_graph(spark, graph_dir).select(
        "kind", "id", "label", "name", "chapter", "src", "type", "dst", "first_batch", "last_batch"
    )


def train_pronoun_resolver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the training folds, save the model, return held-out predictions."""
    from textloom.plans import training

    _, predictions = training.train_resolver(spark, data_dir, f"{new_run_dir(spark, 'resolver')}/model")
    return predictions


def pretrained_pos_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the statistical tagger on the corpus, then tag every English token."""
    from textloom.plans import pretrained

    return pretrained.tagger_job(spark, data_dir, new_run_dir(spark, "tagger"))


def pretrained_entity_chunking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the tagger and the chunker on the corpus, then chunk every English sentence."""
    from textloom.plans import pretrained

    return pretrained.chunker_job(spark, data_dir, new_run_dir(spark, "chunker"))


def neural_coreference_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the neural resolver on labelled referents, then cluster every English document."""
    from textloom.plans import pretrained

    _, clusters = pretrained.neural_coref_job(spark, data_dir, new_run_dir(spark, "neural_coref"))
    return clusters


def english_text_to_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    _, relations = jobs.english_graph_job(spark, data_dir, new_run_dir(spark, "english_graph"))
    return relations


def resolved_english_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.resolved_text_job(spark, data_dir, new_run_dir(spark, "resolved_texts"))


def entity_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.importance_job(spark, data_dir, new_run_dir(spark, "importance"))


def person_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.person_connection_job(spark, data_dir, new_run_dir(spark, "person_connections"))


def merged_name_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.merged_graph_job(spark, data_dir, new_run_dir(spark, "merged_names"))


def chinese_text_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.name_mention_job(spark, data_dir, new_run_dir(spark, "name_mentions"))


def triple_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    _, table = jobs.triple_evidence_job(spark, data_dir, new_run_dir(spark, "triple_evidence"))
    return table
