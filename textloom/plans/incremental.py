"""Incremental jobs: the current-documents table and the property graph with batch spans.

Each run adds what its own rows give (see ``textloom.sources.runlog``), and
readers merge the runs. Both merges are order-free: a document keeps its
latest delivery (by fetched_at, then body bytes) and a graph element keeps its
least and greatest batch_id. So deliveries and batches may come in any
grouping; a run that is already in the log is skipped, and delivery counts
are not doubled by a rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.operators import graph as g
from textloom.plans.jobs import TRIPLE_SCHEMA, current_documents_view, require_schema
from textloom.sources.corpus import latest_deliveries
from textloom.sources.runlog import RunLog

STATE_COLUMNS = ("path", "lang")


def merge_deliveries(latest: DataFrame) -> DataFrame:
    """Merge the latest deliveries that several runs found for their documents.

    Columns: doc_id, fetched_at, body, path, lang, n_deliveries. The
    latest delivery is kept even when it is broken, so an older valid
    delivery arriving later cannot bring back a superseded version.
    """
    row = F.struct("fetched_at", "body", *STATE_COLUMNS)
    return (
        latest.groupBy("doc_id")
        .agg(F.max_by(row, F.struct("fetched_at", "body")).alias("_d"), F.sum("n_deliveries").alias("n_deliveries"))
        .select("doc_id", "_d.*", "n_deliveries")
    )


def upsert_documents(spark: SparkSession, new_deliveries: DataFrame, table_dir: str, run_key: str) -> DataFrame:
    """Apply one run of deliveries to the document table at ``table_dir``.

    Returns the current documents (doc_id, fetched_at, path, lang, text,
    n_deliveries). A run whose key is already in the log changes nothing.
    """
    log = RunLog(spark, table_dir)
    if not log.has(run_key):
        folder = log.new_folder()
        latest_deliveries(new_deliveries, STATE_COLUMNS).write.parquet(f"{folder}/deliveries")
        log.finish(folder, run_key)
    return current_documents_view(merge_deliveries(log.read("deliveries")))


def write_graph_part(triples_df: DataFrame, folder: str) -> None:
    """Write the vertices and edges of some triples with their batch spans, and the rows without a relation."""
    _, rejected = g.clean_triples(triples_df)
    rejected.select("batch_id", "line_no", "source", "target", "extra").write.parquet(f"{folder}/rejects")
    vertices, edges = g.batch_spans(g.project_triples(triples_df))
    vertices.write.parquet(f"{folder}/vertices")
    edges.write.parquet(f"{folder}/edges")


def merge_batches(spark: SparkSession, triples_df: DataFrame, graph_dir: str, max_batches: int | None = None) -> dict:
    """Merge every batch not yet applied into the stored graph, in batch_id order.

    Pending batches are those that no earlier step applied with the same
    lines (so a late batch, and other lines of a known one, are picked up). With ``max_batches`` only that many
    of the smallest pending batch ids are merged in this step. A step writes
    only what its batches hold, and a stopped step is redone without loss or
    duplicates.
    """
    require_schema(triples_df, TRIPLE_SCHEMA, "triples")
    log = RunLog(spark, graph_dir)
    started = bool(log.runs())
    lines = triples_df.select("batch_id", "line_no").distinct()
    pending = lines.groupBy("batch_id").agg(F.count("*").alias("n_lines"), F.bit_xor(F.xxhash64("line_no")).alias("lines"))
    if started:
        pending = pending.join(log.read("applied"), ["batch_id", "n_lines", "lines"], "left_anti")
    if max_batches is not None:
        pending = pending.orderBy("batch_id").limit(max_batches)
    folder = log.new_folder()
    pending.write.parquet(f"{folder}/applied")
    pending = spark.read.parquet(f"{folder}/applied")
    n_pending = pending.count()
    if n_pending or not started:
        write_graph_part(triples_df.join(pending, "batch_id", "left_semi"), folder)
        log.finish(folder)
    return {"applied": n_pending}


def stored_graph(spark: SparkSession, graph_dir: str) -> DataFrame:
    """All merged vertices and edges with their batch spans, as graph rows."""
    log = RunLog(spark, graph_dir)
    vertices = g.merge_spans(log.read("vertices"), ["id", "label", "name", "chapter"])
    return g.property_graph_rows(vertices, g.merge_spans(log.read("edges"), ["src", "type", "dst"]))


def stored_rejects(spark: SparkSession, graph_dir: str) -> DataFrame:
    """The different rows that were left out of the graph for want of a relation."""
    return RunLog(spark, graph_dir).read("rejects").distinct()
