"""Whole jobs: read, validate, transform and write tables.

Every job writes into an output folder given by the caller and never into
a folder it reads. Jobs that write several tables validate their input
before replacing anything; they return a small report dict and the main
result read back from what was written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textloom.functions import text as tx
from textloom.functions.arrays import posexplode_rows
from textloom.operators import evidence, fusion, links
from textloom.operators import graph as g
from textloom.operators import layout as lay
from textloom.operators import mentions as mn
from textloom.operators import coref as cr
from textloom.operators import relations as rel
from textloom.operators.chains import shortest_chains
from textloom.operators.importance import vertex_importance
from textloom.plans import english
from textloom.plans.corpus import corpus_sentences, current_corpus
from textloom.plans.graph import normalize_name
from textloom.sources import sinks
from textloom.sources.corpus import current_documents, latest_deliveries, quarantined_deliveries
from textloom.sources.csv_files import edge_lists_from_bodies, read_edge_files, read_triple_files, triples_from_bodies
from textloom.sources.lookups import load_lookups
from textloom.sources.runlog import RunLog
from textloom.sources.tables import deliveries, read_table, triple_files, triples
from textloom.sources.text_files import binary_files, read_text, rejected_files, store_text

DELIVERY_SCHEMA = {
    "doc_id": T.LongType(),
    "path": T.StringType(),
    "site": T.StringType(),
    "channel": T.StringType(),
    "lang": T.StringType(),
    "body": T.BinaryType(),
    "fetched_at": T.TimestampType(),
}

TRIPLE_SCHEMA = {
    "batch_id": T.LongType(),
    "line_no": T.LongType(),
    "source": T.StringType(),
    "target": T.StringType(),
    "edge": T.StringType(),
    "extra": T.StringType(),
    "loaded_at": T.TimestampType(),
}


class InvalidInput(ValueError):
    """Raised before anything is written when the input does not fit the job."""


def require_schema(df: DataFrame, expected: dict, what: str) -> None:
    actual = {f.name: f.dataType for f in df.schema.fields}
    for name, dtype in expected.items():
        if name not in actual:
            raise InvalidInput(f"{what} lacks column {name}")
        if actual[name] != dtype and not (isinstance(dtype, T.TimestampType) and isinstance(actual[name], T.TimestampNTZType)):
            raise InvalidInput(f"{what}.{name} is {actual[name].simpleString()}, expected {dtype.simpleString()}")


# ------------------------------------------------------------ segmentation


def _write_sentence_files(spark: SparkSession, texts: DataFrame, key: str, quarantined: DataFrame, out_dir: str, source: DataFrame) -> tuple[dict, DataFrame]:
    """Write ``quarantine``, ``table`` (key, sent_id, sentence) and ``sentences``
    (text files, one sentence per record ended by CR, in order of key and sent_id)."""
    sinks.write_parquet(quarantined, f"{out_dir}/quarantine", source)
    sentences = posexplode_rows(texts, [key], tx.sentences(F.col("text")), "sent_id", "sentence").withColumn(
        "sent_id", F.col("sent_id").cast("int")
    )
    sinks.write_parquet(sentences, f"{out_dir}/table", source)
    table = spark.read.parquet(f"{out_dir}/table")
    sinks.write_sentences(table, f"{out_dir}/sentences", "\r", source, order=(key, "sent_id"))
    report = {"sentences_written": table.count(), "quarantined": spark.read.parquet(f"{out_dir}/quarantine").count()}
    return report, table


def file_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def text_folder_job(spark: SparkSession, folder: str, out_dir: str) -> tuple[dict, DataFrame]:
    """A folder of text files to CR-ended sentence files, in order of the files' paths.

    Files may have any name; those that are not UTF-8 are listed in ``quarantine``. Returns
    a report and path, sent_id, sentence and file, the file's name without folders. The files' texts
    stay in a folder of this run below ``texts``.
    """
    raw = binary_files(spark, folder)
    files = store_text(raw, f"{out_dir}/texts/{uuid.uuid4().hex}")
    report, table = _write_sentence_files(spark, files.filter("valid"), "path", rejected_files(files), out_dir, raw)
    return report, table.withColumn("file", file_name(F.col("path")))


def sentence_files_job(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[dict, DataFrame]:
    """Deliveries to CR-ended sentence files; null and invalid bodies go to ``quarantine`` with the reason."""
    raw = deliveries(spark, data_dir)
    require_schema(raw, DELIVERY_SCHEMA, "corpus_docs")
    return _write_sentence_files(spark, current_documents(raw, keep=()), "doc_id", quarantined_deliveries(raw), out_dir, raw)


def delivery_audit(raw: DataFrame) -> DataFrame:
    """Classify every distinct delivery: current, superseded, blank, null_body or invalid_utf8.

    Only keys and flags are shuffled for the distinct deliveries; bodies
    move once, inside the combinable ``max_by`` that finds each document's
    latest delivery.
    """
    flags = raw.select(
        "doc_id",
        "fetched_at",
        F.md5("body").alias("body_md5"),
        F.octet_length("body").cast("long").alias("n_bytes"),
        F.col("body").isNull().alias("_null"),
        F.coalesce(tx.valid_utf8(F.col("body")), F.lit(False)).alias("_valid"),
        F.coalesce(tx.is_blank(tx.decode_utf8(F.col("body"))), F.lit(False)).alias("_blank"),
    )
    distinct = flags.groupBy("doc_id", "fetched_at", "body_md5").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.first("n_bytes").alias("n_bytes"),
        F.first("_null").alias("_null"),
        F.first("_valid").alias("_valid"),
        F.first("_blank").alias("_blank"),
    )
    latest = latest_deliveries(raw, keep=()).select(
        "doc_id", F.col("fetched_at").alias("_latest_at"), F.md5("body").alias("_latest_md5")
    )
    is_latest = (F.col("fetched_at") == F.col("_latest_at")) & F.col("body_md5").eqNullSafe(F.col("_latest_md5"))
    status = (
        F.when(F.col("_null"), F.lit("null_body"))
        .when(~F.col("_valid"), F.lit("invalid_utf8"))
        .when(~is_latest, F.lit("superseded"))
        .when(F.col("_blank"), F.lit("blank"))
        .otherwise(F.lit("current"))
    )
    return distinct.join(latest, "doc_id").select(
        "doc_id", "fetched_at", "body_md5", "n_bytes", "n_copies", status.alias("status")
    )


def delivery_audit_job(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[dict, DataFrame]:
    raw = deliveries(spark, data_dir)
    require_schema(raw, DELIVERY_SCHEMA, "corpus_docs")
    sinks.write_parquet(delivery_audit(raw), f"{out_dir}/audit", raw)
    audit = spark.read.parquet(f"{out_dir}/audit")
    sinks.write_parquet(audit.filter(F.col("status").isin("null_body", "invalid_utf8")), f"{out_dir}/quarantine", raw)
    counts = {r["status"]: r["count"] for r in audit.groupBy("status").count().collect()}
    return counts, audit


# ------------------------------------------------------------- English jobs


def mention_table_job(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[dict, DataFrame]:
    lk = load_lookups(spark, data_dir)
    table = mn.extract_mentions(english.annotated_documents(spark, data_dir, lk=lk))
    sinks.write_parquet(table, f"{out_dir}/mentions", deliveries(spark, data_dir))
    out = spark.read.parquet(f"{out_dir}/mentions")
    return {"sentences": out.count()}, out


def resolution_table_job(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[dict, DataFrame]:
    """Distance-rule resolutions of every English pronoun, written as a table."""
    lk = load_lookups(spark, data_dir)
    res = cr.resolve_pronouns(english.annotated_documents(spark, data_dir, lk=lk), lk).select(
        "doc_id", "sent_id", "tok_id", "pronoun", F.col("by_distance").alias("antecedent")
    )
    sinks.write_parquet(res, f"{out_dir}/resolutions", deliveries(spark, data_dir))
    out = spark.read.parquet(f"{out_dir}/resolutions")
    row = out.agg(
        F.count(F.col("antecedent")).alias("resolved"),
        F.sum(F.col("antecedent").isNull().cast("long")).alias("unresolved"),
    ).first()
    return {"resolved": row["resolved"], "unresolved": row["unresolved"] or 0}, out


def resolved_text_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Current English texts with names in place of pronouns, written as a table."""
    lk = load_lookups(spark, data_dir)
    texts = cr.replace_pronouns(english.annotated_documents(spark, data_dir, lk=lk), lk)
    sinks.write_parquet(texts, f"{out_dir}/texts", deliveries(spark, data_dir))
    return spark.read.parquet(f"{out_dir}/texts")


def cluster_table_job(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[dict, DataFrame]:
    lk = load_lookups(spark, data_dir)
    clusters = cr.coref_clusters(english.annotated_documents(spark, data_dir, lk=lk), lk)
    sinks.write_parquet(clusters, f"{out_dir}/clusters", deliveries(spark, data_dir))
    out = spark.read.parquet(f"{out_dir}/clusters")
    return {"clusters": out.count()}, out


# ----------------------------------------------------------------- graphs


def replace_graph(spark: SparkSession, triples: DataFrame, graph_dir: str, rejects: DataFrame | None = None, strip_bom: bool = True) -> tuple[dict, DataFrame]:
    """Full refresh: replace the stored property graph with one built from ``triples``.

    ``triples`` has source, target and edge columns. Rows with no relation, or
    the given ``rejects``, are kept beside the graph instead of failing the
    load. All tables are written to a new folder and take the place of the old
    graph together, so a run that stops leaves that graph as it was.
    """
    if rejects is None:
        rejects = g.clean_triples(triples)[1]
        rejects = rejects.select(*(c for c in ("batch_id", "line_no", "source", "target", "extra") if c in triples.columns))
    log = RunLog(spark, graph_dir)
    folder = log.new_folder()
    rejects.write.parquet(f"{folder}/rejects")
    vertices, edges = g.property_graph(triples, strip_bom)
    vertices.write.parquet(f"{folder}/vertices")
    edges.write.parquet(f"{folder}/edges")
    log.finish(folder)
    return {"rejected": log.read_last("rejects").count()}, refreshed_graph(spark, graph_dir)


def refreshed_graph(spark: SparkSession, graph_dir: str) -> DataFrame:
    """The graph that the last full refresh stored, as graph rows."""
    log = RunLog(spark, graph_dir)
    return g.property_graph_rows(log.read_last("vertices"), log.read_last("edges"))


def full_refresh_job(spark: SparkSession, data_dir: str, graph_dir: str) -> tuple[dict, DataFrame]:
    """Drop the stored property graph and rebuild it from every row of ``kg_triples``.

    The input schema is validated before anything is replaced.
    """
    t = triples(spark, data_dir)
    require_schema(t, TRIPLE_SCHEMA, "kg_triples")
    return replace_graph(spark, t, graph_dir)


def csv_refresh_job(spark: SparkSession, data_dir: str, graph_dir: str) -> tuple[dict, DataFrame]:
    """Parse raw triple CSV files, then replace the stored graph with their triples."""
    records = triples_from_bodies(triple_files(spark, data_dir))
    rejects = records.filter("rejected").select("file_id", "record_no", "source", "target")
    return replace_graph(spark, records.filter(~F.col("rejected")), graph_dir, rejects, strip_bom=False)


def triple_folder_job(spark: SparkSession, folder: str, graph_dir: str, header: bool = False) -> tuple[dict, DataFrame]:
    """Replace the stored graph with the triples of a folder's CSV files."""
    records, rejects = read_triple_files(spark, folder, header)
    return replace_graph(spark, records, graph_dir, rejects, strip_bom=False)


def english_graph_job(spark: SparkSession, data_dir: str, run_dir: str) -> tuple[dict, DataFrame]:
    """English texts to a stored graph: names, pronouns, relations, the triples as CSV files, and the graph built from them.

    Returns a report and the distinct relations with how often they were found.
    """
    lk = load_lookups(spark, data_dir)
    relations = rel.count_relations(rel.extract_relations(english.annotated_documents(spark, data_dir, lk=lk), lk))
    sinks.write_parquet(relations, f"{run_dir}/relations", deliveries(spark, data_dir))
    relations = spark.read.parquet(f"{run_dir}/relations")
    relations.select("source", "target", "edge").write.csv(f"{run_dir}/triples", escape='"')
    report, _ = replace_graph(spark, relations.select("source", "target", "edge"), f"{run_dir}/graph", strip_bom=False)
    return report, relations


def name_mention_job(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """Every mention of the graph's Chinese names in the current sentences, written as a table."""
    sinks.write_parquet(evidence.han_names(g.multigraph_vertices(g.multigraph_edges(triples(spark, data_dir)))), f"{run_dir}/names")
    sentences = corpus_sentences(spark, data_dir)
    sinks.write_parquet(evidence.find_names(sentences, spark.read.parquet(f"{run_dir}/names")), f"{run_dir}/mentions", deliveries(spark, data_dir))
    return spark.read.parquet(f"{run_dir}/mentions")


def triple_evidence_job(spark: SparkSession, data_dir: str, run_dir: str) -> tuple[dict, DataFrame]:
    """Back every distinct triple with the English sentences that mention both its ends.

    Returns a report of how many triples have none, and the written table.
    """
    lk = load_lookups(spark, data_dir)
    edges = g.multigraph_edges(triples(spark, data_dir)).where("edge is not null and lower(src) != lower(dst)")
    sinks.write_parquet(edges.select(F.col("src").alias("source"), "edge", F.col("dst").alias("target")).distinct(), f"{run_dir}/triples")
    given = spark.read.parquet(f"{run_dir}/triples")
    found = evidence.find_evidence(given, english.annotated_documents(spark, data_dir, lk=lk), english.split_english_sentences(spark, data_dir), lk)
    sinks.write_parquet(found, f"{run_dir}/evidence", deliveries(spark, data_dir))
    out = spark.read.parquet(f"{run_dir}/evidence")
    return {"triples": out.count(), "without_evidence": out.where("n_sentences = 0").count()}, out


def importance_job(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """Importance of every vertex of the triple multigraph: name, importance."""
    sinks.write_parquet(g.multigraph_edges(triples(spark, data_dir)).select("src", "dst"), f"{run_dir}/edges")
    edges = spark.read.parquet(f"{run_dir}/edges")
    return vertex_importance(spark, g.multigraph_vertices(edges), edges, run_dir)


def person_connection_job(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """A shortest chain of relations for every ordered pair of known persons that has one."""
    edges = g.multigraph_edges(triples(spark, data_dir)).where("edge is not null").select("src", "edge", "dst")
    persons = read_table(spark, data_dir, "gazetteer").where("label = 'PERSON'").select("name")
    sinks.write_parquet(persons.join(g.multigraph_vertices(edges), "name", "left_semi"), f"{run_dir}/persons")
    return shortest_chains(spark, edges, spark.read.parquet(f"{run_dir}/persons"), run_dir)


def link_prediction_job(spark: SparkSession, known: DataFrame, held_out: DataFrame, vertices: DataFrame, run_dir: str, k: int = 10) -> tuple[dict, DataFrame]:
    """Learn from ``known`` triples (source, edge, target) and predict targets for the sources and relations of the held-out ones.

    Writes the learned ``rules`` and the ``predictions``. Returns a report (questions, and the share
    of them with a held-out target among the predictions) and source, edge, rank, target.
    """
    sinks.write_parquet(known.select("source", "edge", "target").distinct(), f"{run_dir}/known")
    sinks.write_parquet(held_out.select("source", "edge", "target").distinct(), f"{run_dir}/held_out")
    known, held_out = spark.read.parquet(f"{run_dir}/known"), spark.read.parquet(f"{run_dir}/held_out")
    sinks.write_parquet(links.learn_rules(known), f"{run_dir}/rules")
    questions = held_out.select("source", "edge").distinct()
    sinks.write_parquet(links.predict_targets(questions, known, spark.read.parquet(f"{run_dir}/rules"), k), f"{run_dir}/by_rules")
    sinks.write_parquet(links.common_targets(known, vertices), f"{run_dir}/common")
    filled = links.fill_up(questions, spark.read.parquet(f"{run_dir}/by_rules"), known, spark.read.parquet(f"{run_dir}/common"), k)
    sinks.write_parquet(filled, f"{run_dir}/predictions")
    out = spark.read.parquet(f"{run_dir}/predictions")
    answered = out.join(held_out, ["source", "edge", "target"], "left_semi").select("source", "edge").distinct().count()
    asked = questions.count()
    return {"questions": asked, "answered": answered / asked if asked else None}, out


def merged_graph_job(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """The triple multigraph with one vertex for all spellings of a name.

    Writes ``spellings`` (each replaced spelling with its new name), ``edges`` and ``vertices``, and returns the edges.
    """
    edges = g.multigraph_edges(triples(spark, data_dir)).where("edge is not null").select("src", "edge", "dst")
    sinks.write_parquet(fusion.choose_spellings(edges, normalize_name), f"{run_dir}/names")
    names = spark.read.parquet(f"{run_dir}/names")
    sinks.write_parquet(names.where("name != entity").select("name", "entity"), f"{run_dir}/spellings")
    sinks.write_parquet(fusion.merge_names(edges, names, normalize_name), f"{run_dir}/edges")
    sinks.write_parquet(names.select(F.col("entity").alias("name")).distinct(), f"{run_dir}/vertices")
    return spark.read.parquet(f"{run_dir}/edges")


# ------------------------------------------------------------------ layout


def layout_job(spark: SparkSession, edges: DataFrame, run_dir: str, rounds: int = lay.DEFAULT_ROUNDS, seed: int = lay.DEFAULT_SEED) -> DataFrame:
    """Lay out a multigraph given by its edges (src, dst, ...) and write ``layout``."""
    vertices = g.multigraph_vertices(edges)
    sinks.write_parquet(vertices, f"{run_dir}/vertices")
    vertices = spark.read.parquet(f"{run_dir}/vertices")
    positions = lay.layout(spark, vertices, edges, f"{run_dir}/rounds", rounds, seed)
    sinks.write_parquet(positions, f"{run_dir}/layout")
    return spark.read.parquet(f"{run_dir}/layout")


def triple_layout_job(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """Layout of the triple multigraph: name, x, y."""
    return layout_job(spark, g.multigraph_edges(triples(spark, data_dir)), run_dir)


def _edge_rows_layout(spark: SparkSession, rows: DataFrame, order: list[str], run_dir: str, rounds: int = lay.DEFAULT_ROUNDS) -> tuple[dict, DataFrame]:
    """Lay out the multigraph of edge rows (source, target, edge and attributes).

    Rows with a null end are reported and skipped. Returns a report with the
    first five edges by ``order``, and name, x, y, out_degree, in_degree.
    """
    complete = F.col("source").isNotNull() & F.col("target").isNotNull()
    sinks.write_parquet(rows.filter(~complete), f"{run_dir}/skipped")
    sinks.write_parquet(rows.filter(complete).withColumnsRenamed({"source": "src", "target": "dst"}), f"{run_dir}/edges")
    edges = spark.read.parquet(f"{run_dir}/edges")
    preview = [r.asDict() for r in g.preview_edges(edges, order, 5).collect()]
    positions = layout_job(spark, edges, run_dir, rounds)
    degrees = g.vertex_degrees(edges).select("name", "out_degree", "in_degree")
    out = positions.join(degrees, "name", "left").select(
        "name", "x", "y",
        F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
    )
    report = {"preview": preview, "skipped": spark.read.parquet(f"{run_dir}/skipped").count()}
    return report, out


def edge_list_layout_job(spark: SparkSession, data_dir: str, run_dir: str) -> tuple[dict, DataFrame]:
    """Edge-list files held as rows to a layout with degrees."""
    rows = edge_lists_from_bodies(triple_files(spark, data_dir))
    return _edge_rows_layout(spark, rows, ["file_id", "record_no"], run_dir)


def edge_folder_layout_job(spark: SparkSession, folder: str, run_dir: str, rounds: int = lay.DEFAULT_ROUNDS) -> tuple[dict, DataFrame]:
    """A folder of edge-list CSV files with headers (source, target, edge, any attributes) to a layout with degrees."""
    return _edge_rows_layout(spark, read_edge_files(spark, folder), ["src", "dst"], run_dir, rounds)


def placed_edges_job(spark: SparkSession, folder: str, run_dir: str, rounds: int = lay.DEFAULT_ROUNDS) -> tuple[dict, DataFrame]:
    """A folder of edge-list CSV files to the place of every edge in the plane.

    Returns a report (the first five edges, and how many records lack an end) and one row for each edge: file,
    record_no, source, target, edge, weight, since, and source_x, source_y, target_x and target_y.
    Records without an end are listed in ``skipped`` with file and record_no.
    """
    files = read_text(spark, folder).where("valid").select(file_name(F.col("path")).alias("file_id"), F.col("text").alias("body"), "path")
    rows = edge_lists_from_bodies(files, "").withColumnRenamed("file_id", "file")
    report, _ = _edge_rows_layout(spark, rows, ["file", "record_no"], run_dir, rounds)
    placed, layout = spark.read.parquet(f"{run_dir}/edges"), spark.read.parquet(f"{run_dir}/layout")
    for end, name in (("src", "source"), ("dst", "target")):
        placed = placed.join(layout.select(F.col("name").alias(end), F.col("x").alias(f"{name}_x"), F.col("y").alias(f"{name}_y")), end)
    return report, placed.select("file", "record_no", F.col("src").alias("source"), F.col("dst").alias("target"), "edge", "weight", "since", "source_x", "source_y", "target_x", "target_y")


def current_documents_view(state: DataFrame) -> DataFrame:
    """The contract view of a document state table: valid current documents only."""
    return state.filter(F.col("body").isNotNull() & tx.valid_utf8(F.col("body"))).select(
        "doc_id", "fetched_at", "path", "lang", tx.decode_utf8(F.col("body")).alias("text"), "n_deliveries"
    )
