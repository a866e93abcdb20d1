"""Graph queries over the triple table: both graph models and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.text import WHITESPACE, strip_ws
from textloom.operators import graph as g
from textloom.operators.ranking import running_aggregate
from textloom.sources.lookups import gazetteer_label, load_lookups
from textloom.sources.tables import triples


def _multigraph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.multigraph_edges(triples(spark, data_dir))


def build_multigraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multigraph vertices and edges in one table: kind, name, src, dst, edge, extra, batch_id, line_no, loaded_at."""
    vertices, edges = g.build_multigraph(triples(spark, data_dir))
    return g.multigraph_rows(vertices, edges).select(
        "kind", "name", "src", "dst", "edge", "extra", "batch_id", "line_no", "loaded_at"
    )


# Rows shown by the preview report.
PREVIEW_ROWS = 5


def preview_edges(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    return g.preview_edges(triples(spark, data_dir), ["batch_id", "line_no"], n)


def project_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.project_triples(triples(spark, data_dir))


def property_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return g.property_graph(triples(spark, data_dir))


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.vertex_degrees(_multigraph_edges(spark, data_dir))


# How many hubs the hub report lists.
TOP_HUBS = 25


def top_hub_vertices(spark: SparkSession, data_dir: str, k: int = TOP_HUBS) -> DataFrame:
    """The k vertices with the most edges, with their share of all edge ends.

    ``orderBy().limit()`` is a per-partition top-k merged on one task, so only
    k rows per partition move; the rank is numbered over those k rows.
    """
    edges = _multigraph_edges(spark, data_dir)
    ends = edges.select(F.count(F.lit(1)) * 2).scalar()
    degrees = g.vertex_degrees(edges).select("name", (F.col("out_degree") + F.col("in_degree")).alias("degree"))
    top = degrees.orderBy(F.col("degree").desc(), F.col("name").asc()).limit(k)
    from pyspark.sql import Window

    return top.select(
        F.row_number().over(Window.orderBy(F.col("degree").desc(), F.col("name").asc())).cast("int").alias("rank"),
        "name",
        "degree",
        (F.col("degree") / ends).cast("double").alias("share"),
    )


def relation_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per relation type: multigraph rows, distinct property edges and their sources."""
    t = triples(spark, data_dir)
    _, prop_edges = g.property_graph(t)
    distinct = prop_edges.groupBy("type").agg(
        F.count(F.lit(1)).alias("n_distinct"), F.countDistinct("src").alias("n_sources")
    )
    rows = g.multigraph_edges(t).filter(F.col("edge").isNotNull()).groupBy(F.col("edge").alias("type")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return distinct.join(rows, "type", "left").select(
        "type", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), "n_distinct", "n_sources"
    )


def parallel_edge_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs with several edges, from counts of equal edges, then of each type: one small row for each key that a task holds."""
    equal = _multigraph_edges(spark, data_dir).groupBy("src", "dst", "edge", "extra").agg(F.count(F.lit(1)).alias("n"))
    types = equal.groupBy("src", "dst", "edge").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_distinct"))
    pairs = types.groupBy("src", "dst").agg(F.sum("n").alias("n_edges"), F.count("edge").alias("n_types"), F.sum("n_distinct").alias("n_distinct"))
    return pairs.filter(F.col("n_edges") >= 2).select("src", "dst", "n_edges", "n_types", (F.col("n_edges") - F.col("n_distinct")).alias("n_repeats"))


def self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _multigraph_edges(spark, data_dir)
        .filter(F.col("src") == F.col("dst"))
        .groupBy(F.col("src").alias("name"), "edge")
        .agg(F.count(F.lit(1)).alias("n_edges"), F.min("batch_id").alias("first_batch"))
    )


def normalize_name(c):
    """Trim white space, collapse inner runs to one space, lower-case."""
    return F.lower(F.regexp_replace(strip_ws(c), f"{WHITESPACE}+", " "))


def name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that differ only in case or spacing, which the loader keeps apart."""
    t = triples(spark, data_dir)
    names = F.filter(F.array("source", "target"), lambda x: x.isNotNull())
    variants = (
        t.select(F.explode(F.array_distinct(names)).alias("name"))
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("_uses"))
        .withColumn("norm", normalize_name(F.col("name")))
        .groupBy("norm")
        .agg(F.count(F.lit(1)).alias("n_variants"), F.array_sort(F.collect_list("name")).alias("variants"))
        .filter(F.col("n_variants") >= 2)
    )
    per_row = t.select(F.explode(F.array_distinct(F.transform(names, normalize_name))).alias("norm")).groupBy("norm").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return variants.join(per_row, "norm").select("norm", F.col("n_variants").cast("int"), "variants", "n_rows")


def triple_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: rows, distinct lines, header, rejects, empty ends, extra fields, repeated triples.

    A distinct line repeats a triple unless it is the triple's first
    occurrence, so per batch the repeats are its distinct lines minus the
    triples first seen in it. That needs only aggregations (with map-side
    combining, so a very common triple is no hot spot), no join of lines
    against first occurrences.
    """
    t = triples(spark, data_dir)
    base = t.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(g.is_header(F.col("source"), F.col("target"), F.col("edge"), F.col("line_no")).cast("int")).alias("_hdr"),
        F.sum(F.col("edge").isNull().cast("int")).cast("long").alias("n_rejects"),
        F.sum(
            ((F.coalesce(F.col("source"), F.lit("")) == "") | (F.coalesce(F.col("target"), F.lit("")) == "")).cast("int")
        ).cast("long").alias("n_empty_end"),
        F.sum(F.col("extra").isNotNull().cast("int")).cast("long").alias("n_extra"),
        F.min("loaded_at").alias("loaded_at"),
    )
    # One row per distinct (batch_id, line_no); repeated deliveries of a line carry the same triple.
    lines = t.groupBy("batch_id", "line_no").agg(F.min(F.struct("source", "target", "edge")).alias("triple"))
    n_lines = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_distinct_lines"))
    n_first = (
        lines.groupBy("triple")
        .agg(F.min(F.struct("batch_id", "line_no")).alias("_first"))
        .groupBy(F.col("_first.batch_id").alias("batch_id"))
        .agg(F.count(F.lit(1)).alias("_n_first"))
    )
    return (
        base.join(n_lines, "batch_id")
        .join(n_first, "batch_id", "left")
        .select(
            "batch_id",
            "n_rows",
            "n_distinct_lines",
            (F.col("_hdr") == 1).alias("has_header"),
            "n_rejects",
            "n_empty_end",
            "n_extra",
            (F.col("n_distinct_lines") - F.coalesce("_n_first", F.lit(0))).cast("long").alias("n_repeat_triples"),
            "loaded_at",
        )
    )


def graph_spans(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Property-graph vertices and edges with first and last batch."""
    return g.batch_spans(g.project_triples(triples(spark, data_dir)))


def graph_growth_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and cumulative vertices and edges per batch, merging batches in order.

    Vertices (keyed by id) and edges (keyed by src, type, dst) get their
    first batch in one aggregation over the projected rows, so the triples
    are scanned and shuffled once for both.
    """
    t = triples(spark, data_dir)
    firsts = (
        g.project_triples(t, keep=("batch_id",))
        .groupBy("kind", "id", "src", "type", "dst")
        .agg(F.min("batch_id").alias("batch_id"))
    )
    new = firsts.groupBy("batch_id").agg(
        F.count_if(F.col("kind") == "vertex").alias("new_vertices"),
        F.count_if(F.col("kind") == "edge").alias("new_edges"),
    )
    batches = t.select("batch_id").distinct()
    per_batch = batches.join(new, "batch_id", "left").select(
        "batch_id",
        F.coalesce("new_vertices", F.lit(0)).cast("long").alias("new_vertices"),
        F.coalesce("new_edges", F.lit(0)).cast("long").alias("new_edges"),
    )
    # Bucket edges come from the batch ids alone, a one-column scan.
    out = running_aggregate(
        per_batch, "batch_id", ["new_vertices", "new_edges"], ["total_vertices", "total_edges"], bounds=batches
    )
    return out.select(
        "batch_id", "new_vertices", "new_edges", F.col("total_vertices").cast("long"), F.col("total_edges").cast("long")
    )


def late_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches that landed before some batch with a smaller batch_id."""
    t = triples(spark, data_dir)
    landed = t.groupBy("batch_id").agg(F.min("loaded_at").alias("landed_at"))
    with_prev = running_aggregate(
        landed, "batch_id", "landed_at", "max_earlier_landed", how="max", inclusive=False, bounds=t.select("batch_id")
    )
    return with_prev.filter(F.col("max_earlier_landed") > F.col("landed_at")).select(
        "batch_id",
        "landed_at",
        "max_earlier_landed",
        F.floor(
            (F.unix_micros(F.col("max_earlier_landed")) - F.unix_micros(F.col("landed_at"))) / F.lit(1_000_000)
        ).cast("long").alias("lag_seconds"),
    )


def graph_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row comparing the multigraph and the property graph of the same triples."""
    t = triples(spark, data_dir)
    verts, edges = g.build_multigraph(t)
    pv, pe = g.property_graph(t)
    both = (
        pv.groupBy("name")
        .agg(F.countDistinct("label").alias("_labels"))
        .filter(F.col("_labels") == 2)
    )
    n_edges = edges.select(F.count(F.lit(1))).scalar()
    return (
        edges.agg(F.count(F.lit(1)).alias("_e"))
        .select(
            verts.select(F.count(F.lit(1))).scalar().alias("multi_vertices"),
            n_edges.alias("multi_edges"),
            pv.filter(F.col("label") == g.SOURCE_LABEL).select(F.count(F.lit(1))).scalar().alias("prop_source_vertices"),
            pv.filter(F.col("label") == g.TARGET_LABEL).select(F.count(F.lit(1))).scalar().alias("prop_target_vertices"),
            pe.select(F.count(F.lit(1))).scalar().alias("prop_edges"),
            both.select(F.count(F.lit(1))).scalar().alias("both_end_names"),
            (n_edges - edges.select("src", "edge", "dst").distinct().select(F.count(F.lit(1))).scalar()).alias("repeated_rows"),
        )
    )


def approx_distinct_names_per_batch(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    ends = F.explode(F.array(F.struct(F.col("source").alias("name"), F.lit(1).alias("row")),
                             F.struct(F.col("target").alias("name"), F.lit(0).alias("row"))))
    return (
        triples(spark, data_dir)
        .select("batch_id", ends.alias("e"))
        .groupBy("batch_id")
        .agg(
            F.sum("e.row").cast("long").alias("n_rows"),
            F.approx_count_distinct("e.name", rsd).cast("long").alias("approx_names"),
        )
    )


# Share of all rows that makes a source a heavy hitter, and the sketch size.
HEAVY_HITTER_SHARE = 0.01
SKETCH_ITEMS = 16384


def approx_top_sources(spark: SparkSession, data_dir: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Sources with at least ``share`` of all rows, from a frequent-items sketch.

    The sketch keeps counts within about 3.5/SKETCH_ITEMS of the total, so
    reporting estimates above 0.75 * share separates names above ``share``
    from those below share/2. The total is exact.
    """
    src = triples(spark, data_dir).select("source").filter(F.col("source").isNotNull())
    total = src.select(F.count(F.lit(1))).scalar()
    k = int(2 / share)
    top = src.agg(F.expr(f"approx_top_k(source, {k}, {SKETCH_ITEMS})").alias("top"))
    return (
        top.select(F.explode("top").alias("t"))
        .select(F.col("t.item").alias("source"), F.col("t.count").cast("long").alias("approx_rows"))
        .filter(F.col("approx_rows") >= total * F.lit(0.75 * share))
    )


def approx_degree_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 2000) -> DataFrame:
    degrees = vertex_degrees(spark, data_dir).select((F.col("out_degree") + F.col("in_degree")).alias("degree"))
    q = F.percentile_approx("degree", [0.5, 0.9, 0.99], accuracy)
    return degrees.agg(
        F.count(F.lit(1)).alias("n_vertices"), q.alias("_q"), F.max("degree").alias("max_degree")
    ).select(
        "n_vertices",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
        F.col("max_degree").cast("long"),
    )


def relation_pairs_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relation types between gazetteer entity kinds (UNKNOWN for other names)."""
    lk = load_lookups(spark, data_dir)
    rows = triples(spark, data_dir).filter(F.col("edge").isNotNull()).select("source", "edge", "target")
    for end in ("source", "target"):
        if lk.gazetteer_table is None:
            rows = rows.withColumn(f"{end}_label", gazetteer_label(lk, F.lower(end)))
        else:
            labels = lk.gazetteer_table.select(F.col("name").alias(f"{end}_name"), F.col("label").alias(f"{end}_label"))
            rows = rows.join(labels, F.lower(end) == F.col(f"{end}_name"), "left")
    return (
        rows.select(
            F.coalesce("source_label", F.lit("UNKNOWN")).alias("source_label"),
            "edge",
            F.coalesce("target_label", F.lit("UNKNOWN")).alias("target_label"),
            F.struct("source", "target").alias("_pair"),
        )
        .groupBy("source_label", "edge", "target_label")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("_pair").alias("n_distinct"))
    )
