"""Knowledge-graph construction from triple rows.

Two graph models are built from the same triples:

- The directed multigraph: vertex identity is the exact name, every row is
  an edge (repeats are parallel edges) and all other columns are edge
  attributes.
- The property graph: a vertex is a (label, name) pair where the label is
  the column role ('source' with chapter 1, 'target' with chapter 2), its
  id is ``label:name``; an edge is a distinct (src, type, dst). Upserts are
  set-based joins: vertices merge on (label, name) with incoming properties
  winning, edges are added unless the same (src, type, dst) exists.

A graph is a pair of DataFrames; ``graph_rows`` unions them under a
``kind`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.functions.text import BOM

SOURCE_LABEL = "source"
TARGET_LABEL = "target"
# Chapter property stored on vertices of each label.
SOURCE_CHAPTER = 1
TARGET_CHAPTER = 2


def is_header(source: Column, target: Column, edge: Column, line_no: Column | None = None) -> Column:
    """A CSV header line loaded as data (its first field may carry a BOM)."""
    cond = source.isin("source", BOM + "source") & (target == "target") & (edge == "edge")
    if line_no is not None:
        cond = cond & (line_no == 1)
    return F.coalesce(cond, F.lit(False))


# ---------------------------------------------------------------- multigraph


def multigraph_edges(triples: DataFrame, source: str = "source", target: str = "target") -> DataFrame:
    """One edge per data row: src, dst and every other column as attributes.

    Header lines and rows with a null end are left out.
    """
    data = triples.filter(
        ~is_header(F.col(source), F.col(target), F.col("edge"), F.col("line_no") if "line_no" in triples.columns else None)
        & F.col(source).isNotNull()
        & F.col(target).isNotNull()
    )
    attrs = [c for c in triples.columns if c not in (source, target)]
    return data.select(F.col(source).alias("src"), F.col(target).alias("dst"), *attrs)


def multigraph_vertices(edges: DataFrame) -> DataFrame:
    """Distinct names at either end: one column ``name``."""
    return edges.select(F.col("src").alias("name")).union(edges.select(F.col("dst").alias("name"))).distinct()


def build_multigraph(triples: DataFrame, source: str = "source", target: str = "target") -> tuple[DataFrame, DataFrame]:
    edges = multigraph_edges(triples, source, target)
    return multigraph_vertices(edges), edges


def multigraph_rows(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices and edges in one table, told apart by ``kind``."""
    v = vertices.select(F.lit("vertex").alias("kind"), "name")
    e = edges.withColumn("kind", F.lit("edge"))
    return v.unionByName(e, allowMissingColumns=True)


def preview_edges(edges: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a per-partition top-n, then a merge)."""
    return edges.orderBy(*order_by).limit(n)


def incidence(edges: DataFrame) -> DataFrame:
    """Each edge seen from both ends: name, other, edge, is_out, is_in.

    Both rows come from one pass over ``edges`` (a generator, not a union),
    so the edge table is scanned once.
    """
    def side(name: str, other: str, is_out: int) -> Column:
        return F.struct(
            F.col(name).alias("name"), F.col(other).alias("other"), F.col("edge").alias("edge"),
            F.lit(is_out).alias("is_out"), F.lit(1 - is_out).alias("is_in"),
        )

    return edges.select(F.inline(F.array(side("src", "dst", 1), side("dst", "src", 0))))


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """name, out_degree, in_degree, n_neighbours, n_edge_types.

    A self-loop counts once in each direction and is not a neighbour.
    Edges are counted for each unordered pair of names first, so a hub's edges
    are spread over many tasks, and a pair is one row however many edges it has.
    """
    a, b = F.least("src", "dst"), F.greatest("src", "dst")
    forth = F.col("src") == a
    pairs = edges.groupBy(a.alias("a"), b.alias("b")).agg(F.count_if(forth).alias("forth"), F.count_if(~forth).alias("back"))
    apart = (F.col("a") != F.col("b")).cast("long").alias("apart")

    def side(name: str, n_out: str, n_in: str) -> Column:
        return F.struct(F.col(name).alias("name"), F.col(n_out).alias("n_out"), F.col(n_in).alias("n_in"), apart)

    degrees = pairs.select(F.inline(F.array(side("a", "forth", "back"), side("b", "back", "forth")))).groupBy("name").agg(
        F.sum("n_out").alias("out_degree"), F.sum("n_in").alias("in_degree"), F.sum("apart").alias("n_neighbours")
    )
    types = incidence(edges).select("name", "edge").distinct().groupBy("name").agg(F.count("edge").alias("n_edge_types"))
    return degrees.join(types, "name").select("name", "out_degree", "in_degree", "n_neighbours", "n_edge_types")


# ----------------------------------------------------------- property graph


def clean_triples(triples: DataFrame, strip_bom: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split triple rows into accepted and rejected (null relation).

    Accepted rows have null ends turned into '' and, with ``strip_bom``, a leading BOM removed
    from the source. Header lines are kept as triples.
    """
    source = F.coalesce(F.col("source"), F.lit(""))
    accepted = triples.filter(F.col("edge").isNotNull()).withColumn(
        "source", F.regexp_replace(source, "\\A" + BOM, "") if strip_bom else source
    ).withColumn("target", F.coalesce(F.col("target"), F.lit("")))
    rejected = triples.filter(F.col("edge").isNull())
    return accepted, rejected


def vertex_id(label: Column, name: Column) -> Column:
    return F.concat(label, F.lit(":"), name)


def project_triples(triples: DataFrame, keep: Sequence[str] = ("batch_id", "line_no"), strip_bom: bool = True) -> DataFrame:
    """Per accepted triple: a source vertex, a target vertex and a typed edge.

    Columns: *keep, kind, id, label, name, chapter, src, type, dst (unused
    columns null). Repeated input rows repeat their outputs.
    """
    accepted, _ = clean_triples(triples, strip_bom)
    null_s = F.lit(None).cast("string")
    null_i = F.lit(None).cast("int")
    src = vertex_id(F.lit(SOURCE_LABEL), F.col("source"))
    dst = vertex_id(F.lit(TARGET_LABEL), F.col("target"))

    def row(kind, id_, label, name, chapter, s, t, d):
        return F.struct(
            F.lit(kind).alias("kind"), id_.alias("id"), label.alias("label"), name.alias("name"),
            chapter.alias("chapter"), s.alias("src"), t.alias("type"), d.alias("dst"),
        )

    rows = F.array(
        row("vertex", src, F.lit(SOURCE_LABEL), F.col("source"), F.lit(SOURCE_CHAPTER), null_s, null_s, null_s),
        row("vertex", dst, F.lit(TARGET_LABEL), F.col("target"), F.lit(TARGET_CHAPTER), null_s, null_s, null_s),
        row("edge", null_s, null_s, null_s, null_i, src, F.col("edge"), dst),
    )
    return accepted.select(*keep, F.inline(rows))


def projected_vertices(projected: DataFrame) -> DataFrame:
    return projected.filter(F.col("kind") == "vertex").select("id", "label", "name", "chapter")


def projected_edges(projected: DataFrame) -> DataFrame:
    return projected.filter(F.col("kind") == "edge").select("src", "type", "dst")


def property_graph(triples: DataFrame, strip_bom: bool = True) -> tuple[DataFrame, DataFrame]:
    """Distinct vertices (id, label, name, chapter) and edges (src, type, dst)."""
    projected = project_triples(triples, (), strip_bom)
    return projected_vertices(projected).distinct(), projected_edges(projected).distinct()


def property_graph_rows(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    null_s = F.lit(None).cast("string")
    v = vertices.select(
        F.lit("vertex").alias("kind"), "id", "label", "name", F.col("chapter").cast("int"),
        null_s.alias("src"), null_s.alias("type"), null_s.alias("dst"), *[c for c in vertices.columns if c not in ("id", "label", "name", "chapter")],
    )
    e = edges.select(
        F.lit("edge").alias("kind"), null_s.alias("id"), null_s.alias("label"), null_s.alias("name"),
        F.lit(None).cast("int").alias("chapter"), "src", "type", "dst", *[c for c in edges.columns if c not in ("src", "type", "dst")],
    )
    return v.unionByName(e)


def _one_chapter(vertices: DataFrame, chapter: str) -> DataFrame:
    """label, name and the chapter of each vertex; two different chapters for one vertex are an error."""
    differ = F.raise_error(F.concat(F.lit("two chapters for vertex "), vertex_id(F.col("label"), F.col("name")))).cast("int")
    least, most = F.min("chapter"), F.max("chapter")
    return vertices.groupBy("label", "name").agg(F.when(least != most, differ).otherwise(least).alias(chapter))


def merge_vertices(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert on (label, name): id, label, name, chapter, in_existing, in_incoming.

    Incoming properties win. Both sides are made distinct first, so merging
    the same incoming rows again yields the same table. A side that gives one
    vertex two chapters is an error.
    """
    ex = _one_chapter(existing, "_ex_chapter").withColumn("_ex", F.lit(True))
    inc = _one_chapter(incoming, "_in_chapter").withColumn("_in", F.lit(True))
    merged = ex.join(inc, ["label", "name"], "full_outer")
    return merged.select(
        vertex_id(F.col("label"), F.col("name")).alias("id"),
        "label",
        "name",
        F.when(F.col("_in"), F.col("_in_chapter")).otherwise(F.col("_ex_chapter")).cast("int").alias("chapter"),
        F.coalesce(F.col("_ex"), F.lit(False)).alias("in_existing"),
        F.coalesce(F.col("_in"), F.lit(False)).alias("in_incoming"),
    )


def merge_edges(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add incoming (src, type, dst) edges unless present: src, type, dst, in_existing, in_incoming."""
    keys = ["src", "type", "dst"]
    ex = existing.select(*keys).distinct().withColumn("_ex", F.lit(True))
    inc = incoming.select(*keys).distinct().withColumn("_in", F.lit(True))
    return ex.join(inc, keys, "full_outer").select(
        *keys,
        F.coalesce(F.col("_ex"), F.lit(False)).alias("in_existing"),
        F.coalesce(F.col("_in"), F.lit(False)).alias("in_incoming"),
    )


def batch_spans(projected: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vertices and edges with the least and greatest batch_id containing them."""
    spans = [F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch")]
    v = projected.filter(F.col("kind") == "vertex").groupBy("id", "label", "name", "chapter").agg(*spans)
    e = projected.filter(F.col("kind") == "edge").groupBy("src", "type", "dst").agg(*spans)
    return v, e


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge spans on ``keys``: least first_batch, greatest last_batch.

    The merge is associative, commutative and idempotent, so batches can be
    applied in any grouping, and applying one twice changes nothing.
    """
    return spans.groupBy(*keys).agg(F.min("first_batch").alias("first_batch"), F.max("last_batch").alias("last_batch"))
