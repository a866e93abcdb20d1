"""Graph construction, merges, incremental and streaming upserts, layout and sketches."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from textloom.operators import graph as g
from textloom.plans import graph as gq
from textloom.plans import incremental, runs
from textloom.sources.csv_files import read_triple_files
from textloom.streaming import graph as graph_stream

# Seven triples with a header, repeats, a self-loop, Chinese names and quoted fields.
F4_CSV = (
    "\ufeffsource,target,edge\r\n"
    "Alice,Bob,knows\r\n"
    "Alice,Bob,knows\r\n"
    "Alice,Bob,works_with\r\n"
    "Bob,Alice,knows\r\n"
    "Bob,Bob,cites\r\n"
    "机器学习,人工智能,属于\r\n"
    '"Lee, J.","the ""lab""",leads\r\n'
)


@pytest.fixture()
def f4_path(scratch):
    path = os.path.join(scratch, "triples")
    os.makedirs(path)
    Path(path, "f4.csv").write_bytes(F4_CSV.encode("utf-8"))
    return path


def test_f4_both_models(spark, f4_path):
    with_header, _ = read_triple_files(spark, f4_path, header=True)
    vertices, edges = g.build_multigraph(with_header)
    assert (vertices.count(), edges.count()) == (6, 7)
    pv, pe = g.property_graph(with_header)
    assert (pv.count(), pe.count()) == (8, 6)
    assert pv.filter("label = 'source'").count() == 4
    no_header, _ = read_triple_files(spark, f4_path, header=False)
    pv, pe = g.property_graph(no_header)
    assert (pv.count(), pe.count()) == (10, 7)
    names = {r["name"] for r in pv.collect()}
    assert "Lee, J." in names and 'the "lab"' in names


def test_merges_are_idempotent(spark, f4_path):
    triples, _ = read_triple_files(spark, f4_path, header=True)
    pv, pe = g.property_graph(triples)
    once_v = g.merge_vertices(pv, pv)
    twice_v = g.merge_vertices(once_v.select("id", "label", "name", "chapter"), pv)
    assert sorted(r[:4] for r in once_v.collect()) == sorted(r[:4] for r in twice_v.collect())
    once_e = g.merge_edges(pe, pe)
    assert once_e.count() == 6 and once_e.filter("in_existing and in_incoming").count() == 6


def test_two_chapters_for_one_vertex_are_an_error(spark):
    one = spark.createDataFrame([("source", "a", 1), ("source", "a", 1)], "label string, name string, chapter int")
    two = spark.createDataFrame([("source", "a", 1), ("source", "a", 2)], "label string, name string, chapter int")
    assert g.merge_vertices(one, one).count() == 1
    with pytest.raises(Exception, match="two chapters for vertex source:a"):
        g.merge_vertices(one, two).collect()


def test_every_edge_end_is_a_vertex(spark, sf01):
    pv, pe = gq.property_graph(spark, sf01)
    ends = pe.select(F.col("src").alias("id")).union(pe.select(F.col("dst").alias("id"))).distinct()
    assert ends.join(pv, "id", "left_anti").count() == 0


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_incremental_steps_equal_one_step(spark, sf01, scratch):
    t = spark.read.parquet(f"{sf01}/kg_triples.parquet")
    stepwise = os.path.join(scratch, "stepwise")
    while incremental.merge_batches(spark, t, stepwise, max_batches=4)["applied"]:
        pass
    one = os.path.join(scratch, "one")
    incremental.merge_batches(spark, t, one)
    incremental.merge_batches(spark, t, one)
    assert _rows(incremental.stored_graph(spark, stepwise)) == _rows(incremental.stored_graph(spark, one))
    full = runs.triple_graph_full_refresh(spark, sf01)
    inc = incremental.stored_graph(spark, one).drop("first_batch", "last_batch")
    assert _rows(inc.select(*full.columns)) == _rows(full)


def test_stream_in_shuffled_files_equals_incremental(spark, sf01, scratch):
    t = spark.read.parquet(f"{sf01}/kg_triples.parquet")
    src = os.path.join(scratch, "arrivals")
    # Batches land in several files, late ones first, and one file arrives twice.
    t.repartition(5, F.col("line_no")).write.parquet(src)
    extra = t.filter("batch_id % 4 = 1")
    extra.write.mode("append").parquet(src)
    stream = spark.readStream.schema(t.schema).option("maxFilesPerTrigger", 1).parquet(src)
    out = os.path.join(scratch, "streamed")
    graph_stream.start(spark, stream, out, os.path.join(out, "_ckpt")).awaitTermination()
    one = os.path.join(scratch, "one")
    incremental.merge_batches(spark, t, one)
    assert _rows(incremental.stored_graph(spark, out)) == _rows(incremental.stored_graph(spark, one))


def _brute_force_round(pos, pairs, k, step):
    """One layout round over all pairs of vertices, in plain Python."""
    floor_d = k / 100.0
    force = {name: [0.0, 0.0] for name in pos}
    for a, b in pairs:
        dx, dy = pos[a][0] - pos[b][0], pos[a][1] - pos[b][1]
        d = math.hypot(dx, dy)
        pull = max(d, floor_d) ** 2 / k / d if d else 0.0
        force[a][0] -= dx * pull
        force[a][1] -= dy * pull
        force[b][0] += dx * pull
        force[b][1] += dy * pull
    for i in pos:
        for j in pos:
            rx, ry = pos[i][0] - pos[j][0], pos[i][1] - pos[j][1]
            d = math.hypot(rx, ry)
            if i != j and d < 2 * k:
                push = k * k / max(d, floor_d) / d if d else 0.0
                force[i][0] += rx * push
                force[i][1] += ry * push
    out = {}
    for name, (fx, fy) in force.items():
        length = math.hypot(fx, fy)
        scale = step / length if length > step else 1.0
        out[name] = (pos[name][0] + fx * scale, pos[name][1] + fy * scale)
    return out


def test_degrees_and_parallel_edges_keep_one_row_for_each_key(spark, scratch):
    rows = [("hub", "a", "likes", None), ("hub", "a", "likes", None), ("a", "hub", None, "x"), ("hub", "hub", "likes", None), ("hub", "hub", None, None), ("b", "hub", "knows", None)]
    lines = [(1, i, s, t, e, x) for i, (s, t, e, x) in enumerate(rows, 2)]
    table = spark.createDataFrame(lines, "batch_id long, line_no long, source string, target string, edge string, extra string")
    table.write.parquet(os.path.join(scratch, "kg_triples.parquet"))
    degrees, pairs = gq.vertex_degrees(spark, scratch), gq.parallel_edge_pairs(spark, scratch)
    assert {tuple(r) for r in degrees.collect()} == {("hub", 4, 4, 2, 2), ("a", 1, 2, 1, 1), ("b", 1, 0, 1, 1)}
    assert {tuple(r) for r in pairs.collect()} == {("hub", "a", 2, 1, 1), ("hub", "hub", 2, 1, 0)}
    # an Expand holds every row once for each distinct count
    assert not any("Expand" in df._jdf.queryExecution().optimizedPlan().toString() for df in (degrees, pairs))


def test_approx_sketches_within_bounds(spark, sf01):
    con = duckdb.connect()
    path = Path(sf01) / "kg_triples.parquet"
    exact_names = dict(
        con.execute(
            f"SELECT batch_id, count(DISTINCT n) FROM (SELECT batch_id, source n FROM '{path}' UNION ALL SELECT batch_id, target FROM '{path}') WHERE n IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    for r in gq.approx_distinct_names_per_batch(spark, sf01).collect():
        assert abs(r["approx_names"] - exact_names[r["batch_id"]]) <= 0.05 * exact_names[r["batch_id"]]
    counts = dict(con.execute(f"SELECT source, count(*) FROM '{path}' WHERE source IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r["source"]: r["approx_rows"] for r in gq.approx_top_sources(spark, sf01).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[s] >= 0.005 * n and abs(c - counts[s]) <= 0.001 * n for s, c in got.items())
    degrees = sorted(r["d"] for r in gq.vertex_degrees(spark, sf01).select((F.col("out_degree") + F.col("in_degree")).alias("d")).collect())
    q = gq.approx_degree_quantiles(spark, sf01).first()
    assert q["n_vertices"] == len(degrees) and q["max_degree"] == degrees[-1]
    for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        exact_rank = math.ceil(p * len(degrees))
        ranks = [i + 1 for i, d in enumerate(degrees) if d == q[col]]
        assert any(abs(rk - exact_rank) <= 0.01 * len(degrees) for rk in ranks)
