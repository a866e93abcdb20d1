"""Importance, fusion and relations of entities against plain Python, and stored graphs fed in parts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from textloom.operators import fusion
from textloom.operators.importance import vertex_importance
from textloom.plans import incremental, runs
from textloom.plans.graph import normalize_name
from textloom.session import new_run_dir
from textloom.sources.lookups import load_lookups
from textloom.sources.tables import triples
from textloom.streaming import graph as graph_stream


def test_importance_solves_the_dense_equation(spark, scratch):
    rnd = random.Random(3)
    names = [f"v{i}" for i in range(40)]
    edges = [(rnd.choice(names[:25]), rnd.choice(names)) for _ in range(120)] + [("v0", "v1")] * 5 + [("v2", "v2")]
    vertices = sorted({v for e in edges for v in e})
    at, n = {v: i for i, v in enumerate(vertices)}, len(vertices)
    moves = np.zeros((n, n))
    for s, t in edges:
        moves[at[t], at[s]] += 1
    out = moves.sum(0)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    frame = spark.createDataFrame(edges, "src string, dst string")
    found = vertex_importance(spark, spark.createDataFrame([(v,) for v in vertices], "name string"), frame, f"{scratch}/a").collect()
    assert len(found) == n and sum(r.importance for r in found) == pytest.approx(1)
    assert all(r.importance == pytest.approx(want[at[r.name]], rel=1e-4) for r in found)
    nothing = spark.createDataFrame([], "name string")
    assert vertex_importance(spark, nothing, frame.limit(0), f"{scratch}/b").isEmpty()


def test_merged_names(spark, sf001):
    edges = [(r.source, r.edge, r.target) for r in triples(spark, sf001).collect() if None not in (r.source, r.edge, r.target)
             and not (r.line_no == 1 and (r.source.removeprefix("﻿"), r.target, r.edge) == ("source", "target", "edge"))]

    def norm(text):
        return " ".join(text.split()).lower()

    uses, spellings = Counter(v for s, _, t in edges for v in (s, t)), defaultdict(list)
    for name, n in uses.items():
        spellings[norm(name)].append((-n, name.encode(), name))
    entity = {k: min(v)[2] for k, v in spellings.items()}
    want = Counter((entity[norm(s)], norm(e), entity[norm(t)]) for s, e, t in edges)
    found = runs.merged_name_graph(spark, sf001).collect()
    assert {(r.source, r.edge, r.target): r.n_rows for r in found} == want and len(found) == len(want)


def test_merged_names_without_edges(spark):
    edges = spark.createDataFrame([], "src string, edge string, dst string")
    assert fusion.merge_names(edges, fusion.choose_spellings(edges, normalize_name), normalize_name).isEmpty()


def test_a_batch_delivered_in_parts_is_stored_whole(spark, sf001, scratch):
    few = triples(spark, sf001).where("batch_id <= 3")
    for part in (few.where("line_no % 3 != 0"), few.where("line_no % 3 = 0")):
        incremental.merge_batches(spark, part, f"{scratch}/parts")
    incremental.merge_batches(spark, few, f"{scratch}/whole")
    stored = [{tuple(r) for r in incremental.stored_graph(spark, f"{scratch}/{name}").collect()} for name in ("parts", "whole")]
    assert stored[0] == stored[1] and stored[0]


def test_two_streams_into_one_graph_are_both_stored(spark, sf001, scratch):
    given = triples(spark, sf001).where("batch_id <= 4")
    for i in (0, 1):
        given.where(f"batch_id % 2 = {i}").coalesce(1).write.parquet(f"{scratch}/in{i}")
        stream = spark.readStream.schema(given.schema).parquet(f"{scratch}/in{i}")
        graph_stream.start(spark, stream, f"{scratch}/graph", f"{scratch}/checkpoint{i}").awaitTermination()
    incremental.merge_batches(spark, given, f"{scratch}/whole")
    stored = [{tuple(r) for r in incremental.stored_graph(spark, f"{scratch}/{name}").collect()} for name in ("graph", "whole")]
    assert stored[0] == stored[1] and stored[0]
