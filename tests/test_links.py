"""Shortest chains and predicted links against plain Python, on made-up graphs."""

from __future__ import annotations

import random
from collections import deque
from textloom.operators.chains import shortest_chains


def _hops(edges, start):
    seen, queue = {start: 0}, deque([start])
    while queue:
        at = queue.popleft()
        for src, edge, dst in edges:
            if src == at and edge is not None and dst not in seen:
                seen[dst] = seen[at] + 1
                queue.append(dst)
    return seen


def test_shortest_chains_match_a_search_in_python(spark, scratch):
    rnd = random.Random(3)
    edges = [(f"v{rnd.randrange(40)}", rnd.choice(["knows", "owns", None]), f"v{rnd.randrange(40)}") for _ in range(105)]
    edges += [(f"c{i}", "next", f"c{i + 1}") for i in range(9)] + [("c0", "next", "c0"), ("c0", "next", "c1"), ("c9", "last", "v1")]
    ends = [f"v{i}" for i in range(0, 40, 4)] + ["c0", "c5", "alone"]
    found = shortest_chains(spark, spark.createDataFrame(edges, "src string, edge string, dst string"), spark.createDataFrame([(e,) for e in ends], "name string"), f"{scratch}/run").collect()
    want = {(a, b): hops for a in ends for b, hops in _hops(edges, a).items() if b in ends and b != a}
    assert {(r.from_name, r.to_name): r.hops for r in found} == want and len(found) == len(want) and max(want.values()) > 5
    for r in found:
        assert len(r.names) == r.hops + 1 and (r.names[0], r.names[-1]) == (r.from_name, r.to_name)
        assert set(zip(r.names, r.relations, r.names[1:])) <= set(edges) and len(r.relations) == r.hops


def test_many_starts_share_the_row_of_a_vertex(spark, scratch):
    edges = [(f"p{i}", "knows", "hub") for i in range(70)] + [("hub", "knows", f"p{i}") for i in range(70)] + [("hub", "has", "x"), ("x", "has", "y")]
    ends = spark.createDataFrame([(f"p{i}",) for i in range(70)], "name string").coalesce(1)
    found = shortest_chains(spark, spark.createDataFrame(edges, "src string, edge string, dst string"), ends, f"{scratch}/run").collect()
    assert len(found) == 70 * 69 and {(r.hops, r.names[1]) for r in found} == {(2, "hub")}
    assert spark.read.parquet(f"{scratch}/run/reached-*").where("name in ('hub', 'x', 'y')").count() <= 3 * 9


def test_no_chains_without_edges(spark, scratch):
    nothing = spark.createDataFrame([], "src string, edge string, dst string")
    assert shortest_chains(spark, nothing, spark.createDataFrame([("a",)], "name string"), f"{scratch}/run").isEmpty()
