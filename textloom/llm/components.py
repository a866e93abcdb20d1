"""Connected components of a link table by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.llm.tables import keep


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("least"))


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    joined = both.join(_smallest_neighbour(both), "node").where("other > node")
    return joined.select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = _smallest_neighbour(links)
    moved = links.join(least, "node").where("other > least").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.unionByName(least.select("node", F.col("least").alias("other"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node that it can reach.

    ``links`` has long columns ``node`` and ``other``; the direction and
    repeats do not matter, and links with a null end or to the node itself
    are ignored. Returns (node, other) for every node but the smallest of
    each component, with ``other`` the smallest. Each round writes its links to the
    shared folder, so the plan stays short, and the rounds grow with the
    logarithm of the longest path. Joins on a node with very many neighbours
    are joins of a fact side with one row per node, which adaptive execution
    splits.
    """
    ordered = links.where("node != other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    current, seen = keep(ordered.distinct(), "components"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current
        seen = state
        current = keep(_hang_smaller(_hang_larger(current)), "components")
