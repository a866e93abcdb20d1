"""Fusion of entities whose names differ only in case or white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: An entity at one of so many edge ends or more is frequent; there are no more frequent ones than this.
FREQUENT = 1000


def choose_spellings(edges: DataFrame, norm: Callable[[Column], Column]) -> DataFrame:
    """Every spelling at either end of ``edges`` (src, dst): name, norm, n_uses and entity.

    The entity is the most frequent spelling with the same norm, the least one of equally frequent ones.
    """
    ends = edges.select(F.explode(F.array("src", "dst")).alias("name")).groupBy("name").agg(F.count("*").alias("n_uses"))
    spellings = ends.withColumn("norm", norm(F.col("name")))
    best = spellings.groupBy("norm").agg(F.min_by("name", F.struct(-F.col("n_uses"), "name")).alias("entity"))
    return spellings.join(best, "norm").select("name", "norm", "n_uses", "entity")


def _rename(edges: DataFrame, end: str, entities: DataFrame, frequent: DataFrame) -> DataFrame:
    """Replace the norms in the column ``end`` by their entities.

    Frequent ones are few and are broadcast, so that no task gets all edges of a hub.
    """
    def renamed(rows: DataFrame, names: DataFrame) -> DataFrame:
        return rows.join(names.withColumnRenamed("norm", end), end).withColumn(end, F.col("entity")).drop("entity")

    few, many = F.broadcast(frequent), entities.join(F.broadcast(frequent), "norm", "left_anti")
    rest = edges.join(F.broadcast(frequent.select(F.col("norm").alias(end))), end, "left_anti")
    return renamed(edges, few).unionByName(renamed(rest, many))


def merge_names(edges: DataFrame, spellings: DataFrame, norm: Callable[[Column], Column]) -> DataFrame:
    """Rewrite ``edges`` (src, edge, dst) with one name per entity: source, edge, target, n_rows.

    ``spellings`` comes from ``choose_spellings`` and should be written, as it is read several times.
    Relation types are written as their norm. Edges are counted before their ends are renamed.
    """
    uses = spellings.groupBy("norm").agg(F.first("entity").alias("entity"), F.sum("n_uses").alias("n_uses"))
    n_ends = F.lit(spellings.agg(F.coalesce(F.sum("n_uses"), F.lit(0))).first()[0])
    entities, frequent = uses.select("norm", "entity"), uses.where(F.col("n_uses") * FREQUENT >= n_ends).select("norm", "entity")
    merged = edges.groupBy(*(norm(F.col(c)).alias(name) for c, name in (("src", "source"), ("edge", "edge"), ("dst", "target")))).agg(F.count("*").alias("n_rows"))
    return _rename(_rename(merged, "source", entities, frequent), "target", entities, frequent).select("source", "edge", "target", "n_rows")
