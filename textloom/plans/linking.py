"""Queries that link the text half and the graph half."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.plans.english import chunk_entities
from textloom.plans.graph import vertex_degrees


def graph_entities_in_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph vertices whose lower-cased name is also mentioned in English text.

    Both sides are aggregated to one row per lower-cased name before the
    join, so the join is between two tables of distinct keys.
    """
    vertices = (
        vertex_degrees(spark, data_dir)
        .withColumn("name_key", F.lower("name"))
        .groupBy("name_key")
        .agg(
            F.count(F.lit(1)).alias("n_vertex_spellings"),
            F.sum(F.col("out_degree") + F.col("in_degree")).cast("long").alias("degree"),
        )
    )
    mentions = (
        chunk_entities(spark, data_dir)
        .withColumn("name_key", F.lower("name"))
        .groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("n_mentions"), F.countDistinct("doc_id").alias("n_docs"))
    )
    return vertices.join(mentions, "name_key").select("name_key", "n_vertex_spellings", "degree", "n_mentions", "n_docs")
