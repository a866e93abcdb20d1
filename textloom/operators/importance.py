"""Importance of vertices: a vertex matters if vertices that matter point to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOLLOWED = 0.85
#: Stop when a further step adds less than this share to any vertex.
LEAST_SHARE = 1e-6
MAX_ROUNDS = 100


def vertex_importance(spark: SparkSession, vertices: DataFrame, edges: DataFrame, run_dir: str) -> DataFrame:
    """Importance of each vertex (name) of a multigraph with ``edges`` (src, dst): name, importance.

    A reader follows one of the edges of a vertex with probability ``FOLLOWED``, parallel
    edges counted each, and otherwise goes to any vertex, as from a vertex
    without edges. Importance is the share of time spent at each vertex.

    Both ways of going anywhere add the same amount to every vertex. So it is
    enough to start each vertex with 1, pass on what is new along the edges until hardly
    anything is added, and scale the sums to add up to 1. Each round is written below
    ``run_dir``, which bounds the lineage and survives lost executors.
    """
    pairs = edges.groupBy("src", "dst").agg(F.count("*").alias("n"))
    out = edges.groupBy("src").agg(F.count("*").alias("n_out"))
    pairs.join(out, "src").select("src", "dst", (FOLLOWED * F.col("n") / F.col("n_out")).alias("weight")).write.parquet(f"{run_dir}/links")
    links = spark.read.parquet(f"{run_dir}/links")
    vertices.select("name", F.lit(1.0).alias("new"), F.lit(1.0).alias("total")).write.parquet(f"{run_dir}/round-0")
    for i in range(MAX_ROUNDS):
        state = spark.read.parquet(f"{run_dir}/round-{i}")
        share = state.agg(F.max(F.col("new") / F.col("total"))).first()[0]
        if share is None or share < LEAST_SHARE:
            break
        passed = links.join(state.where("new > 0"), links["src"] == state["name"]).select(F.col("dst").alias("name"), (F.col("weight") * F.col("new")).alias("new"))
        rows = passed.withColumn("total", F.col("new")).unionByName(state.withColumn("new", F.lit(0.0)))
        rows.groupBy("name").agg(F.sum("new").alias("new"), F.sum("total").alias("total")).write.parquet(f"{run_dir}/round-{i + 1}")
    else:
        state = spark.read.parquet(f"{run_dir}/round-{MAX_ROUNDS}")
    whole = state.agg(F.sum("total")).first()[0] or 1.0
    return state.select("name", (F.col("total") / whole).alias("importance"))
