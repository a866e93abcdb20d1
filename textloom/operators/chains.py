"""Shortest chains of relations between chosen vertices of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Starts that share a number, one bit each.
BLOCK = 64
REACHED = "name string, block long, bits long, hops int"


def shortest_chains(spark: SparkSession, edges: DataFrame, ends: DataFrame, run_dir: str) -> DataFrame:
    """A shortest chain for each ordered pair of different ``ends`` (name) that edges (src, edge, dst) connect.

    Returns from_name, to_name, hops, names (the vertices in order, both ends included) and relations
    (the edges between them). Edges are followed from src to dst only.

    The search goes out from all ends at once, one hop a round. Ends are numbered, and what is
    noted for a vertex is one bit for each end that reaches it in that round, in numbers of ``BLOCK`` bits.
    Chains are then followed back from the ends that were reached: of the vertices that
    were reached a hop earlier and lead on, the first by name is taken. So no path is carried along on the way
    out, and names and relations are looked up for the chains alone. Each round is a table below ``run_dir``.
    """
    links = edges.where("src != dst and edge is not null").groupBy("src", "dst").agg(F.min("edge").alias("edge"))
    links.write.parquet(f"{run_dir}/links")
    links = spark.read.schema(links.schema).parquet(f"{run_dir}/links")
    starts = ends.where("name is not null").select("name").distinct().withColumn("number", F.monotonically_increasing_id())
    starts = starts.select("name", F.expr(f"number div {BLOCK}").alias("block"), (F.col("number") % BLOCK).cast("int").alias("bit"))
    starts.write.parquet(f"{run_dir}/starts")
    starts = spark.read.schema(starts.schema).parquet(f"{run_dir}/starts")

    def reached(*rounds: int) -> DataFrame:
        return spark.read.schema(REACHED).parquet(*(f"{run_dir}/reached-{i}" for i in rounds))

    starts.select("name", "block", F.expr("shiftleft(1L, bit)").alias("bits"), F.lit(0).alias("hops")).write.parquet(f"{run_dir}/reached-0")
    last = 0
    while not reached(last).isEmpty():
        steps = reached(last).join(links.select("src", "dst"), F.col("name") == F.col("src"))
        found = steps.groupBy(F.col("dst").alias("name"), "block").agg(F.bit_or("bits").alias("found"))
        known = reached(*range(last + 1)).groupBy("name", "block").agg(F.bit_or("bits").alias("known"))
        new = F.col("found").bitwiseAND(F.bitwise_not(F.coalesce("known", F.lit(0).cast("long"))))
        last += 1
        found.join(known, ["name", "block"], "left").select("name", "block", new.alias("bits"), F.lit(last).alias("hops")).where("bits != 0").write.parquet(f"{run_dir}/reached-{last}")

    met = reached(*range(last + 1)).where("hops > 0").join(starts.select("name"), "name", "left_semi")
    chains = met.join(starts.withColumnRenamed("name", "from_name"), "block").where(F.getbit("bits", "bit") == 1).select(
        "from_name", F.col("name").alias("to_name"), "hops", F.array("name").alias("names"),
        F.array().cast("array<string>").alias("relations"), "block", "bit",
    )
    schema = chains.schema
    chains.write.parquet(f"{run_dir}/chains-{last}")
    chains = spark.read.schema(schema).parquet(f"{run_dir}/chains-{last}")
    for hop in range(last - 1, 0, -1):
        # a chain joins in at its own length, and goes one vertex back in every later round
        chains = chains.withColumn("at", F.col("names")[0])
        asked = chains.where(F.col("hops") >= hop).select("at", "block", "bit").distinct()
        ways = links.join(asked.select(F.col("at").alias("dst")).distinct(), "dst").join(reached(hop - 1).select(F.col("name").alias("src"), "block", "bits"), "src")
        ways = ways.withColumnRenamed("dst", "at").join(asked, ["at", "block"]).where(F.getbit("bits", "bit") == 1)
        step = ways.groupBy("at", "block", "bit").agg(F.min(F.struct("src", "edge")).alias("via"))
        on_way = F.col("via").isNotNull()
        chains.join(step, ["at", "block", "bit"], "left").select(
            "from_name", "to_name", "hops",
            F.when(on_way, F.concat(F.array("via.src"), "names")).otherwise(F.col("names")).alias("names"),
            F.when(on_way, F.concat(F.array("via.edge"), "relations")).otherwise(F.col("relations")).alias("relations"),
            "block", "bit",
        ).write.parquet(f"{run_dir}/chains-{hop}")
        chains = spark.read.schema(schema).parquet(f"{run_dir}/chains-{hop}")
    return chains.drop("block", "bit")
