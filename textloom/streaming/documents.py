"""Streaming document jobs: sentences and mention counts of the current versions.

Deliveries arrive as a stream in any order and split. Each micro-batch finds
the latest delivery of each of its documents and adds, in one finished run
(see ``textloom.sources.runlog``):

- ``versions``: these deliveries, with the MD5 of the body;
- ``rows``: what is derived from them (sentences, or mentions), with the
  version key (doc_id, fetched_at and MD5) and the run;
- ``quarantine``: deliveries that cannot be read as text.

So a micro-batch reads and writes no other documents than its own. A replayed
epoch is skipped once finished, and Spark's checkpoint records the source
progress, so a restart neither loses nor doubles rows. The current result is
the rows of each document's latest version over all runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textloom.functions import text as tx
from textloom.sources.corpus import latest_deliveries, quarantined_deliveries
from textloom.sources.runlog import RunLog, epoch_key

VERSION = ("fetched_at", "body_md5")
#: Turns documents (doc_id, text, lang and the named columns) into rows with doc_id and those columns.
Derive = Callable[[DataFrame, Sequence[str]], DataFrame]


def apply_batch(spark: SparkSession, batch: DataFrame, epoch_id: int, out_dir: str, derive: Derive) -> None:
    """Process one micro-batch of deliveries (see the module docstring)."""
    log, key = RunLog(spark, out_dir), epoch_key(spark, epoch_id)
    if log.has(key):
        return
    folder = log.new_folder()
    quarantined_deliveries(batch).write.parquet(f"{folder}/quarantine")
    run = F.lit(folder.rpartition("/")[2])
    latest_deliveries(batch, ("lang",)).withColumn("body_md5", F.md5("body")).withColumn("run", run).write.parquet(f"{folder}/versions")
    versions = spark.read.parquet(f"{folder}/versions")
    readable = versions.filter(F.col("body").isNotNull() & tx.valid_utf8(F.col("body")))
    derive(readable.select("doc_id", tx.decode_utf8(F.col("body")).alias("text"), "lang", *VERSION), VERSION).withColumn("run", run).write.parquet(f"{folder}/rows")
    log.finish(folder, key)


def start(
    spark: SparkSession,
    stream: DataFrame,
    out_dir: str,
    derive: Derive,
    checkpoint: str,
) -> StreamingQuery:
    """Start the job over a stream of deliveries; it processes what is available and stops."""
    return (
        stream.writeStream.foreachBatch(lambda df, epoch: apply_batch(spark, df, epoch, out_dir, derive))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_versions(versions: DataFrame) -> DataFrame:
    """Version key of each document's latest delivery: doc_id, fetched_at, body_md5.

    Bodies are read only for documents with different bodies of the same, latest time.
    """
    md5 = F.struct("body_md5")
    moments = versions.groupBy("doc_id", "fetched_at").agg(F.min(md5).alias("least"), F.max(md5).alias("most"))
    last = moments.groupBy("doc_id").agg(F.max(F.struct("fetched_at", "least", "most")).alias("v")).select("doc_id", "v.*")
    one_body = F.col("least").eqNullSafe(F.col("most"))
    tied = versions.join(last.where(~one_body), "doc_id", "left_semi")
    settled = latest_deliveries(tied, ()).select("doc_id", "fetched_at", F.md5("body").alias("body_md5"))
    return last.where(one_body).select("doc_id", "fetched_at", "most.body_md5").unionByName(settled)


def current_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Derived rows of the current version of every document (without the version key).

    A delivery that came again in another micro-batch has rows in both runs; those of one run count.
    """
    log = RunLog(spark, out_dir)
    rows, versions = log.read("rows"), log.read("versions")
    current = current_versions(versions)
    runs = versions.groupBy("doc_id", *VERSION).agg(F.min("run").alias("run"))

    def same(left: DataFrame, right: DataFrame, *more: str) -> list[Column]:
        return [left[c].eqNullSafe(right[c]) for c in ("doc_id", *VERSION, *more)]

    kept = runs.join(current, same(runs, current), "left_semi")
    return rows.join(kept, same(rows, kept, "run"), "left_semi").drop(*VERSION, "run")
