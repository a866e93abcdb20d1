"""Streaming graph upsert: triple rows merged into the stored graph as they arrive.

Each micro-batch adds its own vertices and edges with their batch spans (least
and greatest batch_id, taken from the rows, not from arrival); ``stored_graph``
merges them. So a micro-batch costs what it holds, whatever the size of the
graph, late batches and repeated rows change nothing they should not, and a
replayed epoch is skipped once finished. Rows without a relation are kept
apart (``stored_rejects``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from textloom.plans.incremental import write_graph_part
from textloom.sources.runlog import RunLog, epoch_key


def apply_batch(spark: SparkSession, batch: DataFrame, epoch_id: int, graph_dir: str) -> None:
    log, key = RunLog(spark, graph_dir), epoch_key(spark, epoch_id)
    if not log.has(key):
        folder = log.new_folder()
        write_graph_part(batch, folder)
        log.finish(folder, key)


def start(spark: SparkSession, stream: DataFrame, graph_dir: str, checkpoint: str) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(lambda df, epoch: apply_batch(spark, df, epoch, graph_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
