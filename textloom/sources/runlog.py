"""Tables that grow by one folder per finished run.

A run writes its tables to a fresh folder and then adds one row to the log,
which makes all of them part of the result at once. A run that stops before
leaves a folder that no reader looks at, and a run whose key is in the log
need not be done again. Nothing is overwritten or written anew, so a run
costs what it adds.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


class RunLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def runs(self) -> list[Row]:
        """Finished runs (key, folder), oldest first."""
        try:
            log = self.spark.read.parquet(f"{self.root}/_runs")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return log.orderBy("finished_at").select("key", "folder").collect()

    def has(self, key: str) -> bool:
        return any(run.key == key for run in self.runs())

    def new_folder(self) -> str:
        return f"{self.root}/run-{uuid.uuid4().hex[:12]}"

    def finish(self, folder: str, key: str | None = None) -> None:
        """Make the tables in ``folder`` part of the result."""
        name = folder.rpartition("/")[2]
        row = self.spark.createDataFrame([(key or name, name)], "key string, folder string")
        row.withColumn("finished_at", F.current_timestamp()).write.mode("append").parquet(f"{self.root}/_runs")

    def read(self, table: str) -> DataFrame:
        """The rows that all finished runs wrote to ``table``."""
        return self.spark.read.parquet(*(f"{self.root}/{run.folder}/{table}" for run in self.runs()))

    def read_last(self, table: str) -> DataFrame:
        """The rows that the last finished run wrote to ``table``."""
        return self.spark.read.parquet(f"{self.root}/{self.runs()[-1].folder}/{table}")


def epoch_key(spark: SparkSession, epoch_id: int) -> str:
    """Key of a micro-batch, to be called while it is processed.

    It names the streaming query too, which keeps its id over restarts from one
    checkpoint; epochs of another stream into the same tables are runs of their own.
    """
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"epoch-{query}-{epoch_id}"
