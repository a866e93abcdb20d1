"""Reading the input tables of a data folder.

Every table is one Parquet dataset named ``<name>.parquet`` inside the folder
given by the caller. Reads are lazy, so Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Size of the files that a micro-batch of a stream reads.
BATCH_BYTES = 1 << 30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text file deliveries: doc_id, path, site, channel, lang, body, fetched_at."""
    return read_table(spark, data_dir, "corpus_docs")


def triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triple CSV lines: batch_id, line_no, source, target, edge, extra, loaded_at."""
    return read_table(spark, data_dir, "kg_triples")


def triple_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV files: file_id, path, body, arrived_at."""
    return read_table(spark, data_dir, "triple_files")


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` of ``data_dir`` read as a stream of its Parquet files.

    The schema is taken from the table itself. Each micro-batch reads new files of about
    ``BATCH_BYTES`` together, so that many small files do not cost a micro-batch each,
    or, if it is given, at most ``max_files_per_trigger`` of them.
    """
    schema = read_table(spark, data_dir, name).schema
    path = table_path(data_dir, name)
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    reader = spark.readStream.schema(schema).option(*limit)
    if _is_file(spark, path):
        # A single-file table: watch its folder for that file name only.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()
