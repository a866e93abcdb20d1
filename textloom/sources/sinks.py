"""Writers: Parquet tables, CR-ended sentence files, and a guard against
overwriting what a job reads.

Spark deletes an overwrite target before it has finished reading it, so a
job that overwrites one of its own inputs loses data. ``check_not_reading``
refuses such a destination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class UnsafeOverwrite(ValueError):
    """Raised when a job would overwrite a folder it is reading."""


def _norm(path: str) -> str:
    p = path.rstrip("/")
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
    return p


def input_files(df: DataFrame) -> list[str]:
    """The files that ``df`` reads, as ``DataFrame.inputFiles`` gives them.

    That method fetches the names from the JVM one by one, which takes minutes for a large folder. Here
    they come as one string; names are URL-encoded, so none has a line end.
    """
    jvm = df.sparkSession.sparkContext._jvm
    names = jvm.org.apache.hadoop.util.StringUtils.join("\n", df._jdf.inputFiles())
    return names.split("\n") if names else []


def check_not_reading(dest: str, *inputs: DataFrame) -> None:
    """Raise if ``dest`` holds any file that one of ``inputs`` reads."""
    root = _norm(dest) + "/"
    for df in inputs:
        for f in input_files(df):
            if _norm(f).startswith(root) or _norm(f) == root[:-1]:
                raise UnsafeOverwrite(f"{dest} is read by this job ({f})")


def write_parquet(df: DataFrame, path: str, *inputs: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    check_not_reading(path, *inputs)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_sentences(sentences: DataFrame, path: str, line_sep: str = "\r", *inputs: DataFrame, order: tuple[str, ...] = ("doc_id", "sent_id")) -> None:
    """Write sentences in the given order, each ended by ``line_sep``.

    The folder is replaced; its part files, read in name order, hold the
    sentences in order (the sort is a range partitioning, not one task).
    """
    check_not_reading(path, *inputs)
    (
        sentences.orderBy(*order)
        .select("sentence")
        .write.mode("overwrite")
        .option("lineSep", line_sep)
        .text(path)
    )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
