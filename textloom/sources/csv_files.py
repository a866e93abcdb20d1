"""Triple and edge-list CSV files.

Two entry points for each format:

- ``*_from_bodies`` parses a table of files held as rows (file_id, path,
  body), one task per file body;
- ``read_triple_files`` parses the files of a folder in the same way, and
  ``read_edge_files`` reads them with Spark's CSV reader.

Triple files are positional (source, target, relation); a header line is
not skipped and is loaded as a triple. Rows with fewer than three fields
are rejected. Edge-list files have a header naming their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textloom.functions import csv as csvf
from textloom.functions.arrays import posexplode_rows
from textloom.sources.text_files import read_text

TRIPLE_FIELDS = ["source", "target", "edge"]
EDGE_LIST_FIELDS = ["source", "target", "edge", "weight", "since"]

TRIPLES_PREFIX = "drop/triples/"
EDGE_LISTS_PREFIX = "drop/edgelists/"


def _records(files: DataFrame) -> DataFrame:
    return posexplode_rows(files, ["file_id"], csvf.records(F.col("body")), "pos", "record")


def triples_from_bodies(files: DataFrame, prefix: str = TRIPLES_PREFIX) -> DataFrame:
    """file_id, record_no, source, target, edge, rejected.

    An empty field is ''. A record with fewer than three fields is rejected
    and its missing fields are null.
    """
    recs = _records(files.filter(F.col("path").startswith(prefix)))
    return recs.select("file_id", (F.col("pos") + 1).cast("int").alias("record_no"), csvf.fields(F.col("record"), TRIPLE_FIELDS).alias("f")).select(
        "file_id", "record_no", "f.*", F.col("f.edge").isNull().alias("rejected")
    )


def edge_lists_from_bodies(files: DataFrame, prefix: str = EDGE_LISTS_PREFIX) -> DataFrame:
    """file_id, record_no, source, target, edge, weight (double), since.

    The first record of each file is its header and gives no row. Only empty
    fields are null ('NA' is text); missing trailing fields are null.
    """
    recs = _records(files.filter(F.col("path").startswith(prefix))).filter(F.col("pos") > 0)
    parsed = recs.select(
        "file_id", F.col("pos").cast("int").alias("record_no"), csvf.fields(F.col("record"), EDGE_LIST_FIELDS).alias("f")
    )
    return parsed.select(
        "file_id",
        "record_no",
        *(F.nullif(F.col(f"f.{name}"), F.lit("")).alias(name) for name in ("source", "target", "edge")),
        F.col("f.weight").try_cast("double").alias("weight"),
        F.nullif(F.col("f.since"), F.lit("")).alias("since"),
    )


def read_triple_files(spark: SparkSession, path: str, header: bool = False) -> tuple[DataFrame, DataFrame]:
    """Read triple CSV files from ``path``: (triples, rejects), each with file, source, target, edge.

    Rejects also have record_no, counted from 1. Fields are read by position. An empty field is ''; rows with fewer than three fields
    are rejects. With ``header`` the first record of each file is left out.
    """
    files = read_text(spark, path).select(F.col("path").alias("file_id"), F.col("text").alias("body"), "path")
    rows = triples_from_bodies(files, "")
    if header:
        rows = rows.filter(F.col("record_no") > 1)
    named = rows.select(F.col("file_id").alias("file"), "record_no", "source", "target", "edge", "rejected")
    return named.filter(~F.col("rejected")).drop("rejected", "record_no"), named.filter("rejected").drop("rejected")


def read_edge_files(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read edge-list CSV files, whose headers must agree; columns are strings unless ``schema`` is given."""
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("enforceSchema", False)
    return (reader.schema(schema) if schema is not None else reader).csv(path)
