"""Queries over raw CSV files held in the ``triple_files`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textloom.sources.csv_files import edge_lists_from_bodies, triples_from_bodies
from textloom.sources.tables import triple_files


def read_triple_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return triples_from_bodies(triple_files(spark, data_dir))


def read_edge_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_lists_from_bodies(triple_files(spark, data_dir))
