"""From raw documents to a training order, in stages that each write their result.

Each stage takes (spark, docs, data_dir) and returns the documents that it
keeps, with the columns of the input; the last one returns the training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textloom.llm.leaks import drop_leaks
from textloom.llm.mixing import mix_sources
from textloom.llm.passages import drop_repeated_passages
from textloom.llm.perplexity import drop_poor_documents
from textloom.llm.simhash import drop_near_duplicates
from textloom.llm.tables import keep


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that read like text labelled as poor or toxic."""
    return drop_poor_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that occurred before."""
    return drop_repeated_passages(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with passages of the benchmark."""
    return drop_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Order the documents so that the sources take their target shares."""
    return mix_sources(docs)


STAGES = [
    ("filter quality", filter_quality),
    ("drop copies", drop_copies),
    ("cut repeats", cut_repeats),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("mix sources", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each to what the one before wrote."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), "pipeline")
    return docs
