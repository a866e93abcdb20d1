"""The operators applied to whole tables of a data folder, as functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm import alignment, chat, fertility, leaks, licences, mixing, passages, perplexity, ranking, simhash, sitestyle, suffixtree, toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, also with other numbers, names or units."""
    return leaks.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that occurred before, per document."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training order of all documents in which no source is read more than four times."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity and verdict of every document."""
    return perplexity.classify_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return sitestyle.extract_pages(_table(spark, data_dir, "pages"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all turns, read them back and sum up each conversation."""
    return chat.digest_conversations(chat.format_turns(conversations))


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences.scan_licences(_table(spark, data_dir, "documents"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a fifth of them, by a checksum of the id, is held out of the learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1
    return suffixtree.score_texts(_table(spark, data_dir, "documents"), held_out)


def tokenizer_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, vocabulary measures and verdict of every document."""
    return fertility.quality_rules(_table(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between the tokens of two public vocabularies in every document."""
    return alignment.align_tokens(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; the labels of a fifth of them, by a checksum of the id, are held out of the learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    return toxicity.score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), held_out)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item, by the terms they share."""
    return ranking.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
