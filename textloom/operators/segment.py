"""Sentence segmentation of Chinese and mixed-language text.

A document is cleaned line by line, its non-blank lines are glued with no
separator, and the result is cut after every terminator. Terminated pieces
shorter than ``min_chars`` code points (counted before stripping) are
dropped, the unterminated tail is always kept, and kept pieces are stripped.
Text never carries over from one document to the next.

Every operator takes a documents DataFrame with ``doc_id`` and ``text`` (other
columns pass through where noted). The whole cut happens in one projection
per document, so segmentation needs no shuffle; the operators that start
from an exploded line table regroup it by document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.functions import text as tx
from textloom.functions.arrays import posexplode_rows


def normalize_lines(docs: DataFrame) -> DataFrame:
    """One row per line, empty lines included: doc_id, line_no, line."""
    return posexplode_rows(docs, ["doc_id"], tx.normalized_lines(F.col("text")), "line_no", "line")


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not empty after normalization; line numbers keep their gaps."""
    return lines.filter(F.col("line") != "")


def split_segments(docs: DataFrame, terminators: str = tx.DEFAULT_TERMINATORS) -> DataFrame:
    """One row per piece before any length test: doc_id, seg_no, segment, terminated."""
    return posexplode_rows(docs, ["doc_id"], tx.segments(F.col("text"), terminators), "seg_no", "segment").withColumn(
        "terminated", tx.is_terminated(F.col("segment"), terminators)
    )


def segments_from_lines(lines: DataFrame, terminators: str = tx.DEFAULT_TERMINATORS) -> DataFrame:
    """Like ``split_segments`` but starting from a table of kept lines.

    The lines of a document are gathered back in line order (a shuffle on
    doc_id; one document is one group, bounded by the document's size).
    """
    pattern = tx.segment_pattern(terminators)
    glued = lines.groupBy("doc_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda s: s["line"]),
            "",
        ).alias("glued")
    )
    return posexplode_rows(
        glued, ["doc_id"], F.regexp_extract_all("glued", F.lit(pattern), 0), "seg_no", "segment"
    ).withColumn("terminated", tx.is_terminated(F.col("segment"), terminators))


def drop_short_segments(segments: DataFrame, min_chars: int = tx.DEFAULT_MIN_CHARS) -> DataFrame:
    """Segments to sentences: drop short terminated pieces, strip, renumber per document.

    Renumbering is a running count over the document's kept pieces, so it
    shuffles on doc_id; ``segment_sentences`` does the same in one projection.
    """
    from pyspark.sql import Window

    kept = segments.filter(~F.col("terminated") | (F.length("segment") >= min_chars))
    w = Window.partitionBy("doc_id").orderBy("seg_no")
    return kept.select(
        "doc_id",
        (F.row_number().over(w) - 1).cast("int").alias("sent_id"),
        tx.strip_ws(F.col("segment")).alias("sentence"),
    )


def with_sentence_array(
    docs: DataFrame,
    terminators: str = tx.DEFAULT_TERMINATORS,
    min_chars: int = tx.DEFAULT_MIN_CHARS,
    name: str = "sentences",
) -> DataFrame:
    """Add the array of a document's sentences; empty for null or blank text."""
    return docs.withColumn(name, tx.sentences(F.col("text"), terminators, min_chars))


def segment_sentences(
    docs: DataFrame,
    terminators: str = tx.DEFAULT_TERMINATORS,
    min_chars: int = tx.DEFAULT_MIN_CHARS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per sentence: doc_id, *keep, sent_id, sentence.

    Equivalent to normalize_lines, drop_blank_lines, split_segments and
    drop_short_segments in sequence, but computed in one projection.
    """
    return posexplode_rows(docs, ["doc_id", *keep], tx.sentences(F.col("text"), terminators, min_chars), "sent_id", "sentence")


def count_sentences(
    docs: DataFrame,
    by: Sequence[str] = (),
    terminators: str = tx.DEFAULT_TERMINATORS,
    min_chars: int = tx.DEFAULT_MIN_CHARS,
) -> DataFrame:
    """Documents and sentences per group: *by, n_docs, n_sentences, n_empty_docs.

    Sentence counts are array sizes, so documents with no sentence count 0
    and nothing is exploded; the aggregate is partial on the map side.
    """
    n = F.size(tx.sentences(F.col("text"), terminators, min_chars))
    return (
        docs.select(*by, n.alias("_n"))
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.sum("_n").cast("long").alias("n_sentences"),
            F.sum(F.when(F.col("_n") == 0, 1).otherwise(0)).cast("long").alias("n_empty_docs"),
        )
    )
