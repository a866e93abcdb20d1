"""The current corpus: the latest valid delivery of every document.

Deliveries of a text file can repeat (identical rows), be revised (the same
doc_id later with another body) and be broken (null body, bytes that are not
UTF-8). The current version of a document is its delivery with the latest
``fetched_at``; ties go to the greatest body in unsigned byte order, and a
null body sorts lowest. If that delivery is null or invalid, the document
has no current version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.functions.text import decode_utf8, valid_utf8

DELIVERY_COLUMNS = ("path", "site", "channel", "lang")


def latest_deliveries(deliveries: DataFrame, keep: Sequence[str] = DELIVERY_COLUMNS) -> DataFrame:
    """One row per doc_id: its latest delivery and how many rows it has.

    ``max_by`` over ``(fetched_at, body)`` is combinable, so each map task
    keeps one candidate per document before the shuffle on doc_id; a
    document delivered many times never gathers its copies in one task.
    Columns: doc_id, fetched_at, body, *keep, n_deliveries.
    """
    row = F.struct("fetched_at", "body", *keep)
    order = F.struct("fetched_at", "body")
    return (
        deliveries.groupBy("doc_id")
        .agg(F.max_by(row, order).alias("_latest"), F.count(F.lit(1)).alias("n_deliveries"))
        .select("doc_id", "_latest.*", "n_deliveries")
    )


def current_documents(deliveries: DataFrame, keep: Sequence[str] = DELIVERY_COLUMNS) -> DataFrame:
    """The current corpus: doc_id, fetched_at, *keep, n_deliveries, text.

    Documents whose latest delivery is null or not valid UTF-8 are absent.
    ``text`` is the body decoded as UTF-8 with a leading BOM kept.
    """
    latest = latest_deliveries(deliveries, keep)
    return (
        latest.filter(F.col("body").isNotNull() & valid_utf8(F.col("body")))
        .withColumn("text", decode_utf8(F.col("body")))
        .drop("body")
    )


def quarantined_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries that cannot be read as text, with the reason.

    Columns: doc_id, fetched_at, path, reason ('null_body' or 'invalid_utf8').
    """
    reason = (
        F.when(F.col("body").isNull(), F.lit("null_body"))
        .when(~valid_utf8(F.col("body")), F.lit("invalid_utf8"))
    )
    return (
        deliveries.select("doc_id", "fetched_at", "path", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .dropDuplicates(["doc_id", "fetched_at", "path", "reason"])
    )
