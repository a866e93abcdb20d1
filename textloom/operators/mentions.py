"""Mention extraction over English documents.

``annotate`` adds one column per document holding its sentences with their
tokens, tags and mentions (see ``textloom.functions.english`` for the
rules). Everything else explodes that column into the row shape a caller
needs, so the per-document work is done once and never shuffled. Only a
lexicon or gazetteer too large for literals is joined, word by word or name
by name, and its findings are handed back to the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.functions import english as en
from textloom.functions.arrays import explode_rows, posexplode_rows
from textloom.sources.lookups import Lookups


def annotate(docs: DataFrame, lk: Lookups, keep: Sequence[str] = ()) -> DataFrame:
    """doc_id, *keep, sents: array<struct<sentence, tokens, tags, mentions>>.

    With a large lexicon or gazetteer, doc_id must be unique.
    """
    if lk.lexicon_table is not None or lk.gazetteer_table is not None:
        return _annotate_by_joins(docs, lk, keep)
    return docs.select("doc_id", *keep, en.annotated_sentences(F.col("text"), lk).alias("sents"))


def _annotate_by_joins(docs: DataFrame, lk: Lookups, keep: Sequence[str]) -> DataFrame:
    """``annotate`` with lookup tables of any size: sentences become rows, which a document gathers at the end."""
    sents = docs.select("doc_id", F.struct(F.lit(0), *keep).alias("kept"), F.posexplode_outer(en.english_sentences(F.col("text"), lk)).alias("sent_id", "sentence"))
    if lk.lexicon_table is None:
        tagged = sents.withColumn("tokens", en.tokens(F.col("sentence"))).withColumn("tags", en.tags(F.col("tokens"), lk))
    else:
        toks = sents.select("*", F.posexplode_outer(en.tokens(F.col("sentence"))).alias("at", "token"))
        known = toks.join(lk.lexicon_table, F.lower("token") == F.col("word"), "left")
        one = F.struct("at", "token", F.coalesce("pos", en.shape_tag(F.col("token"))).alias("tag"))
        tagged = _gathered(known, one, "toks", ["sentence"]).select("doc_id", "kept", "sent_id", "sentence", F.col("toks.token").alias("tokens"), F.col("toks.tag").alias("tags"))
    if lk.gazetteer_table is None:
        named = tagged.withColumn("mentions", en.labelled_mentions(F.col("tokens"), F.col("tags"), lk))
    else:
        spans = tagged.select("*", F.explode_outer(en.mention_spans(F.col("tokens"), F.col("tags"))).alias("m"))
        labels = lk.gazetteer_table.withColumnRenamed("name", "known_name")
        known = spans.join(labels, F.lower("m.name") == F.col("known_name"), "left")
        one = F.when(F.col("m").isNotNull(), F.struct("m.*", F.coalesce("label", F.lit(en.DEFAULT_LABEL)).alias("label"), "agreement"))
        named = _gathered(known, one, "mentions", ["sentence", "tokens", "tags"])
    one = F.when(F.col("sentence").isNotNull(), F.struct("sent_id", "sentence", "tokens", "tags", "mentions"))
    whole = named.groupBy("doc_id").agg(F.first("kept").alias("kept"), F.array_sort(F.collect_list(one)).alias("sents"))
    sentence = F.transform("sents", lambda s: s.dropFields("sent_id"))
    return whole.select("doc_id", *(F.col(f"kept.{c}") for c in keep), sentence.alias("sents"))


def _gathered(rows: DataFrame, one: Column, name: str, same: Sequence[str]) -> DataFrame:
    """One row per sentence with its parts ``one`` in order; nulls among them are left out."""
    firsts = [F.first(c).alias(c) for c in ("kept", *same)]
    return rows.groupBy("doc_id", "sent_id").agg(*firsts, F.array_sort(F.collect_list(one)).alias(name))


def _sentence_rows(annotated: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return posexplode_rows(annotated, ["doc_id", *keep], F.col("sents"), "sent_id", "s").withColumn(
        "sent_id", F.col("sent_id").cast("int")
    )


def split_english_sentences(docs: DataFrame, lk: Lookups) -> DataFrame:
    """doc_id, sent_id, sentence; documents with no word give no rows."""
    return posexplode_rows(
        docs, ["doc_id"], en.english_sentences(F.col("text"), lk), "sent_id", "sentence"
    ).withColumn("sent_id", F.col("sent_id").cast("int"))


def tokenize(annotated: DataFrame) -> DataFrame:
    """doc_id, sent_id, tok_id, token."""
    return posexplode_rows(_sentence_rows(annotated), ["doc_id", "sent_id"], F.col("s.tokens"), "tok_id", "token").withColumn(
        "tok_id", F.col("tok_id").cast("int")
    )


def tag_tokens(annotated: DataFrame) -> DataFrame:
    """doc_id, sent_id, tok_id, token, pos."""
    zipped = F.arrays_zip(F.col("s.tokens").alias("token"), F.col("s.tags").alias("pos"))
    return posexplode_rows(_sentence_rows(annotated), ["doc_id", "sent_id"], zipped, "tok_id", "t").select(
        "doc_id", F.col("sent_id"), F.col("tok_id").cast("int"), "t.token", "t.pos"
    )


def chunk_entities(annotated: DataFrame, keep: Sequence[str] = (), with_agreement: bool = False) -> DataFrame:
    """doc_id, *keep, sent_id, start_tok, end_tok, name, label (, agreement)."""
    cols = ["m.start_tok", "m.end_tok", "m.name", "m.label"] + (["m.agreement"] if with_agreement else [])
    return explode_rows(_sentence_rows(annotated, keep), ["doc_id", *keep, "sent_id"], F.col("s.mentions"), "m").select(
        "doc_id", *keep, "sent_id", *cols
    )


def extract_mentions(annotated: DataFrame) -> DataFrame:
    """One row per sentence with its ordered, possibly empty mention list."""
    mentions = F.transform(
        "s.mentions",
        lambda m: F.struct(
            m["start_tok"].alias("start_tok"),
            m["end_tok"].alias("end_tok"),
            m["name"].alias("name"),
            m["label"].alias("label"),
        ),
    )
    return _sentence_rows(annotated).select(
        "doc_id", "sent_id", F.coalesce(mentions, F.array().cast(en.MENTION_TYPE)).alias("mentions")
    )
