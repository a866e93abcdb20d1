"""A training order in which sources take their shares by temperature.

Each source's share of the tokens is raised to an exponent between 0 (all
sources alike) and 1 (as they come). Small sources are then repeated, and the
exponent is the lowest that keeps a limit on repeats or the highest that
reaches an entropy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textloom.llm.tables import keep

#: Parts into which each search round cuts the range of exponents, and rounds; the result is exact to their power.
SECTIONS, ROUNDS = 64, 4
#: Parts of a source that are ordered on their own.
PARTS = 4096


def mixing_exponent(sources: DataFrame, max_repeats: float | None = None, min_entropy: float | None = None) -> float:
    """Bisect the exponent for sources with a column ``tokens``.

    With ``max_repeats``: the lowest exponent at which no source is read more
    often than that while each is read once in full. With ``min_entropy`` (in
    nats): the highest exponent at which the shares have that entropy, or 0 if
    none has. Each round tries many exponents in one aggregation, so the
    sources stay distributed. No sources: 1.
    """
    if (max_repeats is None) == (min_entropy is None):
        raise ValueError("give either max_repeats or min_entropy")
    low, high = 0.0, 1.0
    logs = sources.select(F.ln(F.col("tokens").cast("double")).alias("log"))
    for _ in range(ROUNDS):
        tried = [low + (high - low) * i / SECTIONS for i in range(SECTIONS + 1)]
        power = F.exp(F.col("log") * F.col("exponent"))
        rows = (
            logs.select("log", F.explode(F.lit(tried)).alias("exponent"))
            .groupBy("exponent")
            .agg(F.sum(power).alias("total"), F.sum(power * F.col("log")).alias("weighted"), (F.max("log") - F.min("log")).alias("width"))
            .select("exponent", F.exp((1 - F.col("exponent")) * F.col("width")).alias("repeats"), (F.ln("total") - F.col("exponent") * F.col("weighted") / F.col("total")).alias("entropy"))
            .collect()
        )
        if not rows:
            return 1.0
        if max_repeats is not None:
            high = min((r.exponent for r in rows if r.repeats <= max_repeats), default=1.0)
            low = max((r.exponent for r in rows if r.exponent < high), default=high)
        else:
            low = max((r.exponent for r in rows if r.entropy >= min_entropy), default=0.0)
            high = min((r.exponent for r in rows if r.exponent > low), default=low)
    return high if max_repeats is not None else low


def mix_sources(documents: DataFrame, max_repeats: float | None = 4.0, min_entropy: float | None = None, block_tokens: int = 1_000_000) -> DataFrame:
    """Lay out documents in blocks that each hold the sources in their target shares.

    ``documents`` needs doc_id, source and text. A document's tokens are its
    words and one end mark. Every document is read at least once: the
    source with most tokens once, the others as often as their weight asks for,
    the last time perhaps in part. Repeats of a document lie evenly spaced.

    Returns one row per reading: doc_id, source, n_tokens, repeat (from 0),
    weight (the source's target share), block (from 0) and place (order within the block, from
    1, shuffled). Blocks have about ``block_tokens`` tokens. A null source is a
    source of its own; null texts have no words; repeated rows are read each.
    """
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)) + 1
    shuffled = F.xxhash64("doc_id", F.lit("order"))
    rows = keep(documents.select("doc_id", "source", tokens.cast("long").alias("n_tokens"), shuffled.alias("key")).withColumn("part", F.pmod(F.shiftright("key", 20), F.lit(PARTS))), "mixing")
    parts = keep(rows.groupBy("source", "part").agg(F.sum("n_tokens").alias("tokens")), "mixing")
    sources = parts.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    exponent = mixing_exponent(sources, max_repeats, min_entropy)
    largest, powers = sources.agg(F.max("tokens"), F.sum(F.pow("tokens", F.lit(exponent)))).first()
    budget = powers * largest ** (1 - exponent) if largest else 0.0
    n_blocks = max(1, round(budget / block_tokens))

    whole = Window.partitionBy("source")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(F.col("source").alias("of"), F.col("part").alias("in"), F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("offset"), F.sum("tokens").over(whole).alias("total"))
    within = Window.partitionBy("source", "part").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("ahead", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
    placed = placed.withColumn("start", (F.col("offset") + F.col("ahead")) / F.col("total")).withColumn("readings", F.pow(F.lit(largest) / F.col("total"), F.lit(1 - exponent)))
    # the readings of a document start at start, start + 1, ... of all the source's readings
    last = F.greatest(F.ceil(F.col("readings") - F.col("start")) - 1, F.lit(0))
    read = placed.withColumn("repeat", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    block = F.least(F.floor((F.col("repeat") + F.col("start")) / F.col("readings") * n_blocks), F.lit(n_blocks - 1))
    weight = F.pow("total", F.lit(exponent)) / F.lit(powers)
    order = Window.partitionBy("block").orderBy(F.xxhash64("doc_id", "repeat"), "doc_id", "repeat")
    return read.select("doc_id", "source", "n_tokens", "repeat", weight.alias("weight"), block.alias("block")).withColumn("place", F.row_number().over(order))
