"""Quality of documents by perplexity under n-gram models with Kneser-Ney smoothing.

Bigram models are trained on trusted text and, for comparison, on text labelled
as poor or toxic. A document is judged by the words that one of these predicts
much better than the trusted model, and by its perplexity under the trusted one. How much of
each is too much is set per language by a quantile of trusted documents that the models have not seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from textloom.llm.tables import keep

#: Words and shapes must occur so often in the training texts to be symbols of their own.
MIN_COUNT = 2
#: Entries that a task remembers.
REMEMBERED = 100_000
TRUSTED, POOR, TOXIC = MODELS = 0, 1, 2
#: How much better (in nats) poor and toxic text must predict a word for it to count.
MARGINS = {POOR: 1.0, TOXIC: 2.0}
#: Measures that have a limit.
LIMITED = ("perplexity", "poor_signs", "toxic_signs")
#: A language with fewer held-out documents takes the limits of all languages together.
MIN_HELD_OUT = 200


def bare(word: str) -> str:
    """The word without one mark at either end; small letters if it merely starts with a capital."""
    if word[-1] in ".,;:!?)\"'":
        word = word[:-1]
    if word[:1] in "(\"'":
        word = word[1:]
    return word.lower() if word.istitle() else word


def shape(word: str) -> str:
    """What stands for a rare word: its case, whether it has digits, and its last mark. Starts with a tab, as no word does."""
    case = "a" if word.islower() else "A" if word.isupper() else "Aa" if word.istitle() else "x"
    return f"\t{case}{'' if word.isalpha() else '0' if any(map(str.isdigit, word)) else '-'}{'' if word[-1].isalnum() else word[-1]}"


def hashed(words: Iterable[str]) -> np.ndarray:
    return np.array([xxh64_intdigest(w) for w in words], np.uint64)


class _Symbols(dict):
    """Numbers of words in a vocabulary of sorted hashes; rare words share the number of their shape, and 0 is any other."""

    def __init__(self, vocabulary: np.ndarray):
        self.vocabulary = vocabulary

    def _find(self, words: Iterable[str]) -> np.ndarray:
        """Place in the vocabulary, counted from 1, or 0."""
        wanted = hashed(words)
        at = np.searchsorted(self.vocabulary, wanted)
        return np.where(self.vocabulary[np.minimum(at, len(self.vocabulary) - 1)] == wanted, at + 1, 0) if len(self.vocabulary) else np.zeros(len(wanted), np.int64)

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        if len(self) > REMEMBERED:
            self.clear()
        new = [w for w in set(words) if w not in self]
        found = self._find(map(bare, new))
        rare = np.flatnonzero(found == 0)
        found[rare] = self._find(shape(new[i]) for i in rare)
        self.update(zip(new, found.tolist()))
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


@dataclass
class Bigrams:
    """Natural log-probabilities under all models; the last axis is (trusted, poor, toxic).

    P(v | u) is ``single[v] + backoff[u]``, plus ``extra`` where the pair
    ``u * len(single) + v`` is among the sorted ``pairs``.
    """

    vocabulary: np.ndarray
    single: np.ndarray
    backoff: np.ndarray
    pairs: np.ndarray
    extra: np.ndarray

    def score(self, symbols: np.ndarray) -> np.ndarray:
        """Log-probability of each symbol but the first given the one before, of the first by itself."""
        logs = self.single[symbols]
        if len(symbols) > 1:
            before = symbols[:-1]
            logs[1:] += self.backoff[before]
            if len(self.pairs):
                keys = before * len(self.single) + symbols[1:]
                at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
                hit = self.pairs[at] == keys
                logs[1:][hit] += self.extra[at[hit]]
        return logs


def _word_counts(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch["text"]:
                for word, n in Counter((text.as_py() or "").split()).items():
                    counts[bare(word)] += n
                    counts[shape(word)] += n
            yield pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    return texts.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _pair_counts(texts: DataFrame, vocabulary) -> DataFrame:
    """(model, before, symbol, n) for neighbouring symbols; a text's first symbol follows -1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = _Symbols(vocabulary.value)
        size = len(vocabulary.value) + 1
        for batch in batches:
            keys = [np.empty(0, np.int64)]
            for text, model in zip(batch["text"], batch["model"].to_pylist()):
                found = symbols.of(text.as_py())
                before = np.concatenate(([-1], found[:-1])) + 1
                keys.append((model * (size + 1) + before[: len(found)]) * size + found)
            pairs, n = np.unique(np.concatenate(keys), return_counts=True)
            rest, symbol = np.divmod(pairs, size)
            model, before = np.divmod(rest, size + 1)
            yield pa.record_batch([pa.array(c) for c in (model, before - 1, symbol, n)], ["model", "before", "symbol", "n"])

    return texts.select("text", "model").mapInArrow(run, "model long, before long, symbol long, n long").groupBy("model", "before", "symbol").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> DataFrame:
    """Per model the three discounts of modified Kneser-Ney, from the numbers of counts of 1 to 4."""
    seen = counts.groupBy("model").agg(*(F.sum((F.col("n") == i).cast("double")).alias(f"n{i}") for i in range(1, 5)))
    y = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
    d = [F.coalesce(i - (i + 1) * y * F.col(f"n{i + 1}") / F.nullif(F.col(f"n{i}"), F.lit(0.0)), F.lit(0.5 * i)) for i in (1, 2, 3)]
    return seen.select("model", *(F.greatest(F.lit(0.05 * i), F.least(x, F.lit(0.95 * i))).alias(f"d{i}") for i, x in enumerate(d, 1)))


def _mass(counts: DataFrame, over: list[str]) -> DataFrame:
    """Add each count's share of its group after the discount."""
    off = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    # both sides of the joins but the counts are bounded by the vocabulary of the training texts
    totals = counts.groupBy(*over).agg(F.sum("n").alias("total"))
    joined = counts.join(F.broadcast(_discounts(counts)), "model").join(F.broadcast(totals), over)
    return joined.withColumn("share", (F.col("n") - off) / F.col("total"))


def train(texts: DataFrame) -> Bigrams:
    """Train the models on ``texts`` (text, and model: 0 trusted, 1 poor or 2 toxic), a bounded set.

    Interpolated modified Kneser-Ney: a symbol's own probability comes from the number
    of symbols that it follows, and what the discounts take from the pairs
    goes to it. Pairs seen once are left to it altogether. Counts are grouped and joined by
    their symbols in Spark; the result grows with the training texts alone. A model without
    texts is the trusted one.
    """
    spark = texts.sparkSession
    words = _word_counts(texts).where((F.col("n") >= MIN_COUNT) & (F.col("word") != "")).select("word").toArrow()["word"]
    vocabulary = np.unique(hashed(words.to_pylist()))
    size = len(vocabulary) + 1
    shared = spark.sparkContext.broadcast(vocabulary)
    counts = keep(_pair_counts(texts, shared), "perplexity")
    shared.destroy()
    follows = counts.groupBy("model", "symbol").agg(F.count("*").alias("n"))
    single = np.zeros((size, len(MODELS)))
    rows = _mass(follows, ["model"]).select("model", "symbol", "share").toArrow()
    single[rows["symbol"], rows["model"]] = rows["share"]
    absent = single.sum(0) == 0
    single += np.maximum(1 - single.sum(0), 1e-6) / size
    rows = _mass(counts.where("before >= 0"), ["model", "before"]).where("n > 1")
    rows = rows.select("model", (F.col("before") * size + F.col("symbol")).alias("pair"), F.col("share").cast("float")).toArrow()
    pairs, at = np.unique(rows["pair"].to_numpy(), return_inverse=True)
    model, given = rows["model"].to_numpy(), rows["share"].to_numpy()
    taken = np.zeros((size, len(MODELS)))
    np.add.at(taken, (pairs[at] // size, model), given)
    backoff = np.maximum(1 - taken, 1e-6)
    share = np.zeros((len(pairs), len(MODELS)), np.float32)
    share[at, model] = given
    for table in (single, backoff, share):
        table[:, absent] = table[:, :1]
    low = backoff[pairs // size] * single[pairs % size]
    return Bigrams(vocabulary, np.log(single).astype(np.float32), np.log(backoff).astype(np.float32), pairs, np.log1p(share / low).astype(np.float32))


def judge(logs: np.ndarray) -> tuple[float, float, float]:
    """Perplexity under the trusted model, and how strongly a text's words speak for poor and for toxic text, per word.

    A text without words has perplexity 1 and nothing against it.
    """
    if not len(logs):
        return 1.0, 0.0, 0.0
    against = (np.maximum(logs[:, k] - logs[:, TRUSTED] - margin, 0).mean() for k, margin in MARGINS.items())
    return float(np.exp(-logs[:, TRUSTED].mean())), *map(float, against)


def label_folds(labels: DataFrame, max_rows: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, model) to train on, at most ``max_rows`` for each model by the order of a hash, and the ids of all other trusted documents.

    Every fourth trusted document is never trained on.
    """
    model = F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 0, POOR).when(F.col("quality") == 1, TRUSTED)
    labelled = labels.select("doc_id", model.cast("long").alias("model"), F.xxhash64("doc_id", F.lit("fold")).alias("order")).where("doc_id is not null")
    parts = [labelled.where(F.col("model") == k).orderBy("order", "doc_id").limit(max_rows) for k in MODELS]
    chosen = parts[0].unionByName(parts[1]).unionByName(parts[2])
    trained = keep(chosen.where((F.col("model") != TRUSTED) | (F.pmod("order", F.lit(4)) != 0)).select("doc_id", "model"), "perplexity")
    return trained, labelled.where(F.col("model") == TRUSTED).select("doc_id").distinct().join(F.broadcast(trained), "doc_id", "left_anti")


def _judged(documents: DataFrame, labels: DataFrame, columns: list[str], max_rows: int = 8_000, lost_share: float = 0.005) -> DataFrame:
    """A struct ``row`` with the ``columns`` of every document but its text, the text if it is among them, a struct ``found`` (see ``judge``) and accepted.

    ``labels`` has doc_id, quality (1 trusted, 0 poor) and toxic (0 or 1). At
    most ``max_rows`` labelled documents of each kind train the models, which bounds
    what every task loads. The limits come from all other trusted documents: ``lost_share`` of those of
    each language lie beyond each limit. Every document is scored once.

    A null or empty text is accepted, a null or rare language takes the common limits,
    and without labels everything is accepted.
    """
    trained, held_out = label_folds(labels, max_rows)
    texts = keep(documents.select("doc_id", "text").join(F.broadcast(trained), "doc_id"), "perplexity")
    shared = documents.sparkSession.sparkContext.broadcast(train(texts))
    wanted, measures = "text" in columns, pa.struct([(c, pa.float64()) for c in LIMITED])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        symbols = _Symbols(model.vocabulary)
        for batch in batches:
            found = [dict(zip(LIMITED, judge(model.score(symbols.of(t.as_py()))))) for t in batch["text"]]
            text = batch["text"] if wanted else pa.nulls(len(batch), pa.string())
            yield pa.record_batch([batch["row"], text, pa.array(found, measures)], ["row", "text", "found"])

    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in columns if c != "text")).alias("row"), "text")
    schema = StructType(list(rows.schema)).add("found", StructType.fromDDL(", ".join(f"{c} double" for c in LIMITED)))
    scored = keep(rows.mapInArrow(run, schema), "perplexity")
    held = scored.select("row.doc_id", "row.lang", "found").join(held_out, "doc_id", "left_semi")
    cut = F.struct(*(F.percentile_approx(f"found.{c}", 1 - lost_share, 10_000).alias(c) for c in LIMITED))
    limits = keep(held.groupBy("lang").agg(cut.alias("own"), F.count("*").alias("n")).where(F.col("n") >= MIN_HELD_OUT), "perplexity")
    common = held.agg(cut.alias("limits")).first().limits
    within = (F.col(f"found.{c}") <= F.coalesce(f"own.{c}", F.lit(float("inf") if common[c] is None else common[c])) for c in LIMITED)
    return scored.join(F.broadcast(limits), F.col("row.lang") == F.col("lang"), "left").select("row", "text", "found", reduce(and_, within).alias("accepted"))


def classify_quality(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Judge every document: doc_id, lang, perplexity, poor_signs, toxic_signs and accepted (see ``_judged``)."""
    return _judged(documents, labels, ["doc_id", "lang"], **options).select("row.*", "found.*", "accepted")


def drop_poor_documents(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Keep the accepted documents, with all their columns."""
    accepted = _judged(documents, labels, documents.columns, **options).where("accepted")
    return accepted.select(*(F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns))
