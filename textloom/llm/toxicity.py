"""Toxicity of documents by a factorization machine over hashed terms.

Besides a weight for each term, the model learns a short vector for each,
and the product of two terms' vectors adds to a text that holds both. So an insult can
weigh more next to the name of a group than either weighs alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from textloom.llm.tables import keep

TERM = re.compile(r"[^\W_]+")
#: Letters of the beginnings that are terms as well.
STEMS = 4, 5, 6
#: Length of the vector that each term has for its products with others.
FACTORS = 4
#: A term is a feature if so many training documents hold it and their share of toxic ones is so many standard errors off the usual one.
MIN_DOCUMENTS, TELLING = 5, 4.0


def hashed_terms(text: str | None) -> np.ndarray:
    """Sorted signed 64-bit hashes of the distinct terms of a whole text.

    Terms are its words (runs of letters and digits, in lower case) and the beginnings
    of longer ones, which stand for the stem of an inflected or compound word.
    """
    words = set(TERM.findall((text or "").lower()))
    terms = words.union(*({f"{w[:n]}*" for w in words if len(w) > n} for n in STEMS))
    return np.sort(np.fromiter(map(xxh64_intdigest, terms), np.uint64, len(terms)).view(np.int64))


@dataclass
class Machine:
    """Trained weights; ``terms`` is sorted, and ``weights`` and ``factors`` have a row for each term."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; terms that training did not find telling say nothing."""
        margin = self.intercept
        if len(self.terms):
            found = hashed_terms(text)
            at = np.minimum(np.searchsorted(self.terms, found), len(self.terms) - 1)
            at = at[self.terms[at] == found]
            rows = self.factors[at]
            margin += self.weights[at].sum() + 0.5 * (np.square(rows.sum(0)) - np.square(rows).sum(0)).sum()
        return float(1 / (1 + np.exp(-np.clip(margin, -700, 700))))


def train(texts: DataFrame, iterations: int = 60, step: float = 0.1, penalty: float = 0.01) -> Machine:
    """Train on ``texts`` (text, toxic 0 or 1), a bounded set.

    With one kind of label only, with none, or without a telling term every text gets the same score: the share of toxic ones (0 without labels).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [list(map(str, hashed_terms(t.as_py()))) for t in batch["text"]]
            yield pa.record_batch([pa.array(terms, pa.list_(pa.string())), batch["toxic"]], ["terms", "toxic"])

    rows = keep(texts.select("text", F.col("toxic").cast("double").alias("toxic")).mapInArrow(run, "terms array<string>, toxic double"), "toxicity")
    kinds = rows.agg(F.coalesce(F.avg("toxic"), F.lit(0.0)).alias("share")).first()
    counts = rows.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("n_toxic"))
    telling = F.abs(F.col("n_toxic") - F.col("n") * kinds.share) >= TELLING * F.sqrt(F.col("n") * kinds.share * (1 - kinds.share))
    vocabulary = counts.where((F.col("n") >= MIN_DOCUMENTS) & telling).select("term").toArrow()["term"].to_pylist()
    if not 0 < kinds.share < 1 or not vocabulary:
        share = min(max(kinds.share, 1e-9), 1 - 1e-9)
        return Machine(np.empty(0, np.int64), np.empty(0), np.empty((0, FACTORS)), float(np.log(share / (1 - share))))
    counter = CountVectorizerModel.from_vocabulary(vocabulary, "terms", "features")
    machine = FMClassifier(labelCol="toxic", factorSize=FACTORS, maxIter=iterations, stepSize=step, regParam=penalty, seed=1)
    model = machine.fit(counter.transform(rows).select("features", "toxic"))
    terms = np.array(vocabulary, np.int64)
    order = np.argsort(terms)
    return Machine(terms[order], model.linear.toArray()[order], model.factors.toArray()[order], model.intercept)


def score_toxicity(documents: DataFrame, labels: DataFrame, held_out: Column, max_rows: int = 30_000) -> DataFrame:
    """Score every whole text of ``documents`` (doc_id, text): doc_id, held_out, score (0 to 1) and predicted (1 from 0.5).

    ``labels`` has doc_id and toxic (0 or 1; others count as no label). ``held_out`` is a condition on
    doc_id; the labels of documents that meet it, or for which it is null, are never learned from. At most
    ``max_rows`` labelled documents, the first by a hash of their id, train the model.
    Only the text of a document decides on its score. A null or empty text gets the score of a text
    without known terms. Repeated rows are each scored.
    """
    learned = labels.select("doc_id", "toxic").where(F.col("toxic").isin(0, 1) & ~held_out).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)
    learned = keep(learned, "toxicity")
    model = train(documents.select("doc_id", "text").join(F.broadcast(learned), "doc_id"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score).astype(float)

    scored = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
