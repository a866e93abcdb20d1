"""The documents that match each of a set of queries best, by exact integer scores.

Documents are dealt into shards. In each, the posting list of a term is
ordered so that similar documents stand together, and cut into blocks. A
block stores the greatest share that each term has in any of its documents.
A query sums these up, and passes over a block only if even that sum is
below what its best documents so far score, so no document is missed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textloom.llm.tables import keep

#: What each byte of a text stands for: digits, letters and all but ASCII are kept, with A-Z in lower case; others part terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Documents in a shard and in a block.
SHARD, BLOCK = 2048, 16
#: Terms of documents that are summed up at a time, which bounds a task's memory.
AT_A_TIME = 2_000_000
#: Queries that one pass over the documents answers, which bounds what each task loads.
QUERIES = 2000
#: Bits for a term's share in a document (at most 1,000,000) and for a term, in sorting keys.
SHARE_BITS, TERM_BITS = 20, 21


def text_terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of several runs, one run behind the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of neighbouring runs of the given lengths, which may be 0."""
    total = np.concatenate(([0], np.cumsum(values)))
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


@dataclass
class Query:
    """Distinct terms with their weights, and the best documents so far, best first."""

    terms: np.ndarray
    weights: np.ndarray
    size: int
    scores: np.ndarray
    ids: np.ndarray

    @property
    def least(self) -> int:
        """What a document must score to be among the best; equal scores may still win by their id."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
        order = np.lexsort((ids, -scores))[: self.size]
        self.scores, self.ids = scores[order], ids[order]


class Shard:
    """Documents with the terms that some query asks for; ``shares`` holds what each term has in its document."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray, shares: np.ndarray, weights: np.ndarray):
        self.ids, self.lengths, self.terms, self.shares, self.weights = ids, lengths, terms, shares, weights
        self.starts = np.cumsum(lengths) - lengths
        self.docs = np.repeat(np.arange(len(ids)), lengths)
        self.by_term = np.argsort(terms, kind="stable")
        self.df = np.bincount(terms, minlength=len(weights))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, terms, shares)

    def score(self, docs: np.ndarray, weight: np.ndarray) -> np.ndarray:
        at, lengths = spans(self.starts[docs], self.lengths[docs]), self.lengths[docs]
        return run_sums(weight[self.terms[at]] * self.shares[at], lengths)

    @cached_property
    def likeness(self) -> tuple[np.ndarray, np.ndarray]:
        """The two terms that weigh most in each document (-1 if it has fewer)."""
        order = np.lexsort((-self.weights[self.terms] * self.shares, self.docs))
        return tuple(np.where(self.lengths > i, self.terms[order[np.minimum(self.starts + i, len(order) - 1)]], -1) for i in (0, 1))

    def index(self, wanted: np.ndarray) -> None:
        """Build the blocks of the posting lists of the ``wanted`` terms, and the summary of each block."""
        postings = self.by_term[wanted[self.terms[self.by_term]]]
        terms, docs = self.terms[postings], self.docs[postings]
        first, second = (like[docs] for like in self.likeness)
        # within a term's own list the term itself tells nothing apart
        order = np.lexsort((docs, second, np.where(first == terms, second, first), terms))
        terms, self.postings = terms[order], docs[order]
        df = np.where(wanted, self.df, 0)
        place = np.arange(len(terms)) - np.repeat(np.cumsum(df) - df, df)
        opens = place % BLOCK == 0
        self.block_starts = np.flatnonzero(opens)
        self.block_lengths = np.diff(self.block_starts, append=len(terms))
        self.n_blocks = -(-df // BLOCK)
        self.first_block = np.cumsum(self.n_blocks) - self.n_blocks
        block = np.cumsum(opens) - 1
        keys = [np.empty(0, np.int64)]
        # pieces end with a block
        entries = np.cumsum(np.add.reduceat(self.lengths[self.postings], self.block_starts)) if len(terms) else block
        pieces = np.flatnonzero(np.diff(entries // AT_A_TIME, prepend=-1))
        edges = np.append(self.block_starts[pieces], len(terms))
        for start, end in zip(edges[:-1], edges[1:]):
            keys.append(self._summarize(block[start:end], self.postings[start:end]))
        keys = np.concatenate(keys)
        self.summary_shares = keys & ((1 << SHARE_BITS) - 1)
        self.summary_terms = (keys >> SHARE_BITS) & ((1 << TERM_BITS) - 1)
        self.summary_lengths = np.bincount(keys >> (SHARE_BITS + TERM_BITS), minlength=len(self.block_starts))
        self.summary_starts = np.cumsum(self.summary_lengths) - self.summary_lengths

    def _summarize(self, block: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Sorted keys of block, term and the greatest share that the term has in the block's documents."""
        at = spans(self.starts[docs], self.lengths[docs])
        keys = (((np.repeat(block, self.lengths[docs]) << TERM_BITS) | self.terms[at]) << SHARE_BITS) | self.shares[at]
        keys.sort()
        # the last key of a block and term holds the greatest share
        return keys[np.append(np.diff(keys >> SHARE_BITS) > 0, True)]

    def candidates(self, terms: np.ndarray, weight: np.ndarray, least: int) -> np.ndarray:
        """Documents in the lists of ``terms`` but those in blocks where no document can score ``least``."""
        blocks = spans(self.first_block[terms], self.n_blocks[terms])
        lengths = self.summary_lengths[blocks]
        at = spans(self.summary_starts[blocks], lengths)
        blocks = blocks[run_sums(weight[self.summary_terms[at]] * self.summary_shares[at], lengths) >= least]
        return np.unique(self.postings[spans(self.block_starts[blocks], self.block_lengths[blocks])])

    def search(self, queries: list[Query]) -> None:
        """Offer each query all documents that may be among its best."""
        weight, wanted, needed = np.zeros(len(self.weights), np.int64), np.zeros(len(self.weights), bool), []
        list_starts = np.cumsum(self.df) - self.df
        before = [(q.scores, q.ids) for q in queries]
        for q in queries:
            weight[q.terms] = q.weights
            # the documents with the query's rarest terms show what score to expect
            rare = q.terms[np.argsort(self.df[q.terms], kind="stable")]
            rare = rare[: np.searchsorted(np.cumsum(self.df[rare]), 4 * q.size) + 1]
            docs = np.unique(self.docs[self.by_term[spans(list_starts[rare], self.df[rare])]])
            q.offer(self.score(docs, weight), self.ids[docs])
            # terms that together cannot reach that score need no list: a document with no other term falls short
            bounds = q.weights * self.most[q.terms]
            order = np.argsort(bounds, kind="stable")
            needed.append(q.terms[order[np.cumsum(bounds[order]) >= q.least]])
            wanted[needed[-1]] = True
            weight[q.terms] = 0
        self.index(wanted)
        for q, terms, (scores, ids) in zip(queries, needed, before):
            weight[q.terms] = q.weights
            docs = self.candidates(terms, weight, q.least)
            # start again from the documents of earlier shards, as some of this one were offered already
            q.scores, q.ids = scores, ids
            q.offer(self.score(docs, weight), self.ids[docs])
            weight[q.terms] = 0


def _vectors(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_terms, terms, times): all terms counted, and those in the vocabulary with how often they occur."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            n_terms, terms, times = [], [], []
            for text in batch["text"]:
                found = text_terms(text.as_py())
                counts = Counter(filter(known.__contains__, found))
                n_terms.append(len(found))
                terms.append([known[t] for t in counts])
                times.append(list(counts.values()))
            ints = pa.list_(pa.int32())
            yield pa.record_batch([batch["doc_id"], pa.array(n_terms, pa.int64()), pa.array(terms, ints), pa.array(times, ints)], ["doc_id", "n_terms", "terms", "times"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null").mapInArrow(run, "doc_id long, n_terms long, terms array<int>, times array<int>")


def _search_block(documents: DataFrame, rows: list, k: int) -> DataFrame:
    """(query, doc_id, score) for the ``k`` best documents of each of the numbered ``rows``."""
    counts = [Counter(text_terms(r.text)) for r in rows]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*counts)))}
    vectors = keep(_vectors(documents, vocabulary), "ranking")
    totals = vectors.agg(F.count_if(F.col("n_terms") > 0).alias("n"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    held = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    df = np.zeros(len(vocabulary), np.int64)
    df[held["term"].to_numpy()] = held["count"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * totals.n + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    asked = []
    for c in counts:
        terms = np.array([vocabulary[t] for t in c], np.int64)
        asked.append((terms, weights[terms] * np.array(list(c.values()), np.int64)))
    shared = documents.sparkSession.sparkContext.broadcast((weights, asked))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, asked = shared.value
        none = np.empty(0, np.int64)
        queries = [Query(terms, own, k, none, none) for terms, own in asked]
        for batch in batches:
            for start in range(0, len(batch), SHARD):
                part = batch.slice(start, SHARD)
                lengths = pc.list_value_length(part["terms"]).to_numpy().astype(np.int64)
                terms, times = (part[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                size = 25 + 75 * part["n_terms"].to_numpy() * totals.n // totals.terms
                shares = 10**9 * times // (1000 * times + 8 * np.repeat(size, lengths))
                Shard(part["doc_id"].to_numpy(), lengths, terms, shares, weights).search(queries)
        sizes = [len(q.ids) for q in queries]
        columns = np.repeat(np.arange(len(queries)), sizes), *(np.concatenate([none, *(getattr(q, c) for q in queries)]) for c in ("ids", "scores"))
        yield pa.record_batch(list(map(pa.array, columns)), ["query", "doc_id", "score"])

    return vectors.where("size(terms) > 0").mapInArrow(run, "query long, doc_id long, score long")


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for each of ``queries`` (item_id, text): item_id, rank (from 1), doc_id, score.

    With N documents that have terms, L terms in all and n in the document, a term's share there is
    10^9 f div (1000 f + 8 m), where f is how often it occurs and m is 25 + 75 n N div L. Its weight is
    floor(1000 ln((2N + 2) / (2d + 1))), if d documents hold it. A score sums weight times share over
    the query's terms, repeats included. Equal scores stand by doc_id.

    Only scores above 0 are returned, so a query may have fewer documents, or none if its text is null or
    has no terms. Repeated rows of ``queries`` count once; an item with several texts is ranked for each. Rows
    without doc_id are left out; rows that repeat one are documents of their own.

    The texts are read once for every ``QUERIES`` queries, of which each task holds the terms.
    """
    spark = documents.sparkSession
    asked = keep(queries.select("item_id", "text").distinct(), "ranking")
    n_blocks = max(1, -(-asked.count() // QUERIES))
    own = Window.partitionBy("item_id", "query").orderBy(F.desc("score"), "doc_id")
    results = []
    for block in range(n_blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).orderBy("item_id", "text").collect()
        items = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"query long, item_id {asked.schema['item_id'].dataType.simpleString()}")
        found = _search_block(documents, rows, k).join(F.broadcast(items), "query")
        results.append(found.withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, results)
