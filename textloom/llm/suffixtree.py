"""Log-probabilities of texts by a probabilistic suffix tree over words.

The tree's states are contexts of one or more words. A context becomes a state if it is frequent
and what follows it differs enough from what follows its shorter context. A word is
predicted by the longest state that ends the words before it; what a state
does not know of its own it takes from the shorter one, in the end from the
words' overall frequencies.

Runs of two and more words enter the tree from a fixed count on, so it grows with the texts. Every task
loads only the frequent part; the other runs stay a table that is joined with the texts' runs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.llm.tables import keep
from textloom.llm.words import ascii_words, mix

#: What stands for the end of a text among its words.
END = b""
#: Share of all tokens from which on a word is among those that every task loads: a million at most.
COMMON_SHARE = 1e-6
#: Share of all tokens from which on every task loads a run of words: 100,000 runs of each length at most.
LOADED_SHARE = 1e-5
#: Times that a run of words must occur to be in the tree, at any number of tokens.
LEAST_RUNS = 4
#: Bits of the table that tells which runs are worth looking up: its size does not depend on their number.
FLAG_BITS = 27
DEPTH = 2
#: Taken off each count in a state and left to the shorter context.
DISCOUNT = 0.5
#: Entries that a task counts before it passes them on.
COUNTED = 500_000
#: Tokens of texts that are looked up at once.
TOGETHER = 100_000


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys are in the sorted table, and where."""
    if not len(table):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return table[at] == keys, at


@dataclass
class Level:
    """The frequent runs of one length, by sorted keys: ``logs`` has the log10 probability of a run's last word
    after the others. ``left`` has the logarithm of what each of the ``contexts``, which are a word shorter,
    leaves to its own shorter context."""

    contexts: np.ndarray
    left: np.ndarray
    runs: np.ndarray
    logs: np.ndarray


@dataclass
class SuffixTree:
    """The part of the tree that every task loads.

    ``words`` numbers the common words by frequency; ``logs`` has their overall log10
    probabilities and 0 at the end, for rare words. ``left`` has the logarithm of what each common word leaves
    to the overall frequencies when it is the context, 0 if it is no state. ``levels`` begin with runs of two
    words. ``flags`` has a bit set for each run or context in the tree, loaded or not, and
    while the tree grows for each run that is frequent enough to be part of a longer one.
    """

    words: dict[bytes, int]
    logs: np.ndarray
    left: np.ndarray
    levels: list[Level] = field(default_factory=list)
    flags: np.ndarray | None = None

    def symbols(self, tokens: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.words.get, tokens, repeat(-1)), np.int64, len(tokens))

    def runs(self, symbols: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length from 2 to ``longest``: keys of the runs by where they start, and which are common words of one text.

        A pair's key has the numbers of both words, a longer run's is a hash of the keys of its two shorter runs.
        """
        before, after = symbols[:-1], symbols[1:]
        keys, whole = before << 32 | after, (before >= 0) & (after >= 0) & (before != self.words.get(END, -1))
        yield keys, whole
        for _ in range(2, longest):
            keys, whole = _joined(keys[:-1], keys[1:]), whole[:-1] & whole[1:]
            yield keys, whole

    def flagged(self, keys: np.ndarray) -> np.ndarray:
        slots = _slot(keys >> 32, keys & 0xFFFFFFFF)
        return self.flags[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 == 1

    def score(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """log10 probability of each symbol; keys of the runs that may be in the tree but in no level, and where their last words stand.

        A rare word has it without its overall frequency, and a run in no level without what the run adds.
        """
        found = self.logs[symbols]
        found[1:] += self.left[symbols[:-1]]
        asked, ends = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        before, contexts = np.empty(0, np.int64), np.empty(0, np.int64)
        for size, (level, (keys, whole)) in enumerate(zip(self.levels, self.runs(symbols, len(self.levels) + 1)), 1):
            # no context reaches over the end of a text
            contexts = contexts[symbols[contexts + size - 1] != self.words.get(END, -1)]
            state, at = _find(level.contexts, before[contexts])
            found[contexts[state] + size] += level.left[at[state]]
            places = np.flatnonzero(whole)
            places = places[self.flagged(keys[places])]
            own, at = _find(level.runs, keys[places])
            found[places[own] + size] = level.logs[at[own]]
            asked.append(keys[places[~own]])
            ends.append(places[~own] + size)
            before, contexts = keys, places
        asked, ends = np.concatenate(asked), np.concatenate(ends)
        order = np.argsort(ends, kind="stable")
        return found, asked[order], ends[order]


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Keys of runs from those of the runs without their last and without their first word."""
    # the 1 keeps a run of word 0 alone from having its pair's key, as zeros mix to zero
    return (mix(mix(first.view(np.uint64)) + second.view(np.uint64) + np.uint64(1)) >> np.uint64(1)).view(np.int64)


def _slot(before, after):
    """The bit for the upper and lower half of a run's key, of arrays and of columns alike."""
    return (before * 1_000_003 + after * 7_919) % (1 << FLAG_BITS)


def _tokens(text: str | None) -> list[bytes]:
    words = ascii_words(text)
    words.append(END)
    return words


def _together(texts: pa.Array) -> Iterator[tuple[list[bytes], list[int]]]:
    """Tokens of several texts at once, and where each text starts."""
    tokens, starts = [], []
    for text in texts:
        starts.append(len(tokens))
        tokens += _tokens(text.as_py())
        if len(tokens) > TOGETHER:
            yield tokens, starts
            tokens, starts = [], []
    if tokens:
        yield tokens, starts


def _word_counts(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def passed_on() -> pa.RecordBatch:
            batch = pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for text in batch["text"]:
                counts.update(_tokens(text.as_py()))
                if len(counts) > COUNTED:
                    yield passed_on()
        yield passed_on()

    return texts.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _pair_counts(texts: DataFrame, shared) -> DataFrame:
    """(pair, n): how often each pair of common words occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        waiting, n_waiting = [np.empty(0, np.int64)], 0

        def passed_on() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(waiting), return_counts=True)
            del waiting[1:]
            return pa.record_batch([pa.array(pairs), pa.array(n)], ["pair", "n"])

        for batch in batches:
            for tokens, _ in _together(batch["text"]):
                pairs, common = next(tree.runs(tree.symbols(tokens), 2))
                waiting.append(pairs[common])
                n_waiting += len(waiting[-1])
                if n_waiting > 4 * COUNTED:
                    yield passed_on()
                    n_waiting = 0
        yield passed_on()

    return texts.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _run_counts(texts: DataFrame, shared, size: int) -> DataFrame:
    """(context, rest, n): how often each run of ``size`` words occurs, with the keys of it without its last and without its first word.

    Only runs of which both may be frequent enough are counted, as no run is more frequent than its parts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        waiting, n_waiting = [np.empty((2, 0), np.int64)], 0

        def passed_on() -> pa.RecordBatch:
            parts = np.concatenate(waiting, 1)
            del waiting[1:]
            _, first, n = np.unique(_joined(*parts), return_index=True, return_counts=True)
            return pa.record_batch([pa.array(parts[0, first]), pa.array(parts[1, first]), pa.array(n)], ["context", "rest", "n"])

        for batch in batches:
            for tokens, _ in _together(batch["text"]):
                *_, (keys, whole) = tree.runs(tree.symbols(tokens), size - 1)
                places = np.flatnonzero(whole)
                whole[places] = tree.flagged(keys[places])
                places = np.flatnonzero(whole[:-1] & whole[1:])
                waiting.append(np.stack((keys[places], keys[places + 1])))
                n_waiting += len(places)
                if n_waiting > 4 * COUNTED:
                    yield passed_on()
                    n_waiting = 0
        yield passed_on()

    return texts.select("text").mapInArrow(run, "context long, rest long, n long").groupBy("context", "rest").agg(F.sum("n").alias("n"))


def _with_keys(counts: DataFrame) -> DataFrame:
    """Add each run's own key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _joined(batch["context"].to_numpy(), batch["rest"].to_numpy())
            yield pa.record_batch([pa.array(keys), *batch.columns], ["run", *batch.schema.names])

    return counts.mapInArrow(run, "run long, context long, rest long, n long")


def _ordered(keys: np.ndarray, values: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    return keys[order], values.to_numpy()[order]


def _states(kept: DataFrame, context: str) -> DataFrame:
    """(context, total, left): contexts whose own next-word distribution is worth its size.

    ``kept`` has a row for each run: its context and the context's ``total``, its count ``n``, its ``own``
    probability and that ``before``, by the shorter context. The test compares how much better the texts are
    predicted with the state than by the shorter context (their divergence times the context's count) to half
    the logarithm of that count for each word that the state keeps.
    """
    states = kept.groupBy(context, "total").agg(
        F.count("*").alias("size"), F.sum("own").alias("own"), F.sum("before").alias("before"), F.sum("n").alias("n"), F.sum(F.col("n") * F.ln(F.col("own") / F.col("before"))).alias("gain")
    )
    left = F.greatest(1 - F.col("own"), F.lit(1e-9)) / F.greatest(1 - F.col("before"), F.lit(1e-9))
    gain = F.col("gain") + (F.col("total") - F.col("n")) * F.ln(left)
    return states.where(gain > F.col("size") * F.ln("total") / 2).select(context, "total", F.log10(left).alias("left"))


def _add_level(tree: SuffixTree, states: DataFrame, runs: DataFrame, least: float) -> None:
    """Load the runs and contexts that occur ``least`` times, which bounds their number."""
    loaded = runs.where((F.col("n") >= least) & F.col("more").isNotNull()).select("run", "log").toArrow()
    contexts = states.where(F.col("total") >= least).select("context", "left").toArrow()
    tree.levels.append(Level(*_ordered(contexts["context"].to_numpy(), contexts["left"]), *_ordered(loaded["run"].to_numpy(), loaded["log"])))


def _in_tree(kept: DataFrame, states: DataFrame, context: str) -> DataFrame:
    """(run, n, log, more): log10 probability of each run's last word after the others, and what the run adds to
    that by the shorter context and what its own context leaves. ``more`` is null if the context is no state."""
    log = F.when(F.col("left").isNotNull(), F.log10("own")).otherwise(F.col("log"))
    joined = kept.join(states.drop("total"), context, "left")
    return joined.select("run", "n", log.alias("log"), (F.log10("own") - F.col("left") - F.col("log")).alias("more"))


def _grow_pairs(texts: DataFrame, tree: SuffixTree, n: np.ndarray, least: float) -> DataFrame:
    """Give the tree its states of one word; return all pairs (see ``_in_tree``).

    ``n`` counts the common words, which bounds all that is broadcast here.
    """
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(tree)
    counts = keep(_pair_counts(texts, shared).where(F.col("n") >= LEAST_RUNS), "suffixtree")
    shared.destroy()
    words = spark.createDataFrame(pa.table({"word": np.arange(len(n)), "total": n, "log": tree.logs[:-1]}))
    first, second = words.select(F.col("word").alias("first"), "total"), words.select(F.col("word").alias("second"), "log")
    counts = counts.withColumn("first", F.shiftright("pair", 32)).withColumn("second", F.col("pair").bitwiseAND(0xFFFFFFFF))
    kept = counts.withColumnRenamed("pair", "run").join(F.broadcast(first), "first").join(F.broadcast(second), "second")
    kept = kept.withColumn("own", (F.col("n") - DISCOUNT) / F.col("total")).withColumn("before", F.pow(F.lit(10.0), "log"))
    states = keep(_states(kept, "first"), "suffixtree")
    found = states.toArrow()
    tree.left[found["first"].to_numpy()] = found["left"].to_numpy()
    runs = keep(_in_tree(kept, F.broadcast(states), "first"), "suffixtree")
    # contexts of one word are in ``left``
    _add_level(tree, states.withColumnRenamed("first", "context").limit(0), runs, least)
    return runs


def _flags(runs: DataFrame) -> np.ndarray:
    """A table of constant size with a bit set for each of the runs."""
    slot = _slot(F.shiftright("run", 32), F.col("run").bitwiseAND(0xFFFFFFFF))
    pages = runs.groupBy(F.shiftright(slot, 15).alias("page")).agg(F.bitmap_construct_agg(slot % (1 << 15)).alias("bits"))
    flags = np.zeros(1 << FLAG_BITS - 3, np.uint8)
    for page in pages.collect():
        flags[page.page << 12 : page.page + 1 << 12] = np.frombuffer(page.bits, np.uint8)
    return flags


def _grow(texts: DataFrame, tree: SuffixTree, shorter: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """Give the tree the contexts that are one word longer.

    ``shorter`` has all runs of the last length. Returns the longer runs likewise, and (run, n, more) for the new
    contexts: what to add to the log10 probability of the word behind them.
    """
    tree.flags = _flags(shorter)
    shared = texts.sparkSession.sparkContext.broadcast(tree)
    counts = keep(_with_keys(_run_counts(texts, shared, len(tree.levels) + 2).where(F.col("n") >= LEAST_RUNS)), "suffixtree")
    shared.destroy()
    # a context is itself a run of the tree
    kept = counts.join(shorter.where("more is not null").select(F.col("run").alias("context"), F.col("n").alias("total")), "context")
    kept = kept.join(shorter.select(F.col("run").alias("rest"), "log"), "rest")
    kept = kept.withColumn("own", (F.col("n") - DISCOUNT) / F.col("total")).withColumn("before", F.pow(F.lit(10.0), "log"))
    states = keep(_states(kept, "context"), "suffixtree")
    runs = keep(_in_tree(kept, states, "context"), "suffixtree")
    _add_level(tree, states, runs, least)
    return runs, states.select(F.col("context").alias("run"), F.col("total").alias("n"), F.col("left").alias("more"))


def score_texts(documents: DataFrame, held_out: Column, depth: int = DEPTH) -> DataFrame:
    """Score every document with a tree learned from those that are not held out.

    ``documents`` needs doc_id and text; ``held_out`` is a condition on its columns, and null
    counts as false. Tokens are the lower-case words between ASCII white space and one end.
    Returns one row per row: doc_id, held_out, n_tokens, n_known (tokens that
    the learned texts have), train_tokens, base_score (log10 probability by overall frequency
    alone, with 0.5 added to each count) and score (by the tree). A null text is empty: one end. Without
    learned texts every token is unknown.

    Every task loads the words and runs above a fixed share of all tokens, which has a bound at any size. All other
    words are joined with their counts by word, and all other runs with the tree's table of runs.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learned = texts.where("not held_out")
    counts = keep(_word_counts(learned), "suffixtree")
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    room = total + 0.5 * (kinds + 1)
    common = counts.where(F.col("n") >= max(2, COMMON_SHARE * total)).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    n = common["n"].to_numpy().astype(np.int64)
    logs = np.append(np.log10((n + 0.5) / room), 0.0)
    least = max(float(LEAST_RUNS), LOADED_SHARE * total)
    tree = SuffixTree({w: i for i, w in enumerate(common["word"].to_pylist())}, logs, np.zeros(len(logs)))
    runs = _grow_pairs(learned, tree, n, least)
    added = runs.select("run", "n", "more")
    for _ in range(1, depth):
        runs, contexts = _grow(learned, tree, runs, least)
        added = added.unionByName(contexts).unionByName(runs.select("run", "n", "more"))
    added = added.where("more is not null")
    tree.flags = _flags(added)
    rarer = added.where(F.col("n") < least).select("run", "more")
    shared = spark.sparkContext.broadcast(tree)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        for batch in batches:
            done = 0
            for tokens, starts in _together(batch["text"]):
                symbols = tree.symbols(tokens)
                rare = symbols < 0
                edges = np.append(np.concatenate(([0], np.cumsum(rare)))[starts], rare.sum()).astype(np.int32)
                words = pa.ListArray.from_arrays(pa.array(edges), pa.array(list(compress(tokens, rare.tolist())), pa.binary()))
                scores, asked, places = tree.score(symbols)
                sums = (pa.array(np.add.reduceat(x, starts)) for x in (tree.logs[symbols], scores))
                asked = pa.ListArray.from_arrays(pa.array(np.searchsorted(places, [*starts, len(tokens)]).astype(np.int32)), pa.array(asked))
                same = batch.slice(done, len(starts))
                done += len(starts)
                yield pa.record_batch([same["row"], same["doc_id"], same["held_out"], pa.array(np.diff(starts, append=len(tokens))), *sums, words, asked], ["row", "doc_id", "held_out", "n_tokens", "base", "tree", "rare", "runs"])

    scored = texts.withColumn("row", F.monotonically_increasing_id()).select("row", "doc_id", "held_out", "text")
    scored = keep(scored.mapInArrow(run, "row long, doc_id long, held_out boolean, n_tokens long, base double, tree double, rare array<binary>, runs array<long>"), "suffixtree")
    words = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    rest = words.groupBy("row").agg(F.count("*").alias("n_rare"), F.count("n").alias("n_found"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(room))).alias("log"))
    longer = scored.select("row", F.explode("runs").alias("run")).join(rarer, "run").groupBy("row").agg(F.sum("more").alias("more"))
    joined = scored.drop("rare", "runs").join(rest, "row", "left").join(longer, "row", "left")
    more = F.coalesce("log", F.lit(0.0))
    known = F.col("n_tokens") - F.coalesce("n_rare", F.lit(0)) + F.coalesce("n_found", F.lit(0))
    return joined.select("doc_id", "held_out", "n_tokens", known.alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + more).alias("base_score"), (F.col("tree") + more + F.coalesce("more", F.lit(0.0))).alias("score"))
