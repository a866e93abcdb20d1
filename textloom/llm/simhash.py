"""Near-duplicate documents by SimHash fingerprints and a self-join of their binary trie.

A fingerprint sums up a document's word shingles in 64 bits. All pairs of
fingerprints that differ in few bits are found by walking a binary trie of the
fingerprints against itself: a pair of nodes carries the number of bits in
which their paths differ, and is dropped when that exceeds the allowance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from textloom.llm.components import connected_components
from textloom.llm.tables import keep
from textloom.llm.words import ascii_words

BITS = 64
HASH_SEED = 42
#: Hashes counted at once, which bounds the memory that a very long text needs.
CHUNK = 1 << 16
#: Fingerprints under one trie node that one task walks; a larger node is dealt out by its descendants.
NODE_ROWS = 20_000
#: Node pairs expanded at once.
FRONTIER = 1 << 18


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text: bit b is set if over half of the shingles' hashes have it set.

    Repeated shingles count each time. A text with fewer words is one
    shingle; a text without words, or null, has fingerprint 0.
    """
    words = ascii_words(text)
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles, n = iter([b" ".join(words)]), 1
    else:
        shingles, n = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))), len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, CHUNK):
        ones += np.unpackbits(hashes[i : i + CHUNK, None].view(np.uint8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every document; the fingerprint's 64 bits are held in a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.record_batch([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, "doc_id long, fingerprint long")


def _rotate(value: Column, by: int) -> Column:
    return value if not by else F.shiftleft(value, by).bitwiseOR(F.shiftrightunsigned(value, BITS - by))


def _walk(prints: np.ndarray, nodes: np.ndarray, skip: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows whose fingerprints differ in at most ``max_bits`` bits.

    ``prints`` is sorted within each root node. ``nodes`` holds the root pairs
    as columns (first row, end row, first row, end row, differing bits); a
    node is the run of rows below it. The first ``skip`` bits are equal.
    """
    ones = np.zeros(len(prints) + 1, np.int64)
    stack = [(BITS - skip - 1, nodes)]
    while stack:
        bit, pairs = stack.pop()
        if len(pairs) > FRONTIER:
            half = len(pairs) // 2
            stack += [(bit, pairs[:half]), (bit, pairs[half:])]
            continue
        if bit < 0 or not len(pairs):
            yield pairs[:, 0], pairs[:, 2]
            continue
        np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), out=ones[1:], dtype=np.int64)
        a, b, c, d, bits = pairs.T
        ab, cd = b - ones[b] + ones[a], d - ones[d] + ones[c]
        same = a == c
        below = [np.stack(x, 1) for x in ((a, ab, c, cd, bits), (ab, b, cd, d, bits), (a, ab, cd, d, bits + 1))]
        below.append(np.stack((ab, b, c, cd, bits + 1), 1)[~same])
        children = np.concatenate(below)
        a, b, c, d, bits = children.T
        stack.append((bit - 1, children[(a < b) & (c < d) & (bits <= max_bits) & ((a != c) | (b - a > 1))]))


def _forest(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` rows a row that its pairs connect it to, the same one within a component."""
    root = np.arange(n)
    for a, b in pairs:
        while len(a):
            a, b = root[a], root[b]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := root[root], root):
                root = up
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
    return root


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (node, other) that connect all ids whose fingerprints differ in at most ``max_bits`` bits.

    ``prints`` has distinct fingerprints with one id each. Two fingerprints
    within the allowance agree on at least one of ``max_bits + 1`` blocks of
    bits. So the trie is built once for each block, with that block's bits
    first, and each task walks whole nodes below the block. A node with more
    than ``NODE_ROWS`` fingerprints is walked by many tasks: one for each pair of its
    descendants that is still within the allowance. A task returns a spanning
    forest of its pairs, never more links than it has rows.
    """
    spark = prints.sparkSession
    edges = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    skip = min(b - a for a, b in zip(edges, edges[1:]))
    turned = prints.select("id", F.explode(F.array(*(F.struct(F.lit(i).alias("turn"), _rotate(F.col("fingerprint"), edges[i]).alias("print")) for i in range(max_bits + 1)))).alias("t")).select("id", "t.*")
    turned = turned.withColumn("node", F.shiftrightunsigned("print", BITS - skip))
    large = turned.groupBy("turn", "node").count().where(F.col("count") > NODE_ROWS)
    depth = 12
    masks = [0, *(sum(1 << i for i in c) for k in range(1, max_bits + 1) for c in combinations(range(depth), k))]
    child = F.shiftrightunsigned("print", BITS - skip - depth).bitwiseAND((1 << depth) - 1)
    split = turned.join(large, ["turn", "node"]).withColumn("child", child).withColumn("mask", F.explode(F.lit(masks).cast("array<long>")))
    pair = F.col("child").bitwiseXOR(F.col("mask"))
    split = split.select("id", "turn", "print", "node", F.least("child", pair).alias("low"), F.greatest("child", pair).alias("high"))
    whole = turned.join(large, ["turn", "node"], "left_anti").select("id", "turn", "print", "node", F.lit(-1).cast("long").alias("low"), F.lit(-1).cast("long").alias("high"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = list(batches)
        if not sum(map(len, received)):
            return
        table = pa.Table.from_batches(received)
        ids, turn, prints, node, low, high = (table[c].to_numpy() for c in ("id", "turn", "print", "node", "low", "high"))
        prints = prints.view(np.uint64)
        order = np.lexsort((prints, high, low, node, turn))
        ids, turn, prints, node, low, high = (x[order] for x in (ids, turn, prints, node, low, high))
        new = np.flatnonzero((np.diff(turn) != 0) | (np.diff(node) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1
        first, end = np.concatenate(([0], new)), np.concatenate((new, [len(ids)]))
        # a pair of two descendants has the rows of the lower one first
        side = (prints >> np.uint64(BITS - skip - depth)).astype(np.int64) & ((1 << depth) - 1)
        upper = np.concatenate(([0], np.cumsum(side == high)))
        middle = end - (upper[end] - upper[first])
        two = low[first] != high[first]
        roots = np.stack((first, np.where(two, middle, end), np.where(two, middle, first), end, np.zeros_like(first)), 1)
        a, b, c, d, _ = roots.T
        root = _forest(len(ids), _walk(prints, roots[(a < b) & (c < d) & (two | (b - a > 1))], skip, max_bits))
        linked = np.flatnonzero(root != np.arange(len(ids)))
        yield pa.record_batch([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["node", "other"])

    dealt = whole.unionByName(split).repartition("turn", "node", "low", "high")
    return dealt.mapInArrow(run, "node long, other long")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits, directly or through others.

    Returns one row per document: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id of its group, itself included. Texts
    without words share fingerprint 0 and form one group like any other. A
    row with a null id gets the group's smallest id, or null if the group has
    none. Repeated rows are returned as often as they came; other columns are
    ignored; an empty table gives an empty result.

    Equal fingerprints are first reduced to one row each, so large groups of
    copies cost nothing further.
    """
    prints = keep(fingerprints(documents, shingle_words, id_col, text_col), "fingerprints")
    firsts = keep(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "fingerprints")
    least = connected_components(near_links(firsts.where("id is not null"), max_bits))
    groups = firsts.join(least, F.col("id") == F.col("node"), "left").select("fingerprint", F.coalesce("other", "id").alias("component_id"))
    hex_digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(groups, "fingerprint").select("doc_id", hex_digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest doc_id.

    ``documents`` needs doc_id and text and keeps all of its columns. Rows
    with a null id are kept. Rows that repeat a doc_id all stay if one of them stays,
    so no text is lost for sharing its id.
    """
    groups = near_duplicates(documents, shingle_words, max_bits)
    extra = groups.groupBy("doc_id").agg(F.every(F.col("doc_id") != F.col("component_id")).alias("extra")).where("extra")
    return documents.join(extra, "doc_id", "left_anti").select(documents.columns)
