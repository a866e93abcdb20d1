"""Which tokens of two vocabularies cover the same bytes, for moving a model from one to the other.

Both vocabularies cut a text into tokens that cover all its bytes. Tokens
that overlap, directly or through others, form a group; groups end where
tokens of both end. How often two tokens share a group across a corpus tells
which token of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.llm.fertility import PATTERN
from textloom.llm.tables import keep

#: Files in the vocabulary folder: ranks of a byte-level vocabulary, and a model of pieces with byte fallback.
BYTE_RANKS, PIECE_MODEL = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: UTF-8 bytes of text whose tokens are aligned at a time; a longer text is taken alone.
CHUNK_BYTES = 2 << 20
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class Tokenizers:
    """The two vocabularies, with each token's bytes and its id as text followed by a mark."""

    def __init__(self, ranks: bytes, pieces: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self.bytes_a[rank] = token
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(self.b.id_to_piece(list(range(self.b.vocab_size()))))
        ]
        self.lengths = [np.array(list(map(len, t))) for t in (self.bytes_a, self.bytes_b)]
        self.marked = [f"{i}{mark}" for n, marks in ((len(self.bytes_a), ",|"), (len(self.bytes_b), ",;")) for i in range(n) for mark in marks]

    def encode(self, texts: list[str | None]) -> list[tuple[list[int], list[int]]]:
        """Both vocabularies' ids for a space and each text; none if the text is empty or cannot be put together again from them."""
        out = []
        for text, b in zip(texts, self.b.encode([t or "" for t in texts], num_threads=1)):
            raw, a = f" {text}".encode(), self.a.encode_ordinary(f" {text}") if text else []
            whole = text and b"".join(map(self.bytes_a.__getitem__, a)) == raw == b"".join(map(self.bytes_b.__getitem__, b))
            out.append((a, b) if whole else ([], []))
        return out


def group_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group of each token of either side, given where the tokens end; both sides cover the same bytes.

    Every token points to the farthest token of the other side that it
    overlaps; where both end together, the one of the second side is the
    group's last. Following two pointers at once, again and again, leads all
    tokens to their group's last one in logarithmically many rounds.
    """
    n = len(ends_a)
    over_a = np.searchsorted(ends_a, ends_b)
    last = ends_a[over_a] == ends_b
    target = np.concatenate((n + np.searchsorted(ends_b, ends_a), np.where(last, n + np.arange(len(ends_b)), over_a)))
    while not np.array_equal(further := target[target], target):
        target = further
    groups = (np.cumsum(last) - 1)[target - n]
    return groups[:n], groups[n:]


def distinct_links(a: np.ndarray, b: np.ndarray, groups_a: np.ndarray, groups_b: np.ndarray, sizes: tuple[int, int]) -> tuple[np.ndarray, ...]:
    """(group, pair of ids, times) for the pairs of ids within each group; a repeated id is paired once, however long the group."""
    size_a, size_b = sizes
    keys_a, times_a = np.unique(groups_a * size_a + a, return_counts=True)
    keys_b, times_b = np.unique(groups_b * size_b + b, return_counts=True)
    group, a = np.divmod(keys_a, size_a)
    first = np.searchsorted(keys_b, group * size_b)
    partners = np.searchsorted(keys_b, (group + 1) * size_b) - first
    left = np.repeat(np.arange(len(keys_a)), partners)
    right = np.arange(len(left)) + np.repeat(first - np.cumsum(partners) + partners, partners)
    return group[left], a[left] * size_b + keys_b[right] % size_b, times_a[left] * times_b[right]


def align_texts(texts: list[str | None], tokenizers: Tokenizers) -> dict[str, np.ndarray | list]:
    """Align the tokens of all ``texts`` at once.

    Per text: n_a, n_b, n_groups, n_links, groups_sha256 and n_pairs; per text and
    pair of linked ids: ref (into ``pair``) and times; per distinct pair: pair, n_docs and the first text that has it.
    """
    ids = tokenizers.encode(texts)
    n_a, n_b = (np.array([len(x[side]) for x in ids], np.int64) for side in (0, 1))
    a, b = (np.fromiter(chain.from_iterable(x[side] for x in ids), np.int64, n.sum()) for side, n in enumerate((n_a, n_b)))
    size_a, size_b = map(len, tokenizers.lengths)
    # the texts lie one behind the other; as both sides end with each text, no group reaches into the next one
    groups_a, groups_b = group_tokens(*(np.cumsum(length[x]) for length, x in zip(tokenizers.lengths, (a, b))))
    text_of_group = np.repeat(np.arange(len(texts)), n_a)[np.searchsorted(groups_a, np.arange(groups_a[-1] + 1))] if len(a) else np.empty(0, np.int64)
    n_groups = np.bincount(text_of_group, minlength=len(texts))
    n_links = np.bincount(text_of_group, np.bincount(groups_a) * np.bincount(groups_b), len(texts)).astype(np.int64) if len(a) else n_groups

    ends_a, ends_b = (np.append(np.diff(g) > 0, [True] * bool(len(g))) for g in (groups_a, groups_b))
    marked = np.empty(len(a) + len(b), np.int64)
    marked[np.arange(len(a)) + np.searchsorted(groups_b, groups_a)] = 2 * a + ends_a
    marked[np.arange(len(b)) + np.searchsorted(groups_a, groups_b, "right")] = 2 * (size_a + b) + ends_b
    edges = np.concatenate(([0], np.cumsum(n_a + n_b)))
    names = list(map(tokenizers.marked.__getitem__, marked.tolist()))
    digests = [sha256("".join(names[i:j])[:-1].encode()).hexdigest() if j > i else "" for i, j in zip(edges[:-1], edges[1:])]

    group, pair, times = distinct_links(a, b, groups_a, groups_b, (size_a, size_b))
    room = size_a * size_b
    own, at = np.unique(text_of_group[group] * room + pair, return_inverse=True)
    pairs, first, ref, n_docs = np.unique(own % room, return_index=True, return_inverse=True, return_counts=True)
    return {
        "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "groups_sha256": digests, "n_pairs": np.bincount(own // room, minlength=len(texts)),
        "ref": ref, "times": np.bincount(at, times, len(own)).astype(np.int64), "pair": pairs, "n_docs": n_docs, "first": own[first] // room,
    }


def _lists(values: np.ndarray, edges: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values))


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch before each text with which it would have more than ``CHUNK_BYTES``."""
    start = size = 0
    for i, n in enumerate(pc.binary_length(batch["text"]).to_pylist()):
        if size and size + (n or 0) > CHUNK_BYTES:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n or 0
    if start < len(batch):
        yield batch.slice(start)


def align_tokens(documents: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """Align two public vocabularies over every whole text of ``documents`` (doc_id, text).

    Returns per row: doc_id; n_a, n_b (tokens of either vocabulary), n_groups; n_links
    (pairs of tokens that share a group); n_best (links to a partner that no other
    partner of that first token exceeds in documents); count_sum (documents that hold
    the link's pair of ids, summed over the links); groups_sha256 (of the ids, as in
    ``1,2|3;4|5,6``).

    A text that is null or empty, or that a vocabulary cannot give back byte by byte, has no
    tokens: zeros, and an empty text for the digest. Repeated rows count as documents of
    their own.

    Each text is tokenized once. What is written and counted is each chunk's distinct
    pairs, not those of each document, so a common pair costs one row per chunk. A chunk is
    written as one row for each text, as tasks hold many rows at once, and added up by itself.
    ``vocabulary_dir`` holds the public files and defaults to TOKENIZER_DIR.
    """
    folder = vocabulary_dir or os.environ["TOKENIZER_DIR"]
    files = []
    for name in (BYTE_RANKS, PIECE_MODEL):
        with open(os.path.join(folder, name), "rb") as f:
            files.append(f.read())
    shared = documents.sparkSession.sparkContext.broadcast(files)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, number = Tokenizers(*shared.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in _chunks(batch):
                found = align_texts(part["text"].to_pylist(), tokenizers)
                own = np.concatenate(([0], np.cumsum(found["n_pairs"])))
                order = np.argsort(found["first"], kind="stable")
                new = np.searchsorted(found["first"][order], np.arange(len(part) + 1))
                columns = [pa.array(found[c]) for c in (*COUNTS, "groups_sha256")]
                lists = [_lists(found["ref"], own), _lists(found["times"], own), _lists(found["pair"][order], new), _lists(found["n_docs"][order], new)]
                yield pa.record_batch([pa.array(np.full(len(part), number)), part["doc_id"], *columns, *lists], ["chunk", "doc_id", *COUNTS, "groups_sha256", "ref", "times", "pair", "n_docs"])
                number += 1

    long_counts = ", ".join(f"{c} long" for c in COUNTS)
    schema = f"chunk long, doc_id long, {long_counts}, groups_sha256 string, ref array<long>, times array<long>, pair array<long>, n_docs array<long>"
    aligned = keep(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, schema), "alignment")

    size_b = sentencepiece.SentencePieceProcessor(model_proto=files[1]).vocab_size()
    pairs = aligned.select("chunk", F.explode(F.arrays_zip("pair", "n_docs")).alias("p")).select("chunk", "p.*")
    counts = keep(pairs.groupBy("pair").agg(F.sum("n_docs").alias("n")), "alignment")
    first = F.expr(f"pair div {size_b}").alias("first")
    # one row for each token of the first vocabulary at most
    most = counts.groupBy(first).agg(F.max("n").alias("most"))
    rated = counts.withColumn("first", first).join(F.broadcast(most), "first").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    known = pairs.select("chunk", "pair").join(rated, "pair").select(F.col("chunk").alias("of"), "pair", "n", "best")

    def total(texts: pa.Table, known: pa.Table) -> pa.Table:
        """Add up the links of one chunk's texts; ``ref`` counts its pairs in ascending order."""
        known, own = known.sort_by("pair"), texts["ref"].combine_chunks()
        ref, times = own.flatten().to_numpy(), texts["times"].combine_chunks().flatten().to_numpy()
        edges = np.concatenate(([0], np.cumsum(pc.list_value_length(own).to_numpy())))
        sums = []
        for column in ("best", "n"):
            value = known[column].to_numpy().astype(np.int64)
            sums.append(pa.array(np.diff(np.concatenate(([0], np.cumsum(times * value[ref])))[edges])))
        return pa.table([texts["doc_id"], *(texts[c] for c in COUNTS), *sums, texts["groups_sha256"]], names)

    names = ["doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"]
    texts = aligned.drop("pair", "n_docs").groupBy("chunk")
    return texts.cogroup(known.groupBy("of")).applyInArrow(total, ", ".join(f"{c} long" for c in names[:-1]) + ", groups_sha256 string")
