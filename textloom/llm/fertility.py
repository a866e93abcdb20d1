"""Quality rules from how well public vocabularies cut a text into tokens.

Text of a language that a vocabulary knows needs few tokens, few of them mere
fragments of characters, and uses many different ones. Documents far from
what is usual for their language are rejected, as are very short and very
repetitive ones.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.llm.tables import keep
from textloom.llm.words import hash_words, window_hashes

#: Rank files by language; None for all others.
VOCABULARIES = {"en": "byte_bpe_50k.tiktoken", None: "byte_bpe_multi_50k.tiktoken"}
#: How the vocabularies split a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Tokens over which entropy is measured, so that it does not depend on a text's length.
BLOCK = 256
#: A language with fewer documents takes the bands of all documents.
MIN_DOCUMENTS = 100
MEASURES = "chars_per_token double, fragment_share double, token_evenness double"
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


class _Vocabulary:
    """Cuts words into token ids; ``fragment`` marks the tokens that hold a part of a character."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.fragment = np.zeros(max(table.values()) + 1, bool)
        for token, rank in table.items():
            self.fragment[rank] = token.decode(errors="ignore").encode() != token

    def ids(self, words: list[bytes]) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(b" ".join(words).decode()), np.int32)


def repeated_words(hashes: np.ndarray) -> int:
    """Words in runs of ``REPEAT_WORDS`` words that occur twice or more, the first time included."""
    windows = window_hashes(hashes, REPEAT_WORDS)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(windows, twice))
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + REPEAT_WORDS, -1)
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def counts(text: str, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, lines equal to an earlier one, and repeated words."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(hash_words(words, len(words))),
    )


def evenness(ids: np.ndarray) -> float:
    """Mean entropy of the tokens in each block, as a share of the most that it could be."""
    size = min(BLOCK, len(ids))
    if size < 2:
        return 1.0
    whole = ids[: len(ids) // size * size].reshape(-1, size)
    blocks = np.sort(np.concatenate((whole, ids[None, -size:])) if len(ids) % size else whole, axis=1)
    new = np.ones(blocks.shape, bool)
    new[:, 1:] = blocks[:, 1:] != blocks[:, :-1]
    runs = np.diff(np.flatnonzero(new.ravel()), append=blocks.size)
    return float(1 - (runs * np.log(runs)).sum() / len(blocks) / size / np.log(size))


def measures(ids: np.ndarray, chars: int, fragment: np.ndarray) -> tuple[float, float, float]:
    """Characters per token, share of tokens that are parts of characters, and evenness."""
    return chars / len(ids), float(fragment[ids].mean()), evenness(ids)


def measure_texts(documents: DataFrame, vocabulary_dir: str) -> DataFrame:
    """(doc_id, lang, counts and measures) of every whole text; the measures are null without words."""
    files = {}
    for lang, name in VOCABULARIES.items():
        with open(os.path.join(vocabulary_dir, name), "rb") as f:
            files[lang] = f.read()
    shared = documents.sparkSession.sparkContext.broadcast(files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = {lang: _Vocabulary(ranks) for lang, ranks in shared.value.items()}
        for batch in batches:
            rows = []
            for text, lang in zip(batch["text"], batch["lang"].to_pylist()):
                text = text.as_py() or ""
                words = text.encode().split()
                found = counts(text, words)
                known = vocabularies.get(lang) or vocabularies[None]
                rows.append((*found, *(measures(known.ids(words), found[1], known.fragment) if words else (None,) * 3)))
            kinds, columns = [pa.int64()] * 5 + [pa.float64()] * 3, list(zip(*rows)) or [()] * 8
            names = [c.split()[0] for c in f"{COUNTS}, {MEASURES}".split(", ")]
            yield pa.record_batch([batch["doc_id"], batch["lang"], *map(pa.array, columns, kinds)], ["doc_id", "lang", *names])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "text").mapInArrow(run, f"doc_id long, lang string, {COUNTS}, {MEASURES}")


def quality_rules(documents: DataFrame, vocabulary_dir: str | None = None, width: float = 4.0) -> DataFrame:
    """Judge every document of ``documents`` (doc_id, text, lang).

    Returns per row: doc_id, lang, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, chars_per_token, fragment_share, token_evenness,
    base_failed (under 20 words, or over 30 % of them repeated) and kept.
    Kept are documents that did not fail, whose characters per token lie in their language's band,
    whose fragments are not above it and whose evenness is not below it. A band reaches from
    the quartiles outwards by ``width`` times the distance between them. The bands come from all documents with 20 words or more; languages with few of them, and rows without one, take
    the bands of all. Null and empty texts have no words and fail. Repeated rows are each judged.

    ``vocabulary_dir`` holds the public rank files and defaults to TOKENIZER_DIR.
    """
    rows = keep(measure_texts(documents, vocabulary_dir or os.environ["TOKENIZER_DIR"]), "fertility")
    names = [m.split()[0] for m in MEASURES.split(", ")]
    quartiles = [F.percentile_approx(m, [0.25, 0.75], 1000).alias(f"{m}_usual") for m in names]
    usual = rows.where(F.col("n_words") >= MIN_WORDS)
    # written first, so that its size is known and a usual one is broadcast instead of dealing documents out by language
    own = usual.groupBy("lang").agg(*quartiles, F.count("*").alias("n")).where((F.col("n") >= MIN_DOCUMENTS) & F.col("lang").isNotNull()).drop("n")
    own = keep(own, "fertility")
    common = usual.agg(*quartiles).first()

    def edges(name: str):
        given = F.array(*map(F.lit, common[f"{name}_usual"] or [0.0, 0.0]))
        low, high = (F.coalesce(F.col(f"{name}_usual"), given)[i] for i in (0, 1))
        # a share that is nearly always 0 has no distance between its quartiles
        reach = width * F.greatest(high - low, F.lit(0.01))
        return low - reach, high + reach

    chars, fragments, even = map(edges, names)
    good = F.col(names[0]).between(*chars) & (F.col(names[1]) <= fragments[1]) & (F.col(names[2]) >= even[0])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = rows.join(own, "lang", "left").withColumn("base_failed", failed)
    return judged.select("doc_id", *(c for c in rows.columns if c != "doc_id"), "base_failed", (~F.col("base_failed") & good).alias("kept"))
