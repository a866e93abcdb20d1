"""Repeated passages by a sparse suffix array over the words of all documents.

Only suffixes that start at content-selected positions are kept: a position is
selected if its run of ``ANCHOR_WORDS`` words has the smallest hash among some
``min_words - ANCHOR_WORDS + 1`` neighbouring runs. So every passage of
``min_words`` words holds a selected position, the same one wherever the
passage occurs. Sorting the kept suffixes brings equal passages together,
neighbours are compared, and matches are extended to both sides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.llm.tables import free_name, keep
from textloom.llm.words import hash_words, sliding, window_hashes

#: Words by which suffixes are sorted first.
ANCHOR_WORDS = 20
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _hashes(text: str | None) -> np.ndarray:
    words = (text or "").encode().split()
    return hash_words(words, len(words))


def sparse_suffixes(text: str | None, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Selected positions of a text, where their surroundings end, and the hashes of anchor and surroundings.

    The surroundings hold every passage of ``min_words`` words for which the position
    can be the selected one. A text's ends count as part of them.
    """
    values, spread = _hashes(text), min_words - ANCHOR_WORDS + 1
    if len(values) < min_words:
        return np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.uint64), np.empty(0, np.uint64)
    anchors = window_hashes(values, ANCHOR_WORDS)
    edge = np.zeros(spread - 1, np.uint64)
    least = np.concatenate((edge, sliding(anchors, spread, np.minimum), edge))
    chosen = np.flatnonzero(sliding(least, spread, np.maximum) == anchors)
    around = window_hashes(np.concatenate((edge, values, np.zeros(min_words, np.uint64))), spread - 1 + min_words)
    end = np.minimum(chosen + min_words, len(values))
    return chosen.astype(np.int32), end.astype(np.int32), anchors[chosen], around[chosen]


def _suffix_table(documents: DataFrame, min_words: int) -> DataFrame:
    """Suffixes of all texts. ``length`` reaches to where the surroundings end: as it is nearly always the same, it takes next to no room."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sparse_suffixes(t.as_py(), min_words) for t in batch["text"]]
            n = [len(f[0]) for f in found]
            ids, rows = (np.repeat(batch[c].to_numpy(zero_copy_only=False), n) for c in ("doc_id", "row"))
            position, end, anchor, around = (np.concatenate([f[i] for f in found]) for i in range(4))
            yield pa.record_batch([pa.array(x) for x in (anchor.view(np.int64), around.view(np.int64), ids, rows, position, end - position)], ["anchor", "around", "doc_id", "row", "position", "length"])

    return documents.mapInArrow(run, "anchor long, around long, doc_id long, row long, position int, length int")


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each sorted suffix with the one before it.

    A suffix whose surroundings equal its neighbour's is a copy of the first
    suffix of that run. Where an anchor occurs in different surroundings, the
    first suffix of each run is to be extended word by word; so is one at the
    edge of the partition, whose other neighbour is not seen here. A suffix
    with an anchor of its own is dropped.
    """
    received = list(batches)
    if not sum(map(len, received)):
        return
    table = pa.Table.from_batches(received)
    anchor, around, ids, rows, position, length = (table[c].to_numpy() for c in table.column_names)
    new_anchor = np.concatenate(([True], anchor[1:] != anchor[:-1]))
    new_run = new_anchor | np.concatenate(([True], around[1:] != around[:-1]))
    run = np.cumsum(new_run) - 1
    first = np.flatnonzero(new_run)[run]
    group = np.cumsum(new_anchor) - 1
    runs = np.bincount(group, weights=new_run)[group]
    extend = new_run & ((runs > 1) | (group == 0) | (group == group[-1]))
    wanted = ~new_run | extend
    yield pa.record_batch([pa.array(x[wanted]) for x in (ids, rows, position, position + length, ids[first], extend)], ["doc_id", "row", "position", "end", "source_id", "extend"])


def _windows(documents: DataFrame, extend: DataFrame, min_words: int) -> DataFrame:
    """Hashes of all passages of ``min_words`` words around the positions to extend."""
    spread = min_words - ANCHOR_WORDS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, row, text, positions in zip(batch["doc_id"], batch["row"], batch["text"], batch["positions"]):
                hashes = window_hashes(_hashes(text.as_py()), min_words)
                starts = (positions.values.to_numpy()[:, None] - np.arange(spread)).ravel()
                starts = np.unique(starts[(starts >= 0) & (starts < len(hashes))])
                ids, rows = (np.full(len(starts), x.as_py()) for x in (doc_id, row))
                yield pa.record_batch([pa.array(x) for x in (ids, rows, starts.astype(np.int32), hashes[starts].view(np.int64))], ["doc_id", "row", "start", "passage"])

    positions = extend.groupBy("row").agg(F.collect_list("position").alias("positions"))
    return documents.join(positions, "row").select("doc_id", "row", "text", "positions").mapInArrow(run, "doc_id long, row long, start int, passage long")


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join overlapping and touching spans of each row."""
    for batch in batches:
        merged = []
        for spans in batch["spans"]:
            own: list[dict] = []
            for span in sorted(spans.as_py(), key=lambda s: (s["start"], s["end"])):
                if own and span["start"] <= own[-1]["end"]:
                    own[-1]["end"] = max(own[-1]["end"], span["end"])
                else:
                    own.append({"start": span["start"], "end": span["end"]})
            merged.append(own)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        yield pa.record_batch([batch["row"], batch["doc_id"], pa.array(merged, kind), batch["source_ids"]], ["row", "doc_id", "spans", "source_ids"])


def _repeats(documents: DataFrame, min_words: int) -> DataFrame:
    """(row, doc_id, spans, source_ids) as in ``repeated_passages``; ``documents`` has doc_id, text and row, a stable key of its own for each row."""
    if min_words <= ANCHOR_WORDS:
        raise ValueError(f"min_words must be over {ANCHOR_WORDS}")
    documents = documents.where("doc_id is not null and text is not null")
    spread = min_words - ANCHOR_WORDS + 1
    suffixes = keep(_suffix_table(documents, min_words), "suffixes")
    order = ["anchor", "around", "doc_id", "row", "position"]
    matches = keep(suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_compare_neighbours, "doc_id long, row long, position int, end int, source_id long, extend boolean"), "suffixes")
    copies = matches.where("not extend").select("doc_id", "row", F.greatest(F.col("position") - (spread - 1), F.lit(0)).alias("start"), "end", "source_id")
    windows = keep(_windows(documents, matches.where("extend"), min_words), "suffixes")
    place = F.struct("doc_id", "row", "start")
    firsts = windows.groupBy("passage").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = windows.join(firsts, "passage").where(place > F.col("first"))
    later = later.select("doc_id", "row", "start", (F.col("start") + min_words).alias("end"), F.col("first.doc_id").alias("source_id"))
    found = copies.unionByName(later).groupBy("row", "doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"), F.sort_array(F.collect_set("source_id")).alias("source_ids"))
    return found.mapInArrow(_merge, "row long, doc_id long, spans array<struct<start:int,end:int>>, source_ids array<long>")


def repeated_passages(documents: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find all passages of at least ``min_words`` words that occurred before.

    Words are what stands between ASCII white space, compared exactly. The
    order is that of the ids, of the rows of one id and, within a text, of the words. A word belongs
    to a repeat if it lies in a run of ``min_words`` words that equals an
    earlier run, of the same or another row. So the first occurrence of
    everything stays unmarked.

    Returns one row for each row with repeats: doc_id, spans (array of
    start and end, in words from 0, end excluded, in order and apart) and
    source_ids (documents with an earlier copy, one at least for each repeat,
    ascending; the document itself if the copy is in it or in another row of its id). Rows with a null id or text
    are left out. Other columns are ignored.
    """
    documents = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    return _repeats(keep(documents, "suffixes"), min_words).drop("row")


def cut_words(text: str, spans: list[dict]) -> str:
    """Remove the words in ``spans`` and the white space before each of them."""
    ends = [0, *(m.end() for m in WORD.finditer(text))]
    parts, at = [], 0
    for span in spans:
        parts.append(text[at : ends[span["start"]]])
        at = ends[min(span["end"], len(ends) - 1)]
    return "".join([*parts, text[at:]]).strip()


def drop_repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Cut every repeated passage out of the texts, leaving its first occurrence.

    ``documents`` needs doc_id and text and keeps all of its columns; n_chars,
    if there, is set anew for the texts that change. A row of which
    nothing is left is dropped; all others stay, those without text included.
    Of rows that repeat an id and its text, the first stays whole.
    """
    columns = documents.columns
    row, found = free_name(documents, "row"), free_name(documents, "spans")
    documents = keep(documents.withColumn(row, F.monotonically_increasing_id()), "suffixes")
    spans = _repeats(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col(row).alias("row")), min_words)
    spans = spans.select(F.col("row").alias(row), F.col("spans").alias(found))

    @F.pandas_udf("string")
    def cut(texts, spans):
        return texts.combine(spans, lambda t, s: t if s is None or t is None else cut_words(t, s))

    joined = documents.join(spans, row, "left")
    changed = F.col(found).isNotNull()
    joined = joined.withColumn("text", F.when(changed, cut("text", found)).otherwise(F.col("text"))).where(~changed | (F.col("text") != ""))
    if "n_chars" in columns:
        joined = joined.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return joined.select(columns)
