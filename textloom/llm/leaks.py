"""Benchmark questions in documents, also with other numbers, names and units.

Texts are reduced to templates: numbers, names and units become typed
placeholders, all else stays. Windows of the templates are joined by hash, and
a match counts only if the placeholders are filled consistently: within a passage,
one value in the question always stands for one value in the document. A name is one
placeholder, however many words it has. Where hardly any word
is fixed, and for short questions, windows are also joined with their own values.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_intdigest

from textloom.functions.arrays import let
from textloom.llm.tables import keep
from textloom.llm.words import window_hashes

#: Units of measure, money and time, in lower case.
UNITS = frozenset(
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles metre metres meter meters kilometre kilometres kilometer kilometers "
    "mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons tonne tonnes ml cl l litre litres liter liters gallon gallons "
    "s sec min h hr second seconds minute minutes hour hours day days week weeks month months year years mph km/h m/s "
    "$ € £ usd eur gbp dollar dollars cent cents euro euros percent % degrees °c °f kwh kw w v hz".split()
)
NUMBER_WORDS = frozenset("two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred thousand million".split())
#: Stripped from both ends of a word.
PUNCTUATION = "".join(c for c in string.punctuation if c not in "%$")
NUMBER = re.compile(r"[-+]?[$€£]?\d[\d.,:/]*\w{0,3}%?")
#: Marks in the low bits of a word's code.
TITLE, CLOSES, IS_NUMBER, IS_UNIT = 1, 2, 4, 8
NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = np.uint64(1), np.uint64(2), np.uint64(3)
#: Fixed words that a window needs to be joined as a template.
FIXED_WORDS = 4
#: Sets the hashes of windows with their own values apart from those of templates.
VERBATIM = np.uint64(0x9E3779B97F4A7C15)
#: Slots of the prefilter: its size does not depend on the benchmark's.
FILTER_BITS = 22
WINDOWS = pa.schema(
    [
        ("id", pa.int64()), ("position", pa.int32()), ("symbol", pa.int32()), ("window", pa.int64()), ("slots", pa.list_(pa.string())),
        ("length", pa.int32()), ("verbatim", pa.bool_()), ("first", pa.int32()), ("rest", pa.int32()),
    ]
)
#: Words whose codes a task remembers.
REMEMBERED = 500_000


def bare(word: str) -> str:
    """The word without punctuation around it, or all of it if it is nothing else."""
    return word.strip(PUNCTUATION) or word


class _Codes(dict):
    """Codes of words: a hash of the lower-case bare word, with marks in the low bits."""

    def __missing__(self, word: str) -> int:
        core = lower = word
        marks = 0
        if not (word.isalpha() and word.islower()):
            core = bare(word)
            lower = core.lower()
            marks = TITLE * (core[:1].isupper() and core[1:].islower()) + CLOSES * word.rstrip("\"')]”’»").endswith((".", "!", "?", ":", "…"))
            if not core.isalpha() and NUMBER.fullmatch(core):
                marks += IS_NUMBER
        if lower in UNITS:
            marks += IS_UNIT
        elif lower in NUMBER_WORDS:
            marks += IS_NUMBER
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = code = xxh64_intdigest(lower) & ~15 | marks
        return code


def template(words: list[str], codes: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """One symbol per word, of which those up to ``NAME_SLOT`` are placeholders, and the words' own hashes.

    A name is a word with a capital and small letters that does not start a sentence.
    """
    found = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    starts = np.concatenate(([True], found[:-1] & CLOSES != 0))
    own = found >> np.uint64(4) << np.uint64(4)
    symbols = np.where((found & TITLE != 0) & ~starts, NAME_SLOT, own)
    symbols[found & IS_UNIT != 0] = UNIT_SLOT
    symbols[found & IS_NUMBER != 0] = NUMBER_SLOT
    return symbols, own


def _windows(words: list[str], codes: dict[str, int], size: int, kinds: list | None) -> Iterator[tuple]:
    """(length, verbatim, hashes, fixed words, places, symbols of the words) for each kind of window of a text, or for its own longest ones.

    Fixed words are counted for the latter only.

    Templates are windows of symbols, in which neighbouring name words are one symbol, and verbatim ones windows of words.
    ``places`` has the word at which each window begins, and the number of words at its end.
    """
    symbols, own = template(words, codes)
    named = symbols == NAME_SLOT
    begins = np.flatnonzero(np.concatenate(([True], ~(named[1:] & named[:-1]))))
    for length, verbatim in kinds or [(min(len(begins), size), False), (min(len(words), size), True)]:
        values, at = (own, np.arange(len(words))) if verbatim else (symbols[begins], begins)
        if length > len(values):
            continue
        hashes, fixed = window_hashes(values, length), None
        if not kinds:
            sums = np.concatenate(([0], np.cumsum(symbols[at] > NAME_SLOT)))
            # windows that begin within a name have no template
            fixed = np.where(np.isin(at[: len(hashes)], begins), sums[length:] - sums[:-length], 0)
        yield length, verbatim, hashes ^ VERBATIM if verbatim else hashes, fixed, np.append(at, len(words)), symbols


def _hashed_windows(table: DataFrame, id_col: str, text_col: str, size: int, min_words: int, wanted=None) -> DataFrame:
    """(id, position, symbol, window, slots, length, verbatim, first, rest): hashed windows, as templates or with their own values.

    ``position`` counts words and ``symbol`` symbols; ``first`` and ``rest`` are the words of a window's first symbol and of the others.
    For a benchmark, a window is a template if it has enough fixed words, and verbatim
    if not or if the item has under ``min_words`` words. An item under ``size`` words is one window.
    For documents, ``wanted`` is a broadcast pair: the benchmark's kinds of windows (length, verbatim), and
    flags by the leading bits of the hash; other windows are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, (kinds, allowed) = _Codes(), (None, None) if wanted is None else wanted.value
        for batch in batches:
            rows = []
            for i, text in zip(batch["id"], batch["text"]):
                words = (text.as_py() or "").split()
                if not words or (wanted is None and len(words) < FIXED_WORDS):
                    continue
                for length, verbatim, hashes, fixed, places, symbols in _windows(words, codes, size, kinds):
                    if allowed is not None:
                        good = allowed[hashes >> np.uint64(64 - FILTER_BITS)]
                    elif verbatim and len(words) < min_words:
                        good = np.ones(len(hashes), bool)
                    else:
                        good = (fixed >= FIXED_WORDS) != verbatim
                    signed = hashes.view(np.int64)
                    for at in np.flatnonzero(good).tolist():
                        ends = places[at : at + length + 1].tolist()
                        slots = [] if verbatim else [" ".join(map(bare, words[a:b])).lower() for a, b in zip(ends, ends[1:]) if symbols[a] <= NAME_SLOT]
                        rows.append((i.as_py(), ends[0], at, int(signed[at]), slots, length, verbatim, ends[1] - ends[0], ends[-1] - ends[1]))
            yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows) if rows else [[]] * len(WINDOWS), WINDOWS)], schema=WINDOWS)

    named = table.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    return named.mapInArrow(run, from_arrow_schema(WINDOWS))


def _n_words(windows: Column) -> Column:
    """Words of the item under these windows: the first symbol of each, and the others of the last one."""
    firsts = F.flatten(F.transform(windows, lambda w: F.sequence(w["item_position"], w["item_position"] + w["first"] - 1)))
    last = F.array_max(F.transform(windows, lambda w: F.struct(w["item_position"], w["rest"].alias("rest"))))
    return F.size(F.array_distinct(firsts)) + F.coalesce(last["rest"], F.lit(0))


def _is_consistent(windows: Column) -> Column:
    """Whether each value of the item stands for one value of the document in all these windows."""
    return let(F.array_distinct(F.flatten(windows["fills"])), lambda fills: F.size(fills) == F.size(F.array_distinct(fills["item"])))


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = 8, min_words: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find documents that hold a passage of a benchmark item, with its own or other parameters.

    ``benchmark`` has item_id and text. A passage counts from ``min_words`` words on, or all
    windows of a shorter item; an item under ``window`` words is one window. An item under ``FIXED_WORDS``
    words matches nothing, as a few words stand in many texts by chance. With other parameters, only windows with ``FIXED_WORDS`` fixed words count, and the values
    must be consistent within a stretch of ``min_words`` words; what stands around it does not matter. Words are the item's own.

    Returns one row per pair: doc_id, item_id, n_windows (windows of the best aligned passage) and changed (whether any
    placeholder has another value than in the item). Rows with a null id or text match nothing; repeated rows count once.

    A table of flags of constant size, set for the benchmark's windows, spares
    the join nearly all windows of the documents, whatever their number.
    """
    spark = documents.sparkSession
    items = keep(_hashed_windows(benchmark.distinct(), "item_id", "text", window, min_words), "leaks")
    flags = np.zeros(1 << FILTER_BITS, bool)
    for (slot,) in items.select(F.shiftrightunsigned("window", 64 - FILTER_BITS)).distinct().toLocalIterator():
        flags[slot] = True
    kinds = [tuple(kind) for kind in items.select("length", "verbatim").distinct().collect()] or [(window, False)]
    found = _hashed_windows(documents, id_col, text_col, window, min_words, spark.sparkContext.broadcast((kinds, flags)))
    place = F.struct(F.col("position").alias("item_position"), "first", "rest")
    sizes = items.groupBy("id").agg(_n_words(F.collect_set(place)).alias("item_words"), _n_words(F.collect_set(F.when(~F.col("verbatim"), place))).alias("template_words"))
    items = items.join(sizes, "id").withColumnsRenamed({"id": "item_id", "position": "item_position", "symbol": "item_symbol", "slots": "item_slots"})
    pairs = found.select(F.col("id").alias("doc_id"), "position", "symbol", "window", "slots").join(items, "window")
    # copies are aligned by words, and templates by symbols, as names differ in length
    evidence = F.array(
        F.when(F.col("slots") == F.col("item_slots"), F.struct(F.lit(True).alias("copy"), (F.col("position") - F.col("item_position")).alias("shift"))),
        F.when(~F.col("verbatim"), F.struct(F.lit(False).alias("copy"), (F.col("symbol") - F.col("item_symbol")).alias("shift"))),
    )
    fills = F.arrays_zip(F.col("item_slots").alias("item"), F.col("slots").alias("doc"))
    aligned = pairs.withColumn("by", F.explode(F.array_compact(evidence))).groupBy("doc_id", "item_id", "item_words", "template_words", "by").agg(
        F.array_sort(F.collect_set(F.struct("item_position", "first", "rest", fills.alias("fills")))).alias("windows")
    )
    stretches = F.transform("windows", lambda w, i: F.slice("windows", i + 1, min_words - window + 1))
    copied = F.col("by.copy") & (_n_words(F.col("windows")) >= F.least(F.lit(min_words), "item_words"))
    rewritten = ~F.col("by.copy") & F.exists(stretches, lambda s: (_n_words(s) >= F.least(F.lit(min_words), "template_words")) & _is_consistent(s))
    aligned = aligned.where(copied | rewritten).select(
        "doc_id", "item_id", F.size("windows").alias("n_windows"), F.exists("windows", lambda w: F.exists(w["fills"], lambda f: f["item"] != f["doc"])).alias("changed")
    )
    best = F.max(F.struct("n_windows", (~F.col("changed")).alias("same"))).alias("best")
    return aligned.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.n_windows", (~F.col("best.same")).alias("changed"))


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents that hold no passage of the benchmark, with all their columns."""
    leaked = find_leaks(documents, benchmark).select("doc_id").distinct()
    return documents.join(leaked, "doc_id", "left_anti").select(documents.columns)
