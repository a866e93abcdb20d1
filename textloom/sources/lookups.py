"""Lookup tables for the English pipeline.

Small tables are read once per run and become sets of literals inside the
per-document expressions, so tagging and labelling need no join and no
shuffle; Spark looks a word up in such a set by its hash. A lexicon or
gazetteer of more rows stays a table, which ``operators.mentions.annotate``
joins with the words and names of the documents. Abbreviations and pronoun
forms are closed classes and must be small.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.session import bounded_rows
from textloom.sources.tables import read_table

# Most rows of a lookup table that become literals.
MAX_LITERAL_ROWS = 20_000


@dataclass(frozen=True)
class Lookups:
    """Lower-case keys throughout; gazetteer keys are lower-cased names.

    A large lexicon is the table ``lexicon_table`` (word, pos), and a large gazetteer is
    ``gazetteer_table`` (name, label, agreement), with one row for each key; their dicts are then empty.
    """

    abbreviations: tuple[str, ...] = ()
    lexicon: dict[str, str] = field(default_factory=dict)
    gazetteer_label: dict[str, str] = field(default_factory=dict)
    gazetteer_agreement: dict[str, str] = field(default_factory=dict)
    pronouns: dict[str, str] = field(default_factory=dict)
    lexicon_table: DataFrame | None = None
    gazetteer_table: DataFrame | None = None

    @property
    def agreement_classes(self) -> tuple[str, ...]:
        return tuple(sorted(set(self.pronouns.values())))


def _map_literal(d: dict[str, str]) -> Column:
    if not d:
        return F.create_map().cast("map<string,string>")
    keys = sorted(d)
    return F.map_from_arrays(
        F.array(*[F.lit(k) for k in keys]), F.array(*[F.lit(d[k]) for k in keys])
    )


def _value_of(key: Column, d: dict[str, str]) -> Column:
    """The value of ``key`` in ``d``, or null: one hashed set of keys for each distinct value."""
    found = F.lit(None).cast("string")
    for value in sorted({v for v in d.values() if v is not None}):
        found = F.when(key.isin([k for k, v in d.items() if v == value]), F.lit(value)).otherwise(found)
    return found


def is_abbreviation(lk: Lookups, word: Column) -> Column:
    return word.isin(sorted(lk.abbreviations)) if lk.abbreviations else F.lit(False)


def lexicon_tag(lk: Lookups, word: Column) -> Column:
    return _value_of(word, lk.lexicon)


def gazetteer_label(lk: Lookups, name: Column) -> Column:
    return _value_of(name, lk.gazetteer_label)


def gazetteer_agreement(lk: Lookups, name: Column) -> Column:
    return _value_of(name, lk.gazetteer_agreement)


def pronoun_map(lk: Lookups) -> Column:
    return _map_literal(lk.pronouns)


def _rows_or_table(table: DataFrame, key: str, max_rows: int) -> tuple[list, DataFrame | None]:
    """All rows of a small table, or else the table itself; keys in lower case, of equal ones the last spelling."""
    last = table.where(F.col(key).isNotNull()).groupBy(F.lower(key).alias("_key")).agg(F.max(F.struct(*table.columns)).alias("_row"))
    unique = last.select(F.col("_key").alias(key), *(F.col(f"_row.{c}") for c in table.columns if c != key))
    rows = unique.limit(max_rows + 1).collect()
    return (rows, None) if len(rows) <= max_rows else ([], unique)


def load_lookups(spark: SparkSession, data_dir: str, max_rows: int = MAX_LITERAL_ROWS) -> Lookups:
    """Read the four lookup tables of ``data_dir`` once; a lexicon or gazetteer above ``max_rows`` stays a table."""
    abbr = bounded_rows(read_table(spark, data_dir, "abbreviations").select("word"), MAX_LITERAL_ROWS, "abbreviations")
    pro = bounded_rows(read_table(spark, data_dir, "pronoun_forms").select("word", "agreement"), MAX_LITERAL_ROWS, "pronoun_forms")
    lex, lexicon_table = _rows_or_table(read_table(spark, data_dir, "lexicon").select("word", "pos"), "word", max_rows)
    gaz, gazetteer_table = _rows_or_table(read_table(spark, data_dir, "gazetteer").select("name", "label", "agreement"), "name", max_rows)
    return Lookups(
        abbreviations=tuple(r["word"].lower() for r in abbr if r["word"] is not None),
        lexicon={r["word"]: r["pos"] for r in lex},
        gazetteer_label={r["name"]: r["label"] for r in gaz},
        gazetteer_agreement={r["name"]: r["agreement"] for r in gaz if r["agreement"] is not None},
        pronouns={r["word"].lower(): r["agreement"] for r in pro if r["word"] is not None},
        lexicon_table=lexicon_table,
        gazetteer_table=gazetteer_table,
    )
