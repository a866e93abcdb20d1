"""Column expressions that parse CSV text held in a string column.

A file body is cut into records at LF or CRLF outside quotes (blank lines
give no record) and a record into fields at commas. Only a quote at the start
of a field opens a quoted part, which runs to the closing quote.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textloom.functions.text import BOM

# All repeats are possessive, so long fields cost neither backtracking nor stack.
PLAIN = r'(?:[^,\r\n]++|\r(?!\n))*+'
FIELD = rf'(?:"[^"]*+(?:""[^"]*+)*+"?{PLAIN}|{PLAIN})'
RECORD = rf'(?=[^\r\n]|\r(?!\n)){FIELD}(?:,{FIELD})*+'
UNQUOTED = r'(?s)\A"([^"]*+(?:""[^"]*+)*+)"?(.*+)\z'


def without_bom(body: Column) -> Column:
    return F.regexp_replace(body, "\\A" + BOM, "")


def records(body: Column) -> Column:
    """Non-blank records of a CSV text, in order (a leading BOM removed)."""
    return F.regexp_extract_all(without_bom(body), F.lit(RECORD), 0)


def fields(record: Column, names: list[str]) -> Column:
    """Struct of the first ``len(names)`` fields as strings: '' when empty, null when missing."""
    cut = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(rf"\G,({FIELD})"), 1)

    def value(field: Column) -> Column:
        quoted = F.concat(F.replace(F.regexp_extract(field, UNQUOTED, 1), F.lit('""'), F.lit('"')), F.regexp_extract(field, UNQUOTED, 2))
        return F.when(field.startswith('"'), quoted).otherwise(field)

    return F.struct(*(value(F.get(cut, i)).alias(name) for i, name in enumerate(names)))
