"""Reference SQL for the queries, as plain SQL over the input tables.

Each ``.sql`` file beside the query modules states what one query returns,
written independently of the Spark code, over views named after the input
tables (``corpus_docs``, ``kg_triples``, ...). The test suite runs them in an
embedded SQL engine and compares the results with the DataFrame queries.
A line ``@include(name)`` is replaced by the text of ``name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent
_INCLUDE = re.compile(r"@include\((\w+)\)")


def reference_sql(name: str) -> str:
    """The reference SQL of ``name`` with its includes expanded."""
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    text = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), text)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
