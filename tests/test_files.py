"""CSV and text file sources, and the sentence file writer."""

from __future__ import annotations

import csv
import io
import os
from pathlib import Path

import duckdb
import pytest

from textloom.plans import files
from textloom.sources import sinks


def _bodies(data_dir: str, prefix: str):
    con = duckdb.connect()
    q = f"SELECT file_id, body FROM read_parquet('{Path(data_dir) / 'triple_files.parquet'}') WHERE starts_with(path, '{prefix}')"
    return con.execute(q).fetchall()


def _records(body: str):
    text = body[1:] if body.startswith("\ufeff") else body
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_triple_csv_matches_python_csv(spark, data_root, folder):
    data_dir = str(data_root / folder)
    want = []
    for file_id, body in _bodies(data_dir, "drop/triples/"):
        for no, rec in enumerate(_records(body), start=1):
            fields = (rec + [None, None, None])[:3]
            want.append((file_id, no, *fields, len(rec) < 3))
    got = [tuple(r) for r in files.read_triple_csv(spark, data_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_edge_csv_matches_python_csv(spark, data_root, folder):
    data_dir = str(data_root / folder)
    want = []
    for file_id, body in _bodies(data_dir, "drop/edgelists/"):
        for no, rec in enumerate(_records(body)[1:], start=1):
            f = [(v if v != "" else None) for v in (rec + [None] * 5)[:5]]
            weight = float(f[3]) if f[3] is not None else None
            want.append((file_id, no, f[0], f[1], f[2], weight, f[4]))
    got = [tuple(r) for r in files.read_edge_csv(spark, data_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_write_sentences_ends_each_with_cr(spark, scratch):
    df = spark.createDataFrame([(2, 0, "b."), (1, 0, "a.")], "doc_id long, sent_id int, sentence string")
    out = os.path.join(scratch, "sentences")
    sinks.write_sentences(df, out)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    data = b"".join(Path(out, p).read_bytes() for p in parts)
    assert data == b"a.\rb.\r"


def test_refuses_to_overwrite_its_input(spark, scratch):
    src = os.path.join(scratch, "t")
    spark.range(3).write.parquet(src)
    df = spark.read.parquet(src)
    with pytest.raises(sinks.UnsafeOverwrite):
        sinks.write_parquet(df, src, df)
