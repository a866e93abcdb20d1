"""Awkward but ordinary input: long records and lines, late batch lines, file names and revised languages."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from textloom.functions.text import strip_ws
from textloom.plans import english, incremental, runs
from textloom.sources.csv_files import read_triple_files, triples_from_bodies


def _parsed(spark, body):
    files = spark.createDataFrame([(1, "drop/triples/f1.csv", body)], "file_id long, path string, body string")
    return [(r.source, r.target, r.edge, r.rejected) for r in triples_from_bodies(files).orderBy("record_no").collect()]


def test_quotes_count_only_at_the_start_of_a_field(spark):
    assert _parsed(spark, '5" pipe,x,y\r\n6" pipe,x,z\n') == [('5" pipe', "x", "y", False), ('6" pipe', "x", "z", False)]


def test_line_breaks_inside_fields(spark):
    assert _parsed(spark, 'a\rb,c,d\n\n"p\r\n""q"",r",s,t') == [("a\rb", "c", "d", False), ('p\r\n"q",r', "s", "t", False)]


def test_empty_and_missing_relation(spark):
    assert _parsed(spark, "a,b,\na,b\n,,\n") == [("a", "b", "", False), ("a", "b", None, True), ("", "", "", False)]


def test_record_of_a_megabyte(spark):
    long = "x" * 1_000_000
    assert _parsed(spark, f'{long},b,"{long}"\n') == [(long, "b", long, False)]


def test_strip_is_linear(spark):
    line = spark.createDataFrame([(" a" + " " * 100_000 + "b ",)], "t string")
    line.select(strip_ws(F.col("t"))).first()
    start = time.time()
    assert len(line.select(strip_ws(F.col("t"))).first()[0]) == 100_002
    assert time.time() - start < 5


def test_folder_of_triples_keeps_empty_relations(spark, tmp_path):
    (tmp_path / "a.csv").write_text("source,target,edge\na,b,\na,b\n")
    triples, rejects = read_triple_files(spark, str(tmp_path), header=True)
    assert [tuple(r)[1:] for r in triples.collect()] == [("a", "b", "")] and rejects.count() == 1


def test_batch_delivered_in_two_parts(spark, sf001, scratch):
    triples = spark.read.parquet(f"{sf001}/kg_triples.parquet")
    first = triples.where("line_no % 2 = 0")
    incremental.merge_batches(spark, first, f"{scratch}/parts")
    incremental.merge_batches(spark, triples, f"{scratch}/parts")
    incremental.merge_batches(spark, triples, f"{scratch}/whole")
    parts, whole = (incremental.stored_graph(spark, f"{scratch}/{x}") for x in ("parts", "whole"))
    assert parts.exceptAll(whole).isEmpty() and whole.exceptAll(parts).isEmpty()


def test_streamed_mention_counts_follow_the_current_language(spark, data_root):
    folder = str(data_root / "odd")
    streamed, counted = runs.stream_mention_counts(spark, folder), english.mention_frequency(spark, folder)
    streamed = streamed.select(*(c for c in counted.columns if c in streamed.columns))
    counted = counted.select(*streamed.columns)
    assert streamed.exceptAll(counted).isEmpty() and counted.exceptAll(streamed).isEmpty()
