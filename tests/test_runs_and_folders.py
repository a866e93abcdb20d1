"""Jobs that start from a folder of files, and tables that grow by runs."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from textloom.plans import corpus, english, incremental, jobs, runs
from textloom.sources.lookups import load_lookups
from textloom.sources.runlog import RunLog
from textloom.streaming import documents as doc_stream


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_text_folder_to_sentence_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "novel.txt").write_text("The first sentence here. And then another one.\n")
    (tmp_path / "in" / "bad.txt").write_bytes(b"ab\xffc")
    report, table = jobs.text_folder_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert report == {"sentences_written": 2, "quarantined": 1}
    assert [r.sentence for r in table.orderBy("sent_id").collect()] == ["The first sentence here.", "And then another one."]
    parts = sorted((tmp_path / "out" / "sentences").glob("part-*"))
    assert b"".join(p.read_bytes() for p in parts) == b"The first sentence here.\rAnd then another one.\r"


def test_triple_folder_to_graph(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("a,b,knows\na,b,\na,b\n\ufeffc,b,knows\n")
    report, graph = jobs.triple_folder_job(spark, str(tmp_path / "in"), str(tmp_path / "graph"))
    assert report == {"rejected": 1}
    assert {r.id for r in graph.where("kind = 'vertex'").collect()} == {"source:a", "target:b", "source:\ufeffc"}
    assert {(r.src, r.type) for r in graph.where("kind = 'edge'").collect()} == {("source:a", "knows"), ("source:a", ""), ("source:\ufeffc", "knows")}


def test_edge_folder_to_layout(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("source,target,edge,since\n007,b,knows,2001\nb,007,knows,\n,b,knows,\n")
    report, layout = jobs.edge_folder_layout_job(spark, str(tmp_path / "in"), str(tmp_path / "out"), rounds=2)
    assert report["skipped"] == 1 and report["preview"][0] == {"src": "007", "dst": "b", "edge": "knows", "since": "2001"}
    assert {(r.name, r.out_degree, r.in_degree) for r in layout.collect()} == {("007", 1, 1), ("b", 1, 1)}


def test_failed_refresh_leaves_the_old_graph(spark, scratch):
    good = spark.createDataFrame([("a", "b", "knows")], "source string, target string, edge string")
    jobs.replace_graph(spark, good, scratch)
    with pytest.raises(Exception, match="broken on purpose"):
        jobs.replace_graph(spark, good.withColumn("target", F.raise_error(F.lit("broken on purpose")).cast("string")), scratch)
    assert jobs.refreshed_graph(spark, scratch).count() == 3
    jobs.replace_graph(spark, good.limit(0), scratch)
    assert jobs.refreshed_graph(spark, scratch).isEmpty()


def test_upserts_in_parts_equal_one_upsert(spark, data_root, scratch):
    raw = spark.read.parquet(str(data_root / "odd" / "corpus_docs.parquet"))
    later = F.pmod(F.xxhash64("doc_id", "fetched_at", "body"), F.lit(2)) == 1
    incremental.upsert_documents(spark, raw.where(later), f"{scratch}/parts", "a")
    incremental.upsert_documents(spark, raw.where(~later), f"{scratch}/parts", "b")
    parts = incremental.upsert_documents(spark, raw, f"{scratch}/parts", "a")
    assert _rows(parts) == _rows(incremental.upsert_documents(spark, raw, f"{scratch}/whole", "a"))


def test_streams_over_several_files_with_a_restart(spark, data_root, scratch):
    folder = str(data_root / "odd")
    raw = spark.read.parquet(f"{folder}/corpus_docs.parquet")
    part = F.pmod(F.xxhash64("doc_id", "fetched_at", "body"), F.lit(4))
    lk = load_lookups(spark, folder)
    jobs_by_name = {"sentences": runs.stream_sentences, "mentions": runs.stream_mentions(lk)}
    for parts in ((0, 1), (2, 3)):
        for i in parts:
            raw.where(part == i).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        for name, derive in jobs_by_name.items():
            stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
            doc_stream.start(spark, stream, f"{scratch}/{name}", derive, f"{scratch}/{name}/_checkpoint").awaitTermination()
    assert len(RunLog(spark, f"{scratch}/sentences").runs()) == 4
    assert _rows(doc_stream.current_rows(spark, f"{scratch}/sentences")) == _rows(corpus.sentence_table(spark, folder))
    counted = english.mention_counts(doc_stream.current_rows(spark, f"{scratch}/mentions"))
    assert _rows(counted) == _rows(english.mention_frequency(spark, folder))


def test_bodies_of_the_same_moment(spark):
    rows = [(1, 5, b"b"), (1, 5, b"a"), (1, 4, b"z"), (2, 5, None), (2, 5, b""), (3, None, b"x"), (4, 1, None)]
    versions = spark.createDataFrame(rows, "doc_id long, fetched_at long, body binary").withColumn("body_md5", F.md5("body"))
    want = {(1, 5, b"b"), (2, 5, b""), (3, None, b"x"), (4, 1, None)}
    current = doc_stream.current_versions(versions)
    bodies = versions.select(F.col("body_md5").alias("m"), "body").distinct()
    found = current.join(bodies, current.body_md5.eqNullSafe(bodies.m)).select("doc_id", "fetched_at", "body")
    assert {(r.doc_id, r.fetched_at, None if r.body is None else bytes(r.body)) for r in found.collect()} == want


def _runs_for_small_files(query, spark, table, name, scratch, monkeypatch):
    """How many runs a streaming query makes of a table in several small files."""
    for _ in range(3):
        table.coalesce(1).write.mode("append").parquet(f"{scratch}/{name}.parquet")
    monkeypatch.setattr(runs, "new_run_dir", lambda spark, job: f"{scratch}/out")
    assert not query(spark, scratch).isEmpty()
    return len(RunLog(spark, f"{scratch}/out").runs())


def test_small_files_of_triples_share_a_micro_batch(spark, scratch, monkeypatch):
    triples = spark.createDataFrame([(1, 1, "a", "b", "knows", None)], "batch_id long, line_no int, source string, target string, edge string, extra string")
    assert _runs_for_small_files(runs.stream_graph_upsert, spark, triples, "kg_triples", scratch, monkeypatch) == 1


def _delivery(spark):
    row = (1, "a.txt", "site", "web", "en", b"Anna met Paris in London today.", "2024-01-01")
    table = spark.createDataFrame([row], "doc_id long, path string, site string, channel string, lang string, body binary, fetched_at string")
    return table.withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))


def test_small_files_of_mentions_share_a_micro_batch(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(runs, "load_lookups", lambda spark, folder: load_lookups(spark, sf001))
    assert _runs_for_small_files(runs.stream_mention_counts, spark, _delivery(spark), "corpus_docs", scratch, monkeypatch) == 1


def test_small_files_of_sentences_share_a_micro_batch(spark, scratch, monkeypatch):
    assert _runs_for_small_files(runs.stream_sentence_segmentation, spark, _delivery(spark), "corpus_docs", scratch, monkeypatch) == 1
