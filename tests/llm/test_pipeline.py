"""The whole pipeline over the smallest test tables."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_orders_what_its_stages_keep(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    order = corpus_pipeline.run(spark, sf001)
    ids = {r.doc_id for r in order.select("doc_id").collect()}
    given = {r.doc_id for r in documents.select("doc_id").collect()}
    assert ids < given and len(ids) > len(given) / 2
    assert order.groupBy("doc_id", "repeat").count().where("count > 1").isEmpty()
