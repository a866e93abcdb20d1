"""Queries against their reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from oracle import assert_same, duck
from textloom.plans import corpus, graph, runs
from textloom.plans.reference_sql import reference_sql

# query function -> name of its reference SQL
CASES = {
    "corpus_sentence_counts": (corpus.corpus_sentence_counts, "corpus_sentence_counts"),
    "sentence_table": (corpus.sentence_table, "current_corpus_sentences"),
    "drop_short_segments": (corpus.drop_short_segments, "current_corpus_sentences"),
    "normalize_lines": (corpus.normalize_lines, "normalize_lines"),
    "split_segments": (corpus.split_segments, "split_segments"),
    "sentences_per_document": (corpus.sentences_per_document, "sentences_per_document"),
    "sentence_length_by_language": (corpus.sentence_length_by_language, "sentence_length_by_language"),
    "repeated_sentences": (corpus.repeated_sentences, "repeated_sentences"),
    "terminator_counts": (corpus.terminator_counts, "terminator_counts"),
    "dropped_fragment_counts": (corpus.dropped_fragment_counts, "dropped_fragment_counts"),
    "site_sentence_volume": (corpus.site_sentence_volume, "site_sentence_volume"),
    "documents_without_sentences": (corpus.documents_without_sentences, "documents_without_sentences"),
    "corpus_delivery_audit": (runs.corpus_delivery_audit, "corpus_delivery_audit"),
    "upsert_current_documents": (runs.upsert_current_documents, "upsert_current_documents"),
    "corpus_sentence_files": (runs.corpus_sentence_files, "current_corpus_sentences"),
    "stream_sentence_segmentation": (runs.stream_sentence_segmentation, "current_corpus_sentences"),
    "build_multigraph": (graph.build_multigraph, "build_multigraph"),
    "vertex_degrees": (graph.vertex_degrees, "vertex_degrees"),
    "top_hub_vertices": (graph.top_hub_vertices, "top_hub_vertices"),
    "relation_type_counts": (graph.relation_type_counts, "relation_type_counts"),
    "parallel_edge_pairs": (graph.parallel_edge_pairs, "parallel_edge_pairs"),
    "self_loops": (graph.self_loops, "self_loops"),
    "triple_batch_quality": (graph.triple_batch_quality, "triple_batch_quality"),
    "graph_model_comparison": (graph.graph_model_comparison, "graph_model_comparison"),
    "late_batches": (graph.late_batches, "late_batches"),
    "graph_growth_by_batch": (graph.graph_growth_by_batch, "graph_growth_by_batch"),
    "relation_pairs_by_label": (graph.relation_pairs_by_label, "relation_pairs_by_label"),
    "triple_graph_full_refresh": (runs.triple_graph_full_refresh, "triple_graph_full_refresh"),
    "name_variant_groups": (graph.name_variant_groups, "name_variant_groups"),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = str(data_root / request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, folder, name):
    data_dir, con = folder
    fn, sql_name = CASES[name]
    assert_same(fn(spark, data_dir), con, reference_sql(sql_name))
