"""Reports on names and clusters, recounted in plain Python from the mentions and clusters themselves."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from textloom.plans import corpus, english, linking
from textloom.sources.tables import triples


@pytest.fixture(scope="module")
def mentions(spark, sf001):
    return english.chunk_entities(spark, sf001).select("doc_id", "name", "label").collect()


def test_top_and_unknown_names(spark, sf001, mentions):
    n, docs, spellings = Counter(), defaultdict(set), defaultdict(set)
    for m in mentions:
        key = m.label, m.name.lower()
        n[key] += 1
        docs[key].add(m.doc_id)
        spellings[key].add(m.name)
    want = set()
    for label in {label for label, _ in n}:
        ranked = sorted((-len(docs[k]), -n[k], k[1].encode(), k) for k in n if k[0] == label)[:20]
        want |= {(label, rank, k[1], len(docs[k]), n[k]) for rank, (*_, k) in enumerate(ranked, 1)}
    assert want and {tuple(r) for r in english.top_mentioned_names(spark, sf001).collect()} == want
    unknown = {(k[1], len(docs[k]), n[k], min(spellings[k])) for k in n if k[0] == "ENTITY" and len(docs[k]) >= 3}
    found = english.unknown_entity_names(spark, sf001).select("name_key", "n_docs", "n_mentions", "example").collect()
    assert {tuple(r) for r in found} == unknown


def test_mentions_by_site(spark, sf001, mentions):
    site = {r.doc_id: r.site for r in corpus.current_corpus(spark, sf001, ("site",)).select("doc_id", "site").collect()}
    groups = defaultdict(list)
    for m in mentions:
        groups[site[m.doc_id], m.label].append(m)
    want = {(*k, len(v), len({m.doc_id for m in v}), len({m.name.lower() for m in v})) for k, v in groups.items()}
    assert {tuple(r) for r in english.mentions_by_site(spark, sf001).collect()} == want


def test_graph_entities_in_text(spark, sf001, mentions):
    degree = Counter()
    for r in triples(spark, sf001).collect():
        header = r.line_no == 1 and ((r.source or "").removeprefix("﻿"), r.target, r.edge) == ("source", "target", "edge")
        if r.source is not None and r.target is not None and not header:
            degree.update((r.source, r.target))
    spellings, named = defaultdict(list), defaultdict(list)
    for name in degree:
        spellings[name.lower()].append(name)
    for m in mentions:
        named[m.name.lower()].append(m.doc_id)
    want = {(k, len(spellings[k]), sum(degree[v] for v in spellings[k]), len(d), len(set(d))) for k, d in named.items() if k in spellings}
    assert want and {tuple(r) for r in linking.graph_entities_in_text(spark, sf001).collect()} == want


def test_cluster_sizes(spark, sf001):
    clusters = defaultdict(list)
    for r in english.coreference_clusters(spark, sf001).select("doc_id", "n_members").collect():
        clusters[r.n_members].append(r.doc_id)
    want = {(n, len(d), len(set(d))) for n, d in clusters.items()}
    assert want and {tuple(r) for r in english.cluster_size_distribution(spark, sf001).collect()} == want
