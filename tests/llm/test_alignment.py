"""Token alignment against a plain union of overlapping tokens, over small made-up texts."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256
from itertools import product

from textloom.llm import alignment

TEXTS = [
    "The unbelievable reorganisation of 12,345 tokens", "The token is a token", "  two  spaces\n\n\tand tabs ", "Ünï cödé 漢字 😀😀 naïve",
    "<|endoftext|> </s> <s> are plain text", "a▁mark that reads as a space", None, "", " ", "x" * 5000, "the " * 3000, "The token is a token",
]


def _groups(ids, tokenizers):
    """Cut both sides wherever their bytes end together, token by token."""
    (a, b), ends = ids, ([], [])
    for side, table, end in zip(ids, (tokenizers.bytes_a, tokenizers.bytes_b), ends):
        for i in side:
            end.append((end[-1] if end else 0) + len(table[i]))
    common = sorted(set(ends[0]) & set(ends[1]))
    return [tuple([i for i, e in zip(side, end) if low < e <= high] for side, end in zip((a, b), ends)) for low, high in zip([0, *common], common)]


def test_alignment(spark):
    files = [open(os.path.join(os.environ["TOKENIZER_DIR"], f), "rb").read() for f in (alignment.BYTE_RANKS, alignment.PIECE_MODEL)]
    tokenizers = alignment.Tokenizers(*files)
    groups = [_groups(ids, tokenizers) for ids in tokenizers.encode(TEXTS)]
    assert not groups[5] and groups[4] and groups[8]
    links = [[p for a, b in g for p in product(a, b)] for g in groups]
    held = Counter(p for own in links for p in set(own))
    most = Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    documents = spark.createDataFrame([(i, t, "clash", 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, pair string, n_a int")
    found = {r.doc_id: r for r in alignment.align_tokens(documents.repartition(3)).collect()}
    assert len(found) == len(TEXTS)
    for i, (g, own) in enumerate(zip(groups, links)):
        r = found[i]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(own))
        assert (r.n_best, r.count_sum) == (sum(held[p] == most[p[0]] for p in own), sum(held[p] for p in own))
        assert r.groups_sha256 == (sha256(text.encode()).hexdigest() if g else "")
    assert alignment.align_tokens(documents.limit(0)).isEmpty()


def test_texts_aligned_together_or_alone_agree(spark):
    documents = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").coalesce(1)
    files = [open(os.path.join(os.environ["TOKENIZER_DIR"], f), "rb").read() for f in (alignment.BYTE_RANKS, alignment.PIECE_MODEL)]
    tokenizers = alignment.Tokenizers(*files)
    whole = alignment.align_texts(TEXTS, tokenizers)
    alone = [alignment.align_texts([t], tokenizers) for t in TEXTS]
    for name in (*alignment.COUNTS, "groups_sha256", "n_pairs"):
        assert list(whole[name]) == [x[name][0] for x in alone]
    assert alignment.align_tokens(documents).count() == len(TEXTS)


def test_written_rows_do_not_grow_with_the_number_of_texts(spark, monkeypatch):
    written = []
    monkeypatch.setattr(alignment, "keep", lambda df, job, real=alignment.keep: written.append(real(df, job)) or written[-1])
    documents = spark.createDataFrame([(i, f"the same few words {i % 3}") for i in range(300)], "doc_id long, text string").coalesce(1)
    assert alignment.align_tokens(documents).count() == 300
    sizes = [max(sum(len(v) for v in row if isinstance(v, list)) for row in table.collect()) for table in written]
    assert max(sizes) < 100
