"""The English pipeline against a direct Python implementation of the same rules.

The Python version walks every English document of the current corpus word
by word and compares every candidate pair explicitly, with no shortcut; the
Spark version must give the same mentions, resolutions and clusters.
"""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest
import regex
from textloom.operators import mentions as mn
from textloom.plans.english import annotated_documents
from textloom.sources.lookups import load_lookups

CURRENT_ENGLISH = """
WITH ranked AS (
    SELECT doc_id, lang, body,
           row_number() OVER (PARTITION BY doc_id ORDER BY fetched_at DESC, body DESC NULLS LAST) AS rn
    FROM read_parquet('{path}')
)
SELECT doc_id, body FROM ranked
WHERE rn = 1 AND body IS NOT NULL AND try(decode(body)) IS NOT NULL AND lower(trim(lang)) = 'en'
"""


def python_documents(data_dir: str):
    con = duckdb.connect()
    rows = con.execute(CURRENT_ENGLISH.format(path=Path(data_dir) / "corpus_docs.parquet")).fetchall()
    return [(d, bytes(b).decode("utf-8")) for d, b in rows]


def python_pipeline(docs, lk):
    end = regex.compile(r"[.?!][\"')\]]*$")
    mentions, resolutions, clusters = [], [], []
    for doc_id, text in docs:
        words = regex.findall(r"[^\t\n\x0b\x0c\r ]+", text)
        sents, cur = [], []
        for i, w in enumerate(words):
            cur.append(w)
            if (end.search(w) and w.lower() not in lk.abbreviations) or i == len(words) - 1:
                sents.append(" ".join(cur))
                cur = []
        doc_mentions, pronouns = [], []
        for s_id, s in enumerate(sents):
            toks = regex.findall(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\t\n\x0b\x0c\r ]", s)
            tags = []
            for t in toks:
                if t.lower() in lk.lexicon:
                    tags.append(lk.lexicon[t.lower()])
                elif regex.fullmatch(r"[0-9]+", t):
                    tags.append("CD")
                elif regex.match(r"\p{Lu}", t):
                    tags.append("NNP")
                elif regex.match(r"[\p{L}\p{N}]", t):
                    tags.append("NN")
                else:
                    tags.append("PUNCT")
            i = 0
            while i < len(toks):
                if tags[i] == "NNP":
                    j = i
                    while j + 1 < len(toks) and tags[j + 1] == "NNP":
                        j += 1
                    name = " ".join(toks[i : j + 1])
                    doc_mentions.append((s_id, i, j, name, lk.gazetteer_agreement.get(name.lower())))
                    mentions.append((doc_id, s_id, i, j, name, lk.gazetteer_label.get(name.lower(), "ENTITY")))
                    i = j + 1
                else:
                    i += 1
            for t_id, t in enumerate(toks):
                if t.lower() in lk.pronouns:
                    pronouns.append((s_id, t_id, t, lk.pronouns[t.lower()]))
        members = {}
        for s_id, start, _, name, _ in doc_mentions:
            members.setdefault(name.lower(), []).append((s_id, start, name))
        for s_id, t_id, t, agr in pronouns:
            cands = [m for m in doc_mentions if s_id - 3 <= m[0] <= s_id and (m[0] < s_id or m[2] < t_id)]
            cands.sort(key=lambda m: (s_id - m[0], m[1]))
            by_distance = cands[0][3] if cands else None
            allowed = [m for m in cands if m[4] is None or m[4] == agr]
            by_agreement = allowed[0][3] if allowed else None
            resolutions.append((doc_id, s_id, t_id, t, by_distance, by_agreement))
            if by_agreement is not None:
                members[by_agreement.lower()].append((s_id, t_id, t))
        groups = sorted((sorted(v), k) for k, v in members.items() if len(v) >= 2)
        for cluster_id, (ms, key) in enumerate(groups):
            clusters.append((doc_id, cluster_id, key, len(ms), tuple(ms)))
    return mentions, resolutions, clusters


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def both(request, spark, data_root):
    data_dir = str(data_root / request.param)
    lk = load_lookups(spark, data_dir)
    ann = annotated_documents(spark, data_dir, lk=lk).cache()
    return ann, lk, python_pipeline(python_documents(data_dir), lk)


def test_mentions_match(both):
    ann, _, (mentions, _, _) = both
    got = sorted(tuple(r) for r in mn.chunk_entities(ann).collect())
    assert got == sorted(mentions)
