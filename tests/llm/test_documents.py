"""Operators on documents against brute force over small made-up texts, odd rows included."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from textloom.llm import fertility, leaks, licences, mixing, passages, perplexity, simhash, suffixtree

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, word string, fingerprint string, n long"


def _prose(rnd: random.Random, n: int) -> str:
    """Made-up words; the first few are frequent."""
    return " ".join(f"w{int(rnd.paretovariate(0.6)) % 5000}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(5)
    texts = [_prose(rnd, rnd.choice([3, 30, 90, 200])) for _ in range(60)]
    passage = _prose(rnd, 70)
    texts += [f"{_prose(rnd, 20)} {passage} {_prose(rnd, i)}" for i in range(6)]
    texts += [passage[: len(passage) // 2], texts[5], texts[5], texts[9] + " more", "same line again " * 40, "x " * 120, _prose(rnd, 20_000)]
    texts += [None, "", " \n\t ", "one", "Ünï cödé", "Licensed under the Apache License, Version 2.0. CC-BY and cc by."]
    return [(i, t, "en" if i % 3 else None, None if i % 7 == 0 else f"s{i % 3}", 0, "clash", "clash", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _components(ids, linked):
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


@pytest.mark.parametrize("node_rows", [20_000, 5])
def test_near_duplicates(spark, documents, rows, nothing, monkeypatch, node_rows):
    monkeypatch.setattr(simhash, "NODE_ROWS", node_rows)
    prints = {r[0]: simhash.fingerprint(r[1], 3) for r in rows}
    want = _components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(documents).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert simhash.drop_near_duplicates(documents).count() == len(set(want.values()))
    assert simhash.near_duplicates(nothing).isEmpty()


@pytest.mark.parametrize("node_rows", [20_000, 20])
def test_close_fingerprints_all_link(spark, monkeypatch, node_rows):
    monkeypatch.setattr(simhash, "NODE_ROWS", node_rows)
    rnd = random.Random(2)
    prints = [rnd.getrandbits(64) for _ in range(20)]
    prints = list({p ^ sum(1 << b for b in rnd.sample(range(64), rnd.randrange(5))) for p in prints for _ in range(15)})
    signed = [(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)]
    links = simhash.near_links(spark.createDataFrame(signed, "id long, fingerprint long"), 2)
    found = {(r.node, r.other) for r in links.collect()}
    ids = range(len(prints))
    want = _components(ids, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert _components(ids, lambda a, b: (a, b) in found or (b, a) in found) == want


def test_repeated_passages(documents, rows, nothing):
    seen, want = set(), {}
    for doc_id, text, *_ in rows:
        words = re.findall(passages.WORD, text or "")
        marked = set()
        for i in range(len(words) - 49):
            run = tuple(words[i : i + 50])
            marked |= set(range(i, i + 50)) if run in seen else set()
            seen.add(run)
        if marked:
            want[doc_id] = marked
    found = passages.repeated_passages(documents).collect()
    assert {r.doc_id: {i for s in r.spans for i in range(s.start, s.end)} for r in found} == want
    cut = {r.doc_id: r.text for r in passages.drop_repeated_passages(documents).collect()}
    for doc_id, text, *_ in rows:
        left = [w for i, w in enumerate(re.findall(passages.WORD, text or "")) if i not in want.get(doc_id, ())]
        assert (cut[doc_id] or "").split() == (text or "").split() if doc_id not in want else cut.get(doc_id, "").split() == left
    assert passages.repeated_passages(nothing).isEmpty()


def test_first_of_repeated_rows_stays_whole(spark):
    text = " ".join(f"w{i}" for i in range(60))
    documents = spark.createDataFrame([(1, text), (1, text), (2, "short"), (2, "short")], "doc_id long, text string")
    assert [(r.doc_id, [tuple(s) for s in r.spans], r.source_ids) for r in passages.repeated_passages(documents).collect()] == [(1, [(0, 60)], [1])]
    assert sorted(map(tuple, passages.drop_repeated_passages(documents).collect())) == [(1, text), (2, "short"), (2, "short")]


def test_text_scores(documents, rows, nothing):
    held = {r[0] for r in rows if r[0] % 4 == 0}
    tokens = {r[0]: [*(r[1] or "").encode().lower().split(), b""] for r in rows}
    counts = Counter(w for i, t in tokens.items() if i not in held for w in t)
    total, room = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    for r in suffixtree.score_texts(documents, F.col("doc_id") % 4 == 0).collect():
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id in held, len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / room) for w in own))
        assert r.score < 0
    assert suffixtree.score_texts(nothing, F.lit(False)).isEmpty()


def test_suffix_tree_predicts_held_out_text_better(spark):
    rnd = random.Random(3)
    after = {"a": "bbbc", "b": "ccda", "c": "aaab", "d": "abcd"}
    texts = []
    for i in range(200):
        words = ["a"]
        for _ in range(50):
            words.append(rnd.choice(after[words[-1]]))
        texts.append((i, " ".join(words)))
    scores = suffixtree.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") % 5 == 1)
    gain = scores.where("held_out").agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()[0]
    assert gain > 0.1


def test_pairs_score_alike_whether_loaded_or_joined(spark, documents, monkeypatch):
    def scores():
        return {r.doc_id: r.score for r in suffixtree.score_texts(documents, F.col("doc_id") % 4 == 0, depth=1).collect()}

    loaded = scores()
    monkeypatch.setattr(suffixtree, "LOADED_SHARE", 1.0)
    assert scores() == pytest.approx(loaded)


def test_longer_runs_score_alike_whether_loaded_or_joined(spark, monkeypatch):
    """What follows a pair of words depends on both of them."""
    rnd = random.Random(5)
    texts = []
    for i in range(150):
        words = ["w0", "w1"]
        for _ in range(60):
            at = int(words[-1][1:]) * 3 + int(words[-2][1:]) * 5
            words.append(f"w{at % 11 if rnd.random() < 0.9 else rnd.randrange(11)}")
        texts.append((i, " ".join(words)))
    frame = spark.createDataFrame(texts, "doc_id long, text string")

    def scores(depth):
        return {r.doc_id: r.score for r in suffixtree.score_texts(frame, F.col("doc_id") % 5 == 1, depth=depth).collect()}

    loaded = scores(3)
    assert sum(scores(2).values()) > sum(scores(1).values()) + 1000
    monkeypatch.setattr(suffixtree, "LOADED_SHARE", 1.0)
    assert scores(3) == pytest.approx(loaded)


def test_more_text_predicts_better(spark, monkeypatch):
    """Each word has a usual next word among thousands, so every pair is rare."""
    monkeypatch.setattr(suffixtree, "LOADED_SHARE", 1e-3)
    rnd = random.Random(4)
    texts = []
    for i in range(800):
        at, words = rnd.randrange(3000), []
        for _ in range(100):
            words.append(f"w{at}")
            at = (at * 7 + 1) % 3000 if rnd.random() < 0.8 else rnd.randrange(3000)
        texts.append((i, " ".join(words)))
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    gains = []
    for n in (200, 800):
        scores = suffixtree.score_texts(frame.where(F.col("doc_id") < n), F.col("doc_id") % 5 == 1)
        gains.append(scores.where("held_out").agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()[0])
    assert gains[1] > gains[0] + 0.3 and gains[0] > 0


def test_licences(documents, rows, nothing):
    for r in licences.scan_licences(documents).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), rows[r.doc_id][1] or ""))
        places = sorted((i, label) for p, label in licences.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split())
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({p[1] for p in places}))
        assert ("apache-2.0" in r.labels) == ("apache" in r.base_labels)
    assert licences.scan_licences(nothing).isEmpty()


def test_notices_that_stand_often_or_together_are_all_found(spark):
    apache, mit = "Licensed under the Apache License, Version 2.0.", licences.NOTICES[6][1]
    texts = [f"{apache} some code " * 12, f"{mit} {mit} and {apache}", "apache license " * 12]
    found = {r.doc_id: (r.labels, r.score) for r in licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {0: ("apache,apache-2.0", 1.0), 1: ("apache,apache-2.0,mit", 1.0), 2: ("apache", 0.0)}


def test_short_names_of_licences(spark):
    texts = ["BSD 3-Clause License", "// SPDX-License-Identifier: GPL-3.0-only", "SPDX-License-Identifier: MIT", "license to the public", "license", None]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in found} == {0: "bsd-3-clause", 1: "gpl-3.0", 2: "mit", 3: "", 4: "", 5: ""}


def test_notices_are_found_wherever_their_key_phrase_stands(spark):
    """Every wording, whole and cut to its key phrase, in texts whose rare and common words differ."""
    wordings = licences._wordings()
    texts = [" ".join(part) for _, text, key in wordings for part in (text, key, ["so"] * 30 + text + key, key[:-1] + ["x"])]
    for more in ([], ["license public the of"] * 90 + ["by 4 0 2 3 general"] * 50):
        found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts + more)), "doc_id long, text string"))
        for r in found.where(F.col("doc_id") < len(texts)).collect():
            words = texts[r.doc_id].split()
            want = {label for label, _, key in wordings if any(words[i : i + len(key)] == key for i in range(len(words)))}
            assert r.labels == ",".join(sorted(want))


def test_tokenizer_rules(documents, rows, nothing):
    for r in fertility.quality_rules(documents).collect():
        text = rows[r.doc_id][1] or ""
        words = re.findall(passages.WORD, text)
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (r.kept and r.base_failed)
    assert fertility.quality_rules(nothing).isEmpty()


def test_leaks_with_other_parameters(spark, nothing):
    question = "A train leaves Oslo at 9 and runs 80 km towards Bergen while another one crosses the long bridge near Oslo after 9 minutes"
    benchmark = spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id long, text string")
    other = question.replace("Oslo", "Lima").replace("9", "7").replace("80 km", "55 miles")
    texts = [question, f"Look here. {other} and so on", other.replace("near Lima", "near Cusco").replace("after 7", "after 6"), "nothing of that kind " * 9, None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.item_id, r.changed) for r in leaks.find_leaks(documents, benchmark).collect()} == {(0, 1, False), (1, 1, True), (2, 1, True)}
    assert {r.doc_id for r in leaks.drop_leaks(documents, benchmark).collect()} == {3, 4, 5}
    assert leaks.find_leaks(nothing, benchmark).isEmpty() and leaks.find_leaks(documents, benchmark.limit(0)).isEmpty()


def test_leaks_need_a_stretch_with_consistent_values(spark):
    question = "From Oslo 9 boats leave for the islands and 9 more follow from Oslo before 9 in the morning when the wind"
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    texts = [question.replace("9", "4"), question.replace("9 boats", "4 boats").replace("9 more", "5 more").replace("before 9", "before 6")]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [(r.doc_id, r.changed) for r in leaks.find_leaks(documents, benchmark).collect()] == [(0, True)]


def test_leaks_with_names_of_other_lengths(spark):
    question = "At noon John Smith gives 12 coins to the old baker and then John Smith walks home with 7 loaves under his arm"
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    texts = [question, question.replace("John Smith", "Maria"), question.replace("John Smith", "Juan Carlos Ruiz").replace("12", "30"), question[8:85], question.replace("John Smith", "she")]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.changed) for r in leaks.find_leaks(documents, benchmark).collect()} == {(0, False), (1, True), (2, True), (3, False)}


def test_leaks_with_values_that_coincide_or_differ_once(spark):
    question = "Mary puts 3 apples and 5 pears into the old basket and then carries it slowly down to the market by the river where her brother waits until 9"
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    texts = [question.replace("3", "4").replace("5", "4"), f"{question} and 3 more".replace("9", "5"), question.replace("old", "new").replace("carries", "takes").replace("market", "shop").replace("where", "as")]
    texts.append(f"{question} so that 3 are left".replace("3 apples", "9 apples"))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in leaks.find_leaks(documents, benchmark).collect()} == {0, 1, 3}


def test_leaks_of_short_items_and_of_items_full_of_values(spark):
    items = ["Sort 12 30 4 7 2 17 9 3 6 11 8 25 40 13", "Who Wrote The Old Man And The Sea In Which Year", "What is 7 times 8?", "Name the largest moon of Saturn"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [f"they asked {item} and went on" for item in items] + ["Sort 13 31 5 8 3 18 1 4 7 12 9 26 41 14", "What is 7 times nothing"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(documents, benchmark).collect()} == {(i, i) for i in range(4)}


def test_mixing(spark, nothing):
    rows = [(i, "word " * (i % 9), "big" if i % 10 else f"small{i % 30}") for i in range(3000)] + [(9999, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    read = mixing.mix_sources(documents, max_repeats=3, block_tokens=2000).toPandas()
    assert set(read.doc_id) == {r[0] for r in rows} and read.groupby(["doc_id", "repeat"]).size().max() == 1
    tokens = read.groupby("source", dropna=False).agg(n=("n_tokens", "sum"), weight=("weight", "first"))
    assert ((tokens.n / tokens.n.sum() - tokens.weight).abs() < 0.01).all() and read.repeat.max() <= 2
    blocks = read.groupby("block").n_tokens.sum()
    assert blocks.max() < 1.3 * blocks.mean()
    assert mixing.mix_sources(nothing).isEmpty()


def test_quality(spark, nothing):
    rnd = random.Random(7)
    texts = [(i, _prose(rnd, 80) + (" vile rotten" * 4 if i % 5 == 0 else ""), "en") for i in range(600)] + [(1000, None, None), (1001, "", "en")]
    documents = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    judged = {r.doc_id: r.accepted for r in perplexity.classify_quality(documents, labels).collect()}
    unseen = range(400, 600)
    assert sum(judged[i] for i in unseen if i % 5) > 0.95 * 160 and not any(judged[i] for i in unseen if i % 5 == 0)
    assert judged[1000] and judged[1001]
    assert perplexity.classify_quality(nothing, labels).isEmpty()
    assert perplexity.drop_poor_documents(documents, labels.limit(0)).count() == len(texts)


def test_limits_come_from_all_labelled_documents_that_did_not_train(spark):
    rnd = random.Random(8)
    texts = [(i, _prose(rnd, 40) + " vile rotten" * 8 * (i % 50 == 0), "de" if i % 10 == 1 else "en") for i in range(1500)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, int(i % 50 == 0)) for i in range(1500)], "doc_id long, quality int, toxic int")
    folds = perplexity.label_folds(labels, 40)
    trained, held = ({r.doc_id for r in f.collect()} for f in folds)
    assert not trained & held and trained | held == set(range(1500)) and len(trained) < 80
    judged = perplexity.classify_quality(documents, labels, max_rows=40).collect()
    assert len(judged) == 1500 and not any(r.accepted for r in judged if r.doc_id % 50 == 0)
    for lang in ("de", "en"):
        accepted = [r.accepted for r in judged if r.lang == lang and r.doc_id in held]
        assert sum(accepted) >= 0.97 * len(accepted)


def test_text_unlike_all_trusted_text_is_rejected(spark):
    rnd = random.Random(9)
    texts = [(i, _prose(rnd, 60), "en") for i in range(400)] + [(1000, "Q#7 zX-9 " * 30, "en")]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(400)], "doc_id long, quality int, toxic int")
    judged = {r.doc_id: r.accepted for r in perplexity.classify_quality(spark.createDataFrame(texts, "doc_id long, text string, lang string"), labels).collect()}
    assert not judged[1000] and sum(judged.values()) > 390


def test_kept_documents_have_all_their_columns(spark):
    rnd = random.Random(10)
    rows = [(i, _prose(rnd, 40), "en", [i], "a", "b") for i in range(100)]
    schema = "doc_id long, text string, lang string, row array<long>, found string, accepted string"
    labels = spark.createDataFrame([(i, 1, 0) for i in range(100)], "doc_id long, quality int, toxic int")
    documents = spark.createDataFrame(rows, schema)
    kept = perplexity.drop_poor_documents(documents, labels)
    assert kept.schema == documents.schema and {tuple(r) for r in map(lambda r: (r.doc_id, r.text, r.found, r.row[0]), kept.collect())} <= {(i, t, "a", i) for i, t, *_ in rows}


def test_rows_that_share_an_id_or_name_a_column_like_the_operator_are_kept(spark):
    text = " ".join(f"w{i}" for i in range(60))
    documents = spark.createDataFrame([(1, text, "a", "x"), (2, text, "b", "y"), (2, "quite another text that stands alone", "c", "z")], "doc_id long, text string, row string, _row string")
    assert {r.row for r in simhash.drop_near_duplicates(documents).collect()} == {"a", "b", "c"}
    assert {(r.row, r._row) for r in passages.drop_repeated_passages(documents).collect()} == {("a", "x"), ("c", "z")}


def test_items_of_a_few_words_are_no_evidence(spark):
    benchmark = spark.createDataFrame([(1, "Why?"), (2, "And so on")], "item_id long, text string")
    documents = spark.createDataFrame([(i, f"why they ask {i} and so on") for i in range(5)], "doc_id long, text string")
    assert leaks.drop_leaks(documents, benchmark).count() == 5


def test_suffixes_have_one_length_but_at_the_end_of_a_text(spark):
    text = " ".join(f"w{i * i % 997}" for i in range(3000))
    suffixes = passages._suffix_table(spark.createDataFrame([(1, 0, text)], "doc_id long, row long, text string"), 50).collect()
    assert len(suffixes) > 50 and {s.length for s in suffixes if s.position <= 2950} == {50}
    assert all(s.position + s.length == 3000 for s in suffixes if s.position > 2950)
