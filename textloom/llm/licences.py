"""Licence notices in documents, found through a positional index of rare words.

How many documents hold each word of the notices' key phrases is counted first.
The index then lists each notice under the rarest word of its key phrase, with the
place of the second rarest. Only the rare words of a document are looked up. A
notice is a candidate where the second word stands at the right distance, and
counts if its whole key phrase is there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a licence by themselves, and its label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Wordings of common notices: label, text, and the key phrase within it that must be present.
NOTICES = [
    ("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl", "redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation", "gnu lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license as published by the free software foundation", "gnu affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "obtaining a copy of this software"),
    ("mit", "released under the mit license", "mit license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-nd-4.0", "licensed under cc by nd 4 0", "cc by nd 4 0"),
    ("bsd-3-clause", "bsd 3 clause license", "bsd 3 clause license"),
    ("bsd-2-clause", "bsd 2 clause license", "bsd 2 clause license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
]
#: Short names that follow "SPDX-License-Identifier:" in source files, as words, and their labels.
IDENTIFIERS = {
    "gpl 2 0": "gpl-2.0", "gpl 3 0": "gpl-3.0", "lgpl 2 1": "lgpl", "lgpl 3 0": "lgpl", "agpl 3 0": "agpl", "apache 2 0": "apache-2.0", "mit": "mit", "isc": "isc",
    "bsd 2 clause": "bsd-2-clause", "bsd 3 clause": "bsd-3-clause", "mpl 2 0": "mpl-2.0", "cc by 4 0": "cc-by-4.0", "unlicense": "unlicense",
}


def _wordings() -> list[tuple[str, list[str], list[str]]]:
    """Label, words and key phrase of all that is searched for; the phrases of ``PHRASES`` come first."""
    phrases = [(label, phrase, phrase) for phrase, label in PHRASES.items()]
    identifiers = [(label, f"spdx license identifier {name}", f"license identifier {name}") for name, label in IDENTIFIERS.items()]
    return [(label, text.split(), key.split()) for label, text, key in phrases + NOTICES + identifiers]


def _strings(rows: list[list[str]]) -> Column:
    return F.array(*(F.array(*map(F.lit, row)) for row in rows))


def _rare_words(words: DataFrame, keys: list[list[str]]) -> dict[str, list[tuple[int, int, str, int]]]:
    """The index: under each notice's rarest key word its number, that word's place in the key phrase, the second rarest, and how far behind this stands.

    Rarity is the number of documents with a word. Only the words of the key phrases are counted, so the result is small.
    """
    vocabulary = sorted({word for key in keys for word in key})
    held = words.select(F.explode(F.array_distinct(F.filter("words", lambda w: w.isin(vocabulary)))).alias("word"))
    holding = dict(held.groupBy("word").count().toLocalIterator())
    index: dict[str, list[tuple[int, int, str, int]]] = {}
    for notice, key in enumerate(keys):
        first, second = sorted(range(len(key)), key=lambda i: (holding.get(key[i], 0), i))[:2]
        index.setdefault(key[first], []).append((notice, first, key[second], second - first))
    return index


def scan_licences(documents: DataFrame) -> DataFrame:
    """Find licence phrases and notices in every whole text.

    ``documents`` needs doc_id and text. Words are runs of digits, letters and
    characters beyond ASCII, with A-Z in lower case. Returns per row: doc_id,
    n_words, n_base (places where a phrase of ``PHRASES`` stands), first_word
    and last_word (the first and last of them, in words from 0, or null),
    base_labels, labels (with those of notices; sorted, distinct and joined by commas), and score
    (share of the best notice's words that stand in their places; 0 without one).
    A null text is empty. Repeated rows are each scanned.
    """
    wordings = _wordings()
    split = F.filter(F.split(F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER), BETWEEN_WORDS), lambda w: w != "")
    words = documents.select("doc_id", split.alias("words"))
    index = _rare_words(words, [key for _, _, key in wordings])
    postings = F.create_map(*(c for word, rows in index.items() for c in (F.lit(word), F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip(("notice", "at", "second", "gap"), row))) for row in rows)))))
    keys, texts = _strings([key for _, _, key in wordings]), _strings([text for _, text, _ in wordings])
    offsets = F.array(*(F.lit(next(i for i in range(len(text)) if text[i : i + len(key)] == key)) for _, text, key in wordings))

    def candidates(hit: Column) -> Column:
        near = F.filter(F.element_at(postings, hit["word"]), lambda p: F.get("words", hit["place"] + p["gap"]) == p["second"])
        return F.transform(near, lambda p: F.struct(p["notice"].alias("notice"), (hit["place"] - p["at"]).alias("start")))

    def verified(c: Column) -> Column:
        key = F.get(keys, c["notice"])
        return (c["start"] >= 0) & (F.slice("words", F.greatest(c["start"], F.lit(0)) + 1, F.size(key)) == key)

    def share(c: Column) -> Column:
        text, start = F.get(texts, c["notice"]), c["start"] - F.get(offsets, c["notice"])
        return F.size(F.filter(F.transform(text, lambda w, i: F.get("words", start + i) == w), lambda same: same)) / F.size(text)

    hits = F.filter(F.transform("words", lambda w, i: F.when(w.isin(list(index)), F.struct(i.alias("place"), w.alias("word")))), lambda hit: hit.isNotNull())
    found = words.select("doc_id", "words", F.filter(F.flatten(F.transform(hits, candidates)), verified).alias("found"))
    base = F.filter("found", lambda c: c["notice"] < len(PHRASES))
    scores = F.transform(F.filter("found", lambda c: c["notice"] >= len(PHRASES)), share)
    found = found.select("doc_id", F.size("words").cast("long").alias("n_words"), "found", base.alias("base"), F.coalesce(F.array_max(scores), F.lit(0.0)).alias("score"))
    names = F.array(*(F.lit(label) for label, _, _ in wordings))

    def labels(column: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(column, lambda c: F.get(names, c["notice"])))), ",")

    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min("base.start").cast("long").alias("first_word"), F.array_max("base.start").cast("long").alias("last_word"),
        labels("base").alias("base_labels"), labels("found").alias("labels"), "score",
    )
