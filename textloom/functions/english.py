"""Column expressions for English sentence splitting, tokens, tags and mentions.

The rules are deliberately simple and explicit (they stand in for
pretrained models and never claim their accuracy):

- Words are maximal runs of characters other than tab, LF, VT, FF, CR and
  space. A word ends a sentence when it ends in . ? or ! followed by any
  closing quotes or brackets, unless its lower case is a known abbreviation.
  The last word always ends a sentence. A sentence is its words joined by
  one space.
- Tokens are runs of letters and digits, or any other single non-space
  character.
- A token's tag is the lexicon tag of its lower case; else CD for ASCII
  digits, NNP for an upper-case initial, NN for another letter-or-digit run,
  PUNCT otherwise.
- A mention is a maximal run of NNP tokens in one sentence; its label comes
  from the gazetteer by lower-cased name and defaults to ENTITY.

All of it is built from regular expressions and higher-order array
functions, evaluated per document inside one projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textloom.functions.arrays import let
from textloom.sources import lookups as lkp
from textloom.sources.lookups import Lookups

WORD = r"[^\t\n\x0B\f\r ]+"
SENTENCE_END = r"[.?!][\"')\]]*\z"
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\t\n\x0B\f\r ]"
ASCII_DIGITS = r"\A[0-9]+\z"
UPPER_INITIAL = r"\A\p{Lu}"
LETTER_OR_DIGIT_INITIAL = r"\A[\p{L}\p{N}]"

DEFAULT_LABEL = "ENTITY"

MENTION_TYPE = "array<struct<start_tok:int,end_tok:int,name:string,label:string>>"


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def english_sentences(text: Column, lk: Lookups) -> Column:
    """Array of sentences; empty when the text has no word (or is null).

    Each word that ends a sentence is followed by a line feed (which no word
    contains); joining with spaces and splitting at the line feeds yields
    the sentences, the trailing empty piece being dropped.
    """

    def cut(ws: Column) -> Column:
        last = F.size(ws) - 1

        def mark(w: Column, i: Column) -> Column:
            ends = (w.rlike(SENTENCE_END) & ~lkp.is_abbreviation(lk, F.lower(w))) | (i == last)
            return F.when(ends, F.concat(w, F.lit("\n"))).otherwise(w)

        pieces = F.split(F.array_join(F.transform(ws, mark), " "), "\n ?", -1)
        return F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0)))

    return F.coalesce(let(words(text), cut), F.array().cast("array<string>"))


def tokens(sentence: Column) -> Column:
    return F.regexp_extract_all(sentence, F.lit(TOKEN), 0)


def shape_tag(token: Column) -> Column:
    """The tag of a token that the lexicon does not have."""
    return (
        F.when(token.rlike(ASCII_DIGITS), F.lit("CD"))
        .when(token.rlike(UPPER_INITIAL), F.lit("NNP"))
        .when(token.rlike(LETTER_OR_DIGIT_INITIAL), F.lit("NN"))
        .otherwise(F.lit("PUNCT"))
    )


def tag(token: Column, lk: Lookups) -> Column:
    return F.coalesce(lkp.lexicon_tag(lk, F.lower(token)), shape_tag(token))


def tags(toks: Column, lk: Lookups) -> Column:
    return F.transform(toks, lambda t: tag(t, lk))


def mention_spans(toks: Column, pos: Column) -> Column:
    """Maximal runs of NNP as structs (start_tok, end_tok, name), in order."""

    def spans(flags: Column) -> Column:
        n = F.size(flags)

        def prev_flag(i: Column) -> Column:
            return F.element_at(flags, F.greatest(i, F.lit(1)))

        def next_flag(i: Column) -> Column:
            return F.element_at(flags, F.least(i + 2, n))

        starts = F.filter(
            F.transform(flags, lambda f, i: F.when(f & ((i == 0) | ~prev_flag(i)), i).otherwise(-1)),
            lambda i: i >= 0,
        )
        ends = F.filter(
            F.transform(flags, lambda f, i: F.when(f & ((i == n - 1) | ~next_flag(i)), i).otherwise(-1)),
            lambda i: i >= 0,
        )
        return F.zip_with(
            starts,
            ends,
            lambda s, e: F.struct(
                s.cast("int").alias("start_tok"),
                e.cast("int").alias("end_tok"),
                F.array_join(F.slice(toks, s + 1, e - s + 1), " ").alias("name"),
            ),
        )

    return let(F.transform(pos, lambda p: p == "NNP"), spans)


def label_of(name: Column, lk: Lookups) -> Column:
    return F.coalesce(lkp.gazetteer_label(lk, F.lower(name)), F.lit(DEFAULT_LABEL))


def agreement_of(name: Column, lk: Lookups) -> Column:
    """Gazetteer agreement (M, F, N, PL) of a name, null when unknown."""
    return lkp.gazetteer_agreement(lk, F.lower(name))


def labelled_mentions(toks: Column, pos: Column, lk: Lookups) -> Column:
    """Mentions as structs (start_tok, end_tok, name, label, agreement)."""
    return F.transform(
        mention_spans(toks, pos),
        lambda m: F.struct(
            m["start_tok"].alias("start_tok"),
            m["end_tok"].alias("end_tok"),
            m["name"].alias("name"),
            label_of(m["name"], lk).alias("label"),
            agreement_of(m["name"], lk).alias("agreement"),
        ),
    )


def annotated_sentences(text: Column, lk: Lookups) -> Column:
    """Per document: array of struct(sentence, tokens, tags, mentions).

    Built in stages so that each stage reads the previous stage's fields
    instead of recomputing them.
    """
    s1 = F.transform(english_sentences(text, lk), lambda s: F.struct(s.alias("sentence"), tokens(s).alias("tokens")))
    s2 = F.transform(
        s1,
        lambda s: F.struct(s["sentence"].alias("sentence"), s["tokens"].alias("tokens"), tags(s["tokens"], lk).alias("tags")),
    )
    return F.transform(
        s2,
        lambda s: F.struct(
            s["sentence"].alias("sentence"),
            s["tokens"].alias("tokens"),
            s["tags"].alias("tags"),
            labelled_mentions(s["tokens"], s["tags"], lk).alias("mentions"),
        ),
    )
