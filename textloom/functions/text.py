"""Column expressions for cleaning text and cutting it into sentences.

Everything here is a built-in Spark expression (regular expressions and
higher-order array functions), so a whole document is segmented inside one
projection with no shuffle and no Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of lines and sentences: tab to CR,
# U+001C to U+0020, U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029,
# U+202F, U+205F and U+3000.
WHITESPACE = (
    r"[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same characters one by one.
WHITESPACE_CHARS = "".join(c for c in map(chr, range(0x3001)) if re.fullmatch(r"\s", c))

# A line ends at CRLF, a bare CR or a bare LF.
LINE_BREAK = r"\r\n|\r|\n"

# Characters that end a sentence by default: fullwidth question mark,
# fullwidth exclamation mark, ideographic full stop, horizontal ellipsis and
# ASCII full stop. ASCII ? and ! are deliberately not among them.
DEFAULT_TERMINATORS = "？！。…."

# A terminated piece is kept when it has at least this many code points,
# counted before stripping and including its terminator.
DEFAULT_MIN_CHARS = 5

IDEOGRAPHIC_SPACE = "\u3000"
BOM = "\ufeff"

_CLASS_SPECIAL = set("\\]^-[&")


def char_class(chars: str) -> str:
    """A regular-expression character class body matching any of ``chars``."""
    return "".join("\\" + c if c in _CLASS_SPECIAL else c for c in chars)


def segment_pattern(terminators: str = DEFAULT_TERMINATORS) -> str:
    """Pattern whose matches are the pieces of a text cut after each terminator.

    A piece is a run of non-terminators ended by one terminator, or the final
    run of non-terminators (the unterminated tail). Each terminator ends its
    own piece, so a run of them yields one-character pieces.
    """
    cls = char_class(terminators)
    return f"[^{cls}]*[{cls}]|[^{cls}]+"


def terminated_pattern(terminators: str = DEFAULT_TERMINATORS) -> str:
    """Pattern for a piece that ends in a terminator."""
    return f"[{char_class(terminators)}]\\z"


def strip_ws(c: Column) -> Column:
    """Remove white space (as in ``WHITESPACE``) from both ends of a string."""
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def is_blank(c: Column) -> Column:
    """True when a string is empty or only white space."""
    return c.rlike(rf"\A{WHITESPACE}*\z")


def normalize_lang(c: Column) -> Column:
    """Declared language trimmed of spaces and lower-cased; null stays null."""
    return F.lower(F.trim(c))


def decode_utf8(body: Column) -> Column:
    """Bytes as a string, unchanged (a BOM stays as U+FEFF)."""
    return body.cast("string")


def valid_utf8(body: Column) -> Column:
    """True when the bytes are valid UTF-8, null for a null body."""
    return F.is_valid_utf8(body.cast("string"))


def normalized_lines(text: Column) -> Column:
    """All lines of a text: U+3000 becomes a space, split at CRLF/CR/LF, stripped.

    Empty lines are kept, so positions in the array are line numbers. The
    empty text is one empty line and a trailing break gives a final empty line.
    """
    spaced = F.translate(text, IDEOGRAPHIC_SPACE, " ")
    return F.transform(F.split(spaced, LINE_BREAK, -1), strip_ws)


def glued_text(text: Column) -> Column:
    """Non-blank normalized lines concatenated with no separator."""
    return F.array_join(F.filter(normalized_lines(text), lambda line: line != ""), "")


def segments(text: Column, terminators: str = DEFAULT_TERMINATORS) -> Column:
    """Array of pieces of the glued text, before any length test or stripping."""
    return F.regexp_extract_all(glued_text(text), F.lit(segment_pattern(terminators)), 0)


def is_terminated(piece: Column, terminators: str = DEFAULT_TERMINATORS) -> Column:
    return piece.rlike(terminated_pattern(terminators))


def keep_piece(piece: Column, terminators: str, min_chars: int) -> Column:
    """A piece survives if it is the tail or long enough before stripping."""
    return ~is_terminated(piece, terminators) | (F.length(piece) >= min_chars)


def sentences(
    text: Column,
    terminators: str = DEFAULT_TERMINATORS,
    min_chars: int = DEFAULT_MIN_CHARS,
) -> Column:
    """Array of sentences of a text, in order; empty for null or blank text."""
    kept = F.filter(segments(text, terminators), lambda p: keep_piece(p, terminators, min_chars))
    return F.coalesce(F.transform(kept, strip_ws), F.array().cast("array<string>"))
