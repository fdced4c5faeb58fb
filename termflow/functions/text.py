"""Column expressions for text: tokenizers, field access and strict number parsing.

Everything here returns a ``Column`` built from Spark's native string
functions, so it runs inside whole-stage code generation on the executors and
works the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five characters that separate words in the whitespace tokenizer:
# space, tab, line feed, carriage return and form feed.  No-break space and
# other Unicode spaces are ordinary word characters.
WHITESPACE_CHARS = " \t\n\r\f"
WORD_PATTERN = r"[^ \t\n\r\f]+"

# A 32-bit integer written as an optional sign and ASCII decimal digits.
STRICT_INT_PATTERN = r"\A[+-]?[0-9]+\z"
# Delimited-table integers: optional minus, digits, optionally a dot and
# digits whose integer part is taken.
TABLE_INT_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
# The marker for a missing value in delimited text tables.
TABLE_NULL_MARKER = "\\N"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_regex(literal: str) -> str:
    """Java-regex pattern matching ``literal`` exactly."""
    if "\\E" in literal:
        return "".join("\\" + ch if not ch.isalnum() else ch for ch in literal)
    return "\\Q" + literal + "\\E"


def split_keep_empty(c: Column | str, delimiter: str = " ") -> Column:
    """Split at every ``delimiter``, keeping leading and inner empty pieces.

    Trailing empty pieces are dropped, an empty string gives one empty piece
    and a string made only of delimiters gives an empty array: the rules of
    ``java.lang.String.split`` for a literal delimiter.
    """
    s = _col(c)
    d = quote_regex(delimiter)
    trimmed = F.regexp_replace(s, F.lit(f"(?:{d})+\\z"), F.lit(""))
    return (
        F.when(s.isNull(), F.lit(None).cast("array<string>"))
        .when(s == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, d, -1))
    )


def whitespace_tokens(c: Column | str) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and FF."""
    return F.regexp_extract_all(_col(c), F.lit(WORD_PATTERN), 0)


def field(c: Column | str, index: int, delimiter: str = " ") -> Column:
    """Piece ``index`` (from 0) of :func:`split_keep_empty`, null if absent."""
    return F.get(split_keep_empty(c, delimiter), index)


def first_field(c: Column | str, delimiter: str = " ") -> Column:
    """Text before the first ``delimiter``, or the whole string without one."""
    return F.substring_index(_col(c), delimiter, 1)


def parse_int_strict(c: Column | str) -> Column:
    """32-bit integer from an optional sign and decimal digits; else null."""
    s = _col(c)
    return F.when(s.rlike(STRICT_INT_PATTERN), s.try_cast("int"))


def parse_int_table(c: Column | str) -> Column:
    """32-bit integer by the delimited-table rules; else null.

    Digits followed by a dot and digits read as their integer part; a sign
    other than a leading minus, spaces, ``\\N`` and out-of-range values are null.
    """
    s = _col(c)
    whole = F.regexp_extract(s, r"\A(-?[0-9]+)", 1)
    return F.when(s.rlike(TABLE_INT_PATTERN), whole.try_cast("int"))


def table_text(c: Column | str) -> Column:
    """A delimited-table string field: ``\\N`` reads as null, all else unchanged."""
    s = _col(c)
    return F.when(s != F.lit(TABLE_NULL_MARKER), s)


def utf8_text(body: Column | str) -> Column:
    """Decode a binary payload as UTF-8; null when it is not valid UTF-8."""
    raw = _col(body).cast("string")
    return F.when(F.is_valid_utf8(raw), raw)


def is_utf8(body: Column | str) -> Column:
    """True when a binary payload is valid UTF-8."""
    return F.is_valid_utf8(_col(body).cast("string"))


def text_or_null_word(c: Column | str) -> Column:
    """Render any value as text, printing a missing value as ``null``."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def bracket_list(items: Column | str) -> Column:
    """Render an array of strings as ``[a, b, c]``."""
    return F.concat(F.lit("["), F.array_join(_col(items), ", "), F.lit("]"))
