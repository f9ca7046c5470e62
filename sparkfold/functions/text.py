"""Tokenising expressions for text columns.

Raw tokens are maximal runs of characters other than the six ASCII whitespace
characters (space, tab, line feed, vertical tab, form feed, carriage return); any
other character, punctuation and non-ASCII spaces included, belongs to a token.
Normalised words are maximal runs of Unicode letters and numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Separators of raw tokens: space, tab, line feed, vertical tab, form feed, carriage return.
RAW_SEPARATORS = r"[ \t\n\x0B\f\r]+"
# Separators of normalised words: anything that is not a Unicode letter (L) or number (N).
WORD_SEPARATORS = r"[^\p{L}\p{N}]+"
# Line terminators: carriage return plus line feed, carriage return, or line feed.
LINE_TERMINATORS = r"\r\n|\r|\n"


def raw_tokens(df: DataFrame, text: str = "text", out: str = "word") -> DataFrame:
    """One row per raw token of ``text``; null and blank text give none."""
    pieces = F.split(F.coalesce(F.col(text), F.lit("")), RAW_SEPARATORS, -1)
    return df.select(F.explode(pieces).alias(out)).where(F.col(out) != "")


def normalised_words(df: DataFrame, min_len: int, text: str = "text", out: str = "word") -> DataFrame:
    """One row per letter/number run of at least ``min_len`` code points, lower-cased.

    Length is measured before lower-casing; lower-casing uses the Unicode default
    full mapping (independent of locale).
    """
    pieces = F.split(F.coalesce(F.col(text), F.lit("")), WORD_SEPARATORS, -1)
    return (df.select(F.explode(pieces).alias(out))
              .where(F.length(out) >= F.lit(max(int(min_len), 1)))
              .select(F.lower(F.col(out)).alias(out)))


def line_count(text: Column) -> Column:
    """Lines of a text: terminators + 1, less one when the text ends with a terminator."""
    ends = F.substring(text, -1, 1).isin("\n", "\r")
    lines = F.regexp_count(text, F.lit(LINE_TERMINATORS)) + F.lit(1) - ends.cast("long")
    return F.when(text.isNull() | (text == ""), F.lit(0)).otherwise(lines).cast("long")
