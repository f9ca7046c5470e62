"""Cleaning and parsing of text fields exported from the marts.

All helpers return Column expressions built from Spark's built-in functions, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The characters trimmed from both ends of a field: U+0000 to U+0020 (controls and space).
TRIMMED_CHARS = "".join(chr(code) for code in range(0x00, 0x21))

# A decimal number as the exports write it once a decimal comma is turned into a dot:
# optional sign, digits, optional fraction, optional exponent. Patterns end with \z
# (the very end of the text); Java's $ would also match before a final line terminator.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# The same, where the digits may also stand on one side of the point only.
LOOSE_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The label the exports use for an unknown attribute.
UNKNOWN = "Inconnu"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean(col: Column | str) -> Column:
    """Remove every double quote, then trim U+0000..U+0020 at both ends; null becomes ''."""
    text = F.replace(F.coalesce(_c(col), F.lit("")), F.lit('"'), F.lit(""))
    return F.btrim(text, F.lit(TRIMMED_CHARS))


def trim_controls(col: Column | str) -> Column:
    """Trim U+0000..U+0020 at both ends, keeping quotes and nulls."""
    return F.btrim(_c(col), F.lit(TRIMMED_CHARS))


def measure(col: Column | str, pattern: str = DECIMAL_TEXT) -> Column:
    """Parse an exported measure to double: '' counts as 0, a decimal comma is a dot.

    Returns null when the cleaned text is not a decimal number, so ``isNotNull`` tells
    parsable rows from the rest.
    """
    text = F.replace(clean(col), F.lit(","), F.lit("."))
    return (F.when(text == "", F.lit(0.0))
             .when(text.rlike(pattern), text.try_cast("double")))


def truncated(value: Column) -> Column:
    """Truncate a double toward zero to a long (null stays null)."""
    return value.try_cast("long")


def play_date(col: Column | str) -> Column:
    """A date key written as yyyyMMdd or yyyy-MM-dd; anything else, or no real date, is null."""
    text = clean(col)
    return (F.when(text.rlike(r"^[0-9]{8}\z"), F.try_to_date(text, "yyyyMMdd"))
            .when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd")))


def time_key_hour(col: Column | str) -> Column:
    """Hour of day (0 to 23) of a ``30HH`` time-of-day key; null when the key is not one."""
    text = clean(col)
    return F.when(text.rlike(r"^30([01][0-9]|2[0-3])\z"), F.substring(text, 3, 2).cast("int"))


def us_date(col: Column | str) -> Column:
    """A date written M/d/yyyy (leading zeros optional, four-digit year); else null."""
    text = _c(col)
    return F.when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), F.try_to_date(text, "M/d/yyyy"))


def integer_text(col: Column | str, kind: str = "long") -> Column:
    """An optionally negative run of digits as an integer; null when not one or out of range."""
    text = _c(col)
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast(kind))


def money_text(col: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """A decimal with at most ``scale`` decimals and an optional minus sign; else null."""
    text = _c(col)
    pattern = rf"^-?[0-9]+(\.[0-9]{{1,{scale}}})?\z"
    return F.when(text.rlike(pattern), text.try_cast(f"decimal({precision},{scale})"))


def station_name(col: Column | str) -> Column:
    """Station names compare without surrounding blanks and without letter case."""
    return F.upper(F.trim(_c(col)))


def transport_mode(col: Column | str) -> Column:
    """Mode names compare without surrounding blanks and in lower case."""
    return F.lower(F.trim(_c(col)))
