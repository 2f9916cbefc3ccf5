"""Text cleaning and number reading for staged and raw columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The white space trimmed from both ends: space, tab, newline, vertical tab,
#: form feed and carriage return (the characters of ``\s`` in Java regexes).
_WHITE_SPACE = " \t\n\u000b\f\r"
_INTEGER = r"^[+-]?\d+\z"
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
_DATE = r"^\d{4}-\d{2}-\d{2}\z"


def clean_text(c: Column) -> Column:
    """Trim leading and trailing white space; empty text becomes null.

    Inner spaces, case and Unicode are kept.
    """
    return F.nullif(F.btrim(c.cast("string"), F.lit(_WHITE_SPACE)), F.lit(""))


def integer_text(c: Column, trim: bool = True) -> Column:
    """Integer text (optional sign and digits) to ``int``; anything else null."""
    t = F.btrim(c.cast("string"), F.lit(_WHITE_SPACE)) if trim else c.cast("string")
    return F.when(t.rlike(_INTEGER), t.try_cast("int"))


def floored_int(c: Column) -> Column:
    """Integer or decimal text to ``int``, rounding decimals down (12.7 -> 12, -2.5 -> -3)."""
    t = c.cast("string")
    # By text, as a decimal type would round digits beyond its scale first.
    whole = F.coalesce(F.substring_index(t, ".", 1).try_cast("decimal(38,0)"), F.lit(0))
    below = t.startswith("-") & t.rlike(r"\.\d*[1-9]")
    return F.when(t.rlike(_DECIMAL), (whole - below.cast("int")).try_cast("int"))


def bigint_text(c: Column) -> Column:
    """Integer text, as read from JSON, to ``bigint``; anything else null."""
    t = c.cast("string")
    return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))


def date_text(c: Column) -> Column:
    """``YYYY-MM-DD`` text to a date; other shapes and impossible dates null."""
    t = c.cast("string")
    return F.when(t.rlike(_DATE), t.try_cast("date"))
