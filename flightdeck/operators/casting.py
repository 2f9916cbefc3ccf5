"""Typing of staged text rows: trim, empty to null, dates, UTC times, integers.

``strict=True`` refuses to continue past a value that is present but does not
cast; the check runs as one small Spark job that returns the first offending
column and text.  ``strict=False`` turns such values into null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import clean_text, date_text, floored_int, integer_text, parse_utc
from flightdeck.functions import duck_sql as _q
from flightdeck.schemas import (
    DATE_COLUMNS,
    DETAIL_COLUMNS,
    FLIGHT_KEY,
    INTEGER_COLUMNS,
    TIMESTAMP_COLUMNS,
    TRAFFIC_COLUMNS,
)


class UncastableValueError(ValueError):
    """A present value that does not cast to its column's type."""


def _typed(name: str, cleaned: Column) -> Column:
    if name in TIMESTAMP_COLUMNS:
        return parse_utc(cleaned)
    if name in INTEGER_COLUMNS:
        return floored_int(cleaned)
    if name in DATE_COLUMNS:
        return date_text(cleaned)
    return cleaned


def _cleaned(rows: DataFrame, names, keep) -> DataFrame:
    """First projection: every column in ``names`` trimmed, empty text null.

    Typing reads the cleaned text several times, so it is computed once in
    its own projection (Catalyst keeps it separate rather than repeating it).
    """
    return rows.select(*[F.col(c) for c in keep], *[clean_text(F.col(c)).alias(c) for c in names])


CASTABLE = tuple(c for c in DETAIL_COLUMNS if c in TIMESTAMP_COLUMNS + INTEGER_COLUMNS + DATE_COLUMNS)


def first_uncastable(cleaned: DataFrame, names=CASTABLE):
    """``(column, text)`` of the first present value that does not cast, or None.

    One small job: a filter and ``limit(1)``.
    """
    flags = [F.when(F.col(c).isNotNull() & _typed(c, F.col(c)).isNull(), F.lit(c)) for c in names]
    bad = cleaned.select(F.coalesce(*flags).alias("_column"), *[F.col(c) for c in names])
    row = bad.where(F.col("_column").isNotNull()).limit(1).collect()
    if not row:
        return None
    return row[0]["_column"], row[0][row[0]["_column"]]


def cast_flights(
    rows: DataFrame, strict: bool = True, keep: tuple[str, ...] = ("run_date",), checked=CASTABLE
) -> DataFrame:
    """Type the twenty flight columns of staged or feed rows.

    Text columns are trimmed and empty text becomes null; ``flight_date`` is a
    date, the five times are UTC ``timestamp_ntz`` and the delays ``int``
    (decimals rounded down).  ``flight_number`` stays text, so ``0117`` keeps
    its zero.  In strict mode a present value of a ``checked`` column that
    does not cast raises ``UncastableValueError`` naming the column and text.
    """
    cleaned = _cleaned(rows, DETAIL_COLUMNS, keep)
    if strict:
        found = first_uncastable(cleaned, checked)
        if found:
            raise UncastableValueError(f"column {found[0]!r} has text that does not cast: {found[1]!r}")
    return cleaned.select(*[F.col(c) for c in keep], *[_typed(c, F.col(c)).alias(c) for c in DETAIL_COLUMNS])


def cast_flight_key(rows: DataFrame) -> DataFrame:
    """Replace the three key columns by their typed values, other columns as given."""
    others = [c for c in rows.columns if c not in FLIGHT_KEY]
    cleaned = _cleaned(rows, FLIGHT_KEY, others)
    return cleaned.select(*[_typed(c, F.col(c)).alias(c) if c in FLIGHT_KEY else F.col(c) for c in rows.columns])


def drop_null_keys(rows: DataFrame, key=FLIGHT_KEY) -> DataFrame:
    """Drop rows with a null in any part of ``key``."""
    return rows.dropna(subset=list(key))


def cast_traffic(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Type staged hourly-traffic text and order it as the traffic table.

    ``date`` is ``YYYY-MM-DD``; ``hour`` and ``flights_count`` are integer
    text with edge spaces ignored; ``operation_type`` is copied.  Columns are
    bound by name, so the staged column order does not matter.
    """
    typed = {
        "date": date_text(F.col("date")),
        "hour": integer_text(F.col("hour")),
        "flights_count": integer_text(F.col("flights_count")),
    }
    if strict:
        flags = [F.when(F.col(c).isNotNull() & t.isNull(), F.lit(c)) for c, t in typed.items()]
        row = rows.select(F.coalesce(*flags).alias("_column"), *typed).where(F.col("_column").isNotNull()).limit(1).collect()
        if row:
            name = row[0]["_column"]
            raise UncastableValueError(f"column {name!r} has text that does not cast: {row[0][name]!r}")
    return rows.select(
        F.col("run_date"),
        *[typed.get(c, F.col(c)).alias(c) for c in TRAFFIC_COLUMNS],
    )


# Reference SQL (DuckDB) ----------------------------------------------------------

#: Staged flight text typed, uncastable text as null.
CAST_FLIGHTS_SQL = _q.cast_select("staged_flights")

#: Typed staged flight rows with a full key.
DROP_NULL_KEYS_SQL = (
    f"SELECT * FROM ({CAST_FLIGHTS_SQL}) "
    "WHERE scheduled_datetime IS NOT NULL AND flight_number IS NOT NULL AND operation_type IS NOT NULL"
)
