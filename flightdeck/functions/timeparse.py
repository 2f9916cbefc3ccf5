"""ISO 8601 time text to a zone-less UTC timestamp.

The feed gives times as ``YYYY-MM-DDTHH:MM:SS`` with an optional fraction and
an optional zone (``Z`` or ``+hh:mm`` / ``-hh:mm``); no zone means UTC.  The
shape is checked with one regular expression, Spark's native cast reads the
wall-clock part (impossible dates and times give null) and the offset is
subtracted.  The result never depends on the session time zone.

Callers should pass a column reference (not a long expression), since the
text is read several times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:[0-5]\d)?\z"
)


def _int(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).cast("int")


def parse_utc(text: Column) -> Column:
    """UTC instant of ISO 8601 time text as ``timestamp_ntz``; null if unparsable.

    One ``rlike`` validates the shape.  Spark's own string-to-``timestamp_ntz``
    cast then reads the wall-clock part (null for impossible dates and times),
    and the offset, when the text ends in ``+hh:mm`` or ``-hh:mm``, is cut off
    by position and subtracted.
    """
    signed = F.substring(text, -6, 1).isin("+", "-") & (F.length(text) >= 25)
    sign = F.when(F.substring(text, -6, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset = F.when(signed, sign * (_int(text, -5, 2) * 60 + _int(text, -2, 2))).otherwise(F.lit(0))
    local = F.when(signed, F.left(text, F.length(text) - 6)).otherwise(text).try_cast("timestamp_ntz")
    return F.when(text.rlike(ISO_TIME_PATTERN), F.timestamp_add("MINUTE", -offset, local))


def date_and_hour(text: Column, prefix: str = "") -> list[Column]:
    """``[scheduled_utc, date, hour]`` columns of one time text, sharing one parse."""
    ts = parse_utc(text)
    return [
        ts.alias(f"{prefix}scheduled_utc"),
        F.to_date(ts).alias(f"{prefix}date"),
        F.hour(ts).alias(f"{prefix}hour"),
    ]
