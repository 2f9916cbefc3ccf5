"""Column expressions: time text to UTC, text cleaning and number reading.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation with no Python on the executors.
"""

from flightdeck.functions.text import clean_text, date_text, integer_text, floored_int
from flightdeck.functions.timeparse import ISO_TIME_PATTERN, date_and_hour, parse_utc

__all__ = [
    "ISO_TIME_PATTERN", "clean_text", "date_and_hour", "date_text", "floored_int",
    "integer_text", "parse_utc",
]
