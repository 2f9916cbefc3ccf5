"""Time text, text cleaning and number reading."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightdeck.functions import clean_text, date_and_hour, date_text, floored_int, integer_text, parse_utc

TIMES = [
    ("2024-01-02T00:30:00+02:00", dt.datetime(2024, 1, 1, 22, 30)),
    ("2025-03-01T10:00:00+00:00", dt.datetime(2025, 3, 1, 10, 0)),
    ("2025-03-01T10:00:00.000+00:00", dt.datetime(2025, 3, 1, 10, 0)),
    ("2025-03-01T10:00:00Z", dt.datetime(2025, 3, 1, 10, 0)),
    ("2025-03-01T10:00:00", dt.datetime(2025, 3, 1, 10, 0)),
    ("2025-03-01T10:00:00.5-01:30", dt.datetime(2025, 3, 1, 11, 30, 0, 500000)),
    ("2025-03-01T00:10:00+05:45", dt.datetime(2025, 2, 28, 18, 25)),
    ("2024-12-31T23:30:00-01:00", dt.datetime(2025, 1, 1, 0, 30)),
    ("soon", None),
    ("TBA", None),
    ("", None),
    (" 2025-03-01T10:00:00Z", None),
    ("2025-13-01T10:00:00Z", None),
    ("2025-02-30T10:00:00Z", None),
    ("2025-03-01T24:00:00Z", None),
    ("2025-03-01T10:00:60Z", None),
    ("2025-03-01 10:00:00", None),
    ("2025-03-01", None),
    ("2025-03-01T10:00:00+2:00", None),
    ("2025-03-01T10:00:00+18:00", dt.datetime(2025, 2, 28, 16, 0)),
    ("2025-03-01T10:00:00+18:01", dt.datetime(2025, 2, 28, 15, 59)),
    ("2025-03-01T10:00:00.123456789012+02:00", dt.datetime(2025, 3, 1, 8, 0, 0, 123456)),
    ("2025-03-01T10:00:00+02:00\n", None),
    ("2025-03-01T10:00:00-19:00", dt.datetime(2025, 3, 2, 5, 0)),
    (None, None),
]


def test_parse_utc_cases(spark):
    df = spark.createDataFrame(TIMES, "t string, expected timestamp_ntz")
    for row in df.select("t", "expected", parse_utc(F.col("t")).alias("got")).collect():
        assert row["got"] == row["expected"], row


def test_parse_utc_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2025-03-09T07:30:00Z",), ("2025-03-09T02:30:00",)], "t string")
        got = [r[0] for r in df.select(parse_utc(F.col("t"))).collect()]
        assert got == [dt.datetime(2025, 3, 9, 7, 30), dt.datetime(2025, 3, 9, 2, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_same_instant_in_different_forms_is_equal(spark):
    forms = ["2025-04-01T12:00:00Z", "2025-04-01T12:00:00+00:00", "2025-04-01T14:00:00+02:00",
             "2025-04-01T12:00:00.000+00:00", "2025-04-01T12:00:00"]
    df = spark.createDataFrame([(f,) for f in forms], "t string")
    rows = df.select(*date_and_hour(F.col("t"))).distinct().collect()
    assert len(rows) == 1
    assert rows[0]["date"] == dt.date(2025, 4, 1) and rows[0]["hour"] == 12


@pytest.mark.parametrize(
    "text, expected",
    [("  a b  ", "a b"), ("\tx\n", "x"), ("", None), ("   ", None), (" Łódź ", "Łódź"), (None, None), ("0117", "0117")],
)
def test_clean_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(clean_text(F.col("t"))).first()[0] == expected


@pytest.mark.parametrize(
    "text, expected",
    [("12", 12), ("12.7", 12), ("-2.5", -3), ("15.0", 15), ("-9.0", -9), ("+4", 4), (".5", 0),
     ("abc", None), ("1e3", None), ("99999999999", None), (None, None)],
)
def test_floored_int(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(floored_int(F.col("t"))).first()[0] == expected


@pytest.mark.parametrize("text, expected", [(" 7 ", 7), ("07", 7), ("-1", -1), ("1.5", None), ("x", None), ("", None)])
def test_integer_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(integer_text(F.col("t"))).first()[0] == expected


@pytest.mark.parametrize(
    "text, expected",
    [("2025-03-01", dt.date(2025, 3, 1)), ("2025-02-30", None), ("2025-3-1", None), ("20250301", None), ("x", None)],
)
def test_date_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(date_text(F.col("t"))).first()[0] == expected


def test_decimals_are_floored_without_rounding_first(spark):
    from flightdeck.functions.text import floored_int

    cases = {"12.9999999999": 12, "-0.0000000001": -1, "-.5": -1, "-2.0": -2, "+3.7": 3, "7": 7, "7\n": None, "x": None}
    rows = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.n for r in rows.select("t", floored_int(rows.t).alias("n")).collect()}
    assert got == cases
