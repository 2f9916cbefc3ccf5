"""Typing of staged text, strict and lenient.

The staged rows here, junk text included, are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql.types import StringType, StructField, StructType, DateType

from flightdeck.operators.casting import UncastableValueError, cast_flights, cast_traffic, drop_null_keys
from flightdeck.schemas import DETAIL_COLUMNS

STAGED = StructType([StructField("run_date", DateType())] + [StructField(c, StringType()) for c in DETAIL_COLUMNS])


def staged_row(**values):
    row = {c: None for c in DETAIL_COLUMNS}
    row.update(values)
    return (dt.date(2025, 3, 1),) + tuple(row[c] for c in DETAIL_COLUMNS)


def test_lenient_cast(spark):
    rows = [
        staged_row(flight_number=" 0117 ", dep_delay=" 12", arr_delay="12.7", flight_date="2025-03-01",
                   operation_type="departure", scheduled_datetime="2025-03-01T06:10:00+02:00", airline_name="  "),
        staged_row(flight_number="", dep_delay="late", scheduled_datetime="soon", flight_date="2025-02-30"),
    ]
    got = cast_flights(spark.createDataFrame(rows, STAGED), strict=False).collect()
    first, second = got
    assert first["flight_number"] == "0117"
    assert first["dep_delay"] == 12 and first["arr_delay"] == 12
    assert first["scheduled_datetime"] == dt.datetime(2025, 3, 1, 4, 10)
    assert first["flight_date"] == dt.date(2025, 3, 1)
    assert first["airline_name"] is None
    assert second["flight_number"] is None and second["dep_delay"] is None
    assert second["scheduled_datetime"] is None and second["flight_date"] is None
    assert drop_null_keys(cast_flights(spark.createDataFrame(rows, STAGED), strict=False)).count() == 1


def test_strict_cast_names_column_and_text(spark):
    rows = [staged_row(scheduled_datetime="2025-03-01T06:10:00Z"), staged_row(dep_delay="late")]
    with pytest.raises(UncastableValueError, match="dep_delay.*late"):
        cast_flights(spark.createDataFrame(rows, STAGED), strict=True)
    clean = [staged_row(scheduled_datetime="2025-03-01T06:10:00Z", dep_delay=" 3 ")]
    assert cast_flights(spark.createDataFrame(clean, STAGED), strict=True).count() == 1


def test_cast_traffic_binds_by_name(spark):
    staged = spark.createDataFrame(
        [(dt.date(2025, 3, 1), "2025-03-01", " 6", "4 ", "arrival"), (dt.date(2025, 3, 1), None, None, "2", "departure"),
         (dt.date(2025, 3, 1), "2025-03-01", "x", "2", "departure")],
        "run_date date, date string, hour string, flights_count string, operation_type string",
    )
    got = cast_traffic(staged.select("run_date", "flights_count", "operation_type", "hour", "date")).collect()
    assert list(got[0].asDict()) == ["run_date", "date", "hour", "operation_type", "flights_count"]
    assert tuple(got[0]) == (dt.date(2025, 3, 1), dt.date(2025, 3, 1), 6, "arrival", 4)
    assert got[1]["date"] is None and got[2]["hour"] is None


def test_check_constraints_on_traffic_batches(spark):
    from flightdeck.operators.quality import check_constraints
    from flightdeck.schemas import TRAFFIC_COLUMNS, TRAFFIC_KEY

    d = dt.date(2025, 3, 1)
    typed = spark.createDataFrame(
        [(d, d, 6, "arrival", 1), (d, d, 6, "arrival", 2), (d, None, None, "arrival", 3), (dt.date(2025, 3, 2), d, 6, "arrival", 1)],
        "run_date date, date date, hour int, operation_type string, flights_count int",
    )
    got = sorted(repr(tuple(r)) for r in check_constraints(typed, key=TRAFFIC_KEY, not_null=TRAFFIC_COLUMNS).collect())
    assert got == sorted(map(repr, [
        (d, "duplicate_key", None, d, 6, "arrival", 2),
        (d, "not_null", "date", None, None, None, 1),
        (d, "not_null", "hour", None, None, None, 1),
    ]))
