"""Typing each record once equals typing each of its sides.  Hand-built records are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightdeck.operators import casting, feed
from flightdeck.operators.movements import typed_movements
from flightdeck.plans import folder_jobs
from tests.builders import HUB, endpoint, record, records_frame


def per_side(records, icao=None):
    if icao is None:
        details = feed.flight_details(feed.all_airport_feeds(records), keep=("airport_icao", "run_date"))
        return casting.drop_null_keys(casting.cast_flights(details, strict=False, keep=("airport_icao", "run_date")))
    return casting.drop_null_keys(casting.cast_flights(feed.flight_details(feed.airport_feed(records, icao)), strict=False))


def test_equal_on_the_odd_tables(spark, data_dir):
    import os

    folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    folder = folder if os.path.isdir(folder) else f"{data_dir}/sf0.01"
    records = folder_jobs.table(spark, folder, "flight_records")
    for icao in (None, folder_jobs.hub_icao(spark, folder)):
        once, sides = typed_movements(records, icao), per_side(records, icao)
        assert once.columns == sides.columns
        assert once.exceptAll(sides).count() == 0 and sides.exceptAll(once).count() == 0


def test_strict_refuses_bad_text(spark):
    rows = [record("2025-03-01", "dep", "0101", "2025-03-01T06:10:00Z"), record("2025-03-01", "arr", "7", "TBA")]
    with pytest.raises(casting.UncastableValueError, match="TBA"):
        typed_movements(records_frame(spark, rows), HUB, strict=True)
    assert typed_movements(records_frame(spark, rows[:1]), HUB, strict=True).count() == 1


def test_a_large_part_is_shared_by_several_tasks(spark, data_dir):
    records = spark.read.parquet(f"{data_dir}/sf0.001/flight_records.parquet").coalesce(1)
    # Small shares for a small table.
    sizes = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize")
    for name in sizes:
        spark.conf.set(name, "10KB")
    try:
        assert typed_movements(records).rdd.getNumPartitions() > 1
    finally:
        for name in sizes:
            spark.conf.unset(name)


def flown(number, arrives, day="2025-03-01", leaves="2025-03-01T08:00:00Z", dep=HUB, arr="XREM"):
    run = dt.date(2025, 3, 1)
    return (1, run, dt.datetime(2025, 3, 1, 6), day, "scheduled", endpoint(dep, "HUB", leaves), endpoint(arr, "A01", arrives),
            ("Airline 1", None, None), (number, None, None, None))


def test_snapshots_of_a_flight_meet_after_its_times_changed(spark):
    records = records_frame(spark, [flown("7", f"2025-03-01T09:{minute}:00Z") for minute in range(10, 40)])
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    try:
        assert typed_movements(records).select(F.spark_partition_id()).distinct().count() == 1
    finally:
        spark.conf.unset(name)


def test_rows_with_missing_parts_are_kept_or_dropped_as_for_one_side(spark):
    time = "2025-03-01T09:10:00Z"
    rows = [flown("7", time), flown("7", time), flown("7", time, day=None), flown("7", None), flown("7", "TBA", leaves=None),
            flown(None, time), flown(" ", time), flown("8", time, dep=None), flown("8", time, dep=None, arr=None), flown("8", time, dep="", arr=HUB)]
    records = records_frame(spark, rows)
    for icao in (None, HUB):
        once, sides = typed_movements(records, icao), per_side(records, icao)
        assert once.count() and once.exceptAll(sides).count() == 0 and sides.exceptAll(once).count() == 0
