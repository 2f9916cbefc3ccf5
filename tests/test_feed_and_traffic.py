"""Airport feeds, flattening, tagging and hourly counts.

Hand-built records here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from flightdeck.operators import feed, traffic
from tests.builders import HUB, endpoint, record, records_frame


def _round_trip(spark):
    """A record leaving and reaching the hub, plus codes that must not match."""
    run = dt.date(2025, 3, 1)
    fetched = dt.datetime(2025, 3, 1, 6)
    both = (1, run, fetched, "2025-03-01", "landed", endpoint(HUB, "HUB", "2025-03-01T08:00:00Z"),
            endpoint(HUB, "HUB", "2025-03-01T09:00:00Z"), ("A", None, None), ("0001", None, None, None))
    lower = (1, run, fetched, "2025-03-01", "landed", endpoint(HUB.lower(), "x", "2025-03-01T08:00:00Z"),
             endpoint(None, "y", None), ("A", None, None), ("0002", None, None, None))
    padded = (1, run, fetched, "2025-03-01", "landed", endpoint(" " + HUB, "x", "2025-03-01T08:00:00Z"),
              endpoint("XOTH", "y", None), ("A", None, None), ("0003", None, None, None))
    return records_frame(spark, [both, lower, padded])


def test_airport_feed_matches_exactly_and_keeps_both_sides(spark):
    rows = feed.airport_feed(_round_trip(spark), HUB).collect()
    assert sorted(r["direction"] for r in rows) == ["arrival", "departure"]
    assert {r["flight"]["number"] for r in rows} == {"0001"}


def test_all_airport_feeds_is_union_of_single_feeds(spark):
    recs = _round_trip(spark)
    everything = feed.all_airport_feeds(recs)
    codes = [r[0] for r in everything.select("airport_icao").distinct().collect()]
    for code in codes:
        single = feed.airport_feed(recs, code).collect()
        tagged = everything.where(F.col("airport_icao") == code).drop("airport_icao").collect()
        assert sorted(map(str, single)) == sorted(map(str, tagged))
    assert None not in codes


def test_tag_and_details(spark):
    rows = [
        record("2025-03-01", "dep", "0101", "2025-03-01T06:10:00+00:00"),
        record("2025-03-01", "dep", None, "2025-03-01T06:30:00+00:00"),
        record("2025-03-01", "dep", "0104", None),
        record("2025-03-01", "arr", "0201", "soon"),
        record("2025-03-01", "arr", "0201", "soon"),
    ]
    hub_feed = feed.airport_feed(records_frame(spark, rows), HUB)
    tagged = feed.tag_movements(hub_feed).collect()
    assert len(tagged) == 5
    assert {r["operation_type"] for r in tagged} == {"departure", "arrival"}
    details = feed.flight_details(hub_feed).collect()
    assert sorted(r["flight_number"] for r in details) == ["0101", "0201", "0201"]
    kept = feed.drop_unscheduled(hub_feed).count()
    assert kept == 4


def test_hourly_counts_follow_their_laws(spark):
    rows = [
        record("2025-03-01", "dep", "0101", "2025-03-01T06:10:00+00:00"),
        record("2025-03-01", "dep", "0101", "2025-03-01T06:10:00+00:00"),
        record("2025-03-01", "dep", None, "2025-03-01T06:30:00Z", status="cancelled"),
        record("2025-03-01", "dep", "0104", None),
        record("2025-03-01", "arr", "0201", "2025-03-02T00:30:00+02:00"),
        record("2025-03-01", "arr", "0202", "TBA"),
        record("2025-03-02", "arr", "0202", "2025-03-01T06:59:59.999Z"),
    ]
    recs = records_frame(spark, rows)
    got = {tuple(r) for r in traffic.hourly_traffic(recs, HUB).collect()}
    assert got == {
        (dt.date(2025, 3, 1), dt.date(2025, 3, 1), 6, "departure", 3),
        (dt.date(2025, 3, 1), dt.date(2025, 3, 1), 22, "arrival", 1),
        (dt.date(2025, 3, 2), dt.date(2025, 3, 1), 6, "arrival", 1),
    }
    one = {tuple(r) for r in traffic.hourly_traffic(recs.repartition(1), HUB).collect()}
    many = {tuple(r) for r in traffic.hourly_traffic(recs.repartition(7), HUB).collect()}
    assert one == many == got
    deps = traffic.hourly_departures(recs, HUB).collect()
    assert [tuple(r) for r in deps] == [(dt.date(2025, 3, 1), dt.date(2025, 3, 1), 6, 3)]


def test_latest_buckets_prefers_latest_run_then_largest(spark):
    df = spark.createDataFrame(
        [(dt.date(2025, 3, 1), dt.date(2025, 3, 1), 6, "arrival", 5),
         (dt.date(2025, 3, 2), dt.date(2025, 3, 1), 6, "arrival", 2),
         (dt.date(2025, 3, 2), dt.date(2025, 3, 1), 6, "arrival", 3),
         (dt.date(2025, 3, 1), dt.date(2025, 3, 1), 7, "arrival", 4)],
        "run_date date, date date, hour int, operation_type string, flights_count int",
    )
    got = {(r["hour"], r["flights_count"]) for r in traffic.latest_buckets(df).collect()}
    assert got == {(6, 3), (7, 4)}


def test_hourly_traffic_matches_reference_sql(spark, data_dir):
    from tests.compare import assert_same
    from flightdeck.plans import folder_jobs

    folder = f"{data_dir}/sf0.01"
    assert_same(folder_jobs.hourly_traffic(spark, folder), folder, traffic.HOURLY_TRAFFIC_SQL)
    assert_same(
        folder_jobs.multi_airport_hourly_traffic(spark, folder), folder, traffic.MULTI_AIRPORT_HOURLY_TRAFFIC_SQL
    )


def test_multi_airport_counts_sum_to_parsable_sides(spark, data_dir):
    from flightdeck.functions import parse_utc
    from flightdeck.plans import folder_jobs

    folder = f"{data_dir}/sf0.01"
    recs = folder_jobs.table(spark, folder, "flight_records")
    total = traffic.multi_airport_hourly_traffic(recs).agg(F.sum("flights_count")).first()[0]
    sides = 0
    for side in ("departure", "arrival"):
        sides += recs.where(F.col(f"{side}.icao").isNotNull() & parse_utc(F.col(f"{side}.scheduled")).isNotNull()).count()
    assert total == sides
