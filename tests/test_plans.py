"""Physical plans: pushdown, pruning, broadcast lookups, partial aggregates, no Python."""

import re

import pytest

from flightdeck.operators.traffic import hourly_buckets
from flightdeck.plans import folder_jobs
from flightdeck.sources.snapshots import latest_documents_feed, rejected_documents

STATELESS = [
    "airport_feed", "flight_details", "hourly_traffic", "multi_airport_hourly_traffic", "cast_flights",
    "replay_batches", "check_constraints", "feed_key_collisions", "approx_distinct_movements",
    "lookup_arrival_country", "explode_records", "ingest_snapshot_documents", "date_and_hour",
]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.mark.parametrize("name", STATELESS)
def test_no_python_in_plans(spark, folder, name):
    text = plan(getattr(folder_jobs, name)(spark, folder))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


@pytest.fixture()
def whole_plans(spark):
    """Plans whose filters and schemas aren't shortened."""
    settings = {"spark.sql.maxMetadataStringLength": "100000", "spark.sql.debug.maxToStringFields": "1000"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_airport_filter_reaches_the_scan_and_columns_are_pruned(spark, folder, whole_plans):
    text = plan(folder_jobs.hourly_traffic(spark, folder))
    hub = folder_jobs.hub_icao(spark, folder)
    assert f"PushedFilters: [Or(EqualTo(departure.icao,{hub}),EqualTo(arrival.icao,{hub}))]" in text
    side = "struct<icao:string,scheduled:string>"
    assert text.count("ReadSchema") == 1
    assert f"ReadSchema: struct<run_date:date,departure:{side},arrival:{side}>\n" in text


def test_country_lookup_is_a_broadcast_join(spark, folder):
    assert "BroadcastHashJoin" in plan(folder_jobs.lookup_arrival_country(spark, folder))


def test_replay_and_counts_aggregate_before_the_shuffle(spark, folder):
    assert "partial_max" in plan(folder_jobs.replay_batches(spark, folder))
    assert "partial_count" in plan(folder_jobs.hourly_traffic(spark, folder))
    assert "partial_approx_count_distinct" in plan(folder_jobs.approx_distinct_movements(spark, folder))


def test_rows_of_all_airports_are_dealt_out_before_they_are_sorted(spark, folder):
    """One task would else sort all rows of its part of the files, which are many times its size."""
    assert "REBALANCE_PARTITIONS_BY_COL" in plan(folder_jobs.airport_delay_summary(spark, folder))


def test_delays_are_dealt_out_as_flat_records_by_flight(spark, folder):
    """Nested records take more room in the shuffle, and times change between a flight's snapshots."""
    dealt = next(line for line in plan(folder_jobs.airport_delay_summary(spark, folder)).splitlines() if "REBALANCE_PARTITIONS_BY_COL" in line)
    assert re.search(r"hashpartitioning\(flight_number#\d+, flight_date#\d+,", dealt)


def test_filters_do_not_parse_records_again(spark, folder, whole_plans):
    """Spark moves a filter on parsed values below the parsing, and then parses once more for each mention of them."""
    docs = folder_jobs.table(spark, folder, "snapshot_pages")
    counts = hourly_buckets(latest_documents_feed(docs, folder_jobs.hub_icao(spark, folder)))
    assert not [line for line in plan(counts).splitlines() if "Filter " in line and "from_json" in line]
    rejects = [line for line in plan(rejected_documents(docs)).splitlines() if "Filter " in line]
    assert sum(line.count("from_json") for line in rejects) <= 2
