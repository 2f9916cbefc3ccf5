"""Replay, upserts, keyed updates and the arrival-country lookup.

Flights, batches and airports here are made up for the tests.
"""

import datetime as dt
import random

from pyspark.sql import functions as F

from flightdeck.operators import enrich, merge
from flightdeck.schemas import DETAIL_COLUMNS, FLIGHT_COLUMNS, FLIGHTS
from tests.builders import airports_frame

T0 = dt.datetime(2025, 3, 1, 6, 10)


def flight(number, status=None, gate=None, flight_date=dt.date(2025, 3, 1), arr_iata="A01", country=None, ts=T0,
           op="departure", airline="Airline 1"):
    values = {c: None for c in FLIGHT_COLUMNS}
    values.update(flight_date=flight_date, flight_status=status, dep_gate=gate, arr_iata=arr_iata,
                  flight_number=number, operation_type=op, scheduled_datetime=ts, arrival_country=country,
                  airline_name=airline)
    return tuple(values[c] for c in FLIGHT_COLUMNS)


def flights_frame(spark, rows):
    return spark.createDataFrame(rows, FLIGHTS)


def batch_frame(spark, rows):
    """(run_date, flight row) pairs as typed feed rows."""
    df = spark.createDataFrame([(r,) + f[:20] for r, f in rows],
                               "run_date date, " + ", ".join(f"{c.name} {c.dataType.simpleString()}" for c in FLIGHTS.fields[:20]))
    return df


def test_replay_latest_run_then_descending_nulls_last(spark):
    d1, d2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    rows = [
        (d1, flight("1", status="landed")),
        (d2, flight("1", status=None, gate="B")),
        (d2, flight("1", status="active", gate=None)),
        (d2, flight("1", status="active", gate="A")),
        (d1, flight("2", status="x")),
        (d1, flight("2", status="x")),
    ]
    got = {r["flight_number"]: r for r in merge.replay_batches(batch_frame(spark, rows)).collect()}
    assert got["1"]["run_date"] == d2 and got["1"]["flight_status"] == "active" and got["1"]["dep_gate"] == "A"
    assert got["2"]["flight_status"] == "x"
    assert len(got) == 2


def test_replay_equals_sequential_loading_in_any_read_order(spark):
    rng = random.Random(7)
    rows = []
    for i in range(60):
        run = dt.date(2025, 3, 1 + rng.randrange(4))
        rows.append((run, flight(str(rng.randrange(8)), status=rng.choice([None, "a", "b"]), gate=rng.choice([None, "1", "2"]))))
    once = {tuple(r) for r in merge.replay_batches(batch_frame(spark, rows)).collect()}
    shuffled = rows[:]
    rng.shuffle(shuffled)
    assert once == {tuple(r) for r in merge.replay_batches(batch_frame(spark, shuffled).repartition(5)).collect()}
    # loading batch by batch, in run-date order, equals the one-shot replay
    table = flights_frame(spark, [])
    for run in sorted({r for r, _ in rows}):
        day = merge.replay_batches(batch_frame(spark, [x for x in rows if x[0] == run]))
        table = flights_frame(spark, merge.upsert_flights(table, day).collect())
    stored = {tuple(r[c] for c in DETAIL_COLUMNS) for r in table.collect()}
    assert stored == {tuple(r[c] for c in DETAIL_COLUMNS) for r in merge.replay_batches(batch_frame(spark, rows)).collect()}


def test_upsert_overwrites_with_nulls_keeps_country_and_is_idempotent(spark):
    target = flights_frame(spark, [flight("1", status="landed", gate="12", country="NA"), flight("9", country="PL")])
    batch = merge.replay_batches(batch_frame(spark, [(dt.date(2025, 3, 2), flight("1", status=None, gate=None, arr_iata="B")),
                                                     (dt.date(2025, 3, 2), flight("3", status="new"))]))
    once = merge.upsert_flights(target, batch)
    got = {r["flight_number"]: r for r in once.collect()}
    assert got["1"]["flight_status"] is None and got["1"]["dep_gate"] is None
    assert got["1"]["arr_iata"] == "B" and got["1"]["arrival_country"] == "NA"
    assert got["9"]["arrival_country"] == "PL"
    assert got["3"]["arrival_country"] is None
    twice = merge.upsert_flights(flights_frame(spark, once.collect()), batch)
    assert sorted(map(repr, twice.collect())) == sorted(map(repr, once.collect()))


def test_upsert_traffic_replaces_and_keeps_omitted(spark):
    ddl = "date date, hour int, operation_type string, flights_count int"
    d = dt.date(2025, 3, 1)
    target = spark.createDataFrame([(d, 6, "departure", 3), (d, 0, "arrival", 1)], ddl)
    batch = spark.createDataFrame([(d, 6, "departure", 1), (d, 9, "arrival", 1)], ddl)
    got = {(r["hour"], r["operation_type"]): r["flights_count"] for r in merge.upsert_traffic(target, batch).collect()}
    assert got == {(6, "departure"): 1, (0, "arrival"): 1, (9, "arrival"): 1}


def test_update_from_overwrites_even_with_null_and_inserts_nothing(spark):
    target = flights_frame(spark, [flight("1", country="NA"), flight("2", country="PL")])
    patch = spark.createDataFrame(
        [(T0, "1", "departure", None), (T0, "7", "departure", "DE")],
        "scheduled_datetime timestamp_ntz, flight_number string, operation_type string, arrival_country string",
    )
    got = {r["flight_number"]: r["arrival_country"] for r in enrich.apply_country_patch(target, patch).collect()}
    assert got == {"1": None, "2": "PL"}


def test_airport_map_and_lookup(spark):
    airports = airports_frame(spark, [
        (1, "A03", "ND"), (2, "A03", "ZZ"), (3, None, "ZZ"), (4, "A00", "NA"), (5, " A01", "QA"),
        (6, "a01", "QB"), (7, "A05", None), (8, "", "QE"), (9, "HUB", "PL"),
    ])
    m = {r["iata_code"]: r["iso_country"] for r in enrich.airport_country_map(airports).collect()}
    assert m == {"A03": "ND", "A00": "NA", " A01": "QA", "a01": "QB", "A05": None, "": "QE", "HUB": "PL"}
    flights = flights_frame(spark, [
        flight("1", arr_iata="A03"), flight("2", arr_iata="A01"), flight("3", arr_iata=None),
        flight("4", arr_iata="A00"), flight("5", arr_iata="A00", flight_date=dt.date(2025, 3, 2)),
    ])
    got = {r["flight_number"]: r["arrival_country"]
           for r in enrich.lookup_arrival_country(flights, enrich.airport_country_map(airports), "2025-03-01").collect()}
    assert got == {"1": "ND", "2": None, "3": None, "4": "NA"}


def test_enrich_rows_only_touches_selected_dates(spark):
    airports = airports_frame(spark, [(1, "A01", "QA")])
    flights = flights_frame(spark, [
        flight("1", arr_iata="A01", country="OLD"),
        flight("2", arr_iata="ZZZ", country="OLD"),
        flight("3", arr_iata="A01", country="OLD", flight_date=dt.date(2025, 3, 2)),
        flight("4", arr_iata="A01", country="OLD", flight_date=None),
    ])
    m = enrich.airport_country_map(airports)
    day = {r["flight_number"]: r["arrival_country"] for r in enrich.enrich_rows(flights, m, days=["2025-03-01"]).collect()}
    assert day == {"1": "QA", "2": None, "3": "OLD", "4": "OLD"}
    every = {r["flight_number"]: r["arrival_country"] for r in enrich.enrich_rows(flights, m).collect()}
    assert every == {"1": "QA", "2": None, "3": "QA", "4": "OLD"}
