"""End-to-end jobs: the daily run, backfill, reloads and staged loads.

Records, airports and documents here are made up for the tests.
"""

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from flightdeck.operators.casting import UncastableValueError
from flightdeck.operators.enrich import airport_country_map
from flightdeck.plans import jobs
from flightdeck.plans.warehouse import Warehouse
from tests.builders import HUB, airports_frame, record, records_frame

D15, D16 = "2024-01-15", "2024-01-16"


def golden_records(spark):
    """The hand-worked two-day scenario: eight made-up records."""
    return records_frame(spark, [
        record(D15, "dep", "0101", "2024-01-15T06:10:00+00:00", remote_iata="A00", gate="12"),
        record(D15, "dep", "0102", "2024-01-15T06:55:00+00:00", remote_iata="A26", gate="3"),
        record(D15, "dep", None, "2024-01-15T06:30:00+00:00", remote_iata="A01"),
        record(D15, "dep", "0104", None, remote_iata="A01"),
        record(D15, "arr", "0201", "2024-01-15T00:20:00+00:00", flight_date="2024-01-14"),
        record(D15, "arr", "0202", "2024-01-15T06:10:00+00:00"),
        record(D16, "dep", "0101", "2024-01-15T06:10:00+00:00", flight_date=D15, remote_iata="A01"),
        record(D16, "arr", "0301", "2024-01-16T09:00:00+00:00"),
    ])


def golden_airports(spark):
    rows = [(k, f"A{k:02d}", "N" + chr(65 + k)) for k in range(25)]
    rows += [(100, "HUB", "PL"), (101, "A03", "ZZ"), (102, None, "ZZ")]
    return airport_country_map(airports_frame(spark, rows))


def warehouse(spark, scratch):
    wh = Warehouse.open(spark, f"t_{uuid.uuid4().hex[:10]}", scratch)
    wh.ensure_tables()
    return wh


def traffic_of(wh):
    return {(str(r["date"]), r["hour"], r["operation_type"]): r["flights_count"] for r in wh.traffic().collect()}


def flights_of(wh):
    return {r["flight_number"]: r for r in wh.flights().collect()}


def test_golden_two_day_run(spark, scratch):
    wh = warehouse(spark, scratch)
    recs, countries = golden_records(spark), golden_airports(spark)
    jobs.daily_run(wh, recs, countries, HUB, D15, archive_root=f"{scratch}/_raw")
    assert traffic_of(wh) == {("2024-01-15", 6, "departure"): 3, ("2024-01-15", 0, "arrival"): 1,
                              ("2024-01-15", 6, "arrival"): 1}
    got = flights_of(wh)
    assert {k: v["arrival_country"] for k, v in got.items()} == {"0101": "NA", "0102": None, "0201": None, "0202": "PL"}
    jobs.daily_run(wh, recs, countries, HUB, D16, archive_root=f"{scratch}/_raw")
    assert traffic_of(wh) == {("2024-01-15", 6, "departure"): 1, ("2024-01-15", 0, "arrival"): 1,
                              ("2024-01-15", 6, "arrival"): 1, ("2024-01-16", 9, "arrival"): 1}
    got = flights_of(wh)
    assert len(got) == 5
    assert got["0101"]["dep_gate"] is None and got["0101"]["arr_iata"] == "A01"
    assert got["0101"]["arrival_country"] == "NA"
    assert got["0301"]["arrival_country"] == "PL"
    before = sorted(map(repr, wh.flights().collect()))
    jobs.daily_run(wh, recs, countries, HUB, D16)
    assert sorted(map(repr, wh.flights().collect())) == before


def test_daily_run_equals_its_literal_steps(spark, scratch):
    recs, countries = random_records(spark, 21), golden_airports(spark)
    days = sorted(r[0] for r in recs.select("run_date").distinct().collect())
    one, two = warehouse(spark, f"{scratch}-a"), warehouse(spark, f"{scratch}-b")
    loaded_start(spark, one)
    loaded_start(spark, two)
    for day in days:
        jobs.daily_run(one, recs, countries, HUB, day, strict=False)
        literal_daily_run(two, recs, countries, day)
        assert sorted(map(repr, one.flights().collect())) == sorted(map(repr, two.flights().collect()))
    assert traffic_of(one) == traffic_of(two)


def test_strict_daily_run_fails_before_writing(spark, scratch):
    wh = warehouse(spark, scratch)
    recs = records_frame(spark, [record(D15, "dep", "0101", "2024-01-15T06:10:00Z", delay=None),
                                 record(D15, "arr", "0202", "soon")])
    with pytest.raises(UncastableValueError, match="soon"):
        jobs.daily_run(wh, recs, golden_airports(spark), HUB, D15)
    assert wh.traffic().count() == 0 and wh.flights().count() == 0


def random_records(spark, seed, days=6):
    """Made-up snapshots: flights re-seen over several days with changing fields."""
    rng = random.Random(seed)
    base = dt.date(2025, 3, 1)
    rows = []
    for _ in range(160):
        run = base + dt.timedelta(days=rng.randrange(days))
        flight_day = run + dt.timedelta(days=rng.randrange(-1, 3))
        home = f"{flight_day.isoformat()}T{rng.randrange(24):02d}:{rng.choice(['00', '30'])}:00Z"
        rows.append(record(
            run.isoformat(), rng.choice(["dep", "arr"]), rng.choice(["0101", "0102", "0103", " 0104", ""]), rng.choice([home, home, "soon"]),
            remote_iata=rng.choice(["A00", "A01", "A03", "A99", None]),
            flight_date=rng.choice([flight_day, flight_day - dt.timedelta(days=1), run]).isoformat(),
            gate=rng.choice([None, "1", "2"]), status=rng.choice(["scheduled", "landed", None]),
        ))
    return records_frame(spark, rows)


def loaded_start(spark, wh):
    """Start both tables from a few existing rows, like a database already in use."""
    from tests.test_merge_and_enrich import flight
    from flightdeck.schemas import FLIGHTS

    old = [flight("0101", ts=dt.datetime(2025, 3, 2, 10), country="OLD", flight_date=dt.date(2025, 3, 2)),
           flight("0777", ts=dt.datetime(2025, 3, 3, 10), country="OLD", flight_date=dt.date(2025, 3, 3)),
           flight("0778", ts=dt.datetime(2025, 2, 20, 10), country="KEEP", flight_date=dt.date(2025, 2, 20))]
    wh.load_flights(spark.createDataFrame(old, FLIGHTS))
    wh.load_traffic(spark.createDataFrame([(dt.date(2025, 3, 2), 10, "departure", 9)],
                                          "date date, hour int, operation_type string, flights_count int"))


def literal_daily_run(wh, recs, countries, day):
    """The daily run as its separate steps: count, upsert, then enrich the day."""
    from flightdeck.operators.feed import airport_feed, flight_details
    from flightdeck.operators.merge import replay_batches
    from flightdeck.operators.traffic import hourly_buckets

    feed = airport_feed(recs, HUB).where(F.col("run_date") == F.lit(day))
    jobs.merge_traffic(wh, hourly_buckets(feed).select("date", "hour", "operation_type", "flights_count"))
    jobs.merge_flights(wh, replay_batches(jobs.typed_feed_rows(flight_details(feed), strict=False)))
    jobs.enrich_day(wh, countries, day)


@pytest.mark.parametrize("seed, step", [(1, 1), (2, 2), (3, 31)])
def test_backfill_equals_daily_runs_in_order(spark, scratch, seed, step):
    recs, countries = random_records(spark, seed), golden_airports(spark)
    looped = warehouse(spark, f"{scratch}-loop")
    loaded_start(spark, looped)
    days = sorted(r[0] for r in recs.select("run_date").distinct().collect())
    for day in days:
        literal_daily_run(looped, recs, countries, day)
    filled = warehouse(spark, f"{scratch}-fill")
    loaded_start(spark, filled)
    jobs.backfill_days(filled, recs, countries, HUB, days_per_step=step, strict=False)
    assert sorted(map(repr, filled.flights().collect())) == sorted(map(repr, looped.flights().collect()))
    assert traffic_of(filled) == traffic_of(looped)


def test_interrupted_backfill_resumes_with_the_same_result(spark, scratch, monkeypatch):
    recs, countries = random_records(spark, 5), golden_airports(spark)
    whole = warehouse(spark, f"{scratch}-whole")
    jobs.backfill_days(whole, recs, countries, HUB, days_per_step=2, strict=False)
    broken = warehouse(spark, f"{scratch}-broken")
    calls = {"n": 0}
    original = Warehouse.write_flights

    def failing(self, rows):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("executor lost")
        return original(self, rows)

    monkeypatch.setattr(Warehouse, "write_flights", failing)
    with pytest.raises(RuntimeError):
        jobs.backfill_days(broken, recs, countries, HUB, days_per_step=2, strict=False)
    monkeypatch.setattr(Warehouse, "write_flights", original)
    jobs.backfill_days(broken, recs, countries, HUB, days_per_step=2, strict=False)
    assert sorted(map(repr, broken.flights().collect())) == sorted(map(repr, whole.flights().collect()))
    assert traffic_of(broken) == traffic_of(whole)
    jobs.backfill_days(broken, recs, countries, HUB, days_per_step=2, strict=False)
    assert sorted(map(repr, broken.flights().collect())) == sorted(map(repr, whole.flights().collect()))


def test_reload_is_idempotent_and_order_free(spark, scratch):
    recs = random_records(spark, 9)
    wh = warehouse(spark, scratch)
    first = sorted(map(repr, jobs.reload_flights(wh, recs, HUB, strict=False).collect()))
    assert sorted(map(repr, jobs.reload_flights(wh, recs.repartition(3), HUB, strict=False).collect())) == first
    other = warehouse(spark, f"{scratch}-2")
    shuffled = recs.orderBy(F.rand(3))
    assert sorted(map(repr, jobs.reload_flights(other, shuffled, HUB, strict=False).collect())) == first


def test_reload_and_reenrich_restores_countries_only_through_the_map(spark, scratch):
    wh = warehouse(spark, scratch)
    loaded_start(spark, wh)
    recs, countries = random_records(spark, 4), golden_airports(spark)
    got = jobs.reload_and_reenrich(wh, recs, countries, HUB, strict=False).collect()
    assert all(r["arrival_country"] != "OLD" and r["arrival_country"] != "KEEP" for r in got)
    assert not any(r["flight_number"] in ("0777", "0778") for r in got)


def test_reload_from_documents_quarantines_and_strict_checks_only_the_key(spark, scratch):
    import json

    from flightdeck.sources.snapshots import UNPARSABLE

    # Made-up API responses: one good, one truncated, one with a junk delay and one with a junk key time.
    good = {"flight_date": "2025-03-01", "departure": {"icao": HUB, "scheduled": "2025-03-01T06:10:00Z", "delay": "x"},
            "arrival": {"iata": "A01"}, "flight": {"number": "0101"}}
    junk_key = {"flight_date": "2025-03-01", "departure": {"icao": HUB, "scheduled": "TBA"}, "flight": {"number": "0102"}}
    ddl = "snapshot_id bigint, file_name string, direction string, airport_icao string, run_date date, body string"
    day = dt.date(2025, 3, 1)
    rows = [(1, "a", "departure", HUB, day, json.dumps({"data": [good, good]})),
            (2, "b", "departure", HUB, day, '{"data": [')]
    wh = warehouse(spark, scratch)
    got = jobs.reload_flights_from_documents(wh, spark.createDataFrame(rows, ddl), HUB, f"{scratch}/q").collect()
    assert [r["flight_number"] for r in got] == ["0101"] and got[0]["dep_delay"] is None
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/q").collect()] == [(2, "b", UNPARSABLE)]
    bad = rows + [(3, "c", "departure", HUB, day, json.dumps({"data": [junk_key]}))]
    other = warehouse(spark, f"{scratch}-2")
    with pytest.raises(UncastableValueError, match="TBA"):
        jobs.reload_flights_from_documents(other, spark.createDataFrame(bad, ddl), HUB, f"{scratch}/q2")
    assert other.flights().count() == 0


def test_rerun_with_another_step_size_changes_nothing(spark, scratch):
    recs, countries = random_records(spark, 6), golden_airports(spark)
    wh = warehouse(spark, scratch)
    loaded_start(spark, wh)
    jobs.backfill_days(wh, recs, countries, HUB, days_per_step=4, strict=False)
    before = sorted(map(repr, wh.flights().collect()))
    jobs.backfill_days(wh, recs, countries, HUB, days_per_step=1, strict=False)
    assert sorted(map(repr, wh.flights().collect())) == before


def test_command_line_daily_run_and_backup(spark, scratch):
    import uuid as _uuid

    from flightdeck.__main__ import parse, run

    folder = f"{scratch}/in"
    golden_records(spark).write.parquet(f"{folder}/records")
    rows = [(k, f"A{k:02d}", "N" + chr(65 + k)) for k in range(25)] + [(100, "HUB", "PL")]
    airports_frame(spark, rows).write.parquet(f"{folder}/airports.parquet")
    common = ["--database", f"cli_{_uuid.uuid4().hex[:8]}", "--location", f"{scratch}/db",
              "--records", f"{folder}/records", "--airports", f"{folder}/airports.parquet", "--icao", HUB]
    assert run(spark, parse(["daily-run", *common, "--day", D15])) == 4
    assert run(spark, parse(["daily-run", *common, "--day", D16])) == 5
    assert run(spark, parse(["backup", *common, "--day", D16])) == 5


def test_command_line_staged_loads(spark, scratch):
    import uuid as _uuid

    from flightdeck.__main__ import parse, run
    from flightdeck.operators.feed import airport_feed, flight_details
    from flightdeck.operators.traffic import hourly_buckets
    from flightdeck.sinks.csv import write_staged_days

    recs = golden_records(spark)
    feed = airport_feed(recs, HUB)
    staged = f"{scratch}/staged"
    write_staged_days(spark, flight_details(feed), staged, "detailed_flights")
    write_staged_days(spark, hourly_buckets(feed).select("run_date", "date", "hour", "flights_count", "operation_type"),
                      staged, "daily_traffic")
    common = ["--database", f"cli_{_uuid.uuid4().hex[:8]}", "--location", f"{scratch}/db", "--staged", staged]
    assert run(spark, parse(["load-staged-traffic", *common])) == 4
    assert run(spark, parse(["load-staged-flights", *common])) == 5
