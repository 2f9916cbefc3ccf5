"""Flights kept current by appends, by new batches only, and in later sessions.  All flights here are made up."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from flightdeck.operators.casting import UncastableValueError
from flightdeck.operators.enrich import airport_country_map
from flightdeck.plans import jobs
from flightdeck.plans.flight_log import CHANGES, TABLE, FlightLog
from flightdeck.plans.new_batches import load_new_batches
from flightdeck.plans.warehouse import Warehouse
from flightdeck.schemas import DETAIL_COLUMNS, FLIGHT_COLUMNS, FLIGHTS
from flightdeck.sinks.csv import write_staged
from flightdeck.sources.staged import read_staged
from tests.builders import airports_frame
from tests.test_merge_and_enrich import flight
from tests.test_warehouse import DETAIL_DDL, files_of, local

STAGED_DDL = ", ".join(f"{c} string" for c in DETAIL_COLUMNS)


def open_new(spark, folder):
    """The database in ``folder`` as a session with an empty catalog sees it."""
    return Warehouse.open(spark, f"i_{uuid.uuid4().hex[:10]}", folder)


def winner(number, status, run, ts=dt.datetime(2025, 3, 1, 6)):
    return (*flight(number, status=status, ts=ts)[:20], run)


def staged(number, status, time="2025-03-01T06:00:00Z"):
    row = dict.fromkeys(DETAIL_COLUMNS)
    return tuple((row | {"flight_number": number, "flight_status": status, "operation_type": "departure", "scheduled_datetime": time}).values())


def rows_of(df):
    return sorted(map(repr, df.select(*FLIGHT_COLUMNS).collect()))


def test_an_append_writes_its_own_rows_only(spark, scratch):
    wh = open_new(spark, scratch)
    log = FlightLog(wh)
    many = [flight(str(i), ts=dt.datetime(2025, 3, 1 + i % 5, 6)) for i in range(200)]
    log.ensure(spark.createDataFrame(many, FLIGHTS))
    before = files_of(local(f"{scratch}/{TABLE}"))
    ddl = f"{DETAIL_DDL}, run_date date"
    newer = spark.createDataFrame([winner("0", "landed", dt.date(2025, 3, 3)), winner("new", "active", dt.date(2025, 3, 3))], ddl)
    older = spark.createDataFrame([winner("0", "scheduled", dt.date(2025, 3, 1))], ddl)
    log.append(newer, "first")
    log.append(newer, "first")
    log.append(older, "second")
    assert files_of(local(f"{scratch}/{TABLE}")) == before and wh.read(CHANGES).count() == 3
    expected = rows_of(log.rows())
    got = {r["flight_number"]: r["flight_status"] for r in log.rows().collect()}
    assert len(got) == 201 and (got["0"], got["new"], got["1"]) == ("landed", "active", None)
    log.compact()
    assert rows_of(log.rows()) == rows_of(wh.read(TABLE)) == expected
    again = FlightLog(open_new(spark, scratch))
    again.ensure()
    again.append(older, "third")
    assert rows_of(again.rows()) == expected


def test_a_fill_that_stopped_is_done_again(spark, scratch, monkeypatch):
    wh = open_new(spark, scratch)
    initial = spark.createDataFrame([flight("1"), flight("2")], FLIGHTS)
    with monkeypatch.context() as broken:
        broken.setattr(FlightLog, "_write", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            FlightLog(wh).ensure(initial)
    FlightLog(wh).ensure(initial)
    assert FlightLog(wh).rows().count() == 2


def test_new_batches_equal_a_full_load_whatever_their_order(spark, scratch):
    batches = {
        "2025-03-01": [staged("1", "scheduled"), staged("2", "scheduled"), staged(None, "x")],
        "2025-03-02": [staged("1", "active"), staged("3", "a"), staged("3", "b")],
        "2025-03-03": [staged("1", "landed"), staged("4", "landed", "soon")],
    }
    loaded = spark.createDataFrame([flight(n, status="old", ts=dt.datetime(2025, 3, 1, 6)) for n in "29"], FLIGHTS)
    wh, whole, root = open_new(spark, scratch), open_new(spark, f"{scratch}-whole"), f"{scratch}-staged"
    for database in (wh, whole):
        database.load_flights(loaded)
    assert rows_of(load_new_batches(wh, root)) == rows_of(loaded)
    for day in ("2025-03-03", "2025-03-01", "2025-03-02"):
        write_staged(spark.createDataFrame(batches[day], STAGED_DDL), root, "detailed_flights", day)
        if day == "2025-03-03":
            with pytest.raises(UncastableValueError):
                load_new_batches(wh, root)
        got = load_new_batches(wh, root, strict=False, compact_every=2)
    assert rows_of(got) == rows_of(jobs.load_staged_flights(whole, read_staged(spark, root), strict=False))
    runs = {r["flight_number"]: r["source_run_date"] for r in got.collect()}
    assert runs == {"1": dt.date(2025, 3, 3), "2": dt.date(2025, 3, 1), "3": dt.date(2025, 3, 2), "9": None}
    before = files_of(local(f"{scratch}/{TABLE}"))
    again = open_new(spark, scratch)
    assert rows_of(load_new_batches(again, root, strict=False)) == rows_of(got) and files_of(local(f"{scratch}/{TABLE}")) == before
    write_staged(spark.createDataFrame([staged("3", "a")], STAGED_DDL), root, "detailed_flights", "2025-03-02")
    mended = {r["flight_number"]: r["flight_status"] for r in load_new_batches(again, root, strict=False).collect()}
    assert (mended["3"], mended["1"]) == ("a", "landed")


def test_a_later_session_finds_tables_and_backups(spark, scratch):
    first = open_new(spark, scratch)
    first.load_flights(spark.createDataFrame([flight("1"), flight("2", ts=dt.datetime(2025, 3, 4, 1))], FLIGHTS))
    name = first.backup("flights", "2025-03-05")
    later = open_new(spark, scratch)
    assert {r["table_name"]: r["is_backup"] for r in later.tables().collect()} == {"flights": False, "hourly_traffic": False, name: True}
    assert later.read(name).schema.simpleString() == first.read(name).schema.simpleString()
    jobs.merge_flights(later, spark.createDataFrame([flight("3")[:20]], DETAIL_DDL))
    assert later.backup("flights", "2025-03-05") == name and later.validate(name).first()["row_count"] == 2
    restored = jobs.restore_flights(later, spark.createDataFrame([], f"{STAGED_DDL}, run_date date"), "2025-03-05")
    assert sorted(r["flight_number"] for r in restored.collect()) == ["1", "2"]
    later.drop("flights")
    assert "flights" not in {r["table_name"] for r in open_new(spark, scratch).tables().collect()}


def test_enriching_a_day_reads_changed_folders_only(spark, scratch):
    wh = open_new(spark, scratch)
    late, early = dt.datetime(2025, 3, 2, 0, 30), dt.datetime(2025, 3, 1, 23)
    day = dt.date(2025, 3, 1)
    rows = [dict(zip(FLIGHT_COLUMNS, flight(str(i), ts=ts))) | {"flight_date": d, "arr_iata": "A01"}
            for i, (ts, d) in enumerate([(early, day), (late, day), (late, None), (dt.datetime(2025, 3, 9, 5), dt.date(2025, 3, 9))])]
    wh.load_flights(spark.createDataFrame([tuple(r[c] for c in FLIGHT_COLUMNS) for r in rows], FLIGHTS))
    assert wh.days_with_flight_date(day) == [day, dt.date(2025, 3, 2)]
    index = files_of(local(f"{scratch}/flight_dates_by_folder"))
    countries = airport_country_map(airports_frame(spark, [(1, "A01", "NA")]))
    got = {r["flight_number"]: r["arrival_country"] for r in jobs.enrich_day(wh, countries, day).collect()}
    assert got == {"0": "NA", "1": "NA", "2": None, "3": None}
    assert wh.days_with_flight_date(dt.date(2025, 3, 9)) == [dt.date(2025, 3, 9)]
    changed = set(files_of(local(f"{scratch}/flight_dates_by_folder")).items()) - set(index.items())
    assert not any("2025-03-09" in path for path, _ in changed)
    wh.drop("flights")
    wh.ensure_tables()
    assert wh.days_with_flight_date(day) == []


def test_each_staged_day_is_read_by_its_own_header(spark, scratch):
    headers = {
        "2025-03-01": ("date,hour,flights_count,operation_type", "2025-03-01,1,7,arrival"),
        "2025-03-02": ("operation_type,hour,date", "arrival,2,2025-03-02"),
        "2025-03-03": ('"flights_count","extra",hour,date,operation_type', "9,x,3,2025-03-03,departure"),
    }
    for day, lines in headers.items():
        folder = local(f"{scratch}/daily_traffic_{day}_csv")
        os.makedirs(folder)
        with open(os.path.join(folder, "part-0.csv"), "w") as file:
            file.write("\n".join(lines) + "\n")
    os.makedirs(local(f"{scratch}/daily_traffic_2025-03-04_csv"))
    got = sorted(tuple(r)[1:] for r in read_staged(spark, scratch, "daily_traffic").collect())
    assert got == [("2025-03-01", "1", "7", "arrival"), ("2025-03-02", "2", None, "arrival"), ("2025-03-03", "3", "9", "departure")]
    assert read_staged(spark, scratch, "daily_traffic", days=["2025-03-02", "2025-03-09"]).count() == 1
