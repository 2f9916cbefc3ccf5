"""Jobs fed by raw documents, and the table jobs around a bad load.  All documents here are made up."""

import datetime as dt
import json
import os

import pytest

from flightdeck import __main__ as command_line
from flightdeck.operators.enrich import airport_country_map
from flightdeck.plans import jobs
from flightdeck.plans.warehouse import BackupError, Warehouse
from flightdeck.schemas import DETAIL_COLUMNS, FLIGHTS_TABLE
from flightdeck.sinks.csv import write_staged
from flightdeck.sinks.json_archive import land_snapshots
from flightdeck.sources import snapshots
from flightdeck.sources.staged import read_staged
from flightdeck.operators.feed import airport_feed
from flightdeck.operators.reports import operating_movements
from tests.builders import HUB, airports_frame, record, records_frame

DOCS = "snapshot_id bigint, file_name string, direction string, airport_icao string, run_date date, body string"
DAY = dt.date(2025, 3, 1)


def flight(number, time="2025-03-01T06:10:00Z", **more):
    return {"flight_date": "2025-03-01", "departure": {"icao": HUB, "scheduled": time}, "arrival": {"iata": "A01"},
            "flight": {"number": number, "icao": f"ab{number} "}, **more}


def docs_frame(spark, rows):
    """(file, day, direction, body) rows with ids in order."""
    return spark.createDataFrame(
        [(i, f, direction, HUB, day, body if isinstance(body, (str, type(None))) else json.dumps(body))
         for i, (f, day, direction, body) in enumerate(rows)], DOCS)


def open_warehouse(spark, folder, name):
    return Warehouse.open(spark, f"{name}_{abs(hash(folder))}", folder)


def test_one_odd_field_costs_only_that_field(spark):
    good, odd = flight("1"), flight("2", arrival="oops", airline=[])
    whole = json.dumps({"data": [good, odd, None, "text"]})
    bodies = [whole, whole + " x", whole + "}", whole[:-3], None, "", "[]", '{"data": {}}', '{"data": "[1]"}', ' {"data": []} ',
              whole + ',"x":{}', whole + ',"complete":2', whole + "," + whole]
    docs = docs_frame(spark, [("f", DAY, "departure", b) for b in bodies])
    rows = snapshots.explode_records(docs).orderBy("position").collect()
    assert [(r["snapshot_id"], r["flight"] and r["flight"]["number"]) for r in rows] == [(0, "1"), (0, "2"), (0, None), (0, None)]
    assert rows[1]["arrival"] is None and rows[1]["airline"] is None and rows[1]["departure"]["icao"] == HUB
    reasons = {r["snapshot_id"]: r["reason"] for r in snapshots.rejected_documents(docs).collect()}
    assert reasons == {**dict.fromkeys([1, 2, 3, 4, 5, 10, 11, 12], "unparsable"), **dict.fromkeys([6, 7, 8], "no_data_array")}


def test_records_without_a_readable_time_change_no_count(spark, scratch):
    wh = open_warehouse(spark, scratch, "unreadable")
    wh.load_traffic(spark.createDataFrame([(DAY, 6, "departure", 9)], "date date, hour int, operation_type string, flights_count int"))
    docs = docs_frame(spark, [("a", DAY, "departure", {"data": [flight("1", None), flight("2", "TBA"), None, flight("3", "2025-03-01T07:00:00Z")]}),
                              ("b", DAY, "arrival", {"data": [flight("4")]}), ("c", DAY, "departure", "{")])
    found = jobs.load_traffic_from_documents(wh, docs, HUB, f"{scratch}/rejected")
    assert sorted(map(tuple, found.collect())) == [(DAY, 6, "departure", 9), (DAY, 7, "departure", 1)]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/rejected").collect()] == [(2, "c", "unparsable")]


def test_coverage_counts_each_file_by_its_last_valid_fetch(spark):
    later = DAY + dt.timedelta(days=2)
    docs = docs_frame(spark, [
        ("a", DAY, "departure", {"data": [flight("1")]}), ("a", DAY, "departure", {"data": [flight("1"), flight("1")]}),
        ("a", DAY, "departure", "broken"), ("b", DAY, "departure", {"data": []}),
        ("c", DAY, "arrival", {"error": 1}), ("d", later, "arrival", {"data": []}),
    ])
    got = {(r["direction"], r["run_date"].day): tuple(r)[3:] for r in snapshots.snapshot_coverage(docs).collect()}
    assert got == {("departure", 1): (2, 0, 2, "fetched"), ("arrival", 1): (1, 1, 0, "rejected"), ("arrival", 3): (1, 0, 0, "empty"),
                   **dict.fromkeys([("departure", 2), ("arrival", 2), ("departure", 3)], (0, 0, 0, "missed"))}
    assert snapshots.snapshot_coverage(docs.limit(0)).count() == 0


def test_codeshares_fold_into_the_operating_flight(spark):
    shared = flight("9", flight={"number": "9", "icao": "XY9", "codeshared": {"flight_icao": "ab1"}})
    docs = docs_frame(spark, [("a", DAY, "departure", {"data": [flight("1"), shared, shared, flight("3", time="soon")]})])
    rows = operating_movements(snapshots.latest_documents_feed(docs, HUB)).collect()
    assert [tuple(r)[1:] for r in rows] == [("departure", "AB1", 2, True)]


def test_daily_files_fill_both_tables_from_the_command_line(spark, scratch, tmp_path):
    raw = tmp_path / "raw"
    os.mkdir(raw)
    for name, body in [("dep", {"data": [flight("1"), flight("2")]}), ("arr", {"data": []})]:
        (raw / f"flights_{name}_2025-03-01.json").write_text(json.dumps(body))
    (tmp_path / "airports.csv").write_text("iata_code,iso_country\nA01,NA\n")
    args = ["--database", f"cli_{abs(hash(scratch))}", "--location", scratch, "--icao", HUB, "--documents", str(raw)]
    day = ["--day", "2025-03-01", "--airports", str(tmp_path / "airports.csv")]
    assert command_line.run(spark, command_line.parse(["daily-run", *args, *day])) == 2
    wh = Warehouse(spark, args[1], scratch)
    assert {r["arrival_country"] for r in wh.flights().collect()} == {"NA"}
    assert [r["flights_count"] for r in wh.traffic().collect()] == [2]
    assert command_line.run(spark, command_line.parse(["load-traffic", *args])) == 1
    (raw / "flights_arr_2025-03-01.json").write_text("{")
    with pytest.raises(snapshots.RejectedDocumentsError):
        command_line.run(spark, command_line.parse(["daily-run", *args, *day]))


def test_drop_starts_afresh_in_a_new_catalog(spark, scratch):
    first = open_warehouse(spark, scratch, "first")
    jobs.reload_flights(first, records_frame(spark, [record("2025-03-01", "dep", "1", "2025-03-01T06:00:00Z")]), HUB)
    second = Warehouse.open(spark, f"second_{abs(hash(scratch))}", scratch)
    second.ensure_tables()
    assert second.flights().count() == 1
    second.drop(FLIGHTS_TABLE)
    second.ensure_tables()
    assert second.flights().count() == 0


def test_late_day_does_not_overwrite_newer_rows(spark, scratch):
    def run(day, gate):
        return record(day, "dep", "1", "2025-03-05T06:00:00Z", gate=gate)

    countries = airport_country_map(airports_frame(spark, [(1, "A01", "AA")]))
    wh = open_warehouse(spark, scratch, "late")
    early, late, last = run("2025-03-01", "A"), run("2025-03-02", "B"), run("2025-03-03", "C")
    jobs.backfill_days(wh, records_frame(spark, [early, last]), countries, HUB, days_per_step=1)
    jobs.backfill_days(wh, records_frame(spark, [early, late, last]), countries, HUB, days_per_step=1)
    assert [r["dep_gate"] for r in wh.flights().collect()] == ["C"]
    applied, staged = jobs._progress(wh, HUB)
    assert len(applied) == 3 and not staged
    bad = record("2025-03-04", "dep", "2", "soon")
    with pytest.raises(ValueError):
        jobs.backfill_days(wh, records_frame(spark, [bad]), countries, HUB)


def test_restore_and_compare_with_a_backup(spark, scratch):
    def staged(day, gate, number="1"):
        values = dict(dep_gate=gate, flight_number=number, operation_type="departure", scheduled_datetime="2025-03-05T06:00:00Z")
        return (dt.date.fromisoformat(day), *[values.get(c) for c in DETAIL_COLUMNS])

    ddl = "run_date date, " + ", ".join(f"{c} string" for c in DETAIL_COLUMNS)
    wh = open_warehouse(spark, scratch, "restore")
    jobs.load_staged_flights(wh, spark.createDataFrame([staged("2025-03-01", "A"), staged("2025-03-01", "A", "2")], ddl))
    with pytest.raises(BackupError):
        jobs.restore_flights(wh, spark.createDataFrame([], ddl), "2025-03-02")
    assert wh.flights().count() == 2
    wh.backup(FLIGHTS_TABLE, "2025-03-02")
    assert jobs.compare_backup(wh, "2025-03-02").count() == 0
    jobs.load_staged_flights(wh, spark.createDataFrame([staged("2025-03-03", None), staged("2025-03-03", "X", "3")], ddl))
    changes = {r["flight_number"]: (r["change"], r["changed_columns"]) for r in jobs.compare_backup(wh, "2025-03-02").collect()}
    assert changes == {"1": ("changed", ["dep_gate"]), "3": ("added", None)}
    since = spark.createDataFrame([staged("2025-03-01", "old"), staged("2025-03-02", "B")], ddl)
    for _ in range(2):
        jobs.restore_flights(wh, since, "2025-03-02")
        assert {r["flight_number"]: r["dep_gate"] for r in wh.flights().collect()} == {"1": "B", "2": "A"}


def test_flight_history_keeps_each_change(spark, scratch):
    gates = ["A", "A", "B", None, None, "A"]
    rows = [record(f"2025-03-0{i + 1}", "dep", "1", "2025-03-09T06:00:00Z", gate=g, flight_date="2025-03-09")
            for i, g in enumerate(gates)]
    history = jobs.record_flight_history(open_warehouse(spark, scratch, "history"), records_frame(spark, rows + rows), HUB)
    got = [(r["dep_gate"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in history.orderBy("valid_from").collect()]
    assert got == [("A", 1, 3), ("B", 3, 4), (None, 4, 6), ("A", 6, None)]


def test_staged_folders_bind_by_header_and_keep_marker_text(spark, scratch):
    ddl = "date string, hour string, flights_count string, operation_type string"
    frame = spark.createDataFrame([("2025-03-01", "\\N", None, "\\\\N")], ddl)
    write_staged(frame, scratch, "daily_traffic", "2025-03-01")
    write_staged(frame.select("flights_count", "hour", "operation_type", "date"), scratch, "daily_traffic", "2025-03-02")
    rows = read_staged(spark, scratch, "daily_traffic").orderBy("run_date").collect()
    assert [tuple(r)[1:] for r in rows] == [("2025-03-01", "\\N", None, "\\\\N")] * 2


def test_empty_rerun_clears_the_day(spark, scratch):
    feed = airport_feed(records_frame(spark, [record("2025-03-01", "dep", "1", "2025-03-01T06:00:00Z")]), HUB)
    land_snapshots(feed, scratch, days=[DAY])
    assert snapshots.read_snapshots(spark, scratch).count() == 1
    land_snapshots(feed.limit(0), scratch, days=[DAY])
    assert snapshots.read_snapshots(spark, scratch).count() == 0
