"""Reports on raw records and stored tables, on rows made up for the tests."""

import datetime as dt
import json

from flightdeck.operators import reports
from flightdeck.plans import jobs
from flightdeck.sources import snapshots
from flightdeck.sources.staged import read_staged
from tests.builders import HUB, airports_frame, endpoint, records_frame
from tests.test_document_jobs import DAY, docs_frame, flight

NEXT = DAY + dt.timedelta(days=1)


def test_airlines_count_each_physical_flight_once_by_its_latest_run(spark):
    def row(run, code, airline, status="landed", delay=None, shared=None, time="2025-03-01T06:00:00Z"):
        return (1, run, None, None, status, endpoint(scheduled=time), endpoint(delay=delay), (None, airline, None), ("1", None, code, shared))

    partner = (None, "aa ", None, " aa1")
    rows = [
        row(DAY, "AA1", "AA", "cancelled"), row(NEXT, "aa1", "AA", delay=10), row(NEXT, "BB7", "BB", delay=30, shared=partner),
        row(NEXT, "AA1", "AA", "cancelled", 5, time="2025-03-02T06:00:00Z"), row(DAY, "CC1", None, delay=-4), row(DAY, "CC2", " "),
        row(DAY, None, "AA"), row(DAY, "AA9", "AA", time="soon"),
    ]
    got = {r["airline_iata"]: tuple(r)[1:] for r in reports.airline_reliability(records_frame(spark, rows * 2)).collect()}
    assert got == {"AA": (2, 1, 1, 30.0), None: (2, 0, 1, -4.0)}


def test_country_gaps_name_the_first_reason(spark):
    airports = airports_frame(spark, [(1, "ONE", "PL"), (2, "TWO", "PL"), (3, "TWO", "DE"), (4, "NIL", None), (5, " low", "NA"), (6, "one", "FR")])
    flights = spark.createDataFrame([(c,) for c in ["ONE", "TWO", "TWO", "NIL", "LOW", "XXX", None]], "arr_iata string")
    got = {r["arr_iata"]: tuple(r)[1:] for r in reports.country_gaps(flights, airports).collect()}
    assert got == {
        "TWO": ("several_countries", 2, ["DE", "PL"]), "NIL": ("no_country", 1, []), "LOW": ("other_form", 1, ["NA"]),
        "XXX": ("not_listed", 1, []), None: ("no_code", 1, [])}


def test_forecast_follows_weekday_and_hour(spark):
    ddl = "date date, hour int, operation_type string, flights_count int"
    rows = [(DAY + dt.timedelta(days=i), 8, "arrival", 20 if i % 7 == 0 else 6) for i in range(28)]
    got = {(r["date"], r["hour"], r["operation_type"]): r["expected_count"] for r in reports.forecast_traffic(spark.createDataFrame(rows, ddl)).collect()}
    first = DAY + dt.timedelta(days=28)
    assert len(got) == 336 and got[first, 8, "arrival"] == 14 and got[first + dt.timedelta(days=1), 8, "arrival"] == 7
    assert got[first, 9, "arrival"] == got[first, 8, "departure"] == 0
    assert reports.forecast_traffic(spark.createDataFrame(rows[:1], ddl)).count() == 336
    assert reports.forecast_traffic(spark.createDataFrame([], ddl)).count() == 0


def test_format_report_lists_every_field_and_type(spark):
    docs = docs_frame(spark, [
        ("a", DAY, "departure", {"data": [{"a": 1, "b": {"c.d": None, "": [{"x": 1}]}}, {"a": "1", "b": True}]}),
        ("a", NEXT, "arrival", {"data": [{"a": 2.5}, "text", None]}), ("b", DAY, "arrival", "broken"),
        ("c", NEXT, "arrival", '{"data": [{"a": 1, "a": 2}]}'),
    ])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in snapshots.document_format_report(docs).collect()}
    assert got == {
        ("", "object"): (4, DAY, NEXT), ("", "string"): (1, NEXT, NEXT), ("", "null"): (1, NEXT, NEXT), ("a", "number"): (2, DAY, NEXT),
        ("a", "string"): (1, DAY, DAY), ("b", "object"): (1, DAY, DAY), ("b", "boolean"): (1, DAY, DAY), ("b.c.d", "null"): (1, DAY, DAY),
        ("b.", "array"): (1, DAY, DAY)}
    assert snapshots.document_format_report(docs.limit(0)).count() == 0


def test_days_are_staged_from_documents_and_replaced(spark, scratch):
    docs = docs_frame(spark, [
        ("a", DAY, "departure", {"data": [flight("1"), flight("1"), flight(" 2", "soon"), flight(None)]}), ("b", NEXT, "arrival", {"data": []}),
        ("c", NEXT + dt.timedelta(days=1), "arrival", "broken"),
    ])
    for _ in range(2):
        rows = jobs.stage_days_from_documents(docs, HUB, f"{scratch}/staged", f"{scratch}/rejected")
        assert sorted((r["run_date"], r["flight_number"], r["scheduled_datetime"]) for r in rows.collect()) == [
            (DAY, " 2", "soon"), (DAY, "1", "2025-03-01T06:10:00Z"), (DAY, "1", "2025-03-01T06:10:00Z")]
        counts = read_staged(spark, f"{scratch}/staged", "daily_traffic").collect()
        assert [tuple(r) for r in counts] == [(DAY, "2025-03-01", "6", "3", "departure")]
    assert {r["reason"] for r in spark.read.parquet(f"{scratch}/rejected").collect()} == {"unparsable"}
    assert json.dumps(sorted(r["snapshot_id"] for r in spark.read.parquet(f"{scratch}/rejected").collect())) == "[2, 2]"
