"""Snapshot documents, the JSON archive and staged CSV folders."""

import datetime as dt
import json

from pyspark.sql import functions as F

from flightdeck.operators.feed import airport_feed
from flightdeck.sinks.csv import write_staged, write_staged_days
from flightdeck.sinks.json_archive import archive_documents, land_snapshots
from flightdeck.sources import snapshots
from flightdeck.sources.staged import read_staged
from tests.builders import HUB, record, records_frame

# Made-up API responses for the tests, including broken ones.
REC_A = {"flight_date": "2025-03-01", "flight_status": "landed",
         "departure": {"airport": "Łódź \"Lublinek\"", "iata": "LCJ", "icao": "XHUB", "scheduled": "2025-03-01T06:10:00+00:00",
                       "delay": "12", "gate": ""},
         "arrival": {"airport": "Remote, Field", "iata": "A01", "scheduled": "2025-03-01T08:10:00Z", "delay": 4.5},
         "airline": {"name": "Airline\n1"}, "flight": {"number": "0117", "codeshared": None},
         "aircraft": {"iata": "A320"}, "live": None}
REC_B = {"flight_date": "2025-03-01", "flight_status": "scheduled", "departure": None,
         "arrival": {"icao": "XHUB", "scheduled": "soon", "delay": 7}, "flight": {"number": "7"}}
DOCS = [
    (1, "XHUB/flights_dep_2025-03-01.json", "departure", "XHUB", dt.date(2025, 3, 1),
     json.dumps({"pagination": {"count": 3}, "data": [REC_A, REC_B, REC_A]})),
    (2, "XHUB/flights_arr_2025-03-01.json", "arrival", "XHUB", dt.date(2025, 3, 1), '{"data": []}'),
    (3, "XHUB/flights_arr_2025-03-02.json", "arrival", "XHUB", dt.date(2025, 3, 2), '{"error": {"code": "rate_limit"}}'),
    (4, "XHUB/flights_dep_2025-03-02.json", "departure", "XHUB", dt.date(2025, 3, 2), '{"data": [{"flight_date": "2025-03'),
    (5, "XHUB/flights_dep_2025-03-01.json", "departure", "XHUB", dt.date(2025, 3, 1),
     json.dumps({"data": [REC_B]}, ensure_ascii=False)),
    (6, "odd/flights_dep_2025-03-01.json.bak", "departure", "XHUB", dt.date(2025, 3, 1), '{"data": null}'),
]
DOCS_DDL = "snapshot_id bigint, file_name string, direction string, airport_icao string, run_date date, body string"


def brute_force(docs):
    """Expected (snapshot_id, position, number, dep delay, arr delay) rows and rejects, by Python's json."""
    rows, rejected = [], {}
    for sid, _, _, _, _, body in docs:
        try:
            doc = json.loads(body)
        except ValueError:
            rejected[sid] = snapshots.UNPARSABLE
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("data"), list):
            rejected[sid] = snapshots.NO_DATA_ARRAY
            continue
        for pos, rec in enumerate(doc["data"]):
            def delay(side):
                v = (rec.get(side) or {}).get("delay")
                if isinstance(v, bool) or v is None:
                    return None
                if isinstance(v, int) or (isinstance(v, str) and v.lstrip("+-").isdigit()):
                    return int(v)
                return None
            rows.append((sid, pos, (rec.get("flight") or {}).get("number"), delay("departure"), delay("arrival")))
    return rows, rejected


def test_documents_match_a_brute_force_parser(spark):
    docs = spark.createDataFrame(DOCS, DOCS_DDL)
    got = sorted(
        (r["snapshot_id"], r["position"], r["flight"]["number"] if r["flight"] else None,
         r["departure"]["delay"] if r["departure"] else None, r["arrival"]["delay"] if r["arrival"] else None)
        for r in snapshots.explode_records(docs).collect()
    )
    expected_rows, expected_rejects = brute_force(DOCS)
    assert got == sorted(expected_rows)
    rejects = {r["snapshot_id"]: r["reason"] for r in snapshots.rejected_documents(docs).collect()}
    assert rejects == {3: snapshots.NO_DATA_ARRAY, 4: snapshots.UNPARSABLE, 6: snapshots.NO_DATA_ARRAY}
    ingested = snapshots.ingest_snapshot_documents(docs).collect()
    assert len(ingested) == 4
    first = [r for r in ingested if r["snapshot_id"] == 1][0]
    assert first["departure"]["airport"] == "Łódź \"Lublinek\"" and first["departure"]["gate"] == ""
    assert first["airline"]["name"] == "Airline\n1" and first["departure"]["icao"] == "XHUB"


def test_strict_ingest_refuses_broken_documents(spark):
    import pytest

    docs = spark.createDataFrame(DOCS, DOCS_DDL)
    with pytest.raises(snapshots.RejectedDocumentsError):
        snapshots.ingest_snapshot_documents(docs, strict=True)


def test_with_run_date_uses_last_marker(spark):
    docs = spark.createDataFrame(
        DOCS + [(7, "flights_arr_2025-01-01/flights_dep_2025-03-05.json", "departure", "X", dt.date(2025, 3, 5), "{}"),
                (8, "nothing.json", "departure", "X", dt.date(2025, 3, 5), "{}")], DOCS_DDL)
    got = {r["snapshot_id"]: (r["file_run_date"], r["file_direction"]) for r in snapshots.with_run_date(docs).collect()}
    assert got[1] == (dt.date(2025, 3, 1), "departure")
    assert got[2] == (dt.date(2025, 3, 1), "arrival")
    assert got[7] == (dt.date(2025, 3, 5), "departure")
    assert got[8] == (None, None)


def odd_records(spark):
    rows = [
        record("2025-03-01", "dep", "0101", "2025-03-01T06:10:00Z", airline='Air "Quote", Inc.\nLine 2'),
        record("2025-03-01", "dep", "0101", "2025-03-01T06:10:00Z", airline='Air "Quote", Inc.\nLine 2'),
        record("2025-03-01", "arr", " 7 ", "soon", airline="Łódź", gate=""),
        record("2025-03-01", "arr", None, None, airline=None),
        record("2025-03-02", "dep", "0202", "2025-03-02T07:00:00+02:00", airline="  padded  "),
    ]
    return records_frame(spark, rows)


def test_json_archive_round_trips_and_rerun_replaces_the_day(spark, scratch):
    hub_feed = airport_feed(odd_records(spark), HUB)
    cols = ["run_date", "direction", "flight_date", "flight_status", "departure", "arrival", "airline", "flight"]
    land_snapshots(hub_feed, scratch, page_size=2)
    back = snapshots.read_snapshots(spark, scratch).select(*cols)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, hub_feed.select(*cols).collect()))
    day1 = hub_feed.where(F.col("run_date") == dt.date(2025, 3, 1)).limit(1)
    land_snapshots(day1, scratch)
    again = snapshots.read_snapshots(spark, scratch)
    assert again.where(F.col("run_date") == dt.date(2025, 3, 2)).count() == 1
    assert again.where(F.col("run_date") == dt.date(2025, 3, 1)).count() == 1
    from flightdeck.plans.workspace import list_folders
    assert sorted(list_folders(spark, f"{scratch}/run_date=2025-03-01")) == ["direction=arrival", "direction=departure"]
    pages = archive_documents(hub_feed, page_size=2).collect()
    assert max(len(p["data"]) for p in pages) <= 4


def test_staged_csv_round_trip_is_exact(spark, scratch):
    from flightdeck.operators.feed import flight_details
    from flightdeck.schemas import DETAIL_COLUMNS

    details = flight_details(airport_feed(odd_records(spark), HUB))
    day1 = details.where(F.col("run_date") == dt.date(2025, 3, 1)).select(*DETAIL_COLUMNS)
    write_staged(day1, scratch, "detailed_flights", "2025-03-01")
    back = read_staged(spark, scratch).select(*DETAIL_COLUMNS)
    expected = day1.select(*[F.col(c).cast("string") for c in DETAIL_COLUMNS])
    assert sorted(map(repr, back.collect())) == sorted(map(repr, expected.collect()))
    assert read_staged(spark, f"{scratch}/nothing-here").count() == 0


def test_bulk_staging_writes_one_folder_per_day(spark, scratch):
    from flightdeck.operators.feed import flight_details
    from flightdeck.plans.workspace import list_folders

    details = flight_details(airport_feed(odd_records(spark), HUB))
    write_staged_days(spark, details, scratch, "detailed_flights")
    assert sorted(list_folders(spark, scratch)) == ["details_2025-03-01_csv", "details_2025-03-02_csv"]
    back = read_staged(spark, scratch)
    expected = details.select("run_date", *[F.col(c).cast("string") for c in details.columns if c != "run_date"])
    assert sorted(map(repr, back.collect())) == sorted(map(repr, expected.collect()))


def test_archive_pages_spread_exact_copies(spark):
    copies = [record("2025-03-01", "dep", "0101", "2025-03-01T06:10:00Z")] * 500
    hub_feed = airport_feed(records_frame(spark, copies).repartition(3), HUB)
    pages = archive_documents(hub_feed, page_size=50).collect()
    sizes = sorted(len(p["data"]) for p in pages if p["direction"] == "departure")
    assert sum(sizes) == 500 and max(sizes) <= 100


def test_airport_csv_keeps_text_as_written(spark, scratch):
    import os

    from flightdeck.sources.airports import read_airports

    folder = scratch[len("file:"):] if scratch.startswith("file:") else scratch
    os.makedirs(folder, exist_ok=True)
    # A made-up airport list with quotes, commas, Unicode, padding and empty values.
    with open(os.path.join(folder, "airports.csv"), "w") as fh:
        fh.write('airport_id,name,iso_country,iata_code\n1,"Big, ""Intl""",NA,ABC\n2,Łódź,PL,\n3,x,,""\n4,y, QA , abc \n')
    got = [tuple(r) for r in read_airports(spark, f"{scratch}/airports.csv").collect()]
    assert got == [("ABC", "NA"), (None, "PL"), ("", None), (" abc ", " QA ")]
