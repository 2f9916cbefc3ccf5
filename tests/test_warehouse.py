"""Tables: creation, partition rewrites, columns, backups, drops.

Flights and documents here are made up for the tests.
"""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from flightdeck.plans import jobs
from flightdeck.plans.warehouse import BackupError, Warehouse
from flightdeck.schemas import FLIGHTS
from tests.test_merge_and_enrich import flight

DETAIL_DDL = ", ".join(f"{c.name} {c.dataType.simpleString()}" for c in FLIGHTS.fields[:20])


def new_warehouse(spark, scratch):
    return Warehouse.open(spark, f"t_{uuid.uuid4().hex[:10]}", scratch)


def files_of(folder):
    out = {}
    for base, _, names in os.walk(folder):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(base, n)
                out[p] = os.stat(p).st_mtime_ns
    return out


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_upsert_rewrites_only_touched_day_folders(spark, scratch):
    wh = new_warehouse(spark, scratch)
    day1 = dt.datetime(2025, 3, 1, 6)
    day2 = dt.datetime(2025, 3, 2, 6)
    wh.load_flights(spark.createDataFrame([flight("1", ts=day1), flight("2", ts=day2)], FLIGHTS))
    folder = local(f"{scratch}/flights/scheduled_date=2025-03-01")
    before = files_of(folder)
    assert before
    batch = spark.createDataFrame([flight("2", status="landed", ts=day2)[:20]], DETAIL_DDL)
    jobs.merge_flights(wh, batch)
    assert files_of(folder) == before
    got = {r["flight_number"]: r["flight_status"] for r in wh.flights().collect()}
    assert got == {"1": None, "2": "landed"}
    jobs.merge_flights(wh, batch)
    assert wh.flights().count() == 2


def test_ensure_tables_keeps_data_and_ensure_column_is_idempotent(spark, scratch):
    wh = new_warehouse(spark, scratch)
    wh.load_flights(spark.createDataFrame([flight("1")], FLIGHTS))
    wh.ensure_tables()
    assert wh.flights().count() == 1
    assert wh.ensure_column("flights", "arrival_country", "string") is False
    assert wh.ensure_column("flights", "remark", "string") is True
    assert wh.ensure_column("flights", "remark", "string") is False
    cols = wh.columns("flights").collect()
    assert [r["column_name"] for r in cols][-2:] == ["arrival_country", "remark"]
    assert [r["position"] for r in cols] == list(range(1, len(cols) + 1))
    assert wh.read("flights").where(F.col("remark").isNotNull()).count() == 0


def test_backup_first_wins_and_empty_source_fails(spark, scratch):
    wh = new_warehouse(spark, scratch)
    wh.load_flights(spark.createDataFrame([flight("1"), flight("1")], FLIGHTS))
    name = wh.backup("flights", dt.date(2025, 4, 30))
    assert name == "flights_backup_2025_04_30"
    assert wh.validate(name).first()["row_count"] == 2
    jobs.merge_flights(wh, spark.createDataFrame([flight("5")[:20]], DETAIL_DDL))
    assert wh.backup("flights", "2025-04-30") == name
    assert wh.read(name).count() == 2
    empty = new_warehouse(spark, f"{scratch}-empty")
    empty.ensure_tables()
    with pytest.raises(BackupError):
        empty.backup("flights", "2025-04-30")
    assert not empty.exists("flights_backup_2025_04_30")
    with pytest.raises(BackupError):
        empty.validate("flights")
    with pytest.raises(BackupError):
        empty.validate("no_such_table")


def test_drop_keeps_backups_and_lists_tables(spark, scratch):
    wh = new_warehouse(spark, scratch)
    wh.load_flights(spark.createDataFrame([flight("1")], FLIGHTS))
    wh.backup("flights", "2025-04-30")
    wh.drop("flights")
    wh.drop("flights")
    listed = {r["table_name"]: r["is_backup"] for r in wh.tables().collect()}
    assert listed == {"hourly_traffic": False, "flights_backup_2025_04_30": True}
    assert not os.path.exists(local(f"{scratch}/flights"))
    wh.ensure_tables()
    assert wh.flights().count() == 0


def test_a_new_catalog_reattaches_existing_tables(spark, scratch):
    wh = new_warehouse(spark, scratch)
    wh.load_flights(spark.createDataFrame([flight("1"), flight("2", ts=dt.datetime(2025, 3, 4, 1))], FLIGHTS))
    again = Warehouse.open(spark, f"t_{uuid.uuid4().hex[:10]}", scratch)
    again.ensure_tables()
    assert sorted(r["flight_number"] for r in again.flights().collect()) == ["1", "2"]
    jobs.merge_flights(again, spark.createDataFrame([flight("3")[:20]], DETAIL_DDL))
    assert again.flights().count() == 3


def test_read_snapshot_files_by_name_and_day(spark, scratch):
    import json

    from flightdeck.sources.snapshots import explode_records, read_snapshot_files

    folder = local(scratch)
    os.makedirs(folder, exist_ok=True)
    # Made-up API responses, pretty-printed over several lines like saved files.
    docs = {"flights_dep_2025-03-01.json": {"data": [{"flight": {"number": "1"}}, {"flight": {"number": "2"}}]},
            "flights_arr_2025-03-01.json": {"data": []},
            "flights_arr_2025-03-02.json": {"data": [{"flight": {"number": "3"}}]}}
    for name, doc in docs.items():
        with open(os.path.join(folder, name), "w") as fh:
            json.dump(doc, fh, indent=2)
    files = read_snapshot_files(spark, scratch, "XHUB")
    assert sorted((r["direction"], str(r["run_date"])) for r in files.collect()) == [
        ("arrival", "2025-03-01"), ("arrival", "2025-03-02"), ("departure", "2025-03-01")]
    numbers = sorted(r["flight"]["number"] for r in explode_records(files).collect())
    assert numbers == ["1", "2", "3"]
    assert read_snapshot_files(spark, scratch, "XHUB", days=["2025-03-02"]).count() == 1
    assert read_snapshot_files(spark, f"{scratch}/none", "XHUB").count() == 0


def test_rewrites_keep_other_partitions_whatever_the_session_setting(spark, scratch):
    wh = new_warehouse(spark, scratch)
    wh.ensure_tables()
    spark.sql(f"CREATE TABLE {wh.name('plain')} (v INT, p INT) USING parquet PARTITIONED BY (p)")
    key = "spark.sql.sources.partitionOverwriteMode"
    assert spark.conf.get(key).lower() == "static"
    for table in ("plain", "hourly_traffic"):
        if table == "plain":
            first, second = [(1, 1), (2, 2)], [(9, 2)]
            ddl = "v int, p int"
        else:
            first = [(dt.date(2025, 3, 1), 1, "arrival", 1), (dt.date(2025, 3, 2), 1, "arrival", 2)]
            second = [(dt.date(2025, 3, 2), 1, "arrival", 9)]
            ddl = "date date, hour int, operation_type string, flights_count int"
        wh.overwrite_partitions(table, spark.createDataFrame(first, ddl))
        wh.overwrite_partitions(table, spark.createDataFrame(second, ddl))
        assert wh.read(table).count() == 2
    assert spark.conf.get(key).lower() == "static"


def test_bucketed_flights_merge_without_shuffling_the_table(spark, scratch):
    from flightdeck.operators.merge import upsert_flights

    wh = Warehouse.open(spark, f"t_{uuid.uuid4().hex[:10]}", scratch, flight_buckets=4)
    wh.load_flights(spark.createDataFrame([flight(str(i), ts=dt.datetime(2025, 3, 1 + i % 3, 6)) for i in range(30)], FLIGHTS))
    batch = spark.createDataFrame([flight("1", status="landed", ts=dt.datetime(2025, 3, 2, 6))[:20],
                                   flight("99", ts=dt.datetime(2025, 3, 2, 6))[:20]], DETAIL_DDL)
    merged = upsert_flights(wh.flights_slice([dt.date(2025, 3, 2)]), batch)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    plain = Warehouse.open(spark, f"t_{uuid.uuid4().hex[:10]}", f"{scratch}-plain")
    plain.load_flights(wh.flights())
    plain_plan = upsert_flights(plain.flights_slice([dt.date(2025, 3, 2)]), batch)._jdf.queryExecution().executedPlan().toString()
    assert plain_plan.count("Exchange hashpartitioning") == 2
    jobs.merge_flights(wh, batch)
    got = {r["flight_number"]: r["flight_status"] for r in wh.flights().collect()}
    assert len(got) == 31 and got["1"] == "landed" and got["99"] is None
