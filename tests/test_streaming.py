"""Streams: any order, any batch size, restarts neither lose nor repeat effects.

Records, staged rows and documents here are made up for the tests.
"""

import datetime as dt
import glob
import os
import shutil
import uuid

from pyspark.sql import functions as F

from flightdeck.operators import feed, traffic
from flightdeck.plans import jobs
from flightdeck.plans.warehouse import Warehouse
from flightdeck.sources import snapshots
from flightdeck.streaming import archive, documents, flights, staged_traffic
from flightdeck.streaming import traffic as streamed_traffic
from flightdeck.streaming.common import read_files
from tests.builders import HUB
from tests.test_documents_and_sinks import DOCS, DOCS_DDL
from tests.test_jobs import random_records


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def split_into_files(df, folder, key, descending=True):
    """Write one Parquet file per value of ``key`` (newest first by default); return their paths."""
    values = sorted((r[0] for r in df.select(key).distinct().collect()), reverse=descending)
    paths = []
    for i, v in enumerate(values):
        out = f"{folder}/_tmp{i}"
        df.where(F.col(key) == v).coalesce(1).write.parquet(out)
        part = glob.glob(f"{local(out)}/part-*.parquet")[0]
        paths.append((part, f"{local(folder)}/src/chunk_{i:03d}.parquet"))
    os.makedirs(f"{local(folder)}/src", exist_ok=True)
    return paths


def deliver(paths):
    for src, dst in paths:
        shutil.copyfile(src, dst)


def new_warehouse(spark, scratch):
    wh = Warehouse.open(spark, f"s_{uuid.uuid4().hex[:10]}", f"{scratch}/db")
    wh.ensure_tables()
    return wh


def test_stream_hourly_traffic_survives_restart(spark, scratch):
    recs = random_records(spark, 11)
    files = split_into_files(recs, scratch, "run_date")
    wh = new_warehouse(spark, scratch)
    checkpoint = f"{scratch}/ckpt"
    half = len(files) // 2
    deliver(files[:half])
    src = read_files(spark, f"{scratch}/src", recs.schema, files_per_batch=1)
    streamed_traffic.stream_hourly_traffic(wh, src, HUB, checkpoint)
    deliver(files[half:])
    src = read_files(spark, f"{scratch}/src", recs.schema, files_per_batch=2)
    got = streamed_traffic.stream_hourly_traffic(wh, src, HUB, checkpoint)
    expected = traffic.hourly_traffic(recs, HUB)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    again = streamed_traffic.stream_hourly_traffic(wh, read_files(spark, f"{scratch}/src", recs.schema), HUB, checkpoint)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, expected.collect()))


def test_stream_flights_upsert_late_snapshots_do_not_undo_newer(spark, scratch):
    recs = random_records(spark, 12)
    files = split_into_files(recs, scratch, "run_date", descending=True)
    wh = new_warehouse(spark, scratch)
    checkpoint = f"{scratch}/ckpt"
    deliver(files[:2])
    flights.stream_flights_upsert(wh, read_files(spark, f"{scratch}/src", recs.schema, files_per_batch=1), HUB, checkpoint)
    deliver(files[2:])
    got = flights.stream_flights_upsert(wh, read_files(spark, f"{scratch}/src", recs.schema, files_per_batch=1), HUB, checkpoint)
    batch_wh = new_warehouse(spark, f"{scratch}-batch")
    expected = jobs.reload_flights(batch_wh, recs, HUB, strict=False)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))


def test_stream_staged_traffic_any_order(spark, scratch):
    rows = []
    for run in range(1, 6):
        for hour in range(3):
            rows.append((dt.date(2025, 3, run), "2025-03-02", str(hour), str(run * 10 + hour), "arrival"))
            rows.append((dt.date(2025, 3, run), "2025-03-02", str(hour), str(run), "arrival"))
    rows.append((dt.date(2025, 3, 1), None, None, "5", "departure"))
    staged = spark.createDataFrame(rows, "run_date date, date string, hour string, flights_count string, operation_type string")
    files = split_into_files(staged, scratch, "run_date", descending=False)
    deliver(files[::-1])
    wh = new_warehouse(spark, scratch)
    initial = spark.createDataFrame([(dt.date(2025, 3, 2), 0, "arrival", 99), (dt.date(2025, 3, 9), 1, "arrival", 7)],
                                    "date date, hour int, operation_type string, flights_count int")
    staged_traffic.ensure_table(wh, initial=initial)
    got = staged_traffic.stream_staged_traffic_load(
        wh, read_files(spark, f"{scratch}/src", staged.schema, files_per_batch=1), f"{scratch}/ckpt")
    batch_wh = new_warehouse(spark, f"{scratch}-batch")
    batch_wh.load_traffic(initial)
    expected = jobs.load_staged_traffic(batch_wh, staged)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_stream_documents_once_each(spark, scratch):
    docs = spark.createDataFrame(DOCS, DOCS_DDL)
    files = split_into_files(docs, scratch, "snapshot_id")
    deliver(files[:3])
    out, checkpoint = f"{scratch}/out", f"{scratch}/ckpt"
    documents.stream_ingest_snapshot_documents(spark, read_files(spark, f"{scratch}/src", docs.schema, files_per_batch=1), out, checkpoint)
    deliver(files[3:])
    got = documents.stream_ingest_snapshot_documents(spark, read_files(spark, f"{scratch}/src", docs.schema), out, checkpoint)
    expected = snapshots.ingest_snapshot_documents(docs)
    assert sorted(map(repr, got.select(*expected.columns).collect())) == sorted(map(repr, expected.collect()))
    rejected = spark.read.parquet(f"{out}/rejected").select("snapshot_id").collect()
    assert sorted(r[0] for r in rejected) == [3, 4, 6]


def test_document_files_stream_in_as_they_land(spark, scratch):
    import json

    from flightdeck.sources.snapshots import read_snapshot_files, stream_snapshot_files

    folder = local(f"{scratch}/landing")
    os.makedirs(folder)
    # Made-up API responses saved as pretty-printed files, one per direction and day.
    first = {"flights_dep_2025-03-01.json": {"data": [{"flight": {"number": "1"}}]},
             "flights_arr_2025-03-01.json": {"error": {"code": "x"}}}
    later = {"flights_dep_2025-03-02.json": {"data": [{"flight": {"number": "2"}}, {"flight": {"number": "3"}}]},
             "notes.txt": {"data": []}}

    def land(files):
        for name, doc in files.items():
            with open(os.path.join(folder, name), "w") as fh:
                json.dump(doc, fh, indent=2)

    out, checkpoint = f"{scratch}/out", f"{scratch}/ckpt"
    land(first)
    documents.stream_ingest_snapshot_documents(
        spark, stream_snapshot_files(spark, f"{scratch}/landing", HUB), out, checkpoint)
    land(later)
    got = documents.stream_ingest_snapshot_documents(
        spark, stream_snapshot_files(spark, f"{scratch}/landing", HUB, files_per_batch=1), out, checkpoint)
    assert sorted(r["flight"]["number"] for r in got.collect()) == ["1", "2", "3"]
    assert read_snapshot_files(spark, f"{scratch}/landing", HUB).count() == 3


def test_stream_archive_restart_keeps_every_record_once(spark, scratch):
    from flightdeck.operators.feed import airport_feed
    from flightdeck.streaming.archive import stream_land_snapshots

    recs = random_records(spark, 14)
    files = split_into_files(recs, scratch, "run_date")
    deliver(files[:3])
    root, checkpoint = f"{scratch}/archive", f"{scratch}/ckpt"
    stream_land_snapshots(spark, read_files(spark, f"{scratch}/src", recs.schema, files_per_batch=1), HUB, root, checkpoint)
    deliver(files[3:])
    got = stream_land_snapshots(spark, read_files(spark, f"{scratch}/src", recs.schema, files_per_batch=2), HUB, root, checkpoint)
    cols = ["run_date", "direction", "flight_date", "flight_status", "departure", "arrival", "airline", "flight"]
    expected = airport_feed(recs, HUB).select(*cols)
    assert sorted(map(repr, got.select(*cols).collect())) == sorted(map(repr, expected.collect()))


def test_stream_source_reads_a_table_of_part_files(spark, data_dir, scratch):
    """A table may be one file or a folder of part files; a stream reads all of either."""
    from flightdeck.plans import folder_jobs

    table = spark.read.parquet(f"{data_dir}/sf0.001/staged_traffic.parquet")
    table.repartition(3).write.parquet(f"{scratch}/staged_traffic.parquet")
    source = folder_jobs.stream_source(spark, scratch, "staged_traffic")
    query = source.writeStream.format("memory").queryName("part_files").trigger(availableNow=True).option(
        "checkpointLocation", f"{scratch}/_checkpoint").start()
    query.awaitTermination()
    assert spark.table("part_files").count() == table.count()


def test_small_files_share_a_batch(spark, data_dir, scratch):
    """Each batch costs the same few jobs, so their number must not follow that of small files."""
    from flightdeck.plans import folder_jobs

    table = spark.read.parquet(f"{data_dir}/sf0.001/staged_traffic.parquet")
    table.repartition(5).write.parquet(f"{scratch}/staged_traffic.parquet")
    rows = []
    folder_jobs.stream_source(spark, scratch, "staged_traffic").writeStream.foreachBatch(
        lambda batch, _id: rows.append(batch.count())).trigger(availableNow=True).option(
        "checkpointLocation", f"{scratch}/_checkpoint").start().awaitTermination()
    assert rows == [table.count()]


def test_archived_stream_has_a_folder_per_batch_not_per_file(spark, data_dir, scratch):
    from flightdeck.plans import folder_jobs
    from flightdeck.streaming.archive import stream_land_snapshots

    spark.read.parquet(f"{data_dir}/sf0.001/flight_records.parquet").repartition(4).write.parquet(f"{scratch}/flight_records.parquet")
    icao = folder_jobs.hub_icao(spark, f"{data_dir}/sf0.001")
    source = folder_jobs.stream_source(spark, scratch, "flight_records")
    got = stream_land_snapshots(spark, source, icao, f"{scratch}/archive", f"{scratch}/ckpt")
    assert got.count() == folder_jobs.airport_feed(spark, f"{data_dir}/sf0.001").count() > 0
    batches = {os.path.basename(path) for path in glob.glob(f"{local(scratch)}/archive/run_date=*/direction=*/batch_id=*")}
    assert batches == {"batch_id=0"}


def test_upserts_of_small_files_are_appended_as_one_load(spark, data_dir, scratch):
    from flightdeck.plans import folder_jobs
    from flightdeck.plans.flight_log import CHANGES

    spark.read.parquet(f"{data_dir}/sf0.001/flight_records.parquet").repartition(4).write.parquet(f"{scratch}/flight_records.parquet")
    wh, icao = new_warehouse(spark, scratch), folder_jobs.hub_icao(spark, f"{data_dir}/sf0.001")
    got = flights.stream_flights_upsert(wh, folder_jobs.stream_source(spark, scratch, "flight_records"), icao, f"{scratch}/ckpt")
    assert got.count() > 0 and wh.read(CHANGES).select("load").distinct().count() == 1


def test_a_batch_archives_one_file_per_day_and_direction_however_many_tasks_wrote_it(spark, scratch):
    feed_rows = feed.airport_feed(random_records(spark, 5), HUB).repartition(4)
    folders = feed_rows.select("run_date", "direction").distinct().count()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        archive.write_batch(feed_rows, 0, f"{scratch}/archive")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert snapshots.read_snapshots(spark, f"{scratch}/archive").count() == feed_rows.count()
    assert len(glob.glob(f"{local(scratch)}/archive/*/*/*/part-*.json")) == folders
