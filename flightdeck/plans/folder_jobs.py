"""Every job run over a folder of Parquet tables, one function per job.

Each function takes a session and the folder holding the airport tables
(``flight_records``, ``snapshot_files``, ``snapshot_pages``, ``airports``, ``staged_flights``,
``staged_traffic``, ``flights_loaded``, ``traffic_loaded``) and returns the
job's result as a DataFrame.  Jobs that write tables get a fresh database
under the session's shared folder, first filled from the loaded tables when
the job starts from them.

Parameters come from the data: the hub airport is the one with the smallest
``airport_id``; a "day" is the busiest day of the relevant table (the earliest
on a tie), so every run works on real, non-trivial input.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions import date_and_hour as time_parts
from flightdeck.functions import duck_sql as _q
from flightdeck.operators import casting, enrich, feed, merge, movements, quality, reports, traffic
from flightdeck.plans import jobs
from flightdeck.plans.views import query_views as run_sql
from flightdeck.plans.warehouse import Warehouse, touched_days
from flightdeck.plans.workspace import list_folders, new_folder
from flightdeck.schemas import DETAIL_COLUMNS, FLIGHTS_TABLE, RECORD_FIELDS, TRAFFIC_TABLE
from flightdeck.sinks.json_archive import land_snapshots as write_archive
from flightdeck.sources import snapshots
from flightdeck.sources.airports import read_airports as read_airport_list


# Inputs and parameters -------------------------------------------------------


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def hub_icao(spark: SparkSession, root: str) -> str:
    """ICAO code of the airport with the smallest ``airport_id``."""
    airports = table(spark, root, "airports").where(F.col("airport_id").isNotNull())
    return airports.agg(F.min_by("icao_code", "airport_id").alias("hub")).first()["hub"]


def busiest(df: DataFrame, column: str):
    """The most frequent non-null value of ``column`` (the smallest on a tie)."""
    counted = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    row = counted.orderBy(F.desc("_n"), F.asc(column)).select(column).first()
    return None if row is None else row[0]


def enrichment_day(spark: SparkSession, root: str):
    """The flight date with the most rows in the loaded flights table."""
    return busiest(table(spark, root, "flights_loaded"), "flight_date")


def run_day(spark: SparkSession, root: str, icao: str):
    """The snapshot day with the most feed rows of ``icao``."""
    records = feed.prune_records(table(spark, root, "flight_records"), {"departure": ("icao",), "arrival": ("icao",)})
    return busiest(feed.airport_feed(records, icao), "run_date")


def backup_day(spark: SparkSession, root: str):
    """The day a backup is taken: the latest snapshot day."""
    return table(spark, root, "flight_records").agg(F.max("run_date")).first()[0]


def country_map(spark: SparkSession, root: str) -> DataFrame:
    """The airport map (one country per code) of the folder's airport list."""
    return enrich.airport_country_map(read_airport_list(spark, f"{root}/airports.parquet"))


def warehouse(spark: SparkSession, job: str, flights: bool = False, traffic_table: bool = False, root: str | None = None) -> Warehouse:
    """A fresh database for one run of ``job``, optionally filled from the loaded tables."""
    location = new_folder(spark, job)
    database = re.sub(r"[^a-z0-9_]", "_", f"fd_{job}_{uuid.uuid4().hex[:10]}".lower())
    wh = Warehouse.open(spark, database, location)
    wh.ensure_tables()
    if flights:
        wh.load_flights(table(spark, root, "flights_loaded"))
    if traffic_table:
        wh.load_traffic(table(spark, root, "traffic_loaded"))
    return wh


# Sources and projections -----------------------------------------------------


def read_airports(spark, root):
    """Airport codes and countries as text, copied unchanged."""
    return read_airport_list(spark, f"{root}/airports.parquet")


def airport_country_map(spark, root):
    """One country per exact airport code text."""
    return country_map(spark, root)


def airport_feed(spark, root):
    """The hub's departure and arrival feeds."""
    return feed.airport_feed(table(spark, root, "flight_records"), hub_icao(spark, root))


def drop_unscheduled(spark, root):
    """Hub feed rows carrying a scheduled time on their own side."""
    return feed.drop_unscheduled(airport_feed(spark, root))


def flatten_flights(spark, root):
    """Every raw record flattened to run_date and eighteen leaves."""
    return feed.flatten_flights(table(spark, root, "flight_records"))


def detail_feed(spark, root):
    """The hub's feed with only the record leaves flight rows use."""
    records = feed.prune_records(table(spark, root, "flight_records"), feed.DETAIL_LEAVES)
    return feed.airport_feed(records, hub_icao(spark, root))


def tag_movements(spark, root):
    """Hub feed rows flattened and tagged with direction and key time."""
    return feed.tag_movements(detail_feed(spark, root))


def flight_details(spark, root):
    """Hub movement rows with a flight number and a key time."""
    return feed.flight_details(detail_feed(spark, root))


def date_and_hour(spark, root):
    """Each distinct scheduled time text with its UTC instant, date and hour."""
    records = table(spark, root, "flight_records")
    texts = records.select(F.explode(F.array("departure.scheduled", "arrival.scheduled")).alias("scheduled_text"))
    texts = texts.where(F.col("scheduled_text").isNotNull()).distinct()
    return texts.select("scheduled_text", *time_parts(F.col("scheduled_text")))


def with_run_date(spark, root):
    """Day and direction named by each snapshot file's name."""
    return snapshots.with_run_date(table(spark, root, "snapshot_files"))


def explode_records(spark, root):
    """One row per record of every valid snapshot document, with its position."""
    return snapshots.explode_records(table(spark, root, "snapshot_files"))


def ingest_snapshot_documents(spark, root):
    """Typed record rows of every valid snapshot document.

    Rejected documents are written with their reason to a quarantine folder.
    """
    docs = table(spark, root, "snapshot_files")
    snapshots.rejected_documents(docs).write.mode("overwrite").parquet(new_folder(spark, "rejected_documents"))
    return snapshots.ingest_snapshot_documents(docs)


def cast_flights(spark, root):
    """Staged flight text typed (lenient: uncastable text becomes null)."""
    return casting.cast_flights(table(spark, root, "staged_flights"), strict=False)


def drop_null_keys(spark, root):
    """Typed staged flight rows with a full key."""
    return casting.drop_null_keys(cast_flights(spark, root))


def replay_batches(spark, root):
    """All staged flight batches collapsed to one row per key."""
    return merge.replay_batches(drop_null_keys(spark, root))


def cast_traffic(spark, root):
    """Staged hourly-traffic text typed, in table column order."""
    return casting.cast_traffic(table(spark, root, "staged_traffic"))


def check_constraints(spark, root):
    """Repeated keys and key nulls per typed staged flight batch."""
    return quality.check_constraints(cast_flights(spark, root))


def feed_key_collisions(spark, root):
    """Keys of the hub's feed shared by several distinct rows of one run date."""
    return quality.feed_key_collisions(flight_details(spark, root))


def quarantine_bad_records(spark, root):
    """Hub feed rows that loads leave out, counted by day, direction and reason.

    The left-out rows themselves are kept in full in a quarantine folder.
    """
    left_out = quality.left_out_rows(tag_movements(spark, root))
    folder = new_folder(spark, "quarantine")
    left_out.write.mode("overwrite").parquet(folder)
    return quality.quarantine_counts(spark.read.parquet(folder))


def approx_distinct_movements(spark, root):
    """Estimated distinct hub movements per UTC day across all snapshots."""
    return quality.approx_distinct_movements(flight_details(spark, root))


# Traffic ---------------------------------------------------------------------


def hourly_traffic(spark, root):
    """Hub departures and arrivals per run date, UTC date and hour."""
    return traffic.hourly_traffic(table(spark, root, "flight_records"), hub_icao(spark, root))


def hourly_departures(spark, root):
    """Hub departures per run date, UTC date and hour."""
    return traffic.hourly_departures(table(spark, root, "flight_records"), hub_icao(spark, root))


def hourly_arrivals(spark, root):
    """Hub arrivals per run date, UTC date and hour."""
    return traffic.hourly_arrivals(table(spark, root, "flight_records"), hub_icao(spark, root))


def multi_airport_hourly_traffic(spark, root):
    """Hourly counts of every airport in the raw records at once."""
    return traffic.multi_airport_hourly_traffic(table(spark, root, "flight_records"))


def hourly_traffic_from_documents(spark, root):
    """Hub hourly counts from its raw JSON snapshot documents."""
    docs_feed = snapshots.documents_feed(table(spark, root, "snapshot_files"), hub_icao(spark, root))
    return traffic.hourly_buckets(docs_feed)


def upsert_traffic(spark, root):
    """Traffic table after merging the busiest staged run date's buckets."""
    staged = table(spark, root, "staged_traffic")
    day = busiest(staged, "run_date")
    wh = warehouse(spark, "upsert_traffic", traffic_table=True, root=root)
    return jobs.upsert_traffic_run(wh, staged, day)


def load_staged_traffic(spark, root):
    """Traffic table after loading every staged batch."""
    wh = warehouse(spark, "load_staged_traffic", traffic_table=True, root=root)
    return jobs.load_staged_traffic(wh, table(spark, root, "staged_traffic"))


def replay_traffic_runs(spark, root):
    """Traffic table after applying every snapshot day of the hub in order."""
    wh = warehouse(spark, "replay_traffic_runs", traffic_table=True, root=root)
    return jobs.replay_traffic_runs(wh, table(spark, root, "flight_records"), hub_icao(spark, root))


# Flights table ---------------------------------------------------------------


def upsert_flights(spark, root):
    """Flights table after merging the replayed staged batches."""
    wh = warehouse(spark, "upsert_flights", flights=True, root=root)
    jobs.merge_flights(wh, replay_batches(spark, root))
    return wh.flights()


def load_staged_flights(spark, root):
    """Flights table after loading every staged flight batch."""
    wh = warehouse(spark, "load_staged_flights", flights=True, root=root)
    return jobs.load_staged_flights(wh, table(spark, root, "staged_flights"), strict=False)


def reload_flights(spark, root):
    """Flights table rebuilt from every stored hub snapshot."""
    wh = warehouse(spark, "reload_flights", flights=True, root=root)
    return jobs.reload_flights(wh, table(spark, root, "flight_records"), hub_icao(spark, root), strict=False)


def reload_flights_from_documents(spark, root):
    """Flights table rebuilt from the hub's raw JSON snapshot documents."""
    docs = table(spark, root, "snapshot_files")
    wh = warehouse(spark, "reload_flights_from_documents", flights=True, root=root)
    return jobs.reload_flights_from_documents(
        wh, docs, hub_icao(spark, root), quarantine=f"{wh.location}/_rejected_documents", strict=False
    )


def multi_airport_reload_flights(spark, root):
    """Flights rows of every airport at once, written clustered by airport and read back.

    Rows are rebalanced by airport (AQE splits the hub's share over several
    tasks) and sorted by airport within each file, so a reader of one airport
    skips other files and row groups by their statistics.  One folder per
    airport would instead leave thousands of tiny folders for the long tail
    of small airports.
    """
    typed = movements.typed_movements(table(spark, root, "flight_records"))
    winners = merge.replay_batches(typed, extra_key=("airport_icao",)).drop("run_date")
    folder = new_folder(spark, "multi_airport_flights")
    (
        winners.hint("rebalance", "airport_icao")
        .sortWithinPartitions("airport_icao", "scheduled_datetime")
        .write.mode("overwrite")
        .parquet(folder)
    )
    return spark.read.parquet(folder).select("airport_icao", *DETAIL_COLUMNS)


def flights_on(spark, root):
    """Keys and arrival codes of loaded flights on the busiest flight date."""
    return enrich.flights_on(table(spark, root, "flights_loaded"), enrichment_day(spark, root))


def lookup_arrival_country(spark, root):
    """Arrival country of each loaded flight on the busiest flight date."""
    flights = table(spark, root, "flights_loaded")
    return enrich.lookup_arrival_country(flights, country_map(spark, root), enrichment_day(spark, root))


def update_from(spark, root):
    """Flights table after applying the country patch of the busiest flight date."""
    day = enrichment_day(spark, root)
    wh = warehouse(spark, "update_from", flights=True, root=root)
    patch = enrich.lookup_arrival_country(wh.flights(), country_map(spark, root), day)
    patched = wh.flights_slice(touched_days(patch, F.to_date("scheduled_datetime")))
    wh.write_flights(enrich.apply_country_patch(patched, patch))
    return wh.flights()


def enrich_day(spark, root):
    """Flights table after enriching the busiest flight date."""
    day = enrichment_day(spark, root)
    wh = warehouse(spark, "enrich_day", flights=True, root=root)
    return jobs.enrich_day(wh, country_map(spark, root), day)


def enrich_all_days(spark, root):
    """Flights table after enriching every flight date."""
    wh = warehouse(spark, "enrich_all_days", flights=True, root=root)
    return jobs.enrich_all_days(wh, country_map(spark, root))


def reload_and_reenrich(spark, root):
    """Flights dropped, rebuilt from every hub snapshot and re-enriched."""
    wh = warehouse(spark, "reload_and_reenrich", flights=True, root=root)
    return jobs.reload_and_reenrich(
        wh, table(spark, root, "flight_records"), country_map(spark, root), hub_icao(spark, root), strict=False
    )


def daily_run(spark, root):
    """The hub's daily run for its busiest snapshot day."""
    icao = hub_icao(spark, root)
    day = run_day(spark, root, icao)
    wh = warehouse(spark, "daily_run", flights=True, traffic_table=True, root=root)
    return jobs.daily_run(
        wh, table(spark, root, "flight_records"), country_map(spark, root), icao, day,
        archive_root=f"{wh.location}/_raw", strict=False,
    )


def backfill_days(spark, root):
    """The hub's daily runs for every snapshot day, applied in order."""
    icao = hub_icao(spark, root)
    wh = warehouse(spark, "backfill_days", flights=True, traffic_table=True, root=root)
    return jobs.backfill_days(wh, table(spark, root, "flight_records"), country_map(spark, root), icao, strict=False)


def daily_run_from_documents(spark, root):
    """The hub's daily run for its busiest day, from its raw JSON documents."""
    icao = hub_icao(spark, root)
    docs = table(spark, root, "snapshot_pages")
    day = busiest(docs.where(F.col("airport_icao") == icao), "run_date")
    wh = warehouse(spark, "daily_run_from_documents", flights=True, traffic_table=True, root=root)
    return jobs.daily_run_from_documents(
        wh, docs, country_map(spark, root), icao, day, quarantine=f"{wh.location}/_rejected_documents", strict=False
    )


def load_traffic_from_documents(spark, root):
    """Traffic table after loading the hub's counts from all its raw JSON documents."""
    wh = warehouse(spark, "load_traffic_from_documents", traffic_table=True, root=root)
    return jobs.load_traffic_from_documents(
        wh, table(spark, root, "snapshot_pages"), hub_icao(spark, root), quarantine=f"{wh.location}/_rejected_documents"
    )


def snapshot_coverage(spark, root):
    """What was fetched per airport, direction and calendar day."""
    return snapshots.snapshot_coverage(table(spark, root, "snapshot_pages"))


def operating_movements(spark, root):
    """The hub's physical movements, codeshares folded into the operating flight."""
    docs = table(spark, root, "snapshot_pages")
    return reports.operating_movements(snapshots.latest_documents_feed(docs, hub_icao(spark, root)))


def airport_delay_summary(spark, root):
    """Known departure and arrival delays per airport and UTC date."""
    typed = movements.typed_movements(table(spark, root, "flight_records"))
    return reports.airport_delay_summary(merge.replay_batches(typed, extra_key=("airport_icao",)))


def airline_reliability(spark, root):
    """Flights, cancellations and arrival delay per operating airline of all raw records."""
    return reports.airline_reliability(table(spark, root, "flight_records"))


def country_gaps(spark, root):
    """Arrival codes of the loaded flights that the airport list gives no single country."""
    return reports.country_gaps(table(spark, root, "flights_loaded"), read_airport_list(spark, f"{root}/airports.parquet"))


def forecast_traffic(spark, root):
    """Movements to expect per hour in the week after the loaded traffic ends."""
    return reports.forecast_traffic(table(spark, root, "traffic_loaded"))


def document_format_report(spark, root):
    """Fields and value types in the records of all raw documents."""
    return snapshots.document_format_report(table(spark, root, "snapshot_pages"))


def flight_history(spark, root):
    """Every version of the hub's flights across snapshots."""
    wh = warehouse(spark, "flight_history")
    return jobs.record_flight_history(wh, table(spark, root, "flight_records"), hub_icao(spark, root))


def restore_flights(spark, root):
    """Flights lost and brought back from the busiest staged day's backup and the batches since."""
    staged = table(spark, root, "staged_flights")
    day = busiest(staged, "run_date")
    wh = warehouse(spark, "restore_flights", flights=True, root=root)
    wh.backup(FLIGHTS_TABLE, day)
    wh.drop(FLIGHTS_TABLE)
    return jobs.restore_flights(wh, staged, day, strict=False)


def compare_backup(spark, root):
    """Flights that loading every staged batch added or changed since a backup."""
    wh = warehouse(spark, "compare_backup", flights=True, root=root)
    day = backup_day(spark, root)
    wh.backup(FLIGHTS_TABLE, day)
    jobs.load_staged_flights(wh, table(spark, root, "staged_flights"), strict=False)
    return jobs.compare_backup(wh, day)


def land_snapshots(spark, root):
    """The hub's busiest snapshot day archived as JSON and read back."""
    icao = hub_icao(spark, root)
    day = run_day(spark, root, icao)
    folder = new_folder(spark, "raw_archive")
    day_feed = feed.airport_feed(table(spark, root, "flight_records"), icao).where(F.col("run_date") == F.lit(day))
    write_archive(day_feed, folder, days=[day])
    return snapshots.read_snapshots(spark, folder).select("run_date", "direction", *RECORD_FIELDS)


def stage_daily_csv(spark, root):
    """The hub's busiest day staged as CSV; the flights folder read back as text."""
    icao = hub_icao(spark, root)
    day = run_day(spark, root, icao)
    folder = new_folder(spark, "staged")
    jobs.stage_daily_csv(table(spark, root, "flight_records"), icao, day, folder)
    return jobs.staged_details(spark, folder)


def stage_days_from_documents(spark, root):
    """Every fetched day of the hub's raw documents staged as CSV; the flight rows read back as text."""
    folder = new_folder(spark, "staged_days")
    return jobs.stage_days_from_documents(
        table(spark, root, "snapshot_pages"), hub_icao(spark, root), f"{folder}/staged", quarantine=f"{folder}/rejected"
    )


# Table maintenance -----------------------------------------------------------


def ensure_tables(spark, root):
    """Row counts of both tables after creating them over the loaded data."""
    wh = warehouse(spark, "ensure_tables", flights=True, traffic_table=True, root=root)
    wh.ensure_tables()
    return wh.read(TRAFFIC_TABLE).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(TRAFFIC_TABLE).alias("table_name"), "row_count"
    ).unionByName(
        wh.read(FLIGHTS_TABLE).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(FLIGHTS_TABLE).alias("table_name"), "row_count"
        )
    )


def ensure_column(spark, root):
    """Flights columns after making sure ``arrival_country`` exists."""
    wh = warehouse(spark, "ensure_column", flights=True, root=root)
    wh.ensure_column(FLIGHTS_TABLE, "arrival_country", "string")
    return wh.columns(FLIGHTS_TABLE)


def backup_flights(spark, root):
    """A dated backup of the flights table and its row count."""
    wh = warehouse(spark, "backup_flights", flights=True, root=root)
    name = wh.backup(FLIGHTS_TABLE, backup_day(spark, root))
    return wh.validate(name).select("table_name", "row_count").withColumnRenamed("table_name", "backup_table")


def validate_backup(spark, root):
    """Row count check of the flights table."""
    wh = warehouse(spark, "validate_backup", flights=True, root=root)
    return wh.validate(FLIGHTS_TABLE)


def list_tables(spark, root):
    """Tables of the database after one backup of the latest snapshot day."""
    wh = warehouse(spark, "list_tables", flights=True, traffic_table=True, root=root)
    wh.backup(FLIGHTS_TABLE, backup_day(spark, root))
    return wh.tables()


def reopen_database(spark, root):
    """Tables and row counts that a later session finds where the database and a backup were stored."""
    first = warehouse(spark, "reopen_database", flights=True, traffic_table=True, root=root)
    first.backup(FLIGHTS_TABLE, backup_day(spark, root))
    later = Warehouse.open(spark, f"{first.database}_again", first.location)
    counts = (later.read(t["table_name"]).agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(t["table_name"]))
              for t in later.tables().collect())
    return later.tables().join(reduce(DataFrame.unionByName, counts), "table_name").select("table_name", "is_backup", "row_count")


def drop_flights(spark, root):
    """Tables left after dropping flights (twice, to show it is harmless)."""
    wh = warehouse(spark, "drop_flights", flights=True, traffic_table=True, root=root)
    wh.drop(FLIGHTS_TABLE)
    wh.drop(FLIGHTS_TABLE)
    return wh.tables().select("table_name")


def query_views(spark, root):
    """Caller SQL over named frames: hub departures per destination country."""
    icao = hub_icao(spark, root)
    hub_feed = feed.airport_feed(table(spark, root, "flight_records"), icao)
    return run_sql(
        spark,
        DESTINATION_COUNTRIES_SQL,
        hub_feed=hub_feed,
        airport_countries=country_map(spark, root),
    )


#: Departures of one airport's feed per destination country and run date.
DESTINATION_COUNTRIES_SQL = """
SELECT f.run_date, a.iso_country AS destination_country, COUNT(*) AS departures
FROM hub_feed f LEFT JOIN airport_countries a ON f.arrival.iata = a.iata_code
WHERE f.direction = 'departure'
GROUP BY f.run_date, a.iso_country
"""


#: ``query_views``' result in DuckDB over the input tables.
DESTINATION_COUNTRIES_REFERENCE_SQL = f"""
WITH hub_feed AS ({_q.FEED}), airport_countries AS ({_q.AIRPORT_MAP})
SELECT f.run_date, a.iso_country AS destination_country, count(*) AS departures
FROM hub_feed f LEFT JOIN airport_countries a ON f.arrival.iata = a.iata_code
WHERE f.direction = 'departure' GROUP BY ALL
"""


def country_traffic(spark, root):
    """Movements per flight date, direction and arrival country, after enriching every date."""
    wh = warehouse(spark, "country_traffic", flights=True, root=root)
    return reports.country_traffic(jobs.enrich_all_days(wh, country_map(spark, root)))


def hourly_delays(spark, root):
    """Movements and own-side delays per UTC date, hour and direction of the loaded flights."""
    return reports.hourly_delays(table(spark, root, "flights_loaded"))


#: Hub hourly counts from its snapshot documents (DuckDB reference SQL).
HOURLY_TRAFFIC_FROM_DOCUMENTS_SQL = f"""
WITH rows AS (SELECT * FROM ({snapshots.INGEST_SNAPSHOT_DOCUMENTS_SQL}) WHERE airport_icao = {_q.HUB}),
timed AS (
  SELECT run_date, direction,
         {_q.parse_utc("CASE WHEN direction = 'departure' THEN departure.scheduled ELSE arrival.scheduled END")} AS ts
  FROM rows
)
SELECT run_date, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour, direction AS operation_type,
       count(*) AS flights_count
FROM timed WHERE ts IS NOT NULL GROUP BY ALL
"""


# Streams -----------------------------------------------------------------------


def stream_source(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table of the folder, one file or a folder of part files, read as a stream of its files."""
    from flightdeck.streaming.common import read_files

    schema = table(spark, root, name).schema
    if f"{name}.parquet" in list_folders(spark, root):
        return read_files(spark, f"{root}/{name}.parquet", schema, files_per_batch=files_per_batch)
    return read_files(spark, root, schema, pattern=f"{name}.parquet", files_per_batch=files_per_batch)


def stream_hourly_traffic(spark, root):
    """Hub hourly counts kept current while raw records stream in."""
    from flightdeck.streaming import traffic as streamed

    wh = warehouse(spark, "stream_hourly_traffic")
    return streamed.stream_hourly_traffic(
        wh, stream_source(spark, root, "flight_records"), hub_icao(spark, root), f"{wh.location}/_checkpoint"
    )


def stream_flights_upsert(spark, root):
    """Hub flights table kept current by upserting raw records as they stream in."""
    from flightdeck.streaming import flights as streamed

    wh = warehouse(spark, "stream_flights_upsert")
    return streamed.stream_flights_upsert(
        wh, stream_source(spark, root, "flight_records"), hub_icao(spark, root), f"{wh.location}/_checkpoint",
        initial=table(spark, root, "flights_loaded"),
    )


def stream_land_snapshots(spark, root):
    """Hub raw records archived as JSON by run day and direction as they stream in."""
    from flightdeck.streaming import archive as streamed

    folder = new_folder(spark, "stream_raw_archive")
    frame = streamed.stream_land_snapshots(
        spark, stream_source(spark, root, "flight_records"), hub_icao(spark, root),
        f"{folder}/archive", f"{folder}/_checkpoint",
    )
    return frame.select("run_date", "direction", *RECORD_FIELDS)


def stream_ingest_snapshot_documents(spark, root):
    """Snapshot documents turned into record rows as they arrive."""
    from flightdeck.streaming import documents as streamed

    folder = new_folder(spark, "stream_documents")
    return streamed.stream_ingest_snapshot_documents(
        spark, stream_source(spark, root, "snapshot_files"), f"{folder}/out", f"{folder}/_checkpoint"
    )


def stream_staged_traffic_load(spark, root):
    """Staged traffic batches applied to the loaded traffic table as they arrive."""
    from flightdeck.streaming import staged_traffic as streamed

    wh = warehouse(spark, "stream_staged_traffic_load")
    streamed.ensure_table(wh, initial=table(spark, root, "traffic_loaded"))
    return streamed.stream_staged_traffic_load(
        wh, stream_source(spark, root, "staged_traffic"), f"{wh.location}/_checkpoint"
    )
