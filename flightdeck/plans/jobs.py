"""End-to-end jobs: from raw records or staged batches to the stored tables.

Every job is a handful of DataFrame plans and one partition rewrite per
table.  Each step is idempotent, so a job that stops part-way is simply run
again.  The day and the airport are always arguments: nothing reads a clock.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions import duck_sql as _q

from flightdeck.operators.casting import cast_flights, cast_traffic, drop_null_keys
from flightdeck.operators.enrich import enrich_rows, with_arrival_country
from flightdeck.operators.feed import DETAIL_LEAVES, TRAFFIC_LEAVES, airport_feed, flight_details, prune_records
from flightdeck.operators.merge import changed_flights, flight_versions, replay_batches, upsert_flights, upsert_traffic
from flightdeck.operators.movements import typed_movements
from flightdeck.operators.quality import check_constraints
from flightdeck.operators.traffic import hourly_buckets, latest_buckets
from flightdeck.plans.warehouse import Warehouse, backup_name, touched_days
from flightdeck.plans.workspace import delete_own_path
from flightdeck.schemas import (
    DETAIL_COLUMNS,
    FLIGHT_COLUMNS,
    FLIGHT_KEY,
    FLIGHTS_TABLE,
    TRAFFIC_KEY,
    UPDATED_COLUMNS,
)
from flightdeck.sinks.csv import write_staged, write_staged_days
from flightdeck.sinks.json_archive import land_snapshots
from flightdeck.sources.snapshots import (
    INGEST_SNAPSHOT_DOCUMENTS_SQL,
    RejectedDocumentsError,
    documents_feed,
    explode_parsed,
    latest_documents_feed,
    latest_fetches,
    parse_documents,
    rejected_documents,
)
from flightdeck.sources.staged import read_staged


def _as_date(day) -> _dt.date:
    if isinstance(day, _dt.datetime):
        return day.date()
    if isinstance(day, _dt.date):
        return day
    return _dt.date.fromisoformat(str(day))


# Building blocks -------------------------------------------------------------


def typed_feed_rows(details: DataFrame, strict: bool, keep=("run_date",)) -> DataFrame:
    """Feed or staged detail rows, typed and without null key parts."""
    return drop_null_keys(cast_flights(details, strict=strict, keep=keep))


def merge_flights(wh: Warehouse, winners: DataFrame) -> None:
    """Upsert unique-key rows into flights, rewriting only their day folders."""
    winners = winners.select(*DETAIL_COLUMNS).persist()
    try:
        days = touched_days(winners, F.to_date("scheduled_datetime"))
        if days:
            wh.write_flights(upsert_flights(wh.flights_slice(days), winners))
    finally:
        winners.unpersist()


def merge_traffic(wh: Warehouse, buckets: DataFrame) -> None:
    """Replace or insert unique buckets in traffic, rewriting only their dates."""
    buckets = buckets.select(*TRAFFIC_KEY, "flights_count").persist()
    try:
        days = touched_days(buckets, F.col("date"))
        if days:
            wh.write_traffic(upsert_traffic(wh.traffic_slice(days), buckets))
    finally:
        buckets.unpersist()


def _keep_rejected(docs: DataFrame, quarantine: str) -> None:
    """Add the rejected documents, with their reason, to those of earlier calls."""
    rejected_documents(docs).write.mode("append").parquet(quarantine)


# Traffic ---------------------------------------------------------------------


def staged_traffic_winners(staged: DataFrame) -> DataFrame:
    """Typed staged buckets reduced to the latest run date's (largest) count."""
    typed = cast_traffic(staged).dropna(subset=[*TRAFFIC_KEY, "flights_count"])
    return latest_buckets(typed)


def load_staged_traffic(wh: Warehouse, staged: DataFrame) -> DataFrame:
    """Load every staged traffic batch; the latest run date wins per bucket."""
    wh.ensure_tables()
    merge_traffic(wh, staged_traffic_winners(staged))
    return wh.traffic()


def upsert_traffic_run(wh: Warehouse, staged: DataFrame, run_date) -> DataFrame:
    """Merge one staged run date's buckets into traffic, replacing counts."""
    wh.ensure_tables()
    batch = staged.where(F.col("run_date") == F.lit(_as_date(run_date)))
    merge_traffic(wh, staged_traffic_winners(batch))
    return wh.traffic()


def replay_traffic_runs(wh: Warehouse, records: DataFrame, icao: str) -> DataFrame:
    """Apply every snapshot day's hourly counts of an airport in run-date order.

    Set-based: each bucket takes the count of the latest run date producing it.
    """
    wh.ensure_tables()
    merge_traffic(wh, latest_buckets(hourly_buckets(airport_feed(prune_records(records, TRAFFIC_LEAVES), icao))))
    return wh.traffic()


# Flights -----------------------------------------------------------------------


def reload_flights(wh: Warehouse, records: DataFrame, icao: str, strict: bool = True) -> DataFrame:
    """Rebuild an airport's flights from every stored snapshot (no traffic, no countries)."""
    wh.ensure_tables()
    merge_flights(wh, replay_batches(typed_movements(records, icao, strict=strict)))
    return wh.flights()


def reload_flights_from_documents(
    wh: Warehouse, docs: DataFrame, icao: str, quarantine: str, strict: bool = True
) -> DataFrame:
    """Rebuild an airport's flights from its raw snapshot documents.

    A record's direction is its document's.  Rejected documents are written
    with their reason to ``quarantine`` and add nothing; a document fetched
    twice adds nothing new.  In strict mode an unparsable key time fails the
    job before anything is written.
    """
    wh.ensure_tables()
    details = flight_details(documents_feed(docs, icao))
    typed = drop_null_keys(cast_flights(details, strict=strict, checked=("scheduled_datetime",)))
    _keep_rejected(docs.where(F.col("airport_icao") == icao), quarantine)
    merge_flights(wh, replay_batches(typed))
    return wh.flights()


def load_traffic_from_documents(wh: Warehouse, docs: DataFrame, icao: str, quarantine: str) -> DataFrame:
    """Load an airport's hourly counts from all its raw documents; the latest run date wins per bucket.

    Each file counts by its last valid fetch.  Rejected documents are written
    with their reason to ``quarantine``.
    """
    wh.ensure_tables()
    _keep_rejected(docs.where(F.col("airport_icao") == icao), quarantine)
    merge_traffic(wh, latest_buckets(hourly_buckets(latest_documents_feed(docs, icao))))
    return wh.traffic()


def record_flight_history(wh: Warehouse, records: DataFrame, icao: str) -> DataFrame:
    """Write every version of an airport's flights across snapshots to ``flight_history``."""
    versions = flight_versions(typed_movements(records, icao))
    versions.hint("rebalance").write.mode("overwrite").saveAsTable(wh.name("flight_history"))
    return wh.read("flight_history")


def restore_flights(wh: Warehouse, staged: DataFrame, day, strict: bool = True) -> DataFrame:
    """Replace flights by a day's backup, then load the staged batches from that day on.

    A missing or empty backup fails the job before the table is touched.  The
    backup stays, so a restore that stopped part-way is simply run again.
    """
    day = _as_date(day)
    backup = backup_name(FLIGHTS_TABLE, day)
    wh.validate(backup)
    since = staged.where(F.col("run_date") >= F.lit(day))
    winners = replay_batches(typed_feed_rows(since, strict=strict))
    wh.drop(FLIGHTS_TABLE)
    wh.load_flights(upsert_flights(wh.read(backup), winners))
    return wh.flights()


def compare_backup(wh: Warehouse, day) -> DataFrame:
    """Flights added, removed or changed since a day's backup."""
    return changed_flights(wh.read(backup_name(FLIGHTS_TABLE, _as_date(day))), wh.flights())


def load_staged_flights(wh: Warehouse, staged: DataFrame, strict: bool = True) -> DataFrame:
    """Load every staged flight batch; the latest run date wins per key.

    Keys repeated within one run date are written to the
    ``flights_load_report`` table, as ``check_constraints`` reports them.
    """
    wh.ensure_tables()
    typed = cast_flights(staged, strict=strict).persist()
    try:
        report = check_constraints(typed).where(F.col("check") == "duplicate_key")
        report.write.mode("overwrite").saveAsTable(wh.name("flights_load_report"))
        merge_flights(wh, replay_batches(drop_null_keys(typed)))
    finally:
        typed.unpersist()
    return wh.flights()


# Enrichment ------------------------------------------------------------------


def enrich_day(wh: Warehouse, country_map: DataFrame, day) -> DataFrame:
    """Set ``arrival_country`` of every flight with ``flight_date = day``.

    Rows of that flight date can sit in several day folders (the flight date
    is not the key's date), so the folders holding them are looked up first and
    rewritten whole; the rest of the table is not read.
    """
    day = _as_date(day)
    wh.ensure_column(FLIGHTS_TABLE, "arrival_country", "string")
    days = wh.days_with_flight_date(day)
    if days:
        wh.write_flights(enrich_rows(wh.flights_slice(days), country_map, days=[day]))
    return wh.flights()


def enrich_all_days(wh: Warehouse, country_map: DataFrame) -> DataFrame:
    """Refresh the country of every row with a flight date, in one rewrite."""
    wh.ensure_column(FLIGHTS_TABLE, "arrival_country", "string")
    wh.write_flights(enrich_rows(wh.flights(), country_map))
    return wh.flights()


# Daily run -------------------------------------------------------------------


def check_strict(feed: DataFrame) -> None:
    """Fail on unparsable time, date or number text in the feed's flight rows."""
    cast_flights(flight_details(feed), strict=True)


def daily_run(
    wh: Warehouse,
    records: DataFrame,
    country_map: DataFrame,
    icao: str,
    day,
    archive_root: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """One airport's run for one day.

    The day's feed is archived as JSON (if ``archive_root`` is given), counted
    into hourly traffic, upserted into flights, and then every flight of that
    flight date gets its arrival country.  The upsert and the enrichment are
    computed together and written as one rewrite of the day folders they
    touch.  In strict mode bad text fails the run before anything is written.
    Rerunning the same day changes nothing.
    """
    day = _as_date(day)
    wh.ensure_tables()
    wh.ensure_column(FLIGHTS_TABLE, "arrival_country", "string")
    if archive_root is None:
        records = prune_records(records, DETAIL_LEAVES)
    return _apply_day(wh, airport_feed(records, icao).where(F.col("run_date") == F.lit(day)), country_map, day,
                      archive_root, strict)


def daily_run_from_documents(
    wh: Warehouse, docs: DataFrame, country_map: DataFrame, icao: str, day, quarantine: str, strict: bool = True
) -> DataFrame:
    """``daily_run`` from the raw documents fetched for an airport that day.

    Each file counts by its last valid fetch, and a record's direction is its
    document's.  Rejected documents are written with their reason to
    ``quarantine``.  In strict mode a file without a valid fetch fails the run
    before anything is written, as bad text does.
    """
    day = _as_date(day)
    fetched = docs.where((F.col("airport_icao") == icao) & (F.col("run_date") == F.lit(day)))
    if strict:
        broken = latest_fetches(parse_documents(fetched)).where(F.col("_data").isNull()).first()
        if broken:
            raise RejectedDocumentsError(f"{broken['file_name']} has no valid document")
        check_strict(latest_documents_feed(fetched, icao))
    _keep_rejected(fetched, quarantine)
    wh.ensure_tables()
    wh.ensure_column(FLIGHTS_TABLE, "arrival_country", "string")
    return _apply_day(wh, latest_documents_feed(fetched, icao), country_map, day, None, strict=False)


def _apply_day(wh: Warehouse, feed: DataFrame, country_map: DataFrame, day, archive_root, strict: bool) -> DataFrame:
    """Bring one day's feed into both tables and enrich that flight date."""
    feed = feed.persist()
    try:
        if strict:
            check_strict(feed)
        if archive_root is not None:
            land_snapshots(feed, archive_root, days=[day])
        buckets = hourly_buckets(feed).select(*TRAFFIC_KEY, "flights_count")
        merge_traffic(wh, buckets)
        flights, summary = flights_after_runs(wh, feed, country_map, [day])
        wh.write_flights(flights)
        summary.unpersist()
    finally:
        feed.unpersist()
    return wh.flights()


def stage_daily_csv(records: DataFrame, icao: str, day, root: str) -> dict[str, str]:
    """Write a day's hourly buckets and flight rows as dated header CSV folders.

    Returns the two folder paths by dataset name.
    """
    day = _as_date(day)
    feed = airport_feed(records, icao).where(F.col("run_date") == F.lit(day))
    buckets = hourly_buckets(feed).select("date", "hour", "flights_count", "operation_type")
    details = flight_details(feed).select(*DETAIL_COLUMNS)
    return {
        "daily_traffic": write_staged(buckets, root, "daily_traffic", day),
        "detailed_flights": write_staged(details, root, "detailed_flights", day),
    }


def stage_days_from_documents(docs: DataFrame, icao: str, root: str, quarantine: str, days=None) -> DataFrame:
    """Write every fetched day of an airport's raw documents as dated CSV folders, ready to load.

    Each run date with a valid document gets a folder of hourly counts and one of flight
    rows; existing folders of these days are replaced.  Each file counts by its last valid
    fetch, and a record's direction is its document's.  Rejected documents are written with
    their reason to ``quarantine``.  Returns the flight rows read back.
    """
    docs = docs.where(F.col("airport_icao") == icao)
    if days is not None:
        docs = docs.where(F.col("run_date").isin([_as_date(d) for d in days]))
    _keep_rejected(docs, quarantine)
    latest = latest_fetches(parse_documents(docs)).where(F.col("_data").isNotNull()).persist()
    try:
        found = touched_days(latest, F.col("run_date"))
        feed = explode_parsed(latest, keep=("direction", "snapshot_id", "run_date"), with_position=False).persist()
        buckets = hourly_buckets(feed).select("run_date", "date", "hour", "flights_count", "operation_type")
        write_staged_days(docs.sparkSession, buckets, root, "daily_traffic", days=found)
        write_staged_days(docs.sparkSession, flight_details(feed), root, "detailed_flights", days=found)
        feed.unpersist()
    finally:
        latest.unpersist()
    return read_staged(docs.sparkSession, root, "detailed_flights", days=found)


def staged_details(spark, root: str) -> DataFrame:
    """The staged flight folders under ``root`` as text rows (without run_date)."""
    return read_staged(spark, root, "detailed_flights").select(*DETAIL_COLUMNS)


# Backfill --------------------------------------------------------------------


def flights_after_runs(wh: Warehouse, feed: DataFrame, country_map: DataFrame, days: list) -> tuple[DataFrame, DataFrame]:
    """The flights rows of every day folder a chunk of daily runs changes.

    Returns those rows and the persisted per-key summary they were built from
    (the caller unpersists it after writing).

    Equal to running ``daily_run`` for each day in ``days`` in order, computed
    at once.  A key's row after run D is the winner of its latest run date
    up to D (or its stored row before its first run), so the country a row
    ends with comes from the last such state whose flight date equals a run
    day falling in that state's span; rows no run enriches keep their value.
    """
    typed = typed_feed_rows(flight_details(feed), strict=False)
    per_run = typed.groupBy(*FLIGHT_KEY, "run_date").agg(
        F.max(F.struct(*[F.col(c) for c in UPDATED_COLUMNS])).alias("_w")
    )
    per_run = per_run.select(*FLIGHT_KEY, "run_date", *[F.col(f"_w.{c}").alias(c) for c in UPDATED_COLUMNS])
    by_key = Window.partitionBy(*FLIGHT_KEY).orderBy("run_date")
    per_run = per_run.withColumn("_next_run", F.lead("run_date").over(by_key))
    in_days = F.col("flight_date").isin(days)
    qualifies = (
        in_days
        & (F.col("flight_date") >= F.col("run_date"))
        & (F.col("_next_run").isNull() | (F.col("flight_date") < F.col("_next_run")))
    )
    summary = per_run.groupBy(*FLIGHT_KEY).agg(
        F.max(F.struct(F.col("run_date"), *[F.col(c) for c in UPDATED_COLUMNS])).alias("_last"),
        F.min("run_date").alias("_first_run"),
        F.max(F.when(qualifies, F.struct(F.col("run_date"), F.col("arr_iata")))).alias("_seg"),
    ).persist()
    stored = wh.flights()
    keys_of_both = summary.select("scheduled_datetime").unionByName(
        stored.where(F.col("flight_date").isin(days)).select("scheduled_datetime")
    )
    old = wh.flights_slice(touched_days(keys_of_both, F.to_date("scheduled_datetime")))

    joined = old.alias("t").join(summary.alias("s"), list(FLIGHT_KEY), "full_outer")
    in_feed = F.col("s._first_run").isNotNull()
    has_seg = F.col("s._seg").isNotNull()
    old_qualifies = F.col("t.flight_date").isin(days) & (
        ~in_feed | (F.col("t.flight_date") < F.col("s._first_run"))
    )
    enrich_code = F.when(has_seg, F.col("s._seg.arr_iata")).when(old_qualifies, F.col("t.arr_iata"))
    merged = joined.select(
        *[F.when(in_feed, F.col(f"s._last.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in UPDATED_COLUMNS],
        *[F.col(c) for c in FLIGHT_KEY],
        F.col("t.arrival_country").alias("_old_country"),
        (has_seg | old_qualifies).alias("_enrich"),
        enrich_code.alias("_code"),
    )
    looked = with_arrival_country(
        merged.withColumnRenamed("arr_iata", "_arr_iata").withColumnRenamed("_code", "arr_iata"), country_map
    )
    return looked.select(
        *[F.col("_arr_iata").alias(c) if c == "arr_iata" else F.col(c) for c in DETAIL_COLUMNS],
        F.when(F.col("_enrich"), F.col("arrival_country")).otherwise(F.col("_old_country")).alias("arrival_country"),
    ).select(*FLIGHT_COLUMNS), summary


PROGRESS_TABLE = "backfill_progress"


def _progress(wh: Warehouse, icao: str) -> tuple[set, dict]:
    """Days already applied, and the days of each step that was staged but not applied.

    A day replayed after a late one is noted as reopened, and counts as applied
    again only after one more application.
    """
    if not wh.exists(PROGRESS_TABLE):
        wh.spark.sql(
            f"CREATE TABLE {wh.name(PROGRESS_TABLE)} (airport STRING, day DATE, state STRING, folder STRING) "
            f"USING parquet"
        )
    rows = wh.read(PROGRESS_TABLE).where(F.col("airport") == icao).collect()
    balance = Counter(r["day"] for r in rows if r["state"] == "applied")
    balance.subtract(r["day"] for r in rows if r["state"] == "reopened")
    finished = {r["folder"] for r in rows if r["state"] == "applied"}
    staged = {}
    for r in rows:
        if r["state"] == "staged" and r["folder"] not in finished:
            staged.setdefault(r["folder"], set()).add(r["day"])
    return {day for day, times in balance.items() if times > 0}, staged


def _mark(wh: Warehouse, icao: str, days, state: str, folder: str | None = None) -> None:
    rows = wh.spark.createDataFrame(
        [(icao, day, state, folder) for day in days], "airport string, day date, state string, folder string"
    )
    rows.coalesce(1).write.insertInto(wh.name(PROGRESS_TABLE))


def backfill_days(
    wh: Warehouse,
    records: DataFrame,
    country_map: DataFrame,
    icao: str,
    days_per_step: int = 31,
    archive_root: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Run the daily job for every snapshot day in ascending order, as catch-up.

    Days are taken from the first one not yet applied through the latest, so
    days applied before a late one arrived are replayed after it and newer rows
    win.  They go in steps of ``days_per_step`` consecutive snapshot days; one
    step computes the tables the daily runs of its days would leave, in one pass.
    Each step first writes its changed day folders to its own staging folder and
    records its days as staged, then swaps the folders into the tables and
    records its days as applied: an interrupted backfill resumes at the first day
    not applied, reusing a step that was staged but not swapped in, and gives the
    same result.  In strict mode bad text fails the job before any write.
    """
    if archive_root is None:
        records = prune_records(records, DETAIL_LEAVES)
    wh.ensure_tables()
    wh.ensure_column(FLIGHTS_TABLE, "arrival_country", "string")
    applied, staged = _progress(wh, icao)
    found = touched_days(records, F.col("run_date"))
    missing = [d for d in found if d not in applied]
    run_days = [d for d in found if missing and d >= missing[0]]
    if strict and run_days:
        check_strict(airport_feed(records, icao).where(F.col("run_date") >= F.lit(run_days[0])))
    reopened = [d for d in run_days if d in applied]
    if reopened:
        _mark(wh, icao, reopened, "reopened")
    spark = wh.spark
    # Only a step that starts where the work starts saw the tables as they are now.
    ready = next((f for f, days in staged.items() if sorted(days) == run_days[:len(days)]), None)
    start = 0
    while start < len(run_days):
        days = run_days[start:start + (len(staged[ready]) if ready else days_per_step)]
        folder = ready or f"{wh.location}/_backfill/{icao}-{days[0]}-{days[-1]}-{uuid.uuid4().hex[:12]}"
        if not ready:
            feed = airport_feed(records, icao).where(F.col("run_date").isin(days)).persist()
            try:
                if archive_root is not None:
                    land_snapshots(feed, archive_root, days=days)
                buckets = latest_buckets(hourly_buckets(feed))
                traffic_days = touched_days(buckets, F.col("date"))
                traffic = upsert_traffic(wh.traffic_slice(traffic_days), buckets)
                traffic.write.parquet(f"{folder}/traffic")
                flights, summary = flights_after_runs(wh, feed, country_map, days)
                flights.write.parquet(f"{folder}/flights")
                summary.unpersist()
            finally:
                feed.unpersist()
            _mark(wh, icao, days, "staged", folder)
        wh.write_traffic(spark.read.parquet(f"{folder}/traffic"))
        wh.write_flights(spark.read.parquet(f"{folder}/flights"))
        _mark(wh, icao, days, "applied", folder)
        if not ready:
            delete_own_path(spark, folder)
        ready = None
        start += len(days)
    return wh.flights()


def reload_and_reenrich(wh: Warehouse, records: DataFrame, country_map: DataFrame, icao: str, strict: bool = True) -> DataFrame:
    """Drop flights, rebuild it from every snapshot, then restore all countries."""
    wh.drop(FLIGHTS_TABLE)
    reload_flights(wh, records, icao, strict=strict)
    return enrich_all_days(wh, country_map)


# Reference SQL (DuckDB, hub airport) -------------------------------------------

_DAY_FEED = f"SELECT * FROM feed WHERE run_date = {_q.RUN_DAY}"
_KEYED = "scheduled_datetime IS NOT NULL AND flight_number IS NOT NULL AND operation_type IS NOT NULL"
_DETAIL_LIST = ", ".join(f"w.{c}" for c in _q.DETAILS)

#: Flights table after the hub's daily run for its busiest snapshot day.
DAILY_RUN_SQL = f"""
WITH feed AS ({_q.FEED}), day_feed AS ({_DAY_FEED}),
tagged AS ({_q.TAGGED.replace("FROM feed", "FROM day_feed")}), details AS ({_q.DETAILS_CTE}),
typed AS (SELECT * FROM ({_q.cast_select("details")}) WHERE {_KEYED}),
w AS ({_q.upsert_into_loaded(_q.replay("typed"))})
SELECT {_DETAIL_LIST},
       CASE WHEN w.flight_date = {_q.RUN_DAY} THEN m.iso_country ELSE w.arrival_country END AS arrival_country
FROM w LEFT JOIN ({_q.AIRPORT_MAP}) m ON w.arr_iata = m.iata_code
"""

#: Flights table dropped, rebuilt from every hub snapshot and re-enriched.
RELOAD_AND_REENRICH_SQL = f"""
WITH feed AS ({_q.FEED}), tagged AS ({_q.TAGGED}), details AS ({_q.DETAILS_CTE}),
typed AS (SELECT * FROM ({_q.cast_select("details")}) WHERE {_KEYED}),
w AS ({_q.replay("typed")})
SELECT {_DETAIL_LIST}, CASE WHEN w.flight_date IS NOT NULL THEN m.iso_country END AS arrival_country
FROM w LEFT JOIN ({_q.AIRPORT_MAP}) m ON w.arr_iata = m.iata_code
"""

_RECORD = "run_date, direction, flight_date, flight_status, departure, arrival, airline, flight"

#: The hub's busiest snapshot day as archived records.
LAND_SNAPSHOTS_SQL = f"WITH feed AS ({_q.FEED}) SELECT {_RECORD} FROM feed WHERE run_date = {_q.RUN_DAY}"

#: Every hub feed row as archived records.
ARCHIVED_FEED_SQL = f"WITH feed AS ({_q.FEED}) SELECT {_RECORD} FROM feed"

#: The hub's busiest day's flight rows as staged text.
STAGE_DAILY_CSV_SQL = f"""
WITH feed AS ({_q.FEED}), day_feed AS ({_DAY_FEED}),
tagged AS ({_q.TAGGED.replace("FROM feed", "FROM day_feed")}), details AS ({_q.DETAILS_CTE})
SELECT {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in _q.DETAILS)} FROM details
"""


_HUB_DOCUMENT_FEED = (
    "SELECT direction, snapshot_id, run_date, flight_date, flight_status, departure, arrival, airline, flight "
    f"FROM ({INGEST_SNAPSHOT_DOCUMENTS_SQL}) WHERE airport_icao = {_q.HUB}"
)

#: Flights table after a reload from the hub's snapshot documents.
RELOAD_FLIGHTS_FROM_DOCUMENTS_SQL = f"""
WITH feed AS ({_HUB_DOCUMENT_FEED}), tagged AS ({_q.TAGGED}), details AS ({_q.DETAILS_CTE}),
typed AS (SELECT * FROM ({_q.cast_select("details")}) WHERE {_KEYED})
{_q.upsert_into_loaded(_q.replay("typed"))}
"""
