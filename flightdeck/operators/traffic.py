"""Hourly movement counts per snapshot day, UTC date, hour and direction.

Counts are taken straight from the feed, never from the flights table, so
repeated records, cancelled flights and rows without a flight number all
count.  Both directions share one aggregate; Spark computes it as a partial
count on the map side followed by a final count, so a hot airport or hour
costs one small row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import duck_sql as _q
from flightdeck.functions import parse_utc
from flightdeck.operators.feed import TRAFFIC_LEAVES, all_airport_feeds, airport_feed, own_scheduled, prune_records
from flightdeck.schemas import ARRIVAL, DEPARTURE

BUCKET = ("run_date", "date", "hour", "operation_type")


def hourly_buckets(feed: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Count feed rows per ``by``, run_date, UTC date, hour and operation_type.

    The own-side scheduled text is parsed once; null or unparsable times are
    left out.  Hours without rows are absent.

    Rows without a readable time are left out by their count of zero.  As a filter on
    the rows, Spark would move that test below the steps that read the time, repeating them.
    """
    texts = feed.select(
        *[F.col(c) for c in by], F.col("run_date"), F.col("direction"), own_scheduled().alias("_text")
    )
    parsed = texts.select(
        *[F.col(c) for c in by], F.col("run_date"), F.col("direction"), parse_utc(F.col("_text")).alias("_ts")
    )
    timed = parsed.select(
        *[F.col(c) for c in by],
        F.col("run_date"),
        F.to_date("_ts").alias("date"),
        F.hour("_ts").alias("hour"),
        F.col("direction").alias("operation_type"),
    )
    return timed.groupBy(*by, *BUCKET).agg(F.count("date").alias("flights_count")).where(F.col("flights_count") > 0)


def hourly_traffic(records: DataFrame, icao: str) -> DataFrame:
    """Scheduled departures and arrivals of one airport per run_date, date and hour."""
    return hourly_buckets(airport_feed(prune_records(records, TRAFFIC_LEAVES), icao))


def _one_direction(records: DataFrame, icao: str, direction: str) -> DataFrame:
    feed = airport_feed(prune_records(records, TRAFFIC_LEAVES), icao).where(F.col("direction") == direction)
    return hourly_buckets(feed).select("run_date", "date", "hour", "flights_count")


def hourly_departures(records: DataFrame, icao: str) -> DataFrame:
    """Departure rows of ``hourly_traffic``, without the direction column."""
    return _one_direction(records, icao, DEPARTURE)


def hourly_arrivals(records: DataFrame, icao: str) -> DataFrame:
    """Arrival rows of ``hourly_traffic``, without the direction column."""
    return _one_direction(records, icao, ARRIVAL)


def multi_airport_hourly_traffic(records: DataFrame) -> DataFrame:
    """``hourly_traffic`` of every airport in the records, tagged ``airport_icao``."""
    return hourly_buckets(all_airport_feeds(prune_records(records, TRAFFIC_LEAVES)), by=("airport_icao",))


def latest_buckets(buckets: DataFrame) -> DataFrame:
    """One count per (date, hour, operation_type): the latest run_date wins.

    Within one run_date the largest count wins, so exact repeats and
    conflicting rows of one batch resolve the same way in any read order.
    ``max`` over a (run_date, count) struct keeps this a partial aggregate.
    """
    best = F.max(F.struct(F.col("run_date"), F.col("flights_count"))).alias("_best")
    return buckets.groupBy("date", "hour", "operation_type").agg(best).select(
        "date", "hour", "operation_type",
        F.col("_best.run_date").alias("run_date"),
        F.col("_best.flights_count").alias("flights_count"),
    )


# Reference SQL (DuckDB, hub airport) -------------------------------------------

_OWN_TIME = "CASE WHEN direction = 'departure' THEN departure.scheduled ELSE arrival.scheduled END"

#: Hub hourly departures and arrivals per run date, UTC date and hour.
HOURLY_TRAFFIC_SQL = f"""
WITH feed AS ({_q.FEED}),
timed AS (SELECT run_date, direction, {_q.parse_utc(_OWN_TIME)} AS ts FROM feed)
SELECT run_date, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour, direction AS operation_type,
       count(*) AS flights_count
FROM timed WHERE ts IS NOT NULL GROUP BY ALL
"""

#: Hub hourly departures.
HOURLY_DEPARTURES_SQL = (
    f"SELECT run_date, date, hour, flights_count FROM ({HOURLY_TRAFFIC_SQL}) WHERE operation_type = 'departure'"
)

#: Hub hourly arrivals.
HOURLY_ARRIVALS_SQL = (
    f"SELECT run_date, date, hour, flights_count FROM ({HOURLY_TRAFFIC_SQL}) WHERE operation_type = 'arrival'"
)

#: Hourly counts of every airport in the raw records.
MULTI_AIRPORT_HOURLY_TRAFFIC_SQL = f"""
WITH sides AS (
  SELECT departure.icao AS airport_icao, run_date, 'departure' AS operation_type, departure.scheduled AS t
  FROM flight_records WHERE departure.icao IS NOT NULL
  UNION ALL
  SELECT arrival.icao, run_date, 'arrival', arrival.scheduled FROM flight_records WHERE arrival.icao IS NOT NULL
),
timed AS (SELECT airport_icao, run_date, operation_type, {_q.parse_utc("t")} AS ts FROM sides)
SELECT airport_icao, run_date, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour, operation_type,
       count(*) AS flights_count
FROM timed WHERE ts IS NOT NULL GROUP BY ALL
"""

#: Each distinct scheduled time text with its UTC instant, date and hour.
DATE_AND_HOUR_SQL = f"""
WITH texts AS (
  SELECT DISTINCT t AS scheduled_text FROM (
    SELECT departure.scheduled AS t FROM flight_records UNION ALL SELECT arrival.scheduled FROM flight_records
  ) WHERE t IS NOT NULL
), parsed AS (SELECT scheduled_text, {_q.parse_utc("scheduled_text")} AS scheduled_utc FROM texts)
SELECT scheduled_text, scheduled_utc, CAST(scheduled_utc AS DATE) AS date, CAST(hour(scheduled_utc) AS INTEGER) AS hour
FROM parsed
"""

_STAGED_TRAFFIC_BUCKETS = f"""
SELECT run_date, {_q.date_text("date")} AS date, {_q.integer_text("regexp_replace(hour, '^\\s+|\\s+$', '', 'g')")} AS hour,
       operation_type, {_q.integer_text("regexp_replace(flights_count, '^\\s+|\\s+$', '', 'g')")} AS flights_count
FROM staged_traffic
"""

#: Staged hourly-traffic text typed, in table order.
CAST_TRAFFIC_SQL = f"SELECT run_date, date, hour, operation_type, flights_count FROM ({_STAGED_TRAFFIC_BUCKETS})"


def _latest_into_loaded(buckets: str) -> str:
    winners = (
        f"SELECT date, hour, operation_type, arg_max(flights_count, (run_date, flights_count)) AS flights_count "
        f"FROM ({buckets}) WHERE date IS NOT NULL AND hour IS NOT NULL AND operation_type IS NOT NULL GROUP BY ALL"
    )
    return f"""
SELECT coalesce(t.date, b.date) AS date, coalesce(t.hour, b.hour) AS hour,
       coalesce(t.operation_type, b.operation_type) AS operation_type,
       CAST(CASE WHEN b.date IS NOT NULL THEN b.flights_count ELSE t.flights_count END AS INTEGER) AS flights_count
FROM traffic_loaded t FULL OUTER JOIN ({winners}) b
  ON t.date = b.date AND t.hour = b.hour AND t.operation_type = b.operation_type
"""


#: Traffic table after loading every staged batch (latest run date wins).
LOAD_STAGED_TRAFFIC_SQL = _latest_into_loaded(_STAGED_TRAFFIC_BUCKETS)

#: Traffic table after the busiest staged run date's buckets are merged.
UPSERT_TRAFFIC_SQL = _latest_into_loaded(
    f"SELECT * FROM ({_STAGED_TRAFFIC_BUCKETS}) WHERE run_date = "
    "(SELECT run_date FROM staged_traffic GROUP BY run_date ORDER BY count(*) DESC, run_date LIMIT 1)"
)

#: Traffic table after every hub snapshot day's counts, in run-date order.
REPLAY_TRAFFIC_RUNS_SQL = _latest_into_loaded(HOURLY_TRAFFIC_SQL)
