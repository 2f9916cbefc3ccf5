"""From raw API records to one airport's flat, tagged movement rows.

An airport's feed is every record that leaves it (direction ``departure``) or
reaches it (direction ``arrival``).  Both directions are handled by the same
expressions with the direction as a column, and a record that both leaves and
reaches the airport appears once per direction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import duck_sql as _q
from flightdeck.schemas import ARRIVAL, DEPARTURE, DETAIL_COLUMNS, RECORD_FIELDS

#: The eighteen nested leaves a flight row keeps, with their flat names.
FLATTENED_LEAVES = (
    ("flight_date", "flight_date"),
    ("flight_status", "flight_status"),
    ("departure.airport", "dep_airport"),
    ("departure.iata", "dep_iata"),
    ("departure.scheduled", "dep_scheduled"),
    ("departure.actual", "dep_actual"),
    ("departure.terminal", "dep_terminal"),
    ("departure.gate", "dep_gate"),
    ("departure.delay", "dep_delay"),
    ("arrival.airport", "arr_airport"),
    ("arrival.iata", "arr_iata"),
    ("arrival.scheduled", "arr_scheduled"),
    ("arrival.actual", "arr_actual"),
    ("arrival.terminal", "arr_terminal"),
    ("arrival.gate", "arr_gate"),
    ("arrival.delay", "arr_delay"),
    ("airline.name", "airline_name"),
    ("flight.number", "flight_number"),
)


def _sides(icao: str | None, codes: tuple[str, str] = ("departure.icao", "arrival.icao")) -> Column:
    """Array of (direction, airport_icao) for the sides a record touches.

    With ``icao`` given only the sides whose code equals it are kept; with
    ``None`` every side with a non-null code is kept.  ``codes`` names the
    columns of the departure's and the arrival's code.
    """
    sides = F.array(*[
        F.struct(F.lit(direction).alias("direction"), F.col(code).alias("airport_icao"))
        for direction, code in zip((DEPARTURE, ARRIVAL), codes)
    ])
    if icao is None:
        return F.filter(sides, lambda s: s["airport_icao"].isNotNull())
    return F.filter(sides, lambda s: s["airport_icao"] == F.lit(icao))


#: Leaves each job family reads from the raw records.  Pruning the structs to
#: these before a feed is expanded lets the Parquet reader skip every other
#: nested field (pruning does not reach through the expansion by itself).
TRAFFIC_LEAVES = {"departure": ("icao", "scheduled"), "arrival": ("icao", "scheduled")}
DETAIL_LEAVES = {
    "departure": ("airport", "iata", "icao", "scheduled", "actual", "terminal", "gate", "delay"),
    "arrival": ("airport", "iata", "icao", "scheduled", "actual", "terminal", "gate", "delay"),
    "airline": ("name",),
    "flight": ("number",),
}


def prune_records(records: DataFrame, leaves: dict) -> DataFrame:
    """Keep only the given leaves of the nested record structs.

    Downstream steps read leaves only, so a null struct may become a struct
    of nulls; the plain struct keeps filters on its leaves pushable.
    """
    cols = []
    for c in records.columns:
        if c in leaves:
            cols.append(F.struct(*[F.col(f"{c}.{leaf}").alias(leaf) for leaf in leaves[c]]).alias(c))
        elif c in RECORD_FIELDS:
            if c in ("flight_date", "flight_status"):
                cols.append(F.col(c))
        else:
            cols.append(F.col(c))
    return records.select(*cols)


def airport_feed(records: DataFrame, icao: str) -> DataFrame:
    """One airport's departure and arrival feeds from the global raw records.

    Output: ``direction`` followed by every input column unchanged.  The
    source is scanned once: an ``OR`` pre-filter reaches the Parquet reader and
    each surviving record expands to the one or two sides that match exactly
    (case and spaces count; null codes never match).
    """
    hit = (F.col("departure.icao") == icao) | (F.col("arrival.icao") == icao)
    return (
        records.where(hit)
        .select(F.explode(_sides(icao)).alias("_side"), *[F.col(c) for c in records.columns])
        .select(F.col("_side.direction").alias("direction"), *records.columns)
    )


def all_airport_feeds(records: DataFrame) -> DataFrame:
    """The feeds of every airport at once, tagged with ``airport_icao``.

    Each record yields one row per side with a non-null ICAO code, so the
    result is the union of ``airport_feed`` over all codes without one scan
    per airport.
    """
    return (
        records.select(F.explode(_sides(None)).alias("_side"), *[F.col(c) for c in records.columns])
        .select(
            F.col("_side.airport_icao").alias("airport_icao"),
            F.col("_side.direction").alias("direction"),
            *records.columns,
        )
    )


def own_scheduled(direction: Column | None = None) -> Column:
    """The scheduled time text on the feed row's own side."""
    direction = F.col("direction") if direction is None else direction
    return F.when(direction == DEPARTURE, F.col("departure.scheduled")).otherwise(
        F.col("arrival.scheduled")
    )


def drop_unscheduled(feed: DataFrame) -> DataFrame:
    """Keep feed rows whose own-side scheduled text is present (even if unparsable)."""
    return feed.where(own_scheduled().isNotNull())


def flatten_flights(records: DataFrame, keep: tuple[str, ...] = ("run_date",)) -> DataFrame:
    """Flatten nested records to ``keep`` columns plus eighteen named leaves.

    Values are copied unchanged: times stay text, nothing is trimmed, and a
    null struct gives nulls in its leaves.
    """
    return records.select(
        *[F.col(c) for c in keep],
        *[F.col(path).alias(name) for path, name in FLATTENED_LEAVES],
    )


def tag_movements(feed: DataFrame, keep: tuple[str, ...] = ("run_date",)) -> DataFrame:
    """Flattened feed rows with ``operation_type`` and the key time text.

    ``scheduled_datetime`` is the departure time of departures and the arrival
    time of arrivals.  Output: ``keep`` columns and the 20 flight columns in
    table order.
    """
    flat = flatten_flights(feed, keep=tuple(keep) + ("direction",))
    return flat.select(
        *[F.col(c) for c in keep],
        *[F.col(c) for c in DETAIL_COLUMNS[:17]],
        F.col("flight_number"),
        F.col("direction").alias("operation_type"),
        F.when(F.col("direction") == DEPARTURE, F.col("dep_scheduled"))
        .otherwise(F.col("arr_scheduled"))
        .alias("scheduled_datetime"),
    )


def flight_details(feed: DataFrame, keep: tuple[str, ...] = ("run_date",)) -> DataFrame:
    """Tagged rows that carry a flight number and a key time, repeats kept."""
    return tag_movements(feed, keep=keep).where(
        F.col("flight_number").isNotNull() & F.col("scheduled_datetime").isNotNull()
    )



# Reference SQL (DuckDB, hub airport) -------------------------------------------

#: The hub's departure and arrival feeds.
AIRPORT_FEED_SQL = f"WITH feed AS ({_q.FEED}) SELECT * FROM feed"

#: Hub feed rows with a scheduled time on their own side.
DROP_UNSCHEDULED_SQL = (
    f"WITH feed AS ({_q.FEED}) SELECT * FROM feed WHERE "
    "(CASE WHEN direction = 'departure' THEN departure.scheduled ELSE arrival.scheduled END) IS NOT NULL"
)

#: Every raw record flattened.
FLATTEN_FLIGHTS_SQL = (
    "WITH feed AS (SELECT 'x' AS direction, * FROM flight_records) "
    f"SELECT * EXCLUDE (operation_type, scheduled_datetime) FROM ({_q.TAGGED})"
)

#: Hub feed rows flattened and tagged.
TAG_MOVEMENTS_SQL = f"WITH feed AS ({_q.FEED}), tagged AS ({_q.TAGGED}) SELECT * FROM tagged"

#: Hub movement rows with a number and a key time.
FLIGHT_DETAILS_SQL = f"WITH feed AS ({_q.FEED}), tagged AS ({_q.TAGGED}) {_q.DETAILS_CTE}"
