"""Arrival country of flights from the airport list.

The airport list can hold a code twice, so it is first reduced to one country
per exact code text (the smallest non-null country).  Codes match as stored:
case and padding count.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import duck_sql as _q

from flightdeck.operators.merge import update_from
from flightdeck.schemas import FLIGHT_KEY


def airport_country_map(airports: DataFrame) -> DataFrame:
    """One row per distinct non-null ``iata_code`` with its smallest non-null country."""
    return (
        airports.where(F.col("iata_code").isNotNull())
        .groupBy("iata_code")
        .agg(F.min("iso_country").alias("iso_country"))
    )


def flights_on(flights: DataFrame, day) -> DataFrame:
    """Key columns and ``arr_iata`` of flights whose ``flight_date`` is ``day``."""
    day = _as_date(day)
    return flights.where(F.col("flight_date") == F.lit(day)).select(*FLIGHT_KEY, "arr_iata")


def with_arrival_country(rows: DataFrame, country_map: DataFrame) -> DataFrame:
    """Add ``arrival_country`` for ``arr_iata``; null when it is null or unmatched."""
    m = country_map.select(F.col("iata_code").alias("arr_iata"), F.col("iso_country").alias("arrival_country"))
    return rows.join(m, "arr_iata", "left")


def lookup_arrival_country(flights: DataFrame, country_map: DataFrame, day) -> DataFrame:
    """Key and looked-up ``arrival_country`` of every flight with ``flight_date = day``."""
    return with_arrival_country(flights_on(flights, day), country_map).select(*FLIGHT_KEY, "arrival_country")


def enrich_rows(flights: DataFrame, country_map: DataFrame, days=None) -> DataFrame:
    """Set ``arrival_country`` of rows whose ``flight_date`` is in ``days``.

    ``days=None`` means every non-null flight date.  Other rows keep all
    values.  This is a set-based form of one ``update_from`` per day: a row's
    flight date selects it at most once.
    """
    cols = flights.columns
    selected = F.col("flight_date").isNotNull()
    if days is not None:
        selected = F.col("flight_date").isin([_as_date(d) for d in days])
    looked = with_arrival_country(
        flights.withColumnRenamed("arrival_country", "_old_country"), country_map
    )
    return looked.select(
        *[
            F.when(selected, F.col("arrival_country")).otherwise(F.col("_old_country")).alias(c)
            if c == "arrival_country" else F.col(c)
            for c in cols
        ]
    )


def apply_country_patch(flights: DataFrame, patch: DataFrame) -> DataFrame:
    """``update_from`` with the flights key and the ``arrival_country`` column."""
    return update_from(flights, patch, FLIGHT_KEY, ["arrival_country"])


def _as_date(day):
    if isinstance(day, _dt.datetime):
        return day.date()
    if isinstance(day, _dt.date):
        return day
    return _dt.date.fromisoformat(str(day))


# Reference SQL (DuckDB) ----------------------------------------------------------

#: Airport code and country as text.
READ_AIRPORTS_SQL = "SELECT iata_code, iso_country FROM airports"

#: One country per exact code text.
AIRPORT_COUNTRY_MAP_SQL = _q.AIRPORT_MAP

#: Keys and arrival codes of loaded flights on the busiest flight date.
FLIGHTS_ON_SQL = (
    "SELECT scheduled_datetime, flight_number, operation_type, arr_iata FROM flights_loaded "
    f"WHERE flight_date = {_q.ENRICH_DAY}"
)

#: Arrival country of each loaded flight on the busiest flight date.
LOOKUP_ARRIVAL_COUNTRY_SQL = (
    "SELECT f.scheduled_datetime, f.flight_number, f.operation_type, m.iso_country AS arrival_country "
    f"FROM ({FLIGHTS_ON_SQL}) f LEFT JOIN ({_q.AIRPORT_MAP}) m ON f.arr_iata = m.iata_code"
)


def _enriched(selected: str) -> str:
    cols = ", ".join(f"f.{c}" for c in _q.DETAILS)
    return (
        f"SELECT {cols}, CASE WHEN {selected} THEN m.iso_country ELSE f.arrival_country END AS arrival_country "
        f"FROM flights_loaded f LEFT JOIN ({_q.AIRPORT_MAP}) m ON f.arr_iata = m.iata_code"
    )


#: Flights table after the country patch of the busiest flight date.
UPDATE_FROM_SQL = _enriched(f"f.flight_date = {_q.ENRICH_DAY}")

#: Flights table after enriching the busiest flight date.
ENRICH_DAY_SQL = UPDATE_FROM_SQL

#: Flights table after enriching every flight date.
ENRICH_ALL_DAYS_SQL = _enriched("f.flight_date IS NOT NULL")
