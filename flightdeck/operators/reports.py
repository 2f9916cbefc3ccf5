"""Reports over raw records and the stored tables: traffic, delays, reliability, gaps and a forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import duck_sql as _q
from flightdeck.functions import clean_text, parse_utc
from flightdeck.operators.feed import own_scheduled
from flightdeck.schemas import ARRIVAL, DEPARTURE


def country_traffic(flights: DataFrame) -> DataFrame:
    """Movements per flight date, direction and arrival country.

    Rows without a flight date are left out; a null country (never enriched
    or unmatched) is its own group.
    """
    return (
        flights.where(F.col("flight_date").isNotNull())
        .groupBy("flight_date", "operation_type", "arrival_country")
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def airport_delay_summary(movements: DataFrame) -> DataFrame:
    """Known departure and arrival delays per airport and UTC date of the key time.

    Takes one row per airport and flight.  Only the delay on the airport's own
    side counts; a null delay is unknown, and a day without a known delay has
    the number 0 and a null mean.
    """
    departing = F.when(F.col("operation_type") == DEPARTURE, F.col("dep_delay"))
    arriving = F.when(F.col("operation_type") == ARRIVAL, F.col("arr_delay"))
    return movements.groupBy("airport_icao", F.to_date("scheduled_datetime").alias("date")).agg(
        F.count(departing).alias("dep_delays"), F.avg(departing).alias("mean_dep_delay"),
        F.count(arriving).alias("arr_delays"), F.avg(arriving).alias("mean_arr_delay"),
    )


def operating_movements(feed: DataFrame) -> DataFrame:
    """An airport's physical movements: codeshare records folded into the operating flight.

    One row per own-side scheduled time, direction and operating code, which is
    the code of the flight a record shares or else its own.  ``flight_codes``
    counts the distinct codes it was sold under; ``operator_seen`` tells whether
    the operating flight's own record is among them.  Codes are compared in upper
    case without edge spaces; records without a readable time or any code are
    left out.
    """
    coded = feed.select(
        parse_utc(own_scheduled()).alias("scheduled_datetime"), F.col("direction").alias("operation_type"),
        F.upper(clean_text(F.col("flight.codeshared.flight_icao"))).alias("_shared"),
        F.upper(clean_text(F.col("flight.icao"))).alias("_own"),
    ).withColumn("operating_code", F.coalesce("_shared", "_own"))
    kept = coded.where(F.col("scheduled_datetime").isNotNull() & F.col("operating_code").isNotNull())
    return kept.groupBy("scheduled_datetime", "operation_type", "operating_code").agg(
        F.count_distinct("_own").alias("flight_codes"), F.bool_or(F.col("_shared").isNull()).alias("operator_seen")
    )


def hourly_delays(flights: DataFrame) -> DataFrame:
    """Movements and own-side delay per UTC date, hour and direction of the key time.

    The own side is the departure for departures and the arrival for
    arrivals.  ``delayed`` counts movements with a delay above zero;
    ``mean_delay`` averages the known delays (null when none is known).
    """
    delay = F.when(F.col("operation_type") == DEPARTURE, F.col("dep_delay")).otherwise(F.col("arr_delay"))
    timed = flights.select(
        F.to_date("scheduled_datetime").alias("date"),
        F.hour("scheduled_datetime").alias("hour"),
        "operation_type",
        delay.alias("_delay"),
    )
    return timed.groupBy("date", "hour", "operation_type").agg(
        F.count(F.lit(1)).alias("movements"),
        F.count_if(F.col("_delay") > 0).alias("delayed"),
        F.avg("_delay").alias("mean_delay"),
    )


def airline_reliability(records: DataFrame) -> DataFrame:
    """Flights, cancellations and mean arrival delay per operating airline.

    A flight is an operating code (that of the flight a record shares, or else its own) and a
    scheduled departure, whatever numbers it was sold under.  Only its records of the latest run
    date count.  A cancelled flight has no known delay.  Codes are compared in upper case without
    edge spaces.
    """
    code = lambda name: F.upper(clean_text(F.col(name)))
    shared = code("flight.codeshared.flight_icao")
    coded = records.select(
        "run_date", F.coalesce(shared, code("flight.icao")).alias("operating_code"), parse_utc(F.col("departure.scheduled")).alias("scheduled"),
        F.when(shared.isNotNull(), code("flight.codeshared.airline_iata")).otherwise(code("airline.iata")).alias("airline_iata"),
        (F.col("flight_status") == "cancelled").alias("cancelled"), F.col("arrival.delay").alias("delay"),
    ).where(F.col("operating_code").isNotNull() & F.col("scheduled").isNotNull())
    per_run = coded.groupBy("operating_code", "scheduled", "run_date").agg(
        F.min("airline_iata").alias("airline_iata"), F.coalesce(F.bool_or("cancelled"), F.lit(False)).alias("cancelled"), F.max("delay").alias("delay"))
    latest = per_run.groupBy("operating_code", "scheduled").agg(
        F.max(F.struct("run_date", "airline_iata", "cancelled", "delay")).alias("last")).select("last.*")
    known = F.when(~F.col("cancelled"), F.col("delay"))
    return latest.groupBy("airline_iata").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if("cancelled").alias("cancelled"),
        F.count(known).alias("known_delays"), F.avg(known).alias("mean_arr_delay"))


def country_gaps(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Arrival codes that give their flights no country, or an arbitrary one, and why.

    The reason is the first that applies of no_code, several_countries, no_country, other_form (listed only
    with other case or edge spaces) and not_listed.  ``countries`` are those of all airports
    with the code in any form.
    """
    form = lambda name: F.upper(clean_text(F.col(name)))
    exact = airports.where("iata_code is not null").groupBy("iata_code").agg(F.count_distinct("iso_country").alias("n_countries"))
    any_form = airports.where(form("iata_code").isNotNull()).groupBy(form("iata_code").alias("form")).agg(
        F.array_sort(F.collect_set("iso_country")).alias("countries"))
    codes = flights.groupBy("arr_iata").agg(F.count(F.lit(1)).alias("flights")).withColumn("form", form("arr_iata"))
    found = codes.join(exact, F.col("arr_iata") == F.col("iata_code"), "left").join(any_form, "form", "left")
    reason = (
        F.when(F.col("arr_iata").isNull(), "no_code").when(F.col("n_countries") > 1, "several_countries")
        .when(F.col("n_countries") == 0, "no_country").when(F.col("n_countries") == 1, None)
        .when(F.col("countries").isNotNull(), "other_form").otherwise("not_listed")
    )
    return found.select(
        "arr_iata", reason.alias("reason"), "flights", F.coalesce("countries", F.array().cast("array<string>")).alias("countries")
    ).where(F.col("reason").isNotNull())


def forecast_traffic(traffic: DataFrame, weeks: int = 4) -> DataFrame:
    """Movements to expect per hour and direction in the week after the traffic table ends.

    The mean of the bucket's hour on the same weekday of the last ``weeks`` weeks, and that of its hour on all their
    days, count half each: the first follows the weekly rhythm, the second evens out chance.
    """
    span = traffic.agg(F.max("date").alias("last"), F.greatest(F.min("date"), F.date_sub(F.max("date"), 7 * weeks - 1)).alias("first"))

    def buckets(first, last) -> DataFrame:
        hours, directions = F.sequence(F.lit(0), F.lit(23)), F.array(F.lit(DEPARTURE), F.lit(ARRIVAL))
        days = span.where("last is not null").select(F.explode(F.sequence(first, last)).alias("date"))
        return days.select("date", F.explode(hours).alias("hour")).select("*", F.explode(directions).alias("operation_type"))

    past = buckets(F.col("first"), F.col("last")).join(traffic, ["date", "hour", "operation_type"], "left").select(
        "hour", "operation_type", F.dayofweek("date").alias("weekday"), F.coalesce("flights_count", F.lit(0)).alias("n"))
    any_day = past.groupBy("hour", "operation_type").agg(F.avg("n").alias("any_day"))
    same_day = past.groupBy("hour", "operation_type", "weekday").agg(F.avg("n").alias("same_day"))
    ahead = buckets(F.date_add("last", 1), F.date_add("last", 7)).withColumn("weekday", F.dayofweek("date"))
    # A table of less than a week lacks some weekdays.
    expected = (F.coalesce("same_day", "any_day") + F.col("any_day")) / 2
    return ahead.join(any_day, ["hour", "operation_type"]).join(same_day, ["hour", "operation_type", "weekday"], "left").select(
        "date", "hour", "operation_type", expected.alias("expected_count"))


# Reference SQL (DuckDB) ----------------------------------------------------------

_ENRICHED = f"""
SELECT f.flight_date, f.operation_type, m.iso_country AS arrival_country
FROM flights_loaded f LEFT JOIN ({_q.AIRPORT_MAP}) m ON f.arr_iata = m.iata_code
WHERE f.flight_date IS NOT NULL
"""

#: Movements per flight date, direction and arrival country after enriching every date.
COUNTRY_TRAFFIC_SQL = f"SELECT flight_date, operation_type, arrival_country, count(*) AS flights FROM ({_ENRICHED}) GROUP BY ALL"

#: Movements and own-side delay per UTC date, hour and direction of the loaded flights.
HOURLY_DELAYS_SQL = """
SELECT CAST(scheduled_datetime AS DATE) AS date, CAST(hour(scheduled_datetime) AS INTEGER) AS hour, operation_type,
       count(*) AS movements,
       count(*) FILTER (WHERE (CASE WHEN operation_type = 'departure' THEN dep_delay ELSE arr_delay END) > 0) AS delayed,
       avg(CASE WHEN operation_type = 'departure' THEN dep_delay ELSE arr_delay END) AS mean_delay
FROM flights_loaded GROUP BY ALL
"""
