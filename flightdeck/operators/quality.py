"""Data checks: key constraints, feed key collisions, left-out rows, estimates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import clean_text, parse_utc
from flightdeck.functions import duck_sql as _q
from flightdeck.operators.casting import cast_flight_key, drop_null_keys
from flightdeck.schemas import FLIGHT_KEY

DUPLICATE_KEY = "duplicate_key"
NOT_NULL = "not_null"

NO_NUMBER = "no_number"
NO_SCHEDULED = "no_scheduled"
BAD_SCHEDULED = "bad_scheduled"


def check_constraints(typed: DataFrame, key=FLIGHT_KEY, not_null=FLIGHT_KEY, batch: str = "run_date") -> DataFrame:
    """Repeated keys and forbidden nulls per batch of typed rows.

    ``duplicate_key`` rows: one per batch and non-null key held by more than
    one row (exact repeats count).  ``not_null`` rows: one per batch and
    column with nulls, counting them.  A clean batch gives no rows.
    """
    key = list(key)
    full_key = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    dups = (
        typed.where(full_key)
        .groupBy(batch, *key)
        .agg(F.count(F.lit(1)).alias("violations"))
        .where(F.col("violations") > 1)
        .select(
            batch, F.lit(DUPLICATE_KEY).alias("check"), F.lit(None).cast("string").alias("column_name"),
            *key, "violations",
        )
    )
    null_counts = typed.groupBy(batch).agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in not_null]
    )
    stacked = null_counts.select(
        batch,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("violations")) for c in not_null])).alias("_n"),
    )
    nulls = stacked.where(F.col("_n.violations") > 0).select(
        batch, F.lit(NOT_NULL).alias("check"), F.col("_n.column_name").alias("column_name"),
        *[F.lit(None).cast(typed.schema[c].dataType).alias(c) for c in key],
        F.col("_n.violations").alias("violations"),
    )
    return dups.unionByName(nulls)


def feed_key_collisions(details: DataFrame) -> DataFrame:
    """Keys shared by two or more distinct rows of one run date's feed.

    ``details`` are flight_details rows (text as given).  The key is read as
    in casting; rows are compared on every given column, so exact repeats
    count once.  ``airlines`` counts distinct non-null airline names.
    """
    typed_key = cast_flight_key(details.select(
        *[F.col(c) for c in details.columns],
        *[F.col(c).alias(f"_raw_{c}") for c in FLIGHT_KEY],
    ))
    distinct_rows = drop_null_keys(typed_key).distinct()
    return (
        distinct_rows.groupBy("run_date", *FLIGHT_KEY)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("airline_name").alias("airlines"))
        .where(F.col("rows") > 1)
    )


def left_out_reason(number: Column, scheduled: Column, parsed: Column) -> Column:
    """First reason a tagged feed row never reaches a flights key, or null.

    ``number`` is the cleaned flight number, ``scheduled`` the raw key time
    text and ``parsed`` that text cleaned and read as a UTC time.
    """
    return (
        F.when(number.isNull(), F.lit(NO_NUMBER))
        .when(scheduled.isNull(), F.lit(NO_SCHEDULED))
        .when(parsed.isNull(), F.lit(BAD_SCHEDULED))
    )


def left_out_rows(tagged: DataFrame) -> DataFrame:
    """Tagged feed rows that loads leave out, in full, with their ``reason``."""
    cleaned = tagged.select(
        "*", clean_text(F.col("flight_number")).alias("_number"), clean_text(F.col("scheduled_datetime")).alias("_time")
    )
    reasoned = cleaned.select(
        *tagged.columns,
        left_out_reason(F.col("_number"), F.col("scheduled_datetime"), parse_utc(F.col("_time"))).alias("reason"),
    )
    return reasoned.where(F.col("reason").isNotNull())


def quarantine_counts(left_out: DataFrame) -> DataFrame:
    """Left-out rows per run_date, operation_type and reason."""
    return left_out.groupBy("run_date", "operation_type", "reason").agg(F.count(F.lit(1)).alias("rows"))


def approx_distinct_movements(details: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct flights keys per UTC date of the key time.

    HyperLogLog++ sketches are merged map-side, so the estimate needs no
    exact de-duplication shuffle; with a 1% relative standard deviation the
    estimate stays within 5% of the exact count.
    """
    keyed = drop_null_keys(cast_flight_key(details.select(*FLIGHT_KEY)))
    return keyed.groupBy(F.to_date("scheduled_datetime").alias("date")).agg(
        F.approx_count_distinct(F.struct(*FLIGHT_KEY), relative_error).cast("double").alias("approx_movements")
    )



# Reference SQL (DuckDB) ----------------------------------------------------------

def _null_counts(column: str) -> str:
    return (
        f"SELECT run_date, 'not_null' AS \"check\", '{column}' AS column_name, CAST(NULL AS TIMESTAMP) AS scheduled_datetime, "
        f"CAST(NULL AS VARCHAR) AS flight_number, CAST(NULL AS VARCHAR) AS operation_type, "
        f"count(*) FILTER (WHERE {column} IS NULL) AS violations FROM typed GROUP BY run_date "
        f"HAVING count(*) FILTER (WHERE {column} IS NULL) > 0"
    )


#: Repeated keys and key nulls per typed staged flight batch.
CHECK_CONSTRAINTS_SQL = (
    f"WITH typed AS ({_q.cast_select('staged_flights')}) "
    "SELECT run_date, 'duplicate_key' AS \"check\", CAST(NULL AS VARCHAR) AS column_name, scheduled_datetime, "
    "flight_number, operation_type, count(*) AS violations FROM typed "
    "WHERE scheduled_datetime IS NOT NULL AND flight_number IS NOT NULL AND operation_type IS NOT NULL "
    "GROUP BY run_date, scheduled_datetime, flight_number, operation_type HAVING count(*) > 1 "
    + " ".join(f"UNION ALL {_null_counts(c)}" for c in _q.KEY)
)

#: Hub feed keys shared by two or more distinct rows of one run date.
FEED_KEY_COLLISIONS_SQL = f"""
WITH feed AS ({_q.FEED}), tagged AS ({_q.TAGGED}), details AS ({_q.DETAILS_CTE}),
distinct_rows AS (SELECT DISTINCT * FROM details),
keyed AS (
  SELECT run_date, airline_name,
         {_q.parse_utc(_q.clean("scheduled_datetime"))} AS k_time,
         {_q.clean("flight_number")} AS k_number,
         {_q.clean("operation_type")} AS k_type
  FROM distinct_rows
)
SELECT run_date, k_time AS scheduled_datetime, k_number AS flight_number, k_type AS operation_type,
       count(*) AS rows, count(DISTINCT airline_name) AS airlines
FROM keyed WHERE k_time IS NOT NULL AND k_number IS NOT NULL AND k_type IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

#: Hub feed rows left out of flight loads, by run date, direction and reason.
QUARANTINE_BAD_RECORDS_SQL = f"""
WITH feed AS ({_q.FEED}), tagged AS ({_q.TAGGED}),
reasoned AS (
  SELECT run_date, operation_type,
         CASE WHEN {_q.clean("flight_number")} IS NULL THEN 'no_number'
              WHEN scheduled_datetime IS NULL THEN 'no_scheduled'
              WHEN {_q.parse_utc(_q.clean("scheduled_datetime"))} IS NULL THEN 'bad_scheduled' END AS reason
  FROM tagged
)
SELECT run_date, operation_type, reason, count(*) AS rows FROM reasoned WHERE reason IS NOT NULL GROUP BY ALL
"""
