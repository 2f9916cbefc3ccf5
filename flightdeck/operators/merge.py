"""Keyed merges: replay of batches, upserts and keyed updates.

Parquet tables have no MERGE, so a merge is a join of the touched slice of
the table with the batch, written back by partition (see
``flightdeck.plans.warehouse``).  Every merge here is idempotent: applying the
same batch twice equals applying it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions import duck_sql as _q

from flightdeck.schemas import DETAIL_COLUMNS, FLIGHT_COLUMNS, FLIGHT_KEY, TRAFFIC_COLUMNS, TRAFFIC_KEY, UPDATED_COLUMNS

_IN_BATCH = "_in_batch"
_MATCHED = "_matched"


def replay_order_struct(order=("run_date",) + UPDATED_COLUMNS):
    """Struct whose maximum is the replay winner.

    Struct comparison goes field by field with null below any value, so the
    maximum is the latest run_date and, among rows of that run_date, the first
    when the 17 updated columns are each sorted descending with nulls last.
    """
    return F.struct(*[F.col(c) for c in order])


def replay_batches(rows: DataFrame, key=FLIGHT_KEY, extra_key=()) -> DataFrame:
    """One row per key: the latest run_date wins, ties broken by the 17 columns.

    Computed as ``max(struct)`` per key, a partial aggregate: each task first
    reduces its own rows of a key to one, so a key repeated across thousands
    of snapshots costs one row per task in the shuffle, and a hot key cannot
    overload one reducer.  Exact repeats collapse to one row.  Output:
    ``extra_key`` columns, run_date and the 20 flight columns in table order.
    """
    winner = F.max(replay_order_struct()).alias("_w")
    grouped = rows.groupBy(*extra_key, *key).agg(winner)
    return grouped.select(
        *[F.col(c) for c in extra_key],
        F.col("_w.run_date").alias("run_date"),
        *[(F.col(f"_w.{c}") if c in UPDATED_COLUMNS else F.col(c)).alias(c) for c in DETAIL_COLUMNS],
    )


def flight_versions(rows: DataFrame) -> DataFrame:
    """Every version of each flight across run dates.

    Each run date gives one row per key, by ``replay_batches``' tie rule.  A
    version starts where any of the 17 updated columns differs from the key's
    previous row (null equals null); run dates without the key change nothing.
    Output: the 20 flight columns, ``valid_from`` and ``valid_to`` (the start of
    the next version, null for the last).
    """
    per_run = replay_batches(rows.withColumn("_run", F.col("run_date")), extra_key=("_run",))
    by_key = Window.partitionBy(*FLIGHT_KEY).orderBy("run_date")
    values = F.struct(*[F.col(c) for c in UPDATED_COLUMNS])
    compared = per_run.withColumn("_before", F.lag(values).over(by_key))
    starts = compared.where(F.col("_before").isNull() | ~values.eqNullSafe(F.col("_before")))
    return starts.select(
        *DETAIL_COLUMNS, F.col("run_date").alias("valid_from"), F.lead("run_date").over(by_key).alias("valid_to")
    )


def changed_flights(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys whose rows differ between two states of the flights table.

    ``change`` is added, removed or changed; ``changed_columns`` names the
    differing columns of changed keys in table order.  Null equals null, and
    text is compared exactly.
    """
    values = [c for c in FLIGHT_COLUMNS if c not in FLIGHT_KEY]
    old = before.select(*FLIGHT_KEY, F.struct(*values).alias("_old"))
    new = after.select(*FLIGHT_KEY, F.struct(*values).alias("_new"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in values
    ]))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    return (
        old.join(new, list(FLIGHT_KEY), "full_outer")
        .where(~F.col("_old").eqNullSafe(F.col("_new")))
        .select(*FLIGHT_KEY, change.alias("change"), differing.alias("_differing"))
        .select(*FLIGHT_KEY, "change", F.when(F.col("change") == "changed", F.col("_differing")).alias("changed_columns"))
    )


def upsert_flights(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch with unique keys into flights.

    New keys are inserted with a null ``arrival_country``; existing keys take
    the batch's 17 updated columns, nulls included, and keep their country;
    keys outside the batch keep every value.  Output: the 21 flight columns.
    """
    b = batch.select(*[F.col(c) for c in FLIGHT_KEY], *[F.col(c) for c in UPDATED_COLUMNS]).withColumn(
        _IN_BATCH, F.lit(True)
    )
    t = target.select(*[F.col(c) for c in FLIGHT_COLUMNS])
    joined = t.alias("t").join(b.alias("b"), list(FLIGHT_KEY), "full_outer")
    in_batch = F.col(f"b.{_IN_BATCH}").isNotNull()
    return joined.select(
        *[F.when(in_batch, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in UPDATED_COLUMNS],
        *[F.col(c) for c in FLIGHT_KEY],
        F.col("t.arrival_country").alias("arrival_country"),
    ).select(*FLIGHT_COLUMNS)


def upsert_traffic(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge unique buckets into traffic: replace counts, insert new buckets.

    Buckets the batch omits are never removed.  Output: the table columns.
    """
    b = batch.select(*[F.col(c) for c in TRAFFIC_KEY], F.col("flights_count").cast("int").alias("_count")).dropna(subset=["_count"])
    t = target.select(*TRAFFIC_COLUMNS)
    joined = t.join(b, list(TRAFFIC_KEY), "full_outer")
    return joined.select(
        *TRAFFIC_KEY,
        F.when(F.col("_count").isNotNull(), F.col("_count")).otherwise(F.col("flights_count")).alias("flights_count"),
    )


def update_from(target: DataFrame, patch: DataFrame, key, columns) -> DataFrame:
    """``UPDATE target SET columns FROM patch`` on ``key``.

    A matched row takes the patch values, nulls included; unmatched rows keep
    theirs; patch keys absent from the target are ignored, so the row count
    never changes.  A patch with repeated keys is first reduced to the
    smallest values per key, so the result does not depend on row order.
    """
    key = list(key)
    columns = list(columns)
    p = patch.groupBy(*key).agg(F.min(F.struct(*[F.col(c) for c in columns])).alias("_p"))
    p = p.select(*key, *[F.col(f"_p.{c}").alias(f"_new_{c}") for c in columns], F.lit(True).alias(_MATCHED))
    joined = target.join(p, key, "left")
    matched = F.col(_MATCHED).isNotNull()
    return joined.select(
        *[
            F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
            for c in target.columns
        ]
    )



# Reference SQL (DuckDB) ----------------------------------------------------------

_TYPED_STAGED = (
    f"SELECT * FROM ({_q.cast_select('staged_flights')}) "
    "WHERE scheduled_datetime IS NOT NULL AND flight_number IS NOT NULL AND operation_type IS NOT NULL"
)

#: All staged flight batches collapsed to one row per key.
REPLAY_BATCHES_SQL = _q.replay(f"({_TYPED_STAGED})")

#: flights_loaded after upserting the replayed staged batches.
UPSERT_FLIGHTS_SQL = _q.upsert_into_loaded(REPLAY_BATCHES_SQL)

_HUB_TYPED = (
    f"WITH feed AS ({_q.FEED}), tagged AS ({_q.TAGGED}), details AS ({_q.DETAILS_CTE}) "
    f"SELECT * FROM ({_q.cast_select('details')}) "
    "WHERE scheduled_datetime IS NOT NULL AND flight_number IS NOT NULL AND operation_type IS NOT NULL"
)

#: flights_loaded after a reload from every hub snapshot.
RELOAD_FLIGHTS_SQL = _q.upsert_into_loaded(_q.replay(f"({_HUB_TYPED})"))

_ALL_SIDES = (
    "SELECT departure.icao AS airport_icao, 'departure' AS direction, * FROM flight_records WHERE departure.icao IS NOT NULL "
    "UNION ALL SELECT arrival.icao, 'arrival', * FROM flight_records WHERE arrival.icao IS NOT NULL"
)

#: Flights rows of every airport at once, one per airport and key.
MULTI_AIRPORT_RELOAD_FLIGHTS_SQL = (
    f"WITH feed AS ({_ALL_SIDES}), tagged AS (SELECT airport_icao, * EXCLUDE (airport_icao) FROM ("
    f"{_q.TAGGED.replace('SELECT run_date,', 'SELECT airport_icao, run_date,')})), details AS ({_q.DETAILS_CTE}), "
    f"typed AS (SELECT * FROM ({_q.cast_select('details', keep='airport_icao, run_date')}) "
    "WHERE scheduled_datetime IS NOT NULL AND flight_number IS NOT NULL AND operation_type IS NOT NULL) "
    f"SELECT * EXCLUDE (run_date) FROM ({_q.replay('typed', partition='airport_icao, ' + ', '.join(_q.KEY))})"
)
