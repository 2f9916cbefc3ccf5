"""Staged hourly-traffic batches applied to the traffic table as they arrive.

The table keeps, per bucket, the run date its count came from.  A staged row
replaces a count only if its (run date, count) ranks at least as high, so
batches can arrive in any order and the final table equals a one-shot load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.operators.casting import cast_traffic
from flightdeck.operators.traffic import latest_buckets
from flightdeck.plans.warehouse import DYNAMIC_OVERWRITE, Warehouse, touched_days
from flightdeck.schemas import TRAFFIC_COLUMNS, TRAFFIC_KEY
from flightdeck.streaming.common import run_available

TABLE = "hourly_traffic_current"
SOURCE_RUN = "source_run_date"


def ensure_table(wh: Warehouse, initial: DataFrame | None = None) -> None:
    """Create the table; fill it from ``initial`` traffic (ranked below any run).

    If an earlier call stopped before it was done, the table is filled again.
    """
    if wh.marked(f"{TABLE}-filled"):
        return
    wh.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {wh.name(TABLE)} (hour INT, operation_type STRING, flights_count INT, "
        f"`{SOURCE_RUN}` DATE, date DATE) USING parquet {DYNAMIC_OVERWRITE} PARTITIONED BY (date)"
    )
    if initial is not None:
        wh.overwrite_partitions(TABLE, initial.select(*TRAFFIC_COLUMNS).withColumn(SOURCE_RUN, F.lit(None).cast("date")))
    wh.mark(f"{TABLE}-filled")


def merge_ranked(wh: Warehouse, staged_batch: DataFrame) -> None:
    """Merge one micro-batch of staged text rows."""
    typed = cast_traffic(staged_batch).dropna(subset=[*TRAFFIC_KEY, "flights_count"])
    best = latest_buckets(typed).persist()
    try:
        days = touched_days(best, F.col("date"))
        if not days:
            return
        stored = wh.read(TABLE).where(F.col("date").isin(days)).withColumn("_stored", F.lit(True))
        joined = stored.alias("t").join(best.alias("b"), list(TRAFFIC_KEY), "full_outer")
        b_rank = F.struct(F.col("b.run_date"), F.col("b.flights_count"))
        t_rank = F.struct(F.col(f"t.{SOURCE_RUN}"), F.col("t.flights_count"))
        newer = F.col("b.run_date").isNotNull() & (F.col("t._stored").isNull() | (b_rank > t_rank))
        merged = joined.select(
            *TRAFFIC_KEY,
            F.when(newer, F.col("b.flights_count")).otherwise(F.col("t.flights_count")).cast("int").alias("flights_count"),
            F.when(newer, F.col("b.run_date")).otherwise(F.col(f"t.{SOURCE_RUN}")).alias(SOURCE_RUN),
        )
        wh.overwrite_partitions(TABLE, merged)
    finally:
        best.unpersist()


def stream_staged_traffic_load(wh: Warehouse, staged: DataFrame, checkpoint: str) -> DataFrame:
    """Apply the streaming staged rows ``staged`` to the table."""
    writer = staged.writeStream.foreachBatch(lambda batch, _id: merge_ranked(wh, batch))
    run_available(writer, checkpoint)
    return wh.read(TABLE).select(*TRAFFIC_COLUMNS)
