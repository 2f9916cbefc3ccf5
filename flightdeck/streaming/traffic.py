"""Hourly traffic kept current while raw records stream in.

The counts are a streaming aggregate: Spark's state store holds one running
count per (run_date, date, hour, direction), checkpointed with the stream, and
each micro-batch emits only the buckets it changed (update mode).  Those rows
replace the stored counts, so writing a batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.operators.feed import TRAFFIC_LEAVES, airport_feed, prune_records
from flightdeck.operators.traffic import BUCKET, hourly_buckets
from flightdeck.plans.warehouse import DYNAMIC_OVERWRITE, Warehouse, touched_days
from flightdeck.streaming.common import run_available

TABLE = "hourly_traffic_by_run"


def ensure_table(wh: Warehouse) -> None:
    wh.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {wh.name(TABLE)} (date DATE, hour INT, operation_type STRING, "
        f"flights_count BIGINT, run_date DATE) USING parquet {DYNAMIC_OVERWRITE} PARTITIONED BY (run_date)"
    )


def replace_counts(wh: Warehouse, updates: DataFrame) -> None:
    """Replace or insert bucket counts, rewriting only the touched run dates."""
    updates = updates.persist()
    try:
        days = touched_days(updates, F.col("run_date"))
        if not days:
            return
        stored = wh.read(TABLE).where(F.col("run_date").isin(days))
        kept = stored.join(updates.select(*BUCKET), list(BUCKET), "left_anti")
        wh.overwrite_partitions(TABLE, kept.unionByName(updates.select(*kept.columns)))
    finally:
        updates.unpersist()


def stream_hourly_traffic(wh: Warehouse, records: DataFrame, icao: str, checkpoint: str) -> DataFrame:
    """Count ``records`` (a streaming DataFrame) into the per-run traffic table."""
    ensure_table(wh)
    counts = hourly_buckets(airport_feed(prune_records(records, TRAFFIC_LEAVES), icao))
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda batch, _id: replace_counts(wh, batch))
    run_available(writer, checkpoint)
    return wh.read(TABLE).select(*BUCKET, "flights_count")
