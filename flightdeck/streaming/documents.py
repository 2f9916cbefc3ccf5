"""Snapshot documents turned into record rows as they arrive.

Each micro-batch writes its record rows and its rejected documents under
``batch_id=N`` folders, replacing only that batch's folders, so each document
is processed once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.sources.snapshots import DOCUMENT_COLUMNS, explode_parsed, parse_documents, rejected_parsed
from flightdeck.streaming.common import run_available


def write_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Parse the batch's bodies once; write its records and its rejected documents."""
    parsed = parse_documents(batch).persist()
    try:
        for name, rows in (
            ("records", explode_parsed(parsed, keep=DOCUMENT_COLUMNS, with_position=False)),
            ("rejected", rejected_parsed(parsed)),
        ):
            (
                rows.withColumn("batch_id", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(f"{root}/{name}")
            )
    finally:
        parsed.unpersist()


def stream_ingest_snapshot_documents(spark: SparkSession, docs: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Ingest the streaming ``docs`` under ``root``; return the record rows."""
    writer = docs.writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, root))
    run_available(writer, checkpoint)
    return spark.read.parquet(f"{root}/records").drop("batch_id")
