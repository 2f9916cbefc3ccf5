"""Raw records archived as JSON by run day and direction while they stream in.

Each micro-batch writes its documents under
``run_date=D/direction=X/batch_id=N``, replacing only that batch's folders, so a
batch replayed after a restart rewrites exactly what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.operators.feed import airport_feed
from flightdeck.sinks.json_archive import archive_documents
from flightdeck.sources.snapshots import read_snapshots
from flightdeck.streaming.common import run_available


def write_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    # Dealt out by folder, documents make few files, where each task would otherwise add one to each folder.
    docs = archive_documents(batch, both_directions=False).hint("rebalance", "run_date", "direction").withColumn("batch_id", F.lit(batch_id))
    (
        docs.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date", "direction", "batch_id")
        .json(root)
    )


def stream_land_snapshots(spark: SparkSession, records: DataFrame, icao: str, root: str, checkpoint: str) -> DataFrame:
    """Archive the streaming ``records`` of airport ``icao`` under ``root``; read it back."""
    feed = airport_feed(records, icao)
    writer = feed.writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, root))
    run_available(writer, checkpoint)
    return read_snapshots(spark, root)
