"""Starting and finishing a stream over files already present."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Files that one micro-batch takes together, by size.  Each batch costs a few jobs whatever it holds.
BATCH_BYTES = 1 << 30


def read_files(spark: SparkSession, folder: str, schema: StructType, pattern: str | None = None,
               files_per_batch: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A streaming DataFrame over the files of ``folder`` (optionally matching ``pattern``).

    A micro-batch takes ``files_per_batch`` files, or by default as many as make up ``BATCH_BYTES``."""
    reader = spark.readStream.schema(schema).format(fmt)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.load(folder)


def run_available(writer, checkpoint: str, timeout_seconds: int | None = None):
    """Process everything available now, then stop; progress goes to ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return finished
