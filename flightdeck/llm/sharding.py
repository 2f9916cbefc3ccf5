"""Cut a corpus into shards under a byte limit by extendible hashing.

A directory over the leading bits of each document's hash starts as one bucket; a bucket over
the limit splits on one more bit, others stay as they are.  Sizes are summed once for fine
prefixes, from which the splits of all levels follow; only documents whose fine prefix is still
too large are looked at again, with more bits.

Defined results for odd rows: a null text has no bytes; a document over the limit is a shard of
its own; rows that share an id, or have none, share all bits and stay together whatever their size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.common import stored

SHARD_BYTES = 64 << 20

#: Bits beyond those that even shards would need, so that nearly all buckets fit at the first look.
SPARE_BITS = 6


def _prefix(bits: Column | int) -> Column:
    """The leading bits of ``hash`` as text."""
    return F.substring(F.lpad(F.bin("hash"), 64, "0"), 1, bits)


def _n_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def sharded(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """``doc_id, n_bytes, shard``: the shard's name is the bits its documents' hashes begin with."""
    sized = stored(docs.select(
        "doc_id", _n_bytes().alias("n_bytes"), F.xxhash64("doc_id").alias("hash"),
    ), "document-sizes")
    left = sized.where(F.col("n_bytes") <= max_bytes)
    name = F.concat(F.lit("document "), F.coalesce(F.col("doc_id").cast("string"), F.lit("without id")))
    placed = [sized.where(F.col("n_bytes") > max_bytes).select("doc_id", "n_bytes", name.alias("shard"))]
    total = left.agg(F.sum("n_bytes")).first()[0] or 0
    depth = min(64, (total // max_bytes).bit_length() + SPARE_BITS)
    while True:
        fine = left.withColumn("fine", _prefix(depth))
        sizes = stored(fine.groupBy("fine").agg(F.sum("n_bytes").alias("size")), "prefix-sizes")
        # A bucket is as deep as it has ancestors, itself included, that are over the limit.
        over = sizes.select("fine", "size", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("bits")).withColumn(
            "prefix", F.expr("substring(fine, 1, bits)")
        )
        split = over.groupBy("bits", "prefix").agg(F.sum("size").alias("all")).where(F.col("all") > max_bytes)
        depths = over.join(split, ["bits", "prefix"], "left").groupBy("fine").agg(F.count("all").cast("int").alias("deep"))
        found = stored(fine.join(depths, "fine"), "sharded")
        fits = F.col("deep") <= depth
        placed.append(found.where(fits | F.lit(depth == 64)).select("doc_id", "n_bytes", F.expr("substring(fine, 1, deep)").alias("shard")))
        left = found.where(~fits).select("doc_id", "n_bytes", "hash")
        if depth == 64 or left.isEmpty():
            return reduce(DataFrame.unionByName, placed)
        depth = min(64, depth + SPARE_BITS)


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> None:
    """Write ``docs`` as one folder per shard."""
    # Rows that share an id can lie in two shards, if only some are over the limit; with the size, the shard is certain.
    shards = sharded(docs, max_bytes).select(F.col("doc_id").alias("_id"), F.col("n_bytes").alias("_size"), "shard").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (_n_bytes() == F.col("_size"))
    docs.join(shards, same).drop("_id", "_size").repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return sharded(spark.read.parquet(f"{folder}/documents.parquet"))
