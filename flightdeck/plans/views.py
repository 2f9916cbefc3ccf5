"""Caller-written SQL over named DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def query_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Register each keyword frame as a temporary view of that name, then run ``sql``."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)
