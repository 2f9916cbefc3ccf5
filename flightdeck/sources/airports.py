"""The airport list: a header CSV (or any table) with code and country columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.sinks.csv import NULL_MARKER


def read_airports(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """``iata_code`` and ``iso_country`` as text, copied unchanged.

    ``fmt`` is ``"csv"`` or ``"parquet"``; by default a path ending in
    ``.parquet`` is Parquet and anything else a header CSV.  CSV is read with
    every column as text: no type sniffing, no trimming, an unquoted empty
    field is null while a quoted empty value stays empty text, and ``NA`` is a
    country code, never a missing value.
    """
    fmt = fmt or ("parquet" if path.rstrip("/").endswith(".parquet") else "csv")
    if fmt == "csv":
        df = (
            spark.read.option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("nullValue", NULL_MARKER)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    else:
        df = spark.read.parquet(path)
    return select_airport_columns(df)


def select_airport_columns(df: DataFrame) -> DataFrame:
    """The two columns the jobs use, as text."""
    return df.select(F.col("iata_code").cast("string"), F.col("iso_country").cast("string"))
