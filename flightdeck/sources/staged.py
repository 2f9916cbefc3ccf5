"""Staged CSV folders read back as text rows tagged with their run date."""

from __future__ import annotations

import csv
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from flightdeck.plans.workspace import first_line, list_folders
from flightdeck.schemas import DETAIL_COLUMNS, STAGED_TRAFFIC_COLUMNS
from flightdeck.sinks.csv import FOLDER_PREFIX, READ_OPTIONS, unmarked

STAGED_COLUMNS = {"detailed_flights": DETAIL_COLUMNS, "daily_traffic": STAGED_TRAFFIC_COLUMNS}


def _empty(spark: SparkSession, dataset: str) -> DataFrame:
    schema = StructType(
        [StructField("run_date", DateType())] + [StructField(c, StringType()) for c in STAGED_COLUMNS[dataset]]
    )
    return spark.createDataFrame([], schema)


def read_staged(spark: SparkSession, root: str, dataset: str = "detailed_flights", days=None) -> DataFrame:
    """Every ``<prefix>_<YYYY-MM-DD>_csv`` folder under ``root`` as text rows.

    Columns are bound by the header of each day's files, not by position; a column
    that a day lacks is null there, and others are ignored.  ``run_date`` comes from
    the folder name.  ``days`` limits the folders read.  With no folders the result is
    empty, not an error.
    """
    found = staged_days(spark, root, dataset)
    wanted = sorted(found if days is None else found & {str(day) for day in days})
    layouts: dict[tuple[str, ...], list[str]] = {}
    for day in wanted:
        folder = f"{root}/{FOLDER_PREFIX[dataset]}_{day}_csv"
        header = first_line(spark, folder)
        if header:
            layouts.setdefault(tuple(next(csv.reader([header]))), []).append(folder)
    parts = [_read_folders(spark, folders, header, dataset) for header, folders in layouts.items()]
    return reduce(DataFrame.unionByName, parts) if parts else _empty(spark, dataset)


def staged_days(spark: SparkSession, root: str, dataset: str = "detailed_flights") -> set[str]:
    """The days that have a staged folder."""
    name = re.compile(rf"{FOLDER_PREFIX[dataset]}_(\d{{4}}-\d{{2}}-\d{{2}})_csv")
    return {found[1] for found in map(name.fullmatch, list_folders(spark, root)) if found}


def _folder_day() -> Column:
    return F.regexp_extract(F.col("_metadata.file_path"), r"_(\d{4}-\d{2}-\d{2})_csv/[^/]*$", 1)


def _read_folders(spark: SparkSession, folders: list[str], header: tuple[str, ...], dataset: str) -> DataFrame:
    """Folders of one layout.  Columns are named by place, as a header may repeat a name."""
    schema = StructType([StructField(f"_{at}", StringType()) for at in range(len(header))])
    raw = spark.read.schema(schema).options(**READ_OPTIONS).csv(folders)
    place = {name: f"_{at}" for at, name in reversed(list(enumerate(header)))}
    return raw.select(
        F.to_date(_folder_day()).alias("run_date"),
        *[(unmarked(F.col(place[c])) if c in place else F.lit(None).cast("string")).alias(c) for c in STAGED_COLUMNS[dataset]],
    )
