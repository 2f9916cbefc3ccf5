"""The raw JSON archive: ``{"data": [records]}`` documents per day and direction.

Records are grouped into pages of at most ``page_size`` records, like the API's
own pages, so no single document (and no single task) has to hold a whole
day of a busy airport.  Pages are numbered as the feed is read, which takes one
pass and no count beforehand: each task sorts its records by day and direction and
starts a page every ``page_size`` records.  A record repeated millions of times is
spread over many pages, and a retried task numbers its pages alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.schemas import ARRIVAL, DEPARTURE, RECORD, RECORD_FIELDS

PAGE_SIZE = 100


def archive_documents(feed: DataFrame, page_size: int = PAGE_SIZE, both_directions: bool = True, days=None) -> DataFrame:
    """Group feed rows into documents: run_date, direction and a ``data`` array.

    With ``both_directions`` every day in ``days`` (by default those in the feed) also gets an
    empty ``{"data": []}`` document for each direction, so rewriting a day always replaces both
    of its folders.
    """
    paged = feed.sortWithinPartitions("run_date", "direction").withColumn(
        "_page", F.floor(F.monotonically_increasing_id() / F.lit(page_size))
    )
    record = F.struct(*[F.col(c) for c in RECORD_FIELDS])
    if both_directions and days is None:
        # Each record also stands for an empty page of both directions, which collapses to one per day.
        places = F.array(
            F.struct(F.col("direction"), F.col("_page"), record.alias("record")),
            *[F.struct(F.lit(d).alias("direction"), F.lit(-1).cast("long").alias("_page"), F.lit(None).cast(RECORD).alias("record"))
              for d in (DEPARTURE, ARRIVAL)],
        )
        paged = paged.select("run_date", F.explode(places).alias("_place")).select("run_date", "_place.*")
    else:
        paged = paged.select("run_date", "direction", "_page", record.alias("record"))
    docs = paged.groupBy("run_date", "direction", "_page").agg(F.collect_list("record").alias("data")).select(
        "data", "run_date", "direction"
    )
    if not both_directions or days is None:
        return docs
    grid = feed.sparkSession.createDataFrame([(day, d) for day in days for d in (DEPARTURE, ARRIVAL)], "run_date date, direction string")
    return docs.unionByName(grid.select(F.array().cast(docs.schema["data"].dataType).alias("data"), "run_date", "direction"))


def land_snapshots(feed: DataFrame, root: str, page_size: int = PAGE_SIZE, days=None) -> None:
    """Archive feed rows under ``root/run_date=D/direction=X/``.

    Both direction folders of each of ``days`` are replaced, also those of a day
    without rows; by default the days are those in ``feed``.  Other days stay.
    """
    docs = archive_documents(feed, page_size, days=days)
    (
        docs.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date", "direction")
        .json(root)
    )
