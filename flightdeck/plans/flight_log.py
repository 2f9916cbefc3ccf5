"""Flights that remember which run each row came from, kept current by small appends.

The table ``flights_current`` holds one row per key with the run date of its values.  New rows
are appended to ``flights_changes`` as they come, in proportion to their own number; a reader takes
the highest-ranking row of each key from both.  Now and then ``compact`` merges the changes into
the table, rewriting the day folders they touch.

A row ranks by its run date, then by the load that brought it, then by the 17 updated columns
(descending, nulls last).  The highest rank wins whatever the order of appends, so batches may be
late, repeated or replayed after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.plans.warehouse import DYNAMIC_OVERWRITE, Warehouse, touched_days
from flightdeck.plans.workspace import list_folders
from flightdeck.schemas import DETAIL_COLUMNS, FLIGHT_COLUMNS, FLIGHT_KEY, FLIGHTS, FLIGHTS_PARTITION, UPDATED_COLUMNS, ddl

TABLE, CHANGES = "flights_current", "flights_changes"
SOURCE_RUN, SOURCE_LOAD = "source_run_date", "source_load"
COLUMNS = (*FLIGHT_COLUMNS, SOURCE_RUN, SOURCE_LOAD)


def highest_ranking(rows: DataFrame) -> DataFrame:
    """One row of ``COLUMNS`` per key.  A key keeps its country, which changes don't have."""
    rank = F.struct(SOURCE_RUN, SOURCE_LOAD, *UPDATED_COLUMNS)
    return rows.groupBy(*FLIGHT_KEY).agg(F.max(rank).alias("_row"), F.max("arrival_country").alias("arrival_country")).select(
        *[F.col(c if c in FLIGHT_KEY or c == "arrival_country" else f"_row.{c}").alias(c) for c in COLUMNS])


class FlightLog:
    """The flights of one warehouse as a table and the changes since it was last compacted."""

    def __init__(self, wh: Warehouse):
        self.wh = wh

    def ensure(self, initial: DataFrame | None = None) -> None:
        """Create both tables; fill the first from ``initial`` flights, which rank below any run.

        If an earlier call stopped before it was done, the table is filled again.
        """
        columns = f"{ddl(FLIGHTS)}, `{SOURCE_RUN}` DATE, `{SOURCE_LOAD}` BIGINT"
        day = f"`{FLIGHTS_PARTITION}` DATE"
        for name, parts in ((TABLE, [day]), (CHANGES, ["`period` INT", "`load` STRING"])):
            if not self.wh.exists(name):
                names = ", ".join(p.split()[0] for p in parts)
                self.wh.spark.sql(f"CREATE TABLE {self.wh.name(name)} ({columns}, {', '.join(parts)}) "
                                  f"USING parquet {DYNAMIC_OVERWRITE} PARTITIONED BY ({names})")
        if self.wh.marked(f"{TABLE}-filled"):
            return
        if initial is not None:
            self._write(initial.select(*FLIGHT_COLUMNS, F.lit(None).cast("date").alias(SOURCE_RUN), F.lit(None).cast("long").alias(SOURCE_LOAD)))
        self.wh.mark(f"{TABLE}-filled")

    def _write(self, rows: DataFrame) -> None:
        self.wh.overwrite_partitions(TABLE, rows.withColumn(FLIGHTS_PARTITION, F.to_date("scheduled_datetime")))

    def _period(self) -> int:
        """How often the changes were compacted; later changes belong to the next period."""
        return len(list_folders(self.wh.spark, f"{self.wh.location}/_done/{CHANGES}"))

    def append(self, winners: DataFrame, load: str, number: int = 0) -> None:
        """Add typed rows with ``run_date``, one per key.  The same ``load`` again replaces what it wrote."""
        rows = winners.select(
            *DETAIL_COLUMNS, F.lit(None).cast("string").alias("arrival_country"), F.col("run_date").alias(SOURCE_RUN),
            F.lit(number).cast("long").alias(SOURCE_LOAD), F.lit(self._period()).alias("period"), F.lit(load).alias("load"))
        self.wh.overwrite_partitions(CHANGES, rows)

    def _changes(self) -> DataFrame:
        return self.wh.read(CHANGES).where(F.col("period") == self._period()).select(*COLUMNS)

    def _changed(self) -> tuple[list, DataFrame]:
        """The days that changes touch, and the rows of these days."""
        changes = self._changes()
        days = touched_days(changes, F.to_date("scheduled_datetime"))
        stored = self.wh.read(TABLE).where(F.col(FLIGHTS_PARTITION).isin(days)).select(*COLUMNS)
        return days, highest_ranking(stored.unionByName(changes))

    def rows(self) -> DataFrame:
        """The current flights, with the run date and the load of their values."""
        days, changed = self._changed()
        return self.wh.read(TABLE).where(~F.col(FLIGHTS_PARTITION).isin(days)).select(*COLUMNS).unionByName(changed) if days else (
            self.wh.read(TABLE).select(*COLUMNS))

    def compact(self) -> None:
        """Merge the changes into the table.

        Merging twice gives the same, so a compaction that stopped part-way is simply run again.  Merged
        changes stay stored as history, and are not read any more.
        """
        days, changed = self._changed()
        if days:
            self._write(changed)
        self.wh.mark(f"{CHANGES}/{self._period()}")
