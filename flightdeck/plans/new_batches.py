"""Load staged flight batches as they arrive, without going through all history again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.operators.merge import replay_batches
from flightdeck.plans.flight_log import SOURCE_RUN, FlightLog
from flightdeck.plans.jobs import typed_feed_rows
from flightdeck.plans.warehouse import Warehouse
from flightdeck.plans.workspace import folder_stamps
from flightdeck.schemas import FLIGHT_COLUMNS, FLIGHTS_TABLE
from flightdeck.sources.staged import read_staged, staged_days

LOADED = "loaded_batches"


def new_batches(wh: Warehouse, root: str) -> DataFrame:
    """``day, stamp`` of the staged flight folders that were not loaded yet, or were written anew since."""
    if not staged_days(wh.spark, root):
        return wh.spark.createDataFrame([], "day date, stamp long")
    day = F.regexp_extract("folder", r"^details_(\d{4}-\d{2}-\d{2})_csv$", 1)
    found = folder_stamps(wh.spark, root).where(day != "").select(day.cast("date").alias("day"), "stamp")
    return found.join(wh.read(LOADED), ["day", "stamp"], "left_anti")


def load_new_batches(wh: Warehouse, root: str, strict: bool = True, compact_every: int = 30) -> DataFrame:
    """Load the new staged folders under ``root``; returns the flights and the run date each row comes from.

    A row replaces one of an earlier run date, or of the same run date if its folder was written anew; late
    batches never undo later ones.  The first load starts from the flights table, whose rows count as
    older than every batch.  Which folders are loaded is noted last, so a load that stopped part-way is simply
    run again.  In strict mode text that doesn't cast fails the load before anything is written.  A load appends
    its own rows only; every so many loads the log of changes is compacted.
    """
    wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.name(LOADED)} (day DATE, stamp BIGINT, load BIGINT) USING parquet")
    batches = new_batches(wh, root).collect()
    log = FlightLog(wh)
    if batches:
        rows = read_staged(wh.spark, root, days=[b["day"] for b in batches])
        winners = replay_batches(typed_feed_rows(rows, strict=strict))
    log.ensure(wh.flights() if wh.exists(FLIGHTS_TABLE) else None)
    if batches:
        number = (wh.read(LOADED).agg(F.max("load")).first()[0] or 0) + 1
        log.append(winners, f"staged-{number}", number)
        if number % compact_every == 0:
            log.compact()
        noted = wh.spark.createDataFrame([(b["day"], b["stamp"], number) for b in batches], "day date, stamp long, load long")
        noted.coalesce(1).write.insertInto(wh.name(LOADED))
    return log.rows().select(*FLIGHT_COLUMNS, SOURCE_RUN)
