"""Typed movement rows straight from raw records, typing each record once.

A record that leaves one covered airport and reaches another yields two
movements that share every column except the direction and the key time.
Typing the record before expanding it into its sides does that work once
instead of twice; the result equals ``flight_details`` followed by
``cast_flights`` and null-key removal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.operators.casting import CASTABLE, UncastableValueError, _typed, first_uncastable
from flightdeck.operators.feed import DETAIL_LEAVES, FLATTENED_LEAVES, _sides, prune_records
from flightdeck.functions import clean_text
from flightdeck.schemas import DEPARTURE, DETAIL_COLUMNS, UPDATED_COLUMNS

_LEAF_NAMES = [name for _, name in FLATTENED_LEAVES]
_CODES = ("dep_icao", "arr_icao")


def typed_movements(records: DataFrame, icao: str | None = None, strict: bool = False) -> DataFrame:
    """Typed flight rows (run_date, optional airport_icao, 20 columns) of raw records.

    With ``icao`` only that airport's sides are kept (no ``airport_icao``
    column); with ``None`` every side with a code is kept and tagged.  Rows
    lacking a flight number or an own-side scheduled text, or whose typed key
    has a null part, are dropped.
    """
    pruned = prune_records(records, DETAIL_LEAVES)
    if icao is not None:
        pruned = pruned.where((F.col("departure.icao") == icao) | (F.col("arrival.icao") == icao))
    flat = pruned.select(
        "run_date",
        F.col("departure.icao").alias(_CODES[0]),
        F.col("arrival.icao").alias(_CODES[1]),
        *[F.col(path).alias(name) for path, name in FLATTENED_LEAVES],
    ).where(F.col("flight_number").isNotNull())
    if icao is None:
        # All airports' rows are wide and many: dealt out by flight, tasks get equal, bounded shares.  Number and
        # date let a flight's snapshots meet even when its times changed, so that loads which keep one row per
        # flight shuffle fewer.  Flat records take less room in the shuffle than nested ones.
        flat = flat.hint("rebalance", "flight_number", "flight_date")
    cleaned = flat.select(
        "run_date",
        _sides(icao, _CODES).alias("_sides"),
        F.col("dep_scheduled").isNotNull().alias("_has_dep"),
        F.col("arr_scheduled").isNotNull().alias("_has_arr"),
        *[clean_text(F.col(c)).alias(c) for c in _LEAF_NAMES],
    )
    if strict:
        loaded = F.exists("_sides", lambda side: F.when(side["direction"] == DEPARTURE, F.col("_has_dep")).otherwise(F.col("_has_arr")))
        found = first_uncastable(cleaned.where(loaded), [c for c in CASTABLE if c != "scheduled_datetime"])
        if found:
            raise UncastableValueError(f"column {found[0]!r} has text that does not cast: {found[1]!r}")
    typed = cleaned.select(
        "run_date", "_sides", "_has_dep", "_has_arr",
        *[_typed(c, F.col(c)).alias(c) for c in _LEAF_NAMES],
    )
    sides = typed.select("*", F.explode("_sides").alias("_side"))
    is_dep = F.col("_side.direction") == DEPARTURE
    own_present = F.when(is_dep, F.col("_has_dep")).otherwise(F.col("_has_arr"))
    key_time = F.when(is_dep, F.col("dep_scheduled")).otherwise(F.col("arr_scheduled"))
    tag = [] if icao is not None else [F.col("_side.airport_icao").alias("airport_icao")]
    out = sides.where(own_present).select(
        *tag,
        "run_date",
        *[F.col(c) for c in UPDATED_COLUMNS],
        F.col("flight_number"),
        F.col("_side.direction").alias("operation_type"),
        key_time.alias("scheduled_datetime"),
    )
    keep = [] if icao is not None else ["airport_icao"]
    return out.where(F.col("flight_number").isNotNull() & F.col("scheduled_datetime").isNotNull()).select(
        *keep, "run_date", *DETAIL_COLUMNS
    )
