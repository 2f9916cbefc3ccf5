"""Flights kept current by upserting raw records as they stream in.

Each micro-batch appends its own winners to the flight log and rewrites nothing else; the log is
compacted every so many batches.  Old snapshots arriving late never undo newer ones, and the
result equals a one-shot reload whatever the batch order.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame

from flightdeck.operators.merge import replay_batches
from flightdeck.operators.movements import typed_movements
from flightdeck.plans.flight_log import FlightLog
from flightdeck.plans.warehouse import Warehouse
from flightdeck.schemas import FLIGHT_COLUMNS
from flightdeck.streaming.common import run_available


def stream_flights_upsert(
    wh: Warehouse, records: DataFrame, icao: str, checkpoint: str, initial: DataFrame | None = None, compact_every: int = 100
) -> DataFrame:
    """Upsert the streaming ``records`` of airport ``icao``; ``initial`` flights fill the log when it is new."""
    log = FlightLog(wh)
    log.ensure(initial)
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        log.append(replay_batches(batch), f"stream-{stream}-{batch_id}")
        if (batch_id + 1) % compact_every == 0:
            log.compact()

    run_available(typed_movements(records, icao).writeStream.foreachBatch(upsert), checkpoint)
    return log.rows().select(*FLIGHT_COLUMNS)
