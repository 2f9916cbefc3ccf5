"""Small hand-built inputs for tests.

Every record, airport and document here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from flightdeck.schemas import RECORD

RECORDS_DDL = (
    "batch_id bigint, run_date date, fetched_at timestamp_ntz, "
    + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RECORD.fields)
)

HUB = "XHUB"


def endpoint(icao=None, iata=None, scheduled=None, airport=None, gate=None, delay=None, actual=None, terminal=None):
    return (airport, None, iata, icao, terminal, gate, delay, scheduled, None, actual)


def record(run_date, direction, number, home_time, remote_iata="A01", flight_date=None, gate=None,
           status="scheduled", airline="Airline 1", batch_id=1, remote_icao="XREM", delay=None):
    """One raw record leaving (``dep``) or reaching (``arr``) the hub."""
    run = dt.date.fromisoformat(run_date)
    fetched = dt.datetime.combine(run, dt.time(6, 0))
    if direction == "dep":
        dep = endpoint(HUB, "HUB", home_time, "Hub Airport", gate, delay)
        arr = endpoint(remote_icao, remote_iata, None, "Remote")
    else:
        dep = endpoint(remote_icao, remote_iata, None, "Remote")
        arr = endpoint(HUB, "HUB", home_time, "Hub Airport", gate, delay)
    return (batch_id, run, fetched, flight_date or run_date, status, dep, arr, (airline, None, None),
            (number, None, None, None))


def records_frame(spark, rows):
    return spark.createDataFrame(rows, RECORDS_DDL)


def airports_frame(spark, rows):
    return spark.createDataFrame(rows, "airport_id bigint, iata_code string, iso_country string")
