"""Column names, types and keys shared by every job.

The raw record shape follows the flight-status API: two endpoint structs, an
airline and a flight struct.  The two stored tables are the hub airport's
hourly traffic and its flights, both keyed and partitioned by day.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ENDPOINT_FIELDS = (
    "airport", "timezone", "iata", "icao", "terminal", "gate",
    "delay", "scheduled", "estimated", "actual",
)


def _endpoint(delay_type):
    return StructType([
        StructField(name, delay_type if name == "delay" else StringType())
        for name in ENDPOINT_FIELDS
    ])


ENDPOINT = _endpoint(LongType())
AIRLINE = StructType([StructField(n, StringType()) for n in ("name", "iata", "icao")])
CODESHARE = StructType([
    StructField(n, StringType())
    for n in ("airline_name", "airline_iata", "flight_number", "flight_icao")
])
FLIGHT = StructType([
    StructField("number", StringType()),
    StructField("iata", StringType()),
    StructField("icao", StringType()),
    StructField("codeshared", CODESHARE),
])

#: The nested fields of one API record, in the order the raw tables hold them.
RECORD_FIELDS = ("flight_date", "flight_status", "departure", "arrival", "airline", "flight")

RECORD = StructType([
    StructField("flight_date", StringType()),
    StructField("flight_status", StringType()),
    StructField("departure", ENDPOINT),
    StructField("arrival", ENDPOINT),
    StructField("airline", AIRLINE),
    StructField("flight", FLIGHT),
])

#: The same record as parsed out of JSON text: a delay may arrive as a number
#: or as text, so it is read as text and converted afterwards.
RECORD_AS_TEXT = StructType([
    StructField("flight_date", StringType()),
    StructField("flight_status", StringType()),
    StructField("departure", _endpoint(StringType())),
    StructField("arrival", _endpoint(StringType())),
    StructField("airline", AIRLINE),
    StructField("flight", FLIGHT),
])

DEPARTURE = "departure"
ARRIVAL = "arrival"

# Flights table -------------------------------------------------------------

FLIGHT_KEY = ("scheduled_datetime", "flight_number", "operation_type")

#: The seventeen columns an upsert overwrites, in table order.
UPDATED_COLUMNS = (
    "flight_date", "flight_status",
    "dep_airport", "dep_iata", "dep_scheduled", "dep_actual", "dep_terminal", "dep_gate", "dep_delay",
    "arr_airport", "arr_iata", "arr_scheduled", "arr_actual", "arr_terminal", "arr_gate", "arr_delay",
    "airline_name",
)

#: The twenty columns a feed produces, in table order.
DETAIL_COLUMNS = UPDATED_COLUMNS + ("flight_number", "operation_type", "scheduled_datetime")

FLIGHT_COLUMNS = DETAIL_COLUMNS + ("arrival_country",)

TIMESTAMP_COLUMNS = ("dep_scheduled", "dep_actual", "arr_scheduled", "arr_actual", "scheduled_datetime")
INTEGER_COLUMNS = ("dep_delay", "arr_delay")
DATE_COLUMNS = ("flight_date",)


def _flight_type(name):
    if name in TIMESTAMP_COLUMNS:
        return TimestampNTZType()
    if name in INTEGER_COLUMNS:
        return IntegerType()
    if name in DATE_COLUMNS:
        return DateType()
    return StringType()


FLIGHTS = StructType([
    StructField(c, _flight_type(c), nullable=c not in FLIGHT_KEY) for c in FLIGHT_COLUMNS
])

#: Flights are stored in one folder per UTC date of the key time, so a row
#: never changes folder when it is updated.
FLIGHTS_PARTITION = "scheduled_date"

# Hourly traffic table -------------------------------------------------------

TRAFFIC_KEY = ("date", "hour", "operation_type")
TRAFFIC_COLUMNS = ("date", "hour", "operation_type", "flights_count")
#: The order the daily staging step writes, which is not the table's order.
STAGED_TRAFFIC_COLUMNS = ("date", "hour", "flights_count", "operation_type")

TRAFFIC = StructType([
    StructField("date", DateType(), nullable=False),
    StructField("hour", IntegerType(), nullable=False),
    StructField("operation_type", StringType(), nullable=False),
    StructField("flights_count", IntegerType(), nullable=False),
])

TRAFFIC_PARTITION = "date"

FLIGHTS_TABLE = "flights"
TRAFFIC_TABLE = "hourly_traffic"


def ddl(schema: StructType) -> str:
    """Column list for CREATE TABLE, e.g. ``date DATE, hour INT``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
