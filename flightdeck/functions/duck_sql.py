"""DuckDB SQL fragments used by the reference SQL of the jobs.

Each job that can be stated in SQL has a reference query next to its code
(a ``*_SQL`` constant), written for DuckDB over the input tables registered
as views under their own names.  Tests run both and compare.  These
fragments spell out the shared rules once: the hub airport, the busiest day,
time parsing and text cleaning.
"""

from __future__ import annotations

#: The hub: the ICAO code of the airport with the smallest airport_id.
HUB = "(SELECT arg_min(icao_code, airport_id) FROM airports WHERE airport_id IS NOT NULL)"

#: Same shape rule as flightdeck.functions.timeparse.ISO_TIME_PATTERN.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:[0-5]\d)?$"


def parse_utc(t: str) -> str:
    """UTC timestamp of ISO 8601 text ``t``; null when unparsable."""
    rest = f"substr({t}, 20)"
    zone = f"regexp_extract({rest}, '([+-]\\d{{2}}:\\d{{2}})$', 1)"
    offset = (
        f"(CASE WHEN {zone} = '' THEN 0 ELSE (CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) "
        f"* (CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + CAST(substr({zone}, 5, 2) AS INTEGER)) END)"
    )
    micros = f"CAST(substr(rpad(regexp_extract({rest}, '^\\.(\\d+)', 1), 6, '0'), 1, 6) AS BIGINT)"
    return (
        f"(CASE WHEN regexp_matches({t}, '{ISO_TIME}') THEN "
        f"try_strptime(substr({t}, 1, 19), '%Y-%m-%dT%H:%M:%S') + to_microseconds({micros}) "
        f"- to_minutes({offset}) END)"
    )


def clean(t: str) -> str:
    """Trim edge white space; empty text to null."""
    return f"NULLIF(regexp_replace({t}, '^\\s+|\\s+$', '', 'g'), '')"


def floored_int(t: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({t}, '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)$') "
        f"THEN TRY_CAST(floor(TRY_CAST({t} AS DECIMAL(38,9))) AS INTEGER) END)"
    )


def integer_text(t: str) -> str:
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?\\d+$') THEN TRY_CAST({t} AS INTEGER) END)"


def date_text(t: str) -> str:
    return f"(CASE WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN TRY_CAST({t} AS DATE) END)"


UPDATED = (
    "flight_date", "flight_status",
    "dep_airport", "dep_iata", "dep_scheduled", "dep_actual", "dep_terminal", "dep_gate", "dep_delay",
    "arr_airport", "arr_iata", "arr_scheduled", "arr_actual", "arr_terminal", "arr_gate", "arr_delay",
    "airline_name",
)
KEY = ("scheduled_datetime", "flight_number", "operation_type")
DETAILS = UPDATED + ("flight_number", "operation_type", "scheduled_datetime")
FLIGHTS = DETAILS + ("arrival_country",)
TIMES = ("dep_scheduled", "dep_actual", "arr_scheduled", "arr_actual", "scheduled_datetime")


def typed(c: str) -> str:
    """The cast_flights rule for column ``c`` of text rows."""
    x = clean(f"CAST({c} AS VARCHAR)")
    if c in TIMES:
        return parse_utc(x)
    if c in ("dep_delay", "arr_delay"):
        return floored_int(x)
    if c == "flight_date":
        return date_text(x)
    return x


def cast_select(source: str, keep: str = "run_date") -> str:
    """SELECT of ``keep`` plus the 20 typed flight columns of ``source``."""
    cols = ", ".join(f"{typed(c)} AS {c}" for c in DETAILS)
    return f"SELECT {keep}, {cols} FROM {source}"


REPLAY_ORDER = ", ".join(["run_date DESC"] + [f"{c} DESC NULLS LAST" for c in UPDATED])


def replay(source: str, partition: str = ", ".join(KEY)) -> str:
    """One row per key of ``source`` by the replay rule (all source columns)."""
    return (
        f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {partition} "
        f"ORDER BY {REPLAY_ORDER}) AS _rn FROM {source}) WHERE _rn = 1"
    )


#: The hub's feed as a CTE body named ``feed``.
FEED = (
    f"SELECT 'departure' AS direction, r.* FROM flight_records r WHERE r.departure.icao = {HUB} "
    f"UNION ALL SELECT 'arrival' AS direction, r.* FROM flight_records r WHERE r.arrival.icao = {HUB}"
)

#: Tagged hub feed rows (run_date + 20 text columns) as a CTE body.
TAGGED = (
    "SELECT run_date, flight_date, flight_status, departure.airport AS dep_airport, departure.iata AS dep_iata, "
    "departure.scheduled AS dep_scheduled, departure.actual AS dep_actual, departure.terminal AS dep_terminal, "
    "departure.gate AS dep_gate, departure.delay AS dep_delay, arrival.airport AS arr_airport, "
    "arrival.iata AS arr_iata, arrival.scheduled AS arr_scheduled, arrival.actual AS arr_actual, "
    "arrival.terminal AS arr_terminal, arrival.gate AS arr_gate, arrival.delay AS arr_delay, "
    "airline.name AS airline_name, flight.number AS flight_number, direction AS operation_type, "
    "CASE WHEN direction = 'departure' THEN departure.scheduled ELSE arrival.scheduled END AS scheduled_datetime "
    "FROM feed"
)

DETAILS_CTE = "SELECT * FROM tagged WHERE flight_number IS NOT NULL AND scheduled_datetime IS NOT NULL"

#: Airport map: one country per exact code text.
AIRPORT_MAP = "SELECT iata_code, min(iso_country) AS iso_country FROM airports WHERE iata_code IS NOT NULL GROUP BY iata_code"

#: The busiest flight date of the loaded flights table (earliest on a tie).
ENRICH_DAY = (
    "(SELECT flight_date FROM flights_loaded WHERE flight_date IS NOT NULL "
    "GROUP BY flight_date ORDER BY count(*) DESC, flight_date LIMIT 1)"
)

#: The hub's busiest snapshot day (needs the ``feed`` CTE).
RUN_DAY = "(SELECT run_date FROM feed GROUP BY run_date ORDER BY count(*) DESC, run_date LIMIT 1)"


def upsert_into_loaded(batch: str) -> str:
    """flights_loaded after upserting ``batch`` (unique keys, 20 typed columns)."""
    updated = ", ".join(f"CASE WHEN b._in THEN b.{c} ELSE t.{c} END AS {c}" for c in UPDATED)
    keys = ", ".join(f"coalesce(t.{k}, b.{k}) AS {k}" for k in ("flight_number", "operation_type", "scheduled_datetime"))
    on = " AND ".join(f"t.{k} = b.{k}" for k in KEY)
    return (
        f"SELECT {updated}, {keys}, t.arrival_country FROM flights_loaded t "
        f"FULL OUTER JOIN (SELECT *, true AS _in FROM ({batch})) b ON {on}"
    )
