"""Compare a DataFrame with DuckDB reference SQL over a folder of tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = (
    "flight_records", "snapshot_files", "airports", "staged_flights", "staged_traffic",
    "flights_loaded", "traffic_loaded",
)


def norm(v):
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def kind(name: str) -> str:
    """What a column holds, whatever width or spelling each engine gives its type."""
    name = name.lower()
    if name.endswith("[]") or name.startswith("array"):
        return "list"
    for family, starts in {
        "struct": ("struct",), "text": ("varchar", "string"), "truth": ("bool",), "time": ("timestamp",), "date": ("date",),
        "whole": ("tinyint", "smallint", "int", "bigint", "hugeint", "ubigint", "uinteger"), "real": ("double", "float", "decimal"),
    }.items():
        if name.startswith(starts):
            return family
    return name


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    return [(d[0], kind(str(d[1]))) for d in cur.description], cur.fetchall()


def assert_same(df, folder: str, sql: str):
    columns, expected = duck_rows(folder, sql)
    assert [(name, kind(spark_type)) for name, spark_type in df.dtypes] == columns
    got = Counter(norm(tuple(r)) for r in df.collect())
    exp = Counter(norm(r) for r in expected)
    only_got = list((got - exp).elements())[:3]
    only_exp = list((exp - got).elements())[:3]
    assert got == exp, f"only in Spark: {only_got}; only in DuckDB: {only_exp}"
