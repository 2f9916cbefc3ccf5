"""Raw snapshot documents: parse, reject broken ones, explode the records.

A document is one API response, ``{"pagination": {...}, "data": [records]}``.
A body is judged by its outer shape alone: text that is not one whole JSON value
is kept aside as ``unparsable``, one without a ``data`` array (such as an error
response) as ``no_data_array``.  Each element of ``data`` is then parsed by itself
against the declared record shape, so one odd field costs that field, not the
document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions.text import bigint_text
from flightdeck.schemas import ARRIVAL, DEPARTURE, ENDPOINT_FIELDS, RECORD_AS_TEXT, RECORD_FIELDS

UNPARSABLE = "unparsable"
NO_DATA_ARRAY = "no_data_array"

_FILE_DAY = r"^.*flights_(dep|arr)_(\d{4}-\d{2}-\d{2})"


class RejectedDocumentsError(ValueError):
    """Snapshot documents that are broken, refused in strict mode."""


#: A body set between two known fields.  The last one is only read when the body
#: before it is complete, which truncated text or text after the closing brace is
#: not; a body that goes on after its value adds fields of its own.
_ENVELOPE = "doc struct<data: array<string>>, complete int"


def parse_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_data`` (the elements' JSON texts, null if rejected) and ``reject_reason`` (null when valid)."""
    enclosed = F.concat(F.lit('{"doc":'), F.col(body), F.lit(',"complete":1}'))
    parsed = docs.withColumn("_parsed", F.from_json(enclosed, _ENVELOPE, {"mode": "PERMISSIVE"}))
    complete = F.col("_parsed.complete").isNotNull() & (F.size(F.json_object_keys(enclosed)) == 2)
    data = F.when(complete, F.col("_parsed.doc.data"))
    reason = F.when(~complete, F.lit(UNPARSABLE)).when(data.isNull(), F.lit(NO_DATA_ARRAY))
    return parsed.select(*docs.columns, data.alias("_data"), reason.alias("reject_reason"))


def _typed_endpoint(side: str) -> Column:
    s = F.col(f"_r.{side}")
    fields = [
        (bigint_text(s["delay"]) if name == "delay" else s[name]).alias(name) for name in ENDPOINT_FIELDS
    ]
    return F.when(s.isNotNull(), F.struct(*fields)).alias(side)


def _record_columns() -> list[Column]:
    cols = []
    for name in RECORD_FIELDS:
        if name in ("departure", "arrival"):
            cols.append(_typed_endpoint(name))
        else:
            cols.append(F.col(f"_r.{name}").alias(name))
    return cols


def explode_records(docs: DataFrame, keep=("snapshot_id",), with_position: bool = True) -> DataFrame:
    """One row per element of each valid document's ``data`` array.

    Output: ``keep`` columns, ``position`` (0-based) if asked, and the record
    fields in the raw record shape.  A delay given as integer text becomes that
    integer; other non-integer delays are null.
    """
    return explode_parsed(parse_documents(docs), keep, with_position)


def explode_parsed(parsed: DataFrame, keep=("snapshot_id",), with_position: bool = True) -> DataFrame:
    """``explode_records`` over documents already parsed by ``parse_documents``."""
    gen = F.posexplode("_data").alias("position", "_text") if with_position else F.explode("_data").alias("_text")
    position = [F.col("position").cast("int").alias("position")] if with_position else []
    records = parsed.select(*[F.col(c) for c in keep], gen).select(
        *[F.col(c) for c in keep], *position, F.from_json("_text", RECORD_AS_TEXT, {"mode": "PERMISSIVE"}).alias("_r")
    )
    return records.select(*[F.col(c) for c in keep], *[c for c in ["position"] if with_position], *_record_columns())


DOCUMENT_COLUMNS = ("snapshot_id", "direction", "airport_icao", "run_date")


def ingest_snapshot_documents(docs: DataFrame, strict: bool = False) -> DataFrame:
    """Typed record rows of every valid document, with the document's columns.

    In strict mode any rejected document fails the job, naming it.
    """
    if strict:
        bad = rejected_documents(docs).limit(1).collect()
        if bad:
            raise RejectedDocumentsError(f"snapshot {bad[0]['snapshot_id']} rejected: {bad[0]['reason']}")
    return explode_records(docs, keep=DOCUMENT_COLUMNS, with_position=False)


def rejected_documents(docs: DataFrame) -> DataFrame:
    """Broken documents with ``snapshot_id``, ``file_name`` and ``reason``."""
    return rejected_parsed(parse_documents(docs))


def rejected_parsed(parsed: DataFrame) -> DataFrame:
    """``rejected_documents`` over documents already parsed by ``parse_documents``.

    A rejected document is one without ``_data``, which takes fewer readings of its body to tell than the reason does.
    """
    return parsed.where(F.col("_data").isNull()).select(
        "snapshot_id", "file_name", F.col("reject_reason").alias("reason")
    )


def with_run_date(docs: DataFrame, path: Column | None = None) -> DataFrame:
    """Day and direction named by the last ``flights_dep_``/``flights_arr_`` in a file name.

    Output: ``snapshot_id``, ``file_run_date`` and ``file_direction``; a name
    without such a part gives nulls.
    """
    name = F.col("file_name") if path is None else path
    run_date, direction = _file_day_columns(name)
    return docs.select("snapshot_id", run_date.alias("file_run_date"), direction.alias("file_direction"))


def documents_feed(docs: DataFrame, icao: str) -> DataFrame:
    """An airport's feed from its documents: the document's direction rules.

    Output is shaped like ``airport_feed``'s (direction, run_date and the
    record fields), whatever the records' own ICAO fields say.
    """
    rows = ingest_snapshot_documents(docs.where(F.col("airport_icao") == icao))
    return rows.select("direction", "snapshot_id", "run_date", *RECORD_FIELDS)


def latest_fetches(parsed: DataFrame) -> DataFrame:
    """One row per file of parsed documents, holding its last valid fetch.

    A later fetch overwrites a file, but a later rejected one changes nothing.
    Output: airport_icao, direction, run_date, file_name, ``snapshot_id`` and
    ``_data`` (both null for a file without a valid fetch).
    """
    valid_id = F.when(F.col("_data").isNotNull(), F.col("snapshot_id"))
    return parsed.groupBy("airport_icao", "direction", "run_date", "file_name").agg(
        F.max(valid_id).alias("snapshot_id"), F.max_by("_data", valid_id).alias("_data")
    )


def latest_documents_feed(docs: DataFrame, icao: str) -> DataFrame:
    """``documents_feed`` over each file's last valid fetch only."""
    latest = latest_fetches(parse_documents(docs.where(F.col("airport_icao") == icao)))
    return explode_parsed(latest, keep=("direction", "snapshot_id", "run_date"), with_position=False)


def snapshot_coverage(docs: DataFrame) -> DataFrame:
    """What was fetched per airport, direction and calendar day, to plan a backfill.

    Days run from the first to the last run date of the whole table.  ``files``
    counts distinct file names, ``rejected_files`` those never fetched well, and
    ``records`` the elements of each file's last valid fetch.  ``status`` is the
    first that applies of missed (no file), rejected, empty (no record), fetched.
    """
    span = docs.agg(F.min("run_date").alias("first"), F.max("run_date").alias("last")).first()
    days = F.sequence(F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date"))
    calendar = (
        docs.select("airport_icao").distinct()
        .select("airport_icao", F.explode(F.array(F.lit(DEPARTURE), F.lit(ARRIVAL))).alias("direction"))
        .select("airport_icao", "direction", F.explode(days).alias("run_date"))
    )
    sized = parse_documents(docs).withColumn("_data", F.size("_data").cast("long")).withColumn(
        "_data", F.when(F.col("reject_reason").isNull(), F.col("_data"))
    )
    per_day = latest_fetches(sized).groupBy("airport_icao", "direction", "run_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("_data").isNull()).alias("rejected_files"),
        F.sum("_data").alias("records"),
    )
    status = (
        F.when(F.col("files") == 0, "missed")
        .when(F.col("rejected_files") > 0, "rejected")
        .when(F.col("records") == 0, "empty")
        .otherwise("fetched")
    )
    covered = calendar.join(per_day, ["airport_icao", "direction", "run_date"], "left")
    return covered.fillna(0, ["files", "rejected_files", "records"]).withColumn("status", status)


def document_format_report(docs: DataFrame) -> DataFrame:
    """Every field and value type in the records of valid documents, with the first and last day seen.

    A field is the path of names from the record down; the record itself has an empty one.  Objects are
    entered, arrays are not.  Records are first counted by their shape, of which there are few, and one record
    of each shape is then taken apart level by level.  In a document that repeats a name within an object,
    records count without their fields.
    """
    parsed = parse_documents(docs).where(F.col("reject_reason").isNull())
    bare = F.concat(F.lit('{"data":['), F.array_join(F.array_repeat(F.lit("{}"), F.size("_data")), ","), F.lit("]}"))
    records = F.variant_get(F.coalesce(F.try_parse_json("body"), F.parse_json(bare)), "$.data", "array<variant>")
    values = parsed.select("run_date", F.explode(records).alias("value"))
    level = values.groupBy(F.schema_of_variant("value").alias("shape")).agg(
        F.first("value").alias("value"), F.count(F.lit(1)).alias("records"),
        F.min("run_date").alias("first_run_date"), F.max("run_date").alias("last_run_date"),
    ).drop("shape").withColumn("path", F.array().cast("array<string>")).persist()
    kind = F.regexp_extract(F.schema_of_variant("value"), r"^\w+", 0)
    json_type = F.coalesce(*[F.when(kind == k, v) for k, v in {
        "OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}.items()], F.lit("number"))
    fields = level
    while not level.isEmpty():
        fields = fields if fields is level else fields.unionByName(level)
        inner = level.where(kind == "OBJECT").lateralJoin(
            docs.sparkSession.tvf.variant_explode(F.col("value").outer()).select(F.col("key"), F.col("value").alias("_inner")))
        level = inner.select(
            F.col("_inner").alias("value"), "records", "first_run_date", "last_run_date", F.array_append("path", F.col("key")).alias("path"))
    return fields.groupBy(F.array_join("path", ".").alias("field"), json_type.alias("json_type")).agg(
        F.sum("records").alias("records"), F.min("first_run_date").alias("first_run_date"), F.max("last_run_date").alias("last_run_date"))


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Read a JSON archive written by ``land_snapshots`` back as record rows.

    The archive has one folder per ``run_date`` and ``direction``; each line
    is a ``{"data": [records]}`` document.  Output: run_date, direction and
    the record fields.
    """
    from flightdeck.schemas import RECORD

    from pyspark.sql.types import ArrayType, StructField, StructType

    doc = StructType([StructField("data", ArrayType(RECORD))])
    raw = spark.read.schema(doc).option("mode", "FAILFAST").json(root)
    return raw.select(
        F.col("run_date").cast("date").alias("run_date"),
        F.col("direction"),
        F.explode("data").alias("_r"),
    ).select("run_date", "direction", *[F.col(f"_r.{c}").alias(c) for c in RECORD_FIELDS])


#: Day and direction named by each snapshot file's name (DuckDB reference SQL).
WITH_RUN_DATE_SQL = r"""
SELECT snapshot_id,
       TRY_CAST(NULLIF(regexp_extract(file_name, '^.*flights_(dep|arr)_(\d{4}-\d{2}-\d{2})', 2), '') AS DATE)
         AS file_run_date,
       CASE regexp_extract(file_name, '^.*flights_(dep|arr)_(\d{4}-\d{2}-\d{2})', 1)
         WHEN 'dep' THEN 'departure' WHEN 'arr' THEN 'arrival' END AS file_direction
FROM snapshot_files
"""


def _file_day_columns(name: Column) -> tuple[Column, Column]:
    kind = F.regexp_extract(name, _FILE_DAY, 1)
    day = F.regexp_extract(name, _FILE_DAY, 2)
    run_date = F.when(day != "", F.try_to_date(day, "yyyy-MM-dd"))
    direction = F.when(kind == "dep", F.lit("departure")).when(kind == "arr", F.lit("arrival"))
    return run_date, direction


def read_snapshot_files(spark: SparkSession, root: str, icao: str, days=None) -> DataFrame:
    """Raw per-file snapshot documents named ``flights_<dep|arr>_<YYYY-MM-DD>.json``.

    Each file is read whole as one document (``wholetext``), so a file holding
    one pretty-printed response is never split.  Output is shaped like
    ``snapshot_files``: ``snapshot_id`` (a stable hash of the path),
    ``file_name``, ``direction`` and ``run_date`` from the name, ``airport_icao``
    (``icao``, whose feed the folder holds) and ``body``.  ``days`` restricts the files read to those days, by name.
    With no matching file the result is empty.
    """
    from pyspark.errors import AnalysisException

    day_part = "*" if days is None else "{" + ",".join(str(d) for d in days) + "}"
    pattern = f"{root}/flights_{{dep,arr}}_{day_part}.json"
    schema = "snapshot_id bigint, file_name string, direction string, airport_icao string, run_date date, body string"
    try:
        raw = spark.read.text(pattern, wholetext=True)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    docs = raw.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body"))
    run_date, direction = _file_day_columns(F.col("file_name"))
    return docs.select(
        F.xxhash64("file_name").alias("snapshot_id"), "file_name", direction.alias("direction"),
        F.lit(icao).alias("airport_icao"), run_date.alias("run_date"), "body",
    )


def stream_snapshot_files(spark: SparkSession, root: str, icao: str, files_per_batch: int | None = None) -> DataFrame:
    """``read_snapshot_files`` as a stream: each new document file is one row.

    Files are read whole; only names of the form ``flights_<dep|arr>_*.json``
    are picked up.
    """
    reader = spark.readStream.format("text").option("wholetext", "true").option("pathGlobFilter", "flights_*_*.json")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.load(root)
    docs = raw.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body"))
    run_date, direction = _file_day_columns(F.col("file_name"))
    return docs.select(
        F.xxhash64("file_name").alias("snapshot_id"), "file_name", direction.alias("direction"),
        F.lit(icao).alias("airport_icao"), run_date.alias("run_date"), "body",
    )


# Reference SQL (DuckDB) for the document jobs ------------------------------------

def _duck_text(path: str) -> str:
    return f"json_extract_string(elem, '{path}')"


def _duck_delay(path: str) -> str:
    kind = f"json_type(elem, '{path}')"
    text = _duck_text(path)
    return (
        f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS BIGINT) "
        f"WHEN {kind} = 'VARCHAR' AND regexp_matches({text}, '^[+-]?\\d+$') THEN TRY_CAST({text} AS BIGINT) END"
    )


def _duck_struct(path: str, fields) -> str:
    parts = ", ".join(f"{name} := {expr}" for name, expr in fields)
    return f"CASE WHEN coalesce(json_type(elem, '{path}'), 'NULL') = 'NULL' THEN NULL ELSE struct_pack({parts}) END"


def _duck_endpoint(side: str) -> str:
    return _duck_struct(f"$.{side}", [
        (n, _duck_delay(f"$.{side}.delay") if n == "delay" else _duck_text(f"$.{side}.{n}"))
        for n in ("airport", "timezone", "iata", "icao", "terminal", "gate", "delay", "scheduled", "estimated", "actual")
    ])


_DUCK_RECORD = ", ".join([
    f"{_duck_text('$.flight_date')} AS flight_date",
    f"{_duck_text('$.flight_status')} AS flight_status",
    f"{_duck_endpoint('departure')} AS departure",
    f"{_duck_endpoint('arrival')} AS arrival",
    f"{_duck_struct('$.airline', [(n, _duck_text(f'$.airline.{n}')) for n in ('name', 'iata', 'icao')])} AS airline",
    _duck_struct("$.flight", [
        ("number", _duck_text("$.flight.number")), ("iata", _duck_text("$.flight.iata")),
        ("icao", _duck_text("$.flight.icao")),
        ("codeshared", _duck_struct("$.flight.codeshared", [
            (n, _duck_text(f"$.flight.codeshared.{n}"))
            for n in ("airline_name", "airline_iata", "flight_number", "flight_icao")
        ])),
    ]) + " AS flight",
])

#: Elements of every valid document with their position (a valid body is a
#: JSON object whose ``data`` is an array of objects).
DOCUMENT_ELEMENTS_SQL = f"""
WITH valid AS (
  SELECT * FROM snapshot_files
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
), positions AS (
  SELECT *, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS position FROM valid
), elements AS (
  SELECT *, json_extract(body, '$.data[' || position || ']') AS elem FROM positions
)
SELECT snapshot_id, direction, airport_icao, run_date, CAST(position AS INTEGER) AS position, {_DUCK_RECORD}
FROM elements
"""

#: One row per element of each valid document, with its position.
EXPLODE_RECORDS_SQL = (
    "SELECT snapshot_id, position, flight_date, flight_status, departure, arrival, airline, flight "
    f"FROM ({DOCUMENT_ELEMENTS_SQL})"
)

#: Typed record rows of every valid document, with the document's columns.
INGEST_SNAPSHOT_DOCUMENTS_SQL = (
    "SELECT snapshot_id, direction, airport_icao, run_date, flight_date, flight_status, departure, arrival, "
    f"airline, flight FROM ({DOCUMENT_ELEMENTS_SQL})"
)
