"""One airport's database: table creation, partition rewrites and maintenance.

Tables are Parquet tables in a Spark database with its own location.  Keyed
changes rewrite only the partitions they touch: the merged rows of those
partitions are inserted with dynamic partition overwrite, which writes to a
staging folder and swaps whole partitions at commit, so a failed or retried
task never leaves a half-written table, and partitions outside the change
keep their files.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.plans.workspace import folder_stamps, list_folders, make_folder, path_exists
from flightdeck.schemas import (
    FLIGHT_COLUMNS,
    FLIGHT_KEY,
    FLIGHTS,
    FLIGHTS_PARTITION,
    FLIGHTS_TABLE,
    TRAFFIC,
    TRAFFIC_COLUMNS,
    TRAFFIC_PARTITION,
    TRAFFIC_TABLE,
    ddl,
)

BACKUP_NAME = re.compile(r"_backup_\d{4}_\d{2}_\d{2}$")

#: Tables declare dynamic partition overwrite themselves, so a rewrite never
#: depends on (or changes) the session's setting.
DYNAMIC_OVERWRITE = "OPTIONS ('partitionOverwriteMode' = 'dynamic')"


def backup_name(table: str, day) -> str:
    """The name of a table's backup of one day."""
    day = day if isinstance(day, _dt.date) else _dt.date.fromisoformat(str(day))
    return f"{table}_backup_{day:%Y_%m_%d}"


class BackupError(RuntimeError):
    """A backup that cannot be made or that holds no rows."""


class Warehouse:
    """A Spark database holding the hourly traffic and flights tables."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None, flight_buckets: int = 0):
        self.spark = spark
        self.database = database
        self.location = location
        self.flight_buckets = flight_buckets

    @classmethod
    def open(cls, spark: SparkSession, database: str, location: str, flight_buckets: int = 0) -> "Warehouse":
        """Open the database stored at ``location``, or create it there.

        In a session whose catalog doesn't know them yet, all stored tables and
        finished backups are attached, so they can be read, checked and restored.

        ``flight_buckets`` > 0 also buckets new flights tables by their key:
        merges then read the touched day folders already partitioned by key
        and only the batch is shuffled.  It pays off for large tables (each
        day folder holds one file per bucket); small per-airport tables are
        better left unbucketed, the default.
        """
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
        wh = cls(spark, database, location, flight_buckets)
        wh._attach_stored()
        return wh

    # names and reads -------------------------------------------------------

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def flights(self) -> DataFrame:
        """The flights table's 21 columns (the day folder column left out)."""
        return self.read(FLIGHTS_TABLE).select(*FLIGHT_COLUMNS)

    def traffic(self) -> DataFrame:
        """The hourly traffic table in its declared column order."""
        return self.read(TRAFFIC_TABLE).select(*TRAFFIC_COLUMNS)

    # creation --------------------------------------------------------------

    def ensure_tables(self) -> None:
        """Create hourly traffic and flights if missing; existing data is kept.

        A table missing from the catalog whose folder already holds data (a
        new session without a persistent metastore) is attached over that
        folder as it is, and its partitions are recovered.
        """
        self._ensure_traffic()
        self._ensure_flights()

    def _ensure_traffic(self) -> None:
        self._ensure(TRAFFIC_TABLE, ddl(TRAFFIC), TRAFFIC_PARTITION)

    def _ensure_flights(self) -> None:
        buckets = ""
        if self.flight_buckets:
            buckets = f"CLUSTERED BY ({', '.join(FLIGHT_KEY)}) INTO {int(self.flight_buckets)} BUCKETS"
        self._ensure(FLIGHTS_TABLE, f"{ddl(FLIGHTS)}, `{FLIGHTS_PARTITION}` DATE", FLIGHTS_PARTITION, buckets)

    def _attach_stored(self) -> None:
        """Attach the tables whose folders the catalog doesn't know, as declared or by the schema of their files."""
        declared = {TRAFFIC_TABLE: self._ensure_traffic, FLIGHTS_TABLE: self._ensure_flights}
        for folder in list_folders(self.spark, self.location):
            table = re.sub(r"-\d+$", "", folder)
            place = f"{self.location}/{folder}"
            if folder[0] in "_." or self.exists(table) or self._folder(table) != place:
                continue
            if table in declared:
                declared[table]()
                continue
            if BACKUP_NAME.search(table) and not path_exists(self.spark, f"{place}/_SUCCESS"):  # it was never finished
                continue
            parts, below = [], place
            while level := next((f for f in list_folders(self.spark, below) if "=" in f), None):
                parts.append(f"`{level.split('=')[0]}`")
                below = f"{below}/{level}"
            try:
                schema = self.spark.read.parquet(place).schema
            except AnalysisException as error:  # a folder without any Parquet file
                if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise
                continue
            layout = f"USING parquet {DYNAMIC_OVERWRITE}" + (f" PARTITIONED BY ({', '.join(parts)})" if parts else "")
            self.spark.sql(f"CREATE TABLE {self.name(table)} ({ddl(schema)}) {layout} LOCATION '{place}'")
            if parts:
                self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")

    def _ensure(self, table: str, columns: str, partition: str, buckets: str = "") -> None:
        if self.exists(table):
            return
        layout = f"USING parquet {DYNAMIC_OVERWRITE} PARTITIONED BY ({partition}) {buckets}"
        folder = self._folder(table)
        if folder and path_exists(self.spark, folder):
            self.spark.sql(f"CREATE TABLE {self.name(table)} ({columns}) {layout} LOCATION '{folder}'")
            self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")
            return
        place = f"LOCATION '{folder}'" if folder and folder != f"{self.location}/{table}" else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns}) {layout} {place}")

    def _folder(self, table: str) -> str | None:
        """The table's current folder: a new one after each drop that left files behind."""
        if not self.location:
            return None
        drops = sum(f.startswith(f"{table}-") for f in list_folders(self.spark, f"{self.location}/_dropped"))
        return f"{self.location}/{table}" + (f"-{drops}" if drops else "")

    def mark(self, name: str) -> None:
        """Note beside the tables that a step is done; a later session finds it too."""
        make_folder(self.spark, f"{self.location}/_done/{name}")

    def marked(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.location}/_done/{name}")

    def days_with_flight_date(self, day) -> list:
        """The day folders of flights that hold rows of a flight date.

        They come from a small table of each folder's flight dates.  Only folders
        written since the last call are read to bring it up to date.
        """
        index = "flight_dates_by_folder"
        if not self.exists(index):
            self.spark.sql(f"CREATE TABLE {self.name(index)} (flight_date DATE, stamp BIGINT, {FLIGHTS_PARTITION} DATE) "
                           f"USING parquet {DYNAMIC_OVERWRITE} PARTITIONED BY ({FLIGHTS_PARTITION})")
        folder = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(FLIGHTS_TABLE)}").where("col_name = 'Location'").first()["data_type"]
        stamps = folder_stamps(self.spark, folder).select(
            F.regexp_extract("folder", r"=(\d{4}-\d{2}-\d{2})$", 1).cast("date").alias(FLIGHTS_PARTITION), "stamp")
        known = self.read(index).select(FLIGHTS_PARTITION, "stamp").distinct()
        changed = stamps.join(known, [FLIGHTS_PARTITION, "stamp"], "left_anti")
        stale = {r[FLIGHTS_PARTITION]: r["stamp"] for r in changed.collect()}
        if stale:
            dates = self.read(FLIGHTS_TABLE).where(F.col(FLIGHTS_PARTITION).isin(list(stale))).select("flight_date", FLIGHTS_PARTITION).distinct()
            self.overwrite_partitions(index, dates.join(changed, FLIGHTS_PARTITION))
        found = self.read(index).where(F.col("flight_date") == F.lit(day)).select(FLIGHTS_PARTITION).distinct()
        # A folder that is gone, as after a drop, can still be listed.
        return sorted(r[FLIGHTS_PARTITION] for r in found.join(stamps, FLIGHTS_PARTITION, "left_semi").collect())

    def load_flights(self, rows: DataFrame) -> None:
        """Write existing flights rows (21 columns) into the flights table."""
        self.ensure_tables()
        self.write_flights(rows)

    def load_traffic(self, rows: DataFrame) -> None:
        """Write existing hourly traffic rows into the traffic table."""
        self.ensure_tables()
        self.write_traffic(rows)

    # partition rewrites ----------------------------------------------------

    def overwrite_partitions(self, table: str, rows: DataFrame) -> None:
        """Replace exactly the partitions present in ``rows``.

        ``insertInto`` binds by position, so the table's column order is
        selected first.  A ``rebalance`` hint on the partition columns lets
        AQE write about one file per partition, splitting a skewed one, instead
        of one file per task and partition.  Tables made here declare dynamic
        overwrite as a table option; for any other table the session setting
        is switched for the write (a writer option would be ignored by
        ``insertInto`` and wipe the other partitions).
        """
        columns = self.read(table).columns
        parts = [c.name for c in self.spark.catalog.listColumns(self.name(table)) if c.isPartition]
        out = rows.select(*columns)
        if parts:
            out = out.hint("rebalance", *parts)
        if self._declares_dynamic_overwrite(table):
            out.write.insertInto(self.name(table), overwrite=True)
            return
        key = "spark.sql.sources.partitionOverwriteMode"
        previous = self.spark.conf.get(key)
        self.spark.conf.set(key, "dynamic")
        try:
            out.write.insertInto(self.name(table), overwrite=True)
        finally:
            self.spark.conf.set(key, previous)

    def _declares_dynamic_overwrite(self, table: str) -> bool:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").where(
            F.col("col_name") == "Storage Properties"
        ).collect()
        return any("partitionOverwriteMode=dynamic" in (r["data_type"] or "") for r in rows)

    def write_flights(self, rows: DataFrame) -> None:
        """Rewrite the day folders of flights that ``rows`` (21 columns) cover."""
        rows = rows.select(*FLIGHT_COLUMNS).withColumn(FLIGHTS_PARTITION, F.to_date("scheduled_datetime"))
        self.overwrite_partitions(FLIGHTS_TABLE, rows)

    def write_traffic(self, rows: DataFrame) -> None:
        """Rewrite the date folders of hourly traffic that ``rows`` cover."""
        self.overwrite_partitions(TRAFFIC_TABLE, rows.select(*[F.col(c).cast(TRAFFIC[c].dataType) for c in TRAFFIC_COLUMNS]))

    def flights_slice(self, days) -> DataFrame:
        """Flights rows stored in the day folders ``days`` (static partition pruning)."""
        return self.read(FLIGHTS_TABLE).where(F.col(FLIGHTS_PARTITION).isin(list(days))).select(*FLIGHT_COLUMNS)

    def traffic_slice(self, days) -> DataFrame:
        """Traffic rows stored in the date folders ``days``."""
        return self.read(TRAFFIC_TABLE).where(F.col(TRAFFIC_PARTITION).isin(list(days))).select(*TRAFFIC_COLUMNS)

    # maintenance -----------------------------------------------------------

    def ensure_column(self, table: str, column: str, data_type: str) -> bool:
        """Append a nullable column if missing; returns whether it was added."""
        if column in self.read(table).columns:
            return False
        self.spark.sql(f"ALTER TABLE {self.name(table)} ADD COLUMNS (`{column}` {data_type})")
        return True

    def columns(self, table: str) -> DataFrame:
        """The table's data columns: position from 1, name and short SQL type.

        The folder column a table is partitioned by is layout, not data, and is
        left out.
        """
        parts = {c.name for c in self.spark.catalog.listColumns(self.name(table)) if c.isPartition}
        fields = [f for f in self.read(table).schema.fields if f.name not in parts]
        rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
        return self.spark.createDataFrame(rows, "position int, column_name string, data_type string")

    def tables(self) -> DataFrame:
        """Tables of the database with ``is_backup`` for dated backup names."""
        shown = self.spark.sql(f"SHOW TABLES IN `{self.database}`").where(~F.col("isTemporary"))
        return shown.select(
            F.col("tableName").alias("table_name"),
            F.col("tableName").rlike(BACKUP_NAME.pattern).alias("is_backup"),
        )

    def drop(self, table: str) -> None:
        """Drop a table with its rows if it exists; nothing else is touched.

        Files of a table attached from an earlier session outlive the drop, as
        this session did not write them.  The drop is then noted beside the
        tables, so the next table of that name starts empty in a new folder.
        """
        folder = self._folder(table)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        if folder and path_exists(self.spark, folder):
            make_folder(self.spark, f"{self.location}/_dropped/{table}-{uuid.uuid4().hex}")

    def backup(self, table: str, day) -> str:
        """Make ``<table>_backup_YYYY_MM_DD`` unless it exists; return its name.

        The first backup of a day wins.  An empty source fails before anything
        is created.  The copy keeps the source's partitioning.
        """
        name = backup_name(table, day)
        if self.exists(name):
            return name
        source = self.read(table)
        if source.isEmpty():
            raise BackupError(f"{table} has no rows; no backup made")
        parts = [c.name for c in self.spark.catalog.listColumns(self.name(table)) if c.isPartition]
        partitioned = f"PARTITIONED BY ({', '.join(parts)})" if parts else ""
        hint = f"/*+ REBALANCE({', '.join(parts)}) */" if parts else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(name)} USING parquet {partitioned} "
            f"AS SELECT {hint} * FROM {self.name(table)}"
        )
        return name

    def validate(self, table: str) -> DataFrame:
        """Row count of ``table`` with ``ok = row_count > 0``; raises when not ok.

        A missing or unreadable table raises too.  The table is never changed.
        """
        try:
            counted = self.read(table).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(table).alias("table_name"), F.col("row_count"), (F.col("row_count") > 0).alias("ok")
            )
            row = counted.collect()[0]
        except Exception as exc:  # a missing or unreadable table
            raise BackupError(f"{table} cannot be read: {exc}") from exc
        if not row["ok"]:
            raise BackupError(f"{table} holds no rows")
        return counted


def touched_days(rows: DataFrame, day_column) -> list:
    """Distinct non-null day values of ``rows``, one per calendar day whatever the number of rows."""
    days = rows.select(day_column.alias("_day")).where(F.col("_day").isNotNull()).distinct()
    return sorted(r["_day"] for r in days.collect())


# Reference SQL (DuckDB): the tables as jobs over the loaded data leave them ------

#: Row counts of both tables created over the loaded data.
ENSURE_TABLES_SQL = (
    "SELECT 'hourly_traffic' AS table_name, count(*) AS row_count FROM traffic_loaded "
    "UNION ALL SELECT 'flights', count(*) FROM flights_loaded"
)

#: Row count check of the flights table.
VALIDATE_BACKUP_SQL = "SELECT 'flights' AS table_name, count(*) AS row_count, count(*) > 0 AS ok FROM flights_loaded"

#: Name and row count of the backup taken on the latest snapshot day.
BACKUP_FLIGHTS_SQL = (
    "SELECT 'flights_backup_' || strftime((SELECT max(run_date) FROM flight_records), '%Y_%m_%d') AS backup_table, "
    "(SELECT count(*) FROM flights_loaded) AS row_count"
)

#: Tables after one backup on the latest snapshot day.
LIST_TABLES_SQL = (
    "SELECT 'hourly_traffic' AS table_name, false AS is_backup UNION ALL SELECT 'flights', false "
    "UNION ALL SELECT 'flights_backup_' || strftime((SELECT max(run_date) FROM flight_records), '%Y_%m_%d'), true"
)

#: Tables left after dropping flights.
DROP_FLIGHTS_SQL = "SELECT 'hourly_traffic' AS table_name FROM (SELECT count(*) FROM traffic_loaded)"

#: Flights columns after ensuring arrival_country (it is already there).
ENSURE_COLUMN_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                      WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name = 'flights_loaded'
"""
