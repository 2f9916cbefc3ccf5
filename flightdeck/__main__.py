"""Command line: run one job against an airport's database.

    python -m flightdeck daily-run --database hub --location s3://b/wh/hub \\
        --records s3://b/raw/flight_records --airports s3://b/ref/airports.csv \\
        --icao ABCD --day 2025-03-14 [--archive s3://b/raw-archive/hub] [--lenient]

(or ``spark-submit flightdeck/__main__.py daily-run ...`` with the package
shipped via ``--py-files``).

Jobs: daily-run, backfill, reload, load-traffic, stage, enrich-day, enrich-all,
load-staged-flights, load-new-batches, load-staged-traffic, backup, restore, drop.
daily-run, reload and stage take the raw JSON files of an airport (``--documents``)
in place of ``--records``; load-traffic always does.  Each job prints the row count
of the table it wrote.
"""

from __future__ import annotations

import argparse
import sys
import uuid

from pyspark.sql import SparkSession

from flightdeck.operators.enrich import airport_country_map
from flightdeck.plans import jobs
from flightdeck.plans.new_batches import load_new_batches
from flightdeck.plans.warehouse import Warehouse
from flightdeck.schemas import FLIGHTS_TABLE
from flightdeck.sources.airports import read_airports
from flightdeck.sources.snapshots import read_snapshot_files
from flightdeck.sources.staged import read_staged

JOBS = ("daily-run", "backfill", "reload", "load-traffic", "stage", "enrich-day", "enrich-all",
        "load-staged-flights", "load-new-batches", "load-staged-traffic", "backup", "restore", "drop")


def parse(argv):
    p = argparse.ArgumentParser(prog="flightdeck", description="Run one flight-table job.")
    p.add_argument("job", choices=JOBS)
    p.add_argument("--database", required=True)
    p.add_argument("--location", required=True, help="shared folder of the database")
    p.add_argument("--records", help="Parquet raw flight records")
    p.add_argument("--documents", help="folder of raw files flights_<dep|arr>_<YYYY-MM-DD>.json")
    p.add_argument("--airports", help="airport list (header CSV or Parquet)")
    p.add_argument("--staged", help="folder of dated staged CSV folders")
    p.add_argument("--icao")
    p.add_argument("--day")
    p.add_argument("--archive", help="JSON archive root for the daily feed")
    p.add_argument("--days-per-step", type=int, default=31)
    p.add_argument("--flight-buckets", type=int, default=0, help="bucket a new flights table by key into N buckets")
    p.add_argument("--lenient", action="store_true", help="turn unparsable text into null instead of failing")
    return p.parse_args(argv)


def run(spark: SparkSession, args) -> int:
    """Run the job named in ``args``; returns the row count of the table it wrote."""
    wh = Warehouse.open(spark, args.database, args.location, flight_buckets=args.flight_buckets)
    wh.ensure_tables()
    strict = not args.lenient
    records = spark.read.parquet(args.records) if args.records else None
    countries = airport_country_map(read_airports(spark, args.airports)) if args.airports else None
    days = [args.day] if args.job in ("daily-run", "stage") and args.day else None
    docs = read_snapshot_files(spark, args.documents, args.icao, days=days) if args.documents else None
    quarantine = f"{args.location}/_rejected_documents/{uuid.uuid4().hex}"
    if args.job == "daily-run" and docs is not None:
        out = jobs.daily_run_from_documents(wh, docs, countries, args.icao, args.day, quarantine, strict=strict)
    elif args.job == "reload" and docs is not None:
        out = jobs.reload_flights_from_documents(wh, docs, args.icao, quarantine, strict=strict)
    elif args.job == "load-traffic":
        out = jobs.load_traffic_from_documents(wh, docs, args.icao, quarantine)
    elif args.job == "stage" and docs is not None:
        out = jobs.stage_days_from_documents(docs, args.icao, args.staged, quarantine)
    elif args.job == "load-new-batches":
        out = load_new_batches(wh, args.staged, strict=strict)
    elif args.job == "stage":
        jobs.stage_daily_csv(records, args.icao, args.day, args.staged)
        out = read_staged(spark, args.staged, "detailed_flights", days=[args.day])
    elif args.job == "restore":
        out = jobs.restore_flights(wh, read_staged(spark, args.staged, "detailed_flights"), args.day, strict=strict)
    elif args.job == "drop":
        wh.drop(FLIGHTS_TABLE)
        return 0
    elif args.job == "daily-run":
        out = jobs.daily_run(wh, records, countries, args.icao, args.day, archive_root=args.archive, strict=strict)
    elif args.job == "backfill":
        out = jobs.backfill_days(wh, records, countries, args.icao, days_per_step=args.days_per_step,
                                 archive_root=args.archive, strict=strict)
    elif args.job == "reload":
        out = jobs.reload_flights(wh, records, args.icao, strict=strict)
    elif args.job == "enrich-day":
        out = jobs.enrich_day(wh, countries, args.day)
    elif args.job == "enrich-all":
        out = jobs.enrich_all_days(wh, countries)
    elif args.job == "load-staged-flights":
        out = jobs.load_staged_flights(wh, read_staged(spark, args.staged, "detailed_flights"), strict=strict)
    elif args.job == "load-staged-traffic":
        out = jobs.load_staged_traffic(wh, read_staged(spark, args.staged, "daily_traffic"))
    else:
        out = wh.validate(wh.backup(FLIGHTS_TABLE, args.day))
        return out.first()["row_count"]
    return out.count()


def main(argv=None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"flightdeck-{args.job}").getOrCreate()
    rows = run(spark, args)
    print(f"{args.job}: {rows} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
