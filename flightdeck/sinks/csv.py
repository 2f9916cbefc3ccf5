"""Dated header CSV folders that read back without loss.

Options are the same both ways: quotes are escaped by doubling, null is
written as ``\\N`` (so empty text stays distinct from null), edge spaces are
kept, and reads allow values that span lines.  Numbers and dates are written
as plain text.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.plans.workspace import delete_own_path, list_folders, path_exists, rename_path

NULL_MARKER = "\\N"

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = dict(WRITE_OPTIONS, multiLine="true")

#: Folder name prefix per staged dataset: ``<prefix>_<YYYY-MM-DD>_csv``.
FOLDER_PREFIX = {"detailed_flights": "details", "daily_traffic": "daily_traffic"}


def folder_name(dataset: str, day) -> str:
    day = day if isinstance(day, _dt.date) else _dt.date.fromisoformat(str(day))
    return f"{FOLDER_PREFIX[dataset]}_{day.isoformat()}_csv"


def _marked(c: Column) -> Column:
    """Text as written: text that looks like the null marker gets one more backslash."""
    text = c.cast("string")
    return F.when(text.rlike(r"^\\+N\z"), F.concat(F.lit("\\"), text)).otherwise(text)


def unmarked(c: Column) -> Column:
    """Text as it was before ``_marked``."""
    return F.when(c.rlike(r"^\\\\+N\z"), F.substring(c, 2, 2**31 - 1)).otherwise(c)


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text: dates ``YYYY-MM-DD``, numbers as plain decimals."""
    return df.select(*[_marked(F.col(c)).alias(c) for c in df.columns])


def write_staged(df: DataFrame, root: str, dataset: str, day, single_file: bool = False) -> str:
    """Replace one day's staged folder with ``df`` as header CSV; returns its path.

    Writing stays parallel unless ``single_file`` asks for one file.
    """
    path = f"{root}/{folder_name(dataset, day)}"
    out = as_text(df)
    if single_file:
        out = out.repartition(1)
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    return path


def write_staged_days(spark, df: DataFrame, root: str, dataset: str, day_column: str = "run_date", days=None) -> list[str]:
    """Write one staged folder per value of ``day_column`` in a single job.

    The rows are written once, split by day, into a fresh folder and each day's
    sub-folder is then renamed to its dated name.  Without ``days``, a folder that
    exists is an error.  With them, exactly these days are written: their existing
    folders are replaced one by one, and a day without rows gets an empty one.
    """
    written = []
    if days is not None:
        existing = [d for d in days if path_exists(spark, f"{root}/{folder_name(dataset, d)}")]
        for day in existing:
            written.append(write_staged(df.where(F.col(day_column) == F.lit(day)).drop(day_column), root, dataset, day))
        df = df.where(F.col(day_column).isin([d for d in days if d not in existing]))
    incoming = f"{root}/_incoming-{uuid.uuid4().hex[:12]}"
    body = df.select(*[_marked(F.col(c)).alias(c) for c in df.columns if c != day_column], F.col(day_column))
    body.hint("rebalance", day_column).write.options(**WRITE_OPTIONS).partitionBy(day_column).csv(incoming)
    for sub in sorted(list_folders(spark, incoming)):
        if not sub.startswith(f"{day_column}="):
            continue
        day = sub.split("=", 1)[1]
        target = f"{root}/{folder_name(dataset, day)}"
        if path_exists(spark, target):
            raise FileExistsError(target)
        rename_path(spark, f"{incoming}/{sub}", target)
        written.append(target)
    delete_own_path(spark, incoming)
    for day in days or ():
        if f"{root}/{folder_name(dataset, day)}" not in written:
            written.append(write_staged(df.limit(0).drop(day_column), root, dataset, day))
    return written
