"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from flightdeck.plans.workspace import new_folder

#: ASCII white space; what lies between is a word.
SPACE = b" \t\n\x0b\x0c\r"

def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs a reread instead of a recomputation.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shipped(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Send ``value`` to every executor once; tasks call the result to get it."""
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(sent.value)


def texts_of(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text of a batch; null is an empty text."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def numbers(column: pa.Array) -> np.ndarray:
    """A column without nulls as a numpy array."""
    return column.to_numpy(zero_copy_only=False)


def record_batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)
