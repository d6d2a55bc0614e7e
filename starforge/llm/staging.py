"""Shared helpers: tables staged on shared storage, corpus readers, Arrow slices."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import scratch_folder

#: Rows of a narrow id table that may be broadcast (16 to 40 bytes each).
BROADCAST_ROWS = 2_000_000
#: Spark's setting that removes a query's shuffle files when the query ends.
_SHUFFLES_END = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Spark's limit for the bytes sent to a Python worker at once, and what staged tables set it to.
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
#: What this worker process keeps for its next task, by the function that made it.
_KEPT: dict[Callable[[str], Any], tuple[str, Any]] = {}


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Holds a setting of the session for a while."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in the shared scratch folder and read back.

    It cuts the lineage, so a lost executor costs a re-read and never a recomputation,
    and everything derived from it sees the same rows.  Nothing reads the shuffle files behind it
    again, so they go at once instead of filling the disks until the driver collects its garbage.
    Python workers get long texts in small batches, so that their memory does not grow with the texts.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, purpose)
    with _setting(spark, _SHUFFLES_END, "true"), _setting(spark, _BATCH_LIMIT, str(BATCH_BYTES)):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_ids(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for a staged table of ids when it has at most ``rows`` rows."""
    return F.broadcast(df) if df.count() <= rows else df


def corpus_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def kept(build: Callable[[str], Any], data: str) -> Any:
    """``build(data)``, made once per worker process, where later tasks of the same kind find it."""
    if build not in _KEPT or _KEPT[build][0] != data:
        _KEPT[build] = data, build(data)
    return _KEPT[build][1]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000,
           keep: Callable[[str], Any] | None = None) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut to at most ``rows`` rows, which bounds what a worker builds at once.

    Spark gives a worker process tasks of one operator after the other.  What earlier ones kept
    there (see ``kept``) goes first, except what ``keep`` makes.
    """
    others = [build for build in _KEPT if build is not keep]
    for build in others:
        del _KEPT[build]
    if others:
        gc.collect()
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()
