"""Reading the raw feeds of a feed directory with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.schemas import FEEDS


def feed_path(feed_dir: str, name: str) -> str:
    """Location of one feed inside a feed directory (one Parquet file or folder each)."""
    return f"{feed_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """Read feed ``name`` from ``feed_dir`` with its declared schema."""
    return spark.read.schema(FEEDS[name]).parquet(feed_path(feed_dir, name))


class FeedSet:
    """Lazily read feeds of one directory; each feed is scanned where it is used."""

    def __init__(self, spark: SparkSession, feed_dir: str):
        self.spark = spark
        self.feed_dir = feed_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.feed_dir, name)
