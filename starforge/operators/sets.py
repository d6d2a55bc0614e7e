"""Set operations over feed shards."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def union_shards(frames: Sequence[DataFrame]) -> DataFrame:
    """Union all, aligned by column name, NULL where a shard lacks a column."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_distinct(frames: Sequence[DataFrame]) -> DataFrame:
    """Union all, then whole-row distinct."""
    return union_shards(frames).distinct()


def add_default_member(df: DataFrame, row: Sequence, schema: T.StructType | None = None) -> DataFrame:
    """Append one literal row (no check whether its key already exists)."""
    schema = schema or df.schema
    spark = df.sparkSession
    literal = spark.range(1).select(*[F.lit(v).cast(f.dataType).alias(f.name)
                                      for v, f in zip(row, schema.fields)])
    return df.unionByName(literal)
