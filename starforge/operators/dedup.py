"""Deduplication and key checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Whole-row distinct (NULL equals NULL), ignoring the ``exclude`` columns."""
    cols = [c for c in df.columns if c not in exclude]
    return df.dropDuplicates(cols) if exclude else df.distinct()


def keep_first(df: DataFrame, keys: Sequence[str], order: str | Sequence[str]) -> DataFrame:
    """Keep the first row per key in ``order``; NULL keys form one group.

    Planned as a window group limit: each map partition keeps its first row per key
    before the shuffle, so a key holding a third of the rows costs one row per
    partition in the exchange.
    """
    order = [order] if isinstance(order, str) else list(order)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def first_order_per_key(df: DataFrame, keys: Sequence[str], order: str,
                        name: str = "_first") -> DataFrame:
    """Attach the smallest ``order`` value of each key (NULL keys form one group).

    Aggregates first (partial aggregation before the shuffle) and joins the one row
    per key back; adaptive execution splits a hot key on the large side.
    """
    firsts = df.groupBy(*keys).agg(F.min(order).alias(name))
    cond = [df[k].eqNullSafe(firsts[k]) for k in keys]
    return df.join(firsts, cond).select(df["*"], firsts[name])


def flag_repeats(df: DataFrame, keys: Sequence[str], order: str,
                 name: str = "is_repeat") -> DataFrame:
    """Mark every row but the first (in ``order``) of each key."""
    return (first_order_per_key(df, keys, order)
            .withColumn(name, F.col(order) > F.col("_first")).drop("_first"))


def flag_duplicate_groups(df: DataFrame, keys: Sequence[str],
                          name: str = "in_duplicate_group") -> DataFrame:
    """Mark every row whose key occurs more than once."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt"))
    cond = [df[k].eqNullSafe(counts[k]) for k in keys]
    return (df.join(counts, cond).select(df["*"], (counts["_cnt"] > 1).alias(name)))


def key_uniqueness(df: DataFrame, keys: Sequence[str], check_name: str) -> DataFrame:
    """One-row report: rows, distinct keys (NULL counts as one value), unique flag."""
    key = F.struct(*keys) if len(keys) > 1 else F.struct(keys[0])
    return (df.agg(F.count(F.lit(1)).alias("row_count"),
                   F.count_distinct(key).alias("distinct_count"))
            .select(F.lit(check_name).alias("check_name"), "row_count", "distinct_count",
                    (F.col("row_count") == F.col("distinct_count")).alias("is_unique")))


def dedup_counts(df: DataFrame) -> DataFrame:
    """One-row report: all rows and distinct rows over every column."""
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
                      F.count(F.lit(1)).alias("distinct_row_count"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column."""
    return df.select(column).distinct()
