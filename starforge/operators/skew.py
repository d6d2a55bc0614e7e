"""Joins that stay balanced when one key holds a large share of a table's rows.

A hash shuffle sends every row of a key to one task.  Adaptive execution can split
such a key only in a join whose inputs are both shuffles; a key-preserving chain of
joins or a key that is hot on the build side defeats it.  ``salted_join`` splits the
hot keys of the large side explicitly: each of their rows goes to one of several
slices by a hash of the whole row, and the other side's rows of those keys are
repeated once per slice.  Every row is still joined exactly once, so the result
equals the plain join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import broadcast_if_small

HOT_KEY_ROWS = 5_000_000
SAMPLE_FRACTION = 0.01
MAX_SLICES = 1024


def hot_keys(df: DataFrame, keys: Sequence[str], max_rows: int = HOT_KEY_ROWS,
             fraction: float = SAMPLE_FRACTION, max_slices: int = MAX_SLICES,
             seed: int = 17) -> DataFrame:
    """Keys estimated to hold more than ``max_rows`` rows, with ``_slices``, the
    number of parts each is split into (rows / ``max_rows``, at most ``max_slices``).

    Estimates come from a seeded Bernoulli sample of the key columns and are only used
    to choose the split; the split never changes a result.  The estimates sum to about
    the row count, so there are fewer than rows / ``max_rows`` hot keys.
    """
    keys = list(keys)
    sampled = df.select(*keys).sample(fraction=fraction, seed=seed)
    estimated = sampled.groupBy(*keys).agg((F.count(F.lit(1)) / F.lit(fraction)).alias("_est"))
    slices = F.least(F.ceil(F.col("_est") / F.lit(max_rows)), F.lit(max_slices)).cast("int")
    return (estimated.where(F.col("_est") > F.lit(max_rows))
            .select(*keys, slices.alias("_slices")).where(F.col("_slices") > 1))


def _hot_table(hot: DataFrame, keys: list[str]) -> DataFrame | None:
    """The hot list, computed once, or None when it is empty."""
    table = broadcast_if_small(hot.select(*keys, "_slices"))
    return None if table.isEmpty() else table


def _sliced_join(big: DataFrame, small: DataFrame, keys: list[str], table: DataFrame,
                 how: str) -> DataFrame:
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in big.columns])
    sliced_big = (big.join(table, keys, "left")
                  .withColumn("_slice", F.when(F.col("_slices").isNull(), F.lit(0))
                              .otherwise(F.pmod(row_hash, F.col("_slices")).cast("int")))
                  .drop("_slices"))
    repeated_small = (small.join(table, keys, "left")
                      .withColumn("_slice", F.explode(F.sequence(
                          F.lit(0), F.coalesce(F.col("_slices"), F.lit(1)) - 1)))
                      .drop("_slices"))
    return sliced_big.join(repeated_small, [*keys, "_slice"], how).drop("_slice")


def salted_join(big: DataFrame, small: DataFrame, keys: Sequence[str], hot: DataFrame,
                how: str = "inner") -> DataFrame:
    """``big`` joined with ``small`` on ``keys`` (``how`` is inner or left), the hot
    keys of ``big`` listed in ``hot`` (``keys`` plus ``_slices``) split into slices.

    A ``big`` row of a hot key takes slice ``xxhash64(row) mod slices``, so repeated
    keys spread while a retried task puts every row in the same slice again; the
    ``small`` rows of a hot key are repeated for every slice.  Keys outside ``hot``
    have the single slice 0.  The hot list is written first: when it is
    empty the plain join is planned, when small it is broadcast, else joined by a
    shuffle.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"salted_join supports inner and left joins, not {how}")
    keys = list(keys)
    table = _hot_table(hot, keys)
    if table is None:
        return big.join(small, keys, how)
    return _sliced_join(big, small, keys, table, how)


def salted_left_join(small: DataFrame, big: DataFrame, keys: Sequence[str],
                     hot: DataFrame) -> DataFrame:
    """``small`` left-joined with ``big``, where ``big`` holds the hot keys.

    Adaptive execution cannot split the right side of a left join, so the matches
    are a salted join with ``big`` as the large side, and the ``small`` rows without
    a match are added back (with NULL ``big`` columns) by an anti join on the
    distinct keys of ``big``, which merge map-side.  Without hot keys this is the
    plain left join.
    """
    keys = list(keys)
    table = _hot_table(hot, keys)
    if table is None:
        return small.join(big, keys, "left")
    matched = _sliced_join(big, small, keys, table, "inner")
    unmatched = small.join(big.select(*keys).distinct(), keys, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)
