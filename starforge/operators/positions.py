"""Dense row positions without a global sort window.

Positions that carry meaning (file order, export order) are numbered 0..n-1 in two
distributed steps: every block of keys (or input split) numbers its own rows, then a table
with one row per block is prefix-summed and joined back as offsets.
Only that small table is ever ordered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Key values per block when rows are numbered by a whole-number key.
POSITION_BLOCK = 100_000


def _offsets(counts: DataFrame, order: Sequence[str], count_col: str) -> DataFrame:
    """Exclusive prefix sum of ``count_col`` over a small table ordered by ``order``."""
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_offset", F.coalesce(F.sum(count_col).over(before), F.lit(0)))


def with_dense_position(df: DataFrame, order: str, name: str = "row_position",
                        block: int = POSITION_BLOCK) -> DataFrame:
    """Add ``name`` = 0..n-1 following the whole-number column ``order``, without repeats.

    Rows are numbered within fixed blocks of ``block`` key values, and the blocks' row
    counts (one row per block) give the offsets.  A row's block depends on its key alone, so
    counts and numbers agree however Spark partitions either of them.
    """
    placed = df.withColumn("_block", F.expr(f"`{order}` div {int(block)}L"))
    offsets = _offsets(placed.groupBy("_block").agg(F.count(F.lit(1)).alias("_n")),
                       ["_block"], "_n").select("_block", "_offset")
    within = F.row_number().over(Window.partitionBy("_block").orderBy(order)) - 1
    return (placed.withColumn("_local", within).join(offsets, "_block")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_block", "_local", "_offset"))


def with_split_position(df: DataFrame, name: str = "row_position",
                        split_keys: Sequence[str] = ("_shard", "_file", "_block"),
                        within: str = "_pos") -> DataFrame:
    """Add a dense position from scan order.

    ``split_keys`` identify an input split in the order the splits are read (shard
    number, file path, start of the block in the file) and ``within`` increases with
    the row's place inside its split (a Parquet row index or a monotonically
    increasing id taken straight after the scan).  One row per split is aggregated,
    prefix-summed and broadcast: the bound is the number of input splits, not rows.
    """
    keys = list(split_keys)
    splits = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(within).alias("_start"))
    offsets = _offsets(splits, keys, "_n").select(*keys, "_start", "_offset")
    out = df.join(F.broadcast(offsets), keys)
    pos = F.col("_offset") + F.col(within) - F.col("_start")
    return out.withColumn(name, pos).drop(*keys, within, "_start", "_offset")
