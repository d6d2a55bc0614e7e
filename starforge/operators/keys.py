"""Key repair: bumping repeated product ids and re-keying repeated user ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.ids import bump_last_five, extract_digits, replace_suffix
from starforge.lookups import FREE_ID_HIGH, FREE_ID_LOW
from starforge.operators.dedup import first_order_per_key
from starforge.operators.positions import with_dense_position

_BROADCAST_POOL_LIMIT = 10_000_000


def bump_duplicate_ids(df: DataFrame, column: str, order: str) -> DataFrame:
    """The first row (in ``order``) of each id keeps it; every later row gets its last
    five characters replaced by that number plus one, zero-padded to five.

    Three equal ids therefore leave two equal ids; the result is not promised to be
    unique, which ``key_uniqueness`` reports.
    """
    flagged = first_order_per_key(df, [column], order)
    new = F.when(F.col(order) > F.col("_first"), bump_last_five(column)).otherwise(F.col(column))
    return flagged.withColumn(column, new).drop("_first")


def used_numbers(df: DataFrame, column: str, low: int = FREE_ID_LOW,
                 high: int = FREE_ID_HIGH) -> DataFrame:
    """Numbers of the pool that some id uses: its first digit run, compared as text.

    ``USER0012345`` uses ``0012345``, which equals no pool number's text.  At most
    ``high - low + 1`` distinct values survive the filter.
    """
    run = extract_digits(column)
    as_number = F.when(run.rlike("^[1-9][0-9]*$") & (F.length(run) <= len(str(high))),
                       run.cast("long"))
    return (df.select(as_number.alias("number"))
            .where(F.col("number").between(low, high)).distinct())


def unused_ids(df: DataFrame, column: str, low: int = FREE_ID_LOW,
               high: int = FREE_ID_HIGH) -> DataFrame:
    """Pool numbers ``low..high`` that no id in ``df`` uses (see ``used_numbers``)."""
    spark = df.sparkSession
    pool = spark.range(low, high + 1).withColumnRenamed("id", "number")
    used = used_numbers(df, column, low, high)
    if high - low + 1 <= _BROADCAST_POOL_LIMIT:
        used = F.broadcast(used)
    return pool.join(used, "number", "left_anti")


def rekey_assignments(df: DataFrame, column: str, order: str, low: int = FREE_ID_LOW,
                      high: int = FREE_ID_HIGH) -> DataFrame:
    """Rows that must change id, with the id they get.

    A row is a repeat when a row with a smaller ``order`` has the same id (exact
    text).  The k-th repeat in ``order`` gets its last characters replaced by the
    k-th smallest free number.  Running out of free numbers fails the job.
    Columns: ``order``, ``old_id``, ``new_id``.
    """
    firsts = first_order_per_key(df.select(column, order), [column], order)
    repeats = firsts.where(F.col(order) > F.col("_first")).select(order, column)
    ranked_repeats = with_dense_position(repeats, order, "_k")
    ranked_pool = with_dense_position(unused_ids(df, column, low, high), "number", "_k")
    paired = ranked_repeats.join(ranked_pool, "_k", "left")
    number = F.coalesce(F.col("number"), F.raise_error(F.lit(
        f"not enough free numbers between {low} and {high} to re-key repeated ids"
    )).cast("long"))
    return paired.select(order, F.col(column).alias("old_id"),
                         replace_suffix(column, number.cast("string")).alias("new_id"))


def reassign_duplicate_ids(df: DataFrame, column: str, order: str, low: int = FREE_ID_LOW,
                           high: int = FREE_ID_HIGH) -> DataFrame:
    """Give every repeated id an unused number, keeping first occurrences.

    Only the repeats travel: their (order, new id) pairs -- never more than the pool
    size, or the job fails -- are broadcast back to the feed.
    """
    changes = rekey_assignments(df, column, order, low, high).select(order, "new_id")
    if high - low + 1 <= _BROADCAST_POOL_LIMIT:
        changes = F.broadcast(changes)
    out = df.join(changes, order, "left")
    return (out.withColumn(column, F.coalesce(F.col("new_id"), F.col(column)))
            .drop("new_id").select(*df.columns))
