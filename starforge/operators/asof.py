"""As-of join: the last value a key had before each row's time.

A key's rows are split by day, so that one with very many rows is worked on in many tasks.
Every day starts with the last value of the days before it, which comes from a table with one
row per key and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_value_before(rows: DataFrame, key: str, time: str, value: str, name: str = "last") -> DataFrame:
    """Adds ``name``: a struct (time, value) of the latest row of the same ``key`` that has a
    ``value`` and a strictly earlier ``time``, or NULL.  Of several values at that time the smallest
    counts.  ``rows`` need a time."""
    day = F.to_date(F.col(time))
    moments = (rows.where(F.col(value).isNotNull()).groupBy(key, time).agg(F.min(value).alias("value"))
               .select(key, time, F.struct(F.col(time).alias("time"), "value").alias("_moment")))
    days = (rows.select(key, day.alias("_day")).distinct()
            .join(moments.groupBy(key, day.alias("_day")).agg(F.max("_moment").alias("_moment")), [key, "_day"], "left"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(key, "_day", F.last("_moment", ignorenulls=True).over(earlier).alias("_moment"))

    # On a day the carried value comes first; at one time, rows come before the values set then.
    events = (rows.withColumns({"_day": day, "_kind": F.lit(1)})
              .unionByName(moments.withColumns({"_day": day, "_kind": F.lit(2)}), allowMissingColumns=True)
              .unionByName(carried.where("_moment IS NOT NULL").withColumn("_kind", F.lit(0)), allowMissingColumns=True))
    so_far = Window.partitionBy(key, "_day").orderBy(F.col(time).asc_nulls_first(), "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (events.withColumn(name, F.last("_moment", ignorenulls=True).over(so_far)).where("_kind = 1")
            .select(*rows.columns, name))
