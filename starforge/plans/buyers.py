"""Who buys and why: active buyers of any period, and the campaign before each order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import ntz_micros
from starforge.operators.asof import last_value_before

#: 2^14 registers estimate distinct users with a standard error of 0.8 percent.
SKETCH_SIZE = 14
_DAY_MICROS = 24 * 3600 * 1_000_000


def store_daily_buyers(headers: DataFrame, path: str) -> DataFrame:
    """Writes one sketch of its distinct buyers per day with orders (day, buyers) to ``path``.

    Sketches merge, so this table answers every period without the orders; it has at most 16 KB
    a day, however many orders there are.
    """
    dated = headers.where(F.col("USER_ID").isNotNull() & F.col("TRANSACTION_DATE").isNotNull())
    (dated.groupBy(F.to_date("TRANSACTION_DATE").alias("day"))
     .agg(F.hll_sketch_agg("USER_ID", F.lit(SKETCH_SIZE)).alias("buyers")).write.parquet(path))
    return headers.sparkSession.read.schema("day date, buyers binary").parquet(path)


def buyers_between(daily: DataFrame, spans: DataFrame) -> DataFrame:
    """Estimated distinct buyers of each span of days (first_day, last_day, both included, and any
    other columns) from the stored sketches alone; 0 for spans without orders."""
    keys = [F.col(f"`{c}`") for c in spans.columns]
    days = spans.distinct().withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    merged = days.join(daily, "day", "left").groupBy(*keys).agg(F.hll_union_agg("buyers").alias("_buyers"))
    return merged.withColumn("buyers", F.hll_sketch_estimate("_buyers").cast("double")).drop("_buyers")


def active_buyers(daily: DataFrame) -> DataFrame:
    """Per calendar day from the first to the last with orders: distinct buyers on that day, and
    in the 7 and 30 days that end with it."""
    range_ = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    calendar = range_.select(F.explode(F.sequence("first", "last")).alias("last_day"))
    lengths = {"day_buyers": 1, "week_buyers": 7, "month_buyers": 30}
    spans = calendar.withColumn("days", F.explode(F.array(*[F.lit(n) for n in lengths.values()]))).select(
        F.date_sub("last_day", F.col("days") - 1).alias("first_day"), "last_day", "days")
    counted = buyers_between(daily, spans)
    return counted.groupBy(F.col("last_day").alias("day")).agg(
        *(F.max(F.when(F.col("days") == n, F.col("buyers"))).alias(name) for name, n in lengths.items()))


def buying_times(headers: DataFrame) -> DataFrame:
    """Each order's user and time: those of its header that has both; of several the earliest,
    then the smallest user id."""
    whole = headers.where(F.col("USER_ID").isNotNull() & F.col("TRANSACTION_DATE").isNotNull())
    first = whole.groupBy("ORDER_ID").agg(F.min(F.struct("TRANSACTION_DATE", "USER_ID")).alias("h"))
    return first.select("ORDER_ID", "h.USER_ID", F.col("h.TRANSACTION_DATE").alias("ORDER_TIME"))


def last_campaign_before_order(headers: DataFrame, links: DataFrame) -> DataFrame:
    """For every order with a user and a time, the campaign that the same user availed last before
    it, and the whole days since; both NULL if there was none.  The order's own campaign never
    counts."""
    availed = (links.where("availed = 1").groupBy(F.col("order_id").alias("ORDER_ID"))
               .agg(F.min("campaign_id").alias("_campaign")))
    orders = buying_times(headers).join(availed, "ORDER_ID", "left")
    since = ntz_micros("ORDER_TIME") - ntz_micros("last.time")
    return last_value_before(orders, "USER_ID", "ORDER_TIME", "_campaign").select(
        "ORDER_ID", "USER_ID", "ORDER_TIME", F.col("last.value").alias("CAMPAIGN_ID"),
        F.floor(since / _DAY_MICROS).cast("long").alias("days_since"))
