"""Streaming ingestion of order headers and the load reports over the header stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starforge import functions as X
from starforge.plans.audits import late_header_rows
from starforge.plans.orders import order_headers_clean
from starforge.schemas import FEEDS
from starforge.streaming.common import (BATCH, batch_log, read_log,
                                        read_stream, run)

HEADERS = FEEDS["order_headers"]


def stream_order_headers(spark: SparkSession, source: str, output: str, checkpoint: str,
                         files_per_batch: int | None = None) -> StreamingQuery:
    """Append parsed headers (as in ``order_headers_clean``) to the Parquet table at
    ``output`` as header files arrive; exactly once through the file sink's log."""
    stream = order_headers_clean(read_stream(spark, source, HEADERS, files_per_batch))
    return run(stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
               .outputMode("append").trigger(availableNow=True).start(output))


def stream_late_headers(spark: SparkSession, source: str, output: str, checkpoint: str,
                        files_per_batch: int | None = None, hours: int = 24) -> StreamingQuery:
    """Side output: append header rows delivered more than ``hours`` after their
    transaction time to the Parquet table at ``output``."""
    stream = late_header_rows(read_stream(spark, source, HEADERS, files_per_batch), hours)
    return run(stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
               .outputMode("append").trigger(availableNow=True).start(output))


LOAD_KEYS = ["loaded_at", "order_id"]
LOAD_STATE = T.StructType([T.StructField("loaded_at", T.TimestampNTZType()),
                           T.StructField("order_id", T.StringType()),
                           T.StructField("rows", T.LongType()),
                           T.StructField("late_rows", T.LongType())])


def _is_late() -> Column:
    """Delivered more than a day after the transaction time."""
    return (X.ntz_micros("loaded_at") - X.ntz_micros(X.parse_timestamp("transaction_date"))
            > F.lit(24 * 3600 * 1_000_000))


def stream_hourly_load_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                              files_per_batch: int | None = None) -> StreamingQuery:
    """Log the rows and late rows per (load hour, order) of every micro-batch.

    No state is kept between batches, so load hours may arrive in any order and none is ever
    closed; ``hourly_load_counts_result`` sums the log into the per-hour report.
    """
    log = batch_log(output)

    def write(batch: DataFrame, batch_id: int) -> None:
        log(batch.groupBy(*LOAD_KEYS).agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(_is_late(), 1).otherwise(0)).cast("bigint").alias("late_rows")), batch_id)

    stream = read_stream(spark, source, HEADERS, files_per_batch)
    return run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())


def hourly_load_counts_result(spark: SparkSession, output: str) -> DataFrame:
    """Per load hour: rows, distinct orders and late rows, from the batch log."""
    per_order = read_log(spark, output, LOAD_STATE).groupBy(*LOAD_KEYS).agg(
        F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows"))
    return per_order.groupBy("loaded_at").agg(F.sum("rows").cast("bigint").alias("rows"),
                                              F.count(F.lit(1)).alias("orders"),
                                              F.sum("late_rows").cast("bigint").alias("late_rows"))


def hourly_load_counts(headers: DataFrame) -> DataFrame:
    """The same report computed over the whole header table at once."""
    return headers.groupBy("loaded_at").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders"),
        F.sum(F.when(_is_late(), 1).otherwise(0)).cast("bigint").alias("late_rows"))


WEEK_COUNTS = T.StructType([T.StructField("week_start", T.TimestampNTZType()),
                            T.StructField("order_id", T.StringType()),
                            T.StructField("rows", T.LongType())])
BATCH_MARKS = T.StructType([T.StructField("max_event_time", T.TimestampNTZType())])


def stream_weekly_orders(spark: SparkSession, source: str, output: str, checkpoint: str,
                         files_per_batch: int | None = None,
                         watermark_days: int = 7) -> StreamingQuery:
    """Event-time weekly counts (weeks start Monday 00:00) over the header stream.

    Before each micro-batch the watermark is the largest event time of all earlier
    batches minus ``watermark_days``; rows whose week ends at or before it are
    dropped.  Spark only promises to keep rows within a watermark, not to drop the
    later ones, so the rule is applied explicitly: every batch stores its largest
    event time (one row) and its per (week, order) row counts under its batch id.
    ``weekly_orders_result`` folds the counts into the report.
    """
    marks_dir, counts_dir = f"{output}/marks", f"{output}/counts"

    def process(batch: DataFrame, batch_id: int) -> None:
        timed = batch.withColumn("ts", X.parse_timestamp("transaction_date"))
        earlier = read_log(spark, marks_dir, BATCH_MARKS).where(F.col(BATCH) < batch_id)
        mark = earlier.agg(F.max("max_event_time")).first()[0]
        kept = timed.where(F.col("ts").isNotNull()).withColumn("week_start", X.week_start("ts"))
        if mark is not None:
            limit = F.lit(mark) - F.expr(f"INTERVAL {watermark_days} DAYS")
            kept = kept.where(F.col("week_start") + F.expr("INTERVAL 7 DAYS") > limit)
        (kept.groupBy("week_start", "order_id").agg(F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").parquet(f"{counts_dir}/{BATCH}={batch_id}"))
        (timed.agg(F.max("ts").alias("max_event_time"))
         .write.mode("overwrite").parquet(f"{marks_dir}/{BATCH}={batch_id}"))

    stream = read_stream(spark, source, HEADERS, files_per_batch)
    return run(stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())


def weekly_orders_result(spark: SparkSession, output: str) -> DataFrame:
    """Per week: kept rows and distinct orders, from the per-batch counts."""
    counts = read_log(spark, f"{output}/counts", WEEK_COUNTS)
    return counts.groupBy("week_start").agg(F.sum("rows").cast("bigint").alias("rows"),
                                            F.count_distinct("order_id").alias("orders"))


def weekly_orders_with_watermark(headers: DataFrame, watermark_days: int = 7) -> DataFrame:
    """The weekly report as the stream computes it when every load hour (equal
    ``loaded_at``) is one micro-batch, evaluated over the whole table at once.

    Per load hour the largest event time is aggregated (one row per hour), a running
    maximum over the earlier hours gives each hour's watermark, and a row is kept
    when its week ends after that watermark.  Only the per-hour table is ordered in
    one task; it grows with the covered time span, not with the rows.
    """
    timed = (headers.withColumn("ts", X.parse_timestamp("transaction_date"))
             .where(F.col("ts").isNotNull())
             .withColumn("week_start", X.week_start("ts")))
    per_hour = headers.withColumn("ts", X.parse_timestamp("transaction_date")).groupBy(
        "loaded_at").agg(F.max("ts").alias("hour_max"))
    earlier = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_hour.select("loaded_at", (F.max("hour_max").over(earlier)
                                          - F.expr(f"INTERVAL {watermark_days} DAYS"))
                            .alias("watermark"))
    kept = (timed.join(F.broadcast(marks), "loaded_at", "left")
            .where(F.col("watermark").isNull()
                   | (F.col("week_start") + F.expr("INTERVAL 7 DAYS") > F.col("watermark"))))
    return kept.groupBy("week_start").agg(F.count(F.lit(1)).alias("rows"),
                                          F.count_distinct("order_id").alias("orders"))
