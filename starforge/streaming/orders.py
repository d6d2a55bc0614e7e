"""Streaming versions of the transaction fact and the order dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starforge.plans import orders
from starforge.schemas import FEEDS, TABLES
from starforge.streaming.common import BATCH, path_exists, read_log, read_stream, run


def stream_transaction_fact(spark: SparkSession, source: str, output: str, checkpoint: str,
                            product_dim: DataFrame, assignments: DataFrame,
                            headers: DataFrame, links: DataFrame,
                            files_per_batch: int | None = None) -> StreamingQuery:
    """Maintain the transaction fact while order lines stream in.

    Lines are resolved against the (static) product dimension, deduplicated against
    every line seen before -- Spark keeps the seen lines in its state store, so a
    line repeated in a later batch still merges -- and joined to the static
    assignments, headers and links (pass staged tables, so that each micro-batch
    reads them instead of recomputing them).  New fact rows are appended exactly once.
    """
    lines = read_stream(spark, source, FEEDS["line_feed"], files_per_batch)
    clean = orders.resolve_lines(lines, product_dim).dropDuplicates(orders.LINE_COLUMNS)
    fact = orders.transaction_fact(clean, assignments, headers, links)
    return run(fact.writeStream.format("parquet").option("checkpointLocation", checkpoint)
               .outputMode("append").trigger(availableNow=True).start(output))


ROWS = "rows"
TOUCHED = "touched"
BUCKET = "bucket"

HEADER_ROWS = T.StructType([T.StructField("ORDER_ID", T.StringType()),
                            T.StructField("USER_ID", T.StringType()),
                            T.StructField("ESTIMATED_ARRIVAL", T.StringType()),
                            T.StructField("TRANSACTION_DATE", T.TimestampNTZType())])


def order_bucket(buckets: int):
    """Hash bucket of the order id, used to prune the staged tables per batch."""
    return F.pmod(F.xxhash64("ORDER_ID"), F.lit(buckets)).cast("int")


def stream_order_dimension(spark: SparkSession, source: str, output: str, checkpoint: str,
                           delays: DataFrame, links: DataFrame, lines: DataFrame,
                           files_per_batch: int | None = None,
                           buckets: int = 64) -> StreamingQuery:
    """Maintain the order dimension as headers stream in; other feeds are static.

    The static side -- each line order's campaign flag and the delays -- is staged
    once, bucketed by order id.  Each micro-batch appends its parsed headers to
    ``output/headers`` (bucketed too), recomputes the rows of the orders it touches
    from the headers received so far, reading only the touched buckets, and stores
    them with the touched order ids under its batch id.  The first batch computes
    every order, so orders whose header never arrives are present with NULL dates
    from the start.  ``order_dimension_result`` reads, per order, the rows of the
    newest batch that touched it, so rows replaced by a late header are gone.
    """
    static, headers_dir = f"{output}/static", f"{output}/headers"
    if not path_exists(spark, f"{static}/_COMPLETE"):
        (orders.order_flags(links, lines).withColumn(BUCKET, order_bucket(buckets))
         .write.mode("overwrite").partitionBy(BUCKET).parquet(f"{static}/flags"))
        (delays.select(F.col("order_id").alias("ORDER_ID"), "delay_in_days")
         .withColumn(BUCKET, order_bucket(buckets))
         .write.mode("overwrite").partitionBy(BUCKET).parquet(f"{static}/delays"))
        spark.createDataFrame([(buckets,)], "buckets int").write.mode("overwrite").parquet(
            f"{static}/_COMPLETE")
    flag_schema = T.StructType([T.StructField("ORDER_ID", T.StringType()),
                                T.StructField("ORDER_AVAILED", T.StringType()),
                                T.StructField(BUCKET, T.IntegerType())])
    delay_schema = T.StructType([T.StructField("ORDER_ID", T.StringType()),
                                 T.StructField("delay_in_days", T.LongType()),
                                 T.StructField(BUCKET, T.IntegerType())])
    header_schema = T.StructType(HEADER_ROWS.fields + [T.StructField(BATCH, T.LongType()),
                                                       T.StructField(BUCKET, T.IntegerType())])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        parsed = orders.order_headers_clean(batch).withColumn(BUCKET, order_bucket(buckets))
        parsed.write.mode("overwrite").partitionBy(BUCKET).parquet(
            f"{headers_dir}/{BATCH}={batch_id}")
        flags = spark.read.schema(flag_schema).parquet(f"{static}/flags")
        waits = spark.read.schema(delay_schema).parquet(f"{static}/delays")
        seen = (spark.read.schema(header_schema).parquet(headers_dir)
                .where(F.col(BATCH) <= batch_id))
        if batch_id == 0:
            touched = None
            rows = orders.order_rows(flags, seen, waits.withColumnRenamed("ORDER_ID", "order_id"))
        else:
            touched = parsed.select("ORDER_ID").distinct()
            hit = [r[0] for r in parsed.select(BUCKET).distinct().collect()]
            def only(df):
                return df.where(F.col(BUCKET).isin(hit)).join(touched, "ORDER_ID", "left_semi")
            rows = orders.order_rows(only(flags), only(seen),
                                     only(waits).withColumnRenamed("ORDER_ID", "order_id"))
        rows.write.mode("overwrite").parquet(f"{output}/{ROWS}/{BATCH}={batch_id}")
        if touched is not None:
            touched.write.mode("overwrite").parquet(f"{output}/{TOUCHED}/{BATCH}={batch_id}")

    stream = read_stream(spark, source, FEEDS["order_headers"], files_per_batch)
    return run(stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())


def order_dimension_result(spark: SparkSession, output: str) -> DataFrame:
    """The current order dimension: per order, the rows of the newest batch that
    touched it (batch 0 touched every order)."""
    rows = read_log(spark, f"{output}/{ROWS}", TABLES["order_dimension"])
    touched = read_log(spark, f"{output}/{TOUCHED}",
                       T.StructType([T.StructField("ORDER_ID", T.StringType())]))
    newest = touched.groupBy("ORDER_ID").agg(F.max(BATCH).alias("_newest"))
    current = (rows.join(newest, "ORDER_ID", "left")
               .where(F.col(BATCH) == F.coalesce(F.col("_newest"), F.lit(0))))
    return current.drop("_newest", BATCH)
