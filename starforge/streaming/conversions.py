"""Campaign links matched with order headers while both stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.functions.dates import instant_wall_clock, utc_instant
from starforge.plans.orders import order_campaign_links
from starforge.schemas import FEEDS
from starforge.streaming.common import read_stream, run

#: How much later than others of its stream a row may arrive.
LATENESS = "1 hour"
_LINK = ["order_id", "campaign_id", "availed", "link_time"]
_SCHEMA = ("order_id string, campaign_id string, availed bigint, link_time timestamp_ntz, user_id string, "
           "loaded_at timestamp_ntz")


def _links(feed: DataFrame) -> DataFrame:
    return order_campaign_links(feed).withColumnRenamed("transaction_date", "link_time").select(*_LINK)


def stream_conversions(spark: SparkSession, links: str, headers: str, output: str, checkpoint: str,
                       files_per_batch: int | None = None, hours: int = 24) -> StreamingQuery:
    """Appends to the Parquet table at ``output`` each pair of a campaign link and a header of the
    same order that was loaded within ``hours`` after the link, and each link (user_id and
    loaded_at NULL) once no header can match it any more.

    ``links`` and ``headers`` are landing folders whose files arrive in time order.  Watermarks on
    both streams let Spark forget links and headers that can't match any more.  A restart with
    the same ``checkpoint`` goes on where the last run stopped.
    """
    left = _links(read_stream(spark, links, FEEDS["campaign_links"], files_per_batch))
    left = left.withColumn("_linked", utc_instant("link_time")).withWatermark("_linked", LATENESS)
    right = read_stream(spark, headers, FEEDS["order_headers"], files_per_batch).select(
        F.col("order_id").alias("_order"), "user_id", utc_instant("loaded_at").alias("_loaded"))
    within = F.expr(f"order_id = _order AND _loaded >= _linked AND _loaded <= _linked + INTERVAL {hours} HOURS")
    joined = left.join(right.withWatermark("_loaded", LATENESS), within, "left_outer").select(
        *_LINK, "user_id", instant_wall_clock("_loaded").alias("loaded_at"))
    return run(joined.writeStream.format("parquet").option("checkpointLocation", checkpoint)
               .outputMode("append").trigger(availableNow=True).start(output))


def conversions_result(spark: SparkSession, links: str, output: str) -> DataFrame:
    """All rows written by ``stream_conversions``, and the links still waiting for a header as
    unmatched: the result once both streams have ended."""
    written = spark.read.schema(_SCHEMA).parquet(output)
    known = written.select(*(F.col(c).alias(f"_{c}") for c in _LINK)).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in _LINK]
    waiting = _links(spark.read.schema(FEEDS["campaign_links"]).parquet(links)).join(known, same, "left_anti")
    return written.unionByName(waiting, allowMissingColumns=True)
