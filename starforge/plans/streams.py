"""Runnable streaming jobs over a feed folder.

The feed's table file is the stream's landing area (a glob matching only that feed),
progress and results go to a fresh folder below the session's checkpoint root, and
the job returns the result table once the available input has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.plans.warehouse import Warehouse
from starforge.session import scratch_folder
from starforge.sources.feeds import FeedSet
from starforge.streaming import conversions as C
from starforge.streaming import headers as H
from starforge.streaming import orders as O
from starforge.streaming.common import stage_once


def feed_stream_source(feed_dir: str, name: str) -> str:
    """A glob that matches exactly the feed's file (or folder) inside ``feed_dir``."""
    return f"{feed_dir.rstrip('/')}/{name}.parque[t]"


def order_headers_stream(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Headers ingested by the streaming job, read back from its Parquet table."""
    root = scratch_folder(spark, "headers-stream")
    H.stream_order_headers(spark, feed_stream_source(feed_dir, "order_headers"),
                           f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def hourly_load_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per load hour: rows, orders and late rows, from the streaming job's log."""
    root = scratch_folder(spark, "load-counts")
    H.stream_hourly_load_counts(spark, feed_stream_source(feed_dir, "order_headers"),
                                f"{root}/out", f"{root}/checkpoint")
    return H.hourly_load_counts_result(spark, f"{root}/out")


def weekly_orders_with_watermark(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Weekly order counts with one micro-batch per load hour and a seven-day
    watermark, evaluated in one pass over the header table."""
    return H.weekly_orders_with_watermark(FeedSet(spark, feed_dir)["order_headers"])


def transaction_fact_stream(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Fact rows appended by the streaming job as lines arrive."""
    root = scratch_folder(spark, "fact-stream")
    w = Warehouse(spark, feed_dir)
    static = {name: stage_once(getattr(w, name), f"{root}/static/{name}") for name in (
        "product_dimension", "order_assignments", "order_headers_clean", "order_campaign_links")}
    O.stream_transaction_fact(spark, feed_stream_source(feed_dir, "line_feed"), f"{root}/out",
                              f"{root}/checkpoint", static["product_dimension"],
                              static["order_assignments"], static["order_headers_clean"],
                              static["order_campaign_links"])
    return spark.read.parquet(f"{root}/out")


def order_dimension_stream(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The order dimension maintained by the streaming job as headers arrive."""
    root = scratch_folder(spark, "order-dim-stream")
    w = Warehouse(spark, feed_dir)
    O.stream_order_dimension(spark, feed_stream_source(feed_dir, "order_headers"),
                             f"{root}/out", f"{root}/checkpoint", w.order_delays_clean,
                             w.order_campaign_links, w.order_lines_clean)
    return O.order_dimension_result(spark, f"{root}/out")


def campaign_conversions_stream(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Campaign links with the headers loaded within a day after them, or without."""
    root = scratch_folder(spark, "conversions-stream")
    links, headers = (feed_stream_source(feed_dir, name) for name in ("campaign_links", "order_headers"))
    C.stream_conversions(spark, links, headers, f"{root}/out", f"{root}/checkpoint")
    return C.conversions_result(spark, links, f"{root}/out")
