"""The warehouse as a whole: every table built from one feed directory.

``Warehouse`` wires the builders together so that each upstream table is defined
once and shared by the tables that read it (the product dimension by the lines, the
lines by the fact and the order dimension).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.skew import hot_keys
from starforge.plans import dimensions as dims
from starforge.plans import orders, users
from starforge.sources.feeds import FeedSet


class Warehouse:
    """Lazy table definitions over the feeds of ``feed_dir``."""

    def __init__(self, spark: SparkSession, feed_dir: str):
        self.spark = spark
        self.feeds = FeedSet(spark, feed_dir)

    @cached_property
    def campaign_dimension(self) -> DataFrame:
        return dims.campaign_dimension(self.feeds["campaigns"])

    @cached_property
    def product_dimension(self) -> DataFrame:
        return dims.product_dimension(self.feeds["products"])

    @cached_property
    def staff_dimension(self) -> DataFrame:
        return dims.staff_dimension(self.feeds["staff"])

    @cached_property
    def merchant_dimension(self) -> DataFrame:
        return dims.merchant_dimension(self.feeds["merchants"], self.feeds["order_merchants"])

    @cached_property
    def user_profiles_clean(self) -> DataFrame:
        return users.user_profiles_clean(self.feeds["user_profiles"])

    @cached_property
    def user_cards_clean(self) -> DataFrame:
        return users.user_cards_clean(self.feeds["user_cards"])

    @cached_property
    def user_jobs_clean(self) -> DataFrame:
        return users.user_jobs_clean(self.feeds["user_jobs"])

    @cached_property
    def user_dimension(self) -> DataFrame:
        return users.user_dimension(self.user_profiles_clean, self.user_cards_clean,
                                    self.user_jobs_clean)

    @cached_property
    def order_lines_clean(self) -> DataFrame:
        return orders.order_lines_clean(self.feeds["line_feed"], self.product_dimension)

    @cached_property
    def order_headers_clean(self) -> DataFrame:
        return orders.order_headers_clean(self.feeds["order_headers"])

    @cached_property
    def order_campaign_links(self) -> DataFrame:
        return orders.order_campaign_links(self.feeds["campaign_links"])

    @cached_property
    def order_delays_clean(self) -> DataFrame:
        return orders.order_delays_clean(self.feeds["order_delays"])

    @cached_property
    def order_assignments(self) -> DataFrame:
        return orders.order_assignments(self.feeds["order_merchants"])

    @cached_property
    def hot_header_orders(self) -> DataFrame:
        """Orders estimated to hold a large share of the header and delay feeds."""
        ids = (self.feeds["order_headers"].select(F.col("order_id").alias("ORDER_ID"))
               .unionByName(self.feeds["order_delays"]
                            .select(F.col("order_id").alias("ORDER_ID"))))
        return hot_keys(ids, ["ORDER_ID"])

    @cached_property
    def order_dimension(self) -> DataFrame:
        return orders.order_dimension(self.order_headers_clean, self.order_delays_clean,
                                      self.order_campaign_links, self.order_lines_clean,
                                      self.hot_header_orders)

    @cached_property
    def hot_orders(self) -> DataFrame:
        """Orders estimated to hold a large share of the line feed (from a sample of
        its order ids, so the clean lines are not computed twice)."""
        ids = self.feeds["line_feed"].select(F.col("order_id").alias("ORDER_ID"))
        return hot_keys(ids, ["ORDER_ID"])

    @cached_property
    def transaction_fact(self) -> DataFrame:
        return orders.transaction_fact(self.order_lines_clean, self.order_assignments,
                                       self.order_headers_clean, self.order_campaign_links,
                                       self.hot_orders)

    @cached_property
    def dated_transaction_fact(self) -> DataFrame:
        return orders.dated_transaction_fact(self.order_lines_clean, self.order_assignments,
                                             self.order_headers_clean,
                                             self.order_campaign_links, self.hot_orders)

    def star_tables(self) -> dict[str, DataFrame]:
        """The seven published tables, upstream ones first."""
        return {
            "campaign_dimension": self.campaign_dimension,
            "product_dimension": self.product_dimension,
            "staff_dimension": self.staff_dimension,
            "merchant_dimension": self.merchant_dimension,
            "user_dimension": self.user_dimension,
            "order_dimension": self.order_dimension,
            "transaction_fact": self.transaction_fact,
        }
