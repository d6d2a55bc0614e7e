"""The hourly full refresh of the star schema.

Shared intermediates (the product dimension, the clean lines, headers, links, delays
and assignments, the clean user feeds) are staged once as Parquet and read back, so
the fact and the order dimension do not recompute them and their lineage is cut.
The seven tables are then written in dependency order.  Every run has its own folder, and the
catalog's tables move to it together at the end, so a failed run leaves the previous tables whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.skew import hot_keys
from starforge.plans import audits, dimensions, orders, users
from starforge.plans.warehouse import Warehouse
from starforge.schemas import FEED_NAMES, STAR_TABLES, TABLES
from starforge.sinks import catalog_columns, publish_catalog, write_parquet
from starforge.sources.exports import Shard, land_exports

STAGED = ["product_dimension", "order_lines_clean", "order_headers_clean",
          "order_campaign_links", "order_delays_clean", "order_assignments",
          "user_profiles_clean", "user_cards_clean", "user_jobs_clean"]


def write_quality_outputs(spark: SparkSession, w: Warehouse, stage: str,
                          product_dim: DataFrame) -> None:
    """Side outputs next to the staged feeds: lines whose product matches no catalog
    name, header rows delivered more than a day late, and every raw row with a value that
    breaks its feed's documented format (with table, column and rule)."""
    write_parquet(orders.unmatched_order_lines(w.feeds["line_feed"], product_dim),
                  f"{stage}/unmatched_order_lines")
    write_parquet(audits.late_header_rows(w.feeds["order_headers"]), f"{stage}/late_header_rows")
    write_parquet(audits.format_violations({n: w.feeds[n] for n in FEED_NAMES}),
                  f"{stage}/format_quarantine")


def refresh_warehouse(spark: SparkSession, feed_dir: str, output_root: str,
                      database: str | None = None, quality: bool = True) -> dict[str, str]:
    """Rebuild all seven tables in a new folder below ``output_root`` and return their paths.

    ``sales_wide_table`` is written beside them.  With ``database`` the tables are published there.
    With ``quality`` the quarantine side outputs are written beside the staged feeds.  Folders of
    earlier runs stay until their owner removes them.
    """
    w = Warehouse(spark, feed_dir)
    started = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    root = f"{output_root.rstrip('/')}/run-{started}-{uuid.uuid4().hex[:8]}"
    stage = f"{root}/_staging"
    for name in STAGED:
        write_parquet(getattr(w, name), f"{stage}/{name}")
    read = {name: spark.read.parquet(f"{stage}/{name}") for name in STAGED}
    if quality:
        write_quality_outputs(spark, w, stage, read["product_dimension"])

    tables: dict[str, DataFrame] = {
        "campaign_dimension": w.campaign_dimension,
        "product_dimension": read["product_dimension"],
        "staff_dimension": w.staff_dimension,
        "merchant_dimension": dimensions.merchant_dimension(w.feeds["merchants"],
                                                            w.feeds["order_merchants"]),
        "user_dimension": users.user_dimension(read["user_profiles_clean"],
                                               read["user_cards_clean"],
                                               read["user_jobs_clean"]),
        "order_dimension": orders.order_dimension(read["order_headers_clean"],
                                                  read["order_delays_clean"],
                                                  read["order_campaign_links"],
                                                  read["order_lines_clean"],
                                                  hot_keys(read["order_headers_clean"]
                                                           .select("ORDER_ID").unionByName(
                                                               read["order_delays_clean"]
                                                               .select(F.col("order_id")
                                                                       .alias("ORDER_ID"))),
                                                           ["ORDER_ID"])),
        "transaction_fact": orders.transaction_fact(read["order_lines_clean"],
                                                    read["order_assignments"],
                                                    read["order_headers_clean"],
                                                    read["order_campaign_links"],
                                                    hot_keys(read["order_lines_clean"],
                                                             ["ORDER_ID"])),
    }
    paths = {}
    for name in STAR_TABLES:
        paths[name] = f"{root}/{name}"
        write_parquet(tables[name].to(TABLES[name]), paths[name])
    built = {name: spark.read.parquet(path) for name, path in paths.items()}
    write_parquet(orders.sales_wide_table(built["transaction_fact"], built["product_dimension"],
                                          built["merchant_dimension"], built["staff_dimension"]),
                  f"{root}/sales_wide_table")
    if database:
        for name, path in paths.items():
            publish_catalog(spark, path, database, name, TABLES[name])
    return paths


def refresh_from_exports(spark: SparkSession, exports: Mapping[str, Sequence[Shard]], output_root: str,
                         trusted: bool = False, database: str | None = None) -> dict[str, str]:
    """``refresh_warehouse`` from the departments' raw files (see ``land_exports``)."""
    feed_dir = f"{output_root.rstrip('/')}/feeds-{uuid.uuid4().hex[:8]}"
    land_exports(spark, exports, feed_dir, trusted)
    return refresh_warehouse(spark, feed_dir, output_root, database)


def table_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Row count of every published table, read back from its files."""
    rows = [(name, spark.read.parquet(path).count()) for name, path in paths.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def publish_catalog_tables(spark: SparkSession, feed_dir: str, output_root: str,
                           database: str = "warehouse") -> DataFrame:
    """Build and save the seven tables in ``database``; return their column types."""
    refresh_warehouse(spark, feed_dir, output_root, database)
    return catalog_columns(spark, database, list(STAR_TABLES))
