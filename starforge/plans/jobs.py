"""Runnable jobs: each takes a session and a feed directory and returns its result.

A feed directory holds one Parquet file (or folder) per raw feed, named after the
feed (``line_feed.parquet``, ``order_headers.parquet``, ...).  Jobs read what they
need with the declared schemas and return a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge import functions as X
from starforge.plans import audits, buyers, dimensions, linkage, merchants, orders, reports, sequences, users
from starforge.plans.warehouse import Warehouse
from starforge.schemas import FEED_NAMES
from starforge.session import scratch_folder
from starforge.sources.feeds import FeedSet


def campaign_dimension(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Campaign dimension with standardized discounts and the no-campaign member."""
    return Warehouse(spark, feed_dir).campaign_dimension


def product_dimension(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Product dimension: one row per title-cased name, repaired ids, text prices."""
    return Warehouse(spark, feed_dir).product_dimension


def staff_dimension(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Staff dimension: first row per staff id, standardized address and phone."""
    return Warehouse(spark, feed_dir).staff_dimension


def merchant_dimension(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Merchant dimension: repaired ids, merchants that have assigned orders."""
    return Warehouse(spark, feed_dir).merchant_dimension


def user_profiles_clean(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cleaned user profiles with repeated ids re-keyed."""
    return Warehouse(spark, feed_dir).user_profiles_clean


def user_cards_clean(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cleaned card feed with repeated ids re-keyed and padded card numbers."""
    return Warehouse(spark, feed_dir).user_cards_clean


def user_jobs_clean(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cleaned occupation feed with repeated ids re-keyed and student levels filled."""
    return Warehouse(spark, feed_dir).user_jobs_clean


def user_dimension(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Users present in all three cleaned user feeds."""
    return Warehouse(spark, feed_dir).user_dimension


def order_lines_clean(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Order lines resolved against the product dimension, repeats merged."""
    return Warehouse(spark, feed_dir).order_lines_clean


def order_headers_clean(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Order headers with parsed transaction dates."""
    return Warehouse(spark, feed_dir).order_headers_clean


def order_campaign_links(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Campaign links with parsed dates."""
    return Warehouse(spark, feed_dir).order_campaign_links


def order_delays_clean(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Delivery delays as staged for the order dimension."""
    return Warehouse(spark, feed_dir).order_delays_clean


def order_assignments(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Distinct order-to-merchant-and-staff rows with repaired merchant ids."""
    return Warehouse(spark, feed_dir).order_assignments


def order_dimension(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Order dimension: headers with delays, campaign-use flag per order."""
    return Warehouse(spark, feed_dir).order_dimension


def transaction_fact(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Transaction fact: clean lines with merchant, staff, user and campaign keys."""
    return Warehouse(spark, feed_dir).transaction_fact


def sales_wide_table(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Fact rows with product type, merchant name and country, staff name."""
    w = Warehouse(spark, feed_dir)
    return orders.sales_wide_table(w.transaction_fact, w.product_dimension,
                                   w.merchant_dimension, w.staff_dimension)


def product_id_bumps(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Catalog rows whose repeated product id was replaced."""
    return dimensions.product_id_bumps(FeedSet(spark, feed_dir)["products"])


def merchants_without_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Merchants left out of the dimension because no assignment names them."""
    f = FeedSet(spark, feed_dir)
    return dimensions.merchants_without_orders(f["merchants"], f["order_merchants"])


def unused_user_numbers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Free replacement numbers for repeated user ids."""
    return users.unused_user_numbers(FeedSet(spark, feed_dir)["user_profiles"])


def user_rekey_map(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Which rows of each user feed got a new id, and which."""
    f = FeedSet(spark, feed_dir)
    return users.user_rekey_map({n: f[n] for n in ("user_profiles", "user_cards", "user_jobs")})


def user_join_losses(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cleaned profiles missing from the user dimension, and why."""
    w = Warehouse(spark, feed_dir)
    return users.user_join_losses(w.user_profiles_clean, w.user_cards_clean, w.user_jobs_clean)


def unmatched_order_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw lines whose product name matches no catalog product."""
    w = Warehouse(spark, feed_dir)
    return orders.unmatched_order_lines(w.feeds["line_feed"], w.product_dimension)


def weekly_product_type_totals(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Weekly sales per product type, registered as a view for reporting."""
    w = Warehouse(spark, feed_dir)
    out = reports.weekly_product_type_totals(w.dated_transaction_fact,
                                             w.product_dimension)
    out.createOrReplaceTempView("weekly_product_type_totals")
    return out


def weekly_merchant_totals(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Weekly sales per merchant."""
    w = Warehouse(spark, feed_dir)
    return reports.weekly_merchant_totals(w.dated_transaction_fact)


def order_year_week(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Year and week of every order day."""
    return reports.order_year_week(FeedSet(spark, feed_dir)["order_headers"])


def daily_order_volume(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Header rows, orders and users per day."""
    return reports.daily_order_volume(FeedSet(spark, feed_dir)["order_headers"])


def merchant_order_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders, fact rows and sales per merchant."""
    return reports.merchant_order_counts(Warehouse(spark, feed_dir).transaction_fact)


def campaign_uptake(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Linked and availed orders per campaign."""
    f = FeedSet(spark, feed_dir)
    return reports.campaign_uptake(f["campaign_links"], f["campaigns"])


def delay_by_merchant(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Delivery delay statistics per merchant."""
    w = Warehouse(spark, feed_dir)
    return reports.delay_by_merchant(w.order_assignments, w.feeds["order_delays"])


def staff_workload(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders and merchants per staff member."""
    return reports.staff_workload(Warehouse(spark, feed_dir).order_assignments)


def orders_by_user_country(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders and users per user country."""
    w = Warehouse(spark, feed_dir)
    return reports.orders_by_user_country(w.feeds["order_headers"], w.user_dimension)


def top_products_by_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The ten products in the most orders."""
    return reports.top_products_by_orders(Warehouse(spark, feed_dir).order_lines_clean)


def user_order_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders and first and last order time per user."""
    w = Warehouse(spark, feed_dir)
    return reports.user_order_summary(w.feeds["order_headers"], w.user_dimension)


def approx_heavy_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Products holding at least one percent of all order lines."""
    return reports.approx_heavy_products(FeedSet(spark, feed_dir)["line_feed"])


def approx_weekly_buyers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimated distinct buyers per week."""
    return reports.approx_weekly_buyers(FeedSet(spark, feed_dir)["order_headers"])


def approx_delay_percentiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Approximate delay percentiles."""
    return reports.approx_delay_percentiles(FeedSet(spark, feed_dir)["order_delays"])


def key_uniqueness_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Uniqueness of the repaired and deduplicated keys."""
    w = Warehouse(spark, feed_dir)
    return audits.key_uniqueness_report({
        "user_profiles_clean.user_id": (w.user_profiles_clean, "user_id"),
        "user_cards_clean.user_id": (w.user_cards_clean, "user_id"),
        "user_jobs_clean.user_id": (w.user_jobs_clean, "user_id"),
        "product_dimension.PRODUCT_ID": (w.product_dimension, "PRODUCT_ID"),
        "staff_dimension.STAFF_ID": (w.staff_dimension, "STAFF_ID"),
        "merchant_dimension.MERCHANT_ID": (w.merchant_dimension, "MERCHANT_ID"),
    })


def feed_dedup_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rows and exact repeats of every raw feed."""
    f = FeedSet(spark, feed_dir)
    return audits.feed_dedup_counts({name: f[name] for name in FEED_NAMES})


def distinct_raw_countries(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw country spellings per address feed."""
    f = FeedSet(spark, feed_dir)
    return audits.distinct_raw_countries({s: f[s] for s in ("staff", "merchants",
                                                            "user_profiles")})


def country_mapping_review(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw country spellings with their standardized value per feed."""
    f = FeedSet(spark, feed_dir)
    return audits.country_mapping_review({
        "staff": (f["staff"], X.staff_country),
        "merchants": (f["merchants"], X.merchant_country),
        "user_profiles": (f["user_profiles"], X.user_country),
    })


def quantity_unit_spellings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Quantity unit spellings and their normalized form."""
    return audits.quantity_unit_spellings(FeedSet(spark, feed_dir)["line_feed"])


def orders_linked_both_ways(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders linked both as availed and as not availed."""
    return audits.orders_linked_both_ways(FeedSet(spark, feed_dir)["campaign_links"])


def headerless_delayed_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders with lines and delays but no header."""
    f = FeedSet(spark, feed_dir)
    return audits.headerless_delayed_orders(f["line_feed"], f["order_delays"],
                                            f["order_headers"])


def fact_multiplication_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders whose fact rows outnumber their clean lines."""
    w = Warehouse(spark, feed_dir)
    return audits.fact_multiplication_audit(w.transaction_fact, w.order_lines_clean)


def merchant_order_reconcile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Assignment rows before and after removing repeats."""
    return audits.merchant_order_reconcile(FeedSet(spark, feed_dir)["order_merchants"])


def fact_orphan_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Fact key values without a dimension row."""
    w = Warehouse(spark, feed_dir)
    return audits.fact_orphan_keys(w.transaction_fact, {
        "PRODUCT_ID": (w.product_dimension, "PRODUCT_ID"),
        "MERCHANT_ID": (w.merchant_dimension, "MERCHANT_ID"),
        "STAFF_ID": (w.staff_dimension, "STAFF_ID"),
        "USER_ID": (w.user_dimension, "USER_ID"),
        "CAMPAIGN_ID": (w.campaign_dimension, "CAMPAIGN_ID"),
    })


def late_header_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Header rows delivered more than a day after their transaction."""
    return audits.late_header_rows(FeedSet(spark, feed_dir)["order_headers"])


def validate_feed_formats(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rows breaking the documented value formats, per rule."""
    f = FeedSet(spark, feed_dir)
    return audits.validate_feed_formats({name: f[name] for name in FEED_NAMES})


def warehouse_refresh(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Full refresh of the seven tables, published as database ``warehouse``; their row counts."""
    from starforge.plans.refresh import refresh_warehouse, table_counts
    from starforge.session import warehouse_root

    paths = refresh_warehouse(spark, feed_dir, f"{warehouse_root(spark)}/starforge", database="warehouse")
    return table_counts(spark, paths)


def publish_catalog_tables(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Save the seven tables in the ``warehouse`` catalog database; their columns."""
    from starforge.plans import refresh
    from starforge.session import warehouse_root

    return refresh.publish_catalog_tables(spark, feed_dir, f"{warehouse_root(spark)}/starforge")


def campaign_sales_by_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Monthly fact sales per campaign."""
    w = Warehouse(spark, feed_dir)
    return reports.campaign_sales_by_month(w.dated_transaction_fact)


def sales_by_merchant_country(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Fact sales per merchant country."""
    w = Warehouse(spark, feed_dir)
    return reports.sales_by_merchant_country(w.transaction_fact, w.merchant_dimension)


def monthly_repeat_buyers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Buyers and repeat buyers per month."""
    return reports.monthly_repeat_buyers(FeedSet(spark, feed_dir)["order_headers"])


def user_cohort_retention(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Users of each monthly cohort who order again in later months."""
    return reports.user_cohort_retention(Warehouse(spark, feed_dir).order_headers_clean)


def orders_in_transit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders placed, arriving and under way per calendar day."""
    w = Warehouse(spark, feed_dir)
    return reports.orders_in_transit(w.order_headers_clean, w.feeds["order_delays"])


def order_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Units, catalog value, discount and net value per order."""
    w = Warehouse(spark, feed_dir)
    return reports.order_revenue(w.order_lines_clean, w.order_campaign_links, w.campaign_dimension)


def products_bought_together(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Pairs of products bought in the same order, with their lift."""
    return reports.products_bought_together(Warehouse(spark, feed_dir).order_lines_clean)


def user_type_product_mix(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Fact sales per user type and product type."""
    w = Warehouse(spark, feed_dir)
    return reports.user_type_product_mix(w.transaction_fact, w.user_dimension,
                                         w.product_dimension)


def basket_size_distribution(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders per number of distinct clean lines."""
    return reports.basket_size_distribution(Warehouse(spark, feed_dir).order_lines_clean)


def recovered_order_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Order lines without a catalog product, with the one probably meant."""
    w = Warehouse(spark, feed_dir)
    return orders.recovered_order_lines(w.feeds["line_feed"], w.product_dimension)


def last_campaign_before_order(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The campaign that each order's user availed last before it."""
    w = Warehouse(spark, feed_dir)
    return buyers.last_campaign_before_order(w.order_headers_clean, w.order_campaign_links)


def active_buyers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Distinct buyers per day, week and month, from a stored summary of each day."""
    daily = buyers.store_daily_buyers(Warehouse(spark, feed_dir).order_headers_clean, scratch_folder(spark, "daily-buyers"))
    return buyers.active_buyers(daily)


def purchase_sequences(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The 1,000 sequences of products that most users buy over successive orders."""
    w = Warehouse(spark, feed_dir)
    return sequences.purchase_sequences(w.order_headers_clean, w.order_lines_clean)


def shared_ids_review(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Directory rows whose id occurs more than once in their feed."""
    f = FeedSet(spark, feed_dir)
    merchants = f["merchants"].withColumn("merchant_id", X.pad_id("merchant_id"))
    return audits.shared_ids_review({
        "campaigns": (f["campaigns"], "campaign_id", "campaign_name"),
        "products": (f["products"], "product_id", "product_name"),
        "merchants": (merchants, "merchant_id", "name"), "staff": (f["staff"], "staff_id", "name"),
        **{name: (f[name], "user_id", "name") for name in ("user_profiles", "user_cards", "user_jobs")}})


def link_user_feeds(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rows of the profile, card and job feeds that are probably the same person."""
    f = FeedSet(spark, feed_dir)
    return linkage.link_user_feeds({name: f[name] for name in ("user_profiles", "user_cards", "user_jobs")})


def delivered_share_by_day(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Share of each merchant's orders delivered within so many days."""
    w = Warehouse(spark, feed_dir)
    return merchants.delivered_share_by_day(reports.order_travel(w.order_headers_clean, w.feeds["order_delays"]),
                                            w.order_assignments)


def merchant_sales_breaks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stretches of days with a steady sales level, per merchant."""
    w = Warehouse(spark, feed_dir)
    return merchants.merchant_sales_breaks(w.order_headers_clean, w.order_assignments)
