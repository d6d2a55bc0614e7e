"""Every job with a SQL statement of its result matches DuckDB on the shared tables
(the medium scale and the small copy with nulls, repeats and repeated keys)."""

import pytest

from starforge.plans import jobs, streams
from starforge.plans import sql as S
from tests.helpers import assert_same, data_dir, duck

CASES = {
    "campaign_dimension": (jobs.campaign_dimension, S.CAMPAIGN_DIMENSION_SQL),
    "product_dimension": (jobs.product_dimension, S.PRODUCT_DIMENSION_SQL),
    "product_id_bumps": (jobs.product_id_bumps, S.PRODUCT_ID_BUMPS_SQL),
    "staff_dimension": (jobs.staff_dimension, S.STAFF_DIMENSION_SQL),
    "merchant_dimension": (jobs.merchant_dimension, S.MERCHANT_DIMENSION_SQL),
    "merchants_without_orders": (jobs.merchants_without_orders, S.MERCHANTS_WITHOUT_ORDERS_SQL),
    "user_profiles_clean": (jobs.user_profiles_clean, S.USER_PROFILES_CLEAN_SQL),
    "user_cards_clean": (jobs.user_cards_clean, S.USER_CARDS_CLEAN_SQL),
    "user_jobs_clean": (jobs.user_jobs_clean, S.USER_JOBS_CLEAN_SQL),
    "user_dimension": (jobs.user_dimension, S.USER_DIMENSION_SQL),
    "user_rekey_map": (jobs.user_rekey_map, S.USER_REKEY_MAP_SQL),
    "unused_user_numbers": (jobs.unused_user_numbers, S.UNUSED_USER_NUMBERS_SQL),
    "user_join_losses": (jobs.user_join_losses, S.USER_JOIN_LOSSES_SQL),
    "order_lines_clean": (jobs.order_lines_clean, S.ORDER_LINES_CLEAN_SQL),
    "unmatched_order_lines": (jobs.unmatched_order_lines, S.UNMATCHED_ORDER_LINES_SQL),
    "order_headers_clean": (jobs.order_headers_clean, S.ORDER_HEADERS_CLEAN_SQL),
    "order_campaign_links": (jobs.order_campaign_links, S.ORDER_CAMPAIGN_LINKS_SQL),
    "order_delays_clean": (jobs.order_delays_clean, S.ORDER_DELAYS_CLEAN_SQL),
    "order_assignments": (jobs.order_assignments, S.ORDER_ASSIGNMENTS_SQL),
    "order_dimension": (jobs.order_dimension, S.ORDER_DIMENSION_SQL),
    "transaction_fact": (jobs.transaction_fact, S.TRANSACTION_FACT_SQL),
    "sales_wide_table": (jobs.sales_wide_table, S.SALES_WIDE_TABLE_SQL),
    "weekly_merchant_totals": (jobs.weekly_merchant_totals, S.WEEKLY_MERCHANT_TOTALS_SQL),
    "order_year_week": (jobs.order_year_week, S.ORDER_YEAR_WEEK_SQL),
    "daily_order_volume": (jobs.daily_order_volume, S.DAILY_ORDER_VOLUME_SQL),
    "merchant_order_counts": (jobs.merchant_order_counts, S.MERCHANT_ORDER_COUNTS_SQL),
    "campaign_uptake": (jobs.campaign_uptake, S.CAMPAIGN_UPTAKE_SQL),
    "delay_by_merchant": (jobs.delay_by_merchant, S.DELAY_BY_MERCHANT_SQL),
    "staff_workload": (jobs.staff_workload, S.STAFF_WORKLOAD_SQL),
    "orders_by_user_country": (jobs.orders_by_user_country, S.ORDERS_BY_USER_COUNTRY_SQL),
    "user_order_summary": (jobs.user_order_summary, S.USER_ORDER_SUMMARY_SQL),
    "key_uniqueness_report": (jobs.key_uniqueness_report, S.KEY_UNIQUENESS_REPORT_SQL),
    "feed_dedup_counts": (jobs.feed_dedup_counts, S.FEED_DEDUP_COUNTS_SQL),
    "distinct_raw_countries": (jobs.distinct_raw_countries, S.DISTINCT_RAW_COUNTRIES_SQL),
    "country_mapping_review": (jobs.country_mapping_review, S.COUNTRY_MAPPING_REVIEW_SQL),
    "quantity_unit_spellings": (jobs.quantity_unit_spellings, S.QUANTITY_UNIT_SPELLINGS_SQL),
    "orders_linked_both_ways": (jobs.orders_linked_both_ways, S.ORDERS_LINKED_BOTH_WAYS_SQL),
    "headerless_delayed_orders": (jobs.headerless_delayed_orders, S.HEADERLESS_DELAYED_ORDERS_SQL),
    "fact_multiplication_audit": (jobs.fact_multiplication_audit, S.FACT_MULTIPLICATION_AUDIT_SQL),
    "merchant_order_reconcile": (jobs.merchant_order_reconcile, S.MERCHANT_ORDER_RECONCILE_SQL),
    "fact_orphan_keys": (jobs.fact_orphan_keys, S.FACT_ORPHAN_KEYS_SQL),
    "late_header_rows": (jobs.late_header_rows, S.LATE_HEADER_ROWS_SQL),
    "validate_feed_formats": (jobs.validate_feed_formats, S.VALIDATE_FEED_FORMATS_SQL),
    "campaign_sales_by_month": (jobs.campaign_sales_by_month, S.CAMPAIGN_SALES_BY_MONTH_SQL),
    "sales_by_merchant_country": (jobs.sales_by_merchant_country,
                                  S.SALES_BY_MERCHANT_COUNTRY_SQL),
    "monthly_repeat_buyers": (jobs.monthly_repeat_buyers, S.MONTHLY_REPEAT_BUYERS_SQL),
    "user_cohort_retention": (jobs.user_cohort_retention, S.USER_COHORT_RETENTION_SQL),
    "orders_in_transit": (jobs.orders_in_transit, S.ORDERS_IN_TRANSIT_SQL),
    "order_revenue": (jobs.order_revenue, S.ORDER_REVENUE_SQL),
    "products_bought_together": (jobs.products_bought_together, S.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "user_type_product_mix": (jobs.user_type_product_mix, S.USER_TYPE_PRODUCT_MIX_SQL),
    "basket_size_distribution": (jobs.basket_size_distribution, S.BASKET_SIZE_DISTRIBUTION_SQL),
    "approx_heavy_products": (jobs.approx_heavy_products, S.APPROX_HEAVY_PRODUCTS_SQL),
    "warehouse_refresh": (jobs.warehouse_refresh, S.WAREHOUSE_REFRESH_SQL),
    "hourly_load_counts": (streams.hourly_load_counts, S.HOURLY_LOAD_COUNTS_SQL),
    "weekly_orders_with_watermark": (streams.weekly_orders_with_watermark,
                                     S.WEEKLY_ORDERS_WITH_WATERMARK_SQL),
    "order_headers_stream": (streams.order_headers_stream, S.ORDER_HEADERS_CLEAN_SQL),
    "transaction_fact_stream": (streams.transaction_fact_stream, S.TRANSACTION_FACT_SQL),
    "order_dimension_stream": (streams.order_dimension_stream, S.ORDER_DIMENSION_SQL),
}

ORDERED = {
    "top_products_by_orders": (jobs.top_products_by_orders, S.TOP_PRODUCTS_BY_ORDERS_SQL),
}

_CONS = {}


def _con(scale):
    if scale not in _CONS:
        _CONS[scale] = duck(data_dir(scale))
    return _CONS[scale]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    assert_same(job(spark, data_dir(scale)), _con(scale), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_job_matches_sql(spark, name, scale):
    job, sql = ORDERED[name]
    assert_same(job(spark, data_dir(scale)), _con(scale), sql, ordered=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weekly_product_type_totals(spark, scale):
    """Rows match as a multiset and come back ordered by year, then week."""
    df = jobs.weekly_product_type_totals(spark, data_dir(scale))
    assert_same(df, _con(scale), S.WEEKLY_PRODUCT_TYPE_TOTALS_SQL)
    keys = [(r["year"], r["week"]) for r in df.collect()]
    assert keys == sorted(keys)
    assert spark.table("weekly_product_type_totals").count() == len(keys)
