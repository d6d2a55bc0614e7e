"""Builders of the campaign, product, staff and merchant dimensions.

Each builder is a pure function of its feeds.  Step order matters and follows the
warehouse rules: e.g. product types are mapped before underscores become spaces,
and merchant ids are repaired before the first row per merchant is chosen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge import functions as X
from starforge.lookups import DEFAULT_PRODUCT_TYPE, NO_CAMPAIGN, PRODUCT_TYPES
from starforge.operators import (add_default_member, bump_duplicate_ids, keep_first,
                                 keep_referenced)
from starforge.schemas import TABLES


def campaign_dimension(campaigns: DataFrame) -> DataFrame:
    """Campaign feed with standardized discount spellings plus the default
    no-campaign member (appended even when its id already exists)."""
    dim = campaigns.select(
        F.col("campaign_id").alias("CAMPAIGN_ID"),
        F.col("campaign_name").alias("CAMPAIGN_NAME"),
        F.col("campaign_description").alias("CAMPAIGN_DESCRIPTION"),
        X.normalize_discount("discount").alias("CAMPAIGN_DISCOUNT"))
    return add_default_member(dim, NO_CAMPAIGN, TABLES["campaign_dimension"])


def product_type(c) -> F.Column:
    """Type lookup, then underscores to spaces, then the default type for NULL."""
    return F.coalesce(X.underscores_to_spaces(X.map_values(c, PRODUCT_TYPES)),
                      F.lit(DEFAULT_PRODUCT_TYPE))


def _product_rows(products: DataFrame) -> DataFrame:
    """Catalog rows kept by the product dimension, with old and repaired ids."""
    named = products.select(
        "idx", F.col("product_id").alias("old_product_id"),
        X.title_case("product_name").alias("PRODUCT_NAME"),
        product_type("product_type").alias("PRODUCT_TYPE"), "price")
    first_per_name = keep_first(named, ["PRODUCT_NAME"], "idx")
    return bump_duplicate_ids(first_per_name.withColumn("PRODUCT_ID", F.col("old_product_id")),
                              "PRODUCT_ID", "idx")


def product_dimension(products: DataFrame) -> DataFrame:
    """Title-cased names, mapped types, first row per name (in export order),
    repaired repeated ids and two-decimal text prices."""
    rows = _product_rows(products)
    return rows.select("PRODUCT_ID", "PRODUCT_NAME", "PRODUCT_TYPE",
                       X.format_price("price").alias("PRODUCT_PRICE"))


def product_id_bumps(products: DataFrame) -> DataFrame:
    """Kept catalog rows whose repeated id was replaced by the next number."""
    rows = _product_rows(products)
    return (rows.where(F.col("PRODUCT_ID") != F.col("old_product_id"))
            .select("idx", "old_product_id", F.col("PRODUCT_ID").alias("new_product_id"),
                    "PRODUCT_NAME"))


def staff_dimension(staff: DataFrame) -> DataFrame:
    """First row per staff id with parsed dates and standardized address and phone."""
    first = keep_first(staff, ["staff_id"], "idx")
    return first.select(
        F.col("staff_id").alias("STAFF_ID"),
        F.col("name").alias("STAFF_NAME"),
        F.col("job_level").alias("STAFF_JOB_LEVEL"),
        X.standardize_street("street").alias("STAFF_STREET"),
        F.col("state").alias("STAFF_STATE"),
        X.standardize_city("city").alias("STAFF_CITY"),
        X.staff_country("country").alias("STAFF_COUNTRY"),
        X.normalize_phone("contact_number").alias("STAFF_CONTACT_NUMBER"),
        X.parse_timestamp("creation_date").alias("STAFF_CREATION_DATE"))


def repaired_merchant_ids(order_merchants: DataFrame) -> DataFrame:
    """Distinct merchant ids named by the assignments, with the dropped zero restored."""
    return order_merchants.select(X.pad_id("merchant_id").alias("merchant_id")).distinct()


def first_merchants(merchants: DataFrame) -> DataFrame:
    """Merchant rows with repaired ids, first row (smallest idx) per repaired id."""
    return keep_first(merchants.withColumn("merchant_id", X.pad_id("merchant_id")),
                      ["merchant_id"], "idx")


def merchant_dimension(merchants: DataFrame, order_merchants: DataFrame) -> DataFrame:
    """Repaired ids, first row per merchant, cleaned attributes, and only merchants
    named by at least one assignment."""
    first = first_merchants(merchants)
    referenced = keep_referenced(first, repaired_merchant_ids(order_merchants), "merchant_id")
    return referenced.select(
        F.col("merchant_id").alias("MERCHANT_ID"),
        X.parse_timestamp("creation_date").alias("MERCHANT_CREATION_DATE"),
        X.clean_company_name("name").alias("MERCHANT_NAME"),
        X.standardize_street("street").alias("MERCHANT_STREET"),
        F.col("state").alias("MERCHANT_STATE"),
        X.standardize_city("city").alias("MERCHANT_CITY"),
        X.merchant_country("country").alias("MERCHANT_COUNTRY"),
        X.normalize_phone("contact_number").alias("MERCHANT_CONTACT_NUMBER"))


def merchants_without_orders(merchants: DataFrame, order_merchants: DataFrame) -> DataFrame:
    """Merchants (repaired id, raw name of the first row) that no assignment names."""
    first = first_merchants(merchants)
    refs = repaired_merchant_ids(order_merchants)
    return first.join(refs, "merchant_id", "left_anti").select("merchant_id", "name")
