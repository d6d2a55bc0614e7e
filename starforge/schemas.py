"""Declared schemas of the raw feeds and of the published warehouse tables.

Feeds are always read with these schemas rather than inferred ones, so a shard in
any format lands in the same types before it is unioned with the others.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FEEDS: dict[str, T.StructType] = {
    "campaigns": _struct(("idx", L), ("campaign_id", S), ("campaign_name", S),
                         ("campaign_description", S), ("discount", S)),
    "products": _struct(("idx", L), ("product_id", S), ("product_name", S),
                        ("product_type", S), ("price", D)),
    "merchants": _struct(("idx", L), ("merchant_id", S), ("creation_date", S), ("name", S),
                         ("street", S), ("state", S), ("city", S), ("country", S),
                         ("contact_number", S)),
    "staff": _struct(("idx", L), ("staff_id", S), ("name", S), ("job_level", S),
                     ("street", S), ("state", S), ("city", S), ("country", S),
                     ("contact_number", S), ("creation_date", S)),
    "user_profiles": _struct(("idx", L), ("user_id", S), ("creation_date", S), ("name", S),
                             ("street", S), ("state", S), ("city", S), ("country", S),
                             ("birthdate", S), ("gender", S), ("device_address", S),
                             ("user_type", S)),
    "user_cards": _struct(("idx", L), ("user_id", S), ("name", S),
                          ("credit_card_number", L), ("issuing_bank", S)),
    "user_jobs": _struct(("idx", L), ("user_id", S), ("name", S), ("job_title", S),
                         ("job_level", S)),
    "order_headers": _struct(("order_id", S), ("user_id", S), ("estimated_arrival", S),
                             ("transaction_date", S), ("loaded_at", TS)),
    "order_delays": _struct(("order_id", S), ("delay_in_days", L)),
    "campaign_links": _struct(("transaction_date", S), ("campaign_id", S), ("order_id", S),
                              ("availed", L)),
    "order_merchants": _struct(("order_id", S), ("merchant_id", S), ("staff_id", S)),
    "line_feed": _struct(("order_id", S), ("product_name", S), ("product_id", S),
                         ("price", D), ("quantity", S)),
}

FEED_NAMES = list(FEEDS)


def _table(*cols: str, types: dict[str, T.DataType] | None = None) -> T.StructType:
    types = types or {}
    return _struct(*[(c, types.get(c, S)) for c in cols])


TABLES: dict[str, T.StructType] = {
    "campaign_dimension": _table("CAMPAIGN_ID", "CAMPAIGN_NAME", "CAMPAIGN_DESCRIPTION",
                                 "CAMPAIGN_DISCOUNT"),
    "product_dimension": _table("PRODUCT_ID", "PRODUCT_NAME", "PRODUCT_TYPE", "PRODUCT_PRICE"),
    "staff_dimension": _table("STAFF_ID", "STAFF_NAME", "STAFF_JOB_LEVEL", "STAFF_STREET",
                              "STAFF_STATE", "STAFF_CITY", "STAFF_COUNTRY",
                              "STAFF_CONTACT_NUMBER", "STAFF_CREATION_DATE",
                              types={"STAFF_CREATION_DATE": TS}),
    "merchant_dimension": _table("MERCHANT_ID", "MERCHANT_CREATION_DATE", "MERCHANT_NAME",
                                 "MERCHANT_STREET", "MERCHANT_STATE", "MERCHANT_CITY",
                                 "MERCHANT_COUNTRY", "MERCHANT_CONTACT_NUMBER",
                                 types={"MERCHANT_CREATION_DATE": TS}),
    "user_dimension": _table("USER_ID", "USER_CREATION_DATE", "USER_NAME", "USER_STREET",
                             "USER_STATE", "USER_CITY", "USER_COUNTRY", "USER_BIRTHDATE",
                             "USER_GENDER", "USER_DEVICE_ADDRESS", "USER_TYPE",
                             "USER_CREDIT_CARD_NUMBER", "USER_ISSUING_BANK",
                             "USER_JOB_TITLE", "USER_JOB_LEVEL",
                             types={"USER_CREATION_DATE": TS, "USER_BIRTHDATE": TS}),
    "order_dimension": _table("ORDER_ID", "ORDER_AVAILED", "ORDER_ESTIMATED_ARRIVAL",
                              "ORDER_TRANSACTION_DATE", "ORDER_DELAYS_IN_DAYS",
                              types={"ORDER_TRANSACTION_DATE": TS, "ORDER_DELAYS_IN_DAYS": L}),
    "transaction_fact": _table("ORDER_ID", "PRODUCT_NAME", "QUANTITY", "PRODUCT_ID",
                               "PRODUCT_PRICE", "MERCHANT_ID", "STAFF_ID", "USER_ID",
                               "CAMPAIGN_ID"),
}

STAR_TABLES = list(TABLES)

# Column types used when the star schema is created in a relational database.
JDBC_COLUMN_TYPES: dict[str, str] = {
    name: ", ".join(
        f"{f.name} {'TIMESTAMP' if isinstance(f.dataType, T.TimestampNTZType) else 'BIGINT' if isinstance(f.dataType, T.LongType) else 'VARCHAR(255)'}"
        for f in schema.fields)
    for name, schema in TABLES.items()
}
