"""Data-quality audits of the feeds and of the star schema.

They explain what the builders drop, merge, multiply or repair, and check keys and
formats.  Like the reports they aggregate per value before any join, so their
shuffles carry one row per distinct value and partition.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge import functions as X
from starforge.operators import broadcast_if_small, dedup_counts, flag_duplicate_groups, key_uniqueness


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_uniqueness_report(checks: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row per check: rows, distinct values (NULL is one value) and uniqueness."""
    return _union([key_uniqueness(df, [col], name) for name, (df, col) in checks.items()])


def feed_dedup_counts(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and exact repeats of every raw feed."""
    parts = [dedup_counts(df).select(F.lit(name).alias("table_name"), "row_count",
                                     "distinct_row_count")
             for name, df in feeds.items()]
    return _union(parts).withColumn("repeated_rows",
                                    F.col("row_count") - F.col("distinct_row_count"))


def distinct_raw_countries(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Raw country spellings per address feed with their row counts."""
    return _union([
        df.where(F.col("country").isNotNull()).groupBy("country")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(source).alias("source"), "country", "row_count")
        for source, df in feeds.items()])


def country_mapping_review(feeds: Mapping[str, tuple[DataFrame, callable]]) -> DataFrame:
    """Each raw country spelling per feed, its standardized value and row count.

    The rule is applied to the distinct spellings only, after the counting.
    """
    return _union([
        df.where(F.col("country").isNotNull()).groupBy("country")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(source).alias("source"), F.col("country").alias("raw_country"),
                rule("country").alias("standardized_country"), "row_count")
        for source, (df, rule) in feeds.items()])


def quantity_unit_spellings(lines: DataFrame) -> DataFrame:
    """Unit spellings after the leading digits, their counts and normalized form."""
    units = (lines.where(F.col("quantity").isNotNull())
             .groupBy(X.quantity_unit("quantity").alias("unit"))
             .agg(F.count(F.lit(1)).alias("row_count")))
    return units.select("unit", "row_count", X.normalize_quantity("unit").alias("normalized_unit"))


def orders_linked_both_ways(links: DataFrame) -> DataFrame:
    """Orders with at least one availed and one not-availed link."""
    per_order = links.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("link_rows"),
        F.count_distinct("campaign_id").alias("campaign_count"),
        F.max((F.col("availed") == 1).cast("int")).alias("_yes"),
        F.max((F.col("availed") == 0).cast("int")).alias("_no"))
    return (per_order.where((F.col("_yes") == 1) & (F.col("_no") == 1))
            .select("order_id", "link_rows", "campaign_count"))


def headerless_delayed_orders(lines: DataFrame, delays: DataFrame,
                              headers: DataFrame) -> DataFrame:
    """Orders with lines and a delay row but no header."""
    line_rows = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_rows"))
    delay_rows = delays.groupBy("order_id").agg(F.count(F.lit(1)).alias("delay_rows"))
    headed = headers.select("order_id").distinct()
    return (line_rows.join(delay_rows, "order_id", "inner")
            .join(headed, "order_id", "left_anti")
            .select("order_id", "line_rows", "delay_rows"))


def fact_multiplication_audit(fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose fact rows outnumber their clean lines."""
    f = fact.groupBy("ORDER_ID").agg(F.count(F.lit(1)).alias("fact_rows"))
    line = lines.groupBy("ORDER_ID").agg(F.count(F.lit(1)).alias("line_rows"))
    return (f.join(line, "ORDER_ID", "left")
            .select("ORDER_ID", F.coalesce("line_rows", F.lit(0)).cast("bigint").alias("line_rows"),
                    "fact_rows")
            .where(F.col("fact_rows") > F.col("line_rows")))


def merchant_order_reconcile(order_merchants: DataFrame) -> DataFrame:
    """Assignment rows before and after removing repeats, and distinct orders."""
    raw = order_merchants.select("order_id", "merchant_id", "staff_id")
    counts = dedup_counts(raw).select(F.col("row_count").alias("rows_before"),
                                      F.col("distinct_row_count").alias("rows_after"))
    orders = raw.agg(F.count_distinct("order_id").alias("distinct_orders"))
    return _one_row(counts, orders)


def _one_row(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine two one-row aggregates side by side."""
    key = F.lit(0).alias("_k")
    return left.select(key, "*").join(right.select(key, "*"), "_k").drop("_k")


def fact_orphan_keys(fact: DataFrame, dims: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per fact key: NULL rows, rows whose value is missing from the dimension, and
    the distinct missing values.

    One pass over the fact counts the values of all keys, merged map-side; the counts then
    meet the values of all dimensions in one join.
    """
    keys = F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(k).cast("string").alias("value")) for k in dims])
    counts = (fact.select(F.explode(keys).alias("k")).groupBy("k.key_column", "k.value")
              .agg(F.count(F.lit(1)).alias("n")))
    known = _union([dim.select(F.lit(k).alias("key_column"), F.col(c).cast("string").alias("value"))
                    for k, (dim, c) in dims.items()]).where("value is not null").distinct()
    found = counts.join(known.withColumn("known", F.lit(True)), ["key_column", "value"], "left")
    empty, orphan = F.col("value").isNull(), F.col("value").isNotNull() & F.col("known").isNull()
    sums = found.groupBy("key_column").agg(
        F.sum(F.when(empty, F.col("n")).otherwise(0)).cast("bigint").alias("null_rows"),
        F.sum(F.when(orphan, F.col("n")).otherwise(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_values"))
    every = fact.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, dims))).alias("key_column"))
    zero = F.lit(0).cast("bigint")
    return every.join(sums, "key_column", "left").select(
        "key_column", *[F.coalesce(c, zero).alias(c) for c in ("null_rows", "orphan_rows", "orphan_values")])


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: rows, non-NULL values, different ones, and the lowest and
    highest as text (numbers by size, text by code point).

    Values are counted map-side, so the shuffle carries one row per different value.
    """
    columns, counts = [], []
    for table, df in tables.items():
        columns += [(table, f.name) for f in df.schema.fields]
        cells = [F.struct(F.lit(f.name).alias("column_name"),
                          (F.col(f.name) if isinstance(f.dataType, T.NumericType) else F.lit(None))
                          .cast("decimal(38,9)").alias("number"),
                          F.col(f.name).cast("string").alias("value")) for f in df.schema.fields]
        counts.append(df.select(F.inline(F.array(*cells))).groupBy("column_name", "number", "value")
                      .agg(F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit(table)))
    keys = ["table_name", "column_name"]
    filled = F.col("value").isNotNull()
    cell = F.when(filled, F.struct("number", "value"))
    profile = _union(counts).groupBy(*keys).agg(
        F.sum("n").alias("row_count"), F.sum(F.when(filled, F.col("n"))).alias("filled"),
        F.count_if(filled).alias("distinct_values"),
        F.min(cell)["value"].alias("lowest"), F.max(cell)["value"].alias("highest"))
    every = next(iter(tables.values())).sparkSession.createDataFrame(columns, "table_name string, column_name string")
    return every.join(profile, keys, "left").select(
        *keys, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "filled", "distinct_values")],
        "lowest", "highest")


def late_header_rows(headers: DataFrame, hours: int = 24) -> DataFrame:
    """Header rows delivered more than ``hours`` after their transaction time."""
    dated = headers.withColumn("transaction_date", X.parse_timestamp("transaction_date"))
    gap = X.ntz_micros("loaded_at") - X.ntz_micros("transaction_date")
    return (dated.where(gap > F.lit(hours * 3600 * 1_000_000))
            .select("order_id", "transaction_date", "loaded_at",
                    F.floor(gap / F.lit(3600 * 1_000_000)).cast("bigint").alias("late_hours")))


TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Documented value formats of the raw feeds: (table, column, rule, test of a good value).
FORMAT_RULES: list[tuple[str, str, str, callable]] = [
    ("campaigns", "campaign_id", "format", lambda c: c.rlike("^CAMPAIGN[0-9]{5}$")),
    ("products", "product_id", "format", lambda c: c.rlike("^PRODUCT[0-9]{5,}$")),
    ("merchants", "merchant_id", "format", lambda c: c.rlike("^MERCHANT[0-9]{4,5}$")),
    ("staff", "staff_id", "format", lambda c: c.rlike("^STAFF[0-9]{5}$")),
    ("user_profiles", "user_id", "format", lambda c: c.rlike("^USER[0-9]+$")),
    ("order_headers", "order_id", "format",
     lambda c: c.rlike("^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")),
    ("order_headers", "transaction_date", "format", X.is_valid_timestamp_text),
    ("campaign_links", "transaction_date", "format", X.is_valid_timestamp_text),
    ("user_profiles", "birthdate", "format", X.is_valid_date_text),
    ("campaign_links", "availed", "flag", lambda c: c.isin(0, 1)),
    ("order_delays", "delay_in_days", "non_negative", lambda c: c >= 0),
]


def format_violations(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Quarantine rows: every non-NULL value that breaks its feed's format rule,
    with table, column, rule, the value as text and its whole row as JSON."""
    parts = []
    for table, column, rule, good in FORMAT_RULES:
        c = F.col(column)
        parts.append(feeds[table].where(c.isNotNull() & ~good(c)).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"), c.cast("string").alias("value"),
            F.to_json(F.struct("*")).alias("row")))
    return _union(parts)


def validate_feed_formats(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Breaking rows per (table, column, rule); rules without violations show 0."""
    spark = next(iter(feeds.values())).sparkSession
    rules = spark.createDataFrame([(t, c, r) for t, c, r, _ in FORMAT_RULES],
                                  "table_name string, column_name string, rule string")
    bad = (format_violations(feeds).groupBy("table_name", "column_name", "rule")
           .agg(F.count(F.lit(1)).alias("bad_rows")))
    keys = ["table_name", "column_name", "rule"]
    return (F.broadcast(rules).join(bad, keys, "left")
            .select(*keys, F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows")))


def shared_ids_review(feeds: Mapping[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Rows of the directory feeds whose id occurs more than once in their feed.

    ``feeds`` maps a feed name to (rows with idx, id column, name column).  group_rows and
    group_names tell how many rows and how many different names share the id, names compared
    without case and extra white space: one name means repeated deliveries, several mean an id
    given to different entities.
    """
    rows = _union([
        df.select(F.lit(table).alias("table_name"), "idx", F.col(key).alias("shared_id"), F.col(name).alias("name"))
        for table, (df, key, name) in feeds.items()])
    keys = ["table_name", "shared_id"]
    shared = flag_duplicate_groups(rows, keys).where("in_duplicate_group").drop("in_duplicate_group")
    plain = F.lower(F.trim(F.regexp_replace("name", r"\s+", " ")))
    groups = shared.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_rows"),
                                       F.count_distinct(F.struct(plain)).alias("group_names"))
    return shared.join(groups, keys).select("table_name", "idx", "shared_id", "name", "group_rows", "group_names")
