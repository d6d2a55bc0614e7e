"""Builders of the staged order feeds, the order dimension and the transaction fact.

Every join of these jobs is on the order id, so after the first exchange the
remaining sides are shuffled once each and the joined result keeps its partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge import functions as X
from starforge.lookups import NO_CAMPAIGN_ID
from starforge.operators import broadcast_if_small, join_left_default, lookup_by_name, name_map, reconcile_shards
from starforge.operators.similar import closest_names
from starforge.operators.skew import salted_join, salted_left_join

LINE_COLUMNS = ["ORDER_ID", "PRODUCT_NAME", "QUANTITY", "PRODUCT_ID", "PRODUCT_PRICE"]
FACT_COLUMNS = LINE_COLUMNS + ["MERCHANT_ID", "STAFF_ID", "USER_ID", "CAMPAIGN_ID"]


def resolve_lines(lines: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Lines matched to the product dimension by title-cased name, before distinct."""
    catalog = product_dim.select("PRODUCT_NAME", "PRODUCT_ID", "PRODUCT_PRICE")
    keyed = lines.select(F.col("order_id").alias("ORDER_ID"), "product_name",
                         X.normalize_quantity("quantity").alias("QUANTITY"))
    return lookup_by_name(keyed, catalog).select(*LINE_COLUMNS)


def order_lines_clean(lines: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Lines resolved against the product dimension, units normalized, exact repeats
    merged.  The line's own product id and price are replaced by the catalog's.

    The distinct merges repeats map-side and shuffles on the whole line, so neither
    a repeated line nor an order holding a large share of all lines ends up in one
    task; the joins on the order id shuffle the (smaller) distinct lines once more,
    where adaptive execution can split a hot order.
    """
    return resolve_lines(lines, product_dim).dropDuplicates()


def unmatched_order_lines(lines: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Raw lines whose title-cased product name matches no dimension name.

    The raw names without a match are found once per distinct name, then the lines
    carrying them are kept with a semi join.
    """
    unknown = name_map(lines, product_dim.select("PRODUCT_NAME"), how="left_anti")
    return (lines.join(broadcast_if_small(unknown.select("_raw")),
                       lines["product_name"] == F.col("_raw"), "left_semi")
            .select("order_id", "product_name", "product_id", "price", "quantity"))


def recovered_order_lines(lines: DataFrame, product_dim: DataFrame, most_edits: int = 2) -> DataFrame:
    """The lines whose product name matches no dimension name, with the product that is
    probably meant: the only one at the least distance, within ``most_edits`` characters.

    edits and candidates tell that distance and how many products lie there; ties are not
    guessed.  Different names are compared once, however many lines carry them.
    """
    catalog = product_dim.select("PRODUCT_NAME", "PRODUCT_ID", "PRODUCT_PRICE")
    unknown = broadcast_if_small(name_map(lines, catalog.select("PRODUCT_NAME"), how="left_anti")
                                 .select("_raw", F.col("PRODUCT_NAME").alias("_title")))
    found = closest_names(unknown, catalog, "_title", "PRODUCT_NAME", most_edits).join(catalog, "PRODUCT_NAME", "left")
    meant = broadcast_if_small(unknown.join(found, "_title", "left").select(
        "_raw", "edits", F.coalesce("candidates", F.lit(0)).alias("candidates"), F.col("PRODUCT_NAME").alias("catalog_name"),
        F.col("PRODUCT_ID").alias("catalog_id"), F.col("PRODUCT_PRICE").alias("catalog_price")))
    return (lines.join(meant, lines["product_name"] == F.col("_raw"))
            .select("order_id", F.col("_raw").alias("line_name"), "quantity", "edits", "candidates",
                    "catalog_name", "catalog_id", "catalog_price"))


def order_headers_clean(headers: DataFrame) -> DataFrame:
    """Header rows with parsed transaction dates; repeated rows stay."""
    return headers.select(F.col("order_id").alias("ORDER_ID"),
                          F.col("user_id").alias("USER_ID"),
                          F.col("estimated_arrival").alias("ESTIMATED_ARRIVAL"),
                          X.parse_timestamp("transaction_date").alias("TRANSACTION_DATE"))


def order_campaign_links(links: DataFrame) -> DataFrame:
    """Campaign links with parsed dates; repeated and conflicting links stay."""
    return links.select(X.parse_timestamp("transaction_date").alias("transaction_date"),
                        "campaign_id", "order_id", F.col("availed").cast("bigint"))


def order_delays_clean(delays: DataFrame) -> DataFrame:
    """Delay rows as delivered (repeats, NULL and negative delays stay)."""
    return delays.select("order_id", F.col("delay_in_days").cast("bigint"))


def order_assignments(order_merchants: DataFrame) -> DataFrame:
    """Distinct assignment rows, then the dropped zero of merchant ids restored.

    Padding after the distinct keeps an order listed under both spellings twice.
    The distinct shuffles on the whole row after merging repeats map-side.
    """
    distinct = order_merchants.select("order_id", "merchant_id", "staff_id").distinct()
    return distinct.select("order_id", X.pad_id("merchant_id").alias("merchant_id"), "staff_id")


def reconcile_assignments(shards: Sequence[DataFrame]) -> DataFrame:
    """What each shard of assignments delivered: per order, merchant and staff member the rows in
    shard 1, 2, ... (``rows_1``, ...), 0 where a shard lacks the combination.

    Repeats within a shard are dropped before merchant ids get their lost zero back, so a shard
    that holds both spellings counts 2.
    """
    keys = ["order_id", "merchant_id", "staff_id"]
    counted = [order_assignments(shard).groupBy(*keys).agg(F.count(F.lit(1)).alias(f"rows_{number}"))
               for number, shard in enumerate(shards, 1)]
    return reconcile_shards(counted, keys).fillna(0, [f"rows_{number}" for number in range(1, len(shards) + 1)])


def order_flags(links: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct (order, campaign-use flag) for every order with clean lines: the line
    orders left-joined with their links; availed 1 is Yes, 0, NULL or no link No,
    anything else NULL.  Lines are reduced to distinct order ids before the join."""
    ordered = lines.select("ORDER_ID").distinct()
    availed = links.select(F.col("order_id").alias("ORDER_ID"), "availed").distinct()
    return (ordered.join(availed, "ORDER_ID", "left")
            .select("ORDER_ID", X.flag_label(F.coalesce(F.col("availed"), F.lit(0)))
                    .alias("ORDER_AVAILED"))
            .distinct())


def order_rows(flags: DataFrame, headers: DataFrame, delays: DataFrame,
               hot_orders: DataFrame | None = None) -> DataFrame:
    """Order dimension rows of the flagged orders: flags inner join (headers full join
    delays), missing delay 0, distinct.

    Because only flagged orders survive, the full join is computed as flags left
    join delays left join headers, keeping rows where a header or a delay matched:
    the same rows, with every join on the order id.  The result is distinct, so
    repeated header and delay rows are merged (map-side) before the joins.  With
    ``hot_orders`` (see ``hot_keys``) both left joins are salted with the delays and
    the headers as the large sides, so an order with very many distinct header or
    delay rows is split over tasks.
    """
    heads = headers.select("ORDER_ID", "ESTIMATED_ARRIVAL", "TRANSACTION_DATE",
                           F.lit(True).alias("_header")).distinct()
    waits = delays.select(F.col("order_id").alias("ORDER_ID"), "delay_in_days",
                          F.lit(True).alias("_delay")).distinct()
    if hot_orders is None:
        joined = flags.join(waits, "ORDER_ID", "left").join(heads, "ORDER_ID", "left")
    else:
        per_order = salted_left_join(flags, waits, ["ORDER_ID"], hot_orders)
        joined = salted_left_join(per_order, heads, ["ORDER_ID"], hot_orders)
    kept = joined.where(F.col("_header").isNotNull() | F.col("_delay").isNotNull())
    return (kept.select("ORDER_ID", "ORDER_AVAILED",
                        F.col("ESTIMATED_ARRIVAL").alias("ORDER_ESTIMATED_ARRIVAL"),
                        F.col("TRANSACTION_DATE").alias("ORDER_TRANSACTION_DATE"),
                        F.coalesce(F.col("delay_in_days"), F.lit(0)).cast("bigint")
                        .alias("ORDER_DELAYS_IN_DAYS"))
            .distinct())


def order_dimension(headers: DataFrame, delays: DataFrame, links: DataFrame,
                    lines: DataFrame, hot_orders: DataFrame | None = None) -> DataFrame:
    """Order dimension from the staged feeds: headers full-joined with delays
    (missing delay 0), combined with each line order's campaign-use flag, distinct."""
    return order_rows(order_flags(links, lines), headers, delays, hot_orders)


def order_context(assignments: DataFrame, headers: DataFrame, links: DataFrame) -> DataFrame:
    """Per order, every (merchant, staff, user, campaign) combination its lines are
    repeated for: assignments joined to the header's user, then left-joined to the
    campaign links, with the default campaign when an order has no link."""
    assigned = assignments.select(F.col("order_id").alias("ORDER_ID"),
                                  F.col("merchant_id").alias("MERCHANT_ID"),
                                  F.col("staff_id").alias("STAFF_ID")).join(
        headers.select("ORDER_ID", "USER_ID"), "ORDER_ID", "inner")
    campaigns = links.select(F.col("order_id").alias("ORDER_ID"),
                             F.col("campaign_id").alias("CAMPAIGN_ID"))
    return join_left_default(assigned, campaigns, "ORDER_ID", {"CAMPAIGN_ID": NO_CAMPAIGN_ID})


def order_dates(headers: DataFrame) -> DataFrame:
    """Each order's date: its earliest non-NULL header transaction date."""
    return (headers.where(F.col("TRANSACTION_DATE").isNotNull())
            .groupBy("ORDER_ID").agg(F.min("TRANSACTION_DATE").alias("order_date")))


def _lines_with_context(lines: DataFrame, context: DataFrame,
                        hot_orders: DataFrame | None) -> DataFrame:
    if hot_orders is None:
        return lines.join(context, "ORDER_ID", "inner")
    return salted_join(lines, context, ["ORDER_ID"], hot_orders)


def dated_transaction_fact(lines: DataFrame, assignments: DataFrame, headers: DataFrame,
                           links: DataFrame, hot_orders: DataFrame | None = None) -> DataFrame:
    """The fact rows of orders with a dated header, each with its order's date.

    The date is attached to the per-order side before the lines join it, so dated
    reports read the fact out of one join instead of shuffling it again by order id.
    """
    context = (order_context(assignments, headers, links)
               .join(order_dates(headers), "ORDER_ID", "inner"))
    return (_lines_with_context(lines, context, hot_orders)
            .select(*FACT_COLUMNS, "order_date"))


def transaction_fact(lines: DataFrame, assignments: DataFrame, headers: DataFrame,
                     links: DataFrame, hot_orders: DataFrame | None = None) -> DataFrame:
    """Clean lines joined to assignments, the header's user and the campaign link.

    Joins multiply: a repeated header, link or assignment repeats the line.  Orders
    without a link get the default campaign; no final distinct.  The per-order side
    is joined first, so the lines meet it in a single join; with ``hot_orders``
    (see ``hot_keys``) the lines of an order holding a large share of all lines are
    split over several tasks by a salted join.
    """
    context = order_context(assignments, headers, links)
    return _lines_with_context(lines, context, hot_orders).select(*FACT_COLUMNS)


def sales_wide_table(fact: DataFrame, product_dim: DataFrame, merchant_dim: DataFrame,
                     staff_dim: DataFrame) -> DataFrame:
    """Every fact row with product type, merchant name and country and staff name.

    Each dimension has one row per key, so rows never multiply; the dimensions are
    broadcast when small.
    """
    products = broadcast_if_small(product_dim.select("PRODUCT_NAME", "PRODUCT_TYPE"))
    merchants = broadcast_if_small(merchant_dim.select("MERCHANT_ID", "MERCHANT_NAME",
                                                       "MERCHANT_COUNTRY"))
    staff = broadcast_if_small(staff_dim.select("STAFF_ID", "STAFF_NAME"))
    return (fact.join(products, "PRODUCT_NAME", "left")
            .join(merchants, "MERCHANT_ID", "left")
            .join(staff, "STAFF_ID", "left")
            .select(*FACT_COLUMNS, "PRODUCT_TYPE", "MERCHANT_NAME", "MERCHANT_COUNTRY",
                    "STAFF_NAME"))


def pair_lines_by_position(spark, products_path: str, prices_path: str,
                           fmt: str = "csv") -> DataFrame:
    """Pair the i-th row of the product-side line feed with the i-th row of the
    price-side feed, each read in file order; the longer side is cut.  The order id
    of the price side is neither compared nor returned."""
    from pyspark.sql import types as T

    from starforge.operators import join_by_position
    from starforge.sources.shards import read_shard

    left_schema = T.StructType([T.StructField("order_id", T.StringType()),
                                T.StructField("product_name", T.StringType()),
                                T.StructField("product_id", T.StringType())])
    right_schema = T.StructType([T.StructField("order_id", T.StringType()),
                                 T.StructField("price", T.DoubleType()),
                                 T.StructField("quantity", T.StringType())])
    left = read_shard(spark, fmt, products_path, left_schema)
    right = read_shard(spark, fmt, prices_path, right_schema).drop("order_id")
    return join_by_position(left, right).select("order_id", "product_name", "product_id",
                                                "price", "quantity")
