"""Reports over the warehouse: weekly sales, volumes, per-entity summaries and the
approximate (sketch-based) statistics.

All of them aggregate with partial (map-side) aggregation before the shuffle, so a
merchant holding an eighth of the rows or a busy day costs one row per partition in
the exchange.  Distinct counts are planned by Spark as two aggregation levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge import functions as X
from starforge.operators import broadcast_if_small

MONEY = "decimal(18,2)"


def _weekly(dated_fact: DataFrame) -> DataFrame:
    year, week = X.year_week("order_date")
    return (dated_fact.withColumn("year", year).withColumn("week", week)
            .withColumn("price", X.price_decimal("PRODUCT_PRICE")))


def weekly_totals(df: DataFrame, date: str, category: str, amount: str) -> DataFrame:
    """Sum of ``amount`` per calendar year, Monday-based week of ``date`` and
    ``category`` (amount read as a two-decimal number)."""
    year, week = X.year_week(date)
    return (df.withColumn("year", year).withColumn("week", week)
            .groupBy("year", "week", category)
            .agg(F.sum(F.col(amount).cast(MONEY)).cast(MONEY).alias("total_price")))


def weekly_totals_sorted(df: DataFrame, date: str, category: str, amount: str) -> DataFrame:
    """``weekly_totals`` ordered by year, then week."""
    return weekly_totals(df, date, category, amount).orderBy("year", "week")


def weekly_product_type_totals(dated_fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Sum of fact prices per calendar year, Monday-based week of the order date
    (see ``dated_transaction_fact``) and product type, ordered by year then week."""
    types = broadcast_if_small(product_dim.select("PRODUCT_NAME", F.col("PRODUCT_TYPE")
                                                  .alias("product_type")))
    dated = (dated_fact.withColumn("price", X.price_decimal("PRODUCT_PRICE"))
             .join(types, "PRODUCT_NAME", "left"))
    return weekly_totals_sorted(dated, "order_date", "product_type", "price")


def weekly_merchant_totals(dated_fact: DataFrame) -> DataFrame:
    """Sum of fact prices and fact rows per calendar year, week of the order date and
    merchant."""
    return (_weekly(dated_fact).groupBy("year", "week", "MERCHANT_ID")
            .agg(F.sum("price").cast(MONEY).alias("total_price"),
                 F.count(F.lit(1)).alias("fact_rows")))


def order_year_week(headers: DataFrame) -> DataFrame:
    """Year and Monday-based week of every day on which orders were placed."""
    days = (headers.select(F.to_date(X.parse_timestamp("transaction_date")).alias("day"))
            .where(F.col("day").isNotNull()).distinct())
    year, week = X.year_week("day")
    return days.select("day", year.alias("year"), week.alias("week"))


def daily_order_volume(headers: DataFrame) -> DataFrame:
    """Header rows, distinct orders and distinct users per transaction day."""
    dated = (headers.withColumn("day", F.to_date(X.parse_timestamp("transaction_date")))
             .where(F.col("day").isNotNull()))
    return dated.groupBy("day").agg(F.count(F.lit(1)).alias("header_rows"),
                                    F.count_distinct("order_id").alias("orders"),
                                    F.count_distinct("user_id").alias("users"))


def merchant_order_counts(fact: DataFrame) -> DataFrame:
    """Distinct orders, fact rows and summed prices per merchant of the fact."""
    return fact.groupBy("MERCHANT_ID").agg(
        F.count_distinct("ORDER_ID").alias("orders"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum(X.price_decimal("PRODUCT_PRICE")).cast(MONEY).alias("total_price"))


def campaign_uptake(links: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Orders linked to each campaign, orders that availed it, and the share."""
    per_order = (links.groupBy("campaign_id", "order_id")
                 .agg(F.max(F.when(F.col("availed") == 1, 1).otherwise(0)).alias("availed_any")))
    counts = per_order.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("linked_orders"),
        F.sum("availed_any").cast("bigint").alias("availed_orders"))
    known = broadcast_if_small(campaigns.select("campaign_id").distinct()
                               .withColumn("known", F.lit(True)))
    return (counts.join(known, "campaign_id", "left")
            .select("campaign_id", "linked_orders", "availed_orders",
                    (F.col("availed_orders") / F.col("linked_orders")).alias("uptake"),
                    F.coalesce(F.col("known"), F.lit(False)).alias("known")))


def delay_by_merchant(assignments: DataFrame, delays: DataFrame) -> DataFrame:
    """Delay rows, average and largest delay per merchant over its assigned orders."""
    pairs = assignments.select("order_id", "merchant_id").distinct()
    known = delays.where(F.col("delay_in_days").isNotNull())
    return (pairs.join(known, "order_id", "inner").groupBy("merchant_id")
            .agg(F.count(F.lit(1)).alias("delay_rows"),
                 F.avg("delay_in_days").alias("avg_delay"),
                 F.max("delay_in_days").alias("max_delay")))


def staff_workload(assignments: DataFrame) -> DataFrame:
    """Distinct orders and merchants handled per staff member."""
    return assignments.groupBy("staff_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("merchant_id").alias("merchants"))


def orders_by_user_country(headers: DataFrame, user_dim: DataFrame) -> DataFrame:
    """Distinct orders and users per user country (headers joined on user id)."""
    users = user_dim.select("USER_ID", "USER_COUNTRY")
    pairs = headers.select("order_id", F.col("user_id").alias("USER_ID")).join(users, "USER_ID")
    return pairs.groupBy("USER_COUNTRY").agg(F.count_distinct("order_id").alias("orders"),
                                             F.count_distinct("USER_ID").alias("users"))


def top_products_by_orders(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products in the most distinct orders, ties by name (code points)."""
    per_product = lines.groupBy("PRODUCT_NAME").agg(
        F.count_distinct("ORDER_ID").alias("orders"))
    top = per_product.orderBy(F.desc("orders"), F.asc("PRODUCT_NAME")).limit(k)
    w = Window.orderBy(F.desc("orders"), F.asc("PRODUCT_NAME"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "PRODUCT_NAME", "orders")


def user_order_summary(headers: DataFrame, user_dim: DataFrame) -> DataFrame:
    """Orders and first and last order time per user of the dimension."""
    ids = user_dim.select(F.col("USER_ID").alias("user_id")).distinct()
    dated = headers.select("user_id", "order_id",
                           X.parse_timestamp("transaction_date").alias("ts"))
    return (dated.join(ids, "user_id", "left_semi").groupBy("user_id")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.min("ts").alias("first_order"), F.max("ts").alias("last_order"))
            .withColumnRenamed("user_id", "USER_ID"))


def approx_heavy_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products (title-cased names) holding at least ``share`` of all order lines.

    Line counts per name are exact -- a hash aggregation that combines per partition
    before the shuffle is as cheap as a sketch here and has no error.  Lines are
    counted per raw spelling first, so title-casing runs once per spelling.
    """
    total = lines.count()
    spelled = lines.groupBy("product_name").agg(F.count(F.lit(1)).alias("_rows"))
    counts = (spelled.select(X.title_case("product_name").alias("product_name"), "_rows")
              .groupBy("product_name").agg(F.sum("_rows").alias("est_rows")))
    return (counts.where(F.col("est_rows") >= F.lit(share * total))
            .select("product_name", "est_rows",
                    (F.col("est_rows") / F.lit(float(max(total, 1)))).alias("share")))


def approx_weekly_buyers(headers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying users per Monday-based week."""
    dated = (headers.withColumn("ts", X.parse_timestamp("transaction_date"))
             .where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
             .withColumn("week_start", X.week_start("ts")))
    return dated.groupBy("week_start").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("buyers"),
        F.count(F.lit(1)).alias("header_rows"))


def approx_delay_percentiles(delays: DataFrame,
                             percentiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                             accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of the delay (Greenwald-Khanna sketch, values taken
    from the data; rank error about 1/accuracy)."""
    known = delays.where(F.col("delay_in_days").isNotNull())
    values = known.agg(F.percentile_approx("delay_in_days", list(percentiles), accuracy)
                       .alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in percentiles]).alias("percentile"),
                         F.col("_v").alias("delay_days"))
    return (values.select(F.inline(pairs))
            .select(F.col("percentile").cast("double"), F.col("delay_days").cast("bigint")))


def campaign_sales_by_month(dated_fact: DataFrame) -> DataFrame:
    """Fact sales per calendar month of the order date and campaign (the default
    no-campaign member is its own group): orders, fact rows and summed prices."""
    dated = dated_fact.withColumn("month", F.trunc(F.to_date("order_date"), "month"))
    return dated.groupBy("month", "CAMPAIGN_ID").agg(
        F.count_distinct("ORDER_ID").alias("orders"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum(X.price_decimal("PRODUCT_PRICE")).cast(MONEY).alias("total_price"))


def sales_by_merchant_country(fact: DataFrame, merchant_dim: DataFrame) -> DataFrame:
    """Fact sales per merchant country (NULL when the merchant has no dimension row):
    fact rows, distinct orders and merchants, summed prices.  The fact is first
    reduced to one row per merchant, so only that small table meets the dimension."""
    per_merchant = fact.groupBy("MERCHANT_ID").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum(X.price_decimal("PRODUCT_PRICE")).alias("total_price"))
    orders_per = fact.select("MERCHANT_ID", "ORDER_ID").distinct()
    countries = broadcast_if_small(merchant_dim.select("MERCHANT_ID", "MERCHANT_COUNTRY"))
    sales = (per_merchant.join(countries, "MERCHANT_ID", "left")
             .groupBy("MERCHANT_COUNTRY").agg(
                 F.sum("fact_rows").cast("bigint").alias("fact_rows"),
                 F.count(F.lit(1)).alias("merchants"),
                 F.sum("total_price").cast(MONEY).alias("total_price")))
    orders = (orders_per.join(countries, "MERCHANT_ID", "left")
              .groupBy("MERCHANT_COUNTRY").agg(F.count_distinct("ORDER_ID").alias("orders")))
    return (sales.join(orders, sales["MERCHANT_COUNTRY"].eqNullSafe(orders["MERCHANT_COUNTRY"]))
            .select(sales["MERCHANT_COUNTRY"], "orders", "fact_rows", "merchants", "total_price"))


def monthly_repeat_buyers(headers: DataFrame) -> DataFrame:
    """Per calendar month of the transaction date: users who ordered, users with two
    or more distinct orders, and the share of repeat buyers."""
    dated = (headers.withColumn("month", F.trunc(F.to_date(X.parse_timestamp("transaction_date")),
                                                  "month"))
             .where(F.col("month").isNotNull() & F.col("user_id").isNotNull()))
    per_user = dated.groupBy("month", "user_id").agg(F.count_distinct("order_id").alias("n"))
    return (per_user.groupBy("month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum(F.when(F.col("n") >= 2, 1).otherwise(0)).cast("bigint").alias("repeat_buyers"))
        .withColumn("repeat_share", F.col("repeat_buyers") / F.col("buyers")))


def user_cohort_retention(headers: DataFrame) -> DataFrame:
    """Retention per cohort, the users who first ordered in the same month: how many of them
    order in each later month up to the latest month of any order, months without any included.

    The months of a user fit in one row, so the headers are shuffled once, by user.
    """
    months = (headers.where("USER_ID is not null and TRANSACTION_DATE is not null")
              .groupBy("USER_ID").agg(F.collect_set(F.trunc("TRANSACTION_DATE", "month")).alias("months")))
    active = (months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_users")))

    def apart(late, early):
        return F.months_between(late, early).cast("int")

    active = active.withColumn("months_later", apart(F.col("month"), F.col("cohort_month")))
    latest = F.max("month").over(Window.partitionBy())
    cohorts = (active.withColumn("latest", latest).where("months_later = 0")
               .select("cohort_month", F.col("active_users").alias("cohort_users"),
                       F.explode(F.sequence(F.lit(0), apart(F.col("latest"), F.col("cohort_month")))).alias("months_later")))
    return (cohorts.join(active.drop("month"), ["cohort_month", "months_later"], "left")
            .select("cohort_month", "months_later", "cohort_users",
                    F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"))
            .withColumn("share", F.col("active_users") / F.col("cohort_users")))


def order_travel(headers: DataFrame, delays: DataFrame) -> DataFrame:
    """ORDER_ID, placed and arrived: an order is placed on its earliest transaction day and
    arrives on the latest estimated day plus its largest delay."""
    day = F.to_date("TRANSACTION_DATE")
    estimate = F.regexp_extract("ESTIMATED_ARRIVAL", r"^([0-9]+) *days?", 1).try_cast("int")
    dated = headers.select("ORDER_ID", day.alias("day"), F.date_add(day, estimate).alias("due")).where(
        "day is not null and due is not null")
    late = delays.groupBy("order_id").agg(F.max("delay_in_days").cast("int").alias("late"))
    return (dated.groupBy("ORDER_ID").agg(F.min("day").alias("placed"), F.max("due").alias("due"))
            .join(late, "ORDER_ID", "left")
            .select("ORDER_ID", "placed", F.date_add("due", F.coalesce("late", F.lit(0))).alias("arrived")))


def orders_in_transit(headers: DataFrame, delays: DataFrame) -> DataFrame:
    """Per calendar day: orders placed, orders arriving, and orders under way.

    Orders are reduced to events per day before they are summed over the calendar, which has
    one row per day.
    """
    orders = order_travel(headers, delays)
    under_way = (F.col("arrived") > F.col("placed")).cast("int")
    one, none = F.lit(1), F.lit(0)
    events = (orders.select(F.inline(F.array(
        F.struct(F.col("placed").alias("day"), one.alias("placed"), none.alias("arrived"), under_way.alias("change")),
        F.struct(F.col("arrived").alias("day"), none.alias("placed"), one.alias("arrived"), (-under_way).alias("change")))))
        .groupBy("day").agg(*[F.sum(c).alias(c) for c in ("placed", "arrived", "change")]))
    calendar = events.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).where("lo is not null").select(
        F.explode(F.sequence("lo", "hi")).alias("day"))
    return (calendar.join(events, "day", "left")
            .select("day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("placed", "arrived", "change")])
            .select("day", "placed", "arrived",
                    F.sum("change").over(Window.orderBy("day")).cast("bigint").alias("in_transit")))


def user_type_product_mix(fact: DataFrame, user_dim: DataFrame,
                          product_dim: DataFrame) -> DataFrame:
    """Fact sales per user type and product type: fact rows, distinct buyers and summed
    prices; a user or product without a dimension row falls under NULL, and a user id that the
    dimension holds more than once counts once, under its first type.

    The fact is first reduced to one row per (user, product), so only that table
    meets the (size-checked, broadcast when small) dimensions.
    """
    per_pair = fact.groupBy("USER_ID", "PRODUCT_NAME").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(X.price_decimal("PRODUCT_PRICE")).alias("_price"))
    users = broadcast_if_small(user_dim.groupBy("USER_ID").agg(F.min("USER_TYPE").alias("USER_TYPE")))
    types = broadcast_if_small(product_dim.select("PRODUCT_NAME", "PRODUCT_TYPE"))
    return (per_pair.join(users, "USER_ID", "left").join(types, "PRODUCT_NAME", "left")
            .groupBy("USER_TYPE", "PRODUCT_TYPE")
            .agg(F.sum("_rows").cast("bigint").alias("fact_rows"),
                 F.count_distinct("USER_ID").alias("buyers"),
                 F.sum("_price").cast(MONEY).alias("total_price")))


def order_revenue(lines: DataFrame, links: DataFrame, campaign_dim: DataFrame) -> DataFrame:
    """Per order with clean lines: its units, what they cost at catalog prices, and what is left
    after the largest discount of the campaigns that the order availed.

    Lines without a number of units or a price are counted in ``open_lines`` and add nothing
    else.  Orders are summed before the discounts join them.
    """
    units = F.regexp_extract("QUANTITY", "^[0-9]+", 0).try_cast("bigint")
    priced = lines.select("ORDER_ID", units.alias("units"), X.price_decimal("PRODUCT_PRICE").alias("price"))
    amount = F.col("units") * F.col("price")
    known = amount.isNotNull()
    sums = priced.groupBy("ORDER_ID").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~known).alias("open_lines"),
        F.coalesce(F.sum(F.when(known, F.col("units"))), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY).alias("gross"))
    percent = F.regexp_extract("CAMPAIGN_DISCOUNT", r"[0-9]+(\.[0-9]+)?", 0).try_cast(MONEY)
    discounts = campaign_dim.groupBy(F.col("CAMPAIGN_ID").alias("campaign_id")).agg(F.max(percent).alias("percent"))
    availed = (links.where("availed = 1").select("order_id", "campaign_id").distinct()
               .join(broadcast_if_small(discounts), "campaign_id")
               .groupBy(F.col("order_id").alias("ORDER_ID")).agg(F.max("percent").alias("percent")))
    off = F.coalesce("percent", F.lit(0)).cast(MONEY)
    left = F.round(F.col("gross") * (F.lit(100) - off) * F.lit("0.01").cast("decimal(3,2)"), 2)
    return (sums.join(availed, "ORDER_ID", "left")
            .select("ORDER_ID", "lines", "open_lines", "units", "gross", off.alias("discount_percent"),
                    left.cast(MONEY).alias("net")))


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of products that some order holds together: orders with both, orders with
    each, and the lift, how many times more often than by chance they meet.

    An order's distinct products fit in one row, as the catalog bounds them.  Pairs of a product
    with itself carry the orders per product, so one pass over the baskets counts everything.
    """
    baskets = lines.groupBy("ORDER_ID").agg(F.array_sort(F.collect_set("PRODUCT_NAME")).alias("products"))
    firsts = baskets.select("products", F.posexplode("products").alias("place", "product_a"))
    rest = F.slice("products", F.col("place") + 1, F.size("products"))
    pairs = (firsts.select("product_a", F.explode(rest).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    alone = F.when(F.col("product_a") == F.col("product_b"), F.col("orders"))
    total = lines.select(F.count_distinct("ORDER_ID")).scalar().cast("double")
    return (pairs.withColumns({"orders_a": F.max(alone).over(Window.partitionBy("product_a")),
                               "orders_b": F.max(alone).over(Window.partitionBy("product_b"))})
            .where("product_a <> product_b")
            .select("product_a", "product_b", "orders", "orders_a", "orders_b",
                    (F.col("orders") * total / (F.col("orders_a").cast("double") * F.col("orders_b")))
                    .alias("lift")))


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """Number of orders per basket size (distinct clean lines of an order) and their
    share of all orders with lines.  Both steps aggregate partially before shuffling,
    so an order with a very large basket costs one row per map partition."""
    sizes = lines.groupBy("ORDER_ID").agg(F.count(F.lit(1)).alias("lines"))
    counts = sizes.groupBy("lines").agg(F.count(F.lit(1)).alias("orders"))
    return counts.select("lines", "orders",
                         (F.col("orders") / F.sum("orders").over(Window.partitionBy()))
                         .alias("share"))
