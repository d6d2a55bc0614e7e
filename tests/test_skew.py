"""Salted joins on a key holding most of the rows: same rows as the plain join, and
the hot key really is spread over several tasks."""

from collections import Counter

from pyspark.sql import functions as F

from starforge.operators.skew import hot_keys, salted_join, salted_left_join
from starforge.plans import jobs, orders
from tests.helpers import data_dir, rows_of


def skewed(spark):
    # One order holds 300 of 330 lines; an id is NULL; order "c" has no partner.
    big = spark.createDataFrame(
        [("a", i, f"p{i % 7}") for i in range(300)]
        + [("b", i, "p1") for i in range(20)]
        + [("c", i, "p2") for i in range(9)] + [(None, 0, "p3")],
        "k string, n long, p string")
    small = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "z"), (None, "w"), ("d", "v")],
                                  "k string, tag string")
    return big, small


def test_hot_keys_find_the_heavy_key(spark):
    big, _ = skewed(spark)
    hot = {r.k: r._slices for r in hot_keys(big, ["k"], max_rows=40, fraction=1.0).collect()}
    assert hot == {"a": 8}


def test_salted_join_equals_plain_join(spark):
    big, small = skewed(spark)
    hot = hot_keys(big, ["k"], max_rows=40, fraction=1.0)
    for how in ("inner", "left"):
        plain = Counter(map(tuple, big.join(small, "k", how).select("k", "n", "p", "tag").collect()))
        salted = Counter(map(tuple, salted_join(big, small, ["k"], hot, how)
                             .select("k", "n", "p", "tag").collect()))
        assert salted == plain, how


def test_salted_join_spreads_the_hot_key(spark):
    # Plan the join as for large tables: a shuffle join with uncoalesced partitions.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    previous = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        big, small = skewed(spark)
        hot = hot_keys(big, ["k"], max_rows=40, fraction=1.0)
        joined = salted_join(big, small, ["k"], hot).where(F.col("k") == "a")
        per_task = joined.groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in per_task) == 600
    assert len(per_task) > 1
    assert max(r["count"] for r in per_task) < 600


def test_fact_with_salted_orders_equals_plain_fact(spark):
    from starforge.plans.warehouse import Warehouse

    w = Warehouse(spark, data_dir("odd"))
    ids = w.feeds["line_feed"].select(F.col("order_id").alias("ORDER_ID"))
    hot = hot_keys(ids, ["ORDER_ID"], max_rows=1, fraction=1.0)
    assert hot.count() > 0
    args = (w.order_lines_clean, w.order_assignments, w.order_headers_clean,
            w.order_campaign_links)
    salted = rows_of(orders.transaction_fact(*args, hot).collect())
    plain = rows_of(orders.transaction_fact(*args).collect())
    assert salted == plain
    assert rows_of(jobs.transaction_fact(spark, data_dir("odd")).collect()) == plain


def test_order_dimension_with_salted_headers_equals_plain(spark):
    from starforge.plans.warehouse import Warehouse

    w = Warehouse(spark, data_dir("odd"))
    ids = w.order_headers_clean.select("ORDER_ID").unionByName(
        w.order_delays_clean.select(F.col("order_id").alias("ORDER_ID")))
    hot = hot_keys(ids, ["ORDER_ID"], max_rows=1, fraction=1.0)
    assert hot.count() > 0
    args = (w.order_headers_clean, w.order_delays_clean, w.order_campaign_links,
            w.order_lines_clean)
    salted = rows_of(orders.order_dimension(*args, hot).collect())
    plain = rows_of(orders.order_dimension(*args).collect())
    assert salted == plain
    assert rows_of(jobs.order_dimension(spark, data_dir("odd")).collect()) == plain


def test_salted_left_join_equals_left_join(spark):
    big, small = skewed(spark)
    hot = hot_keys(big, ["k"], max_rows=40, fraction=1.0)
    plain = Counter(map(tuple, small.join(big, "k", "left").select("k", "tag", "n", "p").collect()))
    salted = Counter(map(tuple, salted_left_join(small, big, ["k"], hot)
                         .select("k", "tag", "n", "p").collect()))
    assert salted == plain
