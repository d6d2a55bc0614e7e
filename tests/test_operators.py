"""Order-aware deduplication, key repair, positions and joins on hand-made rows."""

import pytest
from pyspark.sql import functions as F

from starforge import operators as O
from starforge.operators.keys import rekey_assignments


def test_keep_first_groups_nulls(spark):
    df = spark.createDataFrame([(0, "a"), (1, "b"), (2, "a"), (3, None), (4, None)],
                               "idx long, k string")
    assert sorted(r.idx for r in O.keep_first(df, ["k"], "idx").collect()) == [0, 1, 3]


def test_bump_duplicate_ids(spark):
    df = spark.createDataFrame([(0, "P00007"), (1, "P00007"), (2, "P00007"), (3, "P99999"),
                                (4, "P99999")], "idx long, id string")
    got = [r.id for r in O.bump_duplicate_ids(df, "id", "idx").orderBy("idx").collect()]
    assert got == ["P00007", "P00008", "P00008", "P99999", "P100000"]


def test_reassign_duplicate_ids(spark):
    df = spark.createDataFrame([(0, "USER10000"), (1, "USER10000"), (2, "USER10001"),
                                (3, "USER10000")], "idx long, user_id string")
    got = [r.user_id for r in O.reassign_duplicate_ids(df, "user_id", "idx").orderBy("idx")
           .collect()]
    assert got == ["USER10000", "USER10002", "USER10001", "USER10003"]


def test_reassign_fails_when_pool_is_exhausted(spark):
    df = spark.createDataFrame([(0, "U10"), (1, "U10"), (2, "U11"), (3, "U11")],
                               "idx long, user_id string")
    with pytest.raises(Exception, match="not enough free numbers"):
        O.reassign_duplicate_ids(df, "user_id", "idx", low=10, high=12).collect()


def test_unused_ids_compare_text(spark):
    df = spark.createDataFrame([("USER0012345",), ("USER12345X9",), ("NODIGITS",)], "user_id string")
    free = {r.number for r in O.unused_ids(df, "user_id", 12344, 12346).collect()}
    assert free == {12344, 12346}


@pytest.mark.parametrize("parts", [3, 8, 40])
def test_dense_position_is_exact_beside_other_columns(spark, parts):
    df = (spark.range(100_000).select((F.col("id") * 7919 % 100_000 * 3 - 150_000).alias("k"),
                                      F.sha2(F.col("id").cast("string"), 256).alias("other"))
          .repartition(parts))
    got = O.with_dense_position(df, "k", "pos", block=1000)
    wrong = got.where(F.col("pos") != (F.col("k") + 150_000) / 3).count()
    assert wrong == 0 and got.count() == 100_000 and got.columns == ["k", "other", "pos"]


def test_many_repeats_get_the_smallest_free_numbers_in_order(spark):
    ids = spark.range(60_000).select(F.col("id").alias("idx"), F.when(F.col("id") < 30_000, F.concat(F.lit("USER"), F.col("id") + 10_000))
                                     .otherwise(F.lit("USER10000")).alias("user_id"), F.lit("x").alias("name"))
    changes = rekey_assignments(ids, "user_id", "idx")
    assert changes.count() == 30_000
    assert changes.where(F.col("new_id") != F.concat(F.lit("USER"), F.col("idx") + 10_000)).count() == 0


def test_join_by_position_cuts_longer_side(spark):
    left = spark.createDataFrame([("A", 0), ("B", 1), ("C", 2)], "order_id string, _pos long")
    right = spark.createDataFrame([("X", 10.0, 0), ("Y", 20.0, 1)],
                                  "rid string, price double, _pos long")
    tag = {"_shard": F.lit(0), "_file": F.lit("f"), "_block": F.lit(0).cast("long")}
    got = O.join_by_position(left.withColumns(tag), right.withColumns(tag))
    assert sorted((r.order_id, r.price) for r in got.collect()) == [("A", 10.0), ("B", 20.0)]


def test_null_safe_join_matches_nulls(spark):
    left = spark.createDataFrame([(None, 1)], "k string, a int")
    right = spark.createDataFrame([(None, 2)], "k string, b int")
    assert O.join_inner(left, right, "k", null_safe=True).count() == 1
    assert O.join_inner(left, right, "k").count() == 0


def test_left_default_only_fills_unmatched(spark):
    left = spark.createDataFrame([("o1",), ("o2",)], "k string")
    right = spark.createDataFrame([("o1", None)], "k string, c string")
    got = dict(O.join_left_default(left, right, "k", {"c": "DEF"}).collect())
    assert got == {"o1": None, "o2": "DEF"}


def test_key_uniqueness_counts_null_once(spark):
    df = spark.createDataFrame([("a",), (None,), (None,)], "k string")
    r = O.key_uniqueness(df, ["k"], "check").first()
    assert (r.row_count, r.distinct_count, r.is_unique) == (3, 2, False)


def test_dedup_counts(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 1)], "x string, y int")
    r = O.dedup_counts(df).first()
    assert (r.row_count, r.distinct_row_count) == (3, 2)


def test_add_default_member_appends_even_if_present(spark):
    df = spark.createDataFrame([("CAMPAIGN00000", "x")], "id string, name string")
    assert O.add_default_member(df, ("CAMPAIGN00000", "No Campaign")).count() == 2


def test_projection_operators(spark):
    df = spark.createDataFrame([(0, "MERCHANT1234", None, 1.9)], "idx long, id string, t string, x double")
    assert O.select_columns(df, ["id", "idx"]).columns == ["id", "idx"]
    assert O.drop_first_column(df).columns == ["id", "t", "x"]
    assert O.drop_columns(df, ["t", "absent"], strict=False).columns == ["idx", "id", "x"]
    with pytest.raises(ValueError):
        O.drop_columns(df, ["absent"])
    assert O.rename_columns(df, {"id": "ID", "absent": "A"}).columns == ["idx", "ID", "t", "x"]
    r = O.update_where(df, "id", F.col("id").rlike("^MERCHANT[0-9]{4}$"), "fixed").first()
    assert r.id == "fixed"
    assert O.fill_nulls(df, {"t": "others"}).first().t == "others"
    assert O.cast_columns(df, {"x": "bigint"}).first().x == 1


def test_set_and_join_operators(spark):
    a = spark.createDataFrame([("o1", "m1")], "order_id string, merchant_id string")
    b = spark.createDataFrame([("o1", "m1"), ("o2", None)], "order_id string, merchant_id string")
    c = spark.createDataFrame([("o3", "s1")], "order_id string, staff_id string")
    assert O.union_shards([a, c]).count() == 2
    assert O.union_distinct([a, b]).count() == 2
    full = O.join_full_outer(a, c, "order_id")
    assert sorted(r.order_id for r in full.collect()) == ["o1", "o3"]
    assert O.reconcile_shards([a, b], ["order_id", "merchant_id"]).count() == 2
    dim = spark.createDataFrame([("m1", "x"), ("m9", "y")], "merchant_id string, name string")
    assert [r.merchant_id for r in O.keep_referenced(dim, b, "merchant_id").collect()] == ["m1"]
    assert O.distinct_values(b, "order_id").count() == 2


def test_flags_for_repeats_and_groups(spark):
    df = spark.createDataFrame([(0, "a"), (1, "a"), (2, "b")], "idx long, k string")
    rep = {r.idx: r.is_repeat for r in O.flag_repeats(df, ["k"], "idx").collect()}
    grp = {r.idx: r.in_duplicate_group for r in O.flag_duplicate_groups(df, ["k"]).collect()}
    assert rep == {0: False, 1: True, 2: False}
    assert grp == {0: True, 1: True, 2: False}


def test_weekly_totals_sorted(spark):
    import datetime as dt
    from starforge.plans.reports import weekly_totals_sorted
    df = spark.createDataFrame([(dt.date(2021, 1, 4), "a", "1.50"), (dt.date(2021, 1, 1), "a", "2.00"),
                                (dt.date(2021, 1, 5), "a", None), (dt.date(2020, 12, 31), "b", "1.00")],
                               "d date, c string, p string")
    got = [tuple(r) for r in weekly_totals_sorted(df, "d", "c", "p").collect()]
    assert [(y, w) for y, w, _, _ in got] == [(2020, 53), (2021, 0), (2021, 1)]
    assert float(got[2][3]) == 1.5
