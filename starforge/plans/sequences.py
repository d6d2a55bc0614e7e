"""What users buy one after the other: the most common sequences of products over their orders."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import ntz_micros
from starforge.operators.joins import broadcast_if_small as written
from starforge.plans.buyers import buying_times

#: Purchases whose users are counted together in one task, about.
GROUP_PURCHASES = 200_000


def purchases(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct (user, product, time) of the orders that have a user and a time."""
    products = lines.select("ORDER_ID", F.col("PRODUCT_NAME").alias("product")).where("product IS NOT NULL").distinct()
    return (products.join(buying_times(headers), "ORDER_ID")
            .select(F.col("USER_ID").alias("user"), "product", F.col("ORDER_TIME").alias("time")).distinct())


def _pairs(spans: DataFrame) -> DataFrame:
    """Users per pair of different products: those who first bought one before they last bought the other."""
    later = spans.select("user", F.col("product").alias("next"), F.col("last").alias("next_last"))
    return (spans.join(later, "user").where("first < next_last AND product <> next")
            .groupBy("product", "next").agg(F.count(F.lit(1)).alias("users"))
            .select(F.array("product", "next").alias("products"), "users"))


def _most_followed(sequences: DataFrame, top: int) -> tuple[DataFrame, int]:
    """The first ``top`` sequences, and the number of users that a longer one must exceed to be among them."""
    best = written(sequences.orderBy(F.desc("users"), F.size("products"), "products").limit(top))
    rows, least = best.agg(F.count(F.lit(1)), F.min("users")).first()
    return best, least if rows == top else 0


def _common_products(spans: DataFrame, top: int) -> DataFrame:
    """``spans`` without products that too few users bought for any place among the ``top`` pairs.

    The pairs of the most popular products alone already set a number of users to reach.
    """
    buyers = written(spans.groupBy("product").agg(F.count(F.lit(1)).alias("buyers")))
    popular = buyers.orderBy(F.desc("buyers"), "product").limit(2 * math.isqrt(top) + 2)
    _, least = _most_followed(_pairs(spans.join(popular, "product", "left_semi")), top)
    return spans.join(buyers.where(F.col("buyers") >= least), "product", "left_semi")


def _one_longer(common: set[tuple[str, ...]], length: int) -> list[tuple[str, ...]]:
    """Sequences of ``length`` + 1 different products that are in ``common`` whichever one is left out."""
    following = defaultdict(list)
    for sequence in common:
        if len(sequence) == length:
            following[sequence[:-1]].append(sequence[-1])
    grown = ((*s, product) for s in common if len(s) == length for product in following[s[1:]] if product not in s)
    return sorted(g for g in grown if all(g[:i] + g[i + 1:] in common for i in range(length)))


def _followers(bought: DataFrame, sequences: list[tuple[str, ...]]) -> DataFrame:
    """Users per sequence.  Users are dealt over groups, and each group walks through all sequences,
    so that nothing is stored or shuffled per user and sequence."""
    number = {product: i for i, product in enumerate(sorted(set().union(*sequences)))}
    tree: dict = {}
    for place, sequence in enumerate(sequences):
        node = tree
        for product in sequence[:-1]:
            node = node.setdefault(number[product], {})
        node[number[sequence[-1]]] = place

    def count(group: pa.Table) -> pa.Table:
        user = group["user"].combine_chunks().dictionary_encode()
        times, time = np.unique(group["time"].to_numpy(), return_inverse=True)
        room = len(times) + 1
        # One number per purchase, ordered by user, product and time.
        keys = np.sort((user.indices.to_numpy().astype(np.int64) * len(number) + group["product"].to_numpy()) * room + time)
        users = np.zeros(len(sequences), np.int64)

        def follow(node: dict, buyers: np.ndarray, since: np.ndarray) -> None:
            for product, below in node.items():
                first = (buyers * len(number) + product) * room
                found = keys[np.minimum(np.searchsorted(keys, first + since), len(keys) - 1)] - first
                bought_it = (found >= since) & (found < room)
                if isinstance(below, dict):
                    follow(below, buyers[bought_it], found[bought_it] + 1)
                else:
                    users[below] = bought_it.sum()

        everyone = np.arange(len(user.dictionary), dtype=np.int64)
        follow(tree, everyone, np.zeros_like(everyone))
        return pa.table({"place": np.flatnonzero(users), "users": users[users > 0]})

    spark = bought.sparkSession
    numbers = spark.createDataFrame(list(number.items()), "name string, number long")
    places = spark.createDataFrame([(i, list(s)) for i, s in enumerate(sequences)], "place long, products array<string>")
    own = bought.join(F.broadcast(numbers), F.col("product") == F.col("name")).select(
        "user", F.col("number").alias("product"), ntz_micros("time").alias("time"))
    groups = own.count() // GROUP_PURCHASES + 1
    counted = (own.groupBy(F.pmod(F.xxhash64("user"), F.lit(groups)).alias("group")).applyInArrow(count, "place long, users long")
               .groupBy("place").agg(F.sum("users").alias("users")))
    return counted.join(F.broadcast(places), "place").select("products", "users")


def purchase_sequences(headers: DataFrame, lines: DataFrame, top: int = 1000) -> DataFrame:
    """The ``top`` sequences of two or more different products that most users follow: products,
    users, and their share of all users with purchases.

    A user follows a sequence if they bought its products in that order, each at a strictly later
    time than the one before.  At equal numbers shorter sequences come first, then the smaller first
    differing product.  Repeated rows change nothing; without purchases the result is empty.

    Sequences grow by one product at a time from those that more users follow than the last of the
    best ``top`` so far.  No longer sequence has more users than its parts, so none is missed, and
    fewer than ``top`` sequences are ever extended, however many orders there are.
    """
    bought = written(purchases(headers, lines))
    spans = written(bought.groupBy("user", "product").agg(F.min("time").alias("first"), F.max("time").alias("last")))
    best, least = _most_followed(_pairs(_common_products(spans, top)), top)
    length = 2
    while longer := _one_longer({tuple(r.products) for r in best.where(F.col("users") > least).collect()}, length):
        best, least = _most_followed(best.unionByName(_followers(bought, longer)), top)
        length += 1
    everyone = spans.select("user").distinct().count()
    return best.select("products", "users", (F.col("users") / F.lit(everyone)).alias("share"))
