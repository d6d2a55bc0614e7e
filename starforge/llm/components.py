"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.staging import staged


def _large_star(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is tied to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are tied to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    around = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return (around.where("a <> b").unionByName(least.select("a", F.col("m").alias("b")))
            .distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b: long) to rows (row, component), component being the smallest node.

    Large and small stars alternate until the edges no longer change; each round is staged
    on shared storage, and hubs only meet aggregations and joins that Spark can split.
    Nodes without an edge to another node have no row.
    """
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = staged(now.where("a <> b").distinct(), "components")
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("row"), F.col("b").alias("component"))
        before = state
        now = staged(_small_star(_large_star(now)), "components")
