"""Joins of texts that differ by a few characters.

Two texts that are at most k edits apart become equal when up to k characters are left out of
each.  So every text is listed under all texts that such deletions leave of it, and an equi-join
on those finds all candidates; only they are compared character by character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without_one(text: Column) -> Column:
    """All texts that leaving out one character of ``text`` gives."""
    places = F.when(F.char_length(text) > 0, F.sequence(F.lit(1), F.char_length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda at: F.concat(F.substring(text, F.lit(1), at - 1),
                                                   F.substring(text, at + 1, F.char_length(text))))


def deletions(text: Column | str, most: int) -> Column:
    """Digests of ``text`` and of what up to ``most`` deletions leave of it, without repeats."""
    text = F.col(text) if isinstance(text, str) else text
    found = level = F.array(text)
    for _ in range(most):
        level = F.array_distinct(F.flatten(F.transform(level, _without_one)))
        found = F.concat(found, level)
    return F.array_distinct(F.transform(found, lambda t: F.xxhash64(t)))


def closest_names(names: DataFrame, catalog: DataFrame, name: str, catalog_name: str, most_edits: int = 2) -> DataFrame:
    """For each different ``name`` of ``names``, the nearest ``catalog_name`` within ``most_edits``.

    An edit inserts, deletes or replaces one character.  Returns ``name``, edits (the least
    distance), candidates (how many catalog names lie there) and ``catalog_name``, which is NULL
    unless there is exactly one.  Names without a catalog name in reach have no row.
    """
    # A name has some hundred deletions, so even a small table of names is worth many tasks, and is
    # far too large to broadcast, which Spark can't tell from the size of the names.  Dealt by the
    # name itself, they would stay in the few tasks of the distinct.
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = names.select(name).where(F.col(name).isNotNull()).distinct().repartition(tasks, F.xxhash64(name))
    right = catalog.select(catalog_name).where(F.col(catalog_name).isNotNull()).distinct().repartition(tasks, F.xxhash64(catalog_name))
    pairs = (left.withColumn("_rest", F.explode(deletions(name, most_edits)))
             .join(right.withColumn("_rest", F.explode(deletions(catalog_name, most_edits))).hint("merge"), "_rest")
             .select(name, catalog_name).distinct())
    near = (pairs.withColumn("edits", F.levenshtein(name, catalog_name, most_edits)).where("edits >= 0")
            .groupBy(name, "edits").agg(F.count(F.lit(1)).alias("candidates"), F.min(catalog_name).alias("_only")))
    best = near.groupBy(name).agg(F.min(F.struct("edits", "candidates", "_only")).alias("_best"))
    return best.select(name, "_best.edits", "_best.candidates",
                       F.when(F.col("_best.candidates") == 1, F.col("_best._only")).alias(catalog_name))
