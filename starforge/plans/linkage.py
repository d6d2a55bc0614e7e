"""Which rows of the user feeds are the same person, learnt without labelled pairs.

Two rows agree or not on user id, first and last word of the name.  Pairs of one person agree
often, other pairs by chance; expectation maximisation finds how often each, from the number of
pairs with every pattern of agreement.  These numbers come from counts per value, so no pair is
formed to learn from, and only patterns that mean the same person are then looked up as pairs.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping
from functools import reduce
from itertools import combinations, product

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators import broadcast_if_small

FIELDS = ("id", "first", "last")
Pattern = tuple[int, ...]
PATTERNS: tuple[Pattern, ...] = tuple(product((0, 1), repeat=len(FIELDS)))
ROUNDS = 500


@F.pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """A name in lower case, composed characters and single spaces."""
    return names.map(lambda n: " ".join(unicodedata.normalize("NFC", unicodedata.normalize("NFC", n).lower()).split()),
                     na_action="ignore")


def _prepared(feed: DataFrame) -> DataFrame:
    named = feed.select("idx", F.col("user_id").alias("id"), plain_name("name").alias("name"))
    words = F.split("name", " ")
    return broadcast_if_small(named.withColumns({"first": words[0], "last": F.element_at(words, -1)}))


def pattern_counts(a: DataFrame, b: DataFrame) -> dict[Pattern, float]:
    """How many pairs of rows agree on exactly the fields of each pattern."""
    rows = float(a.count()) * b.count()
    at_least = {(0,) * len(FIELDS): rows}
    for size in range(1, len(FIELDS) + 1):
        for fields in combinations(FIELDS, size):
            left, right = (df.groupBy(*fields).agg(F.count(F.lit(1)).cast("double").alias(n)) for df, n in ((a, "x"), (b, "y")))
            pairs = left.join(right, list(fields)).agg(F.sum(F.col("x") * F.col("y"))).first()[0]
            at_least[tuple(int(f in fields) for f in FIELDS)] = pairs or 0.0
    return {p: max(0.0, sum((-1) ** (sum(q) - sum(p)) * n for q, n in at_least.items()
                            if all(x <= y for x, y in zip(p, q, strict=True)))) for p in PATTERNS}


def match_probabilities(counts: Mapping[Pattern, float], rounds: int = ROUNDS) -> dict[Pattern, float]:
    """Probability that a pair with each pattern is one person, by expectation maximisation.

    Fields agree independently within pairs of one person and within the others.  It starts from
    people that agree on nine of ten fields, and others that agree as often as any two rows.
    """
    total = sum(counts.values())
    if not total:
        return dict.fromkeys(counts, 0.0)
    tiny = 1 / (10 * total)
    share = max(counts[PATTERNS[-1]] / total, tiny)
    same = [0.9] * len(FIELDS)
    other = [max(sum(n for p, n in counts.items() if p[i]) / total, tiny) for i in range(len(FIELDS))]

    def likelihood(pattern: Pattern, rates: list[float]) -> float:
        return reduce(lambda x, y: x * y, (r if agree else 1 - r for agree, r in zip(pattern, rates, strict=True)))

    def probability(pattern: Pattern) -> float:
        one, two = share * likelihood(pattern, same), (1 - share) * likelihood(pattern, other)
        return one / (one + two) if one + two else 0.0

    for _ in range(rounds):
        found = {p: probability(p) for p in counts}
        people = sum(n * found[p] for p, n in counts.items())
        if not 0 < people < total:
            break
        for i in range(len(FIELDS)):
            same[i] = min(max(sum(n * found[p] for p, n in counts.items() if p[i]) / people, tiny), 1 - 1e-6)
            other[i] = min(max(sum(n * (1 - found[p]) for p, n in counts.items() if p[i]) / (total - people), tiny), 1 - 1e-6)
        share = people / total
    return {p: probability(p) for p in counts}


def _linked(a: DataFrame, b: DataFrame, probabilities: Mapping[Pattern, float]) -> DataFrame:
    """Pairs (idx_a, idx_b, match_probability) of at least one half."""
    likely = {p: max(chance, 0.5) if all(p) else chance for p, chance in probabilities.items()}
    right = b.select(*(F.col(c).alias(f"{c}_b") for c in b.columns))
    found = []
    for pattern, keys, differ in (((1, 1, 1), ("id", "first", "last"), ()), ((1, 1, 0), ("id", "first"), ("last",)),
                                  ((1, 0, 1), ("id", "last"), ("first",)), ((0, 1, 1), ("name",), ("id",))):
        if likely[pattern] < 0.5:
            continue
        pairs = a.join(right, reduce(lambda x, y: x & y, (F.col(k) == F.col(f"{k}_b") for k in keys)))
        for field in differ:
            pairs = pairs.where(F.col(field) != F.col(f"{field}_b"))
        found.append(pairs.select(F.col("idx").alias("idx_a"), "idx_b", F.lit(float(likely[pattern])).alias("match_probability")))
    return reduce(DataFrame.unionByName, found)


def link_user_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Pairs of rows (feed_a, idx_a, feed_b, idx_b) of different ``feeds`` that are probably the
    same person, with that probability.  ``feeds`` maps names, in order, to rows with idx, user_id
    and name.

    Names are compared without case, Unicode form and extra white space.  Equal ids with equal
    names are always linked; names without a common first or last word, and pairs that differ
    in both id and name, never.  Rows without id or name have no links.
    """
    prepared = {name: _prepared(feed) for name, feed in feeds.items()}
    links = []
    for (name_a, a), (name_b, b) in combinations(prepared.items(), 2):
        pairs = _linked(a, b, match_probabilities(pattern_counts(a, b)))
        links.append(pairs.select(F.lit(name_a).alias("feed_a"), "idx_a", F.lit(name_b).alias("feed_b"), "idx_b", "match_probability"))
    return reduce(DataFrame.unionByName, links)
