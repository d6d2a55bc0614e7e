"""Record linkage on made-up people, with the pairs counted one by one."""

import random
from itertools import product

import pytest

from starforge.plans.linkage import FIELDS, PATTERNS, _prepared, link_user_feeds, match_probabilities, pattern_counts

SCHEMA = "idx long, user_id string, name string"


@pytest.fixture(scope="module")
def people():
    # Invented names and ids.
    draw = random.Random(9)
    firsts, lasts = [f"Ana{i}" for i in range(15)], [f"Bél{i}" for i in range(15)]
    names = [f"{draw.choice(firsts)} {draw.choice(lasts)}" for _ in range(300)]
    first = [(i, f"USER{i}", n) for i, n in enumerate(names)]
    second = [(1000 + i, f"USER{i}" if i % 50 else f"USER{i + 7}", n.upper().replace("É", "É") + " ") for i, n in enumerate(names)]
    return first, second


def test_pattern_counts(spark, people):
    frames = [_prepared(spark.createDataFrame(rows, SCHEMA)) for rows in people]
    a, b = ([tuple(r[f] for f in FIELDS) for r in df.collect()] for df in frames)
    expected = dict.fromkeys(PATTERNS, 0)
    for x, y in product(a, b):
        expected[tuple(int(i == j) for i, j in zip(x, y, strict=True))] += 1
    assert pattern_counts(*frames) == expected


def test_links(spark, people):
    first, second = people
    feeds = {"a": spark.createDataFrame([*first, (900, "USER1", None)], SCHEMA), "b": spark.createDataFrame(second, SCHEMA)}
    found = {(r.idx_a, r.idx_b): r.match_probability for r in link_user_feeds(feeds).collect()}
    same = {(i, 1000 + i) for i in range(300) if i % 50}
    assert same <= found.keys()
    assert all(0.5 <= p <= 1 for p in found.values())
    assert len(found.keys() - same) <= 6


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert link_user_feeds({"a": empty, "b": empty}).count() == 0
    assert match_probabilities(dict.fromkeys(PATTERNS, 0.0)) == dict.fromkeys(PATTERNS, 0.0)
    one = spark.createDataFrame([(1, "u", "A B")], SCHEMA)
    assert link_user_feeds({"a": one, "b": one}).count() == 1
