"""Purchase sequences against counting every ordered choice of products, on orders made up here."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from starforge.plans import sequences
from starforge.plans.sequences import purchase_sequences

HEADERS = "ORDER_ID string, USER_ID string, TRANSACTION_DATE timestamp_ntz"
LINES = "ORDER_ID string, PRODUCT_NAME string, users long"


def _follows(baskets, sequence):
    at = None
    for product in sequence:
        later = [t for t, products in baskets.items() if product in products and (at is None or t > at)]
        if not later:
            return False
        at = min(later)
    return True


def _brute_force(headers, lines, top):
    first = {}
    for order, user, at in headers:
        if user is not None and at is not None:
            first[order] = min(first.get(order, (at, user)), (at, user))
    users = defaultdict(lambda: defaultdict(set))
    for order, product, _ in lines:
        if order in first and product is not None:
            users[first[order][1]][first[order][0]].add(product)
    counts = Counter()
    for baskets in users.values():
        bought = set().union(*baskets.values())
        for length in range(2, len(bought) + 1):
            counts.update(s for s in permutations(sorted(bought), length) if _follows(baskets, s))
    best = sorted(counts.items(), key=lambda c: (-c[1], len(c[0]), c[0]))[:top]
    return {(s, n, n / len(users)) for s, n in best}


@pytest.mark.parametrize("top", [7, 40, 5000])
def test_sequences_match_counting_all(spark, top):
    rng = random.Random(top)
    start = dt.datetime(2023, 5, 1)
    headers = [(f"o{i}", rng.choice(["hot", None, *(f"u{k}" for k in range(12))]),
                rng.choice([None, *(start + dt.timedelta(days=d) for d in range(9))])) for i in range(70)]
    headers += headers[:9] + [("o3", "u1", start), ("o3", "u0", start)]
    lines = [(f"o{rng.randrange(75)}", rng.choice(["Tea", "Tea", "Tea", "Cup", "Éclair", "Pot", None]), 1) for _ in range(150)]
    out = purchase_sequences(spark.createDataFrame(headers, HEADERS), spark.createDataFrame(lines + lines[:20], LINES), top)
    assert {(tuple(r.products), r.users, r.share) for r in out.collect()} == _brute_force(headers, lines, top)


def test_no_purchases(spark):
    assert purchase_sequences(spark.createDataFrame([], HEADERS), spark.createDataFrame([], LINES)).collect() == []


def test_nothing_is_written_per_user_and_sequence(spark, monkeypatch):
    rows = []

    def counted(df, write=sequences.written):
        rows.append((out := write(df)).count())
        return out

    monkeypatch.setattr(sequences, "written", counted)
    start = dt.datetime(2023, 5, 1)
    headers = [(f"o{u}-{i}", f"u{u}", start + dt.timedelta(days=i)) for u in range(50) for i in range(12)]
    lines = [(order, f"p{order.split('-')[1]}", 1) for order, _, _ in headers]
    found = purchase_sequences(spark.createDataFrame(headers, HEADERS), spark.createDataFrame(lines, LINES), 300).collect()
    assert len(found) == 300 and {r.users for r in found} == {50} and max(len(r.products) for r in found) == 4
    assert max(rows) <= len(headers)
