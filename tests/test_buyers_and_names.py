"""Closest names, as-of joins, buyer sketches and the id reviews against plain Python."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from starforge.operators.asof import last_value_before
from starforge.operators.similar import closest_names
from starforge.plans import buyers, jobs
from starforge.plans.orders import reconcile_assignments
from starforge.plans.warehouse import Warehouse
from tests.helpers import data_dir


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = _next_row(row, i, x, b)
    return row[-1]


def _next_row(row, i, x, b):
    new = [i]
    for j, y in enumerate(b, 1):
        new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
    return new


@pytest.mark.parametrize("most", [1, 2])
def test_closest_names(spark, most):
    draw = random.Random(most)
    words = ["".join(draw.choice("abé") for _ in range(draw.randint(0, 6))) for _ in range(120)]
    names, catalog = set(words[:60]), set(words[60:])
    expected = {}
    for name in names:
        near = sorted((distance(name, c), c) for c in catalog)
        if near[0][0] <= most:
            best = [c for d, c in near if d == near[0][0]]
            expected[name] = (near[0][0], len(best), best[0] if len(best) == 1 else None)
    found = closest_names(spark.createDataFrame([(w,) for w in [*words[:60], None]], "name string"),
                          spark.createDataFrame([(w,) for w in [*words[60:], None]], "item string"), "name", "item", most)
    assert {r.name: (r.edits, r.candidates, r.item) for r in found.collect()} == expected


def test_deletions_are_not_broadcast(spark):
    names = spark.createDataFrame([("organic lamp",), ("desk lmp",)], "name string")
    catalog = spark.createDataFrame([("Organic Lamp",), ("desk lamp",)], "item string")
    found = closest_names(names, catalog, "name", "item")
    assert {(r.name, r.edits, r.item) for r in found.collect()} == {("organic lamp", 2, "Organic Lamp"), ("desk lmp", 1, "desk lamp")}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [_rest" in plan and "BroadcastHashJoin [_rest" not in plan


def test_last_value_before(spark):
    draw = random.Random(4)
    start = dt.datetime(2024, 1, 1)
    rows = [(i, draw.choice(["hot", "hot", "u1", "u2"]), start + dt.timedelta(hours=draw.randint(0, 200)),
             draw.choice([None, None, "x", "y", "z"])) for i in range(400)]
    found = last_value_before(spark.createDataFrame(rows, "id long, user string, at timestamp_ntz, code string"), "user", "at", "code")
    for r in found.collect():
        earlier = [(at, code) for _, user, at, code in rows if user == r.user and at < r.at and code]
        last = max((at for at, _ in earlier), default=None)
        assert (tuple(r.last) if r.last else None) == (
            (last, min(code for at, code in earlier if at == last)) if earlier else None)
    assert found.count() == len(rows)


def test_last_campaign_before_order(spark):
    w = Warehouse(spark, data_dir("odd"))
    used, orders = defaultdict(list), {}
    for r in w.order_campaign_links.collect():
        if r.availed == 1:
            used[r.order_id].append(r.campaign_id)
    for r in w.order_headers_clean.collect():
        if r.USER_ID is not None and r.TRANSACTION_DATE is not None:
            orders[r.ORDER_ID] = min(orders.get(r.ORDER_ID, (dt.datetime.max, "")), (r.TRANSACTION_DATE, r.USER_ID))
    by_user = defaultdict(list)
    for order, (at, user) in orders.items():
        by_user[user] += [(at, c) for c in used.get(order, [])]
    expected = {}
    for order, (at, user) in orders.items():
        earlier = [x for x in by_user[user] if x[0] < at]
        last = max((x[0] for x in earlier), default=None)
        expected[order] = (user, at, min(c for t, c in earlier if t == last) if earlier else None,
                           (at - last).days if earlier else None)
    found = jobs.last_campaign_before_order(spark, data_dir("odd")).collect()
    assert {r.ORDER_ID: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)
    assert any(e[2] for e in expected.values())


def test_active_buyers_and_other_spans(spark, tmp_path):
    headers = Warehouse(spark, data_dir("sf0.01")).order_headers_clean
    daily = buyers.store_daily_buyers(headers, str(tmp_path / "daily"))
    seen = defaultdict(set)
    for r in headers.collect():
        if r.USER_ID is not None and r.TRANSACTION_DATE is not None:
            seen[r.TRANSACTION_DATE.date()].add(r.USER_ID)

    def exact(last, days):
        return len(set().union(*(seen.get(last - dt.timedelta(d), ()) for d in range(days))))

    found = buyers.active_buyers(daily).collect()
    assert sorted(r.day for r in found) == [min(seen) + dt.timedelta(d) for d in range((max(seen) - min(seen)).days + 1)]
    for r in found:
        for estimate, days in ((r.day_buyers, 1), (r.week_buyers, 7), (r.month_buyers, 30)):
            assert estimate == pytest.approx(exact(r.day, days), rel=0.05)
    year = spark.createDataFrame([(min(seen), max(seen)), (dt.date(1999, 1, 1), dt.date(1999, 2, 1))],
                                 "first_day date, last_day date")
    estimates = {r.last_day: r.buyers for r in buyers.buyers_between(daily, year).collect()}
    assert estimates[dt.date(1999, 2, 1)] == 0
    assert estimates[max(seen)] == pytest.approx(exact(max(seen), 5000), rel=0.05)


def test_recovered_order_lines(spark):
    folder = data_dir("odd")
    catalog = {r.PRODUCT_NAME: r for r in Warehouse(spark, folder).product_dimension.collect()}
    found = jobs.recovered_order_lines(spark, folder).collect()
    assert sorted((r.order_id, r.line_name) for r in found) == sorted(
        (r.order_id, r.product_name) for r in jobs.unmatched_order_lines(spark, folder).collect())
    for r in found[:40]:
        title = spark.range(1).select(jobs.X.title_case(jobs.orders.F.lit(r.line_name))).first()[0]
        near = min(distance(title, name) for name in catalog)
        best = [name for name in catalog if distance(title, name) == near] if near <= 2 else []
        assert (r.edits, r.candidates) == ((near, len(best)) if best else (None, 0))
        assert (r.catalog_name, r.catalog_id) == ((best[0], catalog[best[0]].PRODUCT_ID) if len(best) == 1 else (None, None))


def test_reconcile_assignments(spark):
    shards = [[("o1", "MERCHANT0412", "s"), ("o1", "MERCHANT00412", "s"), ("o1", "MERCHANT00412", "s"), ("o2", "MERCHANT00001", None)],
              [("o2", "MERCHANT00001", None)], [("o3", "MERCHANT00002", "s")]]
    frames = [spark.createDataFrame(rows, "order_id string, merchant_id string, staff_id string") for rows in shards]
    assert sorted((tuple(r) for r in reconcile_assignments(frames).collect()), key=str) == [
        ("o1", "MERCHANT00412", "s", 2, 0, 0), ("o2", "MERCHANT00001", None, 1, 1, 0), ("o3", "MERCHANT00002", "s", 0, 0, 1)]


def test_shared_ids_review(spark):
    folder = data_dir("odd")
    found = jobs.shared_ids_review(spark, folder).collect()
    rows = spark.read.parquet(f"{folder}/staff.parquet").collect()
    expected = set()
    for r in rows:
        same = [x for x in rows if x.staff_id == r.staff_id]
        if len(same) > 1:
            names = {None if x.name is None else " ".join(x.name.lower().split()) for x in same}
            expected.add((r.idx, r.staff_id, r.name, len(same), len(names)))
    assert {tuple(r)[1:] for r in found if r.table_name == "staff"} == expected and expected
