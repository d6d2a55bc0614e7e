"""Mixing against targets computed by hand, and copies against their limits."""

import random

import pytest

from starforge.llm.mixing import mix, repeat_to_weights, source_targets

SCHEMA = "doc_id long, text string, source string, row string, copies long"


def _targets(sizes, weights=(5, 2, 1)):
    """Fills sources up to three times their size, sharing what is left by weight."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        share = {s: 3.0 * sizes[s] if s in full else left * weight[s] / open_weight for s in names}
        over = {s for s in names if s not in full and share[s] > 3 * sizes[s]}
        if not over:
            return share
        full |= over


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 1000, "Z": 5, "é": 70, None: 900}, {"a": 10, "b": 10_000},
    {"only": 7}, {"a": 0, "b": 50, "c": 8}, {"a": 0, None: 0}])
def test_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(rows).collect()}
    assert found == pytest.approx(_targets(sizes))


def _docs(spark, count, seed=5):
    rng = random.Random(seed)
    rows = [(i, " ".join(["w"] * int(rng.paretovariate(0.9)) * rng.randrange(1, 20)), rng.choice(["a"] * 6 + ["b", "c", None]))
            for i in range(count)]
    rows += [(count, None, "a"), (count + 1, "", "b"), (count + 2, "\x0b \n", None)]
    return spark.createDataFrame([(i, t, s, "x", 9) for i, t, s in rows], SCHEMA)


def test_sources_come_near_their_targets(spark):
    docs = _docs(spark, 3000)
    rows = mix(docs).collect()
    assert len(rows) == docs.count()
    by = {}
    for r in rows:
        assert 0 <= r.copies <= 3 and r.size == r.size
        by.setdefault(r.source, []).append(r)
    for own in by.values():
        largest = max(r.size for r in own)
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= largest
        assert sum(r.size for r in own) == own[0].source_size


def test_reruns_agree_however_rows_are_split(spark):
    docs = _docs(spark, 500)
    docs = docs.unionByName(docs.where("doc_id % 7 = 0"))
    first, *others = [sorted(((r.doc_id, r.size, r.copies) for r in mix(docs.repartition(n)).collect())) for n in (1, 3, 7)]
    assert others == [first, first]


def test_repeated_rows_share_their_copies(spark):
    docs = _docs(spark, 200)
    docs = docs.unionByName(docs).unionByName(docs.where("doc_id < 20"))
    wanted = {r.doc_id: r.n for r in mix(docs).groupBy("doc_id").agg({"copies": "sum"}).toDF("doc_id", "n").collect()}
    found = {r.doc_id: r["count"] for r in repeat_to_weights(spark, docs, "").groupBy("doc_id").count().collect()}
    assert found == {i: n for i, n in wanted.items() if n}


def test_documents_are_repeated(spark):
    docs = _docs(spark, 300)
    out = repeat_to_weights(spark, docs, "")
    assert out.columns == docs.columns
    copies = {r.doc_id: r.copies for r in mix(docs).collect()}
    assert {r.doc_id: r["count"] for r in out.groupBy("doc_id").count().collect()} == {i: c for i, c in copies.items() if c}


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], SCHEMA)).collect() == []
