"""Line removal against a direct count, and the index under insertion and deletion."""

import random
from collections import Counter

import numpy as np

from starforge.llm import line_dedup
from starforge.llm.line_dedup import (CuckooFilter, build_index, delete, drop_repeated_lines, insert,
                                      remove_repeated_lines)

SCHEMA = "doc_id long, text string, n_lines string, key string, shard int"


def _frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in rows], SCHEMA)


def _corpus(seed, docs=60):
    rng = random.Random(seed)
    common = ["Menu\t", " menu", "Éa common line", "éa common line", "x y"]
    rows = []
    for i in range(docs):
        own = [f"line {rng.random()}" for _ in range(rng.randrange(4))]
        lines = own + rng.choices(common, k=rng.randrange(4)) + [""] * rng.randrange(2)
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines)))
    return [*rows, (900, None), (901, ""), (902, "menu\n" * 2000), (903, " \t\n\n")]


def _key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def _expected(rows, min_docs):
    docs = Counter(k for _, t in rows for k in {_key(x) for x in (t or "").split("\n")} if k)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if docs[_key(x)] < min_docs]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def _cleaned(docs, index):
    return {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in remove_repeated_lines(docs, index).collect()}


def test_lines_of_many_documents_go(spark):
    rows = _corpus(1)
    docs = _frame(spark, rows)
    assert _cleaned(docs, build_index(docs, 10)) == _expected(rows, 10)


def test_exact_counts_decide_when_filters_are_too_large(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "FILTER_BYTES", -1)
    rows = _corpus(2)
    docs = _frame(spark, rows)
    assert _cleaned(docs, build_index(docs, 5)) == _expected(rows, 5)


def test_deletion_reverses_insertion(spark):
    first, second = _corpus(3), [(i + 2000, t) for i, t in _corpus(4)]
    a, b = _frame(spark, first), _frame(spark, second)
    index = build_index(a, 12)
    both = insert(index, b)
    assert _cleaned(a, both) == {i: v for i, v in _expected(first + second, 12).items() if i < 2000}
    back = delete(both, b)
    assert sorted(map(tuple, back.counts.collect())) == sorted(map(tuple, index.counts.collect()))
    assert _cleaned(a, back) == _expected(first, 12)


def test_copies_alone_do_not_make_lines_boilerplate(spark):
    rng = random.Random(5)

    def lines(n):
        return [" ".join(f"w{rng.randrange(10**6)}" for _ in range(12)) for _ in range(n)]

    copied, edited = lines(4), lines(8)
    texts = ["\n".join(copied)] * 15 + ["\n".join([*edited, f"edition {i}"]) for i in range(15)]
    pages = [lines(3) for _ in range(12)]
    rows = [(i, t, None) for i, t in enumerate([*texts, *["\n".join(["Home | About", *p]) for p in pages]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    out = {r.doc_id: r.text for r in drop_repeated_lines(spark, docs, "").collect()}
    assert out == dict(enumerate([*texts, *map("\n".join, pages)]))


def test_empty_table(spark):
    docs = _frame(spark, [])
    assert remove_repeated_lines(docs, build_index(docs)).collect() == []


def test_cuckoo_filter_holds_what_it_was_given():
    keys = [np.random.default_rng(i).bytes(16) for i in range(3000)]
    held = CuckooFilter.sized_for(2000)
    held.insert(keys[:2000])
    assert held.contains(keys[:2000]).all()
    assert held.contains(keys[2000:]).mean() < 0.01
    held.delete(keys[:1000])
    assert held.contains(keys[1000:2000]).all()
    assert held.contains(keys[:1000]).mean() < 0.05


def test_a_full_filter_says_maybe():
    keys = [np.random.default_rng(i).bytes(16) for i in range(300)]
    held = CuckooFilter.sized_for(10)
    held.insert(keys)
    assert held.contains(keys).all()
