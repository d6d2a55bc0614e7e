"""The similarity join against all pairs compared one by one, on texts made up here."""

import random

import pytest

from starforge.llm import ngram_join
from starforge.llm.components import connected_components
from starforge.llm.ngram_join import link_documents

SCHEMA = "doc_id long, text string, row string, component long, n long"


def _shingles(text):
    words = [w for w in (text or "").translate(str.maketrans("ABC", "abc")).split()]
    if not words:
        return set()
    if len(words) < 5:
        return {tuple(words)}
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def _brute_force(rows):
    sets = {i: _shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                lo, hi = sorted((root(a), root(b)))
                parent[hi] = lo
    return {i: (len(sets[i]), root(i)) for i in ids}


def _corpus(seed, docs=220):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(4000)]
    passage = rng.choices(vocabulary, k=40)
    bases = [rng.choices(vocabulary, k=rng.choice([3, 12, 60, 150, 400])) for _ in range(30)]
    rows = []
    for i in range(docs):
        words = list(rng.choice(bases)) if rng.random() < 0.7 else rng.choices(vocabulary, k=50)
        for _ in range(rng.choice([0, 1, 1, 2, 6])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        if rng.random() < 0.3:
            words = words + passage
        rows.append((i * 7 - 50, "  ".join(words) + rng.choice(["", "\n"])))
    return rows + [(5001, None), (5002, ""), (5003, " \t\n"), (5004, "one"), (5005, "one "),
                   (5006, "a b\x0bc"), (5007, "A B C")]


def _run(spark, rows):
    df = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], SCHEMA)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(df).collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_all_pairs(spark, seed):
    rows = _corpus(seed)
    assert _run(spark, rows) == _brute_force(rows)


def test_columns_are_multiplied_in_rounds_when_pairs_are_many(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "PAIRS_PER_ENTRY", 0)
    rows = _corpus(3, docs=120)
    assert _run(spark, rows) == _brute_force(rows)


def test_texts_that_share_a_passage_below_the_threshold_form_no_pairs(spark, monkeypatch):
    shared = " ".join(f"p{i}" for i in range(12))
    rows = [(i, f"{shared} x{i} y{i}") for i in range(300)] + [(900, f"{shared} x7 z"), (901, f"{shared} x7 y7 z")]
    formed, linked = [], ngram_join._linked

    def counted(pairs, *others):
        formed.append(pairs.count())
        return linked(pairs, *others)

    monkeypatch.setattr(ngram_join, "_linked", counted)
    assert _run(spark, rows) == _brute_force(rows)
    assert sum(formed) < 5 * len(rows)


def test_empty_table(spark):
    assert link_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_repeated_rows_stay_and_are_linked(spark):
    df = spark.createDataFrame([(3, "a b c d e f"), (3, "a b c d e f"), (9, "a b c d e f")],
                               "doc_id long, text string")
    out = sorted((r.doc_id, r.component_id) for r in link_documents(df).collect())
    assert out == [(3, 3), (3, 3), (9, 3)]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    out = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    labels = {r.row: r.component for r in out}
    assert all(labels[i] == 0 for i in range(1, 21))
    assert all(labels[i] == 100 for i in range(101, 130))
