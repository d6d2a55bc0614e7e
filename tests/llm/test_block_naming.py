"""Groups of equal texts against a dictionary of the texts."""

import hashlib
import random

import pytest

from starforge.llm.block_naming import exact_groups

SCHEMA = "doc_id long, text string, place string, name string, row long"


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("partitions", [1, 7])
def test_equal_texts_share_an_identity(spark, partitions):
    rng = random.Random(8)
    bases = ["".join(rng.choices("aAbÉé ", k=k)) for k in (0, 1, 15, 16, 17, 32, 33, 100, 200, 1000)]
    texts = [None, "", "É", "é", "a" * 64, "A" * 64, "a" * 65, "a" * 48]
    texts += [rng.choice([str.lower, str])(b) if "É" not in b else b for b in rng.choices(bases, k=150)]
    texts += [bases[9][:500] + "x" + bases[9][501:]]
    rows = [(i * 3 - 90, t) for i, t in enumerate(texts)] + [(-90, None)]
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in rows], SCHEMA).repartition(partitions)
    groups = {}
    for i, t in rows:
        groups.setdefault(_lower(t), []).append(i)
    expected = sorted((i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
                      for t, g in groups.items() for i in g)
    assert sorted(map(tuple, exact_groups(docs, 16).collect())) == expected


def test_empty_table(spark):
    assert exact_groups(spark.createDataFrame([], SCHEMA)).collect() == []
