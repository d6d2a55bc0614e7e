"""Collocations against counting every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from starforge.llm import collocations as mined

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "lang string, text string, score long"


def by_hand(rows, longest=3, min_count=10, covered=50, best=2000):
    f, n = Counter(), Counter()
    for lang, text, *_ in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", tuple(words[i:i + k])) for k in range(1, longest + 1)
                     for i in range(len(words) - k + 1))
    longer = Counter()
    for (lang, p), a in f.items():
        for k in range(2, len(p)):
            for i in range(len(p) - k + 1):
                if a >= min_count:
                    longer[lang, p[i:i + k]] = max(longer[lang, p[i:i + k]], a)
    found = defaultdict(list)
    for (lang, p), a in f.items():
        if len(p) > 1 and a >= min_count and not (longer[lang, p] and 100 * longer[lang, p] >= covered * a):
            score, _, left, right = min((10**6 * a * a // (f[lang, p[:k]] * f[lang, p[k:]]), k, f[lang, p[:k]], f[lang, p[k:]])
                                        for k in range(1, len(p)))
            found[lang].append((-score, -a, " ".join(p).encode(), left, right))
    return sorted((lang, rank, p.decode(), -a, left, right, n[lang], -score) for lang, rows in found.items()
                  for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:best], 1))


def rows_of(frame):
    return sorted(tuple(r) for r in frame.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = ["New", "york", "is", "a", "big", "City", "é", "ÉÉ", "the", "\x1cx"]
    made = [("en" if draw.random() < 0.6 else None if draw.random() < 0.5 else "fr",
             "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n"])
                     for _ in range(draw.randint(0, 60))), 1) for _ in range(150)]
    return [*made, *made[:20], ("en", None, 1), (None, "", 1), ("de", " , ;", 1), ("en", "very long " * 5_000, 1)]


@pytest.mark.parametrize("options", [{}, {"longest": 4, "min_count": 7, "best": 25}, {"min_count": 4, "covered_percent": 90}])
def test_equals_brute_force(spark, rows, options):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    expected = by_hand(rows, options.get("longest", 3), options.get("min_count", 10), options.get("covered_percent", 50),
                       options.get("best", 2000))
    assert expected
    assert rows_of(mined.collocations(docs, **options)) == expected


def test_small_chunks_and_buckets_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(mined, "CHUNK_BYTES", 500)
    monkeypatch.setattr(mined, "BUCKET_BYTES", 2000)
    assert rows_of(mined.collocations(spark.createDataFrame(rows, SCHEMA))) == by_hand(rows)


def test_scores_stay_exact_beyond_64_bits(spark):
    assert rows_of(mined.collocations(spark.createDataFrame([("en", "ab cd\n" * 2_000_000, 1)], SCHEMA)))[0][-1] == 1_000_000


def test_empty_table(spark):
    assert rows_of(mined.collocations(spark.createDataFrame([], SCHEMA))) == []
