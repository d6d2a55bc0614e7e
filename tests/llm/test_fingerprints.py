"""Fingerprints: neighbours, edits and resistance to shifts, on random words."""

import random

import pytest

from starforge.llm.fingerprints import (MAX_BYTES, chunk_ends, compare_with_edits, containment, edited_text,
                                        fingerprint, with_next_text)


def _text(seed, words=400):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgé", k=rng.randrange(1, 9))) for _ in range(words))


def test_chunks_cover_the_text_within_bounds():
    data = (_text(1) + "a" * 3000 + _text(2)).encode()
    ends = chunk_ends(data)
    sizes = [b - a for a, b in zip([0, *ends], ends)]
    assert ends[-1] == len(data) and max(sizes) <= MAX_BYTES and min(sizes) > 0
    assert chunk_ends(b"") == [] and chunk_ends(b"a") == [1]


def test_a_shift_changes_few_chunks():
    text = _text(3, 2000)
    shifted = fingerprint("new words first " + text[:5000] + "x" + text[5000:])
    assert containment(fingerprint(text), shifted) > 0.9
    assert containment(fingerprint(text), fingerprint(_text(4, 2000))) < 0.02
    assert containment({}, {}) == 1.0 and containment(fingerprint(text), {}) == 0.0


@pytest.mark.parametrize("ids", [[5], [3, 3], list(range(-40, 900, 7)), [-2**62, 0, 1, 2**62], []])
def test_every_text_meets_the_next_smaller_id(spark, ids):
    texts = {i: None if i == 2 else f"text {i}" for i in ids}
    rows = [(i, texts[i], "x") for i in ids]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string")
    found = {r.doc_id: r.next_text for r in with_next_text(docs).collect()}
    order = sorted(ids, reverse=True)
    assert found == {i: texts[n] or "" for i, n in zip(order, order[1:] + order[:1])}
    assert with_next_text(docs).count() == len(ids)


def test_comparison_with_edits(spark):
    texts = [_text(5), _text(5), "", "é", _text(6, 30000)]
    pairs = [(i, t, texts[(i + 1) % len(texts)]) for i, t in enumerate(texts)]
    out = {r.doc_id: r for r in compare_with_edits(
        spark.createDataFrame(pairs, "doc_id long, text string, next_text string")).collect()}
    assert out[0].fingerprint == out[1].fingerprint and out[0].near_next == 1.0
    assert out[2].fingerprint == "" and out[2].n_chars == 0 and out[3].n_chars == 1
    assert 0.3 < out[1].near_edited < 1.01 and out[4].edited_text == edited_text(texts[4], texts[0])
