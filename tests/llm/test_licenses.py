"""Licence notices among plain paragraphs, all put together for these tests."""

import random

import pytest

from starforge.llm.licenses import NOTICES, find_licences, licences_in_corpus, train_licence_model

SCHEMA = "doc_id long, text string, pairs string, family string"


def _plain(rng):
    words = "the of and license public general under this work terms version software city river free song".split()
    return " ".join(rng.choices(words, k=30)) + "."


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs = [(i, "\n".join(_plain(rng) for _ in range(5)), "x", "y") for i in range(400)]
    return train_licence_model(spark, spark.createDataFrame(docs, SCHEMA))


def test_notices_are_found_and_plain_text_is_not(spark, model):
    rng = random.Random(2)
    rows, expected = [(900, None, "x", "y"), (901, "", "x", "y"), (902, " \n\n", "x", "y")], {900: [], 901: [], 902: []}
    for i, (family, texts) in enumerate(NOTICES.items()):
        for j, text in enumerate(texts):
            rows.append((20 * i + j, f"{_plain(rng)}\n\n{text.upper() if j else text}\n{_plain(rng)}", "x", "y"))
            expected[20 * i + j] = [(2, family)]
    rows += [(500 + i, "\n".join(_plain(rng) for _ in range(20)), "x", "y") for i in range(100)]
    expected |= {500 + i: [] for i in range(100)}
    out = find_licences(spark.createDataFrame(rows, SCHEMA), model).collect()
    assert {r.doc_id: [(x.paragraph, x.family) for x in r.licences] for r in out} == expected
    assert all(0.5 < x.probability <= 1 for r in out for x in r.licences)


WORDINGS = {
    """/*
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */""": [(1, "GPL")],
    """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version.""": [(1, "LGPL")],
    """// Licensed under the Apache
// License, Version 2.0 (the
// "License"); you may not use
// this file except in compliance
// with the License.""": [(0, "Apache-2.0")],
    "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": [(0, "GPL")],
    "Licensed under the GNU GPL v3": [(0, "GPL")],
    "Licensed under Apache 2.0": [(0, "Apache-2.0")],
    "This work is licensed under the GNU Lesser General Public License v3": [(0, "LGPL")],
    "Dual-licensed under the MIT License and the Apache License, Version 2.0": [(0, "Apache-2.0"), (0, "MIT")],
    "The general public may see this work under the terms of the museum.": [],
}


def test_wrapped_short_and_double_notices(spark, model):
    rows = [(i, text, "x", "y") for i, text in enumerate(WORDINGS)]
    out = find_licences(spark.createDataFrame(rows, SCHEMA), model).collect()
    assert {r.doc_id: [(x.paragraph, x.family) for x in r.licences] for r in out} == dict(enumerate(WORDINGS.values()))


def test_empty_table(spark, model):
    assert find_licences(spark.createDataFrame([], SCHEMA), model).collect() == []


def test_licence_lines_of_a_corpus(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    phrases = {"apache license": "Apache-2.0", "mit license": "MIT", "general public license": "GPL", "cc by-nc": "CC-BY-NC"}
    expected = {r.doc_id: sorted({f for p, f in phrases.items() if p in (r.text or "").lower()}) for r in docs}
    found = {r.doc_id: r.families for r in licences_in_corpus(spark, folder).collect()}
    assert found == expected and sum(map(len, expected.values())) > 5
