"""Secrets against Python's own search.  All credentials are made up for these tests."""

import re

from starforge.llm.secrets import BASE_RULES, RULES, find_secrets, secrets_in_corpus, trigram_query

SCHEMA = "doc_id long, text string, kinds string, low string"
TEXTS = [
    "password=abcdef", "PassWord : 'é' token=\"0123456789abcdef0123456789abcdef\"", "secret: token: abcdefgh",
    "é" * 5 + "api_key = \"k-_.=/+A1b2c3\" apikey:abc passwd:123456", "AKIA" + "Z" * 16 + " AKIAAKIA AKIA" + "7" * 40,
    "f" * 24, "f" * 23, "xf" * 3 + "0" * 30 + "G" + "a" * 25, None, "", "ghp_" + "a1" * 18, "-----BEGIN RSA PRIVATE KEY-----",
    "token=" + "ab " * 5000 + "token=abcdefg", "password\n=abcdefgh", "tok en key pass word",
]


def _brute_force(text, rules):
    found = []
    for order, rule in enumerate(rules):
        for match in re.finditer(rule.pattern, text or ""):
            if len(match.group(rule.group)) >= rule.least:
                found.append((match.start(), order, rule.kind, match.end()))
    return sorted(found)


def test_spans_match_a_plain_search(spark):
    rows = list(enumerate(TEXTS)) + [(3, TEXTS[3])]
    out = find_secrets(spark.createDataFrame([(i, t, "a", "b") for i, t in rows], SCHEMA)).collect()
    assert len(out) == len(rows)
    for r in out:
        assert list(map(tuple, r.secrets)) == _brute_force(TEXTS[r.doc_id], RULES), TEXTS[r.doc_id]


def test_corpus_matches_a_plain_search(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    out = secrets_in_corpus(spark, folder).collect()
    assert len(out) == len(texts)
    for r in out:
        expected = _brute_force(texts[r.doc_id], RULES)
        assert r.spans == ",".join(f"{k}:{s}:{e}" for s, _, k, e in expected)
        assert r.n_assign == sum(k == "assign" for _, _, k, _ in expected)


def test_queries_name_mandatory_trigrams():
    queries = {r.kind: trigram_query(r.pattern) for r in RULES}
    assert queries["hex"] == []
    assert queries["access"] == [[frozenset({"aki", "kia"})]]
    assert len(queries["assign"]) == 1 and frozenset({"tok", "oke", "ken"}) in queries["assign"][0]
    assert len(queries["assign"][0]) == 6


def test_empty_table(spark):
    assert find_secrets(spark.createDataFrame([], SCHEMA), BASE_RULES).collect() == []
