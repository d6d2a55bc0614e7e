"""Cleansing expressions on hand-made values, including NULL in, NULL out."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge import functions as X


def apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


CASES = [
    (X.pad_id, ["MERCHANT1234", "MERCHANT123", "MERCHANT12345", None],
     ["MERCHANT01234", "MERCHANT123", "MERCHANT12345", None]),
    (lambda c: X.zero_pad(c, 10), ["12345", "123456789012", None],
     ["0000012345", "123456789012", None]),
    (X.title_case, ["men's t-SHIRT 3d", "ultra-light  board", "", None],
     ["Men'S T-Shirt 3D", "Ultra-Light  Board", "", None]),
    (X.standardize_street, ["42 north McADAM 5TH", "0000012 a", "123456 x-RAY", "a   b", None],
     ["00042 North Mcadam 5th", "00012 A", "123456 X-ray", "A B", None]),
    (X.normalize_discount, ["7pct", "7%%", "7percent", "10 percent", "10PCT", None],
     ["7%", "7%", "7%", "10 %", "10PCT", None]),
    (X.normalize_quantity, ["6pieces", "6PCs", "6px", "6pc", "6 pieces", "4piece", None],
     ["6Pieces", "6Pieces", "6Pieces", "6pc", "6 Pieces", "4Pieces", None]),
    (X.clean_company_name, ["Acme.com, Inc.", "Telecom", None], ["Acme Inc.", "Telecom", None]),
    (X.underscores_to_spaces, ["school_supplies", None], ["school supplies", None]),
    (X.repair_mojibake, ["CuraÃ§ao", "Curaçao", "Łódź", "Plain", None],
     ["Curaçao", "Curaçao", "Łódź", "Plain", None]),
    (X.ascii_fold, ["Côte d'Ivoire", "Åland Islands", "Curaçao", "Straße", None],
     ["Cote d'Ivoire", "Aland Islands", "Curacao", "Strasse", None]),
    (X.strip_parenthetical, ["Cocos (Keeling) Islands", "A (x) B (y) C", "None here", None],
     ["Cocos Islands", "A C", "None here", None]),
    (X.normalize_phone, ["1-202-555-0100", "(202) 555.0100", "112", "", "967.555.6365 x84", None],
     ["+2025550100", "+2025550100", "+12", "+", "+967555636584", None]),
    (X.extract_digits, ["USER12a34", "none", None], ["12", None, None]),
    (X.bump_last_five, ["P00007", "PRODUCT99999", "ABCDE", None],
     ["P00008", "PRODUCT100000", "ABCDE", None]),
    (X.standardize_city, ["Louisville/Jefferson", "Louisville", None],
     ["Louisville", "Louisville", None]),
    (X.staff_country, ["Moldova, Republic of", "Korea, Republic of", "CuraÃ§ao", None],
     ["Republic of Moldova", "Korea", "Curaçao", None]),
    (X.merchant_country, ["Moldova, Republic of", "Congo, Democratic Republic of the", None],
     ["Moldova, Republic of", "Congo", None]),
    (X.user_country, ["Moldova, Republic of", "Curaçao", "Cocos (Keeling) Islands", None],
     ["Republic of Moldova", "Curacao", "Cocos Islands", None]),
]


@pytest.mark.parametrize("fn,values,expected", CASES)
def test_text_function(spark, fn, values, expected):
    assert apply(spark, fn, values) == expected


def test_format_price(spark):
    got = apply(spark, X.format_price, [1234.5, 0.125, 1.015, 3.0, None], "double")
    assert got == ["1234.50", "0.12", "1.01", "3.00", None]


def test_flag_label(spark):
    assert apply(spark, X.flag_label, [1, 0, 2, None], "bigint") == ["Yes", "No", None, None]


def test_parse_timestamp(spark):
    got = apply(spark, X.parse_timestamp,
                ["2021-01-01 05:06:07", "2021-01-01T05:06:07", "2021-01-01", "", "bad", None])
    assert got == [dt.datetime(2021, 1, 1, 5, 6, 7), dt.datetime(2021, 1, 1, 5, 6, 7),
                   dt.datetime(2021, 1, 1), None, None, None]


def test_year_week(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2021, 1, 4),),
                                (dt.date(2024, 12, 30),), (dt.date(2024, 1, 1),)], "d date")
    year, week = X.year_week("d")
    assert [tuple(r) for r in df.select(year, week).collect()] == [
        (2021, 0), (2021, 1), (2024, 53), (2024, 1)]


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 3, 10, 0),), (dt.datetime(2024, 1, 7, 23, 59),)],
                               "t timestamp_ntz")
    got = [r[0] for r in df.select(X.week_start("t")).collect()]
    assert got == [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1)]


def test_validity_rules(spark):
    got = apply(spark, X.is_valid_timestamp_text,
                ["2021-01-01 05:06:07", "2021-02-30 00:00:00", "2021-01-01T05:06:07", "x"])
    assert got == [True, False, False, False]
    assert apply(spark, X.is_valid_date_text, ["2020-02-29", "2021-02-29", "20-1-1"]) == [
        True, False, False]


def test_utc_instant_round_trip(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 3, 14, 2, 30),)], "t timestamp_ntz")
    back = df.select(X.instant_wall_clock(X.utc_instant("t"))).first()[0]
    assert back == dt.datetime(2021, 3, 14, 2, 30)


words = st.text(alphabet=st.sampled_from(list("abcXYZ éÅ'-1 _09")), max_size=24)


@settings(max_examples=40, deadline=None)
@given(st.lists(words, min_size=1, max_size=20))
def test_title_case_agrees_with_python(spark, values):
    got = apply(spark, X.title_case, values)
    assert got == [v.title() for v in values]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="0123456789", min_size=1, max_size=14), min_size=1, max_size=20))
def test_zero_pad_agrees_with_zfill(spark, values):
    assert apply(spark, lambda c: X.zero_pad(c, 10), values) == [v.zfill(10) for v in values]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab XY09\t")), max_size=20),
                min_size=1, max_size=20))
def test_street_agrees_with_python_rule(spark, values):
    def rule(s):
        return " ".join(str(int(t)).zfill(5) if t.isdigit() else t[:1].upper() + t[1:].lower()
                        for t in s.split())
    assert apply(spark, X.standardize_street, values) == [rule(v) for v in values]
