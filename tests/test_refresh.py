"""The full refresh: seven tables with the declared schemas, side outputs, the same
result when run again into the same folder, and catalog publication."""

import os
import tempfile

import pytest

from starforge.plans import jobs, orders
from starforge.plans.refresh import publish_catalog_tables, refresh_warehouse, table_counts
from starforge.schemas import STAR_TABLES, TABLES
from tests.helpers import data_dir, rows_of


def test_refresh_twice_gives_same_tables(spark):
    root = tempfile.mkdtemp(prefix="starforge-wh-")
    first = refresh_warehouse(spark, data_dir("odd"), root)
    counts = {r.table_name: r.row_count for r in table_counts(spark, first).collect()}
    fact_rows = rows_of(spark.read.parquet(first["transaction_fact"]).collect())
    second = refresh_warehouse(spark, data_dir("odd"), root)
    again = {r.table_name: r.row_count for r in table_counts(spark, second).collect()}
    assert counts == again and list(counts) == STAR_TABLES
    assert rows_of(spark.read.parquet(second["transaction_fact"]).collect()) == fact_rows
    for name, path in second.items():
        assert spark.read.parquet(path).schema == TABLES[name]
    assert counts["transaction_fact"] == jobs.transaction_fact(spark, data_dir("odd")).count()
    for side in ("unmatched_order_lines", "late_header_rows", "format_quarantine"):
        assert os.path.isdir(os.path.join(os.path.dirname(first["transaction_fact"]), "_staging", side))


def test_failed_refresh_leaves_the_published_tables(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="starforge-fail-")
    refresh_warehouse(spark, data_dir("odd"), root, database="wh_fail", quality=False)
    before = {name: rows_of(spark.table(f"wh_fail.{name}").collect()) for name in STAR_TABLES}

    def fail(*_):
        raise RuntimeError("no fact today")

    monkeypatch.setattr(orders, "transaction_fact", fail)
    with pytest.raises(RuntimeError, match="no fact today"):
        refresh_warehouse(spark, data_dir("sf0.001"), root, database="wh_fail", quality=False)
    assert {name: rows_of(spark.table(f"wh_fail.{name}").collect()) for name in STAR_TABLES} == before


def test_catalog_tables_have_declared_types(spark):
    root = tempfile.mkdtemp(prefix="starforge-cat-")
    described = publish_catalog_tables(spark, data_dir("sf0.001"), root, database="wh_test")
    types = {(r.table_name, r.column_name): r.data_type for r in described.collect()}
    assert types[("order_dimension", "ORDER_DELAYS_IN_DAYS")] == "bigint"
    assert types[("user_dimension", "USER_BIRTHDATE")] == "timestamp_ntz"
    assert spark.table("wh_test.transaction_fact").count() == \
        jobs.transaction_fact(spark, data_dir("sf0.001")).count()
    publish_catalog_tables(spark, data_dir("sf0.001"), root, database="wh_test")
    assert spark.table("wh_test.campaign_dimension").count() == 121
