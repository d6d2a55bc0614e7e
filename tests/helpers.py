"""Shared test helpers: DuckDB views over a feed directory and multiset comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or of ``odd``."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    """Canonical form of one value for cross-engine comparison."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in records)


def assert_same(spark_df, con, sql: str, ordered: bool = False) -> None:
    """The Spark result equals the DuckDB result as a multiset of rows (or as a list)."""
    got_rows = [tuple(r) for r in spark_df.collect()]
    cur = con.execute(sql)
    want_rows = cur.fetchall()
    want_cols = [d[0] for d in cur.description]
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in want_cols], (
        spark_df.columns, want_cols)
    if ordered:
        got = [tuple(norm(v) for v in r) for r in got_rows]
        want = [tuple(norm(v) for v in r) for r in want_rows]
        assert got == want
        return
    got, want = rows_of(got_rows), rows_of(want_rows)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(want.values())} expected; "
                             f"unexpected {extra}; missing {missing}")
