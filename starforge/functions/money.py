"""Money and flag expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.text import _col


def format_price(c: Column | str) -> Column:
    """Round half-to-even on the binary value times 100 and render exactly two
    decimals without grouping: 1234.5 -> ``1234.50``, 0.125 -> ``0.12``,
    1.015 -> ``1.01``.  NULL stays NULL (``format_number`` would add commas)."""
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string("%.2f", F.rint(c * 100) / 100))


def price_decimal(c: Column | str) -> Column:
    """A two-decimal price text read as ``decimal(18,2)`` for summing."""
    return _col(c).try_cast("decimal(18,2)")


def flag_label(c: Column | str) -> Column:
    """1 -> ``Yes``, 0 -> ``No``, anything else NULL."""
    c = _col(c)
    return F.when(c == 1, F.lit("Yes")).when(c == 0, F.lit("No"))
