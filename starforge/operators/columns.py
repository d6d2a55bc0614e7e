"""Projections and masked updates."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep and order columns."""
    return df.select(*[F.col(f"`{n}`") for n in names])


def drop_columns(df: DataFrame, names: Iterable[str], strict: bool = True) -> DataFrame:
    """Drop columns by name; with ``strict`` a missing name is an error."""
    names = list(names)
    if strict:
        missing = [n for n in names if n not in df.columns]
        if missing:
            raise ValueError(f"columns not found: {missing}")
    return df.drop(*names)


def drop_first_column(df: DataFrame) -> DataFrame:
    """Drop the first column, whatever its name (an export index)."""
    return df.select(*[F.col(f"`{n}`") for n in df.columns[1:]])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Bulk rename; names that are absent are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def update_where(df: DataFrame, column: str, condition: Column, value: Column | Any) -> DataFrame:
    """Masked assignment: ``column`` becomes ``value`` where ``condition`` holds."""
    value = value if isinstance(value, Column) else F.lit(value)
    return df.withColumn(column, F.when(condition, value).otherwise(F.col(column)))


def impute_where(df: DataFrame, column: str, condition: Column, value: Column | Any) -> DataFrame:
    """Fill NULLs of ``column`` only on rows where ``condition`` holds."""
    value = value if isinstance(value, Column) else F.lit(value)
    return df.withColumn(column, F.when(condition & F.col(column).isNull(), value)
                         .otherwise(F.col(column)))


def fill_nulls(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace NULLs per column by a default value."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})
