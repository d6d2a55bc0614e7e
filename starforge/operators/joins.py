"""Joins of the warehouse jobs.

All are equi-joins that keep every matching combination (many-to-many).  Dimension
lookups write their small side once, so that Spark knows its bytes and broadcasts it only
below its threshold; beyond it a shuffle join (with adaptive skew splitting) is used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import title_case
from starforge.operators.positions import with_split_position
from starforge.session import scratch_folder


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df`` read back from a copy in the shared scratch folder.

    It is computed once however many joins use it, and Spark broadcasts it when the size of
    its files is within ``spark.sql.autoBroadcastJoinThreshold``.
    """
    path = scratch_folder(df.sparkSession, "lookup")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL matching NULL, keeping one copy of each key."""
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    joined = left.join(right, cond, how)
    if how == "full":
        merged = [F.coalesce(left[k], right[k]).alias(k) for k in keys]
    elif how == "right":
        merged = [right[k].alias(k) for k in keys]
    else:
        merged = [left[k].alias(k) for k in keys]
    rest_left = [left[c] for c in left.columns if c not in keys]
    rest_right = [right[c] for c in right.columns if c not in keys]
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined
    return joined.select(*merged, *rest_left, *rest_right)


def join_inner(left: DataFrame, right: DataFrame, key: str | Sequence[str],
               null_safe: bool = False) -> DataFrame:
    """Inner equi-join keeping one copy of the key columns."""
    keys = _keys(key)
    return null_safe_join(left, right, keys) if null_safe else left.join(right, keys, "inner")


def join_composite(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Chained inner joins of several frames on the same keys."""
    return reduce(lambda a, b: a.join(b, list(keys), "inner"), frames)


def join_left_default(left: DataFrame, right: DataFrame, key: str | Sequence[str],
                      defaults: Mapping[str, Any]) -> DataFrame:
    """Left join; right-side columns that come out NULL take the given defaults only
    when no right row matched (a matched NULL stays NULL)."""
    keys = _keys(key)
    marked = right.withColumn("_matched", F.lit(True))
    joined = left.join(marked, keys, "left")
    filled = {c: F.when(F.col("_matched").isNull(), F.lit(v)).otherwise(F.col(c))
              for c, v in defaults.items()}
    return joined.withColumns(filled).drop("_matched")


def join_full_outer(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Full outer join; the key is the value of whichever side matched."""
    return left.join(right, _keys(key), "full")


def reconcile_shards(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Chained full outer joins of shards on shared keys, NULL matching NULL."""
    return reduce(lambda a, b: null_safe_join(a, b, keys, "full"), frames)


def keep_referenced(dim: DataFrame, refs: DataFrame, key: str, ref_key: str | None = None) -> DataFrame:
    """Dimension rows whose key occurs in ``refs`` (a semi join: no row multiplication)."""
    ref_key = ref_key or key
    refs = refs.select(F.col(ref_key).alias("_ref")).distinct()
    return dim.join(refs, dim[key] == refs["_ref"], "left_semi")


def join_by_position(left: DataFrame, right: DataFrame,
                     position: str = "row_position") -> DataFrame:
    """Pair row i of ``left`` with row i of ``right``; the longer side is cut.

    Both sides carry scan-order split columns (``_shard``, ``_file``, ``_block``,
    ``_pos``); each is numbered densely and the pair is an equi-join on the number.
    """
    lpos = with_split_position(left, position)
    rpos = with_split_position(right, position)
    return lpos.join(rpos, position, "inner")


def name_map(lines: DataFrame, catalog: DataFrame, name_col: str = "product_name",
             catalog_name: str = "PRODUCT_NAME", how: str = "inner") -> DataFrame:
    """Distinct raw names of ``lines`` (as ``_raw``) joined with the catalog rows whose
    name is the raw name title-cased.

    The distinct combines map-side, so title-casing runs once per distinct name rather
    than once per line, and the map is as small as the set of spellings.
    """
    raw = lines.select(F.col(name_col).alias("_raw")).distinct()
    return (raw.withColumn(catalog_name, title_case("_raw"))
            .join(catalog, catalog_name, how))


def lookup_by_name(lines: DataFrame, catalog: DataFrame, name_col: str = "product_name",
                   catalog_name: str = "PRODUCT_NAME") -> DataFrame:
    """Title-case the line's product name and take the catalog row with that name.

    Lines whose name matches no catalog row are dropped.  A static input is joined on
    the raw name with its ``name_map``; a stream title-cases each arriving line and
    joins the catalog directly.  Either small side is broadcast when its size
    allows, which also keeps a product that holds a large share of all
    lines from landing in a single shuffle partition.
    """
    if lines.isStreaming:
        keyed = (lines.withColumn("_title", title_case(name_col)).drop(name_col)
                 .withColumnRenamed("_title", catalog_name))
        return keyed.join(broadcast_if_small(catalog), catalog_name, "inner")
    names = broadcast_if_small(name_map(lines, catalog, name_col, catalog_name))
    return (lines.withColumnRenamed(name_col, "_raw").join(names, "_raw", "inner")
            .drop("_raw"))
