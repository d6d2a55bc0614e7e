"""DataFrame -> DataFrame building blocks of the warehouse jobs."""

from starforge.operators.columns import (cast_columns, drop_columns, drop_first_column,
                                         fill_nulls, impute_where, rename_columns,
                                         select_columns, update_where)
from starforge.operators.dedup import (dedup_counts, distinct_rows, distinct_values,
                                       first_order_per_key, flag_duplicate_groups,
                                       flag_repeats, keep_first, key_uniqueness)
from starforge.operators.joins import (broadcast_if_small, join_by_position, join_composite,
                                       join_full_outer, join_inner, join_left_default,
                                       keep_referenced, lookup_by_name, name_map,
                                       null_safe_join, reconcile_shards)
from starforge.operators.keys import (bump_duplicate_ids, reassign_duplicate_ids,
                                      rekey_assignments, unused_ids, used_numbers)
from starforge.operators.positions import with_dense_position, with_split_position
from starforge.operators.sets import add_default_member, union_distinct, union_shards

# Name of the dense positional numbering in the operator catalog of the README.
with_row_position = with_dense_position

__all__ = [
    "add_default_member", "broadcast_if_small", "bump_duplicate_ids", "cast_columns",
    "dedup_counts", "distinct_rows", "distinct_values", "drop_columns", "drop_first_column",
    "fill_nulls", "first_order_per_key", "flag_duplicate_groups", "flag_repeats",
    "impute_where", "join_by_position", "join_composite", "join_full_outer", "join_inner",
    "join_left_default", "keep_first", "keep_referenced", "key_uniqueness", "lookup_by_name",
    "name_map", "null_safe_join", "reassign_duplicate_ids", "reconcile_shards", "rekey_assignments",
    "rename_columns", "select_columns", "union_distinct", "union_shards", "unused_ids",
    "update_where", "used_numbers", "with_dense_position", "with_row_position",
    "with_split_position",
]
