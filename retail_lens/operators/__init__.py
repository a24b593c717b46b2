"""Relational building blocks shared by the reports."""

from retail_lens.operators.relational import (
    broadcast_if_small,
    distinct_count_nonnull,
    extreme_row_per_key,
    fits,
    left_join_splitting_keys,
    left_join_spreading_nulls,
    nulls_last_key,
    sum_or_zero,
    union_all,
    with_membership,
)

__all__ = [
    "broadcast_if_small",
    "distinct_count_nonnull",
    "extreme_row_per_key",
    "fits",
    "left_join_splitting_keys",
    "left_join_spreading_nulls",
    "nulls_last_key",
    "sum_or_zero",
    "union_all",
    "with_membership",
]
