"""Relational building blocks shared by the loads, reports and analytics."""

from playmart.operators.keys import changed, merge_dimension, new_rows, with_surrogate_key
from playmart.operators.ranking import best_per_key, distinct_rows, group_count, top_k, top_k_per_group
from playmart.operators.sequence import hour_bucket, previous_row, running_count

__all__ = [
    "best_per_key", "changed", "distinct_rows", "group_count", "hour_bucket", "merge_dimension", "new_rows",
    "previous_row", "running_count", "top_k", "top_k_per_group", "with_surrogate_key",
]
