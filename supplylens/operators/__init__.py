"""DataFrame operators (``DataFrame -> DataFrame``) and aggregate expressions."""

from .aggregates import (
    count_distinct_null_as_value,
    coverage_rate,
    deduplicate,
    find_duplicates,
    pivot_presence,
    sum_or_zero,
    summarize_by_type,
)
from .cleaning import (
    clean_name,
    clean_names,
    filter_not_in,
    flag,
    promote_hierarchy,
    transform_by_type,
)
from .joins import (
    anti_join,
    left_join_aggregate,
    left_join_mapped,
    left_join_natural,
    restrict_to_values,
    semi_join,
)
from .sets import conform_to, sort_rows, union_by_name

__all__ = [
    "anti_join", "clean_name",
    "clean_names", "conform_to", "count_distinct_null_as_value", "coverage_rate",
    "deduplicate", "filter_not_in", "find_duplicates", "flag", 
    "left_join_aggregate", "left_join_mapped", "left_join_natural", "pivot_presence",
    "promote_hierarchy", "restrict_to_values", "semi_join", 
    "sort_rows", "sum_or_zero", "summarize_by_type", "transform_by_type", "union_by_name",
]
