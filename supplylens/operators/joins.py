"""Joins with explicit NULL semantics.

The source analyses treat a missing key as equal to another missing key when joining and
when testing membership, so every join here is null-safe unless told otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def restrict_to_values(df: DataFrame, column: str, values: DataFrame, value_column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals a value of ``values[value_column]``, plus rows where it is NULL.

    Meant for ``df`` stored partitioned on ``column``, such as month folders that a new extract
    touches. The values become a scalar subquery, so Spark reads only the matching partitions.
    NULL rows are always kept, since equality cannot match them.
    """
    wanted = values.agg(F.collect_set(value_column)).scalar()
    return df.filter(F.col(column).isNull() | F.array_contains(wanted, F.col(column)))


def _key_pairs(on: Mapping[str, str] | Sequence[str] | str) -> list[tuple[str, str]]:
    if isinstance(on, str):
        return [(on, on)]
    if isinstance(on, Mapping):
        return list(on.items())
    return [(k, k) for k in on]


def left_join_mapped(
    left: DataFrame,
    right: DataFrame,
    on: Mapping[str, str] | Sequence[str] | str,
    how: str = "left",
    null_safe: bool = True,
) -> DataFrame:
    """Join on keys that may be named differently on each side, keeping the left names.

    ``on`` maps left key names to right key names (or lists shared names). The right keys
    are dropped from the result; any other right column must not clash with a left one.
    Keys compare with ``<=>`` (NULL equals NULL) unless ``null_safe`` is false.
    """
    pairs = _key_pairs(on)
    right_keys = {r for _, r in pairs}
    tag = "__rk_"
    renamed = right.select(
        *[F.col(c).alias(tag + c) if c in right_keys else F.col(c) for c in right.columns]
    )
    clash = (set(right.columns) - right_keys) & set(left.columns)
    if clash and how not in ("left_semi", "left_anti", "semi", "anti"):
        raise ValueError(f"columns on both sides besides the keys: {sorted(clash)}")
    cond = None
    for lk, rk in pairs:
        eq = left[lk].eqNullSafe(renamed[tag + rk]) if null_safe else left[lk] == renamed[tag + rk]
        cond = eq if cond is None else cond & eq
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined
    return joined.drop(*[tag + rk for rk in right_keys])


def left_join_natural(left: DataFrame, right: DataFrame, null_safe: bool = True) -> DataFrame:
    """Left join on every column name the two sides share; repeated right keys multiply rows."""
    shared = [c for c in left.columns if c in right.columns]
    if not shared:
        raise ValueError("the tables share no column to join on")
    return left_join_mapped(left, right, shared, "left", null_safe)


def semi_join(
    left: DataFrame, right: DataFrame, on: Mapping[str, str] | Sequence[str] | str,
    null_safe: bool = True,
) -> DataFrame:
    """Rows of ``left`` whose key occurs in ``right`` (membership test, no row multiplication)."""
    keys = [r for _, r in _key_pairs(on)]
    return left_join_mapped(left, right.select(*keys), on, "left_semi", null_safe)


def anti_join(
    left: DataFrame, right: DataFrame, on: Mapping[str, str] | Sequence[str] | str,
    null_safe: bool = True,
) -> DataFrame:
    """Rows of ``left`` whose key occurs nowhere in ``right``."""
    keys = [r for _, r in _key_pairs(on)]
    return left_join_mapped(left, right.select(*keys), on, "left_anti", null_safe)


def left_join_aggregate(
    left: DataFrame,
    right: DataFrame,
    on: Mapping[str, str] | Sequence[str] | str,
    aggregations: Sequence,
    null_safe: bool = True,
) -> DataFrame:
    """Left join ``left`` to ``right`` pre-aggregated on its join keys.

    Aggregating first keeps the join one-to-one per key and shrinks the shuffled side.
    """
    keys = [r for _, r in _key_pairs(on)]
    summary = right.groupBy(*keys).agg(*aggregations)
    return left_join_mapped(left, summary, on, "left", null_safe)
