"""Grouped aggregates with the NULL rules of the reporting analyses."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import ColumnOrName, _col, percent_label


def sum_or_zero(c: ColumnOrName) -> Column:
    """Sum skipping NULL and NaN; 0 when nothing is left (an all-NULL group sums to 0)."""
    col = _col(c).cast("double")
    return F.coalesce(F.sum(F.nanvl(col, F.lit(None).cast("double"))), F.lit(0.0))


def count_distinct_null_as_value(c: ColumnOrName) -> Column:
    """Distinct values of a column, NULL counting as one value of its own."""
    col = _col(c)
    return F.count_distinct(col) + F.max(F.when(col.isNull(), 1).otherwise(0))


def coverage_rate(
    df: DataFrame,
    keys: Sequence[str],
    condition: Column,
    total_name: str = "n",
    hit_name: str = "matches",
    percent_name: str = "match_percentage",
) -> DataFrame:
    """Per group: row count, rows meeting ``condition`` and their share as ``'33.3%'`` text."""
    counted = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(total_name),
        F.count_if(condition).alias(hit_name),
    )
    return counted.withColumn(percent_name, percent_label(hit_name, total_name))


def find_duplicates(df: DataFrame, keys: Sequence[str] | None = None, copies: str | None = None) -> DataFrame:
    """Key combinations occurring more than once (NULL equal to NULL), optionally with counts."""
    keys = list(keys or df.columns)
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__copies")).filter(F.col("__copies") > 1)
    return dup.withColumnRenamed("__copies", copies) if copies else dup.drop("__copies")


def deduplicate(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct key combination; only the key columns are kept."""
    return df.select(*(keys or df.columns)).distinct()


def pivot_presence(
    df: DataFrame, ids: Sequence[str], pivot_col: str, values: Sequence[str]
) -> DataFrame:
    """One 0/1 column per listed value of ``pivot_col``: 1 when the id has a row with it.

    Values are given explicitly, so no pass over the data is needed to discover them and
    a value absent from the data still gets a column of zeros.
    """
    wide = df.groupBy(*ids).pivot(pivot_col, list(values)).agg(F.max(F.lit(1)))
    return wide.fillna(0, subset=list(values))


def summarize_by_type(
    df: DataFrame,
    keys: Sequence[str],
    keep: Callable[[T.DataType], bool] = lambda t: isinstance(t, T.NumericType),
) -> DataFrame:
    """Sum every non-key column whose type passes ``keep`` (numeric by default)."""
    cols = [f.name for f in df.schema.fields if f.name not in keys and keep(f.dataType)]
    return df.groupBy(*keys).agg(*[F.sum(F.col(f"`{c}`")).alias(c) for c in cols])
