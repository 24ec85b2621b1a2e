"""Appending tables and ordering results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared order and types, missing columns as NULL."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f"`{f.name}`").cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Append rows by column name, keeping repeats; a column missing on one side is NULL there.

    A column present on both sides with different types is an error rather than a silent
    coercion; cast the feeds to one declared schema first.
    """
    if not frames:
        raise ValueError("nothing to append")
    types: dict[str, T.DataType] = {}
    for df in frames:
        for f in df.schema.fields:
            seen = types.setdefault(f.name, f.dataType)
            if seen != f.dataType and not isinstance(f.dataType, T.NullType) and not isinstance(seen, T.NullType):
                raise TypeError(f"column {f.name!r} is {seen.simpleString()} on one side and {f.dataType.simpleString()} on another")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def sort_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sort ascending on several columns in byte order, NULL last."""
    return df.orderBy(*[F.col(f"`{c}`").asc_nulls_last() for c in cols])
