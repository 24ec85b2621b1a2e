"""Build small typed DataFrames from CSV text for hand-checked cases."""

from __future__ import annotations

import csv
import datetime as dt
import io

from pyspark.sql import types as T

from supplylens.operators import conform_to


def _value(text: str, dtype: T.DataType):
    if text == "NA":
        return None
    if isinstance(dtype, T.DoubleType):
        return float(text)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return int(text)
    if isinstance(dtype, T.DateType):
        return dt.date.fromisoformat(text)
    return text


def frame(spark, schema: T.StructType, text: str, defaults: dict | None = None):
    """Rows of ``text`` (CSV with a header; ``NA`` is NULL) in ``schema``; other columns NULL or default."""
    reader = csv.DictReader(io.StringIO(text.strip()))
    defaults = defaults or {}
    rows = []
    for rec in reader:
        row = []
        for f in schema.fields:
            if f.name in rec:
                row.append(_value(rec[f.name], f.dataType))
            else:
                row.append(defaults.get(f.name))
        rows.append(tuple(row))
    return conform_to(spark.createDataFrame(rows, schema), schema)


def rows(df, order: list[str] | None = None) -> list[tuple]:
    out = [tuple(r) for r in df.collect()]
    return out if order is None else sorted(out, key=lambda r: tuple((v is None, v) for v in r))
