"""Helpers that the text operators share: folds, bounded samples and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.session import ship_package

#: Rows handed to numpy at a time, so that memory doesn't follow Spark's batch size.
SLICE = 1000


def ready_for_texts(spark: SparkSession) -> None:
    """Makes this package importable in Python workers, and hands them few rows at a time.

    Spark's usual 10,000 rows are too many where texts are long. A session's own setting stays.
    """
    ship_package(spark, "supplylens")
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(rows, None) is None:
        spark.conf.set(rows, str(SLICE))


def open_folder(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """A file system that any executor can open, and the folder's path there."""
    return pa.fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the key as text leaves remainder ``fold``; a null key is in no fold."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def sampled(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows: those whose key has the smallest hash.

    Only hashes are sorted. Rows are then filtered by the largest hash taken, so texts stay
    where they are.
    """
    order = F.xxhash64(F.col(key))
    last = rows.select(order.alias("h")).orderBy("h").limit(most).agg(F.max("h")).first()[0]
    return rows.where(order <= F.lit(last)) if last is not None else rows.limit(0)


def map_columns(rows: DataFrame, fn: Callable[..., list], schema: str) -> DataFrame:
    """Applies ``fn`` to the columns of ``rows`` as Python lists; it returns the new columns."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    ready_for_texts(rows.sparkSession)
    target = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                out = fn(*(c.to_pylist() for c in batch.slice(at, SLICE).columns))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, target.types)], schema=target)

    return rows.mapInArrow(run, schema)


def column_of(fn: Callable[[list], list], kind: str) -> Callable[[str], Column]:
    """A column function that applies ``fn`` to lists of a column's values."""
    ready_for_texts(SparkSession.active())

    def run(values: pd.Series) -> pd.Series:
        return pd.Series([x for at in range(0, len(values), SLICE) for x in fn(values.iloc[at : at + SLICE].tolist())])

    return F.pandas_udf(run, kind)
