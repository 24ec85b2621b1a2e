"""Tables that grow batch by batch, and small result tables published as numbered versions.

A growing table lies in one folder for each month and batch, so a batch reads only the months it holds
and replaces only its own files when it runs again. A published table is written as a new version each
time, so readers always find a complete one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ..operators import restrict_to_values

#: Parts that a month's records are dealt to, so that a large month is written by many tasks.
SHARES = 64


def month_key():
    """Folder name of a row's month. As a folder name alone, a missing month and an empty one look alike."""
    return F.coalesce(F.concat(F.lit("m"), F.col("period")), F.lit("none"))


def merge_records(rows: DataFrame, columns: Sequence[str], *aggregations: Column) -> DataFrame:
    """One row for each distinct record (``month`` and ``columns``, NULL equal to NULL) with its aggregations.

    Wide records seldom repeat, so they are not collected before the shuffle, where they would outgrow memory.
    The one shuffle also brings the records of a month to few tasks.
    """
    dealt = rows.withColumn("share", F.pmod(F.xxhash64(*columns), F.lit(SHARES))).repartition("month", "share")
    return dealt.groupBy("month", "share", *columns).agg(*aggregations).drop("share")


def write_months(rows: DataFrame, folder: str, *keys: str) -> None:
    """Replace the folders (``month`` and ``keys``) that ``rows`` hold; each task writes a file for each of its months."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month", *keys)
        .parquet(folder)
    )


def read_months(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Rows written by :func:`write_months`; none if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def add_unseen(rows: DataFrame, fields: Sequence[T.StructField], folder: str, batch_id: int) -> DataFrame:
    """Store the distinct ``rows`` that no earlier batch stored, and return them.

    ``fields`` are the columns compared (NULL equals NULL), ``period`` among them. Only the months
    that ``rows`` hold are read. Running a batch again stores the same rows in the same place.
    """
    spark, columns = rows.sparkSession, [f.name for f in fields]
    schema = T.StructType([*fields, T.StructField("month", T.StringType()), T.StructField("batch_id", T.LongType())])
    earlier = read_months(spark, folder, schema).filter(F.col("batch_id") < batch_id)
    earlier = restrict_to_values(earlier, "month", rows.select(month_key().alias("month")), "month")
    new = rows.select(*columns, month_key().alias("month"), F.lit(True).alias("new"))
    both = new.unionByName(earlier.select(*columns, "month", F.lit(False).alias("new")))
    unseen = merge_records(both, columns, F.min("new").alias("new")).where("new").drop("new")
    write_months(unseen.withColumn("batch_id", F.lit(batch_id).cast("long")), folder, "batch_id")
    return read_months(spark, folder, schema).filter(F.col("batch_id") == batch_id).select(*columns)


def publish(rows: DataFrame, folder: str, version: int) -> None:
    """Write ``rows`` as one version of the table at ``folder``; earlier versions stay for their readers.

    Fails if the table has a later version. Then the stream's checkpoint was lost and its numbers began anew,
    so readers would never see what it writes.
    """
    later = [v for v in _versions(rows.sparkSession, folder) if v > version]
    if later:
        raise ValueError(f"{folder} has version {max(later)}, but the stream is at {version}: give a stream without its checkpoint a new folder")
    rows.write.mode("overwrite").parquet(f"{folder}/version={version}")


def _versions(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the complete versions at ``folder``."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/version=*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []
    return [int(f.getPath().getParent().getName().partition("=")[2]) for f in found]


def read_published(spark: SparkSession, folder: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest complete version at ``folder``, or the newest one ``before`` a number; no rows if there is none."""
    versions = [v for v in _versions(spark, folder) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/version={max(versions)}")
