"""Delimited-text sources and sinks, staged tables and landing-folder manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import trim_blank


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = ",",
    missing_text: str | None = "NA",
    multi_line: bool = False,
) -> DataFrame:
    """Read headed delimited text with a declared schema.

    Cells are trimmed, and empty text (quoted or not) or ``missing_text`` read as NULL,
    the way analysts' CSV readers behave; no types are guessed, so a label such as
    ``2023-11`` stays text.
    """
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
    )
    if missing_text is not None:
        reader = reader.option("nullValue", missing_text)
    df = reader.csv(path)
    return df.withColumns({
        f.name: trim_blank(f.name) for f in schema.fields if isinstance(f.dataType, T.StringType)
    })


def scan_tsv(spark: SparkSession, path: str, schema: T.StructType, missing_text: str | None = "NA") -> DataFrame:
    """Read a headed tab-separated extract with a declared schema (see :func:`scan_csv`)."""
    return scan_csv(spark, path, schema, sep="\t", missing_text=missing_text)


# How reports are written and read: headed, quotes doubled, spaces kept, NULL marked.
REPORT_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": "\\N"}


def write_report(df: DataFrame, path: str) -> None:
    """Write a report as headed CSV under ``path``, replacing an earlier copy.

    The report is a folder of part files written in parallel. Text keeps its outer spaces and line
    breaks. NULL is written as ``\\N``, which tells it from empty text.
    """
    df.write.mode("overwrite").options(**REPORT_FORMAT).csv(path)


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a report written by :func:`write_report` with its declared schema."""
    return spark.read.schema(schema).options(**REPORT_FORMAT, multiLine=True, emptyValue="").csv(path)


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Persist ``df`` as Parquet at ``path`` (replacing an earlier copy) and read it back.

    Reading back keeps every type and cuts the lineage, so later jobs start from the
    staged copy instead of recomputing it.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def discover_files(
    spark: SparkSession,
    folder: str,
    pattern: str,
    first_only: bool = False,
    recursive: bool = False,
) -> DataFrame:
    """Files of ``folder`` whose base name matches the regular expression ``pattern``.

    Only file metadata is read (path, name, size, modification time), never the file
    contents. With ``first_only`` just the first file by path is kept.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", recursive)
        .load(folder)
        .select("path", "length", "modificationTime")
    )
    named = listing.withColumn("name", F.regexp_extract("path", r"([^/]+)$", 1))
    matched = named.filter(F.col("name").rlike(pattern)).select("path", "name", "length", "modificationTime")
    if first_only:
        matched = matched.orderBy("path").limit(1)
    return matched
