"""Decode folders of spreadsheet workbooks (``.xlsx``) into typed tables on the executors.

Spark has no spreadsheet source, so the files are read with the ``binaryFile`` source and
decoded by ``mapInArrow``: each task opens its workbooks (a workbook is a zip archive of
XML parts and cannot be split, so parallelism is per file), streams the chosen sheet's XML
and emits Arrow batches of text cells. Column names come from the sheet's header row,
cleaned to snake_case; declared types are applied afterwards by Spark expressions, and a
declared column missing from a sheet fails the job naming the file.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.cleaning import clean_name
from ..session import ship_package
from .tables import strict_cast

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Day zero of spreadsheet date serials (1900 date system, as written by current software).
SERIAL_EPOCH = "1899-12-30"

# Rows per Arrow batch handed back to Spark.
BATCH_ROWS = 10_000


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref)
    idx = 0
    for ch in letters.group(0) if letters else "A":
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    try:
        data = book.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    out = []
    for _, elem in ET.iterparse(io.BytesIO(data)):
        if elem.tag == f"{_MAIN}si":
            out.append("".join(t.text or "" for t in elem.iter(f"{_MAIN}t")))
            elem.clear()
    return out


def _sheet_part(book: zipfile.ZipFile, sheet: str | None) -> str:
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    sheets = workbook.find(f"{_MAIN}sheets")
    entries = [] if sheets is None else list(sheets)
    if not entries:
        raise ValueError("workbook has no sheets")
    chosen = entries[0] if sheet is None else next((s for s in entries if s.get("name") == sheet), None)
    if chosen is None:
        names = ", ".join(s.get("name", "") for s in entries)
        raise ValueError(f"no sheet named {sheet!r} (sheets: {names})")
    rel_id = chosen.get(f"{_REL}id")
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship") if r.get("Id") == rel_id)
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join("xl", target))


def _cell_text(cell: ET.Element, strings: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        node = cell.find(f"{_MAIN}is")
        return None if node is None else "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))
    value = cell.find(f"{_MAIN}v")
    if value is None or value.text is None:
        return None
    if kind == "s":
        return strings[int(value.text)]
    if kind == "b":
        return "TRUE" if value.text == "1" else "FALSE"
    return value.text


def read_sheet_rows(content: bytes, sheet: str | None = None) -> Iterator[list[str | None]]:
    """Rows of one sheet as lists of cell text (``None`` for empty cells), header row first."""
    book = zipfile.ZipFile(io.BytesIO(content))
    strings = _shared_strings(book)
    part = _sheet_part(book, sheet)
    with book.open(part) as stream:
        for _, elem in ET.iterparse(stream):
            if elem.tag != f"{_MAIN}row":
                continue
            cells: dict[int, str | None] = {}
            for pos, cell in enumerate(elem.iter(f"{_MAIN}c")):
                ref = cell.get("r")
                cells[_column_index(ref) if ref else pos] = _cell_text(cell, strings)
            elem.clear()
            width = max(cells) + 1 if cells else 0
            yield [cells.get(i) for i in range(width)]


def _decoder(columns: Sequence[str], sheet: str | None, rename: Mapping[str, str]):
    out_names = ["source_file", *columns]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: dict[str, list] = {n: [] for n in out_names}

        def flush():
            batch = pa.RecordBatch.from_pydict(buffer, schema=pa.schema([(n, pa.string()) for n in out_names]))
            for n in out_names:
                buffer[n] = []
            return batch

        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            for path, content in zip(paths, contents):
                rows = read_sheet_rows(content, sheet)
                header = next(rows, [])
                names = [rename.get(clean_name(h or ""), clean_name(h or "")) for h in header]
                positions = {}
                for i, n in enumerate(names):
                    positions.setdefault(n, i)
                missing = [c for c in columns if c not in positions]
                if missing:
                    raise ValueError(f"{path}: sheet lacks columns {missing}")
                for row in rows:
                    if not any(v not in (None, "") for v in row):
                        continue
                    buffer["source_file"].append(path)
                    for c in columns:
                        i = positions[c]
                        buffer[c].append(row[i] if i < len(row) else None)
                    if len(buffer["source_file"]) >= BATCH_ROWS:
                        yield flush()
        if buffer["source_file"]:
            yield flush()

    return decode


def _typed(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    cols = [F.col("source_file")]
    for f in schema.fields:
        if isinstance(f.dataType, T.DateType):
            text = F.col(f.name)
            serial = text.try_cast("double")
            as_date = F.when(
                serial.isNotNull(), F.date_add(F.lit(SERIAL_EPOCH).cast("date"), F.floor(serial).cast("int"))
            ).otherwise(strict_cast(df, f.name, f.dataType, table))
            cols.append(as_date.alias(f.name))
        else:
            cols.append(strict_cast(df, f.name, f.dataType, table))
    return df.select(*cols)


def ingest_workbooks(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    sheet: str | None = None,
    rename: Mapping[str, str] | None = None,
    file_glob: str = "*.xlsx",
    table: str = "workbook",
) -> DataFrame:
    """Decode every workbook of ``folder`` (one sheet each: ``sheet`` by name, or the first).

    Header cells are cleaned to snake_case and optionally renamed with ``rename``; the
    declared ``schema`` columns are taken by name and typed (numbers from their cell text,
    dates from spreadsheet serials or ISO text). Adds ``source_file``.
    """
    ship_package(spark, "supplylens")
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", file_glob).load(folder).select("path", "content")
    )
    columns = schema.fieldNames()
    text_schema = T.StructType(
        [T.StructField("source_file", T.StringType())] + [T.StructField(c, T.StringType()) for c in columns]
    )
    decoded = files.mapInArrow(_decoder(columns, sheet, dict(rename or {})), text_schema)
    return _typed(decoded, schema, table)


# Header names of the test-kit transaction sheet after cleaning, and the columns they feed.
KIT_SHEET = "GHSCTransactionStatusallTransa"
KIT_HEADER_RENAMES = {"cop": "planning_cycle", "class": "line_class"}
