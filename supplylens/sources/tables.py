"""Schema-checked loads of the input tables.

Each ``load_*`` takes the raw DataFrame as a source delivers it (Parquet, CSV, a decoded
workbook, ...) and returns it with the declared column names and types. A missing column
fails at once; a value that cannot be read as its declared type fails the job when the
rows are read, instead of silently turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import presets, schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from its Parquet file or folder under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def require_columns(df: DataFrame, schema: T.StructType, table: str) -> None:
    """Fail with the list of declared columns that ``df`` lacks."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks required columns: {', '.join(missing)}")


def strict_cast(df: DataFrame, name: str, dtype: T.DataType, table: str) -> Column:
    """Column ``name`` as ``dtype``; a non-NULL value that does not convert raises an error."""
    current = df.schema[name].dataType
    col = F.col(f"`{name}`")
    if current == dtype:
        return col.alias(name)
    converted = col.try_cast(dtype)
    message = F.lit(f"{table}.{name}: value cannot be read as {dtype.simpleString()}")
    return F.when(col.isNotNull() & converted.isNull(), F.raise_error(message)).otherwise(converted).alias(name)


# The white space trimmed from text cells, as a Spark SQL string literal.
_WHITESPACE_SQL = "'\\u0020\\u0009\\u000A\\u000D\\u000C\\u000B'"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _cast_sql(df: DataFrame, name: str, dtype: T.DataType, table: str) -> str:
    col = _quoted(name)
    if df.schema[name].dataType == dtype:
        return col
    target = dtype.simpleString()
    message = f"{table}.{name}: value cannot be read as {target}".replace("'", "\\'")
    return (
        f"CASE WHEN {col} IS NOT NULL AND try_cast({col} AS {target}) IS NULL "
        f"THEN raise_error('{message}') ELSE try_cast({col} AS {target}) END"
    )


def conform(
    df: DataFrame,
    schema: T.StructType,
    table: str,
    *,
    trim_text: bool = False,
    missing_text: str | None = None,
    keep_extra: bool = False,
) -> DataFrame:
    """Check and cast ``df`` to ``schema``, optionally cleaning its text cells.

    ``trim_text`` strips surrounding white space and turns empty text into NULL;
    ``missing_text`` additionally turns that exact sentinel into NULL. The projection is
    sent to Spark as one list of SQL expressions.
    """
    require_columns(df, schema, table)
    exprs = {}
    for f in schema.fields:
        sql = _cast_sql(df, f.name, f.dataType, table)
        if isinstance(f.dataType, T.StringType):
            if trim_text:
                sql = f"nullif(trim(BOTH {_WHITESPACE_SQL} FROM {sql}), '')"
            if missing_text is not None:
                sentinel = missing_text.replace("'", "\\'")
                sql = f"nullif({sql}, '{sentinel}')"
        exprs[f.name] = f"{sql} AS {_quoted(f.name)}"
    if keep_extra:
        return df.selectExpr(*[exprs.get(c, _quoted(c)) for c in df.columns])
    return df.selectExpr(*exprs.values())


def load_order_lines(raw: DataFrame) -> DataFrame:
    """Procurement order lines: 14 typed columns, text trimmed, empty text as NULL."""
    return conform(raw, schemas.ORDER_LINES, "order_lines", trim_text=True)


def load_kit_orders(raw: DataFrame) -> DataFrame:
    """Test-kit transactions: six typed columns, text trimmed, empty text as NULL."""
    return conform(raw, schemas.KIT_ORDERS, "kit_orders", trim_text=True)


def load_supply_plan(raw: DataFrame) -> DataFrame:
    """Supply plan extract: ten typed columns, text trimmed, empty text and 'NA' as NULL."""
    return conform(raw, schemas.SUPPLY_PLAN, "supply_plan", trim_text=True, missing_text=presets.MISSING_TEXT)


def load_crosswalk(raw: DataFrame) -> DataFrame:
    """Ordered-name to planned-name crosswalk, with the text 'NA' read as a missing value."""
    return conform(raw, schemas.CROSSWALK, "crosswalk", trim_text=True, missing_text=presets.MISSING_TEXT)


def load_indicators(raw: DataFrame) -> DataFrame:
    """Site results: declared columns checked and typed, values untouched, other columns kept in place."""
    return conform(raw, schemas.INDICATORS, "indicators", keep_extra=True)


def load_stock(raw: DataFrame) -> DataFrame:
    """Monthly facility stock reports: the 16 declared columns, values untouched."""
    return conform(raw, schemas.STOCK, "stock")


def load_shipments(raw: DataFrame) -> DataFrame:
    """Shipments received in country: four declared columns, values untouched."""
    return conform(raw, schemas.SHIPMENTS, "shipments")


def load_stock_policy(raw: DataFrame) -> DataFrame:
    """Months of stock that a country's facilities should keep: three declared columns, values untouched."""
    return conform(raw, schemas.STOCK_POLICY, "stock_policy")


LOADERS = {
    "order_lines": load_order_lines,
    "kit_orders": load_kit_orders,
    "supply_plan": load_supply_plan,
    "crosswalk": load_crosswalk,
    "indicators": load_indicators,
    "stock": load_stock,
    "shipments": load_shipments,
    "stock_policy": load_stock_policy,
}


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` and apply its schema-checked load."""
    return LOADERS[name](read_table(spark, folder, name))
