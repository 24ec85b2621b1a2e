"""Table-level cleaning: header names, hierarchy fixes, flags and typed transforms."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import ColumnOrName, _col


def clean_name(name: str) -> str:
    """One header as ASCII snake_case: accents dropped, camelCase split, symbols to '_'."""
    ascii_name = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode()
    ascii_name = ascii_name.replace("%", "percent").replace("#", "number")
    ascii_name = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", ascii_name)
    ascii_name = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", ascii_name)
    snake = re.sub(r"[^A-Za-z0-9]+", "_", ascii_name).strip("_").lower()
    if not snake:
        snake = "x"
    if snake[0].isdigit():
        snake = "x" + snake
    return snake


def clean_names(df: DataFrame) -> DataFrame:
    """Rename every column to unique snake_case; repeats get ``_2``, ``_3``, ..."""
    seen: dict[str, int] = {}
    out = []
    for name in df.columns:
        base = clean_name(name)
        seen[base] = seen.get(base, 0) + 1
        out.append(base if seen[base] == 1 else f"{base}_{seen[base]}")
    return df.toDF(*out)


def filter_not_in(c: ColumnOrName, values: Iterable) -> Column:
    """True when the value is not in ``values``; a NULL value counts as not in the list."""
    col = _col(c)
    return col.isNull() | ~col.isin(list(values))


def flag(condition: Column) -> Column:
    """1 where the condition holds, else 0 (a NULL condition gives 0)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def promote_hierarchy(
    df: DataFrame,
    members: Iterable[str],
    upper: str = "operatingunit",
    middle: str = "snu1",
    lower: str = "psnu",
) -> DataFrame:
    """Lift listed members of ``middle`` one level: ``upper`` takes the member, ``middle`` takes ``lower``.

    Both new values are computed from the original row in a single projection.
    """
    is_member = F.col(middle).isin(list(members))
    return df.withColumns({
        upper: F.when(is_member, F.col(middle)).otherwise(F.col(upper)),
        middle: F.when(is_member, F.col(lower)).otherwise(F.col(middle)),
    })


def transform_by_type(
    df: DataFrame,
    keep: Callable[[T.DataType], bool],
    fn: Callable[[Column], Column],
    exclude: Iterable[str] = (),
) -> DataFrame:
    """Apply ``fn`` to every column whose type passes ``keep``, except the excluded ones."""
    excluded = set(exclude)
    cols = [f.name for f in df.schema.fields if f.name not in excluded and keep(f.dataType)]
    return df.withColumns({c: fn(F.col(f"`{c}`")) for c in cols})
