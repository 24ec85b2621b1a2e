"""Text expressions: trimming, pattern extraction, exact recodes and percentage labels.

All are ``Column -> Column`` builders that stay inside Spark's code-generated expressions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters stripped from both ends of text cells: space, tab, newline, carriage
# return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def trim_blank(c: ColumnOrName) -> Column:
    """Strip leading and trailing white space; text that is then empty becomes NULL.

    A character-set trim, not a regular expression, so it stays cheap inside generated code.
    """
    return F.nullif(F.trim(_col(c), F.lit(WHITESPACE)), F.lit(""))


def extract_pattern(c: ColumnOrName, pattern: str) -> Column:
    """First match of a regular expression, NULL when there is none or the input is NULL."""
    return F.regexp_substr(_col(c), F.lit(pattern))


def folded_text(text: ColumnOrName) -> Column:
    """Text in lower case without outer white space; NULL when nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(_col(text), r"(?U)^\s+|\s+\z", "")), F.lit(""))


def substring_text(c: ColumnOrName, start: int, stop: int) -> Column:
    """Characters ``start`` to ``stop`` inclusive, counting from 1."""
    return F.substring(_col(c), start, stop - start + 1)


def recode_values(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Map exact values to new ones; other values, NULL included, pass through."""
    col = _col(c)
    expr = None
    for old, new in mapping.items():
        expr = F.when(col == old, F.lit(new)) if expr is None else expr.when(col == old, F.lit(new))
    return col if expr is None else expr.otherwise(col)


def bucket_categories(c: ColumnOrName, groups: Mapping[str, Iterable[str]]) -> Column:
    """Fold each set of labels into one category; other labels pass through."""
    col = _col(c)
    expr = None
    for target, members in groups.items():
        cond = col.isin(list(members))
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return col if expr is None else expr.otherwise(col)


def lookup_values(c: ColumnOrName, mapping: Mapping, default=None) -> Column:
    """Map exact values to new ones; unmapped values become ``default`` (NULL by default)."""
    col = _col(c)
    expr = None
    for old, new in mapping.items():
        expr = F.when(col == old, F.lit(new)) if expr is None else expr.when(col == old, F.lit(new))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def first_containing(c: ColumnOrName, rules: Iterable[tuple[str, object]], default=None) -> Column:
    """Value of the first rule whose substring the text contains, else ``default``."""
    col = _col(c)
    expr = None
    for needle, value in rules:
        cond = col.contains(needle)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def percent_label(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``part * 100 / whole`` rounded to one decimal, ties to even, as text such as ``33.3%``.

    The rounding is done in integers (tenths of a percent), so a tie is decided on the
    exact ratio rather than on its binary approximation; a whole number prints without
    ``.0`` (``50%``). NULL when ``whole`` is NULL or 0.
    """
    k = _col(part).cast("long")
    n = _col(whole).cast("long")
    scaled = k * F.lit(1000)
    r = F.pmod(scaled, n)
    q = ((scaled - r) / n).cast("long")
    bump = (r * 2 > n) | ((r * 2 == n) & (F.pmod(q, F.lit(2)) == 1))
    tenths = q + F.when(bump, F.lit(1)).otherwise(F.lit(0))
    units = F.floor(tenths / 10).cast("long").cast("string")
    frac = F.pmod(tenths, F.lit(10))
    label = F.concat(
        units,
        F.when(frac != 0, F.concat(F.lit("."), frac.cast("string"))).otherwise(F.lit("")),
        F.lit("%"),
    )
    return F.when(n.isNull() | (n == 0) | k.isNull(), F.lit(None).cast("string")).otherwise(label)
