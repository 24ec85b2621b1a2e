"""Period and cycle label expressions, plus helpers that list month labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ColumnOrName, _col, extract_pattern, substring_text


def cycle_year(label: ColumnOrName, offset: int) -> Column:
    """Planning year of a label: its first run of digits read as a number, plus ``offset``.

    ``FY24`` with offset 1999 gives 2023; ``COP23`` with offset 2000 gives 2023. The digits
    are taken as written, so a four-digit label such as ``FY2024`` gives 4023. NULL when
    the label is NULL or has no digit.
    """
    return (extract_pattern(label, r"\d+").try_cast("int") + F.lit(offset)).cast("int")


def cycle_to_fiscal_year(cycle: ColumnOrName) -> Column:
    """Fiscal year label funded by a planning cycle: ``FY`` plus the first two-digit run + 1.

    ``COP23`` gives ``FY24``; ``COP2023`` gives ``FY21`` (its first two digits are 20);
    a cycle without two adjacent digits, or NULL, gives ``FYNA``.
    """
    year = extract_pattern(cycle, r"\d{2}").try_cast("int") + F.lit(1)
    return F.concat(F.lit("FY"), F.coalesce(year.cast("string"), F.lit("NA")))


def fiscal_quarter(date: ColumnOrName) -> Column:
    """October-start fiscal quarter label of a date: 2023-10-01 gives ``FY24Q1``.

    The fiscal year is written with its last two digits; a NULL date gives ``FYNAQNA``.
    """
    shifted = F.add_months(_col(date), 3)
    yy = substring_text(F.lpad(F.year(shifted).cast("string"), 4, "0"), 3, 4)
    q = F.quarter(shifted).cast("string")
    return F.concat(F.lit("FY"), F.coalesce(yy, F.lit("NA")), F.lit("Q"), F.coalesce(q, F.lit("NA")))


def month_number(label: ColumnOrName) -> Column:
    """Months from year 0 to a ``YYYY-MM`` label, so that neighbouring months differ by one."""
    return substring_text(label, 1, 4).cast("int") * 12 + substring_text(label, 6, 7).cast("int") - 1


def month_label(number: ColumnOrName) -> Column:
    """The ``YYYY-MM`` label of a month number."""
    months = _col(number).cast("int")
    return F.when(months.isNotNull(), F.format_string("%04d-%02d", F.floor(months / 12).cast("int"), F.pmod(months, F.lit(12)) + 1))


def month_labels(first: str, last: str) -> list[str]:
    """Ascending ``YYYY-MM`` labels from ``first`` to ``last`` inclusive."""
    y, m = (int(p) for p in first.split("-"))
    ly, lm = (int(p) for p in last.split("-"))
    if (y, m) > (ly, lm):
        raise ValueError(f"first month {first} is after last month {last}")
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def trailing_months(as_of: str, months: int) -> list[str]:
    """The ``months`` month labels ending at ``as_of``, ascending."""
    if months < 1:
        raise ValueError("window must cover at least one month")
    y, m = (int(p) for p in as_of.split("-"))
    total = y * 12 + (m - 1) - (months - 1)
    return month_labels(f"{total // 12:04d}-{total % 12 + 1:02d}", as_of)
