"""Column expressions: labels, periods, pack rules and percentages."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from supplylens.functions import (
    cycle_to_fiscal_year,
    cycle_year,
    fiscal_quarter,
    folded_text,
    month_label,
    month_labels,
    month_number,
    months_per_pack,
    order_tablets,
    percent_label,
    plan_tablets,
    shipment_months,
    trailing_months,
    trim_blank,
)


def _one(spark, expr, schema, values):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr.alias("out")).collect()]


@pytest.mark.parametrize(
    "part,whole,label",
    [(1, 3, "33.3%"), (2, 3, "66.7%"), (1, 2, "50%"), (0, 5, "0%"), (5, 8, "62.5%"), (5, 5, "100%"),
     (1, 16, "6.2%"), (3, 16, "18.8%"), (3, 2000, "0.2%"), (1, 2000, "0%"), (7, 7000, "0.1%")],
)
def test_percent_label_rounds_ties_to_even(spark, part, whole, label):
    df = spark.createDataFrame([(part, whole)], "k long, n long")
    assert df.select(percent_label("k", "n")).first()[0] == label


def test_fiscal_quarter(spark):
    dates = [dt.date(2023, 10, 1), dt.date(2023, 9, 30), dt.date(2024, 1, 1), dt.date(2005, 12, 31), None]
    got = _one(spark, fiscal_quarter("d"), "d date", dates)
    assert got == ["FY24Q1", "FY23Q4", "FY24Q2", "FY06Q1", "FYNAQNA"]


def test_cycle_year(spark):
    got = _one(spark, cycle_year("s", 1999), "s string", ["FY24", "FY2024", "FY", None, "x7y8"])
    assert got == [2023, 4023, None, None, 2006]
    got = _one(spark, cycle_year("s", 2000), "s string", ["COP 23", "COP10", "Cop 22"])
    assert got == [2023, 2010, 2022]


def test_cycle_to_fiscal_year(spark):
    got = _one(spark, cycle_to_fiscal_year("s"), "s string", ["COP23", "COP2023", "COP", None, "COP08", "Cop 22"])
    assert got == ["FY24", "FY21", "FYNA", "FYNA", "FY9", "FY23"]


def test_pack_rules(spark):
    names = ["TLD 28 Tablets", "X, 30 Tablets", "X 90 Tablets", "X 180 Tablets", "X 130 Tablets", "X 30 mg, 90 Tablets", None]
    assert _one(spark, order_tablets("s"), "s string", names) == [28, 30, 90, 180, None, 30, None]
    assert _one(spark, plan_tablets("s"), "s string", names) == [None, 30, 90, 180, None, 30, None]
    assert _one(spark, months_per_pack("t"), "t int", [28, 30, 90, 180, 60, None]) == [1, 1, 3, 6, None, None]
    products = ["A, 30 Tablets", "A, 90 Tablets", "A, 180 Tablets", "A, 130 Tablets", "A, 28 Tablets", None]
    assert _one(spark, shipment_months("s"), "s string", products) == [1, 3, 6, 1, 0, 0]


def test_trim_blank(spark):
    got = _one(spark, trim_blank("s"), "s string", [" Zambia ", "\tFY24\n", "   ", "", None, "NA", "a  b"])
    assert got == ["Zambia", "FY24", None, None, None, "NA", "a  b"]


def test_month_helpers():
    assert month_labels("2022-10", "2024-01")[:3] == ["2022-10", "2022-11", "2022-12"]
    assert len(month_labels("2022-10", "2024-01")) == 16
    assert trailing_months("2024-01", 3) == ["2023-11", "2023-12", "2024-01"]
    assert trailing_months("2024-03", 1) == ["2024-03"]
    with pytest.raises(ValueError):
        month_labels("2024-02", "2024-01")


def test_expressions_stay_in_codegen(spark):
    df = spark.createDataFrame([("FY24", dt.date(2023, 10, 1))], "s string, d date")
    plan = df.select(cycle_year("s", 1999), fiscal_quarter("d"), F.col("s"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_month_numbers_and_folded_text(spark):
    months = spark.createDataFrame([("2023-12",), ("2024-01",), (None,)], "m string").select(month_number("m"), month_label(month_number("m"))).collect()
    assert [tuple(r) for r in months] == [(2023 * 12 + 11, "2023-12"), (2024 * 12, "2024-01"), (None, None)]
    names = spark.createDataFrame([("\u00a0 North\tHill \n",), ("  ",), (None,)], "t string").select(folded_text("t")).collect()
    assert [r[0] for r in names] == ["north\thill", None, None]
