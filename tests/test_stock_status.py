"""Stock status per country and month, checked on hand-derived cases."""

from __future__ import annotations

from helpers import frame

from supplylens import schemas
from supplylens.plans import reporting

# Made-up stock records: plan bounds hit exactly, a repeat, missing and NaN measures,
# negative stock and a missing country.
STOCK = """
country,period,facility_cd,soh,mos
Zambia,2024-01,F1,0,5
Zambia,2024-01,F2,10,2.0
Zambia,2024-01,F3,10,4.0
Zambia,2024-01,F4,10,1.99
Zambia,2024-01,F5,10,4.01
Zambia,2024-01,F6,NA,3
Zambia,2024-01,F7,5,NA
Zambia,2024-01,F1,0,5
Zambia,2024-01,F8,nan,3
Ghana,2023-12,F9,-1,NA
NA,2023-12,F10,3,3
"""


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, v) for v in r))


def test_stock_status_counts_each_record_once(spark):
    stock = frame(spark, schemas.STOCK, STOCK)
    got = _rows(reporting.stock_status(stock))
    assert got == [
        ("Ghana", "2023-12", 1, 1, 0, 0, 0, 0, "100%"),
        ("Zambia", "2024-01", 8, 1, 1, 2, 1, 3, "12.5%"),
        (None, "2023-12", 1, 0, 0, 1, 0, 0, "0%"),
    ]


def test_stock_status_follows_the_given_plan_bounds(spark):
    stock = frame(spark, schemas.STOCK, STOCK).filter("country = 'Zambia'")
    got = _rows(reporting.stock_status(stock, min_months=1.0, max_months=3.0))
    assert got == [("Zambia", "2024-01", 8, 1, 0, 2, 2, 3, "12.5%")]


def test_stock_status_columns(spark):
    stock = frame(spark, schemas.STOCK, STOCK)
    assert reporting.stock_status(stock).columns == [
        "country", "period", "records", "stocked_out", "understocked", "adequate", "overstocked", "unknown",
        "stockout_percentage",
    ]
