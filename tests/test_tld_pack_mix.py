"""Pack-length mix of dolutegravir-based orders, checked on hand-derived cases."""

from __future__ import annotations

import math

from pyspark.sql import types as T

from supplylens.plans import procurement

TLD = "Dolutegravir/Lamivudine/Tenofovir DF 50/300/300 mg Tablet,"
SCHEMA = T.StructType([
    T.StructField("fiscal_year_funding", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("ordered_quantity", T.DoubleType()),
])
# Made-up scoped order lines.
ROWS = [
    ("FY23", "Zambia", f"{TLD} 30 Tablets", 10.0),
    ("FY23", "Zambia", f"{TLD} 90 Tablets", 4.0),
    ("FY23", "Zambia", f"{TLD} 180 Tablets", 1.0),
    ("FY23", "Zambia", f"{TLD} 90 Tablets", None),
    ("FY23", "Zambia", f"{TLD} 30Tablets", 5.0),
    ("FY23", "Zambia", "Efavirenz 600 mg Tablet, 30 Tablets", 7.0),
    ("FY24", "Zambia", f"{TLD} 180 Tablets", float("nan")),
    ("FY23", None, f"{TLD} 30 Tablets", 2.0),
]


def test_tld_pack_mix(spark):
    got = {
        (r.fiscal_year_funding, r.country): tuple(r)[2:]
        for r in procurement.tld_pack_mix(spark.createDataFrame(ROWS, SCHEMA)).collect()
    }
    assert set(got) == {("FY23", "Zambia"), ("FY24", "Zambia"), ("FY23", None)}
    lines, unknown, one, three, six, share = got[("FY23", "Zambia")]
    assert (lines, unknown, one, three, six) == (5, 1, 10.0, 12.0, 6.0)
    assert math.isclose(share, 18.0 / 28.0)
    assert got[("FY24", "Zambia")] == (1, 0, 0.0, 0.0, 0.0, None)
    assert got[("FY23", None)] == (1, 0, 2.0, 0.0, 0.0, 0.0)


def test_tld_pack_mix_columns(spark):
    df = procurement.tld_pack_mix(spark.createDataFrame(ROWS, SCHEMA))
    assert df.columns == [
        "fiscal_year_funding", "country", "lines", "unknown_pack_lines",
        "mot_1_month", "mot_3_months", "mot_6_months", "multi_month_share",
    ]
