"""Stock-outs, near-miss codes and plans never bought, worked out by hand on rows made up for the tests."""

from __future__ import annotations

from supplylens.plans import shortfalls

TLD = "Dolutegravir/Lamivudine/Tenofovir 90 Tablets"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_stock_out_episodes(spark):
    months = [
        ("2022-11", 0.0), ("2022-12", 0.0), ("2022-12", None), ("2023-01", 0.0), ("2023-01", 0.0), ("2023-02", 0.0),
        ("2023-02", 3.0), ("2023-03", 0.0), ("2023-04", None), ("2023-05", 0.0), ("2023-13", 0.0), ("FY23", 0.0),
    ]
    stock = spark.createDataFrame([("Mali", None, "p", m, s) for m, s in months], "country string, facility_cd string, product string, period string, soh double")
    assert _rows(shortfalls.stock_out_episodes(stock)) == [
        ("Mali", None, "p", "2022-11", "2023-01", 3), ("Mali", None, "p", "2023-03", "2023-03", 1), ("Mali", None, "p", "2023-05", "2023-05", 1),
    ]


def test_patients_at_stocked_out_sites(spark):
    stock = spark.createDataFrame(
        [("a", TLD, "2023-10", 0.0), ("a", TLD, "2023-11", 5.0), ("b", TLD, "2023-10", None), ("c", "other", "2023-10", 0.0), ("a", TLD, "2024-01", 1.0)],
        "datim_code string, product string, period string, soh double",
    )
    results = spark.createDataFrame(
        [(None, "FY24Q1", "a", 4.0), (None, "FY24Q1", "a", 4.0), (None, "FY24Q1", "b", None), (None, "FY24Q1", "c", 2.0), (None, "FY24Q1", None, 9.0), ("U", "FY24Q2", "a", 1.0)],
        "operatingunit string, period string, orgunituid string, value double",
    )
    assert _rows(shortfalls.patients_at_stocked_out_sites(results, stock)) == [("U", "FY24Q2", 1, 1, 0, 1.0, 0.0), (None, "FY24Q1", 3, 2, 1, 10.0, 8.0)]


def test_near_miss_site_codes(spark):
    unknown = spark.createDataFrame([(" ab1\t", 3, 1), ("zz", 1, 1), ("  ", 1, 1)], "datim_code string, rows long, facilities long")
    sites = spark.createDataFrame([("AB1",), ("Ab1",), ("AB1",), (" ",), (None,)], "orgunituid string")
    assert _rows(shortfalls.near_miss_site_codes(unknown, sites)) == [(" ab1\t", "AB1", 2, 3, 1), (" ab1\t", "Ab1", 2, 3, 1)]


def test_planned_never_ordered(spark):
    planned = spark.createDataFrame(
        [("COP22", "FY23", "Mali", "x 90 t", 2.0), ("COP22", "FY23", "Togo", "x 90 t", 2.0), ("COP17", "FY18", "Mali", "x 90 t", 1.0), ("c", "FYNA", "Mali", "y", 1.0)],
        "planning_cycle string, fiscal_year string, country string, commodity_item string, item_quantity double",
    )
    ordered = spark.createDataFrame([("FY23", "Togo", "bought", 0.0, 1)], "fiscal_year_funding string, country string, product_name string, ordered_quantity double, lines long")
    pairs = spark.createDataFrame([("bought", "x 90 t"), ("bought", "x 90 t"), ("other", "y")], "product_name string, commodity_item string")
    assert _rows(shortfalls.planned_never_ordered(planned, ordered, pairs)) == [("COP22", "FY23", "Mali", "x 90 t", 2.0, 6.0), ("c", "FYNA", "Mali", "y", 1.0, None)]


def test_planned_vs_procured_cost(spark):
    plan = spark.createDataFrame([("Mali", 2023, "ARV", 5.0), (None, None, "ARV", 1.0)], "country string, cop int, minor_category string, total_cost double")
    orders = spark.createDataFrame([("Mali", 2023, "ARV", 8.0), ("Mali", 2023, None, 2.0)], "country string, cop int, item_tracer_category string, line_total double")
    assert _rows(shortfalls.planned_vs_procured_cost(plan, orders)) == [("Mali", 2023, "ARV", 5.0, 8.0, 3.0), ("Mali", 2023, None, 0.0, 2.0, 2.0), (None, None, "ARV", 1.0, 0.0, 1.0)]


def test_tld_supply_review(spark):
    plan = spark.createDataFrame([("Zambia", "FY23", TLD.replace("Tablets", "t"), 2.0), ("Mali", "FY23", TLD, 1.0)], "country string, fiscal_year string, commodity_item string, item_quantity double")
    orders = spark.createDataFrame([("Zambia", None, TLD, None)], "country string, fiscal_year_funding string, product_name string, mot double")
    shipped = spark.createDataFrame([("Zambia", "FY23Q1", 1.0), ("Zambia", "FY23Q2", 2.0)], "country string, mer_pd string, MoT double")
    expected = spark.createDataFrame([("Nigeria", "FY24Q1", 7.0)], "operatingunit string, period string, `Expected MoT` double")
    assert _rows(shortfalls.tld_supply_review(plan, orders, shipped, expected)) == [
        ("Nigeria", "FY24", None, None, None, 7.0), ("Zambia", "FY23", 6.0, None, 3.0, None), ("Zambia", "FYNA", None, 0.0, None, None),
    ]
