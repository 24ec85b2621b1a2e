"""Sources and sinks: loads, delimited text, staged tables, reports, workbooks and manifests.

Workbook and CSV contents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from conftest import folder
from pyspark.sql import functions as F
from pyspark.sql import types as T
from workbook_files import workbook_bytes

from supplylens import schemas
from supplylens.plans import jobs, reporting
from supplylens.sources import files, tables, workbooks


def test_loads_check_columns_and_types(spark):
    raw = tables.read_table(spark, folder("odd"), "stock")
    with pytest.raises(ValueError, match="lacks required columns: sku"):
        tables.load_stock(raw.drop("sku"))
    bad = raw.withColumn("soh", F.lit("lots"))
    with pytest.raises(Exception, match="cannot be read as double"):
        tables.load_stock(bad).collect()
    ok = tables.load_stock(raw.withColumn("soh", F.col("soh").cast("string")))
    assert ok.schema == schemas.STOCK and ok.count() == raw.count()


def test_text_loads_trim_and_read_missing_text(spark):
    raw = spark.createDataFrame([(" A ", "NA"), ("", "na"), ("NA", " N/A ")], "product_name string, commodity_item string")
    got = [tuple(r) for r in tables.load_crosswalk(raw).collect()]
    assert got == [("A", None), (None, "na"), (None, "N/A")]


def test_csv_reader_declared_schema(spark, scratch):
    path = os.path.join(scratch, "plan.tsv")
    with open(path, "w") as fh:
        fh.write("country\tfundingagency\tmajor_category\tminor_category\tplanning_cycle\timplementation_year\t"
                 "commodity_item\titem_quantity\tunit_price\tmech_name\n")
        fh.write(" Zambia \tUSAID\tARV\tARVs for PrEP\tCOP23\t2024\tTLD 30 Tablets\t12.5\tNA\t\n")
    df = files.scan_tsv(spark, path, schemas.SUPPLY_PLAN)
    row = df.first()
    assert row.country == "Zambia" and row.implementation_year == 2024 and row.item_quantity == 12.5
    assert row.unit_price is None and row.mech_name is None and row.planning_cycle == "COP23"


def test_report_round_trip_replaces(spark, scratch):
    stock = tables.load(spark, folder("odd"), "stock")
    report = reporting.id_completeness(stock)
    out = os.path.join(scratch, "uids")
    files.write_report(report, out)
    files.write_report(report, out)
    back = files.read_report(spark, out, report.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, report.collect()), key=str)


def test_stage_table_keeps_types_and_replaces(spark, scratch):
    orders = tables.load(spark, folder("odd"), "order_lines")
    path = os.path.join(scratch, "staged")
    files.stage_table(orders, path)
    back = files.stage_table(orders, path)
    assert back.schema == orders.schema and back.count() == orders.count()


def test_discover_files(spark):
    listing = files.discover_files(spark, folder("sf0.001"), r"^(stock|shipments)\.parquet$")
    assert sorted(r.name for r in listing.collect()) == ["shipments.parquet", "stock.parquet"]
    first = files.discover_files(spark, folder("sf0.001"), r"\.parquet$", first_only=True).collect()
    assert len(first) == 1 and first[0].name == "benchmark.parquet"


def test_ingest_workbooks_by_sheet_name_and_first_sheet(spark, scratch):
    header = ["Quantity (kits)", "CPT", "COP", "Class", "Ship-To Country", "Description"]
    kit_rows = [[10, 2.5, "COP22", "Products", "Congo, DRC", "Kit A"], [4, None, "COP 23", "Freight", "Zambia", None]]
    with open(os.path.join(scratch, "kits_a.xlsx"), "wb") as fh:
        fh.write(workbook_bytes({"Notes": [["made up"]], workbooks.KIT_SHEET: [header] + kit_rows}))
    with open(os.path.join(scratch, "kits_b.xlsx"), "wb") as fh:
        fh.write(workbook_bytes({workbooks.KIT_SHEET: [header, [1, 3, "COP21", "Products", "Kenya", "Kit C"]]}))
    kits = workbooks.ingest_workbooks(
        spark, scratch, schemas.KIT_ORDERS, sheet=workbooks.KIT_SHEET, rename=workbooks.KIT_HEADER_RENAMES
    )
    got = sorted((r.quantity_kits, r.cpt, r.planning_cycle, r.line_class, r.ship_to_country, r.description) for r in kits.collect())
    assert got == [
        (1.0, 3.0, "COP21", "Products", "Kenya", "Kit C"),
        (4.0, None, "COP 23", "Freight", "Zambia", None),
        (10.0, 2.5, "COP22", "Products", "Congo, DRC", "Kit A"),
    ]
    with pytest.raises(Exception, match="sheet lacks columns"):
        workbooks.ingest_workbooks(spark, scratch, schemas.KIT_ORDERS, rename=workbooks.KIT_HEADER_RENAMES).collect()


def test_ingest_workbook_dates(spark, scratch):
    with open(os.path.join(scratch, "ship.xlsx"), "wb") as fh:
        fh.write(workbook_bytes({"S": [["Country", "Product", "Amount", "Receive Date"], ["ZMB", "X 30 Tablets", 5, 45200], ["MOZ", "Y", None, "2023-10-01"]]}))
    df = workbooks.ingest_workbooks(spark, scratch, schemas.SHIPMENTS)
    got = sorted((r.country, r.amount, r.receive_date) for r in df.collect())
    assert got == [("MOZ", None, dt.date(2023, 10, 1)), ("ZMB", 5.0, dt.date(2023, 10, 1))]


def test_jobs_write_and_replace(spark, scratch):
    raw = {t: tables.read_table(spark, folder("odd"), t) for t in ("order_lines", "supply_plan", "crosswalk", "indicators", "stock")}
    first = [tuple(r) for r in jobs.procurement_reconciliation_job(spark, raw["order_lines"], raw["supply_plan"], raw["crosswalk"], scratch).collect()]
    again = [tuple(r) for r in jobs.procurement_reconciliation_job(spark, raw["order_lines"], raw["supply_plan"], raw["crosswalk"], scratch).collect()]
    assert first == again and len(first) > 0
    assert spark.read.parquet(f"{scratch}/planned_vs_procured").count() == len(first)
    audit = f"{scratch}/audit"
    rate = sorted(map(tuple, jobs.stock_reporting_audit_job(spark, raw["indicators"], raw["stock"], audit).collect()), key=str)
    rate2 = sorted(map(tuple, jobs.stock_reporting_audit_job(spark, raw["indicators"], raw["stock"], audit).collect()), key=str)
    assert rate == rate2
    for report in ("site_match_rate", "id_completeness", "facilities_reporting", "silent_facilities", "silent_facility_rate"):
        header = spark.read.text(f"{audit}/{report}").first()[0]
        assert header.split(",")[0] in ("operatingunit", "country")


def test_audit_job_reports_equal_the_direct_queries(spark, scratch):
    from supplylens.plans import reporting

    ind = tables.load(spark, folder("odd"), "indicators")
    stk = tables.load(spark, folder("odd"), "stock")
    raw = {t: tables.read_table(spark, folder("odd"), t) for t in ("indicators", "stock")}
    jobs.stock_reporting_audit_job(spark, raw["indicators"], raw["stock"], scratch)
    activity = reporting.facility_activity(stk)
    direct = {
        "site_match_rate": reporting.site_match_rate(ind, stk),
        "id_completeness": reporting.id_completeness(stk),
        "facilities_reporting": reporting.facilities_reporting(stk),
        "silent_facilities": reporting.silent_facilities(activity),
        "silent_facility_rate": reporting.silent_facility_rate(activity),
    }
    for name, df in direct.items():
        written = files.read_report(spark, f"{scratch}/{name}", df.schema)
        assert sorted(map(tuple, written.collect()), key=str) == sorted(map(tuple, df.collect()), key=str), name


def test_staging_twice_keeps_one_copy(spark):
    from supplylens import catalog

    n = tables.load(spark, folder("sf0.001"), "order_lines").count()
    catalog.stage_standardized_orders(spark, folder("sf0.001")).count()
    again = catalog.stage_standardized_orders(spark, folder("sf0.001"))
    assert again.count() == n


def test_report_keeps_its_text(spark, scratch):
    from supplylens.sources.files import read_report, write_report

    # Text made up for this test.
    rows = [("  outer ", 1), ("line\nbreak", 2), ("", 3), (None, 4), ('a "quoted", cell', 5)]
    df = spark.createDataFrame(rows, "name string, n int")
    write_report(df, f"{scratch}/report")
    assert [tuple(r) for r in read_report(spark, f"{scratch}/report", df.schema).orderBy("n").collect()] == rows


def test_unreadable_workbook_date_fails(spark, scratch):
    schema = T.StructType([T.StructField("day", T.DateType())])
    for name, cell in (("good", "2023-10-15"), ("bad", "15/10/2023")):
        with open(f"{scratch}/{name}.xlsx", "wb") as fh:
            fh.write(workbook_bytes({"s": [["day"], [cell]]}))
    good = workbooks.ingest_workbooks(spark, scratch, schema, file_glob="good.xlsx")
    assert str(good.first().day) == "2023-10-15"
    with pytest.raises(Exception, match="cannot be read as date"):
        workbooks.ingest_workbooks(spark, scratch, schema).collect()
