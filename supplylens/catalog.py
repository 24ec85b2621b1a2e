"""Ready-to-run queries over a folder holding the input tables as Parquet.

Each function takes a session and the folder (``order_lines.parquet``, ``stock.parquet``,
...) and returns a lazy DataFrame; nothing is computed until the caller acts on it.
Inputs pass through their schema-checked loads first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .functions import cycle_to_fiscal_year
from .operators.components import stored
from .plans import balance, demand, jobs, matching, procurement, reporting, scorecard, shortfalls
from .sources import files, tables
from .session import output_folder, run_folder
from .streaming import lapse_alerts, shipments_stream
from .streaming import stock_streams as streams


def _load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables.load(spark, folder, name)


# ---------------------------------------------------------------- loads


def load_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, "order_lines")


def load_kit_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, "kit_orders")


def load_supply_plan(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, "supply_plan")


def load_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, "crosswalk")


def load_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, "indicators")


def load_stock(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, "stock")


def load_shipments(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, "shipments")


def load_stock_policy(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, "stock_policy")


def landing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The Parquet table files present in ``folder``, from file metadata only."""
    return files.discover_files(spark, folder, r"\.parquet$")


# ---------------------------------------------------------------- procurement


def standardize_orders(spark: SparkSession, folder: str) -> DataFrame:
    return procurement.standardize_orders(load_order_lines(spark, folder))


def stage_standardized_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised orders written to their staging folder (replacing an earlier copy) and read back."""
    path = f"{output_folder(spark, 'staged_orders', folder)}/standardized_orders"
    return files.stage_table(standardize_orders(spark, folder), path)


def prepare_orders(spark: SparkSession, folder: str) -> DataFrame:
    return procurement.prepare_orders(standardize_orders(spark, folder))


def append_kit_orders(spark: SparkSession, folder: str) -> DataFrame:
    return procurement.append_kit_orders(prepare_orders(spark, folder), load_kit_orders(spark, folder))


def prepare_plan(spark: SparkSession, folder: str) -> DataFrame:
    return procurement.prepare_plan(load_supply_plan(spark, folder))


def order_arv_totals(spark: SparkSession, folder: str) -> DataFrame:
    return procurement.order_arv_totals(prepare_orders(spark, folder), load_crosswalk(spark, folder))


def plan_arv_totals(spark: SparkSession, folder: str) -> DataFrame:
    return procurement.plan_arv_totals(prepare_plan(spark, folder), load_crosswalk(spark, folder))


def plan_order_detail(spark: SparkSession, folder: str) -> DataFrame:
    return procurement.plan_order_detail(
        prepare_orders(spark, folder), prepare_plan(spark, folder), load_crosswalk(spark, folder)
    )


def planned_vs_procured(spark: SparkSession, folder: str) -> DataFrame:
    return procurement.planned_vs_procured(plan_order_detail(spark, folder))


def planned_vs_procured_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return procurement.planned_vs_procured_by_product(plan_order_detail(spark, folder))


def tld_pack_mix(spark: SparkSession, folder: str) -> DataFrame:
    return procurement.tld_pack_mix(prepare_orders(spark, folder))


def order_months_of_treatment(spark: SparkSession, folder: str) -> DataFrame:
    return procurement.order_months_of_treatment(standardize_orders(spark, folder))


def unmatched_plan_items(spark: SparkSession, folder: str) -> DataFrame:
    return procurement.unmatched_plan_items(prepare_plan(spark, folder), load_crosswalk(spark, folder))


def unmatched_order_products(spark: SparkSession, folder: str) -> DataFrame:
    return procurement.unmatched_order_products(prepare_orders(spark, folder), load_crosswalk(spark, folder))


def crosswalk_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return procurement.crosswalk_fanout(load_crosswalk(spark, folder))


def order_line_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return procurement.order_line_duplicates(standardize_orders(spark, folder))


def order_scope_audit(spark: SparkSession, folder: str) -> DataFrame:
    return procurement.order_scope_audit(standardize_orders(spark, folder))


def order_value_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    return procurement.order_value_by_country_year(append_kit_orders(spark, folder))


def plan_cost_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    return procurement.plan_cost_by_country_year(prepare_plan(spark, folder))


def country_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    return procurement.country_label_audit(
        prepare_orders(spark, folder),
        procurement.final_kit_lines(load_kit_orders(spark, folder)),
        prepare_plan(spark, folder),
    )


def label_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Order and kit labels as their loads trim them; plan, site and stock labels as stored."""
    return procurement.label_format_audit({
        "order_lines.fiscal_year_funding": load_order_lines(spark, folder).select("fiscal_year_funding"),
        "kit_orders.planning_cycle": load_kit_orders(spark, folder).select("planning_cycle"),
        "supply_plan.planning_cycle": tables.read_table(spark, folder, "supply_plan").select("planning_cycle"),
        "indicators.period": tables.read_table(spark, folder, "indicators").select("period"),
        "stock.period": tables.read_table(spark, folder, "stock").select("period"),
    })


def procurement_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.procurement_reconciliation_job(
        spark,
        tables.read_table(spark, folder, "order_lines"),
        tables.read_table(spark, folder, "supply_plan"),
        tables.read_table(spark, folder, "crosswalk"),
        output_folder(spark, "procurement_reconciliation", folder),
    )


# ---------------------------------------------------------------- stock reporting


def site_registry(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.site_registry(load_indicators(spark, folder))


def site_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.site_match_rate(load_indicators(spark, folder), load_stock(spark, folder))


def unmatched_sites(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.unmatched_sites(load_indicators(spark, folder), load_stock(spark, folder))


def unknown_site_codes(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.unknown_site_codes(load_stock(spark, folder), load_indicators(spark, folder))


def site_match_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.site_match_rate_by_month(load_indicators(spark, folder), load_stock(spark, folder))


def id_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.id_completeness(load_stock(spark, folder))


def id_completeness_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.id_completeness_by_month(load_stock(spark, folder))


def stock_duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.stock_duplicate_records(load_stock(spark, folder))


def stock_distinct_records(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.stock_distinct_records(load_stock(spark, folder))


def stock_duplicate_rate_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.stock_duplicate_rate_by_source(load_stock(spark, folder))


def stock_status(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.stock_status(load_stock(spark, folder))


def facilities_reporting(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.facilities_reporting(load_stock(spark, folder))


def facilities_reporting_by_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.facilities_reporting_by_pivot(load_stock(spark, folder))


def id_completeness_report(spark: SparkSession, folder: str) -> DataFrame:
    """The identifier completeness report written as headed CSV (replacing an earlier copy) and read back."""
    report = id_completeness(spark, folder)
    path = f"{output_folder(spark, 'reports', folder)}/id_completeness"
    files.write_report(report, path)
    return files.read_report(spark, path, report.schema)


def facilities_reporting_long(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.facilities_reporting_long(load_stock(spark, folder))


def facility_activity(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.facility_activity(load_stock(spark, folder))


def facility_silence(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.facility_silence(load_stock(spark, folder))


def silent_facilities(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.silent_facilities(reporting.facility_silence(load_stock(spark, folder)))


def silent_facility_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.silent_facility_rate(reporting.facility_silence(load_stock(spark, folder)))


def silent_facilities_by_code(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.silent_facilities_by_code(load_stock(spark, folder))


def facility_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.facility_reporting_gaps(load_stock(spark, folder))


def facility_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.facility_name_collisions(load_stock(spark, folder))


def approx_facilities_reporting(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.approx_facilities_reporting(load_stock(spark, folder))


def approx_sites_per_unit(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.approx_sites_per_unit(load_indicators(spark, folder))


def stock_reporting_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.stock_reporting_audit_job(
        spark,
        tables.read_table(spark, folder, "indicators"),
        tables.read_table(spark, folder, "stock"),
        output_folder(spark, "stock_reporting_audit", folder),
    )


# ---------------------------------------------------------------- demand and supply


def expected_demand(spark: SparkSession, folder: str) -> DataFrame:
    return demand.expected_demand(load_indicators(spark, folder))


def shipped_supply(spark: SparkSession, folder: str) -> DataFrame:
    return demand.shipped_supply(load_shipments(spark, folder))


def shipment_fiscal_quarters(spark: SparkSession, folder: str) -> DataFrame:
    return demand.label_shipments(load_shipments(spark, folder))


def demand_supply_gap(spark: SparkSession, folder: str) -> DataFrame:
    return demand.demand_supply_gap(expected_demand(spark, folder), shipped_supply(spark, folder))


def gap_series(spark: SparkSession, folder: str) -> DataFrame:
    return demand.gap_series(demand_supply_gap(spark, folder))


# ---------------------------------------------------------------- shortfalls


def stock_out_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return shortfalls.stock_out_episodes(load_stock(spark, folder))


def patients_at_stocked_out_sites(spark: SparkSession, folder: str) -> DataFrame:
    return shortfalls.patients_at_stocked_out_sites(load_indicators(spark, folder), load_stock(spark, folder))


def near_miss_site_codes(spark: SparkSession, folder: str) -> DataFrame:
    return shortfalls.near_miss_site_codes(unknown_site_codes(spark, folder), load_indicators(spark, folder))


def planned_never_ordered(spark: SparkSession, folder: str) -> DataFrame:
    return shortfalls.planned_never_ordered(
        plan_arv_totals(spark, folder), order_arv_totals(spark, folder), load_crosswalk(spark, folder)
    )


def planned_vs_procured_cost(spark: SparkSession, folder: str) -> DataFrame:
    return shortfalls.planned_vs_procured_cost(
        plan_cost_by_country_year(spark, folder), order_value_by_country_year(spark, folder)
    )


def tld_supply_review(spark: SparkSession, folder: str) -> DataFrame:
    plan = prepare_plan(spark, folder).withColumn("fiscal_year", cycle_to_fiscal_year("planning_cycle"))
    orders = procurement.order_months_of_treatment(prepare_orders(spark, folder))
    return shortfalls.tld_supply_review(plan, orders, shipped_supply(spark, folder), expected_demand(spark, folder))


# ---------------------------------------------------------------- stock against need


def district_redistribution(spark: SparkSession, folder: str) -> DataFrame:
    return balance.district_redistribution(stock_distinct_records(spark, folder), load_stock_policy(spark, folder))


def facility_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return balance.facility_transfers(stock_distinct_records(spark, folder), load_stock_policy(spark, folder))


def national_stock_position(spark: SparkSession, folder: str) -> DataFrame:
    return balance.national_stock_position(stock_distinct_records(spark, folder))


def stock_out_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return balance.stock_out_forecast(stock_distinct_records(spark, folder))


def tld_resupply_need(spark: SparkSession, folder: str) -> DataFrame:
    results = reporting.country_results(load_indicators(spark, folder))
    return balance.tld_resupply_need(results, national_stock_position(spark, folder), load_stock_policy(spark, folder))


# ---------------------------------------------------------------- matching


def facility_register(spark: SparkSession, folder: str) -> DataFrame:
    return matching.facility_register(load_stock(spark, folder))


def crosswalk_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return matching.crosswalk_suggestions(unmatched_plan_items(spark, folder), prepare_orders(spark, folder))


def country_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Every country's headline figures, written as a headed CSV report (replacing an earlier copy) and read back."""
    report = scorecard.country_scorecard(
        planned_vs_procured(spark, folder), planned_vs_procured_cost(spark, folder), site_match_rate(spark, folder),
        id_completeness(spark, folder), silent_facility_rate(spark, folder),
    )
    path = f"{output_folder(spark, 'reports', folder)}/country_scorecard"
    files.write_report(report, path)
    return files.read_report(spark, path, report.schema)


def approx_facilities_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Facilities that reported in the year up to each month, estimated from stored monthly sketches."""
    return reporting.approx_facilities_rolling(stored(reporting.facility_sketches(load_stock(spark, folder)), "facility-sketches"))


# ---------------------------------------------------------------- streaming


def _landed(spark: SparkSession, folder: str, table: str) -> tuple[str, str]:
    """Where a stream finds the files of ``table``, and their name pattern.

    A table stored as a folder of part files is read from that folder. A single file can only be
    picked by name from its parent folder.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{table}.parquet")
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    return (path.toString(), "*.parquet") if status.isDirectory() else (folder, f"{table}.parquet")


def stock_stream_distinct_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stock table of ``folder`` through the deduplicating stream; return its output."""
    run = run_folder(spark, "stock_stream_distinct_records")
    landing, names = _landed(spark, folder, "stock")
    streams.stock_stream_distinct_records(
        spark, landing, f"{run}/out", f"{run}/checkpoint", file_glob=names
    )
    return streams.read_distinct_records(spark, f"{run}/out")


def stock_stream_reporting_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stock table of ``folder`` through the reporting-count stream; return its totals."""
    run = run_folder(spark, "stock_stream_reporting_counts")
    landing, names = _landed(spark, folder, "stock")
    streams.stock_stream_reporting_counts(
        spark, landing, f"{run}/out", f"{run}/checkpoint", file_glob=names
    )
    return streams.read_reporting_counts(spark, f"{run}/out")


def shipments_stream_supply(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the shipments table of ``folder`` through the supply stream; return its table."""
    run = run_folder(spark, "shipments_stream_supply")
    landing, names = _landed(spark, folder, "shipments")
    shipments_stream.shipments_stream_supply(
        spark, landing, f"{run}/out", f"{run}/checkpoint", file_glob=names
    )
    return shipments_stream.read_stream_supply(spark, f"{run}/out")


def reporting_lapse_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stock table of ``folder`` through the lapse alerts; return the last ones."""
    run = run_folder(spark, "reporting_lapse_alerts")
    source, pattern = _landed(spark, folder, "stock")
    lapse_alerts.reporting_lapse_alerts(spark, source, f"{run}/out", f"{run}/checkpoint", file_glob=pattern)
    return lapse_alerts.read_lapse_alerts(spark, f"{run}/out")
