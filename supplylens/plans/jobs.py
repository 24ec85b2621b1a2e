"""End-to-end jobs: raw tables in, staged tables and written reports out.

Intermediate results that feed several outputs are written to the job's folder and read
back rather than cached, so a lost executor costs a re-read of the staged files instead
of a recomputation from the raw inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators import sort_rows
from ..sources import files, tables
from . import procurement, reporting

PLANNED_VS_PROCURED_SCHEMA = T.StructType([
    T.StructField("FiscalYear", T.StringType()),
    T.StructField("Country", T.StringType()),
    T.StructField("PlannedMOT", T.DoubleType()),
    T.StructField("ArtmisMOT", T.DoubleType()),
    T.StructField("AbsDiff", T.DoubleType()),
])

SILENT_RATE_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("no_data_3m", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("no_data_percent", T.StringType()),
])


def procurement_reconciliation_job(
    spark: SparkSession,
    order_lines: DataFrame,
    supply_plan: DataFrame,
    crosswalk: DataFrame,
    out_dir: str,
    kit_orders: DataFrame | None = None,
) -> DataFrame:
    """Raw order, plan and crosswalk tables to the yearly planned-versus-procured gap.

    Loads the inputs with their declared schemas, stages the standardised order table
    under ``out_dir/staged`` and writes the gap table to ``out_dir/planned_vs_procured``,
    each replacing an earlier copy. Returns the written gap table sorted by country and year.
    Kit orders are left out unless ``kit_orders`` is given; they are appended to the scoped
    orders, although kit lines never carry an ARV tracer category.
    """
    orders_raw = tables.load_order_lines(order_lines)
    plan = procurement.prepare_plan(tables.load_supply_plan(supply_plan))
    xw = tables.load_crosswalk(crosswalk)
    staged = files.stage_table(procurement.standardize_orders(orders_raw), f"{out_dir}/staged/standardized_orders")
    orders = procurement.prepare_orders(staged)
    if kit_orders is not None:
        orders = procurement.append_kit_orders(orders, tables.load_kit_orders(kit_orders))
    detail = procurement.plan_order_detail(orders, plan, xw)
    gap = procurement.planned_vs_procured(detail)
    out = f"{out_dir}/planned_vs_procured"
    gap.write.mode("overwrite").parquet(out)
    written = spark.read.schema(PLANNED_VS_PROCURED_SCHEMA).parquet(out)
    return sort_rows(written, ["Country", "FiscalYear"])


def stock_reporting_audit_job(
    spark: SparkSession,
    indicators: DataFrame,
    stock: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Write the five stock-reporting reports as headed CSV under ``out_dir`` and return the silent share.

    Reports: ``site_match_rate``, ``id_completeness``, ``facilities_reporting``,
    ``silent_facilities`` and ``silent_facility_rate``; each replaces an earlier copy.
    The facility silence flags feeding the last two are staged once.
    """
    ind = tables.load_indicators(indicators)
    stk = tables.load_stock(stock)
    files.write_report(reporting.site_match_rate(ind, stk), f"{out_dir}/site_match_rate")
    files.write_report(reporting.id_completeness(stk), f"{out_dir}/id_completeness")
    files.write_report(reporting.facilities_reporting(stk), f"{out_dir}/facilities_reporting")
    silence = files.stage_table(reporting.facility_silence(stk), f"{out_dir}/staged/facility_silence")
    files.write_report(reporting.silent_facilities(silence), f"{out_dir}/silent_facilities")
    files.write_report(reporting.silent_facility_rate(silence), f"{out_dir}/silent_facility_rate")
    return files.read_report(spark, f"{out_dir}/silent_facility_rate", SILENT_RATE_SCHEMA)
