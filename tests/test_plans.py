"""Physical plan checks: no cartesian products, no Python in the hot path, pruned scans."""

from __future__ import annotations

import pytest
from conftest import folder

from supplylens import catalog

BATCH_QUERIES = [
    "planned_vs_procured", "plan_order_detail", "site_match_rate", "site_match_rate_by_month",
    "unknown_site_codes", "id_completeness", "facilities_reporting", "facilities_reporting_long",
    "facility_activity", "silent_facility_rate", "silent_facilities_by_code", "facility_reporting_gaps",
    "stock_duplicate_rate_by_source", "demand_supply_gap", "country_label_audit", "label_format_audit",
    "stock_status", "tld_pack_mix", "facility_silence",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_cartesian_or_python(spark, name):
    plan = _plan(getattr(catalog, name)(spark, folder("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def test_window_filter_and_columns_reach_the_scan(spark):
    plan = _plan(catalog.facility_activity(spark, folder("sf0.001")))
    assert "PushedFilters: [In(period" in plan or "PushedFilters: [IsNotNull(period), In(period" in plan
    plan = _plan(catalog.id_completeness(spark, folder("sf0.001")))
    assert "ReadSchema: struct<country:string,snl1:string,datim_code:string>" in plan


def test_crosswalk_is_broadcast_and_pruned(spark):
    plan = _plan(catalog.planned_vs_procured(spark, folder("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<product_name:string>" in plan


def test_stock_status_spreads_records_then_counts_small(spark):
    plan = _plan(catalog.stock_status(spark, folder("sf0.001")))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    record_shuffle = next(line for line in exchanges if "facility_cd" in line)
    assert all(c in record_shuffle for c in ("datim_code", "soh", "mos", "source"))
    assert any("partial_count" in line for line in plan.splitlines())


def test_tld_pack_mix_reads_only_needed_order_columns(spark):
    plan = _plan(catalog.tld_pack_mix(spark, folder("sf0.001")))
    scan = next(line for line in plan.splitlines() if "order_lines" in line and "ReadSchema" in line)
    assert "unit_price" not in scan and "line_total" not in scan


def test_facility_silence_is_one_narrow_scan(spark):
    plan = _plan(catalog.facility_silence(spark, folder("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan" in line or "Scan parquet" in line]
    assert len(scans) == 1
    assert "ReadSchema: struct<country:string,period:string,snl1:string,snl2:string,facility:string>" in scans[0]
