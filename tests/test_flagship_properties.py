"""Randomised order, plan and crosswalk tables: Spark and the SQL statement agree.

All rows are generated for the test, with NULLs, odd labels, aliases and repeated pairs.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from compare import diff, duck_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from supplylens import catalog, schemas
from supplylens.plans import procurement_sql

TLD = "Dolutegravir/Lamivudine/Tenofovir DF"
DOSE = "50/300/300 mg Tablet,"
PRODUCTS = ["TLD 28 Tablets", "TLD 30 Tablets", "TLD 90 Tablets", "TLD 180 Tablets", "Other 30 mg, 60 Tablets", " TLD 30 Tablets", None]
ITEMS = [
    f"{TLD} {DOSE} 30 Tablets", f"{TLD} {DOSE} 30 Tablets [OPTIMAL]", f"{TLD} {DOSE} 90 Tablets [OPTIMAL]",
    f"{TLD} (TLD) {DOSE} 90 Tablets", f"{TLD} (TLD) {DOSE} 180 Tablets [OPTIMAL]", "Plan 60 Tablets", "NA",
]
COUNTRIES = ["Zambia", "DRC", "Congo DRC", "Democratic Republic of the Congo", "Eswatini", "eSwatini", None]

order = st.fixed_dictionaries({
    "condom_adjusted_task_order": st.sampled_from(["TO1", "TO1", "TO2", None]),
    "ordered_quantity": st.sampled_from([1.0, 5.0, 10.0, None]),
    "fiscal_year_funding": st.sampled_from(["FY23", "FY24", "FY19", "FY2024", None]),
    "d365_funding_source_detail": st.sampled_from(["PEPFAR-COP-USAID", "PEPFAR-COP-USAID ", "Other"]),
    "item_tracer_category": st.sampled_from(["Adult ARV", "Pediatric ARV", "TB HIV", None]),
    "country": st.sampled_from(COUNTRIES),
    "product_name": st.sampled_from(PRODUCTS),
    "order_type": st.sampled_from(["Purchase Order", "Distribution Order", "Return Order"]),
})
plan = st.fixed_dictionaries({
    "country": st.sampled_from(COUNTRIES),
    "minor_category": st.sampled_from(["ARVs for Adult Treatment", "ARVs for PrEP", "HIV Tests"]),
    "planning_cycle": st.sampled_from(["COP22", "COP23", "COP2023", "Cop 22", "COP", None]),
    "commodity_item": st.sampled_from(ITEMS),
    "item_quantity": st.sampled_from([2.0, 7.0, None]),
})
pair = st.tuples(st.sampled_from(PRODUCTS[:-1]), st.sampled_from(ITEMS))


def _write(folder, name, schema, rows):
    cols = {f.name: [r.get(f.name) for r in rows] for f in schema.fields}
    types = {"string": pa.string(), "double": pa.float64(), "int": pa.int32()}
    arrow = pa.schema([(f.name, types[f.dataType.simpleString()]) for f in schema.fields])
    pq.write_table(pa.table(cols, schema=arrow), os.path.join(folder, f"{name}.parquet"))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(order, min_size=1, max_size=25), st.lists(plan, min_size=1, max_size=25), st.lists(pair, min_size=1, max_size=8))
def test_planned_vs_procured_agrees_with_sql(spark, orders, plans, pairs):
    folder = tempfile.mkdtemp(prefix="flagship-")
    _write(folder, "order_lines", schemas.ORDER_LINES, orders)
    _write(folder, "supply_plan", schemas.SUPPLY_PLAN, plans)
    _write(folder, "crosswalk", schemas.CROSSWALK, [{"product_name": p, "commodity_item": i} for p, i in pairs])
    for name, sql, ordered in [
        ("planned_vs_procured", procurement_sql.PLANNED_VS_PROCURED_SQL, True),
        ("plan_order_detail", procurement_sql.PLAN_ORDER_DETAIL_SQL, False),
    ]:
        got = [tuple(r) for r in getattr(catalog, name)(spark, folder).collect()]
        _, expected = duck_rows(folder, sql)
        problem = diff(got, expected, ordered)
        assert problem is None, f"{name}: {problem}"
