"""Hand-derived cases for the reconciliation, the reporting audit and the demand gap.

All rows are made up for these tests. A quantity of 999 marks a row that must not reach
the final totals.
"""

from __future__ import annotations

import pytest
from helpers import frame, rows

from supplylens import schemas
from supplylens.plans import demand, procurement, reporting

ORDERS = """
country,fiscal_year_funding,order_type,item_tracer_category,product_name,ordered_quantity
Congo DRC,FY24,Purchase Order,Adult ARV,TLD 90 Tablets,100
DRC,FY24,Distribution Order,Adult ARV,TLD 90 Tablets,20
Zambia,FY24,Purchase Order,Adult ARV,TLD 30 Tablets,10
Zambia,FY24,Purchase Order,Adult ARV,TLD 28 Tablets,5
Zambia,FY24,Replenishment Order,Adult ARV,TLD 30 Tablets,999
Zambia,FY24,Purchase Order,TB HIV,TLD 30 Tablets,999
Zambia,FY24,Purchase Order,Adult ARV,Unlisted 30 Tablets,999
Zambia,FY19,Purchase Order,Adult ARV,TLD 30 Tablets,999
Zambia,NA,Purchase Order,Adult ARV,TLD 30 Tablets,7
Eswatini,FY23,Purchase Order,Adult ARV,TLD 90 Tablets,NA
"""

PLAN = """
country,planning_cycle,minor_category,commodity_item,item_quantity
Democratic Republic of the Congo,COP23,ARVs for Adult Treatment,"Dolutegravir/Lamivudine/Tenofovir DF 50/300/300 mg Tablet, 90 Tablets [OPTIMAL]",150
Zambia,COP23,ARVs for PrEP,"Dolutegravir/Lamivudine/Tenofovir DF 50/300/300 mg Tablet, 30 Tablets [OPTIMAL]",40
Zambia,NA,ARVs for PrEP,"Dolutegravir/Lamivudine/Tenofovir DF 50/300/300 mg Tablet, 30 Tablets",999
Zambia,COP23,HIV Tests,"Dolutegravir/Lamivudine/Tenofovir DF 50/300/300 mg Tablet, 30 Tablets",999
Nigeria,COP23,ARVs for PrEP,"Dolutegravir/Lamivudine/Tenofovir DF 50/300/300 mg Tablet, 30 Tablets",999
"""

CROSSWALK = """
product_name,commodity_item
TLD 28 Tablets,"Dolutegravir/Lamivudine/Tenofovir DF 50/300/300 mg Tablet, 30 Tablets"
TLD 30 Tablets,"Dolutegravir/Lamivudine/Tenofovir DF 50/300/300 mg Tablet, 30 Tablets"
TLD 90 Tablets,"Dolutegravir/Lamivudine/Tenofovir DF (TLD) 50/300/300 mg Tablet, 90 Tablets"
"""

KITS = """
quantity_kits,cpt,planning_cycle,line_class,ship_to_country,description
10,2.5,COP22,Products,"Congo, DRC",Kit A
4,NA,COP21,Products,Cote D'Ivoire,Kit B
999,1,COP22,Freight,Zambia,Kit A
999,1,COP10,Products,Zambia,Kit A
999,1,FY22,Products,Zambia,Kit A
999,1,COP,Products,Zambia,Kit A
"""

INDICATORS = """
orgunituid,operatingunit,snu1,psnu,period,value
U1,Zambia,Lusaka,Kafue,FY24Q1,100
U1,Zambia,Lusaka,Kafue,FY24Q2,110
U2,Zambia,Lusaka,Kafue,FY24Q1,50
U3,Zambia,Lusaka,Chongwe,FY24Q1,NA
U4,West Africa Region,Ghana,Ashanti,FY24Q1,20
NA,West Africa Region,Mali,Kayes,FY24Q1,5
U6,West Africa Region,Togo,Maritime,FY24Q1,999
U7,NA,Lusaka,Kafue,FY24Q1,999
U8,Nigeria,Lagos,Ikeja,FY23Q4,NA
"""

STOCK = """
country,period,snl1,snl2,facility,datim_code,soh
Zambia,2024-01,Lusaka,Kafue,A,U1,10
Zambia,2024-01,Lusaka,Kafue,A,U1,10
Zambia,2024-01,Lusaka,Kafue,A,U1,12
Zambia,2023-11,Lusaka,Kafue,A,U1,0
Zambia,2023-10,Lusaka,Kafue,A,U1,10
Zambia,2023-10,Lusaka,Chongwe,A,NA,5
Zambia,2022-10,Lusaka,NA,B,NA,NA
Zambia,2022-10,Lusaka,NA,B,NA,NA
Ghana,2023-12,Ashanti,Kumasi,C,U4,NA
Ghana,2024-02,Ashanti,Kumasi,D,NA,3
"""

SHIPMENTS = """
country,product,amount,receive_date
ZMB,"Dolutegravir/Lamivudine/Tenofovir, 90 Tablets",100,2023-10-01
ZMB,"Dolutegravir/Lamivudine/Tenofovir, 180 Tablets",10,2023-12-31
ZMB,"Dolutegravir/Lamivudine/Tenofovir, 130 Tablets",5,2023-11-15
ZMB,"Dolutegravir/Lamivudine/Tenofovir, 28 Tablets",999,2023-11-15
ZMB,"Efavirenz, 30 Tablets",999,2023-11-15
ZMB,"Dolutegravir/Lamivudine/Tenofovir, 30 Tablets",999,NA
NGA,"Dolutegravir/Lamivudine/Tenofovir, 30 Tablets",40,2023-09-30
MOZ,"Dolutegravir/Lamivudine/Tenofovir, 30 Tablets",999,2023-10-02
KEN,"Dolutegravir/Lamivudine/Tenofovir, 30 Tablets",999,2023-10-02
"""

ORDER_DEFAULTS = {"condom_adjusted_task_order": "TO1", "d365_funding_source_detail": "PEPFAR-COP-USAID"}


@pytest.fixture
def orders(spark):
    raw = frame(spark, schemas.ORDER_LINES, ORDERS, ORDER_DEFAULTS)
    return procurement.prepare_orders(procurement.standardize_orders(raw))


@pytest.fixture
def plan(spark):
    return procurement.prepare_plan(frame(spark, schemas.SUPPLY_PLAN, PLAN))


@pytest.fixture
def crosswalk(spark):
    return frame(spark, schemas.CROSSWALK, CROSSWALK)


def test_planned_vs_procured(orders, plan, crosswalk):
    detail = procurement.plan_order_detail(orders, plan, crosswalk)
    got = [tuple(r) for r in procurement.planned_vs_procured(detail).collect()]
    assert got == [
        ("FY24", "Democratic Republic of the Congo", 450.0, 360.0, 90.0),
        ("FY24", "Zambia", 80.0, 15.0, 65.0),
        (None, "Zambia", 0.0, 7.0, 7.0),
        ("FY23", "eSwatini", 0.0, 0.0, 0.0),
    ]


def test_by_product_rolls_up_to_country(orders, plan, crosswalk):
    detail = procurement.plan_order_detail(orders, plan, crosswalk)
    by_product = procurement.planned_vs_procured_by_product(detail)
    rolled = {}
    for r in by_product.collect():
        key = (r.FiscalYear, r.Country)
        p, a = rolled.get(key, (0.0, 0.0))
        rolled[key] = (p + r.PlannedMOT, a + r.ArtmisMOT)
    country = {(r.FiscalYear, r.Country): (r.PlannedMOT, r.ArtmisMOT) for r in procurement.planned_vs_procured(detail).collect()}
    assert rolled == country


def test_append_kit_orders(spark, orders):
    kits = frame(spark, schemas.KIT_ORDERS, KITS)
    appended = procurement.append_kit_orders(orders, kits)
    kit_rows = sorted(
        (r.country, r.product_name, r.cop, r.line_total) for r in appended.filter("line_class IS NOT NULL").collect()
    )
    assert kit_rows == [
        ("Cote d'Ivoire", "Kit B", 2021, None),
        ("Democratic Republic of the Congo", "Kit A", 2022, 25.0),
    ]
    assert appended.count() == orders.count() + 2


def _stock(spark):
    return frame(spark, schemas.STOCK, STOCK)


def _indicators(spark):
    return frame(spark, schemas.INDICATORS, INDICATORS)


def test_site_match_rate(spark):
    got = sorted(tuple(r) for r in reporting.site_match_rate(_indicators(spark), _stock(spark)).collect())
    assert got == [
        ("Ghana", "Ashanti", 1, 1, "100%"),
        ("Mali", "Kayes", 1, 1, "100%"),
        ("Nigeria", "Lagos", 1, 0, "0%"),
        ("Zambia", "Lusaka", 3, 1, "33.3%"),
    ]


def test_unmatched_sites_complement_matches(spark):
    ind, stk = _indicators(spark), _stock(spark)
    unmatched = reporting.unmatched_sites(ind, stk).count()
    rate = reporting.site_match_rate(ind, stk).collect()
    assert unmatched == sum(r.n - r.matches for r in rate)


def test_id_completeness(spark):
    got = sorted(tuple(r) for r in reporting.id_completeness(_stock(spark)).collect())
    assert got == [("Ghana", "Ashanti", 2, 1, "50%"), ("Zambia", "Lusaka", 8, 5, "62.5%")]


def test_facilities_reporting(spark):
    got = sorted(tuple(r) for r in reporting.facilities_reporting(_stock(spark)).collect())
    assert got == [
        ("Ghana", 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 0),
        ("Zambia", 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 1, 0, 1),
    ]


def test_duplicates_and_distinct(spark):
    stk = _stock(spark)
    assert reporting.stock_duplicate_records(stk).count() == 2
    assert reporting.stock_distinct_records(stk).count() == 8


def test_facility_activity_and_silence(spark):
    activity = reporting.facility_activity(_stock(spark))
    got = sorted(
        (tuple(r) for r in activity.collect()), key=lambda r: tuple((v is None, v) for v in r)
    )
    assert got == [
        ("Ghana", "Ashanti", "Kumasi", "C", 1, 0),
        ("Ghana", "Ashanti", "Kumasi", "D", 0, 1),
        ("Zambia", "Lusaka", "Chongwe", "A", 0, 1),
        ("Zambia", "Lusaka", "Kafue", "A", 3, 0),
        ("Zambia", "Lusaka", None, "B", 0, 1),
    ]
    rate = sorted(tuple(r) for r in reporting.silent_facility_rate(activity).collect())
    assert rate == [("Ghana", 1, 2, "50%"), ("Zambia", 2, 3, "66.7%")]
    silent = reporting.silent_facilities(activity)
    assert silent.count() == 3
    assert {r.no_data_3m for r in silent.collect()} == {True}


def test_facility_silence_agrees_with_activity(spark):
    stock = _stock(spark)
    activity, silence = reporting.facility_activity(stock), reporting.facility_silence(stock)

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, v) for v in r))

    assert rows(silence) == rows(activity.select(*reporting.FACILITY_GROUP, "no_data_3m"))
    assert rows(reporting.silent_facilities(silence)) == rows(reporting.silent_facilities(activity))
    assert rows(reporting.silent_facility_rate(silence)) == rows(reporting.silent_facility_rate(activity))


def test_demand_supply_gap(spark):
    ind = _indicators(spark)
    shp = frame(spark, schemas.SHIPMENTS, SHIPMENTS)
    gap = demand.demand_supply_gap(demand.expected_demand(ind), demand.shipped_supply(shp))
    got = sorted(tuple(r) for r in gap.collect())
    assert got == [
        ("Nigeria", "FY23Q4", 0.0, 40.0, 40.0),
        ("Zambia", "FY24Q1", 450.0, 365.0, 85.0),
        ("Zambia", "FY24Q2", 330.0, None, None),
    ]
    series = [tuple(r) for r in demand.gap_series(gap).collect()]
    assert series == [("Nigeria", "FY23Q4", 40.0), ("Zambia", "FY24Q1", 85.0), ("Zambia", "FY24Q2", None)]


def test_crosswalk_fanout_counts_pairs_and_repeats(spark):
    pairs = frame(spark, schemas.CROSSWALK, "product_name,commodity_item\na,x\na,y\nb,x\nc,z\nc,z\nd,NA")
    assert rows(procurement.crosswalk_fanout(pairs), order=[]) == [("item", "x", 2, 2), ("item", "z", 2, 1), ("product", "a", 2, 2), ("product", "c", 2, 1)]


def test_order_scope_audit_names_the_first_rule_that_fails(spark):
    lines = frame(spark, schemas.ORDER_LINES, """country,condom_adjusted_task_order,order_type,d365_funding_source_detail,ordered_quantity
Mali,TO1,Purchase Order,PEPFAR-COP-USAID,2
Mali,TO1,Distribution Order,PEPFAR-COP-USAID,NA
Mali,TO2,Other,Other,3
Mali,NA,Purchase Order,PEPFAR-COP-USAID,4
Mali,TO1,Other,Other,5
Mali,TO1,Purchase Order,NA,6""")
    assert rows(procurement.order_scope_audit(lines), order=[]) == [
        ("Mali", "funding_source", 1, 6.0), ("Mali", "kept", 2, 2.0), ("Mali", "order_type", 1, 5.0), ("Mali", "task_order", 2, 7.0),
    ]


def test_facility_name_collisions_need_two_codes_in_one_country(spark):
    stock = frame(spark, schemas.STOCK, "country,facility,facility_cd,snl2\nMali,Hill,a,north\nMali,Hill,a,north\nMali,Hill,b,NA\nTogo,Hill,c,x\nMali,Lake,d,x\nMali,NA,e,x\nMali,NA,f,x")
    assert rows(reporting.facility_name_collisions(stock), order=[]) == [("Mali", "Hill", 2, 2, 3)]
