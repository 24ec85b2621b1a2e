"""Stock against need, matching and lapse alerts, on rows made up for the tests and as properties of whole tables."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from conftest import folder
from pyspark.sql import functions as F

from supplylens import catalog
from supplylens.plans import balance, matching, reporting, scorecard
from supplylens.sources import tables
from supplylens.streaming import lapse_alerts

RECORD = "country string, snl1 string, snl2 string, product string, period string, facility_cd string, soh double, ami double"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_surplus_covers_shortage_end_to_end(spark):
    stock = [("a", 100.0, 10.0), ("b", 0.0, 10.0), ("c", 65.0, 10.0), ("d", 5.0, 10.0), ("e", 30.0, 10.0), ("f", 7.0, 0.0)]
    rows = [("Mali", None, "north", "p", "2023-01", *s) for s in stock] + [("Mali", None, None, "p", "2023-01", "g", 0.0, 9.0), ("Togo", "x", "y", "p", "2023-01", "h", 0.0, 9.0)]
    policy = spark.createDataFrame([("Mali", 2.0, 6.0), ("Togo", None, 6.0)], "country string, min_months double, max_months double")
    records = spark.createDataFrame(rows, RECORD)
    assert _rows(balance.district_redistribution(records, policy)) == [("Mali", None, "north", "p", "2023-01", 35.0, 52.0, 35.0)]
    moved = [r[5:] for r in _rows(balance.facility_transfers(records, policy))]
    assert moved == [("a", "b", 20.0), ("a", "d", 15.0)]


def test_transfers_keep_all_limits(spark):
    records = catalog.stock_distinct_records(spark, folder("sf0.1")).filter("snl2 IS NOT NULL AND soh >= 0 AND ami >= 0").collect()
    policy = {r.country: r for r in catalog.load_stock_policy(spark, folder("sf0.1")).collect() if None not in tuple(r) and r.min_months <= r.max_months}
    held = defaultdict(lambda: [0.0, 0.0])
    for r in records:
        if r.country in policy:
            held[(r.country, r.snl1, r.snl2, r.product, r.period), r.facility_cd][0] += r.soh
            held[(r.country, r.snl1, r.snl2, r.product, r.period), r.facility_cd][1] += r.ami
    lacks, spares = defaultdict(dict), defaultdict(dict)
    for (group, code), (soh, ami) in held.items():
        lacks[group][code] = max(0.0, policy[group[0]].min_months * ami - soh)
        spares[group][code] = max(0.0, soh - policy[group[0]].max_months * ami)
    sent, got, transfers = defaultdict(float), defaultdict(float), defaultdict(set)
    for *group, giver, taker, quantity in catalog.facility_transfers(spark, folder("sf0.1")).collect():
        group = tuple(group)
        assert quantity > 0 and (giver, taker) not in transfers[group]
        transfers[group].add((giver, taker))
        sent[group, giver] += quantity
        got[group, taker] += quantity
    assert all(q <= spares[g][c] + 1e-6 for (g, c), q in sent.items()) and all(q <= lacks[g][c] + 1e-6 for (g, c), q in got.items())
    for group in lacks:
        movable = min(sum(lacks[group].values()), sum(spares[group].values()))
        assert sum(q for (g, _), q in sent.items() if g == group) == pytest.approx(movable) if group in transfers else movable == 0
        assert len(transfers[group]) < max(1, len({c for pair in transfers[group] for c in pair})) or not transfers[group]


def test_missed_reports_count_for_two_more_months(spark):
    rows = [("a", "2023-01", 10.0, 5.0), ("a", "2023-01", 2.0, None), ("a", "2023-03", 7.0, 0.0), ("b", "2023-06", 1.0, 1.0), ("b", "2023-13", 9.0, 1.0), ("b", "2023-05", None, 1.0)]
    records = spark.createDataFrame([("Mali", None, None, "p", m, f, s, a) for f, m, s, a in rows], RECORD)
    assert _rows(balance.national_stock_position(records)) == [
        ("Mali", "p", "2023-01", 12.0, 0.0, 1, 0, 2.0), ("Mali", "p", "2023-02", 12.0, 12.0, 1, 1, 2.0), ("Mali", "p", "2023-03", 7.0, 0.0, 1, 0, None),
        ("Mali", "p", "2023-04", 7.0, 7.0, 1, 1, None), ("Mali", "p", "2023-05", 7.0, 7.0, 1, 1, None), ("Mali", "p", "2023-06", 1.0, 0.0, 1, 0, 1.0),
    ]


def test_forecast_beats_the_month_before_and_stock_runs_out_in_time(spark):
    rows = catalog.stock_out_forecast(spark, folder("sf0.1")).collect()
    known = [r for r in rows if r.previous_use is not None]
    miss = lambda name: sum(abs(r[name] - r.last_use) for r in known)
    assert miss("last_use_forecast") < miss("previous_use")
    for r in rows:
        assert r.expected_use >= 0 and (r.last_use_forecast is None) == (r.previous_use is None)
        if r.stock_out_period is None:
            assert r.soh > 0 and r.expected_use * 12 * 8000 < r.soh + 1
            continue
        (y, m), (toward, month) = (map(int, p.split("-")) for p in (r.period, r.stock_out_period))
        months = (toward - y) * 12 + month - m
        assert months * r.expected_use >= r.soh and (months == 0 or (months - 1) * r.expected_use < r.soh)


def test_register_links_by_uid_and_by_name_where_a_uid_is_missing(spark):
    rows = [
        ("a", "U1", "p", "d", "Clinic"), ("b", " u1 ", "p", "d", "Other"), ("c", "U2", "p", "d", "CLINIC "), ("e", None, "p", "d", "Hill"),
        ("f", "U3", "P", "d", "hill"), ("g", "U4", "p", "d", "hill"), ("h", "", None, "d", "Hill"), ("i", " ", None, "d", "Hill"),
    ]
    stock = spark.createDataFrame([("Mali", *r) for r in rows * 2] + [("Togo", *rows[0])], "country string, facility_cd string, datim_code string, snl1 string, snl2 string, facility string")
    assert [r[1:] for r in _rows(matching.facility_register(stock))] == [
        ("a", "a", 2, 1), ("b", "a", 2, 1), ("c", "c", 1, 1), ("e", "e", 3, 2), ("f", "e", 3, 2), ("g", "e", 3, 2), ("h", "h", 1, 0), ("i", "i", 1, 0), ("a", "a", 1, 1),
    ]


def test_suggestions_need_equal_packs_and_give_all_ties(spark):
    items = spark.createDataFrame([("Drug-A 10 mg, 30 Tablets", 5.0), ("Drug-A 10 mg, 30 Tablets", 2.0), ("Unheard", 1.0), (None, 3.0)], "commodity_item string, item_quantity double")
    orders = spark.createDataFrame(
        [("tablets, 30 DRUG A", "Adult ARV"), ("Drug A, 30 Tablets", "Adult ARV"), ("Drug B 30 tablets a", "Adult ARV"), ("Drug-A 10 mg, 90 Tablets", "Adult ARV"), ("Drug-A 10 mg, 30 Tablets", "TB")],
        "product_name string, item_tracer_category string",
    )
    # Four of the item's six words: drug, a, 10, mg, 30 and tablets.
    assert _rows(matching.crosswalk_suggestions(items, orders)) == [("Drug-A 10 mg, 30 Tablets", name, 4 / 6, 7.0) for name in ("Drug A, 30 Tablets", "tablets, 30 DRUG A")]


def test_scorecard_adds_up_spellings(spark):
    report = lambda columns, *rows: spark.createDataFrame(rows, columns)
    found = scorecard.country_scorecard(
        report("FiscalYear string, Country string, PlannedMOT double, ArtmisMOT double", ("FY23", "DRC", 1.0, 2.0)),
        report("country string, cop int, planned_cost double, procured_cost double", ("DRC", 2023, 1.0, 0.0), ("Congo DRC", 2023, 4.0, 0.0), ("Mali", None, 1.0, 1.0)),
        report("operatingunit string, n long, matches long", ("Mali", 4, 3)),
        report("country string, n long, uid long", ("Mali", 9, 8)),
        report("country string, n long, no_data_3m long", ("Mali", 7, 6)),
    )
    drc = "Democratic Republic of the Congo"
    assert _rows(found) == sorted([
        (drc, "planned_mot", "FY23", 1.0), (drc, "procured_mot", "FY23", 2.0), (drc, "planned_cost", "2023", 5.0), (drc, "procured_cost", "2023", 0.0),
        ("Mali", "planned_cost", None, 1.0), ("Mali", "procured_cost", None, 1.0), ("Mali", "sites", None, 4.0), ("Mali", "matched_sites", None, 3.0),
        ("Mali", "stock_rows", None, 9.0), ("Mali", "stock_rows_with_uid", None, 8.0), ("Mali", "facilities", "2024-01", 7.0), ("Mali", "silent_facilities", "2024-01", 6.0),
    ], key=str)


def test_merged_sketches_count_facilities_of_a_year(spark):
    stock = tables.load(spark, folder("sf0.1"), "stock")
    found = {(r.country, r.period): r.facilities_est for r in reporting.approx_facilities_rolling(reporting.facility_sketches(stock)).collect()}
    year = stock.filter("period BETWEEN '2023-02' AND '2024-01'").groupBy("country").agg(F.count_distinct("facility_cd").alias("n")).collect()
    assert year and all(found[r.country, "2024-01"] == pytest.approx(r.n, rel=0.05, abs=1) for r in year)


def test_lapse_alerts_follow_late_rows_and_restarts(spark, scratch):
    stock = tables.load(spark, folder("odd"), "stock")
    landing, out, checkpoint = (f"{scratch}/{x}" for x in ("landing", "out", "checkpoint"))
    os.makedirs(landing)
    parts = [stock.filter("period >= '2023-09'"), stock.filter("period < '2022-12' OR period IS NULL"), stock.filter("period >= '2022-12' AND period < '2023-09'").union(stock.limit(50))]
    delivered = None
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{scratch}/draft{i}")
        name = next(f for f in os.listdir(f"{scratch}/draft{i}") if f.endswith(".parquet"))
        os.link(f"{scratch}/draft{i}/{name}", f"{landing}/{i}.parquet")
        lapse_alerts.reporting_lapse_alerts(spark, landing, out, checkpoint)
        delivered = part if delivered is None else delivered.union(part)
        expected = lapse_alerts.reporting_lapses(lapse_alerts.reported_months(delivered))
        assert _rows(lapse_alerts.read_lapse_alerts(spark, out)) == _rows(expected)
    with pytest.raises(Exception, match="give a stream without its checkpoint a new folder"):
        lapse_alerts.reporting_lapse_alerts(spark, landing, out, f"{scratch}/lost")
