"""Properties that hold for any input: idempotence, bounds, consistency, partition independence."""

from __future__ import annotations

from collections import Counter

from conftest import folder
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from supplylens import schemas
from supplylens.plans import reporting
from supplylens.sources import tables

_SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

label = st.sampled_from(["A", "B", "b", " A", None])
period = st.sampled_from(["2023-10", "2023-11", "2023-12", "2024-01", "2024-02", None])
stock_row = st.tuples(
    st.sampled_from(["Zambia", "Ghana"]), period, label, label, st.sampled_from(["F1", "F2", "F3"]), label,
    st.sampled_from(["U1", "U2", "u1", None]), label, st.sampled_from(["P 30 Tablets", "P 90 Tablets"]),
    st.sampled_from(["S1", "S2"]), label, st.sampled_from([0.0, 1.0, None]), st.sampled_from([4.0, None]),
    st.sampled_from([0.25, None]), label, st.sampled_from(["WMS", "DHIS2"]),
)


def _stock(spark, rows):
    return spark.createDataFrame(rows, schemas.STOCK)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@_SETTINGS
@given(st.lists(stock_row, min_size=1, max_size=40))
def test_distinct_records_idempotent_and_complete(spark, rows):
    stock = _stock(spark, rows)
    once = reporting.stock_distinct_records(stock)
    twice = reporting.stock_distinct_records(once)
    assert _bag(once) == _bag(twice) == Counter(set(rows))
    dups = reporting.stock_duplicate_records(stock).collect()
    assert sum(r.copies for r in dups) - len(dups) == len(rows) - len(set(rows))


@_SETTINGS
@given(st.lists(stock_row, min_size=1, max_size=40))
def test_silent_counts_agree(spark, rows):
    activity = reporting.facility_activity(_stock(spark, rows))
    silent = Counter(r.country for r in reporting.silent_facilities(activity).collect())
    rate = {r.country: r.no_data_3m for r in reporting.silent_facility_rate(activity).collect()}
    assert all(silent.get(c, 0) == n for c, n in rate.items())


@_SETTINGS
@given(st.lists(stock_row, min_size=1, max_size=40))
def test_pivot_shape_equals_conditional_counts(spark, rows):
    stock = _stock(spark, rows)
    assert _bag(reporting.facilities_reporting_by_pivot(stock)) == _bag(reporting.facilities_reporting(stock))


def test_match_bounds_and_partitioning(spark):
    ind = tables.load(spark, folder("odd"), "indicators")
    stock = tables.load(spark, folder("odd"), "stock")
    base = _bag(reporting.site_match_rate(ind, stock))
    assert all(m <= n for (_, _, n, m, _) in base)
    shuffled = _bag(reporting.site_match_rate(ind.repartition(7), stock.repartition(13, "period")))
    assert shuffled == base
    activity = _bag(reporting.facility_activity(stock.repartition(5)))
    assert activity == _bag(reporting.facility_activity(stock.coalesce(1)))


def test_approximate_counts_within_bounds(spark):
    for name in ("odd", "sf0.01"):
        stock = tables.load(spark, folder(name), "stock")
        exact = {
            (r.country, r.period): (r.n, r.rows)
            for r in stock.groupBy("country", "period").agg(
                F.count_distinct("facility").alias("n"), F.count(F.lit(1)).alias("rows")
            ).collect()
        }
        for r in reporting.approx_facilities_reporting(stock).collect():
            n, rows = exact[(r.country, r.period)]
            assert r.rows == rows
            assert abs(r.facilities_est - n) <= max(0.05 * n, 2)
        ind = tables.load(spark, folder(name), "indicators")
        exact_sites = {
            (r.operatingunit, r.period): r.n
            for r in ind.groupBy("operatingunit", "period").agg(F.count_distinct("orgunituid").alias("n")).collect()
        }
        for r in reporting.approx_sites_per_unit(ind).collect():
            n = exact_sites[(r.operatingunit, r.period)]
            assert abs(r.sites_est - n) <= max(0.05 * n, 2)


PARTITION_INVARIANT = [
    "planned_vs_procured_by_product", "stock_status", "tld_pack_mix", "stock_duplicate_rate_by_source",
    "facility_reporting_gaps", "unknown_site_codes", "silent_facilities_by_code", "demand_supply_gap",
]


def test_results_do_not_depend_on_shuffle_partitions(spark):
    from supplylens import catalog

    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    results = []
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        for partitions in ("3", "29"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append({name: _bag(getattr(catalog, name)(spark, folder("odd"))) for name in PARTITION_INVARIANT})
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    for name in PARTITION_INVARIANT:
        assert results[0][name] == results[1][name], name
        assert results[0][name], name
