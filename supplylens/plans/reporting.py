"""Stock reporting audit: site matching, identifier completeness, monthly reporters and
silent facilities, plus the data-quality views around them.

The stock table is the largest input and is skewed: one national warehouse holds about a
tenth of all rows, with NULL district and site uid. Every query here therefore reduces the
stock table with a map-side (partial) aggregation before any join or exact distinct, so a
hot key collapses to one row per task before the shuffle instead of landing whole on one
reducer. Month windows are literal label lists, so the Parquet scan filters on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import presets
from ..functions import month_label, month_labels, month_number, percent_label, trailing_months
from ..operators import (
    anti_join,
    count_distinct_null_as_value,
    find_duplicates,
    flag,
    left_join_mapped,
    pivot_presence,
    promote_hierarchy,
    summarize_by_type,
    transform_by_type,
)

RECORD = list(presets.STOCK_RECORD_COLUMNS)
FACILITY_GROUP = list(presets.FACILITY_GROUP_COLUMNS)


# ---------------------------------------------------------------- sites


def site_registry(indicators: DataFrame) -> DataFrame:
    """Distinct programme sites with country and first sub-national unit.

    Ghana and Mali are lifted out of the regional programme first (their ``snu1`` becomes
    the operating unit and ``psnu`` the new ``snu1``); remaining regional rows and rows
    without an operating unit are dropped.
    """
    return country_results(indicators).select("orgunituid", "operatingunit", "snu1").distinct()


def country_results(indicators: DataFrame) -> DataFrame:
    """Site results whose operating unit is a country, Ghana and Mali among them; see :func:`site_registry`."""
    lifted = promote_hierarchy(indicators, presets.LIFTED_MEMBERS)
    return lifted.filter(F.col("operatingunit") != presets.REGIONAL_PROGRAMME)


def stock_site_codes(stock: DataFrame) -> DataFrame:
    """Distinct site uids of the stock reports (NULL included), one row each."""
    return stock.select(F.col("datim_code")).distinct()


def _registry_with_match(indicators: DataFrame, stock: DataFrame) -> DataFrame:
    codes = stock_site_codes(stock).withColumn("__stock_site", F.lit(True))
    joined = left_join_mapped(site_registry(indicators), codes, {"orgunituid": "datim_code"}, "left")
    return joined.withColumn("matched", F.coalesce(F.col("__stock_site"), F.lit(False))).drop("__stock_site")


def site_match_rate(indicators: DataFrame, stock: DataFrame) -> DataFrame:
    """Share of programme sites per (operating unit, snu1) whose uid occurs in the stock reports.

    Matching is exact; a NULL uid matches when some stock row has a NULL uid.
    """
    matched = _registry_with_match(indicators, stock)
    counts = matched.groupBy("operatingunit", "snu1").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("matched").alias("matches"),
    )
    return counts.withColumn("match_percentage", percent_label("matches", "n"))


def unmatched_sites(indicators: DataFrame, stock: DataFrame) -> DataFrame:
    """Programme sites whose uid appears nowhere in the stock reports."""
    return anti_join(site_registry(indicators), stock_site_codes(stock), {"orgunituid": "datim_code"})


def unknown_site_codes(stock: DataFrame, indicators: DataFrame) -> DataFrame:
    """Stock site uids that match no programme site, with the rows, facilities and countries using them.

    Stock rows are first reduced to (uid, facility code, country) counts, so the anti-join
    shuffles one row per facility instead of one per stock record.
    """
    per_facility = stock.filter(F.col("datim_code").isNotNull()).groupBy(
        "datim_code", "facility_cd", "country"
    ).agg(F.count(F.lit(1)).alias("rows"))
    sites = indicators.select(F.col("orgunituid")).filter(F.col("orgunituid").isNotNull()).distinct()
    unknown = anti_join(per_facility, sites, {"datim_code": "orgunituid"}, null_safe=False)
    return unknown.groupBy("datim_code").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count_distinct("facility_cd").alias("facilities"),
        F.count_distinct("country").alias("countries"),
    )


def site_match_rate_by_month(indicators: DataFrame, stock: DataFrame) -> DataFrame:
    """Per stock month and (operating unit, snu1): sites whose uid appears in that month's stock.

    Every registry unit gets a row for every stock month. The month labels come
    from a scalar subquery, which each unit expands; the match counts come from an equi-join of the registry with the distinct (month, uid) pairs.
    """
    registry = site_registry(indicators)
    units = registry.groupBy("operatingunit", "snu1").agg(F.count(F.lit(1)).alias("n"))
    codes = stock.filter(F.col("datim_code").isNotNull() & F.col("period").isNotNull()).select(
        "period", "datim_code"
    ).distinct()
    hits = registry.join(codes, registry["orgunituid"] == codes["datim_code"], "inner").groupBy(
        "period", "operatingunit", "snu1"
    ).agg(F.count(F.lit(1)).alias("matches"))
    months = stock.agg(F.array_sort(F.collect_set("period"))).scalar()
    grid = units.withColumn("period", F.explode(months))
    out = left_join_mapped(grid, hits, ["period", "operatingunit", "snu1"], "left")
    out = out.withColumn("matches", F.coalesce(F.col("matches"), F.lit(0)).cast("long"))
    return out.select(
        "period", "operatingunit", "snu1", "n", "matches",
        percent_label("matches", "n").alias("match_percentage"),
    )


# ---------------------------------------------------------------- identifiers


def id_completeness(stock: DataFrame, keys: Sequence[str] = ("country", "snl1")) -> DataFrame:
    """Share of stock rows carrying a site uid per group (every row counted, repeats included)."""
    counts = stock.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("datim_code").alias("uid"),
    )
    return counts.withColumn("uid_percentage", percent_label("uid", "n"))


def id_completeness_by_month(stock: DataFrame) -> DataFrame:
    """Share of stock rows carrying a site uid per country and month."""
    return id_completeness(stock, ("country", "period"))


# ---------------------------------------------------------------- repeated records


def stock_duplicate_records(stock: DataFrame) -> DataFrame:
    """Stock records occurring more than once on all 16 columns, with their copy count."""
    return find_duplicates(stock.select(*RECORD), RECORD, copies="copies")


def stock_distinct_records(stock: DataFrame) -> DataFrame:
    """One row per distinct 16-column stock record (NULL equal to NULL)."""
    return stock.select(*RECORD).distinct()


def stock_duplicate_rate_by_source(stock: DataFrame) -> DataFrame:
    """Share of rows repeating an identical record, per feeding system and month."""
    per_record = stock.groupBy(*RECORD).agg(F.count(F.lit(1)).alias("copies"))
    counts = per_record.groupBy("source", "period").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_records"),
    ).withColumn("repeats", F.col("rows") - F.col("distinct_records"))
    return counts.withColumn("repeat_percentage", percent_label("repeats", "rows"))


def stock_status_of(soh: str = "soh", mos: str = "mos", min_months: float = presets.STOCK_MIN_MONTHS,
                    max_months: float = presets.STOCK_MAX_MONTHS):
    """Status of one stock record from its stock on hand and months of stock.

    Nothing on hand is a stock-out whatever the months of stock say. Otherwise the months of
    stock are placed against the min-max plan (the bounds themselves are adequate). A
    missing or NaN value where it is needed gives ``unknown``.
    """
    on_hand, months = F.col(soh), F.col(mos)
    return (
        F.when(on_hand.isNull() | F.isnan(on_hand), "unknown")
        .when(on_hand <= 0, "stocked_out")
        .when(months.isNull() | F.isnan(months), "unknown")
        .when(months < min_months, "understocked")
        .when(months > max_months, "overstocked")
        .otherwise("adequate")
    )


def stock_status(
    stock: DataFrame,
    min_months: float = presets.STOCK_MIN_MONTHS,
    max_months: float = presets.STOCK_MAX_MONTHS,
) -> DataFrame:
    """Distinct stock records per country and month by stock status, with the stock-out share.

    Exact repeats count once, as in the reporting counts. The full-record distinct hashes
    all 16 columns, so a large facility's rows spread over every reducer; the per-month
    counts after it are partially aggregated before their own, small shuffle.
    """
    status = stock_status_of(min_months=min_months, max_months=max_months)
    records = stock.select(*RECORD).distinct().select("country", "period", status.alias("status"))
    counts = records.groupBy("country", "period").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col("status") == s).alias(s) for s in presets.STOCK_STATUSES],
    )
    return counts.withColumn("stockout_percentage", percent_label("stocked_out", "records"))


# ---------------------------------------------------------------- monthly reporters


def facility_months(stock: DataFrame, facility: str = "facility") -> DataFrame:
    """Distinct (country, facility, period) presence rows, the reduced form of the stock table."""
    return stock.select("country", facility, "period").distinct()


def facilities_reporting(
    stock: DataFrame,
    periods: Sequence[str] | None = None,
) -> DataFrame:
    """Facilities (by name, NULL one name) reporting per country, one column per month.

    ``periods`` defaults to 2022-10 .. 2024-01. Every country of the stock table gets a row,
    with 0 for months it did not report. A record counts whatever its stock values.
    """
    months = list(periods or month_labels(presets.REPORTING_FIRST_MONTH, presets.REPORTING_LAST_MONTH))
    presence = facility_months(stock)
    return presence.groupBy("country").agg(
        *[F.count_if(F.col("period") == m).alias(m) for m in months]
    )


def facilities_reporting_long(stock: DataFrame) -> DataFrame:
    """Facilities (names, NULL one name), facility codes and rows per country and month."""
    per_facility = stock.groupBy("country", "period", "facility", "facility_cd").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return per_facility.groupBy("country", "period").agg(
        count_distinct_null_as_value("facility").alias("facilities"),
        F.count_distinct("facility_cd").alias("facility_codes"),
        F.sum("rows").cast("long").alias("rows"),
    )


def _window_record_counts(stock: DataFrame, keys: Sequence[str], window: Sequence[str], name: str) -> DataFrame:
    """Distinct 16-column records per group among rows of the window months."""
    in_window = stock.filter(F.col("period").isin(list(window))).select(*RECORD).distinct()
    return in_window.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def facility_activity(
    stock: DataFrame,
    as_of: str = presets.ACTIVITY_AS_OF,
    months: int = presets.ACTIVITY_WINDOW_MONTHS,
) -> DataFrame:
    """Recent distinct-record count and silence flag per (country, snl1, snl2, facility) group.

    Groups come from all periods; ``data_3m`` counts distinct records in the ``months``
    months ending at ``as_of``. Only window rows take part in the 16-column distinct, so
    the full table is shuffled just once, as four narrow columns after partial aggregation.
    """
    groups = stock.select(*FACILITY_GROUP).distinct().withColumn("data_3m", F.lit(0).cast("long"))
    recent = _window_record_counts(stock, FACILITY_GROUP, trailing_months(as_of, months), "data_3m")
    out = groups.unionByName(recent).groupBy(*FACILITY_GROUP).agg(F.sum("data_3m").alias("data_3m"))
    return out.withColumn("no_data_3m", flag(F.col("data_3m") == 0))


def facility_silence(
    stock: DataFrame,
    as_of: str = presets.ACTIVITY_AS_OF,
    months: int = presets.ACTIVITY_WINDOW_MONTHS,
) -> DataFrame:
    """Silence flag ``no_data_3m`` (1 or 0) per (country, snl1, snl2, facility) group.

    A group is silent when none of its rows falls in the ``months`` months ending at
    ``as_of``. Whether a group reported needs no record-level distinct, so this is one scan
    of five columns and one partially aggregated shuffle, against the window-record distinct
    of ``facility_activity``. ``silent_facilities`` and ``silent_facility_rate`` accept it in
    place of the activity table.
    """
    window = trailing_months(as_of, months)
    reported = F.max(flag(F.col("period").isin(list(window))))
    per_group = stock.groupBy(*FACILITY_GROUP).agg(reported.alias("__reported"))
    return per_group.select(*FACILITY_GROUP, flag(F.col("__reported") == 0).alias("no_data_3m"))


def silent_facilities(activity: DataFrame) -> DataFrame:
    """Facility groups with no record in the window, flagged ``no_data_3m = true``.

    ``activity`` is ``facility_activity`` or ``facility_silence``; silent groups have no
    window record, so ``data_3m`` is 0 for all of them.
    """
    silent = activity.filter(F.col("no_data_3m") == 1)
    return silent.select(*FACILITY_GROUP, F.lit(0).cast("long").alias("data_3m"), F.lit(True).alias("no_data_3m"))


def silent_facility_rate(activity: DataFrame) -> DataFrame:
    """Silent facility groups, all groups and the silent share per country.

    ``activity`` is ``facility_activity`` or ``facility_silence``.
    """
    counts = activity.groupBy("country").agg(
        F.sum("no_data_3m").cast("long").alias("no_data_3m"),
        F.count(F.lit(1)).alias("n"),
    )
    return counts.withColumn("no_data_percent", percent_label("no_data_3m", "n"))


def silent_facilities_by_code(
    stock: DataFrame,
    as_of: str = presets.ACTIVITY_AS_OF,
    months: int = presets.ACTIVITY_WINDOW_MONTHS,
) -> DataFrame:
    """Per (country, facility code): first and last period, distinct records in the window, silence."""
    keys = ["country", "facility_cd"]
    span = stock.groupBy(*keys).agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )
    recent = _window_record_counts(stock, keys, trailing_months(as_of, months), "records_in_window")
    out = span.unionByName(recent, allowMissingColumns=True).groupBy(*keys).agg(
        F.max("first_period").alias("first_period"),
        F.max("last_period").alias("last_period"),
        F.coalesce(F.sum("records_in_window"), F.lit(0)).cast("long").alias("records_in_window"),
    )
    return out.withColumn("silent", F.col("records_in_window") == 0)


def facility_reporting_gaps(
    stock: DataFrame,
    first: str = presets.REPORTING_FIRST_MONTH,
    last: str = presets.REPORTING_LAST_MONTH,
) -> DataFrame:
    """Months between a facility code's first and last report in the window with no report."""
    months = month_labels(first, last)
    keys = ["country", "facility_cd"]
    present = stock.filter(F.col("period").isin(months)).select(*keys, "period").distinct()
    span = present.groupBy(*keys).agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count(F.lit(1)).alias("months_reported"),
    )
    spanned = sum(
        (F.when((F.lit(m) >= F.col("first_period")) & (F.lit(m) <= F.col("last_period")), 1).otherwise(0) for m in months),
        F.lit(0),
    )
    return span.withColumn("gap_months", (spanned - F.col("months_reported")).cast("long"))


def facility_name_collisions(stock: DataFrame) -> DataFrame:
    """Facility names carried by two or more facility codes within a country."""
    named = stock.filter(F.col("facility").isNotNull())
    per_code = named.groupBy("country", "facility", "facility_cd", "snl2").agg(F.count(F.lit(1)).alias("rows"))
    out = per_code.groupBy("country", "facility").agg(
        F.count_distinct("facility_cd").alias("codes"),
        count_distinct_null_as_value("snl2").alias("districts"),
        F.sum("rows").cast("long").alias("rows"),
    )
    return out.filter(F.col("codes") >= 2)


# ---------------------------------------------------------------- approximate monitoring

# HyperLogLog++ relative standard deviation: well inside a 5% error budget, and each
# group's sketch stays a few kilobytes however many rows it summarises.
APPROX_RSD = 0.01


def approx_facilities_reporting(stock: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct non-NULL facility names and exact row count per country and month.

    Sketches merge across partitions, so no exact distinct (and no shuffle of facility
    names) is needed; only one small sketch per group and partition moves.
    """
    return stock.groupBy("country", "period").agg(
        F.approx_count_distinct("facility", rsd=rsd).alias("facilities_est"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_sites_per_unit(indicators: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct non-NULL site uids and exact row count per operating unit and quarter."""
    return indicators.groupBy("operatingunit", "period").agg(
        F.approx_count_distinct("orgunituid", rsd=rsd).alias("sites_est"),
        F.count(F.lit(1)).alias("rows"),
    )


def facility_sketches(stock: DataFrame) -> DataFrame:
    """A sketch of the facility codes that reported, per country and month.

    Sketches take a few kilobytes each and can be stored. Merged, they count the facilities of any months without
    reading the stock table again.
    """
    return stock.groupBy("country", "period").agg(F.hll_sketch_agg("facility_cd").alias("facilities"))


def approx_facilities_rolling(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimated distinct facility codes that reported in the ``months`` months ending with each month.

    Takes ``facility_sketches``. Every month from a country's first to its last report has a row.
    """
    known = sketches.filter(F.col("period").rlike(presets.LABEL_FORMATS["stock.period"])).withColumn("month", month_number("period"))
    last = known.groupBy("country").agg(F.max("month").alias("last"))
    spread = left_join_mapped(known, last, "country").withColumn("month", F.explode(F.sequence("month", F.least(F.col("month") + months - 1, "last"))))
    merged = spread.groupBy("country", "month").agg(F.hll_union_agg("facilities").alias("facilities"))
    return merged.select("country", month_label("month").alias("period"), F.hll_sketch_estimate("facilities").alias("facilities_est"))


def facilities_reporting_by_pivot(stock: DataFrame, periods: Sequence[str] | None = None) -> DataFrame:
    """Monthly reporters computed the spreadsheet way: one presence column per month, then totals.

    Each (country, facility) gets a 0/1 column per month, every month column is turned
    into a reporting flag and the flags are summed per country. Gives the same table as
    :func:`facilities_reporting`; useful when the wide presence table is wanted as well.
    """
    months = list(periods or month_labels(presets.REPORTING_FIRST_MONTH, presets.REPORTING_LAST_MONTH))
    presence = pivot_presence(stock.select("country", "facility", "period"), ["country", "facility"], "period", months)
    flags = transform_by_type(
        presence, lambda t: isinstance(t, T.IntegerType), lambda c: (c > 0).cast("long"), ["country", "facility"]
    )
    return summarize_by_type(flags.drop("facility"), ["country"])
