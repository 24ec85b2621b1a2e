"""Where supply falls short: stock-outs and the patients behind them, and plans that were never bought."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import presets
from ..functions import fiscal_quarter, months_of_treatment, months_per_pack, plan_tablets
from ..operators import anti_join, filter_not_in, left_join_mapped, sum_or_zero

_MONTH = presets.LABEL_FORMATS["stock.period"]


def _stocked_out():
    """Whether rows report stock on hand but none above 0."""
    return F.coalesce(F.max("soh") <= 0, F.lit(False))


def stock_out_episodes(stock: DataFrame) -> DataFrame:
    """Unbroken runs of calendar months in which a facility was out of a product.

    Rows are reduced to one for each facility, product and month before the runs are found, so a
    window holds no more rows than there are months.
    """
    keys = ["country", "facility_cd", "product"]
    months = stock.filter(F.col("period").rlike(_MONTH)).groupBy(*keys, "period").agg(_stocked_out().alias("out"))
    number = F.substring("period", 1, 4).cast("int") * 12 + F.substring("period", 6, 2).cast("int")
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("period"))
    runs = months.filter("out").withColumn("run", number - place)
    return runs.groupBy(*keys, "run").agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period"), F.count(F.lit(1)).alias("months")
    ).drop("run")


def patients_at_stocked_out_sites(
    indicators: DataFrame, stock: DataFrame, product_marker: str = presets.GAP_PRODUCT_MARKER
) -> DataFrame:
    """Per operating unit and fiscal quarter: sites, those out of the product in any month, and their patients."""
    counted = stock.filter(
        F.col("datim_code").isNotNull() & F.col("product").contains(product_marker) & F.col("period").rlike(_MONTH)
    )
    months = counted.groupBy("datim_code", "period").agg(_stocked_out().alias("out"))
    quarter = fiscal_quarter(F.concat("period", F.lit("-01")).try_cast("date"))
    status = months.groupBy("datim_code", quarter.alias("period")).agg(F.max("out").alias("out"))
    sites = indicators.filter(F.col("orgunituid").isNotNull()).groupBy("operatingunit", "period", "orgunituid").agg(
        sum_or_zero("value").alias("value")
    )
    known = left_join_mapped(sites, status, {"orgunituid": "datim_code", "period": "period"}, null_safe=False)
    return known.groupBy("operatingunit", "period").agg(
        F.count(F.lit(1)).alias("sites"),
        F.count("out").alias("reporting_sites"),
        F.count_if("out").alias("stocked_out_sites"),
        F.sum("value").alias("patients"),
        F.sum(F.when(F.col("out"), F.col("value")).otherwise(0.0)).alias("patients_affected"),
    )


def planned_never_ordered(planned: DataFrame, ordered: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Planned ARV totals without any order in the fiscal year they were planned for.

    ``planned`` and ``ordered`` are the ARV totals of both sides. An item is ordered when any product
    that the crosswalk pairs with it is.
    """
    pairs = crosswalk.select("product_name", "commodity_item").distinct()
    bought = left_join_mapped(ordered, pairs, "product_name", "inner")
    keys = {"fiscal_year": "fiscal_year_funding", "country": "country", "commodity_item": "commodity_item"}
    missing = anti_join(planned.filter(filter_not_in("fiscal_year", presets.EXCLUDED_FISCAL_YEARS)), bought, keys)
    return missing.withColumn("planned_mot", months_of_treatment(months_per_pack(plan_tablets("commodity_item")), "item_quantity"))


def planned_vs_procured_cost(plan_cost: DataFrame, order_value: DataFrame) -> DataFrame:
    """Planned and procured cost side by side per country, planning year and category."""
    none = F.lit(0.0)
    planned = plan_cost.select("country", "cop", F.col("minor_category").alias("category"), F.col("total_cost").alias("planned_cost"), none.alias("procured_cost"))
    procured = order_value.select("country", "cop", F.col("item_tracer_category").alias("category"), none.alias("planned_cost"), F.col("line_total").alias("procured_cost"))
    both = planned.unionByName(procured).groupBy("country", "cop", "category").agg(
        sum_or_zero("planned_cost").alias("planned_cost"), sum_or_zero("procured_cost").alias("procured_cost")
    )
    return both.withColumn("abs_diff", F.abs(F.col("planned_cost") - F.col("procured_cost")))


def tld_supply_review(
    plan: DataFrame, order_months: DataFrame, shipped: DataFrame, expected: DataFrame,
    countries: Mapping[str, str] = presets.GAP_COUNTRIES, product_marker: str = presets.GAP_PRODUCT_MARKER,
) -> DataFrame:
    """Months of treatment planned, ordered, shipped and needed per country and fiscal year.

    ``plan`` holds planned lines with their ``fiscal_year``, ``order_months`` order lines with their months
    of treatment, the others quarterly totals. A feed without rows for a country and year gives NULL.
    """
    planned_months = months_of_treatment(months_per_pack(plan_tablets("commodity_item")), "item_quantity")
    feeds = {
        "planned_mot": plan.filter(F.col("commodity_item").contains(product_marker)).select("country", "fiscal_year", planned_months.alias("mot")),
        "ordered_mot": order_months.filter(F.col("product_name").contains(product_marker)).select(
            "country", F.coalesce("fiscal_year_funding", F.lit("FYNA")).alias("fiscal_year"), "mot"
        ),
        "shipped_mot": shipped.select("country", F.substring("mer_pd", 1, 4).alias("fiscal_year"), F.col("MoT").alias("mot")),
        "expected_mot": expected.select(F.col("operatingunit").alias("country"), F.substring("period", 1, 4).alias("fiscal_year"), F.col("Expected MoT").alias("mot")),
    }
    totals = None
    for name, feed in feeds.items():
        summed = feed.filter(F.col("country").isin(list(countries.values()))).groupBy("country", "fiscal_year").agg(sum_or_zero("mot").alias(name))
        totals = summed if totals is None else totals.unionByName(summed, allowMissingColumns=True)
    return totals.groupBy("country", "fiscal_year").agg(*[F.max(name).alias(name) for name in feeds])


def near_miss_site_codes(unknown: DataFrame, indicators: DataFrame) -> DataFrame:
    """Unknown stock site codes that equal a programme site but for case and outer spaces."""
    def plain(column: str):
        return F.lower(F.regexp_replace(column, r"(?U)^\s+|\s+\z", ""))

    sites = indicators.select("orgunituid").distinct().withColumn("plain", plain("orgunituid")).filter("plain <> ''")
    fits = sites.groupBy("plain").agg(F.count(F.lit(1)).alias("candidates"))
    codes = unknown.select("datim_code", "rows", "facilities", plain("datim_code").alias("plain"))
    return codes.join(fits, "plain").join(sites, "plain").select("datim_code", "orgunituid", "candidates", "rows", "facilities")
