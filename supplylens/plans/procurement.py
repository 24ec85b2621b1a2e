"""Planned versus procured antiretroviral volume, and the audits around it.

The reconciliation lines up ordered packs (procurement order lines, optionally with test-kit
orders appended) with planned packs (the supply plan) through a crosswalk between the two
product vocabularies, converts both to months of treatment and reports the gap per fiscal
year and country.

Shuffles: the order and plan sides are each aggregated to (year, country, product) before
they meet, so the only joins are between small aggregates and the fixed-size crosswalk.
Broadcasting is left to Spark's size check (file statistics at planning, actual sizes
under adaptive execution), which broadcasts the crosswalk and the aggregates while they
are below the threshold and falls back to a shuffle join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import presets, schemas
from ..functions import (
    bucket_categories,
    cycle_to_fiscal_year,
    cycle_year,
    months_of_treatment,
    months_per_pack,
    order_tablets,
    plan_tablets,
    recode_values,
)
from ..operators import (
    anti_join,
    clean_names,
    count_distinct_null_as_value,
    filter_not_in,
    find_duplicates,
    left_join_mapped,
    semi_join,
    sort_rows,
    sum_or_zero,
    union_by_name,
)

ORDER_COLUMNS = [f.name for f in schemas.ORDER_LINES.fields]
SCOPED_ORDER_COLUMNS = [c for c in ORDER_COLUMNS if c != "condom_adjusted_task_order"]
PLAN_COLUMNS = [f.name for f in schemas.SUPPLY_PLAN.fields]


# ---------------------------------------------------------------- order side


def standardize_orders(order_lines: DataFrame) -> DataFrame:
    """Clean headers to snake_case and harmonise order country names (exact matches only)."""
    cleaned = clean_names(order_lines)
    return cleaned.withColumn("country", recode_values("country", presets.ORDER_COUNTRY_ALIASES))


def order_in_scope():
    """Condition keeping TO1, country-funded purchase and distribution orders (NULL fails)."""
    return (
        (F.col("condom_adjusted_task_order") == presets.SCOPED_TASK_ORDER)
        & F.col("order_type").isin(list(presets.SCOPED_ORDER_TYPES))
        & (F.col("d365_funding_source_detail") == presets.SCOPED_FUNDING_SOURCE)
    )


def prepare_orders(standardized: DataFrame) -> DataFrame:
    """Scope standardised orders and add ``cop``, the planning year funded by the order's FY label."""
    scoped = standardized.filter(order_in_scope()).select(*SCOPED_ORDER_COLUMNS)
    return scoped.withColumns({
        "cop": cycle_year("fiscal_year_funding", presets.FY_LABEL_YEAR_OFFSET),
        "item_tracer_category": recode_values("item_tracer_category", presets.TRACER_CATEGORY_ALIASES),
    }).select(*SCOPED_ORDER_COLUMNS, "cop")


def conform_kit_orders(kit_orders: DataFrame) -> DataFrame:
    """Kit product lines in the order layout, with kit country spellings fixed.

    Keeps lines whose cycle contains 'COP', whose class is 'Products' and whose planning
    year is after 2010; stamps the constant order attributes kit lines lack.
    """
    k = kit_orders.filter(F.col("planning_cycle").contains("COP")).select(
        F.col("quantity_kits").alias("ordered_quantity"),
        F.col("cpt").alias("cost"),
        F.col("planning_cycle").alias("fiscal_year_funding"),
        F.col("line_class"),
        F.col("ship_to_country").alias("country"),
        F.col("description").alias("product_name"),
    )
    k = k.withColumns({
        "cop": cycle_year("fiscal_year_funding", presets.COP_LABEL_YEAR_OFFSET),
        "line_total": F.col("ordered_quantity") * F.col("cost"),
    })
    k = k.filter((F.col("line_class") == presets.KIT_PRODUCT_CLASS) & (F.col("cop") > presets.KIT_MIN_PLANNING_YEAR))
    k = k.withColumns({name: F.lit(value) for name, value in presets.KIT_ORDER_STAMPS.items()})
    return k.withColumn("country", recode_values("country", presets.KIT_COUNTRY_ALIASES))


APPENDED_ORDER_COLUMNS = SCOPED_ORDER_COLUMNS + ["cop", "cost", "line_class"]


def append_kit_orders(orders: DataFrame, kit_orders: DataFrame | None = None) -> DataFrame:
    """Scoped orders with conformed kit lines appended, then 'DRC' expanded to the full name.

    Without ``kit_orders`` the order rows come back with NULL ``cost`` and ``line_class``.
    """
    frames = [orders]
    if kit_orders is not None:
        frames.append(conform_kit_orders(kit_orders))
    combined = union_by_name(*frames)
    for name in APPENDED_ORDER_COLUMNS:
        if name not in combined.columns:
            dtype = "double" if name == "cost" else "string"
            combined = combined.withColumn(name, F.lit(None).cast(dtype))
    combined = combined.withColumn("country", recode_values("country", presets.APPENDED_COUNTRY_ALIASES))
    return combined.select(*APPENDED_ORDER_COLUMNS)


def order_arv_totals(orders: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Ordered ARV packs per (FY label, country, product) for products the crosswalk knows."""
    arv = orders.filter(F.col("item_tracer_category").contains(presets.ARV_MARKER))
    known = semi_join(arv, crosswalk, "product_name")
    return known.groupBy("fiscal_year_funding", "country", "product_name").agg(
        sum_or_zero("ordered_quantity").alias("ordered_quantity"),
        F.count(F.lit(1)).alias("lines"),
    )


def unmatched_order_products(orders: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Scoped ARV order lines whose product the crosswalk lacks, per (FY label, country, product)."""
    arv = orders.filter(F.col("item_tracer_category").contains(presets.ARV_MARKER))
    unknown = anti_join(arv, crosswalk, "product_name")
    return unknown.groupBy("fiscal_year_funding", "country", "product_name").agg(
        F.count(F.lit(1)).alias("lines"),
        sum_or_zero("ordered_quantity").alias("ordered_quantity"),
    )


# ---------------------------------------------------------------- plan side


def prepare_plan(supply_plan: DataFrame) -> DataFrame:
    """Fold plan categories into order-side ones, cost each line and add ``cop``."""
    plan = supply_plan.withColumn("minor_category", bucket_categories("minor_category", presets.PLAN_CATEGORY_GROUPS))
    return plan.select(*PLAN_COLUMNS).withColumns({
        "total_cost": F.col("item_quantity") * F.col("unit_price"),
        "cop": cycle_year("planning_cycle", presets.COP_LABEL_YEAR_OFFSET),
    })


def aliased_arv_plan(plan: DataFrame) -> DataFrame:
    """ARV plan rows with planned item names respelled to the crosswalk's spelling."""
    arv = plan.filter(F.col("minor_category").contains(presets.ARV_MARKER))
    return arv.withColumn("commodity_item", recode_values("commodity_item", presets.PLAN_ITEM_ALIASES))


def plan_arv_totals(plan: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Planned ARV packs per (cycle, country, item) for items the crosswalk knows, with the FY funded."""
    known = semi_join(aliased_arv_plan(plan), crosswalk, "commodity_item")
    totals = known.groupBy("planning_cycle", "country", "commodity_item").agg(
        sum_or_zero("item_quantity").alias("item_quantity")
    )
    return totals.select(
        "planning_cycle",
        cycle_to_fiscal_year("planning_cycle").alias("fiscal_year"),
        "country",
        "commodity_item",
        "item_quantity",
    )


def unmatched_plan_items(plan: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """ARV plan rows whose aliased item no crosswalk row maps to, per (cycle, country, item)."""
    unknown = anti_join(aliased_arv_plan(plan), crosswalk, "commodity_item")
    return unknown.groupBy("planning_cycle", "country", "commodity_item").agg(
        F.count(F.lit(1)).alias("lines"),
        sum_or_zero("item_quantity").alias("item_quantity"),
    )


# ---------------------------------------------------------------- reconciliation


def plan_order_detail(orders: DataFrame, plan: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Ordered and planned ARV packs side by side per fiscal year, country and product.

    Order totals pair with every crosswalk row of their product (repeats multiply), then
    left-match plan totals on FY label, country and planned item with NULL equal to NULL.
    Orders without a plan keep NULL planned columns; plans without orders do not appear.
    """
    xw = crosswalk.select("product_name", "commodity_item")
    ordered = order_arv_totals(orders, crosswalk).drop("lines")
    ordered = left_join_mapped(ordered, xw, "product_name", "left")
    planned = plan_arv_totals(plan, crosswalk).select(
        F.col("fiscal_year").alias("fiscal_year_funding"), "country", "commodity_item", "item_quantity"
    )
    detail = left_join_mapped(ordered, planned, ["fiscal_year_funding", "country", "commodity_item"], "left")
    detail = detail.filter(filter_not_in("fiscal_year_funding", presets.EXCLUDED_FISCAL_YEARS))
    return detail.select(
        F.col("fiscal_year_funding").alias("FiscalYear"),
        F.col("country").alias("Country"),
        F.col("commodity_item").alias("PlannedName"),
        plan_tablets("commodity_item").alias("PlannedTablets"),
        F.col("item_quantity").alias("PlannedQuantity"),
        F.col("product_name").alias("ArtmisName"),
        order_tablets("product_name").alias("ArtmisTablets"),
        F.col("ordered_quantity").alias("ArtmisQuantity"),
    )


def _mot_sums(detail: DataFrame, keys: list[str]) -> DataFrame:
    planned = months_of_treatment(months_per_pack("PlannedTablets"), "PlannedQuantity")
    ordered = months_of_treatment(months_per_pack("ArtmisTablets"), "ArtmisQuantity")
    sums = detail.groupBy(*keys).agg(
        sum_or_zero(planned).alias("PlannedMOT"),
        sum_or_zero(ordered).alias("ArtmisMOT"),
    )
    return sums.withColumn("AbsDiff", F.abs(F.col("PlannedMOT") - F.col("ArtmisMOT")))


def planned_vs_procured(detail: DataFrame) -> DataFrame:
    """Planned and procured months of treatment per fiscal year and country, with the gap.

    A missing plan or an unknown pack size adds 0. Sorted by country then year, NULL last.
    """
    return sort_rows(_mot_sums(detail, ["FiscalYear", "Country"]), ["Country", "FiscalYear"])


def planned_vs_procured_by_product(detail: DataFrame) -> DataFrame:
    """The same months-of-treatment gap per fiscal year, country, ordered and planned product."""
    return _mot_sums(detail, ["FiscalYear", "Country", "ArtmisName", "PlannedName"])


def order_months_of_treatment(standardized: DataFrame) -> DataFrame:
    """Per order line: tablets per pack, months per pack and months of treatment ordered."""
    tablets = order_tablets("product_name")
    return standardized.select(
        "country", "fiscal_year_funding", "product_name", "ordered_quantity",
        tablets.alias("tablets"),
    ).withColumn("months", months_per_pack("tablets")).withColumn(
        "mot", months_of_treatment("months", "ordered_quantity")
    )


# Months per pack of the packs a dolutegravir-based order can be split into, with the output
# column for each.
PACK_MONTH_COLUMNS = {1: "mot_1_month", 3: "mot_3_months", 6: "mot_6_months"}


def tld_pack_mix(scoped: DataFrame) -> DataFrame:
    """Ordered dolutegravir-based months of treatment per fiscal year and country, by pack length.

    Packs of 90 and 180 tablets let a clinic dispense three or six months at one visit, so
    their share of the ordered months shows how far multi-month dispensing has gone
    (``multi_month_share``, NULL when no months were ordered). Lines whose product name
    matches no pack rule are counted in ``unknown_pack_lines``, as their months cannot be
    known. Sums skip NULL and NaN; the rows are partially aggregated before the shuffle.
    """
    months = months_per_pack(order_tablets("product_name"))
    lines = scoped.filter(F.col("product_name").contains(presets.GAP_PRODUCT_MARKER)).select(
        "fiscal_year_funding", "country", months.alias("months"),
        months_of_treatment(months, "ordered_quantity").alias("mot"),
    )
    out = lines.groupBy("fiscal_year_funding", "country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("months").isNull()).alias("unknown_pack_lines"),
        *[sum_or_zero(F.when(F.col("months") == m, F.col("mot"))).alias(c) for m, c in PACK_MONTH_COLUMNS.items()],
    )
    total = sum((F.col(c) for c in PACK_MONTH_COLUMNS.values()), F.lit(0.0))
    multi = F.col("mot_3_months") + F.col("mot_6_months")
    return out.withColumn("multi_month_share", F.when(total > 0, multi / total))


# ---------------------------------------------------------------- audits


def crosswalk_fanout(crosswalk: DataFrame) -> DataFrame:
    """Crosswalk names mapped to more than one counterpart, where quantities count twice."""
    def side(name_col: str, other: str, label: str) -> DataFrame:
        g = crosswalk.groupBy(name_col).agg(
            F.count(F.lit(1)).alias("rows"),
            count_distinct_null_as_value(other).alias("distinct_counterparts"),
        ).filter(F.col("rows") > 1)
        return g.select(F.lit(label).alias("side"), F.col(name_col).alias("name"), "rows", "distinct_counterparts")

    return side("product_name", "commodity_item", "product").unionByName(
        side("commodity_item", "product_name", "item")
    )


def order_line_duplicates(standardized: DataFrame) -> DataFrame:
    """Order lines delivered more than once, compared on all columns, with their copy count."""
    return find_duplicates(standardized, ORDER_COLUMNS, copies="copies")


def order_scope_audit(standardized: DataFrame) -> DataFrame:
    """Lines and packs each scoping rule drops (first failing rule) or keeps, per country."""
    task_ok = (F.col("condom_adjusted_task_order") == presets.SCOPED_TASK_ORDER).eqNullSafe(F.lit(True))
    type_ok = F.col("order_type").isin(list(presets.SCOPED_ORDER_TYPES)).eqNullSafe(F.lit(True))
    fund_ok = (F.col("d365_funding_source_detail") == presets.SCOPED_FUNDING_SOURCE).eqNullSafe(F.lit(True))
    outcome = (
        F.when(~task_ok, "task_order")
        .when(~type_ok, "order_type")
        .when(~fund_ok, "funding_source")
        .otherwise("kept")
    )
    return standardized.withColumn("outcome", outcome).groupBy("country", "outcome").agg(
        F.count(F.lit(1)).alias("lines"),
        sum_or_zero("ordered_quantity").alias("ordered_quantity"),
    )


def order_value_by_country_year(appended: DataFrame) -> DataFrame:
    """Procured packs and value per country, planning year and tracer category."""
    return appended.groupBy("country", "cop", "item_tracer_category").agg(
        F.count(F.lit(1)).alias("lines"),
        sum_or_zero("ordered_quantity").alias("ordered_quantity"),
        sum_or_zero("line_total").alias("line_total"),
    )


def plan_cost_by_country_year(plan: DataFrame) -> DataFrame:
    """Planned packs and cost per country, planning year and harmonised category."""
    return plan.groupBy("country", "cop", "minor_category").agg(
        F.count(F.lit(1)).alias("lines"),
        sum_or_zero("item_quantity").alias("item_quantity"),
        sum_or_zero("total_cost").alias("total_cost"),
    )


def country_label_audit(orders: DataFrame, kit_lines: DataFrame, plan: DataFrame) -> DataFrame:
    """Row counts per country label in each feed, to show labels that do not line up.

    The feeds are tagged and appended, then counted in one aggregation, so each label
    costs one shuffle row per partition rather than a three-way outer join.
    """
    tagged = (
        orders.select("country", F.lit("order").alias("feed"))
        .unionByName(kit_lines.select("country", F.lit("kit").alias("feed")))
        .unionByName(plan.select("country", F.lit("plan").alias("feed")))
    )
    counts = tagged.groupBy("country").agg(
        F.count_if(F.col("feed") == "order").alias("order_lines"),
        F.count_if(F.col("feed") == "kit").alias("kit_lines"),
        F.count_if(F.col("feed") == "plan").alias("plan_lines"),
    )
    return counts.withColumn(
        "in_all", (F.col("order_lines") > 0) & (F.col("kit_lines") > 0) & (F.col("plan_lines") > 0)
    )


def final_kit_lines(kit_orders: DataFrame) -> DataFrame:
    """Kit lines as they appear in the appended order table, country fully harmonised."""
    kits = conform_kit_orders(kit_orders)
    return kits.withColumn("country", recode_values("country", presets.APPENDED_COUNTRY_ALIASES))


def label_format_audit(labelled: dict[str, DataFrame]) -> DataFrame:
    """Counts of period and cycle labels that break their expected format, and of NULL labels.

    ``labelled`` maps each checked source name (``'table.column'``) to a one-column
    DataFrame of its labels.
    """
    frames = []
    for source, labels in labelled.items():
        pattern = presets.LABEL_FORMATS[source]
        col = F.col(labels.columns[0])
        bad = labels.select(col.alias("label")).filter(F.col("label").isNull() | ~F.col("label").rlike(pattern))
        frames.append(bad.select(F.lit(source).alias("source"), "label"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.groupBy("source", "label").agg(F.count(F.lit(1)).alias("rows"))
