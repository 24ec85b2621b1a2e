"""Domain constants: label aliases, category maps, pack rules and default periods.

Every value here must be spelled exactly as the source systems spell it, since all
matching in the library is exact and case-sensitive.
"""

from __future__ import annotations

# Country spellings of the procurement order feed and their harmonised form.
ORDER_COUNTRY_ALIASES = {
    "Côte d'Ivoire": "Cote d'Ivoire",
    "Congo DRC": "Democratic Republic of the Congo",
    "DRC": "Democratic Republic of the Congo",
    "Eswatini": "eSwatini",
}

# Country spellings of the test-kit feed, fixed before the kit rows are appended.
KIT_COUNTRY_ALIASES = {
    "Cote D'Ivoire": "Cote d'Ivoire",
    "Congo, DRC": "DRC",
}

# Applied to the combined order table after the kit rows are appended.
APPENDED_COUNTRY_ALIASES = {"DRC": "Democratic Republic of the Congo"}

# Order scoping rules.
SCOPED_TASK_ORDER = "TO1"
SCOPED_ORDER_TYPES = ("Purchase Order", "Distribution Order")
SCOPED_FUNDING_SOURCE = "PEPFAR-COP-USAID"

# Order tracer categories renamed to the plan-side wording.
TRACER_CATEGORY_ALIASES = {"TB HIV": "TB"}

# Constant columns stamped on test-kit rows so they fit the order layout.
KIT_ORDER_STAMPS = {
    "item_tracer_category": "RTK",
    "d365_funding_source_detail": "PEPFAR-COP-USAID",
    "d365_health_element": "HIV/AIDS",
    "task_order": "TO1",
    "order_type": "Purchase Order",
}
KIT_PRODUCT_CLASS = "Products"
KIT_MIN_PLANNING_YEAR = 2010  # kit rows must have a planning year strictly above this

# Plan minor categories folded into order-side tracer categories.
PLAN_CATEGORY_GROUPS = {
    "Adult ARV": ("ARVs for Adult Treatment", "ARVs for PrEP"),
    "Pediatric ARV": ("ARVs for Pediatric Treatment", "ARVs for Infant Prophylaxis"),
    "VMMC": ("Other Health Commodities VMMC", "Surgical Kit", "VMMC Device"),
    "RTK": ("Self Testing", "HIV Tests", "Recency Testing", "Non HIV And Combos"),
    "TB": ("TB Pharma Prophylaxis",),
}

# Planned item names that differ from the crosswalk's spelling of the same item.
PLAN_ITEM_ALIASES = {
    "Dolutegravir/Lamivudine/Tenofovir DF 50/300/300 mg Tablet, 30 Tablets [OPTIMAL]": "Dolutegravir/Lamivudine/Tenofovir DF 50/300/300 mg Tablet, 30 Tablets",
    "Dolutegravir/Lamivudine/Tenofovir DF 50/300/300 mg Tablet, 90 Tablets [OPTIMAL]": "Dolutegravir/Lamivudine/Tenofovir DF (TLD) 50/300/300 mg Tablet, 90 Tablets",
    "Dolutegravir/Lamivudine/Tenofovir DF 50/300/300 mg Tablet, 180 Tablets [OPTIMAL]": "Dolutegravir/Lamivudine/Tenofovir DF (TLD) 50/300/300 mg Tablet, 180 Tablets",
    "Dolutegravir/Lamivudine/Tenofovir DF (TLD) 50/300/300 mg Tablet, 180 Tablets [OPTIMAL]": "Dolutegravir/Lamivudine/Tenofovir DF (TLD) 50/300/300 mg Tablet, 180 Tablets",
}

# Category marker shared by the order and plan ARV scopes.
ARV_MARKER = "ARV"

# Fiscal year labels left out of the reconciliation.
EXCLUDED_FISCAL_YEARS = ("FY18", "FY19")

# Offsets from the digits of a label to a planning year: FY labels fund the previous cycle.
FY_LABEL_YEAR_OFFSET = 1999
COP_LABEL_YEAR_OFFSET = 2000

# Pack rules: substrings tried in order against a product name, first match wins.
ORDER_PACK_RULE = ((" 28 ", 28), (" 30 ", 30), (" 90 ", 90), (" 180 ", 180))
PLAN_PACK_RULE = ((" 30 ", 30), (" 90 ", 90), (" 180 ", 180))
# Tablets per pack to months of treatment per pack.
MONTHS_PER_PACK = {28: 1, 30: 1, 90: 3, 180: 6}
# Shipment products carry months directly; an unmatched product gives 0 months.
SHIPMENT_PACK_MONTHS = (("30 Tablets", 1), ("90 Tablets", 3), ("180 Tablets", 6))
SHIPMENT_UNMATCHED_MONTHS = 0

# Site hierarchy: regional programme members lifted to country level.
REGIONAL_PROGRAMME = "West Africa Region"
LIFTED_MEMBERS = ("Ghana", "Mali")

# Demand versus supply comparison.
GAP_COUNTRIES = {"ZMB": "Zambia", "MOZ": "Mozambique", "NGA": "Nigeria"}
GAP_PRODUCT_MARKER = "Dolutegravir/Lamivudine/Tenofovir"
DEMAND_MONTHS_PER_RESULT = 3  # a quarterly patient result stands for three months of treatment

# Stock reporting audit.
REPORTING_FIRST_MONTH = "2022-10"
REPORTING_LAST_MONTH = "2024-01"
ACTIVITY_AS_OF = "2024-01"
ACTIVITY_WINDOW_MONTHS = 3

STOCK_RECORD_COLUMNS = (
    "country", "period", "snl1", "snl2", "facility_cd", "facility", "datim_code",
    "product_category", "product", "sku", "pack_size", "soh", "ami", "mos",
    "facility_mapped", "source",
)
FACILITY_GROUP_COLUMNS = ("country", "snl1", "snl2", "facility")

# Months-of-stock bounds of a facility min-max plan, used by the stock status report: below
# the minimum a product line is understocked, above the maximum overstocked. These are common
# facility-level settings; pass a country's own plan where it differs.
STOCK_MIN_MONTHS = 2.0
STOCK_MAX_MONTHS = 4.0
STOCK_STATUSES = ("stocked_out", "understocked", "adequate", "overstocked", "unknown")

# Expected shapes of period and cycle labels.
LABEL_FORMATS = {
    "order_lines.fiscal_year_funding": r"^FY[0-9]{2}\z",
    "kit_orders.planning_cycle": r"^COP[0-9]{2}\z",
    "supply_plan.planning_cycle": r"^COP[0-9]{2}\z",
    "indicators.period": r"^FY[0-9]{2}Q[1-4]\z",
    "stock.period": r"^[0-9]{4}-(0[1-9]|1[0-2])\z",
}

# Text sentinel some extracts use for a missing value.
MISSING_TEXT = "NA"
