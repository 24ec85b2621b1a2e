"""Reference SQL (DuckDB dialect) for the procurement queries, over the raw tables.

Each constant states, in plain SQL over the tables registered as views under their own
names, what the matching Spark query returns; the tests run both and compare. The SQL
follows the analysts' original step order (filter, aggregate, join) rather than the
Spark plans' shape, so agreement also checks the rewrites.
"""

from __future__ import annotations

from .. import presets, schemas


def trimmed(name: str, missing_text: bool = False) -> str:
    """SQL for a text column with surrounding white space removed and empty text as NULL."""
    expr = f"nullif(trim({name}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '')"
    if missing_text:
        expr = f"nullif({expr}, 'NA')"
    return f"{expr} AS {name}"


def _loaded(table: str, schema, missing_text: bool = False) -> str:
    cols = [
        trimmed(f.name, missing_text) if f.dataType.simpleString() == "string"
        else f"CAST({f.name} AS {'INTEGER' if f.dataType.simpleString() == 'int' else 'DOUBLE'}) AS {f.name}"
        for f in schema.fields
    ]
    return f"SELECT {', '.join(cols)} FROM {table}"


def percent_sql(part: str, whole: str) -> str:
    """Percentage label with ties to even, computed exactly in integers."""
    q = f"((1000 * ({part})) // ({whole}))"
    r = f"((1000 * ({part})) % ({whole}))"
    t = f"({q} + CASE WHEN 2 * {r} > ({whole}) OR (2 * {r} = ({whole}) AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return (
        f"CAST({t} // 10 AS VARCHAR) || CASE WHEN {t} % 10 <> 0 THEN '.' || CAST({t} % 10 AS VARCHAR) "
        f"ELSE '' END || '%'"
    )


LOADED_ORDER_LINES = _loaded("order_lines", schemas.ORDER_LINES)
LOADED_KIT_ORDERS = _loaded("kit_orders", schemas.KIT_ORDERS)
LOADED_SUPPLY_PLAN = _loaded("supply_plan", schemas.SUPPLY_PLAN, missing_text=True)
LOADED_CROSSWALK = _loaded("crosswalk", schemas.CROSSWALK, missing_text=True)

_ORDER_COLS = [f.name for f in schemas.ORDER_LINES.fields]
_SCOPED_COLS = [c for c in _ORDER_COLS if c != "condom_adjusted_task_order"]

STANDARDIZED_ORDERS = f"""
SELECT {', '.join(c if c != 'country' else '''CASE country
    WHEN 'Côte d''Ivoire' THEN 'Cote d''Ivoire'
    WHEN 'Congo DRC' THEN 'Democratic Republic of the Congo'
    WHEN 'DRC' THEN 'Democratic Republic of the Congo'
    WHEN 'Eswatini' THEN 'eSwatini'
    ELSE country END AS country''' for c in _ORDER_COLS)}
FROM ({LOADED_ORDER_LINES})
"""

PREPARED_ORDERS = f"""
SELECT {', '.join(c if c != 'item_tracer_category' else "CASE WHEN item_tracer_category = 'TB HIV' THEN 'TB' ELSE item_tracer_category END AS item_tracer_category" for c in _SCOPED_COLS)},
  CAST(TRY_CAST(nullif(regexp_extract(fiscal_year_funding, '\\d+'), '') AS BIGINT) + 1999 AS INTEGER) AS cop
FROM ({STANDARDIZED_ORDERS})
WHERE condom_adjusted_task_order = 'TO1'
  AND order_type IN ('Purchase Order', 'Distribution Order')
  AND d365_funding_source_detail = 'PEPFAR-COP-USAID'
"""

KIT_LINES = f"""
SELECT ordered_quantity, cost, fiscal_year_funding, line_class,
  CASE WHEN country = 'Congo, DRC' THEN 'Democratic Republic of the Congo'
       WHEN country = 'DRC' THEN 'Democratic Republic of the Congo'
       WHEN country = 'Cote D''Ivoire' THEN 'Cote d''Ivoire' ELSE country END AS country,
  product_name, cop, line_total
FROM (
  SELECT quantity_kits AS ordered_quantity, cpt AS cost, planning_cycle AS fiscal_year_funding,
    line_class, ship_to_country AS country, description AS product_name,
    CAST(TRY_CAST(nullif(regexp_extract(planning_cycle, '\\d+'), '') AS BIGINT) + 2000 AS INTEGER) AS cop,
    quantity_kits * cpt AS line_total
  FROM ({LOADED_KIT_ORDERS})
  WHERE contains(planning_cycle, 'COP')
)
WHERE line_class = 'Products' AND cop > 2010
"""

APPENDED_ORDERS = f"""
SELECT unit_price, ordered_quantity, line_total, fiscal_year_funding, d365_funding_source_detail,
  d365_health_element, product_category, item_tracer_category,
  CASE WHEN country = 'DRC' THEN 'Democratic Republic of the Congo' ELSE country END AS country,
  product_name, task_order, order_type, base_unit_multiplier, cop, cost, line_class
FROM (
  SELECT {', '.join(_SCOPED_COLS)}, cop, CAST(NULL AS DOUBLE) AS cost, CAST(NULL AS VARCHAR) AS line_class
  FROM ({PREPARED_ORDERS})
  UNION ALL
  SELECT CAST(NULL AS DOUBLE), ordered_quantity, line_total, fiscal_year_funding, 'PEPFAR-COP-USAID',
    'HIV/AIDS', CAST(NULL AS VARCHAR), 'RTK', country, product_name, 'TO1', 'Purchase Order',
    CAST(NULL AS DOUBLE), cop, cost, line_class
  FROM ({KIT_LINES})
)
"""

PREPARED_PLAN = f"""
SELECT country, fundingagency, major_category,
  CASE
    WHEN minor_category IN ('ARVs for Adult Treatment', 'ARVs for PrEP') THEN 'Adult ARV'
    WHEN minor_category IN ('ARVs for Pediatric Treatment', 'ARVs for Infant Prophylaxis') THEN 'Pediatric ARV'
    WHEN minor_category IN ('Other Health Commodities VMMC', 'Surgical Kit', 'VMMC Device') THEN 'VMMC'
    WHEN minor_category IN ('Self Testing', 'HIV Tests', 'Recency Testing', 'Non HIV And Combos') THEN 'RTK'
    WHEN minor_category = 'TB Pharma Prophylaxis' THEN 'TB'
    ELSE minor_category END AS minor_category,
  planning_cycle, implementation_year, commodity_item, item_quantity, unit_price, mech_name,
  item_quantity * unit_price AS total_cost,
  CAST(TRY_CAST(nullif(regexp_extract(planning_cycle, '\\d+'), '') AS BIGINT) + 2000 AS INTEGER) AS cop
FROM ({LOADED_SUPPLY_PLAN})
"""


ALIASED_ARV_PLAN = f"""
SELECT planning_cycle, country, item_quantity,
  CASE commodity_item
    WHEN 'Dolutegravir/Lamivudine/Tenofovir DF 50/300/300 mg Tablet, 30 Tablets [OPTIMAL]' THEN 'Dolutegravir/Lamivudine/Tenofovir DF 50/300/300 mg Tablet, 30 Tablets'
    WHEN 'Dolutegravir/Lamivudine/Tenofovir DF 50/300/300 mg Tablet, 90 Tablets [OPTIMAL]' THEN 'Dolutegravir/Lamivudine/Tenofovir DF (TLD) 50/300/300 mg Tablet, 90 Tablets'
    WHEN 'Dolutegravir/Lamivudine/Tenofovir DF 50/300/300 mg Tablet, 180 Tablets [OPTIMAL]' THEN 'Dolutegravir/Lamivudine/Tenofovir DF (TLD) 50/300/300 mg Tablet, 180 Tablets'
    WHEN 'Dolutegravir/Lamivudine/Tenofovir DF (TLD) 50/300/300 mg Tablet, 180 Tablets [OPTIMAL]' THEN 'Dolutegravir/Lamivudine/Tenofovir DF (TLD) 50/300/300 mg Tablet, 180 Tablets'
    ELSE commodity_item END AS commodity_item
FROM ({PREPARED_PLAN})
WHERE contains(minor_category, 'ARV')
"""

ARV_ORDERS = f"SELECT * FROM ({PREPARED_ORDERS}) WHERE contains(item_tracer_category, 'ARV')"

ORDER_ARV_TOTALS_SQL = f"""
SELECT fiscal_year_funding, country, product_name,
  coalesce(sum(ordered_quantity), 0) AS ordered_quantity, count(*) AS lines
FROM ({ARV_ORDERS}) o
WHERE EXISTS (SELECT 1 FROM ({LOADED_CROSSWALK}) x WHERE x.product_name IS NOT DISTINCT FROM o.product_name)
GROUP BY fiscal_year_funding, country, product_name
"""

PLAN_ARV_TOTALS_SQL = f"""
SELECT planning_cycle,
  'FY' || coalesce(CAST(TRY_CAST(nullif(regexp_extract(planning_cycle, '\\d{{2}}'), '') AS INTEGER) + 1 AS VARCHAR), 'NA') AS fiscal_year,
  country, commodity_item, item_quantity
FROM (
  SELECT planning_cycle, country, commodity_item, coalesce(sum(item_quantity), 0) AS item_quantity
  FROM ({ALIASED_ARV_PLAN}) p
  WHERE EXISTS (SELECT 1 FROM ({LOADED_CROSSWALK}) x WHERE x.commodity_item IS NOT DISTINCT FROM p.commodity_item)
  GROUP BY planning_cycle, country, commodity_item
)
"""


def _tablets(name: str, needles: tuple[int, ...]) -> str:
    whens = " ".join(f"WHEN contains({name}, ' {n} ') THEN {n}" for n in needles)
    return f"CAST(CASE {whens} END AS INTEGER)"


PLAN_ORDER_DETAIL_SQL = f"""
SELECT o.fiscal_year_funding AS FiscalYear, o.country AS Country,
  x.commodity_item AS PlannedName, {_tablets('x.commodity_item', (30, 90, 180))} AS PlannedTablets,
  p.item_quantity AS PlannedQuantity, o.product_name AS ArtmisName,
  {_tablets('o.product_name', (28, 30, 90, 180))} AS ArtmisTablets, o.ordered_quantity AS ArtmisQuantity
FROM ({ORDER_ARV_TOTALS_SQL}) o
LEFT JOIN ({LOADED_CROSSWALK}) x ON x.product_name IS NOT DISTINCT FROM o.product_name
LEFT JOIN ({PLAN_ARV_TOTALS_SQL}) p
  ON p.fiscal_year IS NOT DISTINCT FROM o.fiscal_year_funding
 AND p.country IS NOT DISTINCT FROM o.country
 AND p.commodity_item IS NOT DISTINCT FROM x.commodity_item
WHERE o.fiscal_year_funding IS NULL OR o.fiscal_year_funding NOT IN ('FY18', 'FY19')
"""


def _months(t: str) -> str:
    return f"(CASE {t} WHEN 28 THEN 1 WHEN 30 THEN 1 WHEN 90 THEN 3 WHEN 180 THEN 6 END)"


_MOT = f"""
  coalesce(sum({_months('PlannedTablets')} * PlannedQuantity), 0) AS PlannedMOT,
  coalesce(sum({_months('ArtmisTablets')} * ArtmisQuantity), 0) AS ArtmisMOT
"""

PLANNED_VS_PROCURED_SQL = f"""
SELECT FiscalYear, Country, PlannedMOT, ArtmisMOT, abs(PlannedMOT - ArtmisMOT) AS AbsDiff
FROM (SELECT FiscalYear, Country, {_MOT} FROM ({PLAN_ORDER_DETAIL_SQL}) GROUP BY FiscalYear, Country)
ORDER BY Country NULLS LAST, FiscalYear NULLS LAST
"""

PLANNED_VS_PROCURED_BY_PRODUCT_SQL = f"""
SELECT FiscalYear, Country, ArtmisName, PlannedName, PlannedMOT, ArtmisMOT, abs(PlannedMOT - ArtmisMOT) AS AbsDiff
FROM (SELECT FiscalYear, Country, ArtmisName, PlannedName, {_MOT} FROM ({PLAN_ORDER_DETAIL_SQL})
      GROUP BY FiscalYear, Country, ArtmisName, PlannedName)
"""

ORDER_MONTHS_OF_TREATMENT_SQL = f"""
SELECT country, fiscal_year_funding, product_name, ordered_quantity, tablets,
  CAST({_months('tablets')} AS INTEGER) AS months, {_months('tablets')} * ordered_quantity AS mot
FROM (SELECT *, {_tablets('product_name', (28, 30, 90, 180))} AS tablets FROM ({STANDARDIZED_ORDERS}))
"""

def _mot_sum(months: int) -> str:
    return f"coalesce(sum(CASE WHEN months = {months} AND NOT isnan(mot) THEN mot END), 0)"


TLD_PACK_MIX_SQL = f"""
SELECT fiscal_year_funding, country, lines, unknown_pack_lines, mot_1_month, mot_3_months, mot_6_months,
  CASE WHEN mot_1_month + mot_3_months + mot_6_months > 0
       THEN (mot_3_months + mot_6_months) / (mot_1_month + mot_3_months + mot_6_months) END AS multi_month_share
FROM (
  SELECT fiscal_year_funding, country, count(*) AS lines,
    count(*) FILTER (WHERE months IS NULL) AS unknown_pack_lines,
    {_mot_sum(1)} AS mot_1_month, {_mot_sum(3)} AS mot_3_months, {_mot_sum(6)} AS mot_6_months
  FROM (
    SELECT fiscal_year_funding, country, {_months('tablets')} AS months,
      {_months('tablets')} * ordered_quantity AS mot
    FROM (SELECT *, {_tablets('product_name', (28, 30, 90, 180))} AS tablets FROM ({PREPARED_ORDERS}))
    WHERE contains(product_name, '{presets.GAP_PRODUCT_MARKER}')
  )
  GROUP BY fiscal_year_funding, country
)
"""

UNMATCHED_PLAN_ITEMS_SQL = f"""
SELECT planning_cycle, country, commodity_item, count(*) AS lines, coalesce(sum(item_quantity), 0) AS item_quantity
FROM ({ALIASED_ARV_PLAN}) p
WHERE NOT EXISTS (SELECT 1 FROM ({LOADED_CROSSWALK}) x WHERE x.commodity_item IS NOT DISTINCT FROM p.commodity_item)
GROUP BY planning_cycle, country, commodity_item
"""

UNMATCHED_ORDER_PRODUCTS_SQL = f"""
SELECT fiscal_year_funding, country, product_name, count(*) AS lines, coalesce(sum(ordered_quantity), 0) AS ordered_quantity
FROM ({ARV_ORDERS}) o
WHERE NOT EXISTS (SELECT 1 FROM ({LOADED_CROSSWALK}) x WHERE x.product_name IS NOT DISTINCT FROM o.product_name)
GROUP BY fiscal_year_funding, country, product_name
"""

CROSSWALK_FANOUT_SQL = f"""
WITH x AS ({LOADED_CROSSWALK})
SELECT 'product' AS side, product_name AS name, count(*) AS rows,
  count(DISTINCT commodity_item) + max(CASE WHEN commodity_item IS NULL THEN 1 ELSE 0 END) AS distinct_counterparts
FROM x GROUP BY product_name HAVING count(*) > 1
UNION ALL
SELECT 'item', commodity_item, count(*),
  count(DISTINCT product_name) + max(CASE WHEN product_name IS NULL THEN 1 ELSE 0 END)
FROM x GROUP BY commodity_item HAVING count(*) > 1
"""

ORDER_LINE_DUPLICATES_SQL = f"""
SELECT *, count(*) AS copies FROM ({STANDARDIZED_ORDERS}) GROUP BY ALL HAVING count(*) > 1
"""

ORDER_SCOPE_AUDIT_SQL = f"""
SELECT country,
  CASE
    WHEN condom_adjusted_task_order IS DISTINCT FROM 'TO1' THEN 'task_order'
    WHEN order_type IS NULL OR order_type NOT IN ('Purchase Order', 'Distribution Order') THEN 'order_type'
    WHEN d365_funding_source_detail IS DISTINCT FROM 'PEPFAR-COP-USAID' THEN 'funding_source'
    ELSE 'kept' END AS outcome,
  count(*) AS lines, coalesce(sum(ordered_quantity), 0) AS ordered_quantity
FROM ({STANDARDIZED_ORDERS})
GROUP BY ALL
"""

ORDER_VALUE_BY_COUNTRY_YEAR_SQL = f"""
SELECT country, cop, item_tracer_category, count(*) AS lines,
  coalesce(sum(ordered_quantity), 0) AS ordered_quantity, coalesce(sum(line_total), 0) AS line_total
FROM ({APPENDED_ORDERS}) GROUP BY ALL
"""

PLAN_COST_BY_COUNTRY_YEAR_SQL = f"""
SELECT country, cop, minor_category, count(*) AS lines,
  coalesce(sum(item_quantity), 0) AS item_quantity, coalesce(sum(total_cost), 0) AS total_cost
FROM ({PREPARED_PLAN}) GROUP BY ALL
"""

COUNTRY_LABEL_AUDIT_SQL = f"""
WITH labels AS (
  SELECT country FROM ({PREPARED_ORDERS})
  UNION SELECT country FROM ({KIT_LINES})
  UNION SELECT country FROM ({PREPARED_PLAN})
),
o AS (SELECT country, count(*) AS n FROM ({PREPARED_ORDERS}) GROUP BY country),
k AS (SELECT country, count(*) AS n FROM ({KIT_LINES}) GROUP BY country),
p AS (SELECT country, count(*) AS n FROM ({PREPARED_PLAN}) GROUP BY country)
SELECT l.country, coalesce(o.n, 0) AS order_lines, coalesce(k.n, 0) AS kit_lines, coalesce(p.n, 0) AS plan_lines,
  coalesce(o.n, 0) > 0 AND coalesce(k.n, 0) > 0 AND coalesce(p.n, 0) > 0 AS in_all
FROM labels l
LEFT JOIN o ON o.country IS NOT DISTINCT FROM l.country
LEFT JOIN k ON k.country IS NOT DISTINCT FROM l.country
LEFT JOIN p ON p.country IS NOT DISTINCT FROM l.country
"""


def _label_check(source: str, column: str, table_sql: str, pattern: str) -> str:
    return (
        f"SELECT '{source}' AS source, {column} AS label, count(*) AS rows FROM ({table_sql}) "
        f"WHERE {column} IS NULL OR NOT regexp_full_match({column}, '{pattern}') GROUP BY {column}"
    )


LABEL_FORMAT_AUDIT_SQL = " UNION ALL ".join([
    _label_check("order_lines.fiscal_year_funding", "fiscal_year_funding", LOADED_ORDER_LINES, "FY[0-9]{2}"),
    _label_check("kit_orders.planning_cycle", "planning_cycle", LOADED_KIT_ORDERS, "COP[0-9]{2}"),
    _label_check("supply_plan.planning_cycle", "planning_cycle", "SELECT * FROM supply_plan", "COP[0-9]{2}"),
    _label_check("indicators.period", "period", "SELECT * FROM indicators", "FY[0-9]{2}Q[1-4]"),
    _label_check("stock.period", "period", "SELECT * FROM stock", "[0-9]{4}-(0[1-9]|1[0-2])"),
])

SQL = {
    "load_order_lines": LOADED_ORDER_LINES,
    "load_kit_orders": LOADED_KIT_ORDERS,
    "load_supply_plan": LOADED_SUPPLY_PLAN,
    "load_crosswalk": LOADED_CROSSWALK,
    "standardize_orders": STANDARDIZED_ORDERS,
    "stage_standardized_orders": STANDARDIZED_ORDERS,
    "prepare_orders": PREPARED_ORDERS,
    "tld_pack_mix": TLD_PACK_MIX_SQL,
    "append_kit_orders": APPENDED_ORDERS,
    "prepare_plan": PREPARED_PLAN,
    "order_arv_totals": ORDER_ARV_TOTALS_SQL,
    "plan_arv_totals": PLAN_ARV_TOTALS_SQL,
    "plan_order_detail": PLAN_ORDER_DETAIL_SQL,
    "planned_vs_procured": PLANNED_VS_PROCURED_SQL,
    "procurement_reconciliation_job": PLANNED_VS_PROCURED_SQL,
    "planned_vs_procured_by_product": PLANNED_VS_PROCURED_BY_PRODUCT_SQL,
    "order_months_of_treatment": ORDER_MONTHS_OF_TREATMENT_SQL,
    "unmatched_plan_items": UNMATCHED_PLAN_ITEMS_SQL,
    "unmatched_order_products": UNMATCHED_ORDER_PRODUCTS_SQL,
    "crosswalk_fanout": CROSSWALK_FANOUT_SQL,
    "order_line_duplicates": ORDER_LINE_DUPLICATES_SQL,
    "order_scope_audit": ORDER_SCOPE_AUDIT_SQL,
    "order_value_by_country_year": ORDER_VALUE_BY_COUNTRY_YEAR_SQL,
    "plan_cost_by_country_year": PLAN_COST_BY_COUNTRY_YEAR_SQL,
    "country_label_audit": COUNTRY_LABEL_AUDIT_SQL,
    "label_format_audit": LABEL_FORMAT_AUDIT_SQL,
}
