"""Reference SQL (DuckDB dialect) for the demand versus supply queries, over the raw tables."""

from __future__ import annotations

_QUARTER = (
    "'FY' || coalesce(lpad(CAST(year(receive_date + INTERVAL 3 MONTH) % 100 AS VARCHAR), 2, '0'), 'NA')"
    " || 'Q' || coalesce(CAST(quarter(receive_date + INTERVAL 3 MONTH) AS VARCHAR), 'NA')"
)
_MONTHS = (
    "CAST(CASE WHEN contains(product, '30 Tablets') THEN 1 WHEN contains(product, '90 Tablets') THEN 3 "
    "WHEN contains(product, '180 Tablets') THEN 6 ELSE 0 END AS INTEGER)"
)

SHIPMENT_FISCAL_QUARTERS_SQL = f"""
SELECT country, product, amount, receive_date, {_QUARTER} AS mer_pd, {_MONTHS} AS months,
  {_MONTHS} * amount AS MoT
FROM shipments
"""

EXPECTED_DEMAND_SQL = """
SELECT operatingunit, period, coalesce(sum(value), 0) * 3 AS "Expected MoT"
FROM indicators WHERE operatingunit IN ('Zambia', 'Mozambique', 'Nigeria')
GROUP BY operatingunit, period
"""

SHIPPED_SUPPLY_SQL = f"""
SELECT country, mer_pd, coalesce(sum(MoT), 0) AS MoT FROM (
  SELECT CASE country WHEN 'ZMB' THEN 'Zambia' WHEN 'MOZ' THEN 'Mozambique' WHEN 'NGA' THEN 'Nigeria' END AS country,
    {_QUARTER} AS mer_pd, {_MONTHS} * amount AS MoT
  FROM shipments
  WHERE country IN ('ZMB', 'MOZ', 'NGA') AND contains(product, 'Dolutegravir/Lamivudine/Tenofovir')
) GROUP BY country, mer_pd
"""

DEMAND_SUPPLY_GAP_SQL = f"""
SELECT d.operatingunit, d.period, d."Expected MoT", s.MoT, abs(d."Expected MoT" - s.MoT) AS abs_diffs
FROM ({EXPECTED_DEMAND_SQL}) d
LEFT JOIN ({SHIPPED_SUPPLY_SQL}) s ON d.operatingunit IS NOT DISTINCT FROM s.country AND d.period IS NOT DISTINCT FROM s.mer_pd
"""

GAP_SERIES_SQL = f"""
SELECT operatingunit, period, abs_diffs FROM ({DEMAND_SUPPLY_GAP_SQL})
ORDER BY operatingunit NULLS LAST, period NULLS LAST
"""

SQL = {
    "load_shipments": "SELECT country, product, amount, receive_date FROM shipments",
    "shipment_fiscal_quarters": SHIPMENT_FISCAL_QUARTERS_SQL,
    "expected_demand": EXPECTED_DEMAND_SQL,
    "shipped_supply": SHIPPED_SUPPLY_SQL,
    "shipments_stream_supply": SHIPPED_SUPPLY_SQL,
    "demand_supply_gap": DEMAND_SUPPLY_GAP_SQL,
    "gap_series": GAP_SERIES_SQL,
}
