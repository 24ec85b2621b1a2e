"""Declared schemas of the input tables."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _I = T.StringType(), T.DoubleType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDER_LINES = _schema(
    ("condom_adjusted_task_order", _S), ("unit_price", _D), ("ordered_quantity", _D),
    ("line_total", _D), ("fiscal_year_funding", _S), ("d365_funding_source_detail", _S),
    ("d365_health_element", _S), ("product_category", _S), ("item_tracer_category", _S),
    ("country", _S), ("product_name", _S), ("task_order", _S), ("order_type", _S),
    ("base_unit_multiplier", _D),
)

KIT_ORDERS = _schema(
    ("quantity_kits", _D), ("cpt", _D), ("planning_cycle", _S), ("line_class", _S),
    ("ship_to_country", _S), ("description", _S),
)

SUPPLY_PLAN = _schema(
    ("country", _S), ("fundingagency", _S), ("major_category", _S), ("minor_category", _S),
    ("planning_cycle", _S), ("implementation_year", _I), ("commodity_item", _S),
    ("item_quantity", _D), ("unit_price", _D), ("mech_name", _S),
)

CROSSWALK = _schema(("product_name", _S), ("commodity_item", _S))

INDICATORS = _schema(
    ("orgunituid", _S), ("operatingunit", _S), ("snu1", _S), ("psnu", _S), ("period", _S),
    ("value", _D),
)

STOCK = _schema(
    ("country", _S), ("period", _S), ("snl1", _S), ("snl2", _S), ("facility_cd", _S),
    ("facility", _S), ("datim_code", _S), ("product_category", _S), ("product", _S),
    ("sku", _S), ("pack_size", _S), ("soh", _D), ("ami", _D), ("mos", _D),
    ("facility_mapped", _S), ("source", _S),
)

SHIPMENTS = _schema(("country", _S), ("product", _S), ("amount", _D), ("receive_date", T.DateType()))

STOCK_POLICY = _schema(("country", _S), ("min_months", _D), ("max_months", _D))

BY_TABLE = {
    "order_lines": ORDER_LINES,
    "kit_orders": KIT_ORDERS,
    "supply_plan": SUPPLY_PLAN,
    "crosswalk": CROSSWALK,
    "indicators": INDICATORS,
    "stock": STOCK,
    "shipments": SHIPMENTS,
    "stock_policy": STOCK_POLICY,
}
