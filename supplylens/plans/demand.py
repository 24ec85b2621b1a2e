"""Patient demand versus shipped supply, in months of treatment per country and fiscal quarter.

Demand is the quarterly patient result times three months; supply is dolutegravir-based
packs received, converted to months by pack size and labelled with the October-start
fiscal quarter of the receive date. Both sides aggregate to (country, quarter) before the
join, so the join is between two small tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import presets
from ..functions import fiscal_quarter, lookup_values, months_of_treatment, shipment_months
from ..operators import left_join_mapped, sort_rows, sum_or_zero


def expected_demand(
    indicators: DataFrame,
    countries: Sequence[str] = tuple(presets.GAP_COUNTRIES.values()),
) -> DataFrame:
    """Expected months of treatment per operating unit and period: summed results times three."""
    scoped = indicators.filter(F.col("operatingunit").isin(list(countries)))
    return scoped.groupBy("operatingunit", "period").agg(
        (sum_or_zero("value") * presets.DEMAND_MONTHS_PER_RESULT).alias("Expected MoT")
    )


def label_shipments(shipments: DataFrame) -> DataFrame:
    """Every shipment with its fiscal quarter label, months per pack and months of treatment."""
    return shipments.withColumns({
        "mer_pd": fiscal_quarter("receive_date"),
        "months": shipment_months("product"),
    }).withColumn("MoT", months_of_treatment("months", "amount"))


def shipped_supply(
    shipments: DataFrame,
    countries: Mapping[str, str] = presets.GAP_COUNTRIES,
    product_marker: str = presets.GAP_PRODUCT_MARKER,
) -> DataFrame:
    """Shipped months of treatment per country name and fiscal quarter of receipt.

    Keeps the listed country codes (exact) and products containing ``product_marker``.
    """
    scoped = shipments.filter(F.col("country").isin(list(countries)) & F.col("product").contains(product_marker))
    labelled = label_shipments(scoped).withColumn("country", lookup_values("country", countries))
    return labelled.groupBy("country", "mer_pd").agg(sum_or_zero("MoT").alias("MoT"))


def demand_supply_gap(demand: DataFrame, supply: DataFrame) -> DataFrame:
    """Demand left-joined to supply per country and quarter, with the absolute gap.

    A quarter without shipments keeps NULL supply and NULL gap; supply without demand
    does not appear.
    """
    joined = left_join_mapped(demand, supply, {"operatingunit": "country", "period": "mer_pd"}, "left")
    return joined.withColumn("abs_diffs", F.abs(F.col("Expected MoT") - F.col("MoT"))).select(
        "operatingunit", "period", "Expected MoT", "MoT", "abs_diffs"
    )


def gap_series(gap: DataFrame) -> DataFrame:
    """The gap per operating unit over quarters, ordered for plotting as one line per unit."""
    return sort_rows(gap.select("operatingunit", "period", "abs_diffs"), ["operatingunit", "period"])
