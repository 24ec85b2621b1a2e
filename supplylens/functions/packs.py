"""Pack-size rules: tablets per pack read from a product name, and months of treatment."""

from __future__ import annotations

from pyspark.sql import Column

from .. import presets
from .text import ColumnOrName, _col, first_containing, lookup_values


def order_tablets(name: ColumnOrName) -> Column:
    """Tablet count of an ordered product: first of ' 28 ', ' 30 ', ' 90 ', ' 180 ', else NULL.

    The patterns are plain substrings, so a ' 30 mg' dose also reads as 30 tablets.
    """
    return first_containing(name, presets.ORDER_PACK_RULE).cast("int")


def plan_tablets(name: ColumnOrName) -> Column:
    """Tablet count of a planned item: first of ' 30 ', ' 90 ', ' 180 ', else NULL."""
    return first_containing(name, presets.PLAN_PACK_RULE).cast("int")


def months_per_pack(tablets: ColumnOrName) -> Column:
    """Months of treatment in a pack: 28 or 30 tablets give 1, 90 give 3, 180 give 6, else NULL."""
    return lookup_values(tablets, presets.MONTHS_PER_PACK).cast("int")


def shipment_months(product: ColumnOrName) -> Column:
    """Months per shipped pack: first of '30 Tablets', '90 Tablets', '180 Tablets', else 0.

    '130 Tablets' contains '30 Tablets' and so reads as one month.
    """
    return first_containing(
        product, presets.SHIPMENT_PACK_MONTHS, default=presets.SHIPMENT_UNMATCHED_MONTHS
    ).cast("int")


def months_of_treatment(months: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Packs times months per pack; NULL when either is NULL."""
    return _col(months).cast("double") * _col(quantity)
