"""Column expressions (``Column -> Column``) used across the pipelines."""

from .packs import (
    months_of_treatment,
    months_per_pack,
    order_tablets,
    plan_tablets,
    shipment_months,
)
from .periods import cycle_to_fiscal_year, cycle_year, fiscal_quarter, month_label, month_labels, month_number, trailing_months
from .text import (
    bucket_categories,
    extract_pattern,
    first_containing,
    folded_text,
    lookup_values,
    percent_label,
    recode_values,
    substring_text,
    trim_blank,
)

__all__ = [
    "bucket_categories", "cycle_to_fiscal_year", "cycle_year",
    "extract_pattern", "first_containing", "fiscal_quarter", "folded_text", "lookup_values", "month_label", "month_labels", "month_number",
    "months_of_treatment", "months_per_pack", "order_tablets", "percent_label", "plan_tablets",
    "recode_values", "shipment_months", "substring_text",
    "trailing_months", "trim_blank",
]
