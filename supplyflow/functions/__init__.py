"""Column expressions used across the library."""

from supplyflow.functions.numeric import (
    exact_sum,
    is_finite,
    percent,
    round_half_away,
    rounded_product,
    rounded_sum_of_products,
    safe_ratio,
)
from supplyflow.functions.time import hours_between, to_day

__all__ = [
    "exact_sum",
    "hours_between",
    "is_finite",
    "percent",
    "round_half_away",
    "rounded_product",
    "rounded_sum_of_products",
    "safe_ratio",
    "to_day",
]
