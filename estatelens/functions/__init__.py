"""Column expressions shared by the queries (all JVM-side, codegen friendly)."""

from estatelens.functions.columns import (
    band,
    band_order,
    haversine_km,
    month_start,
    nan_to_null,
    price_per_sqft,
    round_half_up,
    share_of_total,
)

__all__ = [
    "band",
    "band_order",
    "haversine_km",
    "month_start",
    "nan_to_null",
    "price_per_sqft",
    "round_half_up",
    "share_of_total",
]
