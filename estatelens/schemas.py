"""Typed schemas of the five tables, in their column order.

Join keys (listing_id, agent_id, sale_id) are strings; money and measures are
doubles; flags are booleans; calendar days are dates. ``recorded_at`` is a
wall-clock timestamp without a time zone, so results never depend on the
session's zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, B = T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LISTINGS = _struct(
    ("listing_id", S), ("city", S), ("property_type", S), ("price", D), ("sqft", D),
    ("agent_id", S), ("date_listed", T.DateType()), ("latitude", D), ("longitude", D),
)

PROPERTY_ATTRIBUTES = _struct(
    ("attribute_id", L), ("listing_id", S), ("bedrooms", L), ("bathrooms", L),
    ("floor_number", L), ("total_floors", L), ("year_built", L), ("is_rented", B),
    ("tenant_count", L), ("furnishing_status", S), ("metro_distance_km", D),
    ("parking_available", B), ("power_backup", B),
)

AGENTS = _struct(
    ("agent_id", S), ("name", S), ("phone", S), ("email", S), ("commission_rate", D),
    ("deals_closed", L), ("rating", D), ("experience_years", L), ("avg_closing_days", L),
)

HOME_SALES = _struct(
    ("listing_id", S), ("sale_price", D), ("date_sold", T.DateType()),
    ("days_on_market", D), ("recorded_at", T.TimestampNTZType()),
)

BUYERS = _struct(
    ("buyer_id", L), ("sale_id", S), ("buyer_type", S), ("payment_mode", S),
    ("loan_taken", B), ("loan_provider", S), ("loan_amount", D),
)

TABLES: dict[str, T.StructType] = {
    "listings": LISTINGS,
    "property_attributes": PROPERTY_ATTRIBUTES,
    "agents": AGENTS,
    "home_sales": HOME_SALES,
    "buyers": BUYERS,
}

# The key and the references each table declares, used by the key audit.
PRIMARY_KEYS = {
    "listings": "listing_id",
    "property_attributes": "attribute_id",
    "agents": "agent_id",
    "buyers": "buyer_id",
}


def schema_of(table: str) -> T.StructType:
    try:
        return TABLES[table]
    except KeyError:
        raise ValueError(f"unknown table {table!r}; expected one of {sorted(TABLES)}") from None


# Field spellings in the raw exports: listings, agents and sales use title case
# for their identifying columns; attributes and buyers are lower case.
EXPORT_NAMES: dict[str, list[str]] = {
    "listings": ["Listing_ID", "City", "Property_Type", "Price", "Sqft", "Agent_ID", "Date_Listed",
                 "Latitude", "Longitude"],
    "property_attributes": PROPERTY_ATTRIBUTES.fieldNames(),
    "agents": ["Agent_ID", "Name", "Phone", "Email", "commission_rate", "deals_closed", "rating",
               "experience_years", "avg_closing_days"],
    "home_sales": ["Listing_ID", "Sale_Price", "Date_Sold", "Days_on_Market", "recorded_at"],
    "buyers": BUYERS.fieldNames(),
}


def source_schema(table: str, names: list[str]) -> T.StructType:
    """The table's schema with each field spelled as in ``names`` (case-insensitive match)."""
    by_lower = {n.lower(): n for n in names}
    return T.StructType([T.StructField(by_lower.get(f.name, f.name), f.dataType, True)
                         for f in schema_of(table).fields])
