"""Pieces shared by the reference SQL kept beside each query.

The reference SQL runs in DuckDB over the five tables registered as views
under their own names, exactly as the raw exports arrive (NaN included), and
states what each query returns so the tests can compare the Spark result
with an independent engine.
"""

from __future__ import annotations

# The five tables with NaN read as null, as the load step types them.
CLEAN_TABLES = """
WITH l AS (
  SELECT listing_id, city, property_type,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price, CASE WHEN isnan(sqft) THEN NULL ELSE sqft END AS sqft,
         agent_id, date_listed,
         CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude
  FROM listings),
p AS (
  SELECT attribute_id, listing_id, bedrooms, bathrooms, floor_number, total_floors, year_built,
         is_rented, tenant_count, furnishing_status,
         CASE WHEN isnan(metro_distance_km) THEN NULL ELSE metro_distance_km END AS metro_distance_km,
         parking_available, power_backup
  FROM property_attributes),
a AS (
  SELECT agent_id, name, phone, email, CASE WHEN isnan(commission_rate) THEN NULL ELSE commission_rate END AS commission_rate,
         deals_closed, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating, experience_years, avg_closing_days
  FROM agents),
s AS (
  SELECT listing_id, CASE WHEN isnan(sale_price) THEN NULL ELSE sale_price END AS sale_price, date_sold,
         CASE WHEN isnan(days_on_market) THEN NULL ELSE days_on_market END AS days_on_market, recorded_at
  FROM home_sales),
b AS (
  SELECT buyer_id, sale_id, buyer_type, payment_mode, loan_taken,
         CASE WHEN loan_taken = false THEN 'No Loan' ELSE loan_provider END AS loan_provider,
         CASE WHEN isnan(loan_amount) THEN NULL ELSE loan_amount END AS loan_amount
  FROM buyers)
"""


def round2(expr: str) -> str:
    """Round half away from zero on the printed value, as Spark's round does."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)"
