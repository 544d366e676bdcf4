"""The insight menu: each of the 35 fixed questions by its title.

``run_insight`` looks a title up, runs the query over the five tables and can
export the result as CSV, the way the dashboard's insight page does.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from estatelens.plans import agents as ag
from estatelens.plans import buyers as by
from estatelens.plans import pricing as pr
from estatelens.plans import sales as sa
from estatelens.sources import Tables, export_csv, read_csv_export

Insight = Callable[[Tables], DataFrame]

# Menu title -> query over the five tables.
INSIGHTS: dict[str, Insight] = {
    "Average listing price by city": lambda t: pr.avg_price_by_city(t.listings),
    "Price per square foot by property type": lambda t: pr.price_per_sqft_by_type(t.listings),
    "Price by furnishing status": lambda t: pr.price_by_furnishing(t.listings, t.property_attributes),
    "Price by distance to metro": lambda t: pr.price_by_metro_bucket(t.listings, t.property_attributes),
    "Price of rented and vacant properties": lambda t: pr.price_by_rented(t.listings, t.property_attributes),
    "Price by bedrooms and bathrooms": lambda t: pr.price_by_rooms(t.listings, t.property_attributes),
    "Price by parking and power backup": lambda t: pr.price_by_amenities(t.listings, t.property_attributes),
    "Price by year built": lambda t: pr.price_by_year_built(t.listings, t.property_attributes),
    "Median price by city": lambda t: pr.median_price_by_city(t.listings),
    "Listings per price band": lambda t: pr.price_buckets(t.listings),
    "Days on market by city": lambda t: sa.days_on_market_by_city(t.listings, t.home_sales),
    "Fastest selling property types": lambda t: sa.fastest_selling_types(t.listings, t.home_sales),
    "Share of sales above asking price": lambda t: sa.pct_sold_above_list(t.listings, t.home_sales),
    "Sale to list price ratio by city": lambda t: sa.sale_to_list_ratio(t.listings, t.home_sales),
    "Sales that took over 90 days": lambda t: sa.slow_sales(t.listings, t.home_sales),
    "Days on market by distance to metro": lambda t: sa.days_on_market_by_metro(
        t.listings, t.home_sales, t.property_attributes),
    "Monthly sales": lambda t: sa.monthly_sales(t.home_sales),
    "Unsold listings": lambda t: sa.unsold_listings(t.listings, t.home_sales),
    "Sales closed per agent": lambda t: ag.agent_sales_closed(t.listings, t.agents, t.home_sales),
    "Sales revenue per agent": lambda t: ag.agent_revenue(t.listings, t.agents, t.home_sales),
    "Agent closing speed": lambda t: ag.agent_closing_speed(t.agents),
    "Deals closed by years of experience": lambda t: ag.deals_by_experience(t.agents),
    "Agent rating and closing speed": lambda t: ag.agent_rating_vs_speed(t.agents),
    "Average commission per agent": lambda t: ag.agent_avg_commission(t.listings, t.agents, t.home_sales),
    "Active listings per agent": lambda t: ag.agent_active_listings(t.listings, t.agents, t.home_sales),
    "Buyer type share": lambda t: by.buyer_type_share(t.buyers),
    "Loan uptake by city": lambda t: by.loan_uptake_by_city(t.buyers, t.home_sales, t.listings),
    "Average loan amount by buyer type": lambda t: by.loan_amount_by_buyer_type(t.buyers),
    "Payment mode usage": lambda t: by.payment_mode_usage(t.buyers),
    "Days on market with and without a loan": lambda t: by.days_on_market_by_loan(t.buyers, t.home_sales),
    "Price per square foot by type, all listings": lambda t: pr.price_per_sqft_by_type_raw(t.listings),
    "Price by metro distance band": lambda t: pr.price_by_metro_band(t.listings, t.property_attributes),
    "Listings per price band, in order": lambda t: pr.price_buckets_ordered(t.listings),
    "Slowest selling property types": lambda t: sa.slowest_selling_types(t.listings, t.home_sales),
    "Days on market by metro distance, from attributes": lambda t: sa.days_on_market_by_metro_direct(
        t.property_attributes, t.home_sales),
}


#: Short names of the insights, for files and reports.
INSIGHT_NAMES: dict[str, str] = {
    "avg_price_by_city": "Average listing price by city",
    "price_per_sqft_by_type": "Price per square foot by property type",
    "price_by_furnishing": "Price by furnishing status",
    "price_by_metro_bucket": "Price by distance to metro",
    "price_by_rented": "Price of rented and vacant properties",
    "price_by_rooms": "Price by bedrooms and bathrooms",
    "price_by_amenities": "Price by parking and power backup",
    "price_by_year_built": "Price by year built",
    "median_price_by_city": "Median price by city",
    "price_buckets": "Listings per price band",
    "days_on_market_by_city": "Days on market by city",
    "fastest_selling_types": "Fastest selling property types",
    "pct_sold_above_list": "Share of sales above asking price",
    "sale_to_list_ratio": "Sale to list price ratio by city",
    "slow_sales": "Sales that took over 90 days",
    "days_on_market_by_metro": "Days on market by distance to metro",
    "monthly_sales": "Monthly sales",
    "unsold_listings": "Unsold listings",
    "agent_sales_closed": "Sales closed per agent",
    "agent_revenue": "Sales revenue per agent",
    "agent_closing_speed": "Agent closing speed",
    "deals_by_experience": "Deals closed by years of experience",
    "agent_rating_vs_speed": "Agent rating and closing speed",
    "agent_avg_commission": "Average commission per agent",
    "agent_active_listings": "Active listings per agent",
    "buyer_type_share": "Buyer type share",
    "loan_uptake_by_city": "Loan uptake by city",
    "loan_amount_by_buyer_type": "Average loan amount by buyer type",
    "payment_mode_usage": "Payment mode usage",
    "days_on_market_by_loan": "Days on market with and without a loan",
    "price_per_sqft_by_type_raw": "Price per square foot by type, all listings",
    "price_by_metro_band": "Price by metro distance band",
    "price_buckets_ordered": "Listings per price band, in order",
    "slowest_selling_types": "Slowest selling property types",
    "days_on_market_by_metro_direct": "Days on market by metro distance, from attributes",
}


def insight_titles() -> list[str]:
    return list(INSIGHTS)


def run_insight(tables: Tables, title: str, export_path: str | None = None) -> DataFrame:
    """Run the insight named ``title``; optionally write it as CSV to ``export_path``."""
    try:
        query = INSIGHTS[title]
    except KeyError:
        raise KeyError(f"no insight titled {title!r}") from None
    result = query(tables)
    if export_path is not None:
        export_csv(result, export_path)
    return result


def export_insights(tables: Tables, root: str, at_once: int = 8) -> dict[str, int]:
    """Write every insight as CSV into a folder of its name under ``root``; how many records each file set has.

    Most insights are small, so several are computed at the same time. The tables are
    joined by sorting: as broadcasts, those of all running insights would be in the driver's memory at
    once. Records are counted in the files as they were written."""
    tables = Tables(**{name: table.hint("merge") for name, table in tables.as_dict().items()})

    def export(name: str) -> int:
        result = run_insight(tables, INSIGHT_NAMES[name], f"{root}/{name}")
        return read_csv_export(result.sparkSession, f"{root}/{name}", result.schema).count()

    with ThreadPoolExecutor(at_once) as pool:
        return dict(zip(INSIGHT_NAMES, pool.map(export, INSIGHT_NAMES), strict=True))
