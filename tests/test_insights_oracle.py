"""Each insight against its reference SQL in DuckDB on the same tables."""

from __future__ import annotations

import pytest

from estatelens import jobs
from estatelens.plans import agents, buyers, insights, pricing, sales
from estatelens.sources import current_table, open_tables, read_csv_export
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "avg_price_by_city": (jobs.avg_price_by_city, pricing.AVG_PRICE_BY_CITY_SQL),
    "price_per_sqft_by_type": (jobs.price_per_sqft_by_type, pricing.PRICE_PER_SQFT_BY_TYPE_SQL),
    "price_per_sqft_by_type_raw": (jobs.price_per_sqft_by_type_raw, pricing.PRICE_PER_SQFT_BY_TYPE_RAW_SQL),
    "price_by_furnishing": (jobs.price_by_furnishing, pricing.PRICE_BY_FURNISHING_SQL),
    "price_by_metro_bucket": (jobs.price_by_metro_bucket, pricing.PRICE_BY_METRO_BUCKET_SQL),
    "price_by_metro_band": (jobs.price_by_metro_band, pricing.PRICE_BY_METRO_BAND_SQL),
    "price_by_rented": (jobs.price_by_rented, pricing.PRICE_BY_RENTED_SQL),
    "price_by_rooms": (jobs.price_by_rooms, pricing.PRICE_BY_ROOMS_SQL),
    "price_by_amenities": (jobs.price_by_amenities, pricing.PRICE_BY_AMENITIES_SQL),
    "price_by_year_built": (jobs.price_by_year_built, pricing.PRICE_BY_YEAR_BUILT_SQL),
    "median_price_by_city": (jobs.median_price_by_city, pricing.MEDIAN_PRICE_BY_CITY_SQL),
    "price_buckets": (jobs.price_buckets, pricing.PRICE_BUCKETS_SQL),
    "price_buckets_ordered": (jobs.price_buckets_ordered, pricing.PRICE_BUCKETS_ORDERED_SQL),
    "days_on_market_by_city": (jobs.days_on_market_by_city, sales.DAYS_ON_MARKET_BY_CITY_SQL),
    "fastest_selling_types": (jobs.fastest_selling_types, sales.FASTEST_SELLING_TYPES_SQL),
    "slowest_selling_types": (jobs.slowest_selling_types, sales.SLOWEST_SELLING_TYPES_SQL),
    "pct_sold_above_list": (jobs.pct_sold_above_list, sales.PCT_SOLD_ABOVE_LIST_SQL),
    "sale_to_list_ratio": (jobs.sale_to_list_ratio, sales.SALE_TO_LIST_RATIO_SQL),
    "slow_sales": (jobs.slow_sales, sales.SLOW_SALES_SQL),
    "days_on_market_by_metro": (jobs.days_on_market_by_metro, sales.DAYS_ON_MARKET_BY_METRO_SQL),
    "days_on_market_by_metro_direct": (jobs.days_on_market_by_metro_direct,
                                       sales.DAYS_ON_MARKET_BY_METRO_DIRECT_SQL),
    "monthly_sales": (jobs.monthly_sales, sales.MONTHLY_SALES_SQL),
    "unsold_listings": (jobs.unsold_listings, sales.UNSOLD_LISTINGS_SQL),
    "agent_sales_closed": (jobs.agent_sales_closed, agents.AGENT_SALES_CLOSED_SQL),
    "agent_revenue": (jobs.agent_revenue, agents.AGENT_REVENUE_SQL),
    "agent_closing_speed": (jobs.agent_closing_speed, agents.AGENT_CLOSING_SPEED_SQL),
    "deals_by_experience": (jobs.deals_by_experience, agents.DEALS_BY_EXPERIENCE_SQL),
    "agent_rating_vs_speed": (jobs.agent_rating_vs_speed, agents.AGENT_RATING_VS_SPEED_SQL),
    "agent_avg_commission": (jobs.agent_avg_commission, agents.AGENT_AVG_COMMISSION_SQL),
    "agent_active_listings": (jobs.agent_active_listings, agents.AGENT_ACTIVE_LISTINGS_SQL),
    "buyer_type_share": (jobs.buyer_type_share, buyers.BUYER_TYPE_SHARE_SQL),
    "loan_uptake_by_city": (jobs.loan_uptake_by_city, buyers.LOAN_UPTAKE_BY_CITY_SQL),
    "loan_amount_by_buyer_type": (jobs.loan_amount_by_buyer_type, buyers.LOAN_AMOUNT_BY_BUYER_TYPE_SQL),
    "payment_mode_usage": (jobs.payment_mode_usage, buyers.PAYMENT_MODE_USAGE_SQL),
    "days_on_market_by_loan": (jobs.days_on_market_by_loan, buyers.DAYS_ON_MARKET_BY_LOAN_SQL),
}

# Queries whose final order is part of the answer.
ORDERED = {
    "price_by_furnishing", "price_by_amenities", "price_by_year_built",
    "price_by_rooms", "median_price_by_city", "price_buckets_ordered", "fastest_selling_types",
    "slowest_selling_types", "days_on_market_by_metro", "days_on_market_by_metro_direct",
    "monthly_sales", "agent_sales_closed", "agent_revenue", "agent_closing_speed",
    "deals_by_experience", "agent_rating_vs_speed", "agent_active_listings",
    "loan_uptake_by_city", "payment_mode_usage", "price_by_metro_bucket", "price_by_metro_band",
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, sf_dir, odd_dir, name, which):
    tables_dir = sf_dir if which == "sf" else odd_dir
    job, sql = CASES[name]
    df = job(spark, tables_dir)
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, ordered=name in ORDERED)


def test_a_refresh_exports_every_insight_with_as_many_records_as_reported(spark, odd_dir):
    report = {r.insight: r.row_count for r in jobs.refresh_insights(spark, odd_dir).collect()}
    assert set(report) == set(CASES) and set(insights.INSIGHT_NAMES.values()) == set(insights.INSIGHTS)
    files = {r.insight: r.path for r in current_table(spark, "insight_exports").collect()}
    tables = open_tables(spark, odd_dir)
    for name, (_, sql) in CASES.items():
        _, expected = duckdb_rows(odd_dir, sql)
        assert report[name] == len(expected)
    for name in ("agent_revenue", "slow_sales"):
        result = insights.run_insight(tables, insights.INSIGHT_NAMES[name])
        assert_same_rows(read_csv_export(spark, files[name], result.schema).collect(), result.collect())


def test_a_refresh_broadcasts_no_growing_table(spark, sf_dir, monkeypatch):
    results = {}

    def planned(tables, title, path):
        results[title] = insights.INSIGHTS[title](tables)
        return results[title]
    monkeypatch.setattr(insights, "run_insight", planned)
    monkeypatch.setattr(insights, "read_csv_export", lambda *_: spark.range(0))
    insights.export_insights(open_tables(spark, sf_dir), "unused")
    plans = {title: result._jdf.queryExecution().executedPlan().toString() for title, result in results.items()}
    assert len(plans) == 35
    # The median broadcasts a few rows for each slice of its sorted prices, but no table.
    assert {title for title, plan in plans.items() if "Broadcast" in plan} <= {"Median price by city"}
