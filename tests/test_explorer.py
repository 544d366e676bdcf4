"""The listing explorer against reference SQL, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from estatelens import jobs
from estatelens.plans import explorer
from estatelens.schemas import AGENTS, HOME_SALES, LISTINGS
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "listing_details": (jobs.listing_details, explorer.LISTING_DETAILS_SQL),
    "facet_values": (jobs.facet_values, explorer.FACET_VALUES_SQL),
    "price_bounds": (jobs.price_bounds, explorer.PRICE_BOUNDS_SQL),
    "search_listings": (jobs.search_listings, explorer.SEARCH_LISTINGS_SQL),
    "search_agent_listed_window": (jobs.search_agent_listed_window, explorer.SEARCH_AGENT_LISTED_WINDOW_SQL),
    "active_listing_points": (jobs.active_listing_points, explorer.ACTIVE_LISTING_POINTS_SQL),
    "search_avg_price_by_city": (jobs.search_avg_price_by_city, explorer.SEARCH_AVG_PRICE_BY_CITY_SQL),
    "search_type_distribution": (jobs.search_type_distribution, explorer.SEARCH_TYPE_DISTRIBUTION_SQL),
    "search_monthly_sales": (jobs.search_monthly_sales, explorer.SEARCH_MONTHLY_SALES_SQL),
    "explorer_refresh": (jobs.explorer_refresh, explorer.EXPLORER_MATCHES_SQL),
    "export_search_csv": (jobs.export_search_csv, explorer.EXPLORER_MATCHES_SQL),
}
ORDERED = {"search_avg_price_by_city", "search_type_distribution", "search_monthly_sales"}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, sf_dir, odd_dir, name, which):
    tables_dir = sf_dir if which == "sf" else odd_dir
    job, sql = CASES[name]
    df = job(spark, tables_dir)
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, ordered=name in ORDERED)


def _tables(spark, listings, agents, sales):
    return (spark.createDataFrame(listings, LISTINGS), spark.createDataFrame(agents, AGENTS),
            spark.createDataFrame(sales, HOME_SALES))


def _listing(lid, city="C", ptype="House", price=100.0, agent="A1", listed=dt.date(2020, 1, 1)):
    return (lid, city, ptype, price, 50.0, agent, listed, 10.0, 20.0)


def _agent(aid, name):
    return (aid, name, None, None, 2.0, 1, 4.0, 1, 30)


def _sale(lid, sold, price=100.0):
    return (lid, price, sold, 10.0, dt.datetime(2021, 1, 1))


def test_repeat_sale_counts_twice_and_unknown_agent_is_dropped(spark):
    L, A, S = _tables(
        spark,
        [_listing("L1", price=100.0), _listing("L2", price=400.0), _listing("L3", agent="A_none"),
         _listing("L4", price=None)],
        [_agent("A1", "Ann")],
        [_sale("L1", dt.date(2021, 1, 1)), _sale("L1", dt.date(2022, 1, 1))])
    page = explorer.explorer_page(L, A, S)
    assert page.matches.count() == 3
    assert page.avg_price_by_city.collect()[0]["price"] == pytest.approx(200.0)


def test_fractional_top_price_is_excluded_by_default_range(spark):
    L, A, S = _tables(spark, [_listing("L1", price=100.5), _listing("L2", price=200.5)],
                      [_agent("A1", "Ann")], [])
    assert explorer.price_bounds(L).collect()[0] == (100, 200)
    ids = [r.listing_id for r in explorer.search_listings(L, A, S).collect()]
    assert ids == ["L1"]


def test_date_filters(spark):
    L, A, S = _tables(spark, [_listing("L1"), _listing("L2")], [_agent("A1", "Ann")],
                      [_sale("L1", dt.date(2022, 5, 1))])
    sold = explorer.search_listings(L, A, S, date_field="date_sold",
                                    date_range=(dt.date(2022, 1, 1), dt.date(2022, 12, 31)))
    assert [r.listing_id for r in sold.collect()] == ["L1"]
    half_open = explorer.search_listings(L, A, S, date_field="date_sold", date_range=(None, "2022-12-31"))
    assert half_open.count() == 2


def test_agent_filter_matches_every_agent_with_the_name(spark):
    L, A, S = _tables(spark, [_listing("L1", agent="A1"), _listing("L2", agent="A2")],
                      [_agent("A1", "Same"), _agent("A2", "Same")], [])
    assert explorer.search_listings(L, A, S, agent="Same").count() == 2
    facets = explorer.facet_values(L, A).where("facet = 'agent_name'").count()
    assert facets == 1


def test_empty_city_list_is_no_filter(spark):
    L, A, S = _tables(spark, [_listing("L1")], [_agent("A1", "Ann")], [])
    assert explorer.search_listings(L, A, S, cities=[]).count() == 1


def test_adding_a_filter_never_adds_rows(spark, sf_dir):
    from estatelens.sources import open_tables
    t = open_tables(spark, sf_dir)
    args = (t.listings, t.agents, t.home_sales)
    base = explorer.search_listings(*args).count()
    one = explorer.search_listings(*args, property_type="House").count()
    two = explorer.search_listings(*args, property_type="House", cities=["Belmora"]).count()
    assert base >= one >= two > 0


def test_refresh_panels_agree_with_standalone_queries(spark, sf_dir):
    import os
    matches = jobs.explorer_refresh(spark, sf_dir)
    folder = os.path.dirname(os.path.dirname(matches.inputFiles()[0].replace("file://", "")))
    panels = {
        "points": jobs.active_listing_points,
        "avg_price_by_city": jobs.search_avg_price_by_city,
        "type_distribution": jobs.search_type_distribution,
        "monthly_sales": jobs.search_monthly_sales,
        "facets": jobs.facet_values,
        "bounds": jobs.price_bounds,
    }
    for name, job in panels.items():
        written = spark.read.parquet(os.path.join(folder, name)).collect()
        assert_same_rows(written, job(spark, sf_dir).collect())
    exported = spark.read.option("header", True).csv(os.path.join(folder, "matches_csv"))
    assert exported.count() == matches.count()
