"""Hand-worked answers on tiny tables built here (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from estatelens.plans import agents, buyers, explorer, pricing, sales
from estatelens.schemas import AGENTS, BUYERS, HOME_SALES, LISTINGS, PROPERTY_ATTRIBUTES

T0 = dt.datetime(2021, 1, 1)


def listing(lid, price=100.0, sqft=10.0, city="C", ptype="House", agent="A1"):
    return (lid, city, ptype, price, sqft, agent, dt.date(2020, 1, 1), 1.0, 2.0)


def attrs(aid, lid, km=1.0, furnishing="Furnished"):
    return (aid, lid, 2, 1, 1, 5, 2000, False, 0, furnishing, km, True, False)


def sale(lid, price=100.0, dom=10.0, sold=dt.date(2021, 1, 1)):
    return (lid, price, sold, dom, T0)


def buyer(bid, sale_id, loan=True, btype="Investor"):
    return (bid, sale_id, btype, "Cash", loan, None, 10.0)


@pytest.fixture()
def mk(spark):
    def make(rows, schema):
        return spark.createDataFrame(rows, schema)
    return make


def test_price_bucket_edges(mk):
    L = mk([listing(f"L{i}", p) for i, p in enumerate([499999.0, 500000.0, 1000000.0, 2000000.0, 2000001.0, None])],
           LISTINGS)
    got = {r.price_bucket: r.property_count for r in pricing.price_buckets(L).collect()}
    assert got == {"Below 5L": 1, "5L - 10L": 2, "10L - 20L": 1, "Above 20L": 2}
    L2 = mk([listing(f"L{i}", p) for i, p in enumerate([600000.0, 1100000.0, 1550000.0])], LISTINGS)
    got2 = [(r.price_bucket, r.listings) for r in pricing.price_buckets_ordered(L2).collect()]
    assert got2 == [("600K – 1.1M", 1), ("1.1M – 1.55M", 1), ("Above 1.55M", 1)]


def test_metro_bucket_edges_and_area_rule(mk):
    L = mk([listing(f"L{i}") for i in range(5)], LISTINGS)
    P = mk([attrs(i, f"L{i}", km) for i, km in enumerate([1.0, 3.0, 5.0, 5.1, None])], PROPERTY_ATTRIBUTES)
    got = {r.metro_distance_bucket: r.listings for r in pricing.price_by_metro_bucket(L, P).collect()}
    assert got == {"0–1 km": 1, "1–3 km": 1, "3–5 km": 1, "5+ km": 2}
    L2 = mk([listing("L1", 100.0, 10.0), listing("L2", 300.0, 0.0)], LISTINGS)
    P2 = mk([attrs(1, "L1"), attrs(2, "L2")], PROPERTY_ATTRIBUTES)
    bucket = pricing.price_by_metro_bucket(L2, P2).collect()[0]
    assert (bucket.listings, bucket.avg_price, bucket.avg_price_per_sqft) == (2, 200.0, 10.0)
    furn = pricing.price_by_furnishing(L2, P2).collect()[0]
    assert (furn.total_listings, furn.avg_price, furn.avg_price_per_sqft) == (1, 100.0, 10.0)


def test_mean_of_ratios(mk):
    L = mk([listing("L1", 100.0, 10.0), listing("L2", 100.0, 100.0)], LISTINGS)
    assert pricing.price_per_sqft_by_type(L).collect()[0].avg_price_per_sqft == 5.5


def test_sold_above_list_and_empty_sales(mk):
    L = mk([listing("L1", 100.0)], LISTINGS)
    S = mk([sale("L1", p) for p in [110.0, 100.0, 90.0, None]], HOME_SALES)
    assert sales.pct_sold_above_list(L, S).collect()[0][0] == 25.0
    empty = mk([], HOME_SALES)
    assert [tuple(r) for r in sales.pct_sold_above_list(L, empty).collect()] == [(None,)]
    assert sales.unsold_listings(L, empty).count() == 1


def test_slow_sales_threshold(mk):
    L = mk([listing("L1")], LISTINGS)
    S = mk([sale("L1", dom=d) for d in [90.0, 90.5, None]], HOME_SALES)
    assert [r.days_on_market for r in sales.slow_sales(L, S).collect()] == [90.5]


def test_undated_sale_is_a_sale_but_not_dated(mk):
    L = mk([listing("L1")], LISTINGS)
    S = mk([sale("L1", sold=None)], HOME_SALES)
    A = mk([("A1", "Ann", None, None, 2.0, 1, 4.0, 1, 3)], AGENTS)
    assert sales.unsold_listings(L, S).count() == 0
    months = [tuple(r) for r in sales.monthly_sales(S).collect()]
    assert months == [(None, 1)]
    matches = explorer.search_listings(L, A, S)
    assert explorer.active_listing_points(matches).count() == 1
    assert explorer.search_monthly_sales(matches).count() == 0


def test_repeat_sale_changes_explorer_mean_not_insight(mk):
    L = mk([listing("L1", 100.0), listing("L2", 400.0)], LISTINGS)
    S = mk([sale("L1"), sale("L1", sold=dt.date(2022, 1, 1))], HOME_SALES)
    A = mk([("A1", "Ann", None, None, 2.0, 1, 4.0, 1, 3)], AGENTS)
    matches = explorer.search_listings(L, A, S)
    assert matches.count() == 3
    assert explorer.search_avg_price_by_city(matches).collect()[0].price == 200.0
    assert pricing.avg_price_by_city(L).collect()[0].avg_price == 250.0


def test_unknown_agent_or_null_price_leave_explorer_but_count_in_bands(mk):
    L = mk([listing("L1"), listing("L2", agent="A_none"), listing("L3", price=None)], LISTINGS)
    A = mk([("A1", "Ann", None, None, 2.0, 1, 4.0, 1, 3)], AGENTS)
    S = mk([], HOME_SALES)
    assert [r.listing_id for r in explorer.search_listings(L, A, S).collect()] == ["L1"]
    assert sum(r.property_count for r in pricing.price_buckets(L).collect()) == 3


def test_loan_uptake_with_null_flags(mk):
    L = mk([listing(f"L{i}") for i in range(4)], LISTINGS)
    S = mk([sale(f"L{i}") for i in range(4)], HOME_SALES)
    B = mk([buyer(i, f"L{i}", flag) for i, flag in enumerate([True, False, None, None])], BUYERS)
    assert buyers.loan_uptake_by_city(B, S, L).collect()[0].loan_uptake_rate == 25.0


def test_buyer_without_sale_counts_only_in_shares(mk):
    L = mk([listing("L1")], LISTINGS)
    S = mk([sale("L1")], HOME_SALES)
    B = mk([buyer(1, "L1"), buyer(2, "L_missing", btype="End User")], BUYERS)
    shares = {r.buyer_type: r.percentage for r in buyers.buyer_type_share(B).collect()}
    assert shares == {"Investor": 50.0, "End User": 50.0}
    assert sum(r.usage_count for r in buyers.payment_mode_usage(B).collect()) == 2
    assert sum(1 for _ in buyers.days_on_market_by_loan(B, S).collect()) == 1


def test_commission_uses_raw_rate(mk):
    L = mk([listing("L1")], LISTINGS)
    S = mk([sale("L1", 1000.0)], HOME_SALES)
    A = mk([("A1", "Ann", None, None, 2.0, 1, 4.0, 1, 3)], AGENTS)
    assert agents.agent_avg_commission(L, A, S).collect()[0].avg_commission == 2000.0
    assert agents.agent_avg_commission(L, A, S, rate_is_percent=True).collect()[0].avg_commission == 20.0


def test_two_agents_one_name_are_two_rows(mk):
    L = mk([listing("L1", agent="A1"), listing("L2", agent="A2")], LISTINGS)
    S = mk([sale("L1"), sale("L2")], HOME_SALES)
    A = mk([("A1", "Same", None, None, 2.0, 1, 4.0, 1, 3), ("A2", "Same", None, None, 2.0, 1, 4.0, 1, 3)],
           AGENTS)
    assert agents.agent_sales_closed(L, A, S).count() == 2


def test_direct_metro_join_counts_sales_of_missing_listings(mk):
    L = mk([listing("L1")], LISTINGS)
    P = mk([attrs(1, "L1", 2.0), attrs(2, "L9", 3.0)], PROPERTY_ATTRIBUTES)
    S = mk([sale("L1", dom=10.0), sale("L9", dom=30.0)], HOME_SALES)
    with_listing = {r.metro_distance_km for r in sales.days_on_market_by_metro(L, S, P).collect()}
    direct = {r.metro_distance_km for r in sales.days_on_market_by_metro_direct(P, S).collect()}
    assert with_listing == {2.0} and direct == {2.0, 3.0}


def test_median_cases(mk):
    rows = ([listing(f"a{i}", p, city="a") for i, p in enumerate([10.0, 20.0, 30.0, 40.0])]
            + [listing(f"b{i}", p, city="b") for i, p in enumerate([None, 10.0, 20.0, 30.0])]
            + [listing(f"c{i}", p, city="c") for i, p in enumerate([None, None, 10.0])])
    got = {r.city: r.median_price for r in pricing.median_price_by_city(mk(rows, LISTINGS)).collect()}
    assert got == {"a": 25.0, "b": 15.0, "c": None}


def test_invariants_on_real_tables(spark, sf_dir):
    from estatelens.sources import open_tables
    t = open_tables(spark, sf_dir)
    n = t.listings.count()
    assert sum(r.property_count for r in pricing.price_buckets(t.listings).collect()) == n
    assert sum(r.listings for r in pricing.price_buckets_ordered(t.listings).collect()) == n
    assert sum(r.percentage for r in buyers.buyer_type_share(t.buyers).collect()) == pytest.approx(100.0)
    matches = explorer.search_listings(t.listings, t.agents, t.home_sales)
    assert sum(r.percentage for r in explorer.search_type_distribution(matches).collect()) == pytest.approx(100.0)
    sold = t.listings.join(t.home_sales.select("listing_id").distinct(), "listing_id", "left_semi").count()
    assert sales.unsold_listings(t.listings, t.home_sales).count() + sold == n


def test_city_variants_case_spaces_and_dotless_i(mk):
    from estatelens.plans import quality
    rows = [listing("L1", city="Çamlıkent"), listing("L2", city="ÇAMLIKENT"), listing("L3", city="çamlikent "),
            listing("L4", city="Belmora"), listing("L5", city=" belmora"), listing("L6", city="Belmora"),
            listing("L7", city=None), listing("L8", city="Halvik")]
    got = {r.city: (r.normalized_city, r.listings) for r in quality.city_name_variants(mk(rows, LISTINGS)).collect()}
    # 'ÇAMLIKENT' lower-cases to 'çamlikent' (dotted i), so it pairs with 'çamlikent ', not 'Çamlıkent'.
    assert got == {"ÇAMLIKENT": ("çamlikent", 1), "çamlikent ": ("çamlikent", 1),
                   "Belmora": ("belmora", 2), " belmora": ("belmora", 1)}
