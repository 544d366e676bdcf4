"""Approximate statistics checked against exact ranks and counts (brute force)."""

from __future__ import annotations

import bisect
import math
from collections import defaultdict

from estatelens import jobs
from estatelens.sources import open_tables


def _rank_ok(sorted_vals, value, target, tol):
    lo = bisect.bisect_left(sorted_vals, value) + 1
    hi = bisect.bisect_right(sorted_vals, value)
    if lo > hi:
        return False
    return hi >= math.floor(target - tol) and lo <= math.ceil(target + tol)


def _groups(rows, key, val):
    out = defaultdict(list)
    for r in rows:
        if r[val] is not None:
            out[r[key]].append(r[val])
    return {k: sorted(v) for k, v in out.items()}


def test_approx_median_and_deciles_within_one_percent(spark, sf_dir):
    lst = open_tables(spark, sf_dir).listings.select("city", "property_type", "price").collect()
    by_city = _groups(lst, "city", "price")
    got = jobs.approx_median_price_by_city(spark, sf_dir).collect()
    assert {r.city for r in got} == set(by_city)
    for r in got:
        vals = by_city[r.city]
        assert r.listings == len(vals)
        assert _rank_ok(vals, r.median_price, len(vals) / 2, 0.01 * len(vals))
    by_type = _groups(lst, "property_type", "price")
    for r in jobs.approx_price_deciles_by_type(spark, sf_dir).collect():
        vals = by_type[r.property_type]
        assert r.n == len(vals) and len(r.deciles) == 9 and r.deciles == sorted(r.deciles)
        for k, v in enumerate(r.deciles, start=1):
            assert _rank_ok(vals, v, k * len(vals) / 10, 0.01 * len(vals))


def test_approx_distinct_within_five_percent(spark, sf_dir):
    lst = open_tables(spark, sf_dir).listings.select("agent_id", "listing_id").collect()
    exact = defaultdict(set)
    for r in lst:
        if r.agent_id is not None:
            exact[r.agent_id].add(r.listing_id)
    got = {r.agent_id: r.distinct_listings for r in jobs.approx_distinct_listings_by_agent(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for agent, ids in exact.items():
        n = len(ids)
        assert abs(got[agent] - n) <= (2 if n < 100 else 0.05 * n)


def test_approx_days_on_market_quantiles(spark, sf_dir):
    vals = sorted(r.days_on_market for r in open_tables(spark, sf_dir).home_sales.select("days_on_market").collect()
                  if r.days_on_market is not None)
    row = jobs.approx_days_on_market_quantiles(spark, sf_dir).collect()[0]
    n = len(vals)
    assert row.n == n
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert _rank_ok(vals, v, q * n, 0.005 * n)


def test_distinct_counts_below_a_hundred_are_exact_to_within_two(spark):
    from estatelens.plans.approx import approx_distinct_listings_by_agent
    listings = spark.range(95 * 2000).selectExpr("concat('A', id div 95) AS agent_id", "concat('L', id) AS listing_id")
    off = approx_distinct_listings_by_agent(listings).where("abs(distinct_listings - 95) > 2")
    assert off.count() == 0
