"""Market reports against reference SQL, plus small hand-built cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from estatelens import jobs
from estatelens.operators.ranking import exact_median, nearest_rank_percentiles
from estatelens.operators.sequences import with_previous
from estatelens.operators.topk import top_k_with_ties
from estatelens.plans import reports
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "city_market_report": (jobs.city_market_report, reports.CITY_MARKET_REPORT_SQL),
    "agent_scorecard": (jobs.agent_scorecard, reports.AGENT_SCORECARD_SQL),
    "buyer_financing_by_city_type": (jobs.buyer_financing_by_city_type, reports.BUYER_FINANCING_BY_CITY_TYPE_SQL),
    "monthly_market_trend": (jobs.monthly_market_trend, reports.MONTHLY_MARKET_TREND_SQL),
    "resale_gains": (jobs.resale_gains, reports.RESALE_GAINS_SQL),
    "top_agents_by_city": (jobs.top_agents_by_city, reports.TOP_AGENTS_BY_CITY_SQL),
    "listing_inventory_by_month": (jobs.listing_inventory_by_month, reports.LISTING_INVENTORY_BY_MONTH_SQL),
    "unsold_listing_age": (jobs.unsold_listing_age, reports.UNSOLD_LISTING_AGE_SQL),
    "days_on_market_percentiles_by_city": (jobs.days_on_market_percentiles_by_city,
                                           reports.DAYS_ON_MARKET_PERCENTILES_BY_CITY_SQL),
    "sales_rolling_90d_by_city": (jobs.sales_rolling_90d_by_city, reports.SALES_ROLLING_90D_BY_CITY_SQL),
    "price_outliers_by_city": (jobs.price_outliers_by_city, reports.PRICE_OUTLIERS_BY_CITY_SQL),
    "agent_city_share": (jobs.agent_city_share, reports.AGENT_CITY_SHARE_SQL),
    "listing_hotspots_grid": (jobs.listing_hotspots_grid, reports.LISTING_HOTSPOTS_GRID_SQL),
    "agent_sell_through": (jobs.agent_sell_through, reports.AGENT_SELL_THROUGH_SQL),
    "city_yearly_median_price": (jobs.city_yearly_median_price, reports.CITY_YEARLY_MEDIAN_PRICE_SQL),
}
ORDERED = {"agent_scorecard", "monthly_market_trend", "listing_inventory_by_month", "agent_sell_through",
           "city_yearly_median_price"}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, sf_dir, odd_dir, name, which):
    tables_dir = sf_dir if which == "sf" else odd_dir
    job, sql = CASES[name]
    df = job(spark, tables_dir)
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, ordered=name in ORDERED)


def test_exact_median_counts_nulls_first(spark):
    rows = [("a", None), ("a", 10.0), ("a", 20.0), ("a", 30.0),
            ("b", 10.0), ("b", 20.0), ("b", 30.0), ("b", 40.0),
            ("c", None), ("c", None), ("c", 10.0), (None, 5.0)]
    df = spark.createDataFrame(rows, "city string, price double")
    got = {r.city: r.median for r in exact_median(df, ["city"], "price", count_nulls=True).collect()}
    assert got == {"a": 15.0, "b": 25.0, "c": None, None: 5.0}
    plain = {r.city: r.median for r in exact_median(df, ["city"], "price").collect()}
    assert plain["a"] == 20.0 and plain["c"] == 10.0


def test_exact_median_spans_many_partitions(spark):
    # One hot group spread over many range partitions must still give exact ranks.
    df = spark.range(0, 20001).select(F.lit("hot").alias("g"), (F.col("id") * 7 % 20001).cast("double").alias("v"))
    df = df.repartition(16)
    got = exact_median(df, ["g"], "v").collect()[0]
    assert got.n == 20001 and got.median == 10000.0
    pct = nearest_rank_percentiles(df, ["g"], "v", {"p90": 90}).collect()[0]
    assert pct.p90 == float((90 * 20001 + 99) // 100 - 1)


def test_top_k_keeps_ties(spark):
    rows = [("c", "a1", 10.0), ("c", "a2", 9.0), ("c", "a3", 9.0), ("c", "a4", 8.0), ("c", "a5", 7.0),
            ("d", "b1", None), ("d", "b2", 1.0)]
    df = spark.createDataFrame(rows, "city string, agent string, revenue double")
    got = sorted((r.city, r.agent, r.rank) for r in top_k_with_ties(df.repartition(3), ["city"], "revenue", 3).collect())
    assert got == [("c", "a1", 1), ("c", "a2", 2), ("c", "a3", 2), ("d", "b2", 1)]


def test_with_previous_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), F.col("id").alias("t"))
    out = with_previous(df.repartition(7), ["g"], [F.col("t")], ["t"])
    bad = out.where(F.col("prev_t").isNotNull() & (F.col("prev_t") != F.col("t") - 3)).count()
    firsts = out.where(F.col("prev_t").isNull()).count()
    assert bad == 0 and firsts == 3 and out.count() == 5000


def test_inventory_sale_before_listing_never_counts(spark):
    from estatelens.schemas import HOME_SALES, LISTINGS
    L = spark.createDataFrame([("L1", "c", "t", 1.0, 1.0, "A", dt.date(2019, 3, 10), None, None),
                               ("L2", "c", "t", 1.0, 1.0, "A", dt.date(2019, 3, 10), None, None)], LISTINGS)
    S = spark.createDataFrame([("L1", 1.0, dt.date(2019, 1, 5), 1.0, dt.datetime(2019, 1, 5)),
                               ("L2", 1.0, dt.date(2019, 5, 1), 1.0, dt.datetime(2019, 5, 1))], HOME_SALES)
    got = {r.month: r.active_listings for r in reports.listing_inventory_by_month(L, S).collect()}
    assert len(got) == 102
    assert got[dt.date(2019, 2, 1)] == 0 and got[dt.date(2019, 3, 1)] == 1
    assert got[dt.date(2019, 4, 1)] == 1 and got[dt.date(2019, 5, 1)] == 0


def test_checkpoint_folder_is_set_only_when_missing(spark):
    from estatelens.operators.lineage import ensure_checkpoint_dir
    before = spark.sparkContext.getCheckpointDir()
    assert ensure_checkpoint_dir(spark) == before
