"""Market reports: per-city and per-agent summaries, monthly trends, resales,
inventory over time, rolling sales and outliers.

Every report aggregates before it joins or ranks: per-day, per-month,
per-agent or per-city rows are small, and the raw rows meet only
map-side-combined aggregations, so a hot city or agent costs no more than
any other. Exact medians and percentiles use the range-partitioned rank
operator rather than sorting a city inside one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions import month_start, price_per_sqft
from estatelens.operators.joins import join_null_safe
from estatelens.operators.ranking import exact_median, nearest_rank_percentiles
from estatelens.operators.sequences import with_previous
from estatelens.operators.topk import top_k_with_ties
from estatelens.plans.agents import _per_agent_sales
from estatelens.plans.sales import sold_pairs, unsold_rows
from estatelens.plans.sqlbase import CLEAN_TABLES

AS_OF = dt.date(2026, 6, 30)  # the fixed as-of date of the inventory and age reports


def _sold_flag(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Listings rows with ``_sold``: whether any sale row has their listing_id."""
    sold_ids = sales.select("listing_id").distinct().withColumn("_sold", F.lit(True))
    return (listings.join(sold_ids, "listing_id", "left")
            .withColumn("_sold", F.coalesce(F.col("_sold"), F.lit(False))))


def city_market_report(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per city: supply, price level, sell-through and speed of sale.

    listings rows, mean and median price (of non-null prices), the share of
    rows whose listing sold, and over listing-sale pairs the mean days on
    market and mean sale-to-list ratio.
    """
    lst = listings.select("listing_id", "city", "price")
    base = (_sold_flag(lst, sales).groupBy("city")
            .agg(F.count(F.lit(1)).alias("listings"), F.avg("price").alias("avg_price"),
                 (F.count_if("_sold") * 100.0 / F.count(F.lit(1))).alias("sold_share")))
    median = exact_median(lst, ["city"], "price").select("city", F.col("median").alias("median_price"))
    pairs = (sold_pairs(lst, sales.select("listing_id", "sale_price", "days_on_market"))
             .groupBy("city")
             .agg(F.avg("days_on_market").alias("avg_days_on_market"),
                  F.avg(F.try_divide("sale_price", "price")).alias("sale_to_list_ratio")))
    out = join_null_safe(join_null_safe(base, median, ["city"]), pairs, ["city"])
    return out.select("city", "listings", "avg_price", "median_price", "sold_share",
                      "avg_days_on_market", "sale_to_list_ratio")


CITY_MARKET_REPORT_SQL = CLEAN_TABLES + """
, sold AS (SELECT DISTINCT listing_id FROM s),
base AS (SELECT city, count(*) AS listings, avg(price) AS avg_price, median(price) AS median_price,
                count(sold.listing_id) * 100.0 / count(*) AS sold_share
         FROM l LEFT JOIN sold USING (listing_id) GROUP BY city),
pairs AS (SELECT city, avg(days_on_market) AS avg_days_on_market,
                 avg(sale_price / nullif(price, 0)) AS sale_to_list_ratio
          FROM l JOIN s USING (listing_id) GROUP BY city)
SELECT base.city, listings, avg_price, median_price, sold_share, avg_days_on_market, sale_to_list_ratio
FROM base LEFT JOIN pairs ON base.city IS NOT DISTINCT FROM pairs.city
"""


def agent_scorecard(listings: DataFrame, sales: DataFrame, agents: DataFrame) -> DataFrame:
    """One row per agent: sales closed, revenue, commission, active listings, profile.

    Commission is sale price times the stored rate, not divided by 100.
    """
    per_sales = _per_agent_sales(listings, sales)
    active = (unsold_rows(listings.select("listing_id", "agent_id").where(F.col("agent_id").isNotNull()), sales)
              .groupBy("agent_id").agg(F.count(F.lit(1)).alias("active_listings")))
    card = (agents.select("agent_id", "name", "commission_rate", "rating", "avg_closing_days")
            .join(per_sales, "agent_id", "left").join(active, "agent_id", "left"))
    mean_price = F.try_divide(F.col("revenue"), F.col("_priced"))
    return (card.select(
        "agent_id", "name",
        F.coalesce(F.col("sales_closed"), F.lit(0)).alias("sales_closed"),
        "revenue",
        (mean_price * F.col("commission_rate")).alias("avg_commission"),
        F.coalesce(F.col("active_listings"), F.lit(0)).alias("active_listings"),
        "rating", "avg_closing_days")
        .orderBy(F.col("revenue").desc_nulls_last(), "agent_id"))


AGENT_SCORECARD_SQL = CLEAN_TABLES + """
, t AS (SELECT agent_id, count(*) AS sales_closed, sum(sale_price) AS revenue,
               avg(sale_price * commission_rate) AS avg_commission
        FROM l JOIN s USING (listing_id) JOIN a USING (agent_id) GROUP BY agent_id),
act AS (SELECT agent_id, count(*) AS active_listings FROM l
        WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.listing_id = l.listing_id) GROUP BY agent_id)
SELECT a.agent_id, a.name, coalesce(t.sales_closed, 0) AS sales_closed, t.revenue, t.avg_commission,
       coalesce(act.active_listings, 0) AS active_listings, a.rating, a.avg_closing_days
FROM a LEFT JOIN t USING (agent_id) LEFT JOIN act USING (agent_id)
ORDER BY revenue DESC NULLS LAST, agent_id
"""


def buyer_financing_by_city_type(buyers: DataFrame, sales: DataFrame, listings: DataFrame) -> DataFrame:
    """Loan uptake and mean loan size per (city, buyer type)."""
    triples = (buyers.select(F.col("sale_id").alias("listing_id"), "buyer_type", "loan_taken", "loan_amount")
               .join(sales.select("listing_id"), "listing_id")
               .join(listings.select("listing_id", "city"), "listing_id"))
    return triples.groupBy("city", "buyer_type").agg(
        F.count(F.lit(1)).alias("buyers"),
        (F.count_if("loan_taken") * 100.0 / F.count(F.lit(1))).alias("loan_uptake_rate"),
        F.avg(F.when(F.col("loan_taken"), F.col("loan_amount"))).alias("avg_loan_amount"))


BUYER_FINANCING_BY_CITY_TYPE_SQL = CLEAN_TABLES + """
SELECT city, buyer_type, count(*) AS buyers,
       count(*) FILTER (WHERE loan_taken) * 100.0 / count(*) AS loan_uptake_rate,
       avg(loan_amount) FILTER (WHERE loan_taken) AS avg_loan_amount
FROM b JOIN s ON b.sale_id = s.listing_id JOIN l ON l.listing_id = s.listing_id
GROUP BY city, buyer_type
"""


def monthly_market_trend(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Every month from the first to the last active month: new listings, sales, value."""
    listed = (listings.where(F.col("date_listed").isNotNull())
              .groupBy(month_start("date_listed").alias("month"))
              .agg(F.count(F.lit(1)).alias("new_listings")))
    sold = (sales.where(F.col("date_sold").isNotNull())
            .groupBy(month_start("date_sold").alias("month"))
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("sale_price").alias("sale_value")))
    active = listed.select("month").unionByName(sold.select("month"))
    months = (active.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
              .where(F.col("lo").isNotNull())
              .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    return (months.join(listed, "month", "left").join(sold, "month", "left")
            .select("month",
                    F.coalesce("new_listings", F.lit(0)).alias("new_listings"),
                    F.coalesce("sales", F.lit(0)).alias("sales"),
                    F.coalesce("sale_value", F.lit(0.0)).alias("sale_value"))
            .orderBy("month"))


MONTHLY_MARKET_TREND_SQL = CLEAN_TABLES + """
, nl AS (SELECT CAST(date_trunc('month', date_listed) AS DATE) AS month, count(*) AS new_listings
         FROM l WHERE date_listed IS NOT NULL GROUP BY 1),
ns AS (SELECT CAST(date_trunc('month', date_sold) AS DATE) AS month, count(*) AS sales,
              coalesce(sum(sale_price), 0) AS sale_value
       FROM s WHERE date_sold IS NOT NULL GROUP BY 1),
bounds AS (SELECT min(month) AS lo, max(month) AS hi FROM (SELECT month FROM nl UNION ALL SELECT month FROM ns)),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM bounds)
SELECT month, coalesce(new_listings, 0) AS new_listings, coalesce(sales, 0) AS sales,
       coalesce(sale_value, 0) AS sale_value
FROM months LEFT JOIN nl USING (month) LEFT JOIN ns USING (month) ORDER BY month
"""


def distinct_dated_sales(sales: DataFrame) -> DataFrame:
    """Sales with a date, exact repeats (ignoring when they were recorded) once."""
    return (sales.where(F.col("date_sold").isNotNull())
            .select("listing_id", "sale_price", "date_sold", "days_on_market").distinct())


def resale_gains(sales: DataFrame) -> DataFrame:
    """Price change between consecutive distinct sales of one listing.

    Sales are ordered by date, then price (nulls first), then days on market.
    """
    distinct = distinct_dated_sales(sales)
    order = [F.col("date_sold").asc(), F.col("sale_price").asc_nulls_first(),
             F.col("days_on_market").asc_nulls_first()]
    paired = with_previous(distinct, ["listing_id"], order, ["date_sold", "sale_price"])
    gain = (F.try_divide(F.col("sale_price"), F.col("prev_sale_price")) - 1) * 100
    return (paired.where(F.col("prev_date_sold").isNotNull())
            .select("listing_id",
                    F.col("prev_date_sold").alias("first_date"), F.col("date_sold").alias("second_date"),
                    F.col("prev_sale_price").alias("first_price"), F.col("sale_price").alias("second_price"),
                    gain.alias("gain_pct")))


RESALE_GAINS_SQL = CLEAN_TABLES + """
, d AS (SELECT DISTINCT listing_id, sale_price, date_sold, days_on_market FROM s WHERE date_sold IS NOT NULL),
o AS (SELECT *, lag(date_sold) OVER w AS first_date, lag(sale_price) OVER w AS first_price,
             row_number() OVER w AS rn
      FROM d WINDOW w AS (PARTITION BY listing_id ORDER BY date_sold, sale_price NULLS FIRST,
                                                            days_on_market NULLS FIRST))
SELECT listing_id, first_date, date_sold AS second_date, first_price, sale_price AS second_price,
       (sale_price / nullif(first_price, 0) - 1) * 100 AS gain_pct
FROM o WHERE rn > 1
"""


def top_agents_by_city(listings: DataFrame, sales: DataFrame, agents: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-revenue agents per city; ties at the cut are all kept."""
    pairs = sold_pairs(listings.select("listing_id", "city", "agent_id")
                       .where(F.col("city").isNotNull() & F.col("agent_id").isNotNull()),
                       sales.select("listing_id", "sale_price"))
    revenue = pairs.groupBy("city", "agent_id").agg(F.sum("sale_price").alias("revenue"))
    named = revenue.join(agents.select("agent_id", "name"), "agent_id")
    top = top_k_with_ties(named, ["city"], "revenue", k)
    return top.select("city", "agent_id", "name", "revenue", "rank")


TOP_AGENTS_BY_CITY_SQL = CLEAN_TABLES + """
, r AS (SELECT city, agent_id, name, sum(sale_price) AS revenue
        FROM l JOIN s USING (listing_id) JOIN a USING (agent_id)
        WHERE city IS NOT NULL GROUP BY city, agent_id, name HAVING sum(sale_price) IS NOT NULL),
k AS (SELECT *, rank() OVER (PARTITION BY city ORDER BY revenue DESC) AS rank FROM r)
SELECT city, agent_id, name, revenue, rank FROM k WHERE rank <= 3
"""


def listing_inventory_by_month(listings: DataFrame, sales: DataFrame,
                               first_month: dt.date = dt.date(2018, 1, 1),
                               last_month: dt.date = dt.date(2026, 6, 1)) -> DataFrame:
    """Listing ids on the market at each month end.

    An id enters at its earliest listed date and leaves at its earliest sale
    date (a sale dated before listing removes it from the start). Entries and
    exits become +1/-1 events per month, summed before the running total, so
    the window runs over one row per month.
    """
    listed = (listings.where(F.col("date_listed").isNotNull())
              .groupBy("listing_id").agg(F.min("date_listed").alias("listed")))
    first_sale = (sales.where(F.col("date_sold").isNotNull())
                  .groupBy("listing_id").agg(F.min("date_sold").alias("first_sale")))
    ids = listed.join(first_sale, "listing_id", "left")
    lo = F.lit(first_month)
    enter = F.greatest(month_start("listed"), lo)
    leave = F.greatest(month_start(F.greatest("listed", "first_sale")), lo)
    events = ids.select(F.explode(F.array(
        F.struct(enter.alias("month"), F.lit(1).alias("delta")),
        F.struct(F.when(F.col("first_sale").isNotNull(), leave).alias("month"), F.lit(-1).alias("delta")),
    )).alias("e")).select("e.month", "e.delta").where(F.col("month").isNotNull())
    per_month = events.groupBy("month").agg(F.sum("delta").alias("delta"))
    months = (listings.sparkSession.range(1)
              .select(F.explode(F.sequence(F.lit(first_month), F.lit(last_month),
                                           F.expr("INTERVAL 1 MONTH"))).alias("month")))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (months.join(per_month, "month", "left")
            .select("month", F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("long")
                    .alias("active_listings")))


LISTING_INVENTORY_BY_MONTH_SQL = CLEAN_TABLES + """
, ids AS (SELECT listing_id, min(date_listed) AS listed FROM l WHERE date_listed IS NOT NULL GROUP BY 1),
fs AS (SELECT listing_id, min(date_sold) AS first_sale FROM s WHERE date_sold IS NOT NULL GROUP BY 1),
months AS (SELECT CAST(unnest(generate_series(DATE '2018-01-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE)
           AS month)
SELECT month, count(listing_id) AS active_listings
FROM months LEFT JOIN (ids LEFT JOIN fs USING (listing_id))
  ON listed <= last_day(month) AND (first_sale IS NULL OR first_sale > last_day(month))
GROUP BY month ORDER BY month
"""


def unsold_listing_age(listings: DataFrame, sales: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Days from listing to ``as_of`` for listings rows with no sale row."""
    rows = unsold_rows(listings.where(F.col("date_listed").isNotNull()), sales)
    return rows.select("listing_id", "city", "agent_id", "date_listed",
                       F.datediff(F.lit(as_of), F.col("date_listed")).cast("long").alias("age_days"))


UNSOLD_LISTING_AGE_SQL = CLEAN_TABLES + """
SELECT listing_id, city, agent_id, date_listed, CAST(DATE '2026-06-30' - date_listed AS BIGINT) AS age_days
FROM l WHERE date_listed IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s WHERE s.listing_id = l.listing_id)
"""


def days_on_market_percentiles_by_city(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of days on market per city."""
    pairs = sold_pairs(listings.select("listing_id", "city"), sales.select("listing_id", "days_on_market"))
    pct = nearest_rank_percentiles(pairs, ["city"], "days_on_market", {"p50": 50, "p90": 90})
    return pct.select("city", F.col("n").alias("sales"), "p50", "p90")


DAYS_ON_MARKET_PERCENTILES_BY_CITY_SQL = CLEAN_TABLES + """
, v AS (SELECT city, days_on_market AS d FROM l JOIN s USING (listing_id) WHERE days_on_market IS NOT NULL),
r AS (SELECT city, d, row_number() OVER (PARTITION BY city ORDER BY d) AS rn, count(*) OVER (PARTITION BY city) AS n
      FROM v)
SELECT city, max(n) AS sales, max(d) FILTER (WHERE rn = greatest(1, ceil(n * 50 / 100.0))) AS p50,
       max(d) FILTER (WHERE rn = greatest(1, ceil(n * 90 / 100.0))) AS p90
FROM r GROUP BY city
"""


def sales_rolling_90d_by_city(listings: DataFrame, sales: DataFrame, days: int = 90) -> DataFrame:
    """Trailing ``days``-day sales count and value per city, on each day with a sale.

    Pairs are first summed per (city, day); the range window then runs over
    at most one row per calendar day of a city.
    """
    pairs = sold_pairs(listings.select("listing_id", "city").where(F.col("city").isNotNull()),
                       sales.select("listing_id", "date_sold", "sale_price").where(F.col("date_sold").isNotNull()))
    daily = pairs.groupBy("city", F.col("date_sold").alias("day")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("sale_price").alias("_v"))
    trailing = (Window.partitionBy("city").orderBy(F.unix_date("day"))
                .rangeBetween(-(days - 1), Window.currentRow))
    return daily.select("city", "day",
                        F.sum("_n").over(trailing).cast("long").alias("sales_90d"),
                        F.coalesce(F.sum("_v").over(trailing), F.lit(0.0)).alias("value_90d"))


SALES_ROLLING_90D_BY_CITY_SQL = CLEAN_TABLES + """
, ps AS (SELECT city, date_sold AS day, sale_price FROM l JOIN s USING (listing_id)
         WHERE city IS NOT NULL AND date_sold IS NOT NULL),
d AS (SELECT DISTINCT city, day FROM ps)
SELECT d.city, d.day, count(*) AS sales_90d, coalesce(sum(ps.sale_price), 0) AS value_90d
FROM d JOIN ps ON ps.city = d.city AND ps.day BETWEEN d.day - 89 AND d.day
GROUP BY d.city, d.day
"""


def price_outliers_by_city(listings: DataFrame) -> DataFrame:
    """Valid listings priced per sqft over 3x, or under 1/3 of, their city's median."""
    valid = (listings.where(F.col("city").isNotNull() & (F.col("price") > 0) & (F.col("sqft") > 0))
             .select("listing_id", "city", price_per_sqft().alias("ppsf")))
    medians = exact_median(valid, ["city"], "ppsf").select("city", F.col("median").alias("city_median"))
    joined = valid.join(medians, "city")
    return (joined.where((F.col("ppsf") > 3 * F.col("city_median")) | (F.col("ppsf") < F.col("city_median") / 3))
            .select("listing_id", "city", "ppsf", "city_median"))


PRICE_OUTLIERS_BY_CITY_SQL = CLEAN_TABLES + """
, v AS (SELECT listing_id, city, price / sqft AS ppsf FROM l WHERE city IS NOT NULL AND price > 0 AND sqft > 0),
m AS (SELECT city, median(ppsf) AS city_median FROM v GROUP BY city)
SELECT listing_id, city, ppsf, city_median FROM v JOIN m USING (city)
WHERE ppsf > 3 * city_median OR ppsf < city_median / 3
"""


def agent_city_share(listings: DataFrame) -> DataFrame:
    """How each agent's listings rows spread over cities (shares sum to 100)."""
    counts = (listings.where(F.col("agent_id").isNotNull())
              .groupBy("agent_id", "city").agg(F.count(F.lit(1)).alias("listings")))
    share = F.col("listings") * 100.0 / F.sum("listings").over(Window.partitionBy("agent_id"))
    return counts.withColumn("share", share)


AGENT_CITY_SHARE_SQL = CLEAN_TABLES + """
SELECT agent_id, city, count(*) AS listings, count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY agent_id) AS share
FROM l WHERE agent_id IS NOT NULL GROUP BY agent_id, city
"""


def _grid_cell(c: str) -> F.Column:
    # Coordinates carry at most six decimals: read them exactly before scaling.
    return F.floor(F.col(c).cast("decimal(12,6)") * 100).cast("long")


def listing_hotspots_grid(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Unsold listings rows counted per 0.01-degree cell (floor of 100 x degrees)."""
    pts = (unsold_rows(listings.select("listing_id", "latitude", "longitude"), sales)
           .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                  & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))))
    return (pts.groupBy(_grid_cell("latitude").alias("cell_lat"), _grid_cell("longitude").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("listings")))


LISTING_HOTSPOTS_GRID_SQL = CLEAN_TABLES + """
SELECT CAST(floor(CAST(latitude AS DECIMAL(12, 6)) * 100) AS BIGINT) AS cell_lat,
       CAST(floor(CAST(longitude AS DECIMAL(12, 6)) * 100) AS BIGINT) AS cell_lon, count(*) AS listings
FROM l WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.listing_id = l.listing_id)
  AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
GROUP BY 1, 2
"""


def agent_sell_through(listings: DataFrame, sales: DataFrame, agents: DataFrame) -> DataFrame:
    """Per agent: distinct listings, how many sold, the sell-through share, and the
    exact median days on market over the sale rows of those listings.

    Counting distinct listing ids (not rows) keeps repeated export rows from
    inflating an agent's book; a fairer ranking than raw revenue.
    """
    book = (listings.where(F.col("agent_id").isNotNull())
            .select("agent_id", "listing_id").distinct())
    sold_ids = sales.select("listing_id").distinct().withColumn("_sold", F.lit(True))
    flagged = book.join(sold_ids, "listing_id", "left")
    counts = flagged.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("listings"), F.count("_sold").alias("sold"))
    dom = book.join(sales.select("listing_id", "days_on_market"), "listing_id")
    median = exact_median(dom, ["agent_id"], "days_on_market").select(
        "agent_id", F.col("median").alias("median_days_on_market"))
    return (counts.join(agents.select("agent_id", "name"), "agent_id")
            .join(median, "agent_id", "left")
            .select("agent_id", "name", "listings", "sold",
                    (F.col("sold") * 100.0 / F.col("listings")).alias("sell_through"),
                    "median_days_on_market")
            .orderBy(F.col("sell_through").desc(), "agent_id"))


AGENT_SELL_THROUGH_SQL = CLEAN_TABLES + """
, book AS (SELECT DISTINCT agent_id, listing_id FROM l WHERE agent_id IS NOT NULL),
sold AS (SELECT DISTINCT listing_id FROM s),
c AS (SELECT agent_id, count(*) AS listings, count(sold.listing_id) AS sold
      FROM book LEFT JOIN sold USING (listing_id) GROUP BY agent_id),
m AS (SELECT agent_id, median(days_on_market) AS median_days_on_market
      FROM book JOIN s USING (listing_id) GROUP BY agent_id)
SELECT agent_id, name, listings, sold, sold * 100.0 / listings AS sell_through, median_days_on_market
FROM c JOIN a USING (agent_id) LEFT JOIN m USING (agent_id)
ORDER BY sell_through DESC, agent_id
"""


def city_yearly_median_price(listings: DataFrame) -> DataFrame:
    """Per city and year listed: listings rows, mean and exact median list price.

    The median is the ordinary one over known prices (mean of the two middle
    values for an even count), computed without sorting a city in one task.
    """
    dated = (listings.where(F.col("date_listed").isNotNull())
             .select("city", F.year("date_listed").cast("long").alias("year"), "price"))
    stats = dated.groupBy("city", "year").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("price").alias("avg_price"))
    median = exact_median(dated, ["city", "year"], "price").select(
        "city", "year", F.col("median").alias("median_price"))
    return (join_null_safe(stats, median, ["city", "year"])
            .select("city", "year", "listings", "avg_price", "median_price")
            .orderBy(F.col("city").asc_nulls_first(), "year"))


CITY_YEARLY_MEDIAN_PRICE_SQL = CLEAN_TABLES + """
SELECT city, CAST(year(date_listed) AS BIGINT) AS year, count(*) AS listings, avg(price) AS avg_price,
       median(price) AS median_price
FROM l WHERE date_listed IS NOT NULL GROUP BY city, year(date_listed)
ORDER BY city NULLS FIRST, year
"""
