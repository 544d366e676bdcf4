"""Sales insights: time on market, sale against list price, slow and unsold
listings, and monthly sales counts.

"Pairs" are listings joined to home_sales on listing_id: a listing sold twice,
or a repeated listing row, counts once per combination, and a sale whose
listing is missing is absent. Both sides shuffle on listing_id once; the
property attribute join reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.plans.sqlbase import CLEAN_TABLES


def sold_pairs(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Every (listing row, sale row) with the same listing_id."""
    return listings.join(sales, "listing_id", "inner")


def unsold_rows(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Listings rows whose listing_id has no sale row (an anti-join)."""
    return listings.join(sales.select("listing_id"), "listing_id", "left_anti")


def days_on_market_by_city(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Mean days on market per city over sold listings."""
    return (sold_pairs(listings.select("listing_id", "city"), sales.select("listing_id", "days_on_market"))
            .groupBy("city").agg(F.avg("days_on_market").alias("average_days_on_market")))


DAYS_ON_MARKET_BY_CITY_SQL = CLEAN_TABLES + """
SELECT city, avg(days_on_market) AS average_days_on_market FROM l JOIN s USING (listing_id) GROUP BY city
"""


def _dom_by_type(listings: DataFrame, sales: DataFrame) -> DataFrame:
    return (sold_pairs(listings.select("listing_id", "property_type"),
                       sales.select("listing_id", "days_on_market"))
            .groupBy("property_type").agg(F.avg("days_on_market").alias("average_days_on_market")))


def fastest_selling_types(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Mean days on market per property type, fastest first."""
    return _dom_by_type(listings, sales).orderBy(
        F.col("average_days_on_market").asc_nulls_first(), F.col("property_type").asc_nulls_first())


FASTEST_SELLING_TYPES_SQL = CLEAN_TABLES + """
SELECT property_type, avg(days_on_market) AS average_days_on_market
FROM l JOIN s USING (listing_id) GROUP BY property_type
ORDER BY average_days_on_market NULLS FIRST, property_type NULLS FIRST
"""


def slowest_selling_types(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Mean days on market per property type, slowest first."""
    return _dom_by_type(listings, sales).orderBy(
        F.col("average_days_on_market").desc_nulls_last(), F.col("property_type").asc_nulls_first())


SLOWEST_SELLING_TYPES_SQL = CLEAN_TABLES + """
SELECT property_type, avg(days_on_market) AS average_days_on_market
FROM l JOIN s USING (listing_id) GROUP BY property_type
ORDER BY average_days_on_market DESC NULLS LAST, property_type NULLS FIRST
"""


def pct_sold_above_list(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Share of pairs sold strictly above list price; one row, null with no pairs.

    Pairs with a missing price stay in the denominator.
    """
    pairs = sold_pairs(listings.select("listing_id", "price"), sales.select("listing_id", "sale_price"))
    above = F.count_if(F.col("sale_price") > F.col("price"))
    return pairs.agg(F.try_divide(above * 100.0, F.count(F.lit(1))).alias("percent_sold_above_listing"))


PCT_SOLD_ABOVE_LIST_SQL = CLEAN_TABLES + """
SELECT count(*) FILTER (WHERE sale_price > price) * 100.0 / nullif(count(*), 0) AS percent_sold_above_listing
FROM l JOIN s USING (listing_id)
"""


def sale_to_list_ratio(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Mean of sale price over list price per city; a zero list price is skipped."""
    pairs = sold_pairs(listings.select("listing_id", "city", "price"), sales.select("listing_id", "sale_price"))
    return pairs.groupBy("city").agg(F.avg(F.try_divide("sale_price", "price")).alias("sale_to_list_ratio"))


SALE_TO_LIST_RATIO_SQL = CLEAN_TABLES + """
SELECT city, avg(sale_price / nullif(price, 0)) AS sale_to_list_ratio FROM l JOIN s USING (listing_id) GROUP BY city
"""


def slow_sales(listings: DataFrame, sales: DataFrame, min_days: float = 90) -> DataFrame:
    """Pairs that took strictly more than ``min_days`` days on the market."""
    return (sold_pairs(listings.select("listing_id", "city", "property_type"),
                       sales.select("listing_id", "days_on_market").where(F.col("days_on_market") > min_days))
            .select("listing_id", "city", "property_type", "days_on_market"))


SLOW_SALES_SQL = CLEAN_TABLES + """
SELECT listing_id, city, property_type, days_on_market FROM l JOIN s USING (listing_id) WHERE days_on_market > 90
"""


def days_on_market_by_metro(listings: DataFrame, sales: DataFrame, attributes: DataFrame) -> DataFrame:
    """Mean days on market per exact metro distance, sold listings with attributes."""
    triples = (listings.select("listing_id")
               .join(sales.select("listing_id", "days_on_market"), "listing_id")
               .join(attributes.select("listing_id", "metro_distance_km"), "listing_id"))
    return (triples.groupBy("metro_distance_km").agg(F.avg("days_on_market").alias("avg_days_on_market"))
            .orderBy(F.col("metro_distance_km").asc_nulls_first()))


DAYS_ON_MARKET_BY_METRO_SQL = CLEAN_TABLES + """
SELECT metro_distance_km, avg(days_on_market) AS avg_days_on_market
FROM l JOIN s USING (listing_id) JOIN p USING (listing_id)
GROUP BY metro_distance_km ORDER BY metro_distance_km NULLS FIRST
"""


def days_on_market_by_metro_direct(attributes: DataFrame, sales: DataFrame) -> DataFrame:
    """Mean days on market per exact metro distance, attributes joined straight to sales.

    Listings are not read, so a sale counts even when its listing row is missing.
    """
    pairs = attributes.select("listing_id", "metro_distance_km").join(
        sales.select("listing_id", "days_on_market"), "listing_id")
    return (pairs.groupBy("metro_distance_km").agg(F.avg("days_on_market").alias("avg_days_on_market"))
            .orderBy(F.col("metro_distance_km").asc_nulls_first()))


DAYS_ON_MARKET_BY_METRO_DIRECT_SQL = CLEAN_TABLES + """
SELECT metro_distance_km, avg(days_on_market) AS avg_days_on_market
FROM p JOIN s USING (listing_id) GROUP BY metro_distance_km ORDER BY metro_distance_km NULLS FIRST
"""


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Sales per 'yyyy-MM' label of date_sold; undated sales form a null group."""
    return (sales.groupBy(F.date_format("date_sold", "yyyy-MM").alias("sale_month"))
            .agg(F.count(F.lit(1)).alias("total_sales"))
            .orderBy(F.col("sale_month").asc_nulls_first()))


MONTHLY_SALES_SQL = CLEAN_TABLES + """
SELECT strftime(date_sold, '%Y-%m') AS sale_month, count(*) AS total_sales
FROM s GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def unsold_listings(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Listings rows with no sale row at all (an undated sale still counts as a sale)."""
    return unsold_rows(listings, sales).select("listing_id", "city", "property_type", "price")


UNSOLD_LISTINGS_SQL = CLEAN_TABLES + """
SELECT listing_id, city, property_type, price FROM l
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.listing_id = l.listing_id)
"""


def unsold_share_curve(listings: DataFrame, sales: DataFrame, today: str = "2026-06-30") -> DataFrame:
    """Per property type, the share of homes still unsold after each number of days at which one sold.

    Homes without a sale count for as long as they have been on the market until ``today``; a mean of
    days on market leaves them out. Windows run over counts per day, never over homes."""
    listed = F.min("date_listed").over(Window.partitionBy("listing_id"))
    homes = (listings.groupBy("listing_id", "property_type").agg(F.min("date_listed").alias("date_listed"))
             .withColumn("listed", listed))
    sold = sales.groupBy("listing_id").agg(F.min("date_sold").alias("sold_on"), F.lit(True).alias("recorded"))
    until = F.when(F.col("recorded"), F.col("sold_on")).otherwise(F.lit(today).cast("date"))
    per_day = (homes.join(sold, "listing_id", "left").withColumn("days", F.datediff(until, "listed").cast("long")).where("days >= 0")
               .groupBy("property_type", "days").agg(F.count(F.lit(1)).alias("homes"), F.count("sold_on").alias("sold")))
    by_day = Window.partitionBy("property_type").orderBy("days")
    longer = Window.partitionBy("property_type").orderBy(F.desc("days"))
    return (per_day.withColumn("at_risk", F.sum("homes").over(longer)).where("sold > 0")
            .select("property_type", "days", "at_risk", "sold",
                    F.product(1 - F.col("sold") / F.col("at_risk")).over(by_day).alias("unsold_share")))


UNSOLD_SHARE_CURVE_SQL = CLEAN_TABLES + """
, h AS (SELECT DISTINCT listing_id, property_type FROM l),
f AS (SELECT listing_id, min(date_listed) AS listed FROM l GROUP BY listing_id),
e AS (SELECT listing_id, min(date_sold) AS sold_on FROM s GROUP BY listing_id),
d AS (SELECT property_type, e.sold_on IS NOT NULL AS is_sold,
             CAST((CASE WHEN e.listing_id IS NULL THEN DATE '2026-06-30' ELSE e.sold_on END) - listed AS BIGINT) AS days
      FROM h JOIN f USING (listing_id) LEFT JOIN e USING (listing_id)),
n AS (SELECT property_type, days, count(*) AS sold FROM d WHERE is_sold AND days >= 0 GROUP BY ALL),
r AS (SELECT n.*, (SELECT count(*) FROM d WHERE d.property_type IS NOT DISTINCT FROM n.property_type AND d.days >= n.days) AS at_risk FROM n)
SELECT property_type, days, at_risk, sold,
       product(1 - sold / at_risk) OVER (PARTITION BY property_type ORDER BY days) AS unsold_share FROM r
"""
