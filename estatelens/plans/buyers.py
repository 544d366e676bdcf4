"""Buyer insights: buyer types, loans and payment modes.

A buyer's ``sale_id`` holds the listing_id of the sale bought, so buyers join
home_sales on sale_id = listing_id, and listings on listing_id after that:
all three joins share one partitioning key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions import share_of_total
from estatelens.plans.sqlbase import CLEAN_TABLES


def buyers_with_sales(buyers: DataFrame, sales: DataFrame) -> DataFrame:
    """Every (buyer, sale row) pair where the buyer's sale_id is the sale's listing_id."""
    return buyers.withColumnRenamed("sale_id", "listing_id").join(sales, "listing_id", "inner")


def buyer_type_share(buyers: DataFrame) -> DataFrame:
    """Each buyer type's percentage of all buyers (sums to 100)."""
    counts = buyers.groupBy("buyer_type").agg(F.count(F.lit(1)).alias("_n"))
    return counts.select("buyer_type", share_of_total("_n").alias("percentage"))


BUYER_TYPE_SHARE_SQL = CLEAN_TABLES + """
SELECT buyer_type, count(*) * 100.0 / (SELECT count(*) FROM b) AS percentage FROM b GROUP BY buyer_type
"""


def loan_uptake_by_city(buyers: DataFrame, sales: DataFrame, listings: DataFrame) -> DataFrame:
    """Percentage of (buyer, sale, listing) triples with a loan, per city.

    A null loan flag stays in the denominator.
    """
    triples = (buyers_with_sales(buyers.select("sale_id", "loan_taken"), sales.select("listing_id"))
               .join(listings.select("listing_id", "city"), "listing_id"))
    rate = F.count_if(F.col("loan_taken")) * 100.0 / F.count(F.lit(1))
    return (triples.groupBy("city").agg(rate.alias("loan_uptake_rate"))
            .orderBy(F.col("loan_uptake_rate").desc_nulls_last(), F.col("city").asc_nulls_first()))


LOAN_UPTAKE_BY_CITY_SQL = CLEAN_TABLES + """
SELECT city, count(*) FILTER (WHERE loan_taken) * 100.0 / count(*) AS loan_uptake_rate
FROM b JOIN s ON b.sale_id = s.listing_id JOIN l ON l.listing_id = s.listing_id
GROUP BY city ORDER BY loan_uptake_rate DESC NULLS LAST, city NULLS FIRST
"""


def loan_amount_by_buyer_type(buyers: DataFrame) -> DataFrame:
    """Mean loan amount per buyer type among buyers who took a loan."""
    return (buyers.where(F.col("loan_taken"))
            .groupBy("buyer_type").agg(F.avg("loan_amount").alias("avg_loan_amount")))


LOAN_AMOUNT_BY_BUYER_TYPE_SQL = CLEAN_TABLES + """
SELECT buyer_type, avg(loan_amount) AS avg_loan_amount FROM b WHERE loan_taken GROUP BY buyer_type
"""


def payment_mode_usage(buyers: DataFrame) -> DataFrame:
    """Buyers per payment mode, most used first."""
    return (buyers.groupBy("payment_mode").agg(F.count(F.lit(1)).alias("usage_count"))
            .orderBy(F.col("usage_count").desc(), F.col("payment_mode").asc_nulls_first()))


PAYMENT_MODE_USAGE_SQL = CLEAN_TABLES + """
SELECT payment_mode, count(*) AS usage_count FROM b GROUP BY payment_mode
ORDER BY usage_count DESC, payment_mode NULLS FIRST
"""


def days_on_market_by_loan(buyers: DataFrame, sales: DataFrame) -> DataFrame:
    """Mean days on market with and without a loan (true, false, null)."""
    pairs = buyers_with_sales(buyers.select("sale_id", "loan_taken"),
                              sales.select("listing_id", "days_on_market"))
    return pairs.groupBy("loan_taken").agg(F.avg("days_on_market").alias("avg_days_on_market"))


DAYS_ON_MARKET_BY_LOAN_SQL = CLEAN_TABLES + """
SELECT loan_taken, avg(days_on_market) AS avg_days_on_market
FROM b JOIN s ON b.sale_id = s.listing_id GROUP BY loan_taken
"""
