"""Reports that follow buyers over several purchases and lenders over current sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions import share_of_total
from estatelens.plans.sqlbase import CLEAN_TABLES
from estatelens.streaming.sale_changes import CURRENT_SALES


def buyer_repeat_purchases(buyers: DataFrame, persons: DataFrame) -> DataFrame:
    """Payment mode and loan uptake by how many distinct sales the buyer's person took part in.

    Purchases are counted per person first, so that one who buys very often is one row in
    the join. Buyer records without a known person are left out."""
    rows = (buyers.select("buyer_id", "payment_mode", "loan_taken")
            .join(persons.where("person_id IS NOT NULL").select("buyer_id", "person_id", "sale_no"), "buyer_id"))
    purchases = rows.select("person_id", "sale_no").distinct().groupBy("person_id").agg(F.count("sale_no").alias("purchases"))
    # One row per person and mode before the persons are counted.
    modes = rows.groupBy("person_id", "payment_mode").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("loan_taken")).alias("loans"))
    return (modes.join(purchases, "person_id").groupBy("purchases", "payment_mode")
            .agg(F.count(F.lit(1)).alias("persons"), F.sum("records").alias("buyer_records"),
                 (F.sum("loans") * 100 / F.sum("records")).alias("loan_uptake_rate")))


def lender_exposure(buyers: DataFrame, persons: DataFrame, current_sales: DataFrame) -> DataFrame:
    """What each lender lent per year of sale, its share of that year's lending, and its loans
    against the prices paid. Cancelled sales don't count, and corrected prices do."""
    loans = buyers.where("loan_taken AND loan_amount > 0").select("buyer_id", "loan_provider", "loan_amount")
    sold = current_sales.select("sale_no", F.year("date_sold").cast("long").alias("sale_year"), "sale_price")
    ratio = F.when(F.col("sale_price") > 0, F.col("loan_amount") / F.col("sale_price"))
    totals = (loans.join(persons.select("buyer_id", "sale_no"), "buyer_id").join(sold, "sale_no")
              .groupBy("loan_provider", "sale_year")
              .agg(F.count(F.lit(1)).alias("loans"), F.sum("loan_amount").alias("total_amount"), F.avg(ratio).alias("loan_to_price")))
    return totals.select("loan_provider", "sale_year", "loans", "total_amount",
                         share_of_total("total_amount", "sale_year").alias("share_pct"), "loan_to_price")


BUYER_REPEAT_PURCHASES_SQL = CLEAN_TABLES + """
, r AS (SELECT b.*, person_id, sale_no FROM b JOIN buyer_persons USING (buyer_id) WHERE person_id IS NOT NULL),
n AS (SELECT person_id, count(DISTINCT sale_no) AS purchases FROM r GROUP BY person_id)
SELECT purchases, payment_mode, count(DISTINCT person_id) AS persons, count(*) AS buyer_records,
       count(*) FILTER (loan_taken) * 100.0 / count(*) AS loan_uptake_rate
FROM r JOIN n USING (person_id) GROUP BY purchases, payment_mode
"""

LENDER_EXPOSURE_SQL = CLEAN_TABLES + CURRENT_SALES + """
, loans AS (SELECT loan_provider, CAST(year(date_sold) AS BIGINT) AS sale_year, loan_amount, sale_price
            FROM b JOIN buyer_persons USING (buyer_id) JOIN current_sales USING (sale_no) WHERE loan_taken AND loan_amount > 0)
SELECT loan_provider, sale_year, count(*) AS loans, sum(loan_amount) AS total_amount,
       sum(loan_amount) * 100 / sum(sum(loan_amount)) OVER (PARTITION BY sale_year) AS share_pct,
       avg(loan_amount / sale_price) FILTER (sale_price > 0) AS loan_to_price
FROM loans GROUP BY loan_provider, sale_year
"""
