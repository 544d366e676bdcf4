"""Agent insights: sales closed, revenue, commission, active listings and the
stored profile figures.

Sales are attributed through the listing: listings joined to home_sales on
listing_id, then to agents on agent_id. The per-agent totals are aggregated
before the agents join, so the busiest agent's rows are combined map-side
and the dimension join sees one row per agent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.plans.sales import sold_pairs, unsold_rows
from estatelens.plans.sqlbase import CLEAN_TABLES

_TRIPLES = "l JOIN s USING (listing_id) JOIN a USING (agent_id)"


def _per_agent_sales(listings: DataFrame, sales: DataFrame) -> DataFrame:
    pairs = sold_pairs(listings.select("listing_id", "agent_id").where(F.col("agent_id").isNotNull()),
                       sales.select("listing_id", "sale_price"))
    return pairs.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("sales_closed"),
        F.sum("sale_price").alias("revenue"),
        F.count("sale_price").alias("_priced"),
    )


def agent_sales_closed(listings: DataFrame, agents: DataFrame, sales: DataFrame) -> DataFrame:
    """Sales per agent through their listings; agents with none are absent."""
    per = _per_agent_sales(listings, sales)
    return (per.join(agents.select("agent_id", "name"), "agent_id")
            .select("agent_id", "name", F.col("sales_closed").alias("total_sales_closed"))
            .orderBy(F.col("total_sales_closed").desc(), "agent_id"))


AGENT_SALES_CLOSED_SQL = CLEAN_TABLES + f"""
SELECT agent_id, name, count(*) AS total_sales_closed FROM {_TRIPLES}
GROUP BY agent_id, name ORDER BY total_sales_closed DESC, agent_id
"""


def agent_revenue(listings: DataFrame, agents: DataFrame, sales: DataFrame) -> DataFrame:
    """Total sale price per agent (null when every sale price is missing)."""
    per = _per_agent_sales(listings, sales)
    return (per.join(agents.select("agent_id", "name"), "agent_id")
            .select("agent_id", "name", F.col("revenue").alias("total_sales_revenue"))
            .orderBy(F.col("total_sales_revenue").desc_nulls_last(), "agent_id"))


AGENT_REVENUE_SQL = CLEAN_TABLES + f"""
SELECT agent_id, name, sum(sale_price) AS total_sales_revenue FROM {_TRIPLES}
GROUP BY agent_id, name ORDER BY total_sales_revenue DESC NULLS LAST, agent_id
"""


def agent_closing_speed(agents: DataFrame) -> DataFrame:
    """Every agent with the stored average closing days, fastest first."""
    return (agents.select("agent_id", "name", "avg_closing_days")
            .orderBy(F.col("avg_closing_days").asc_nulls_first(), "agent_id"))


AGENT_CLOSING_SPEED_SQL = CLEAN_TABLES + """
SELECT agent_id, name, avg_closing_days FROM a ORDER BY avg_closing_days NULLS FIRST, agent_id
"""


def deals_by_experience(agents: DataFrame) -> DataFrame:
    """Mean stored deal count per year of experience (no correlation is computed)."""
    return (agents.groupBy("experience_years").agg(F.avg("deals_closed").alias("avg_deals_closed"))
            .orderBy(F.col("experience_years").asc_nulls_first()))


DEALS_BY_EXPERIENCE_SQL = CLEAN_TABLES + """
SELECT experience_years, avg(deals_closed) AS avg_deals_closed FROM a
GROUP BY experience_years ORDER BY experience_years NULLS FIRST
"""


def agent_rating_vs_speed(agents: DataFrame) -> DataFrame:
    """Every agent's rating beside the stored closing days, best rated first."""
    return (agents.select("agent_id", "name", "rating", "avg_closing_days")
            .orderBy(F.col("rating").desc_nulls_last(), F.col("avg_closing_days").asc_nulls_first(), "agent_id"))


AGENT_RATING_VS_SPEED_SQL = CLEAN_TABLES + """
SELECT agent_id, name, rating, avg_closing_days FROM a
ORDER BY rating DESC NULLS LAST, avg_closing_days NULLS FIRST, agent_id
"""


def agent_avg_commission(listings: DataFrame, agents: DataFrame, sales: DataFrame,
                         rate_is_percent: bool = False) -> DataFrame:
    """Mean of sale price times commission rate per agent.

    The stored rate is a percentage, but by default it is applied as is, the
    way the dashboard has always shown it: sale price 1000 at rate 2.0 gives
    2000. ``rate_is_percent=True`` divides by 100 for the actual commission.
    The rate is constant per agent, so the mean of products equals the rate
    times the mean sale price, computed after a map-side aggregation.
    """
    per = _per_agent_sales(listings, sales)
    rate = F.col("commission_rate") / 100.0 if rate_is_percent else F.col("commission_rate")
    mean_price = F.try_divide(F.col("revenue"), F.col("_priced"))
    return (per.join(agents.select("agent_id", "name", "commission_rate"), "agent_id")
            .select("agent_id", "name", (mean_price * rate).alias("avg_commission")))


AGENT_AVG_COMMISSION_SQL = CLEAN_TABLES + f"""
SELECT agent_id, name, avg(sale_price * commission_rate) AS avg_commission FROM {_TRIPLES}
GROUP BY agent_id, name
"""


def agent_active_listings(listings: DataFrame, agents: DataFrame, sales: DataFrame) -> DataFrame:
    """Listings with no sale row per agent; agents with none are absent."""
    per = (unsold_rows(listings.select("listing_id", "agent_id").where(F.col("agent_id").isNotNull()), sales)
           .groupBy("agent_id").agg(F.count(F.lit(1)).alias("active_listings")))
    return (per.join(agents.select("agent_id", "name"), "agent_id")
            .select("agent_id", "name", "active_listings")
            .orderBy(F.col("active_listings").desc(), "agent_id"))


AGENT_ACTIVE_LISTINGS_SQL = CLEAN_TABLES + """
SELECT agent_id, name, count(*) AS active_listings
FROM l JOIN a USING (agent_id)
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.listing_id = l.listing_id)
GROUP BY agent_id, name ORDER BY active_listings DESC, agent_id
"""
