"""Approximate statistics for very large inputs: mergeable sketches that are
combined map-side, so one pass and a small fixed-size state per group.

``percentile_approx`` keeps a quantile summary whose rank error is at most
n / accuracy; ``approx_count_distinct`` is HyperLogLog++ with the given
relative standard deviation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10000  # rank error at most n / 10000 (0.01%)
DISTINCT_LOG2_K = 14       # under 1% relative standard deviation; small counts are exact


def approx_median_price_by_city(listings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median list price per city, with the exact count of prices."""
    priced = listings.where(F.col("price").isNotNull())
    return priced.groupBy("city").agg(
        F.count("price").alias("listings"),
        F.percentile_approx("price", 0.5, accuracy).alias("median_price"))


def approx_price_deciles_by_type(listings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 10th..90th price percentiles per property type, ascending."""
    priced = listings.where(F.col("price").isNotNull())
    probs = [k / 10 for k in range(1, 10)]
    return priced.groupBy("property_type").agg(
        F.count("price").alias("n"),
        F.percentile_approx("price", probs, accuracy).alias("deciles"))


def approx_distinct_listings_by_agent(listings: DataFrame, log2_k: int = DISTINCT_LOG2_K) -> DataFrame:
    """Approximate distinct listing ids per listing agent (agents need not exist)."""
    return (listings.where(F.col("agent_id").isNotNull())
            .groupBy("agent_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("listing_id", log2_k)).alias("distinct_listings")))


def approx_days_on_market_quantiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of days on market over all sales."""
    q = F.percentile_approx("days_on_market", [0.5, 0.9, 0.99], accuracy)
    return (sales.where(F.col("days_on_market").isNotNull())
            .agg(F.count("days_on_market").alias("n"), q.alias("_q"))
            .select("n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))
