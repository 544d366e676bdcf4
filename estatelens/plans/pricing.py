"""Pricing insights: list price by city, type, furnishing, distance to metro,
rooms, amenities and age, price bands and the exact city median.

Group keys are exact strings (case and spaces matter) and a null key is its
own group. "Pairs" are listings joined to their property attribute rows on
listing_id, so a listing with two attribute rows counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions import band, band_order, price_per_sqft, round_half_up
from estatelens.operators.ranking import exact_median
from estatelens.plans.sqlbase import CLEAN_TABLES, round2

# Metro-distance bands (upper edge in km, inclusive); en dash in the labels.
METRO_BUCKETS = [("0–1 km", 1.0), ("1–3 km", 3.0), ("3–5 km", 5.0)]
METRO_BUCKET_TOP = "5+ km"
METRO_BANDS = [("0–0.5 km", 0.5), ("0.5–1 km", 1.0), ("1–2 km", 2.0), ("2–3 km", 3.0), ("3–5 km", 5.0)]
METRO_BAND_TOP = "5+ km"
# Price bands in lakh: below 5L is exclusive, the other upper edges inclusive,
# so 500000 and 1000000 both fall in the second band; plain hyphen in the labels.
PRICE_BUCKET_FIRST = ("Below 5L", 500000.0)
PRICE_BUCKETS = [("5L - 10L", 1000000.0), ("10L - 20L", 2000000.0)]
PRICE_BUCKET_TOP = "Above 20L"
# Price bands with upper-exclusive edges; en dash with spaces in the labels.
PRICE_BUCKETS_ORDERED = [("Below 600K", 600000.0), ("600K – 1.1M", 1100000.0),
                         ("1.1M – 1.55M", 1550000.0)]
PRICE_BUCKET_ORDERED_TOP = "Above 1.55M"


def listings_with_attributes(listings: DataFrame, attributes: DataFrame,
                             positive_area: bool = True) -> DataFrame:
    """Pairs of a listing row and an attribute row of the same listing_id."""
    lst = listings.where(F.col("sqft") > 0) if positive_area else listings
    return lst.join(attributes.drop("attribute_id"), "listing_id", "inner")


def _stats(count_name: str = "total_listings", round_price: bool = False,
           round_ppsf: bool = False) -> list[Column]:
    price = F.avg("price")
    ppsf = F.avg(price_per_sqft())
    return [
        F.count(F.lit(1)).alias(count_name),
        (round_half_up(price) if round_price else price).alias("avg_price"),
        (round_half_up(ppsf) if round_ppsf else ppsf).alias("avg_price_per_sqft"),
    ]


def avg_price_by_city(listings: DataFrame) -> DataFrame:
    """Mean list price per city."""
    return listings.groupBy("city").agg(F.avg("price").alias("avg_price"))


AVG_PRICE_BY_CITY_SQL = CLEAN_TABLES + """
SELECT city, avg(price) AS avg_price FROM l GROUP BY city
"""


def price_per_sqft_by_type(listings: DataFrame) -> DataFrame:
    """Mean of each listing's price per sqft per type, positive areas only, 2 decimals."""
    return (listings.where(F.col("sqft") > 0)
            .groupBy("property_type")
            .agg(round_half_up(F.avg(price_per_sqft())).alias("avg_price_per_sqft")))


PRICE_PER_SQFT_BY_TYPE_SQL = CLEAN_TABLES + f"""
SELECT property_type, {round2('avg(price / sqft)')} AS avg_price_per_sqft
FROM l WHERE sqft > 0 GROUP BY property_type
"""


def price_per_sqft_by_type_raw(listings: DataFrame) -> DataFrame:
    """Mean price per sqft per type over all listings; a zero area is skipped."""
    return listings.groupBy("property_type").agg(F.avg(price_per_sqft()).alias("avg_price_per_sqft"))


PRICE_PER_SQFT_BY_TYPE_RAW_SQL = CLEAN_TABLES + """
SELECT property_type, avg(price / nullif(sqft, 0)) AS avg_price_per_sqft FROM l GROUP BY property_type
"""


def price_by_furnishing(listings: DataFrame, attributes: DataFrame) -> DataFrame:
    """Count, mean price and mean price per sqft by furnishing status."""
    return (listings_with_attributes(listings, attributes)
            .groupBy("furnishing_status").agg(*_stats())
            .orderBy(F.col("avg_price_per_sqft").desc_nulls_last(), F.col("furnishing_status").asc_nulls_first()))


_PAIRS = "l JOIN p USING (listing_id) WHERE l.sqft > 0"

PRICE_BY_FURNISHING_SQL = CLEAN_TABLES + f"""
SELECT furnishing_status, count(*) AS total_listings, avg(price) AS avg_price,
       avg(price / sqft) AS avg_price_per_sqft
FROM {_PAIRS} GROUP BY furnishing_status
ORDER BY avg_price_per_sqft DESC NULLS LAST, furnishing_status NULLS FIRST
"""


def price_by_metro_bucket(listings: DataFrame, attributes: DataFrame) -> DataFrame:
    """The pricing measures in four metro-distance bands, with no area filter.

    Both means are rounded to 2 decimals; bands come in distance order.
    """
    bucket = band("metro_distance_km", METRO_BUCKETS, METRO_BUCKET_TOP)
    return (listings_with_attributes(listings, attributes, positive_area=False)
            .groupBy(bucket.alias("metro_distance_bucket"))
            .agg(*_stats("listings", round_price=True, round_ppsf=True),
                 F.min("metro_distance_km").alias("_order"))
            .orderBy(F.col("_order").asc_nulls_first(), "metro_distance_bucket")
            .drop("_order"))


def _band_sql(col: str, edges: list[tuple[str, float]], top: str, op: str = "<=") -> str:
    whens = " ".join(f"WHEN {col} {op} {upper!r} THEN '{label}'" for label, upper in edges)
    return f"CASE {whens} ELSE '{top}' END"


PRICE_BY_METRO_BUCKET_SQL = CLEAN_TABLES + f"""
SELECT {_band_sql('metro_distance_km', METRO_BUCKETS, METRO_BUCKET_TOP)} AS metro_distance_bucket,
       count(*) AS listings, {round2('avg(price)')} AS avg_price,
       {round2('avg(price / nullif(sqft, 0))')} AS avg_price_per_sqft
FROM l JOIN p USING (listing_id)
GROUP BY 1 ORDER BY min(metro_distance_km) NULLS FIRST, 1
"""


def price_by_metro_band(listings: DataFrame, attributes: DataFrame) -> DataFrame:
    """The pricing measures in six metro-distance bands, positive areas, unrounded."""
    bucket = band("metro_distance_km", METRO_BANDS, METRO_BAND_TOP)
    return (listings_with_attributes(listings, attributes)
            .groupBy(bucket.alias("metro_distance_band"))
            .agg(*_stats(), F.min("metro_distance_km").alias("_order"))
            .orderBy(F.col("_order").asc_nulls_first(), "metro_distance_band")
            .drop("_order"))


PRICE_BY_METRO_BAND_SQL = CLEAN_TABLES + f"""
SELECT {_band_sql('metro_distance_km', METRO_BANDS, METRO_BAND_TOP)} AS metro_distance_band,
       count(*) AS total_listings, avg(price) AS avg_price, avg(price / sqft) AS avg_price_per_sqft
FROM {_PAIRS}
GROUP BY 1 ORDER BY min(metro_distance_km) NULLS FIRST, 1
"""


def price_by_rented(listings: DataFrame, attributes: DataFrame) -> DataFrame:
    """The pricing measures for rented and vacant properties."""
    return listings_with_attributes(listings, attributes).groupBy("is_rented").agg(*_stats())


PRICE_BY_RENTED_SQL = CLEAN_TABLES + f"""
SELECT is_rented, count(*) AS total_listings, avg(price) AS avg_price,
       avg(price / sqft) AS avg_price_per_sqft
FROM {_PAIRS} GROUP BY is_rented
"""


def price_by_rooms(listings: DataFrame, attributes: DataFrame) -> DataFrame:
    """The pricing measures per (bedrooms, bathrooms)."""
    return (listings_with_attributes(listings, attributes)
            .groupBy("bedrooms", "bathrooms").agg(*_stats())
            .orderBy(F.col("bedrooms").asc_nulls_first(), F.col("bathrooms").asc_nulls_first()))


PRICE_BY_ROOMS_SQL = CLEAN_TABLES + f"""
SELECT bedrooms, bathrooms, count(*) AS total_listings, avg(price) AS avg_price,
       avg(price / sqft) AS avg_price_per_sqft
FROM {_PAIRS} GROUP BY bedrooms, bathrooms ORDER BY bedrooms NULLS FIRST, bathrooms NULLS FIRST
"""


def price_by_amenities(listings: DataFrame, attributes: DataFrame) -> DataFrame:
    """The pricing measures per parking and power-backup combination.

    Only the mean price is rounded. It uses list prices, not sale prices.
    """
    return (listings_with_attributes(listings, attributes)
            .groupBy("parking_available", "power_backup").agg(*_stats(round_price=True))
            .orderBy(F.col("avg_price_per_sqft").desc_nulls_last(),
                     F.col("parking_available").asc_nulls_first(), F.col("power_backup").asc_nulls_first()))


PRICE_BY_AMENITIES_SQL = CLEAN_TABLES + f"""
SELECT parking_available, power_backup, count(*) AS total_listings, {round2('avg(price)')} AS avg_price,
       avg(price / sqft) AS avg_price_per_sqft
FROM {_PAIRS} GROUP BY parking_available, power_backup
ORDER BY avg_price_per_sqft DESC NULLS LAST, parking_available NULLS FIRST, power_backup NULLS FIRST
"""


def price_by_year_built(listings: DataFrame, attributes: DataFrame) -> DataFrame:
    """The pricing measures per construction year as stored; only the mean price rounded."""
    return (listings_with_attributes(listings, attributes)
            .groupBy("year_built").agg(*_stats(round_price=True))
            .orderBy(F.col("avg_price_per_sqft").desc_nulls_last(), F.col("year_built").asc_nulls_first()))


PRICE_BY_YEAR_BUILT_SQL = CLEAN_TABLES + f"""
SELECT year_built, count(*) AS total_listings, {round2('avg(price)')} AS avg_price,
       avg(price / sqft) AS avg_price_per_sqft
FROM {_PAIRS} GROUP BY year_built ORDER BY avg_price_per_sqft DESC NULLS LAST, year_built NULLS FIRST
"""


def median_price_by_city(listings: DataFrame) -> DataFrame:
    """Exact median list price per city, 2 decimals.

    Missing prices are counted and rank first: with n rows, the rows at ranks
    floor((n+1)/2) and floor((n+2)/2) are averaged, skipping a null one. So
    NULL, 10, 20, 30 gives 15. Computed without sorting a city in one task.
    """
    med = exact_median(listings.select("city", "price"), ["city"], "price", count_nulls=True)
    return (med.select("city", round_half_up("median").alias("median_price"))
            .orderBy(F.col("median_price").desc_nulls_last(), F.col("city").asc_nulls_first()))


MEDIAN_PRICE_BY_CITY_SQL = CLEAN_TABLES + f"""
, sorted AS (SELECT city, list(price ORDER BY price NULLS FIRST) AS prices FROM l GROUP BY city)
SELECT city, {round2('list_avg([prices[(len(prices) + 1) // 2], prices[len(prices) // 2 + 1]])')} AS median_price
FROM sorted ORDER BY median_price DESC NULLS LAST, city NULLS FIRST
"""


def price_buckets(listings: DataFrame) -> DataFrame:
    """Listings per price band; null prices fall in the top band."""
    label, edge = PRICE_BUCKET_FIRST
    bucket = (F.when(F.col("price") < edge, label)
              .otherwise(band("price", PRICE_BUCKETS, PRICE_BUCKET_TOP)).alias("price_bucket"))
    return listings.groupBy(bucket).agg(F.count(F.lit(1)).alias("property_count"))


PRICE_BUCKETS_SQL = CLEAN_TABLES + f"""
SELECT CASE WHEN price < 500000 THEN 'Below 5L' WHEN price <= 1000000 THEN '5L - 10L'
            WHEN price <= 2000000 THEN '10L - 20L' ELSE 'Above 20L' END AS price_bucket,
       count(*) AS property_count
FROM l GROUP BY 1
"""


def _price_band_lower_exclusive(c: str) -> Column:
    # The first band is "below", so every edge is exclusive at the top.
    return band(c, PRICE_BUCKETS_ORDERED, PRICE_BUCKET_ORDERED_TOP, inclusive=False)


def price_buckets_ordered(listings: DataFrame) -> DataFrame:
    """Listings in four upper-exclusive price bands, in band order."""
    labels = [label for label, _ in PRICE_BUCKETS_ORDERED] + [PRICE_BUCKET_ORDERED_TOP]
    return (listings.groupBy(_price_band_lower_exclusive("price").alias("price_bucket"))
            .agg(F.count(F.lit(1)).alias("listings"))
            .orderBy(band_order("price_bucket", labels)))


PRICE_BUCKETS_ORDERED_SQL = CLEAN_TABLES + f"""
SELECT {_band_sql('price', PRICE_BUCKETS_ORDERED, PRICE_BUCKET_ORDERED_TOP, '<')} AS price_bucket,
       count(*) AS listings
FROM l GROUP BY 1
ORDER BY CASE price_bucket WHEN 'Below 600K' THEN 0 WHEN '600K – 1.1M' THEN 1
                           WHEN '1.1M – 1.55M' THEN 2 ELSE 3 END
"""
