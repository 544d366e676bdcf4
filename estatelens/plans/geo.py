"""Location queries over unsold listings: nearest comparables and territories.

Points are listings with no sale row, a city, and real coordinates (not null,
not NaN, not both zero).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.kmeans import kmeans_by_group
from estatelens.operators.knn import k_nearest, k_nearest_of
from estatelens.plans.sales import unsold_rows
from estatelens.plans.sqlbase import CLEAN_TABLES


def unsold_points(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Distinct (listing_id, city, latitude, longitude) of unsold, well-placed listings."""
    rows = unsold_rows(listings.select("listing_id", "city", "latitude", "longitude"), sales)
    return (rows.where(F.col("city").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                       & ~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
            .distinct())


def nearest_unsold_listings(listings: DataFrame, sales: DataFrame, k: int = 5) -> DataFrame:
    """For each unsold point, its k nearest unsold points of the same city.

    Ordered by great-circle distance, then neighbour id; exact, without comparing
    all pairs of a city.
    """
    pts = unsold_points(listings, sales).select(
        F.col("listing_id").alias("id"), "city", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    nn = k_nearest(pts, "city", k)
    return nn.select(F.col("id").alias("listing_id"), F.col("rank").cast("long").alias("rank"),
                     "neighbor_id", "distance_km")


NEAREST_UNSOLD_LISTINGS_SQL = CLEAN_TABLES + """
, pts AS (SELECT DISTINCT listing_id, city, latitude, longitude FROM l
          WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.listing_id = l.listing_id)
            AND city IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
            AND NOT (latitude = 0 AND longitude = 0)),
pairs AS (
  SELECT a.listing_id, a.latitude AS alat, a.longitude AS alon, b.listing_id AS neighbor_id,
         2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
  FROM pts a JOIN pts b ON a.city = b.city AND a.listing_id <> b.listing_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY listing_id, alat, alon
                                        ORDER BY distance_km, neighbor_id) AS rank FROM pairs)
SELECT listing_id, rank, neighbor_id, distance_km FROM ranked WHERE rank <= 5
"""


def comparable_sales_estimate(listings: DataFrame, sales: DataFrame, k: int = 5) -> DataFrame:
    """Estimate each unsold home from the ``k`` nearest sold homes of its city and type.

    The estimate is the home's area times the median price per square foot of these sales.
    Homes are distinct rows with a city, a type, a positive area and real coordinates; a home
    sold at several prices gives several comparables. Homes without comparables have none,
    and a null distance and estimate."""
    columns = ["listing_id", "city", "property_type", "sqft", "latitude", "longitude"]
    homes = (listings.select(*columns).dropna().where("sqft > 0 AND NOT (latitude = 0 AND longitude = 0)").distinct()
             .select("listing_id", F.struct("city", "property_type").alias("market"), "sqft", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")))
    unsold = homes.join(sales.select("listing_id").distinct(), "listing_id", "left_anti")
    sold = (homes.join(sales.where("sale_price > 0").select("listing_id", "sale_price").distinct(), "listing_id")
            .withColumn("sale", F.struct("listing_id", "sale_price", "sqft")))
    found = (k_nearest_of(unsold, sold, "market", k, "sale")
             .withColumns({"comparables": F.size("near"), "rates": F.sort_array(F.transform(
                 "near", lambda n: n["site"]["sale_price"] / n["site"]["sqft"]))}))
    # The middle one, or the mean of the middle two; null without any.
    median = (F.get("rates", F.floor((F.col("comparables") - 1) / 2).cast("int")) + F.get("rates", F.floor(F.col("comparables") / 2).cast("int"))) / 2
    return found.select("listing_id", F.col("comparables").cast("long").alias("comparables"),
                        F.get("near", F.col("comparables") - 1)["distance_km"].alias("farthest_km"), (F.col("sqft") * median).alias("estimated_price"))


COMPARABLE_SALES_ESTIMATE_SQL = CLEAN_TABLES + """
, h AS (SELECT DISTINCT listing_id, city, property_type, sqft, latitude, longitude FROM l
        WHERE city IS NOT NULL AND property_type IS NOT NULL AND sqft > 0 AND latitude IS NOT NULL AND longitude IS NOT NULL
          AND NOT (latitude = 0 AND longitude = 0)),
sold AS (SELECT DISTINCT h.*, sale_price FROM h JOIN s USING (listing_id) WHERE sale_price > 0),
unsold AS (SELECT row_number() OVER () AS id, * FROM h WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.listing_id = h.listing_id)),
pairs AS (
  SELECT u.id, c.listing_id, c.sale_price, c.sqft,
         2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(c.latitude - u.latitude) / 2), 2)
           + cos(radians(u.latitude)) * cos(radians(c.latitude)) * pow(sin(radians(c.longitude - u.longitude) / 2), 2)))) AS km
  FROM unsold u JOIN sold c USING (city, property_type)),
near AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY id ORDER BY km, listing_id, sale_price, sqft) <= 5)
SELECT any_value(u.listing_id) AS listing_id, count(near.id) AS comparables, max(km) AS farthest_km,
       any_value(u.sqft) * median(sale_price / near.sqft) AS estimated_price
FROM unsold u LEFT JOIN near USING (id) GROUP BY id
"""


def listing_location_clusters(listings: DataFrame, sales: DataFrame, k: int = 5,
                              iterations: int = 15) -> tuple[DataFrame, DataFrame]:
    """Group unsold locations into up to k territories per city by k-means.

    Returns (one row per unsold point with its cluster and centre, centres).
    """
    pts = unsold_points(listings, sales).select(
        "listing_id", "city", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    assigned, centres = kmeans_by_group(pts, "city", k, iterations)
    with_centre = assigned.join(centres.drop("points"), ["city", "cluster"])
    return (with_centre.select("city", "listing_id", F.col("lat").alias("latitude"),
                               F.col("lon").alias("longitude"), "cluster", "center_lat", "center_lon"),
            centres)
