"""Exact k nearest neighbours per group, looked up in small lists of places.

Sites at identical coordinates form one place, which keeps those k that come first. The
places of a group (a city) are cut into bands of latitude and each band into tiles by
longitude, at quantiles, so that a tile lists about as many places in a dense town as in
a sparse area. A point first looks at the list of its own tile. No site farther away than
the k-th found there can matter, so it is final if everything within that distance lies in
the tile; else the point looks at the other tiles that this distance reaches.

Candidates are ranked within the row of their point. What is shuffled is a row for each
point and tile, with at most k neighbours, and never the pairs that were compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.columns import EARTH_RADIUS_KM, haversine_km
from estatelens.operators.lineage import cut_lineage, written

#: Bands of a group and tiles of a band, at most.
MOST_CUTS = 500
#: Groups are left whole if comparing all their places with each other makes no more pairs.
FEW_PAIRS = 5_000_000
#: Edges of tiles are broadcast up to this many.
FEW_EDGES = 1_000_000


def _typical_extent(coordinate: str) -> Column:
    """How far a group would reach if its sites lay everywhere as close as they mostly do.

    Twentieths of the sites span gaps; a far-off site or an empty stretch between two
    towns widens one of them and leaves the lower quartile as it is."""
    marks = F.percentile_approx(coordinate, [i / 20 for i in range(21)], 1000)
    gaps = F.transform(F.sequence(F.lit(0), F.lit(19)), lambda i: F.get(marks, i + 1) - F.get(marks, i))
    return 20 * F.get(F.array_sort(gaps), F.lit(5))


def _edges(coordinate: str, cuts: Column) -> Column:
    """Values of ``coordinate`` that cut its rows into about ``cuts`` parts of the same size."""
    marks = F.percentile_approx(coordinate, [i / MOST_CUTS for i in range(1, MOST_CUTS)], 10_000)
    cuts = F.least(F.ceil(cuts), F.lit(MOST_CUTS)).cast("int")
    steps = F.filter(F.sequence(F.lit(0), cuts - 1), lambda i: i > 0)
    return F.array_distinct(F.transform(steps, lambda i: F.get(marks, (i * MOST_CUTS / cuts).cast("int") - 1)))


def _part(edges: str, value: Column) -> Column:
    """Which part ``value`` lies in; an edge belongs to the part above it."""
    return F.size(F.filter(edges, lambda edge: edge <= value))


def _bounds(edges: str, part: str) -> Column:
    """The edges below and above a part; null where it has none."""
    return F.struct(F.get(edges, F.col(part) - 1).alias("low"), F.get(edges, F.col(part)).alias("high"))


def _within(bounds: str, value: Column, reach: Column) -> Column:
    """Whether everything within ``reach`` of ``value`` lies in the part with these ``bounds``."""
    low, high = F.col(bounds)["low"], F.col(bounds)["high"]
    return F.col(bounds).isNotNull() & (low.isNull() | (low <= value - reach)) & (high.isNull() | (value + reach < high))


def _cell_sizes(sites: DataFrame, group: str, sites_per_cell: float) -> DataFrame:
    """Per group, the width of a square cell that has so many sites (``_c0``) and of the whole group
    (``_extent``), in degrees, its number of sites, and the edges of bands about as wide as a cell."""
    dlat, dlon = (F.greatest(_typical_extent(c), F.lit(1e-4)) for c in ("lat", "lon"))
    count = F.count(F.lit(1))
    base_cell = F.greatest(F.lit(1e-4), F.sqrt(dlat * dlon / F.greatest(count / sites_per_cell, F.lit(1.0))))
    return sites.groupBy(group).agg(
        base_cell.alias("_c0"), F.greatest(F.max("lat") - F.min("lat"), F.max("lon") - F.min("lon")).alias("_extent"),
        count.alias("_sites"), _edges("lat", dlat / base_cell).alias("_lats"))


def _small(edges: DataFrame, column: str) -> DataFrame:
    """Marks a table of edges to be broadcast, unless it is large."""
    return F.broadcast(edges) if (edges.agg(F.sum(F.size(column) + 1)).first()[0] or 0) <= FEW_EDGES else edges


def _longitude(c: str = "lon") -> Column:
    return F.pmod(F.col(c) + 180, F.lit(360.0)) - 180


def _reach(km: Column) -> tuple[Column, Column]:
    """How many degrees of latitude and longitude the places within ``km`` of a point can differ from it.

    Near a pole or the antimeridian any longitude may be within reach."""
    angle, lat = km / EARTH_RADIUS_KM, F.radians(F.abs("lat"))
    slack = 1e-9  # far above rounding errors, and a tenth of a millimetre
    across = F.degrees(F.asin(F.sin(angle) / F.cos(lat))) * (1 + slack) + slack
    inside = (angle + lat < math.pi / 2 - slack) & (F.abs(_longitude()) + across < 180)
    return F.degrees(angle) * (1 + slack) + slack, F.when(inside, across).otherwise(F.lit(math.inf))


def _closest(k: int, own: str | None, listed: Column) -> Column:
    """The k nearest sites among the places ``listed`` in the row, by distance, then by site."""
    def at(place: Column) -> Column:
        found = place["found"] if own is None else F.array_remove(place["found"], F.col(own))
        return F.struct(haversine_km("lat", "lon", place["lat"], place["lon"]).alias("distance_km"), found.alias("found"))
    places = F.filter(F.transform(listed, at), lambda place: F.size(place["found"]) > 0)
    # A place comes before another one at the same distance if its first site does, so k places are enough.
    sites = F.transform(F.slice(F.sort_array(places), 1, k), lambda place: F.transform(
        place["found"], lambda site: F.struct(place["distance_km"].alias("distance_km"), site.alias("site"))))
    return F.slice(F.sort_array(F.flatten(sites)), 1, k)


def k_nearest_of(points: DataFrame, sites: DataFrame, group: str, k: int, site: str, own: str | None = None,
                 sites_per_tile: int = 32) -> DataFrame:
    """For each of ``points`` (``group``, ``lat``, ``lon`` and any other columns), the k nearest ``sites`` of its group.

    ``sites`` have ``group``, ``lat``, ``lon`` and the column ``site``, by which equal distances go. Sites equal
    to the point's column ``own`` are left out. Returns the points with ``near``, an array of up to k
    (``distance_km``, ``site``), nearest first.
    """
    held = k if own is None else k + 1
    first = Window.partitionBy(group, "lat", "lon").orderBy(site)
    places = (sites.select(group, "lat", "lon", site).withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= held)
              .groupBy(group, "lat", "lon").agg(F.sort_array(F.collect_list(site)).alias("found")).transform(written))
    cells = _cell_sizes(places, group, sites_per_tile).transform(cut_lineage)
    if (cells.agg(F.sum(F.col("_sites") * F.col("_sites"))).first()[0] or 0) <= FEW_PAIRS:
        cells, sites_per_tile = cells.withColumn("_lats", F.array().cast("array<double>")), math.inf
    bands = _small(cells.select(group, "_lats"), "_lats")
    banded = places.join(bands, group).withColumn("_band", _part("_lats", F.col("lat"))).drop("_lats")
    tiles = _small(banded.select(group, "_band", _longitude().alias("_lon")).groupBy(group, "_band")
                   .agg(_edges("_lon", F.count(F.lit(1)) / F.lit(sites_per_tile)).alias("_lons")).transform(cut_lineage), "_lons")
    lists = (banded.join(tiles, [group, "_band"]).withColumn("_tile", _part("_lons", _longitude()))
             .groupBy(group, "_band", "_tile").agg(F.collect_list(F.struct("lat", "lon", "found")).alias("_places"))
             .join(bands, group).join(tiles, [group, "_band"])
             .select(group, "_band", "_tile", "_places", _bounds("_lats", "_band").alias("_lat_bounds"), _bounds("_lons", "_tile").alias("_lon_bounds"))
             .transform(cut_lineage))

    # What lies within the k-th distance found in the point's own tile, or anywhere if it has fewer sites.
    north, east = _reach(F.when(F.size("near") == k, F.element_at("near", -1)["distance_km"]).otherwise(F.lit(math.inf)))
    looked = (points.join(bands, group, "left").withColumn("_band", _part("_lats", F.col("lat")))
              .join(tiles, [group, "_band"], "left").withColumn("_tile", _part("_lons", _longitude()))
              # The edges stay behind: there are more of them the more sites a group has, and each point would carry them all.
              .select(*points.columns, "_band", "_tile", F.col("_lats").isNull().alias("_alone"))
              .join(lists, [group, "_band", "_tile"], "left").withColumn("near", _closest(k, own, F.coalesce("_places", F.array())))
              .withColumns({"_north": north, "_east": east})
              .withColumn("_final", F.col("_alone") | F.coalesce(
                  _within("_lat_bounds", F.col("lat"), F.col("_north")) & _within("_lon_bounds", _longitude(), F.col("_east")), F.lit(False)))
              .select(F.monotonically_increasing_id().alias("_id"), F.struct(*points.columns).alias("_point"), "near", "_band", "_tile",
                      "_north", "_east", "_final")
              .transform(written))
    still = looked.where("NOT _final")
    others = (still.select("_id", "_point.*", F.col("_band").alias("_own_band"), F.col("_tile").alias("_own_tile"), "_north", "_east",
                           F.element_at("near", -1)["distance_km"].alias("_kth"), F.size("near").alias("_found"))
              .join(bands, group)
              .withColumn("_band", F.explode(F.sequence(_part("_lats", F.col("lat") - F.col("_north")), _part("_lats", F.col("lat") + F.col("_north")))))
              .join(tiles, [group, "_band"])
              .withColumn("_tile", F.explode(F.sequence(_part("_lons", _longitude() - F.col("_east")), _part("_lons", _longitude() + F.col("_east")))))
              .where("_band != _own_band OR _tile != _own_tile")
              .join(lists, [group, "_band", "_tile"])
              .select("_id", F.filter(_closest(k, own, F.filter("_places", lambda place: F.abs(place["lat"] - F.col("lat")) <= F.col("_north"))),
                                      lambda n: (F.col("_found") < k) | (n["distance_km"] <= F.col("_kth"))).alias("near")))
    merged = (still.select("_id", "_point", "near").unionByName(others, allowMissingColumns=True).groupBy("_id")
              .agg(F.first("_point", ignorenulls=True).alias("_point"), F.flatten(F.collect_list("near")).alias("near"))
              .select("_point", F.slice(F.sort_array("near"), 1, k).alias("near")))
    return looked.where("_final").select("_point", "near").unionByName(merged).select("_point.*", "near")


def k_nearest(points: DataFrame, group: str, k: int = 5) -> DataFrame:
    """For each point (``id``, ``group``, ``lat``, ``lon``), its k nearest other
    points of the same group with a different id, by great-circle distance then
    neighbour id. Output: group, id, lat, lon, rank, neighbor_id, distance_km.
    """
    points = points.select("id", group, "lat", "lon").distinct().transform(written)
    near = k_nearest_of(points, points, group, k, "id", own="id")
    return (near.select(group, "id", "lat", "lon", F.posexplode("near").alias("rank", "_near"))
            .select(group, "id", "lat", "lon", (F.col("rank") + 1).alias("rank"),
                    F.col("_near.site").alias("neighbor_id"), F.col("_near.distance_km").alias("distance_km")))
