"""Nearest comparables against brute force, and k-means territories."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from estatelens import jobs
from estatelens.functions import haversine_km
from estatelens.operators import knn
from estatelens.operators.kmeans import kmeans_by_group
from estatelens.operators.knn import _cell_sizes, k_nearest
from estatelens.plans import geo
from tests.compare import assert_same_rows, duckdb_rows


def test_nearest_matches_brute_force(spark, odd_dir):
    df = jobs.nearest_unsold_listings(spark, odd_dir)
    cols, expected = duckdb_rows(odd_dir, geo.NEAREST_UNSOLD_LISTINGS_SQL)
    assert df.columns == cols
    assert_same_rows(df.collect(), expected)


def test_knn_duplicates_sparse_and_lonely_points(spark):
    # Made-up points: a stack of five at one spot, a far outlier, a lone city.
    rows = [(f"P{i}", "c", 10.0, 20.0) for i in range(5)]
    rows += [("Q1", "c", 10.001, 20.0), ("Far", "c", 40.0, -70.0), ("Solo", "d", 1.0, 1.0)]
    pts = spark.createDataFrame(rows, "id string, city string, lat double, lon double")
    got = {}
    for r in k_nearest(pts, "city", 5).collect():
        got.setdefault(r.id, []).append((r.rank, r.neighbor_id, r.distance_km))
    assert [n for _, n, _ in sorted(got["P0"])] == ["P1", "P2", "P3", "P4", "Q1"]
    assert [n for _, n, _ in sorted(got["Far"])] == ["Q1", "P0", "P1", "P2", "P3"]
    assert "Solo" not in got
    assert math.isclose(sorted(got["Q1"])[0][2], 0.1111949, rel_tol=1e-4)


def test_far_points_dont_widen_the_cells(spark):
    # Made-up points: a dense town, and one wrong coordinate far away.
    town = [(f"P{i}", "c", 10 + (i * 37 % 101) / 5000, 20 + (i * 53 % 103) / 5000) for i in range(3000)]
    pts = spark.createDataFrame([*town, ("Far", "c", -60.0, 150.0)], "id string, city string, lat double, lon double")
    size = _cell_sizes(pts.withColumn("ids", F.array("id")), "city", 0.5).first()
    assert size["_c0"] < 0.001
    assert size["_extent"] > 100


@pytest.mark.parametrize("middle", [20.0, 180.0])
def test_tiles_lose_no_neighbour(spark, monkeypatch, middle):
    monkeypatch.setattr(knn, "FEW_PAIRS", 0)
    # Made-up points: a dense town, a sparse area around it, which may cross the antimeridian, and an id at many places.
    town = [(f"P{i % 480:03}", "c", 10 + (i * 37 % 101) / 5000, 20 + (i * 53 % 103) / 5000) for i in range(500)]
    around = [(f"Q{i:03}", "c", 5 + (i * 37 % 101) / 10, 15 + (i * 53 % 103) / 10) for i in range(100)]
    rows = [(i, c, lat, (lon - 20 + middle + 180) % 360 - 180) for i, c, lat, lon in town + around]
    points = spark.createDataFrame(rows, "id string, city string, lat double, lon double")
    found = k_nearest(points, "city", 5).groupBy("id", "lat", "lon").agg(F.sort_array(F.collect_list(F.struct("rank", "distance_km"))).alias("near"))
    pairs = (points.alias("a").join(points.alias("b"), F.expr("a.id != b.id"))
             .groupBy("a.id", "a.lat", "a.lon").agg(F.slice(F.sort_array(F.collect_list(haversine_km("a.lat", "a.lon", "b.lat", "b.lon"))), 1, 5).alias("near")))
    expected = {tuple(r)[:3]: r.near for r in pairs.collect()}
    got = {tuple(r)[:3]: [n.distance_km for n in r.near] for r in found.collect()}
    assert got.keys() == expected.keys()
    assert all(got[key] == pytest.approx(expected[key], abs=1e-9) for key in expected)


def test_points_leave_the_edges_of_tiles_behind_when_shuffled(spark, monkeypatch, capsys):
    monkeypatch.setattr(knn, "FEW_PAIRS", 0)
    kept = knn.written

    def shown(df):
        df.explain(mode="formatted")
        return kept(df)

    monkeypatch.setattr(knn, "written", shown)
    # Made-up points: a town dense enough for several bands and tiles.
    town = [(f"P{i}", "c", 10 + (i * 37 % 101) / 5000, 20 + (i * 53 % 103) / 5000) for i in range(500)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert k_nearest(spark.createDataFrame(town, "id string, city string, lat double, lon double"), "city", 5).count() == 2500
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    shuffles = [s for s in capsys.readouterr().out.split("\n\n") if ") Exchange" in s and "_tile" in s]
    assert shuffles
    assert not any("_lats" in s or "_lons" in s for s in shuffles)


def test_dense_towns_are_cut_into_short_lists(spark):
    # Made-up latitudes: 3,000 of a town within a hundredth of a degree, and 100 spread over ten degrees.
    places = spark.createDataFrame([(10 + i / 300_000,) for i in range(3000)] + [(5 + i / 10,) for i in range(100)], "lat double")
    edges = places.agg(knn._edges("lat", F.count("lat") / 31).alias("edges"))
    sizes = [r["count"] for r in places.crossJoin(edges).groupBy(knn._part("edges", F.col("lat"))).count().collect()]
    assert sum(sizes) == 3100
    assert max(sizes) <= 45


def test_kmeans_separates_obvious_groups(spark):
    rows = [("a", 10.0 + i * 1e-3, 20.0) for i in range(20)] + [("a", 30.0 + i * 1e-3, 50.0) for i in range(20)]
    pts = spark.createDataFrame([(f"L{i}", c, lat, lon) for i, (c, lat, lon) in enumerate(rows)],
                                "listing_id string, city string, lat double, lon double")
    assigned, centres = kmeans_by_group(pts, "city", k=2)
    labels = {r.listing_id: r.cluster for r in assigned.collect()}
    assert len({labels[f"L{i}"] for i in range(20)}) == 1
    assert len({labels[f"L{i}"] for i in range(20, 40)}) == 1
    assert labels["L0"] != labels["L20"]
    assert sorted(r.points for r in centres.collect()) == [20, 20]


def test_clusters_cover_every_unsold_point(spark, sf_dir):
    from estatelens.sources import open_tables
    t = open_tables(spark, sf_dir)
    points = geo.unsold_points(t.listings, t.home_sales)
    got = jobs.listing_location_clusters(spark, sf_dir)
    assert got.count() == points.count()
    assert got.where(F.col("cluster").isNull()).count() == 0


@pytest.mark.parametrize("few_pairs", [100, knn.FEW_PAIRS])
def test_estimates_from_comparables_match_all_pairs(spark, sf_dir, odd_dir, monkeypatch, few_pairs):
    monkeypatch.setattr(knn, "FEW_PAIRS", few_pairs)  # also search level by level
    for tables_dir in (odd_dir, sf_dir) if few_pairs > 100 else (odd_dir,):
        found = jobs.comparable_sales_estimate(spark, tables_dir)
        columns, expected = duckdb_rows(tables_dir, geo.COMPARABLE_SALES_ESTIMATE_SQL)
        assert found.columns == columns
        assert_same_rows(found.collect(), expected)


def test_comparables_at_one_place_go_by_id_and_price(spark):
    listings = spark.createDataFrame(
        [("U", "C", "House", 100.0, 10.0, 20.0), ("V", "C", "Villa", 100.0, 10.0, 20.0)]
        + [(f"S{i}", "C", "House", 10.0, 10.0, 20.0 + (i == 0)) for i in range(7)],
        "listing_id string, city string, property_type string, sqft double, latitude double, longitude double")
    sales = spark.createDataFrame([(f"S{i}", 100.0 * i + 10) for i in range(7)] + [("S1", 20.0), ("S1", 20.0)], "listing_id string, sale_price double")
    found = {r.listing_id: tuple(r)[1:] for r in geo.comparable_sales_estimate(listings, sales).collect()}
    # S1 at 20 and 110, then S2, S3 and S4.
    assert found == {"U": (5, 0.0, 100 * 21.0), "V": (0, None, None)}
