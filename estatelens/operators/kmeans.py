"""k-means per group (Lloyd's iterations), all groups at once.

Coordinates are projected per group to a local plane (x = lon * cos(mean lat),
y = lat) where a mean is a sensible centre. Seeds are approximate quantiles
of the group's coordinates, so initialisation is one mergeable aggregation.

As in Spark ML's KMeans, the centres live on the driver between iterations:
they are at most groups x k rows, never data-sized. Each iteration ships them
as a small table, every point picks its nearest centre with array functions
(no points x centres explode), and the new centres are partial-aggregated
means, one job per iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.operators.lineage import cut_lineage

#: Up to this many centres are broadcast (a few MB); more are joined by a shuffle.
BROADCAST_CENTRES = 100_000


def _nearest(centres: Column) -> Column:
    dist = F.transform(centres, lambda c: F.struct(
        (F.pow(c["x"] - F.col("_x"), 2) + F.pow(c["y"] - F.col("_y"), 2)).alias("d2"),
        c["cluster"].alias("cluster")))
    return F.array_min(dist)["cluster"]


def _centre_table(spark, group_type: T.DataType, group: str, centres: dict) -> DataFrame:
    schema = T.StructType([T.StructField(group, group_type), T.StructField("cluster", T.IntegerType()),
                           T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
    rows = [(g, c, x, y) for (g, c), (x, y) in centres.items()]
    return spark.createDataFrame(rows, schema)


def _assign(pts: DataFrame, centre_df: DataFrame, group: str, centres: int) -> DataFrame:
    packed = centre_df.groupBy(group).agg(F.collect_list(F.struct("cluster", "x", "y")).alias("_centres"))
    packed = F.broadcast(packed) if centres <= BROADCAST_CENTRES else packed.hint("merge")
    return pts.join(packed, group).withColumn("cluster", _nearest(F.col("_centres"))).drop("_centres")


def kmeans_by_group(points: DataFrame, group: str, k: int = 5, iterations: int = 15,
                    tolerance_deg: float = 1e-5) -> tuple[DataFrame, DataFrame]:
    """Cluster (``lat``, ``lon``) points into up to ``k`` clusters per group.

    Returns (points with ``cluster``, centres: group, cluster, center_lat,
    center_lon, points). Stops early when no centre moves more than
    ``tolerance_deg``.
    """
    spark = points.sparkSession
    group_type = points.schema[group].dataType
    scale = points.groupBy(group).agg(F.cos(F.radians(F.avg("lat"))).alias("_cos"))
    pts = (points.join(scale, group)
           .withColumn("_x", F.col("lon") * F.col("_cos")).withColumn("_y", F.col("lat"))
           .transform(cut_lineage))
    probs = [(i + 0.5) / k for i in range(k)]
    seed_rows = (pts.groupBy(group)
                 .agg(F.percentile_approx("_x", probs, 1000).alias("qx"),
                      F.percentile_approx("_y", probs, 1000).alias("qy"),
                      F.count(F.lit(1)).alias("n"))
                 .collect())
    centres: dict = {}
    for r in seed_rows:
        seen = set()
        for i in range(min(k, r.n)):
            # pair the i-th x quantile with a shuffled y quantile to spread the seeds
            xy = (r.qx[i], r.qy[(2 * i + 1) % k])
            if xy not in seen:
                seen.add(xy)
                centres[(r[group], len(seen) - 1)] = xy
    for _ in range(iterations):
        assigned = _assign(pts, _centre_table(spark, group_type, group, centres), group, len(centres))
        means = assigned.groupBy(group, "cluster").agg(F.avg("_x").alias("x"), F.avg("_y").alias("y")).collect()
        shift = 0.0
        for r in means:
            key = (r[group], r.cluster)
            old = centres[key]
            shift = max(shift, abs(r.x - old[0]), abs(r.y - old[1]))
            centres[key] = (r.x, r.y)
        if shift <= tolerance_deg:
            break
    centre_df = _centre_table(spark, group_type, group, centres)
    assigned = _assign(pts, centre_df, group, len(centres)).drop("_x", "_y")
    sizes = assigned.groupBy(group, "cluster").agg(F.count(F.lit(1)).alias("points"))
    centre_rows = (centre_df.join(scale, group).join(sizes, [group, "cluster"], "left")
                   .select(group, "cluster", F.col("y").alias("center_lat"),
                           (F.col("x") / F.col("_cos")).alias("center_lon"),
                           F.coalesce("points", F.lit(0)).alias("points")))
    return assigned.drop("_cos"), centre_rows
