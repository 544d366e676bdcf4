"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.lineage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (``a``, ``b``), the smallest node it is linked with
    by any path: ``node`` and ``component``, the latter below ``node`` or equal to it.

    Large and small stars alternate: each node's larger, then its smaller neighbours
    are hung on the smallest one. Every round writes its links to the checkpoint
    folder; the number of rounds grows with the logarithm of the longest path.
    """
    tree = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        found = tree.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == before:
            break
        before = found
        tree = cut_lineage(_small_star(_large_star(tree)))
    roots = tree.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return tree.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _large_star(tree: DataFrame) -> DataFrame:
    both = tree.unionByName(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(tree: DataFrame) -> DataFrame:
    least = tree.groupBy("a").agg(F.min("b").alias("m"))
    moved = tree.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
