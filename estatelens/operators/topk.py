"""Top-k per group with ties kept, without ranking a whole group in one task.

A plain ``rank().over(partitionBy(group))`` sorts each group inside one task.
Here the rows of a group are first spread over ``salts`` sub-groups by a hash
of their identity; each sub-group keeps its rows of local rank <= k. Every
row of global rank <= k survives (its local rank can only be smaller), and
so do all rows ranked above it, so ranking the survivors again per group
gives each its exact global rank. The second window sees at most about
k * salts rows per group (more only with ties at the cut).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, group_cols: Sequence[str], value_col: str, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows whose rank by ``value_col`` descending within their group is <= k.

    rank = 1 + number of rows of the group with a strictly larger value; rows
    with a null value are not ranked.
    """
    group_cols = list(group_cols)
    ranked = df.where(F.col(value_col).isNotNull())
    salt = F.spark_partition_id()
    local = Window.partitionBy(*group_cols, "_salt").orderBy(F.col(value_col).desc())
    candidates = (ranked.withColumn("_salt", salt)
                  .withColumn("_local", F.rank().over(local))
                  .where(F.col("_local") <= k)
                  .drop("_salt", "_local"))
    final = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc())
    return candidates.withColumn(rank_col, F.rank().over(final).cast("long")).where(F.col(rank_col) <= k)
