"""Exact order statistics per group, distributed.

A window ``partitionBy(group).orderBy(value)`` sorts each group inside one
task, so one hot group (a city holding a third of all rows) would land on a
single executor. Instead:

1. count rows per (group, value): partial aggregation before the shuffle;
2. range-partition those counts on (group, value), so a large group spans
   many partitions, and checkpoint them so partition numbers are stable
   when a task is retried;
3. take a running count inside each (partition, group) slice, which is
   bounded by the partition size;
4. add each slice's offset: a running sum over the per-slice totals, of
   which there are at most (partitions + groups).

The result has, for every distinct value of every group, how many rows rank
before it and the group size, from which any rank can be read off exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.operators.lineage import cut_lineage

_PART = "_range_part"


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def value_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str,
                value_nulls_first: bool = True) -> DataFrame:
    """Distinct (group, value) with ``cnt``, ``before`` (rows ranked lower) and ``n``.

    Values sort ascending; null values rank first unless ``value_nulls_first``
    is False. Null group keys form their own group.
    """
    group_cols = list(group_cols)
    vorder = F.col(value_col).asc_nulls_first() if value_nulls_first else F.col(value_col).asc_nulls_last()
    counts = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("cnt"))
    ranged = (counts
              .repartitionByRange(*[F.col(g).asc_nulls_first() for g in group_cols], vorder)
              .withColumn(_PART, F.spark_partition_id())
              .transform(cut_lineage))
    slice_w = (Window.partitionBy(_PART, *group_cols).orderBy(vorder)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranged = ranged.withColumn("_cum", F.sum("cnt").over(slice_w))
    totals = ranged.groupBy(_PART, *group_cols).agg(F.sum("cnt").alias("_slice"))
    offset_w = (Window.partitionBy(*group_cols).orderBy(_PART)
                .rowsBetween(Window.unboundedPreceding, -1))
    totals = (totals
              .withColumn("_offset", F.coalesce(F.sum("_slice").over(offset_w), F.lit(0)))
              .withColumn("n", F.sum("_slice").over(Window.partitionBy(*group_cols))))
    t = totals.alias("t")
    r = ranged.alias("r")
    joined = r.join(t, _null_safe_on(r, t, [_PART, *group_cols]), "inner")
    return joined.select(
        *[F.col(f"r.{g}").alias(g) for g in group_cols],
        F.col(f"r.{value_col}").alias(value_col),
        F.col("r.cnt").alias("cnt"),
        (F.col("t._offset") + F.col("r._cum") - F.col("r.cnt")).alias("before"),
        F.col("t.n").alias("n"),
    )


def values_at_ranks(ranked: DataFrame, group_cols: Sequence[str], value_col: str,
                    ranks: Mapping[str, Column]) -> DataFrame:
    """Per group, the value at each 1-based rank in ``ranks`` (name -> f(n)).

    Each rank expression may use the column ``n`` (group size). Output: the
    group columns, ``n``, and one column per rank name.
    """
    hits = {name: (F.col("before") < r) & (r <= F.col("before") + F.col("cnt"))
            for name, r in ranks.items()}
    any_hit = None
    for h in hits.values():
        any_hit = h if any_hit is None else any_hit | h
    picked = ranked.where(any_hit)
    aggs = [F.max(F.when(h, F.col(value_col))).alias(name) for name, h in hits.items()]
    return picked.groupBy(*group_cols).agg(F.max("n").alias("n"), *aggs)


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str,
                 count_nulls: bool = False) -> DataFrame:
    """Median per group: the mean of the one or two middle values.

    With ``count_nulls`` null values take the lowest ranks and a null middle
    value is skipped in the mean (null if both middles are null); otherwise
    nulls are dropped first. Output: group columns, ``n``, ``median``.
    """
    src = df if count_nulls else df.where(F.col(value_col).isNotNull())
    ranked = value_ranks(src, group_cols, value_col, value_nulls_first=True)
    n = F.col("n")
    mids = values_at_ranks(ranked, group_cols, value_col, {
        "_lo": F.floor((n + 1) / 2), "_hi": F.floor((n + 2) / 2)})
    lo, hi = F.col("_lo"), F.col("_hi")
    median = F.when(lo.isNotNull() & hi.isNotNull(), (lo + hi) / 2).otherwise(F.coalesce(lo, hi))
    return mids.select(*group_cols, "n", median.alias("median"))


def nearest_rank_percentiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                             percents: Mapping[str, float]) -> DataFrame:
    """Nearest-rank percentiles of the non-null values per group.

    ``percents`` maps an output name to a whole K; the value at position
    ceil(K/100 * n).
    Groups with no non-null value are absent. Output: group columns, ``n``, names.
    """
    src = df.where(F.col(value_col).isNotNull())
    ranked = value_ranks(src, group_cols, value_col)
    n = F.col("n")
    # ceil(K * n / 100) in exact integer arithmetic
    ranks = {name: F.greatest(F.lit(1), F.floor((F.lit(int(k)) * n + 99) / 100))
             for name, k in percents.items()}
    return values_at_ranks(ranked, group_cols, value_col, ranks)
