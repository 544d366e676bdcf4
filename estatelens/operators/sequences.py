"""Consecutive rows within a group, without sorting a whole group in one task.

``lag()`` over ``partitionBy(group).orderBy(...)`` puts a group in one task.
Instead the rows are range-partitioned on (group, order), checkpointed so a
retried task sees the same partitions, and paired with ``lag`` inside each
(partition, group) slice. The first row of a slice takes as predecessor the
last row of the same group in the nearest earlier partition that holds it,
found through the per-slice summaries, of which there are at most
(partitions + groups).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.operators.lineage import cut_lineage

_PART = "_seq_part"


def with_previous(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                  carry: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: the value on the previous
    row of the same group in ``order`` (null on a group's first row).

    ``order`` must make rows of a group distinct (a total order).
    """
    group_cols = list(group_cols)
    order = list(order)
    ranged = (df.repartitionByRange(*[F.col(g).asc_nulls_first() for g in group_cols], *order)
              .withColumn(_PART, F.spark_partition_id())
              .transform(cut_lineage))
    slice_w = Window.partitionBy(_PART, *group_cols).orderBy(*order)
    pos = F.row_number().over(slice_w)
    local = ranged.withColumn("_pos", pos)
    for c in carry:
        local = local.withColumn(prefix + c, F.lag(c).over(slice_w))
    # The last row of every slice, and the slice before it in the same group.
    packed = F.struct(*[F.col(c).alias(c) for c in carry])
    last = (local.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(_PART, *group_cols)))
            .where(F.col("_pos") == F.col("_n"))
            .select(_PART, *group_cols, packed.alias("_last")))
    chain = Window.partitionBy(*group_cols).orderBy(_PART)
    handoff = last.withColumn("_from_before", F.lag("_last").over(chain)).drop("_last")
    firsts = local.where(F.col("_pos") == 1)
    rest = local.where(F.col("_pos") > 1)
    h = handoff.alias("h")
    f = firsts.alias("f")
    cond = F.col(f"f.{_PART}") == F.col(f"h.{_PART}")
    for g in group_cols:
        cond = cond & F.col(f"f.{g}").eqNullSafe(F.col(f"h.{g}"))
    fixed = f.join(h, cond, "left").select(
        *[F.col(f"f.`{c}`") for c in local.columns if not c.startswith(prefix) or c[len(prefix):] not in carry],
        *[F.col(f"h._from_before.{c}").alias(prefix + c) for c in carry])
    out = rest.unionByName(fixed.select(*rest.columns))
    return out.drop(_PART, "_pos")
