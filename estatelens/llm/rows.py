"""Row numbers and running totals that need no global sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.operators.lineage import cut_lineage

#: Slices that a group's rows are dealt over for a running total.
SLICES = 1024


def numbered(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Give each row its own number and write the rows to the checkpoint folder,
    so that a number stays with its row however often the result is read."""
    return cut_lineage(df.withColumn(name, F.monotonically_increasing_id()))


def running_start(df: DataFrame, group: str, value: str, order: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows that come before a row in its group.

    The order is that of ``order``, a 64-bit hash, with ties broken by
    ``row_id``. Its leading bits cut each group into ``SLICES`` slices that are
    summed apart, so a group with most of the rows is spread over many tasks.
    """
    cut = df.withColumns({"_order": order, "_slice": F.shiftrightunsigned(order, 64 - (SLICES - 1).bit_length())})
    before = (cut.groupBy(group, "_slice").agg(F.sum(value).alias("_total"))
              .withColumn("_before", F.sum("_total").over(
                  Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)))
              .drop("_total"))
    inside = Window.partitionBy(group, "_slice").orderBy("_order", "row_id").rowsBetween(Window.unboundedPreceding, -1)
    return (cut.withColumn("_inside", F.sum(value).over(inside))
            .join(before, [group, "_slice"])
            .withColumn(name, F.coalesce("_before", F.lit(0)) + F.coalesce("_inside", F.lit(0)))
            .drop("_order", "_slice", "_before", "_inside"))
