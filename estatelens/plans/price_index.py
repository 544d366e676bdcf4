"""Repeat-sales house price index.

Each pair of consecutive distinct sales of one listing (both prices positive,
in different months) says ln(p2 / p1) = L(m2) - L(m1) + noise. The index
minimises the squared residuals with L = 0 in the earliest month of any pair.

The pairs are reduced on the cluster to their sufficient statistics, one row
per (first month, second month) with the pair count and the sum of log
returns; that table is bounded by the square of the number of months, not by
the data. Only it reaches the driver, where the small normal equations are
solved, as MLlib's normal-equation solver does.
"""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions import month_start
from estatelens.plans.reports import distinct_dated_sales
from estatelens.operators.sequences import with_previous


def repeat_sale_pairs(sales: DataFrame) -> DataFrame:
    """Consecutive distinct sales of a listing with positive prices in different months."""
    distinct = distinct_dated_sales(sales)
    order = [F.col("date_sold").asc(), F.col("sale_price").asc_nulls_first(),
             F.col("days_on_market").asc_nulls_first()]
    paired = with_previous(distinct, ["listing_id"], order, ["date_sold", "sale_price"])
    return (paired.where(F.col("prev_date_sold").isNotNull()
                         & (F.col("prev_sale_price") > 0) & (F.col("sale_price") > 0))
            .select(month_start("prev_date_sold").alias("m1"), month_start("date_sold").alias("m2"),
                    F.log(F.col("sale_price") / F.col("prev_sale_price")).alias("y"))
            .where(F.col("m1") != F.col("m2")))


def _solve(stats: list, spark) -> DataFrame:
    months = sorted({r.m1 for r in stats} | {r.m2 for r in stats})
    schema = "month date, pairs_used bigint, index double"
    if not months:
        return spark.createDataFrame([], schema)
    base = months[0]
    graph = defaultdict(set)
    used = defaultdict(int)
    for r in stats:
        graph[r.m1].add(r.m2)
        graph[r.m2].add(r.m1)
        used[r.m1] += r.n
        used[r.m2] += r.n
    seen, todo = {base}, deque([base])
    while todo:
        m = todo.popleft()
        for nxt in graph[m] - seen:
            seen.add(nxt)
            todo.append(nxt)
    free = [m for m in months if m in seen and m != base]
    pos = {m: i for i, m in enumerate(free)}
    a = np.zeros((len(free), len(free)))
    b = np.zeros(len(free))
    for r in stats:
        if r.m1 not in seen:
            continue
        i, j = pos.get(r.m1), pos.get(r.m2)
        # Row of the design matrix: +1 at m2, -1 at m1 (the base month is fixed at 0).
        if j is not None:
            a[j, j] += r.n
            b[j] += r.sy
        if i is not None:
            a[i, i] += r.n
            b[i] -= r.sy
        if i is not None and j is not None:
            a[i, j] -= r.n
            a[j, i] -= r.n
    level = np.linalg.solve(a, b) if free else np.zeros(0)
    rows = [(base, used[base], 100.0)] + [(m, used[m], float(100.0 * np.exp(level[pos[m]]))) for m in free]
    return spark.createDataFrame(rows, schema)


def repeat_sales_price_index(sales: DataFrame) -> DataFrame:
    """Monthly index = 100 * e^L(month), for months connected to the base month."""
    stats = (repeat_sale_pairs(sales).groupBy("m1", "m2")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("sy")).collect())
    return _solve(stats, sales.sparkSession).orderBy("month")
