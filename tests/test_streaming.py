"""Streaming jobs over small staged arrivals, including a restart."""

from __future__ import annotations

import datetime as dt
import os

from estatelens.schemas import HOME_SALES
from estatelens.sources import current_table
from estatelens.streaming import sales_stream as st


def _rows():
    ts = dt.datetime
    return [
        # first wave: a repeat pair, a NaN price, an undated sale
        ("L1", 100.0, dt.date(2020, 1, 5), 3.0, ts(2020, 1, 6, 10, 0, 0, 123456)),
        ("L1", 100.0, dt.date(2020, 1, 5), 3.0, ts(2020, 1, 6, 10, 0, 0, 123456)),
        ("L2", float("nan"), dt.date(2020, 1, 20), None, ts(2020, 1, 21)),
        ("L3", 50.0, None, 2.0, ts(2020, 1, 22)),
    ], [
        # second wave: a late record (sold in January, recorded in April) and a repeat of it
        ("L4", 70.0, dt.date(2020, 1, 2), 9.0, ts(2020, 4, 1)),
        ("L4", 70.0, dt.date(2020, 1, 2), 9.0, ts(2020, 4, 1)),
        ("L5", 80.0, dt.date(2020, 3, 30), 1.0, ts(2020, 4, 2)),
        # a repeat of a first-wave record that arrives again with the second wave
        ("L3", 50.0, None, 2.0, ts(2020, 1, 22)),
    ]


def test_ingest_and_totals_survive_restart(spark, scratch_dir):
    source = os.path.join(scratch_dir, "arrivals")
    first, second = _rows()
    paths = st.StreamPaths(os.path.join(scratch_dir, "ck_ingest"), os.path.join(scratch_dir, "sales"))
    late_paths = st.StreamPaths(os.path.join(scratch_dir, "ck_late_rows"), os.path.join(scratch_dir, "late"))
    root = os.path.join(scratch_dir, "tables")
    for wave in (first, second):
        spark.createDataFrame(wave, HOME_SALES).coalesce(1).write.mode("append").parquet(source)
        stream = st.arriving_sales(spark, source, files_per_trigger=10)
        distinct = st.distinct_sales(stream)
        queries = [
            st.ingest_sales(stream, paths),
            st.maintain_table(st.monthly_sales_totals(distinct), "t_monthly", root,
                              os.path.join(scratch_dir, "ck_monthly")),
            st.maintain_table(st.late_sales_totals(distinct), "t_late", root, os.path.join(scratch_dir, "ck_late")),
            st.append_rows(st.late_sales_rows(distinct), late_paths),
        ]
        for q in queries:
            q.awaitTermination()
    sales = spark.read.parquet(paths.output)
    assert sales.count() == 5
    got = {r.listing_id: r for r in sales.collect()}
    assert got["L2"].sale_price is None
    assert got["L1"].recorded_at == dt.datetime(2020, 1, 6, 10, 0, 0, 123456)
    monthly = {r.month: (r.sales, r.sale_value) for r in current_table(spark, "t_monthly").collect()}
    assert monthly == {dt.date(2020, 1, 1): (3, 170.0), dt.date(2020, 3, 1): (1, 80.0)}
    late = {r.month: (r.on_time_sales, r.late_sales) for r in current_table(spark, "t_late").collect()}
    assert late == {dt.date(2020, 1, 1): (2, 1), dt.date(2020, 3, 1): (1, 0)}
    assert [r.listing_id for r in spark.read.parquet(late_paths.output).collect()] == ["L4"]


def test_run_sales_streams_starts_everything(spark, scratch_dir):
    from estatelens.schemas import AGENTS, LISTINGS
    source = os.path.join(scratch_dir, "landing")
    first, second = _rows()
    spark.createDataFrame(first + second, HOME_SALES).coalesce(1).write.parquet(source)
    listings = spark.createDataFrame(
        [(f"L{i}", "C", "House", 1.0, 1.0, "A1", dt.date(2019, 1, 1), None, None) for i in range(1, 6)], LISTINGS)
    agents = spark.createDataFrame([("A1", "Ann", None, None, 2.0, 1, 4.0, 1, 3)], AGENTS)
    root = os.path.join(scratch_dir, "streams")
    for q in st.run_sales_streams(spark, source, root, listings, agents):
        q.awaitTermination()
    assert spark.read.parquet(os.path.join(root, "home_sales_stream")).count() == 5
    agent = current_table(spark, "stream_agent_revenue").collect()[0]
    assert (agent.sales, agent.revenue) == (5, 300.0)
    daily = st.read_totals(spark, "stream_daily_city_sales").collect()
    assert sum(r.sales for r in daily) == 4 and len(daily) == 4


def test_new_sale_a_month_out_of_order_is_kept_and_a_late_repeat_dropped(spark, scratch_dir):
    source = os.path.join(scratch_dir, "arrivals")
    paths = st.StreamPaths(os.path.join(scratch_dir, "ck"), os.path.join(scratch_dir, "sales"))

    def sale(listing, day):
        return (listing, 10.0, dt.date(2020, 1, 1), 1.0, dt.datetime(2020, 3, 31) - dt.timedelta(days=day))
    for wave in ([sale("L1", 40)], [sale("L2", 0)], [sale("L3", 35), sale("L1", 40)]):
        spark.createDataFrame(wave, HOME_SALES).coalesce(1).write.mode("append").parquet(source)
        stream = st.arriving_sales(spark, source)
        totals = st.maintain_table(st.monthly_sales_totals(st.distinct_sales(stream)), "t_out_of_order",
                                   os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "ck_totals"))
        for query in (st.ingest_sales(stream, paths), totals):
            query.awaitTermination()
    assert sorted(r.listing_id for r in spark.read.parquet(paths.output).collect()) == ["L1", "L2", "L3"]
    assert current_table(spark, "t_out_of_order").first().sales == 3
