"""Keyed merges, listing upserts and the repeat-sales index."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelens import jobs
from estatelens.plans import maintenance as mt
from estatelens.plans import price_index as pi
from estatelens.schemas import HOME_SALES, LISTINGS
from estatelens.sources import open_tables
from estatelens.sources.partitions import replace_partitions
from tests.compare import assert_same_rows, duckdb_rows


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_merge_matches_reference_sql(spark, sf_dir, odd_dir):
    for tables_dir in (sf_dir, odd_dir):
        merged, _ = mt.merge_sales(None, open_tables(spark, tables_dir).home_sales)
        cols, expected = duckdb_rows(tables_dir, mt.MERGE_SALES_INCREMENT_SQL)
        assert merged.columns == cols
        assert_same_rows(merged.collect(), expected)


def test_merge_is_order_and_grouping_free(spark, odd_dir):
    sales = open_tables(spark, odd_dir).home_sales
    parts = sales.randomSplit([0.3, 0.3, 0.4], seed=7)
    whole, _ = mt.merge_sales(None, sales)
    step = None
    for part in reversed(parts):
        step, _ = mt.merge_sales(step, part)
    again, _ = mt.merge_sales(step, parts[1])
    assert _rows(whole) == _rows(step) == _rows(again)


def test_merge_tie_breaks(spark):
    t = dt.datetime(2021, 1, 1)
    rows = [("L1", 100.0, dt.date(2020, 1, 1), 5.0, t), ("L1", 120.0, dt.date(2020, 1, 1), None, t),
            ("L1", 90.0, dt.date(2020, 1, 1), 5.0, dt.datetime(2020, 12, 31)),
            ("L1", 1.0, None, 1.0, t)]
    merged, undated = mt.merge_sales(None, spark.createDataFrame(rows, HOME_SALES))
    assert [tuple(r) for r in merged.collect()] == [("L1", dt.date(2020, 1, 1), 120.0, None, t)]
    assert undated.count() == 1


def test_upsert_keeps_one_current_row(spark, odd_dir):
    lst = open_tables(spark, odd_dir).listings
    current = mt.upsert_listings(None, lst)
    assert current.count() == lst.select("listing_id").distinct().count()
    assert _rows(mt.upsert_listings(current, lst)) == _rows(current)
    rows = [("L1", "C", "House", 100.0, 10.0, "A", dt.date(2020, 1, 1), None, None),
            ("L1", "C", "House", 90.0, 10.0, "A", dt.date(2020, 1, 1), None, None),
            ("L1", "C", "House", 200.0, 10.0, "A", dt.date(2019, 1, 1), 1.0, 2.0)]
    got = mt.upsert_listings(None, spark.createDataFrame(rows, LISTINGS)).collect()
    assert got[0].price == 90.0


def test_price_index_matches_least_squares(spark, sf_dir):
    pairs = pi.repeat_sale_pairs(open_tables(spark, sf_dir).home_sales).collect()
    got = {r.month: r for r in jobs.repeat_sales_price_index(spark, sf_dir).collect()}
    months = sorted({p.m1 for p in pairs} | {p.m2 for p in pairs})
    base = months[0]
    assert got[base]["index"] == pytest.approx(100.0)
    free = [m for m in months if m != base and m in got]
    pos = {m: i for i, m in enumerate(free)}
    x = np.zeros((len(pairs), len(free)))
    y = np.zeros(len(pairs))
    for k, p in enumerate(pairs):
        if p.m1 not in got:
            continue
        if p.m2 in pos:
            x[k, pos[p.m2]] += 1
        if p.m1 in pos:
            x[k, pos[p.m1]] -= 1
        y[k] = p.y
    level, *_ = np.linalg.lstsq(x, y, rcond=None)
    for m in free:
        assert got[m]["index"] == pytest.approx(100 * math.exp(level[pos[m]]), rel=1e-6)
    touching = {m: sum(1 for p in pairs if m in (p.m1, p.m2)) for m in got}
    assert all(got[m].pairs_used == touching[m] for m in got)


def test_merge_job_is_rerunnable(spark, sf_dir):
    a = _rows(jobs.merge_sales_increment(spark, sf_dir))
    b = _rows(jobs.merge_sales_increment(spark, sf_dir))
    assert a == b
    upserted = jobs.upsert_listings(spark, sf_dir)
    assert upserted.count() == upserted.select("listing_id").distinct().count()
    assert upserted.where(F.col("listing_id").isNull()).count() == 0


def test_partition_scoped_merge_keeps_untouched_months(spark, scratch_dir):
    t = dt.datetime
    first = spark.createDataFrame([("L1", 100.0, dt.date(2020, 1, 5), 1.0, t(2020, 1, 6)),
                                   ("L2", 200.0, dt.date(2020, 2, 5), 1.0, t(2020, 2, 6)),
                                   ("L3", 50.0, None, 1.0, t(2020, 2, 7))], HOME_SALES)
    second = spark.createDataFrame([("L2", 210.0, dt.date(2020, 2, 5), 2.0, t(2020, 3, 1)),
                                    ("L4", 300.0, dt.date(2020, 2, 9), 1.0, t(2020, 3, 2))], HOME_SALES)
    table, quarantine = jobs.run_table("keyed"), jobs.run_table("quarantine")
    mt.merge_sales_into(spark, first, table, quarantine, scratch_dir)
    mt.merge_sales_into(spark, second, table, quarantine, scratch_dir)
    again = mt.merge_sales_into(spark, second, table, quarantine, scratch_dir)
    got = sorted((r.listing_id, r.sale_price) for r in again.collect())
    assert got == [("L1", 100.0), ("L2", 210.0), ("L4", 300.0)]
    mt.merge_sales_into(spark, first, table, quarantine, scratch_dir)
    assert spark.table(quarantine).count() == 1
    whole, _ = mt.merge_sales(None, first.unionByName(second))
    assert _rows(spark.table(table).select(*whole.columns)) == _rows(whole)


def test_bucketed_upsert_matches_whole_upsert(spark, odd_dir, scratch_dir):
    lst = open_tables(spark, odd_dir).listings
    table = jobs.run_table("current")
    first, second = lst.randomSplit([0.5, 0.5], seed=3)
    mt.upsert_listings_into(spark, first, table, scratch_dir, buckets=8)
    mt.upsert_listings_into(spark, second, table, scratch_dir, buckets=8)
    again = mt.upsert_listings_into(spark, second, table, scratch_dir, buckets=8)
    assert _rows(again) == _rows(mt.upsert_listings(None, lst))


def test_each_input_folder_gets_its_own_tables(spark, sf_dir, odd_dir):
    for job in (jobs.merge_sales_increment, jobs.upsert_listings):
        alone = _rows(job(spark, odd_dir))
        job(spark, sf_dir)
        assert _rows(job(spark, odd_dir)) == alone


def test_a_stop_while_partitions_are_switched_loses_nothing(spark, scratch_dir, monkeypatch):
    table = jobs.run_table("parts")
    old = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "part int, value string")
    new = spark.createDataFrame([(2, "B"), (None, "C"), (3, "D")], "part int, value string")
    replace_partitions(old, table, scratch_dir, "part")
    ran = []

    def stop_at_second_switch(self, text, *args, run=type(spark).sql, **kwargs):
        if text.startswith("ALTER"):
            ran.append(text)
            if len(ran) == 2:
                raise InterruptedError
        return run(self, text, *args, **kwargs)

    with monkeypatch.context() as stopped:
        stopped.setattr(type(spark), "sql", stop_at_second_switch)
        with pytest.raises(InterruptedError):
            replace_partitions(new, table, scratch_dir, "part")
    values = [r.value for r in spark.table(table).collect()]
    assert sorted(v.lower() for v in values) == ["a", "b", "c"] and sum(v.isupper() for v in values) == 1
    replace_partitions(new, table, scratch_dir, "part")
    assert sorted(r.value for r in spark.table(table).collect()) == ["B", "C", "D", "a"]
