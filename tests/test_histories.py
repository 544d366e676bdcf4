"""Price histories, sale changes and repeated purchases, against SQL and by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from estatelens import jobs
from estatelens.plans import financing, price_history
from estatelens.streaming import sale_changes
from tests.compare import assert_same_rows, duckdb_rows

QUERIES = {
    "listing_price_revisions": price_history.LISTING_PRICE_REVISIONS_SQL,
    "price_cut_outcomes": price_history.PRICE_CUT_OUTCOMES_SQL,
    "apply_sale_changes": sale_changes.APPLY_SALE_CHANGES_SQL,
    "lender_exposure": financing.LENDER_EXPOSURE_SQL,
    "buyer_repeat_purchases": financing.BUYER_REPEAT_PURCHASES_SQL,
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, sf_dir, odd_dir, name):
    for tables_dir in (sf_dir, odd_dir):
        found = getattr(jobs, name)(spark, tables_dir)
        columns, expected = duckdb_rows(tables_dir, QUERIES[name])
        assert sorted(found.columns) == sorted(columns)
        assert_same_rows(found.select(*columns).collect(), expected)


def _day(n):
    return dt.date(2022, 1, n)


def test_a_price_that_returns_counts_again_and_cuts_stop_at_the_sale(spark):
    exports = spark.createDataFrame(
        [("L", _day(d), p) for d, p in ((1, 100.0), (2, 100.0), (3, 90.0), (3, 80.0), (5, 100.0), (9, 50.0), (9, float("nan")))] + [("M", _day(1), 7.0)] * 2,
        "listing_id string, exported_on date, price double")
    rows = sorted(map(tuple, price_history.listing_price_revisions(exports).collect()))
    assert [(r[1], r[3], r[4]) for r in rows] == [(0, 100, None), (1, 90, -10), (2, 80, -10), (3, 100, 20), (4, 50, -50)]
    sales = spark.createDataFrame(
        [("L", 95.0, _day(5), 4.0, dt.datetime(2022, 1, 6))] * 2 + [("L", 60.0, _day(20), None, dt.datetime(2022, 1, 21)), ("M", 7.0, None, 1.0, None)],
        "listing_id string, sale_price double, date_sold date, days_on_market double, recorded_at timestamp_ntz")
    found = {tuple(r) for r in price_history.price_cut_outcomes(exports, sales).collect()}
    assert found == {(2, 1, 4.0, 0.95, 0.95), (3, 1, None, 0.6, 1.2)}


def test_larger_tables_get_more_tasks_not_larger_ones(spark, sf_dir, monkeypatch):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = spark.range(1000)
    assert price_history._dealt(rows, 1000, "id") is rows
    monkeypatch.setattr(price_history, "ROWS_PER_TASK", 1000 // (3 * usual))
    assert price_history._dealt(rows, 1000, "id").rdd.getNumPartitions() >= 3 * usual
    for name in QUERIES.keys() & {"price_cut_outcomes", "listing_price_revisions"}:
        columns, expected = duckdb_rows(sf_dir, QUERIES[name])
        found = getattr(jobs, name)(spark, sf_dir)
        assert_same_rows(found.select(*columns).collect(), expected)


def test_changes_applied_late_twice_or_regrouped_give_the_same_table(spark, scratch_dir):
    def at(hour):
        return dt.datetime(2022, 1, 1, hour)
    rows = [(1, "new", "A", 10.0, _day(1), at(1)), (1, "cancel", "A", None, None, at(2)), (1, "correct", "A", 11.0, _day(2), at(3)),
            (2, "new", "B", 20.0, _day(1), at(1)), (2, "cancel", "B", None, None, at(5)), (2, "correct", "B", 21.0, _day(1), at(5)),
            (3, "new", "C", 30.0, _day(1), at(1)), (4, "new", "C", 30.0, _day(1), at(1)), (4, "correct", "C", float("nan"), None, at(4))]
    want = {(1, 11.0), (3, 30.0), (4, None)}
    for order in ([rows], [rows[::-1]], [rows[4:6], rows[:4], rows[2:], rows[:1]], [[r] for r in rows[1::2]] + [rows[::2]]):
        table = jobs.run_table("changes")
        for part in order:
            sale_changes.apply_changes(spark.createDataFrame(part, sale_changes.SALE_CHANGES), table, scratch_dir, buckets=2)
        assert {(r.sale_no, r.sale_price) for r in sale_changes.current_sales(spark, table).collect()} == want


def test_a_restart_neither_loses_nor_doubles_a_change(spark, scratch_dir, monkeypatch):
    source, table = f"{scratch_dir}/arriving", jobs.run_table("restarted")

    def arrive(*rows):
        spark.createDataFrame(rows, sale_changes.SALE_CHANGES).write.mode("append").parquet(source)

    def follow():
        changes = sale_changes.arriving_changes(spark, source)
        sale_changes.follow_changes(changes, table, scratch_dir, f"{scratch_dir}/progress").awaitTermination()

    t = dt.datetime(2022, 1, 1)
    arrive((1, "new", "A", 10.0, _day(1), t), (2, "new", "B", 20.0, _day(1), t))
    follow()
    arrive((2, "cancel", "B", None, None, t + dt.timedelta(days=1)), (3, "new", "C", 30.0, _day(3), t))
    with monkeypatch.context() as stopped:  # the batch is written, but the stream ends before it is noted as done
        apply = sale_changes.apply_changes
        stopped.setattr(sale_changes, "apply_changes", lambda *a: (apply(*a), 1 / 0))
        with pytest.raises(Exception, match="division by zero"):
            follow()
    follow()
    assert {(r.sale_no, r.sale_price) for r in sale_changes.current_sales(spark, table).collect()} == {(1, 10.0), (3, 30.0)}


def test_two_records_of_one_sale_are_one_purchase(spark):
    buyers = spark.createDataFrame([(1, "Cash", True), (2, "Cash", None), (3, "Card", False), (4, None, True), (5, "Cash", True)],
                                   "buyer_id long, payment_mode string, loan_taken boolean")
    persons = spark.createDataFrame([(1, 7, 100), (2, 7, 100), (3, 7, 101), (4, 8, 102), (5, None, 103), (9, 7, 104)],
                                    "buyer_id long, person_id long, sale_no long")
    found = {tuple(r) for r in financing.buyer_repeat_purchases(buyers, persons).collect()}
    assert found == {(2, "Cash", 1, 2, 50.0), (2, "Card", 1, 1, 0.0), (1, None, 1, 1, 100.0)}
