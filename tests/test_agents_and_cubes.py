"""Commission statements, returning clients, unsold shares and the explorer's cubes, against SQL and by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from estatelens import jobs
from estatelens.plans import agent_clients, explorer, sales
from estatelens.streaming import sale_changes
from tests.compare import assert_same_rows, duckdb_rows

QUERIES = {
    "agent_commission_statements": agent_clients.AGENT_COMMISSION_STATEMENTS_SQL,
    "agent_client_retention": agent_clients.AGENT_CLIENT_RETENTION_SQL,
    "unsold_share_curve": sales.UNSOLD_SHARE_CURVE_SQL,
    "explorer_summary_cube": explorer.EXPLORER_SUMMARY_CUBE_SQL,
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, sf_dir, odd_dir, name):
    for tables_dir in (sf_dir, odd_dir):
        found = getattr(jobs, name)(spark, tables_dir)
        columns, expected = duckdb_rows(tables_dir, QUERIES[name])
        assert sorted(found.columns) == sorted(columns)
        assert expected
        assert_same_rows(found.select(*columns).collect(), expected)


def test_monthly_sales_of_a_choice_add_up(spark, sf_dir):
    table = jobs.run_table("monthly")
    cube = jobs.explorer_summary_cube(spark, sf_dir, table)
    columns, expected = duckdb_rows(sf_dir, explorer.EXPLORER_MONTHLY_CUBE_SQL)
    monthly = spark.table(table)
    assert_same_rows(monthly.select(*columns).collect(), expected)
    sums = {tuple(r) for r in monthly.groupBy(*explorer.CHOICES).sum("sales").collect()}
    assert sums == {tuple(r) for r in cube.where("sales > 0").select(*explorer.CHOICES, "sales").collect()}


def test_a_corrected_sale_moves_its_commission_to_the_other_agent(spark):
    def at(month, day=1):
        return dt.datetime(2022, month, day)
    changes = spark.createDataFrame(
        [(1, "new", "A", 100.0, None, at(1)), (1, "correct", "A", 120.0, None, at(1, 9)), (1, "correct", "B", 120.0, None, at(3)),
         (1, "cancel", "B", None, None, at(5)), (2, "new", "A", 50.0, None, at(1)), (2, "correct", "A", 50.0, None, at(2)),
         (3, "new", "A", 10.0, None, at(4)), (3, "cancel", "A", None, None, at(4))] * 2, sale_changes.SALE_CHANGES)
    listings = spark.createDataFrame([("A", "x"), ("A", "x"), ("B", "y"), ("B", None)], "listing_id string, agent_id string")
    agents = spark.createDataFrame([("x", 2.0), ("y", 3.0)], "agent_id string, commission_rate double")
    found = {tuple(r) for r in agent_clients.agent_commission_statements(changes, listings, agents).collect()}
    assert found == {("x", dt.date(2022, 1, 1), 2, 340.0, 0.0), ("x", dt.date(2022, 3, 1), 1, 0.0, -240.0),
                     ("y", dt.date(2022, 3, 1), 1, 360.0, 0.0), ("y", dt.date(2022, 5, 1), 1, 0.0, -360.0)}


def test_clients_return_to_one_of_several_agents(spark):
    persons = spark.createDataFrame([(7, 1), (7, 1), (7, 2), (7, 3), (8, 1), (None, 2)], "person_id long, sale_no long")
    current = spark.createDataFrame([(n, listing, dt.date(2022, 1, n)) for n, listing in ((1, "A"), (2, "B"), (3, "C"))],
                                    "sale_no long, listing_id string, date_sold date")
    listings = spark.createDataFrame([("A", "x"), ("A", "y"), ("B", "x"), ("B", "x")], "listing_id string, agent_id string")
    found = {tuple(r) for r in agent_clients.agent_client_retention(persons, current, listings).collect()}
    assert found == {("x", 3, 2, 1, 50.0), ("y", 2, 1, 0, 0.0)}


def test_unsold_homes_stay_in_the_share(spark):
    start = dt.date(2026, 6, 1)
    listings = spark.createDataFrame([(i, "Flat", start) for i in "abcd"] + [("a", "Flat", None), ("e", "Flat", None)],
                                     "listing_id string, property_type string, date_listed date")
    sold = spark.createDataFrame([("a", dt.date(2026, 6, 6)), ("a", dt.date(2026, 6, 9)), ("b", dt.date(2026, 6, 11)), ("c", None)],
                                 "listing_id string, date_sold date")
    found = [tuple(r) for r in sales.unsold_share_curve(listings, sold).orderBy("days").collect()]
    assert found == [("Flat", 5, 3, 1, pytest.approx(2 / 3)), ("Flat", 10, 2, 1, pytest.approx(1 / 3))]
