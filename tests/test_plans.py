"""Physical plans: no Cartesian products, no nested-loop joins, no Python UDFs."""

from __future__ import annotations

import inspect

import pytest

from estatelens import jobs

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]
# Jobs that only read: their plans can be built without writing anything.
READ_ONLY = [name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
             if fn.__module__ == jobs.__name__ and not name.startswith("_") and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
             and not name.startswith(("load_", "reload_", "export_", "explorer_refresh", "run_insight",
                                      "quarantine_", "merge_", "upsert_", "price_model", "loan_taken_model",
                                      "days_on_market_model", "repeat_sales_price_index", "nearest_",
                                      "listing_location_"))]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_cartesian_or_python(spark, sf_dir, name, capsys):
    plan = _plan(getattr(jobs, name)(spark, sf_dir), capsys)
    assert "Scan parquet" in plan or "Scan ExistingRDD" in plan or "LocalTableScan" in plan
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plan contains {word}"


def test_search_pushes_filters_into_the_scan(spark, sf_dir, capsys):
    plan = _plan(jobs.search_listings(spark, sf_dir), capsys)
    assert "In(city, [Belmora,Halvik])" in plan
    assert "EqualTo(property_type,Apartment)" in plan
