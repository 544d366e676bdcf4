"""Load jobs, catalog helpers and data-quality queries."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from estatelens import jobs
from estatelens.plans import loading, quality
from estatelens.schemas import BUYERS, TABLES
from estatelens.sources import (
    SchemaMismatch,
    clean_buyers,
    current_table,
    export_csv,
    open_tables,
    read_csv,
    read_csv_export,
    read_json,
    replace_table,
    run_sql,
)
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "load_listings": (jobs.load_listings, loading.LOAD_LISTINGS_SQL),
    "load_property_attributes": (jobs.load_property_attributes, loading.LOAD_PROPERTY_ATTRIBUTES_SQL),
    "load_agents": (jobs.load_agents, loading.LOAD_AGENTS_SQL),
    "load_home_sales": (jobs.load_home_sales, loading.LOAD_HOME_SALES_SQL),
    "load_buyers": (jobs.load_buyers, loading.LOAD_BUYERS_SQL),
    "reload_all_tables": (jobs.reload_all_tables, loading.RELOAD_ALL_TABLES_SQL),
    "preview_buyers": (jobs.preview_buyers, loading.PREVIEW_BUYERS_SQL),
    "audit_keys": (jobs.audit_keys, quality.AUDIT_KEYS_SQL),
    "city_name_variants": (jobs.city_name_variants, quality.CITY_NAME_VARIANTS_SQL),
    "duplicate_listing_versions": (jobs.duplicate_listing_versions, quality.DUPLICATE_LISTING_VERSIONS_SQL),
    "quarantine_invalid_listings": (jobs.quarantine_invalid_listings, quality.QUARANTINE_INVALID_LISTINGS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, sf_dir, odd_dir, name, which):
    tables_dir = sf_dir if which == "sf" else odd_dir
    job, sql = CASES[name]
    df = job(spark, tables_dir)
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, ordered=name == "preview_buyers")


def test_describe_tables_lists_43_columns(spark, sf_dir):
    rows = jobs.describe_tables(spark, sf_dir).collect()
    assert len(rows) == 43
    by_table = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append(r)
    assert {k: len(v) for k, v in by_table.items()} == {
        "listings": 9, "property_attributes": 13, "agents": 9, "home_sales": 5, "buyers": 7}
    recorded = [r for r in by_table["home_sales"] if r.column_name == "recorded_at"][0]
    assert (recorded.data_type, recorded.position) == ("timestamp_ntz", 5)


def test_clean_buyers_rule(spark):
    rows = [(1, "L1", "End User", "Cash", False, "X", 0.0),
            (2, "L2", "End User", "Cash", True, None, 5.0),
            (3, "L3", "End User", "Cash", None, None, float("nan"))]
    df = clean_buyers(spark.createDataFrame(rows, BUYERS))
    assert [r.loan_provider for r in df.orderBy("buyer_id").collect()] == ["No Loan", None, None]


def test_json_round_trip_with_nan_and_unicode(spark, scratch_dir):
    path = os.path.join(scratch_dir, "listings.jsonl")
    # Made-up listing records for the test, including an odd city spelling and NaN area.
    records = [
        {"Listing_ID": "L1", "City": " São Veridiano", "Property_Type": "Villa", "Price": 100.5,
         "Sqft": float("nan"), "Agent_ID": "A1", "Date_Listed": "2020-02-29", "Latitude": 1.0,
         "Longitude": None},
        {"Listing_ID": "L1", "City": "a, \"quoted\" city", "Property_Type": None, "Price": None,
         "Sqft": 10.0, "Agent_ID": None, "Date_Listed": None, "Latitude": None, "Longitude": 2.0},
    ]
    with open(path, "w", encoding="utf-8") as fh:
        for r in records:
            fh.write(json.dumps(r) + "\n")  # json.dumps writes NaN, which Spark's reader accepts
    df = read_json(spark, path, "listings")
    rows = df.orderBy(F.col("price").asc_nulls_last()).collect()
    assert rows[0].city == " São Veridiano" and rows[0].sqft is None
    assert rows[0].date_listed == dt.date(2020, 2, 29)
    assert rows[1].city == 'a, "quoted" city' and rows[1].price is None


def test_json_array_file_needs_multi_line(spark, scratch_dir):
    path = os.path.join(scratch_dir, "agents.json")
    agents = [{"Agent_ID": "A0001", "Name": "Agent A0001", "Phone": "+1-000", "Email": "a@example.com",
               "commission_rate": 2.5, "deals_closed": 10, "rating": 4.5, "experience_years": 3,
               "avg_closing_days": 30}]
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(agents, fh, indent=2)
    rows = read_json(spark, path, "agents", multi_line=True).collect()
    assert rows[0].agent_id == "A0001" and rows[0].commission_rate == 2.5


def test_csv_reader_checks_header_and_types(spark, scratch_dir):
    good = os.path.join(scratch_dir, "sales.csv")
    with open(good, "w", encoding="utf-8") as fh:
        fh.write("Listing_ID,Sale_Price,Date_Sold,Days_on_Market,Recorded_At\n")
        fh.write("L1,100.0,2021-01-02,5,2021-01-03 04:05:06.123456\n")
        fh.write("L1,NaN,,,2021-01-03 04:05:07\n")
    rows = read_csv(spark, good, "home_sales").collect()
    assert len(rows) == 2
    assert rows[0].recorded_at == dt.datetime(2021, 1, 3, 4, 5, 6, 123456)
    assert rows[1].sale_price is None and rows[1].date_sold is None
    bad = os.path.join(scratch_dir, "bad.csv")
    with open(bad, "w", encoding="utf-8") as fh:
        fh.write("listing_id,sale_price,date_sold,days_on_market,recorded_at\n")
        fh.write("L1,not-a-number,2021-01-02,5,2021-01-03 04:05:06\n")
    with pytest.raises(Exception):
        read_csv(spark, bad, "home_sales").collect()


def test_conform_rejects_missing_or_retyped_columns(spark):
    df = spark.createDataFrame([("L1", "x")], "listing_id string, city string")
    with pytest.raises(SchemaMismatch):
        from estatelens.sources import conform
        conform(df, "listings")
    retyped = spark.createDataFrame([(1, "L1", "T", "M", True, None, "lots")],
                                    "buyer_id long, sale_id string, buyer_type string, payment_mode string, "
                                    "loan_taken boolean, loan_provider string, loan_amount string")
    with pytest.raises(SchemaMismatch):
        from estatelens.sources import conform
        conform(retyped, "buyers")


def test_replace_table_is_rerunnable_and_swaps(spark, scratch_dir):
    a = spark.createDataFrame([(1,), (2,)], "x long")
    replace_table(a, "swap_test", scratch_dir)
    replace_table(a, "swap_test", scratch_dir)
    assert sorted(r.x for r in spark.table("swap_test").collect()) == [1, 2]
    b = spark.createDataFrame([(3, "y")], "x long, y string")
    replace_table(b, "swap_test", scratch_dir)
    assert [tuple(r) for r in spark.table("swap_test").collect()] == [(3, "y")]


def test_export_csv_round_trip(spark, scratch_dir):
    # Made-up rows covering commas, quotes, line breaks, spaces, non-ASCII text and big doubles.
    rows = [("a,b", 'say "hi"', 12345678.5, dt.date(2020, 1, 31)),
            ("line\nbreak", "  padded  ", 1e9, None),
            (None, "Çamlıkent", 0.000125, dt.date(1999, 12, 31)),
            ("", "x", None, None)]
    df = spark.createDataFrame(rows, "a string, b string, c double, d date")
    path = os.path.join(scratch_dir, "out_csv")
    export_csv(df, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert "E7" not in text and "E9" not in text and "E-4" not in text
    back = read_csv_export(spark, path, df.schema).collect()
    norm = lambda rs: sorted((tuple("" if v is None and i == 0 else v for i, v in enumerate(r)) for r in rs),
                             key=str)
    assert norm(back) == norm([tuple(r) for r in rows])


def test_run_sql_binds_positional_parameters(spark, sf_dir):
    from estatelens.sources import open_tables
    t = open_tables(spark, sf_dir).as_dict()
    out = run_sql(spark, "SELECT count(*) AS n FROM listings WHERE city = ? AND price > ?",
                  ["Belmora", 1000000], tables=t)
    expected = t["listings"].where((F.col("city") == "Belmora") & (F.col("price") > 1000000)).count()
    assert out.collect()[0].n == expected


def test_run_insight_exports_every_title(spark, sf_dir, scratch_dir):
    from estatelens.plans import insights
    from estatelens.sources import open_tables
    t = open_tables(spark, sf_dir)
    assert len(insights.insight_titles()) == 35
    path = os.path.join(scratch_dir, "insight")
    result = insights.run_insight(t, "Payment mode usage", export_path=path)
    back = read_csv_export(spark, path, result.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, result.collect()), key=str)


def test_audit_counts_on_small_tables(spark):
    from estatelens.schemas import AGENTS, HOME_SALES, LISTINGS, PROPERTY_ATTRIBUTES
    L = spark.createDataFrame([("L1", None, None, 1.0, 1.0, "A1", None, None, None),
                               ("L1", None, None, 1.0, 1.0, "A9", None, None, None)], LISTINGS)
    P = spark.createDataFrame([(1, "L2", None, None, None, None, None, None, None, None, None, None, None)],
                              PROPERTY_ATTRIBUTES)
    A = spark.createDataFrame([("A1", "n", None, None, None, None, None, None, None)], AGENTS)
    S = spark.createDataFrame([("L1", 1.0, None, None, dt.datetime(2020, 1, 1))], HOME_SALES)
    B = spark.createDataFrame([(1, "L7", None, None, None, None, None), (1, "L1", None, None, None, None, None)],
                              BUYERS)
    got = {r.rule: r.violations for r in quality.audit_keys(L, P, A, S, B).collect()}
    assert len(got) == 12
    assert got["listings_duplicate_key"] == 1 and got["buyers_duplicate_key"] == 1
    assert got["listings_orphan_agent"] == 1 and got["property_attributes_orphan_listing"] == 1
    assert got["buyers_orphan_sale"] == 1 and got["home_sales_orphan_listing"] == 0


def test_tables_listed_once():
    assert list(TABLES) == ["listings", "property_attributes", "agents", "home_sales", "buyers"]


def test_reload_all_survives_a_failed_run(spark, odd_dir, scratch_dir):
    from estatelens.plans.loading import RawExport, reload_all_tables

    def sources(broken: bool):
        out = {t: RawExport(os.path.join(odd_dir, f"{t}.parquet"), "parquet") for t in TABLES}
        if broken:
            out["buyers"] = RawExport(os.path.join(scratch_dir, "missing.parquet"), "parquet")
        return out

    root = os.path.join(scratch_dir, "warehouse")
    with pytest.raises(Exception):
        reload_all_tables(spark, sources(broken=True), root, database=None).collect()
    first = {r.table_name: r.rows_written for r in reload_all_tables(spark, sources(False), root).collect()}
    second = {r.table_name: r.rows_written for r in reload_all_tables(spark, sources(False), root).collect()}
    expected = {t: spark.read.parquet(os.path.join(odd_dir, f"{t}.parquet")).count() for t in TABLES}
    assert first == second == expected


def _json_lines(folder, records):
    path = os.path.join(folder, "export.jsonl")
    with open(path, "w") as out:
        out.writelines(json.dumps(r) + "\n" for r in records)
    return path


def test_json_field_missing_from_the_first_record_keeps_its_values(spark, scratch_dir):
    from estatelens.schemas import EXPORT_NAMES
    whole = dict.fromkeys(EXPORT_NAMES["agents"]) | {"Agent_ID": "A2", "Name": "Made-up Name"}
    path = _json_lines(scratch_dir, [{"Agent_ID": "A1"}, whole])
    assert {r.agent_id: r.name for r in read_json(spark, path, "agents").collect()} == {"A1": None, "A2": "Made-up Name"}


def test_json_column_that_no_record_has_is_an_error(spark, scratch_dir):
    path = _json_lines(scratch_dir, [{"Agent_ID": "A1", "Name": "Made-up Name"}])
    with pytest.raises(SchemaMismatch):
        read_json(spark, path, "agents")


def test_json_array_export_loads(spark, scratch_dir):
    from estatelens.plans.loading import RawExport, typed_rows
    from estatelens.schemas import EXPORT_NAMES
    path = os.path.join(scratch_dir, "agents.json")
    with open(path, "w") as out:
        json.dump([dict.fromkeys(EXPORT_NAMES["agents"]) | {"Agent_ID": a} for a in ("A1", "A2")], out)
    assert typed_rows(spark, "agents", RawExport(path, "json-array")).count() == 2


def test_csv_writes_every_digit_without_an_exponent(spark, scratch_dir):
    values = [1e20, 1e-25, 1.2345678901234567e-5, -123456789.125, 1.5, 0.0, 1.7976931348623157e308, None]
    path = os.path.join(scratch_dir, "numbers")
    export_csv(spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double"), path)
    text = {r.i: r.v for r in read_csv_export(spark, path, "i int, v string").collect()}
    assert [v if v is None else float(v) for _, v in sorted(text.items())] == values
    assert text[0] == "1" + "0" * 20 and text[1] == "0." + "0" * 24 + "1"
    assert not any("E" in v for v in text.values() if v)


def test_tables_are_created_filled_widened_and_dropped(spark, odd_dir):
    rows = {(r.stage, r.table_name): tuple(r)[2:] for r in jobs.table_lifecycle(spark, odd_dir).collect()}
    assert len(rows) == 25
    for name, df in open_tables(spark, odd_dir).as_dict().items():
        width, count = len(df.columns), df.count()
        assert [rows[stage, name] for stage in ("created", "loaded", "created_again", "widened", "dropped")] == [
            (True, width, 0), (True, width, count), (True, width, count), (True, width + 1, count), (False, None, None)]


def test_readers_find_a_whole_table_at_each_step_of_a_schema_change(spark, scratch_dir, monkeypatch):
    name = jobs.run_table("widened")
    replace_table(spark.range(3).selectExpr("id AS a"), name, scratch_dir)
    seen = []

    def reading(self, text, *args, run=type(spark).sql, **kwargs):
        found = run(self, text, *args, **kwargs)
        if text.startswith(("ALTER", "CREATE", "DROP")):
            seen.append(sorted(r.a for r in current_table(self, name).collect()))
        return found

    monkeypatch.setattr(type(spark), "sql", reading)
    replace_table(spark.range(5).selectExpr("'x' AS b", "id AS a"), name, scratch_dir)
    assert seen == [[0, 1, 2], [0, 1, 2, 3, 4]]
    assert {tuple(r) for r in current_table(spark, name).select("a", "b").collect()} == {(i, "x") for i in range(5)}
    replace_table(spark.range(1).selectExpr("id AS a"), name, scratch_dir)
    assert [tuple(r) for r in current_table(spark, name).collect()] == [(0, None)]
    with pytest.raises(ValueError, match="drop the table first"):
        replace_table(spark.range(1).selectExpr("'1' AS a"), name, scratch_dir)
    assert current_table(spark, name).count() == 1
