"""Runnable jobs: each takes a SparkSession and the folder holding the five
tables (``<dir>/<table>.parquet``) and returns the query's lazy DataFrame.

These are the entry points a scheduler or notebook calls; the query logic
lives in ``estatelens.plans`` and takes DataFrames, so it can also run on
tables that come from a catalog or a stream.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators.lineage import cut_lineage
from estatelens.plans import agent_clients as ac
from estatelens.plans import agents as ag
from estatelens.plans import approx as ap
from estatelens.plans import buyers as by
from estatelens.plans import explorer as ex
from estatelens.plans import financing as fi
from estatelens.plans import geo
from estatelens.plans import insights as ins
from estatelens.plans import loading as lo
from estatelens.plans import maintenance as mt
from estatelens.plans import models as md
from estatelens.plans import price_history as ph
from estatelens.plans import price_index as pi
from estatelens.plans import pricing as pr
from estatelens.plans import quality as qa
from estatelens.plans import reports as rp
from estatelens.plans import sales as sa
from estatelens.schemas import TABLES
from estatelens.sources import (
    Tables,
    clean_buyers,
    current_table,
    describe_table,
    export_csv,
    open_tables,
    preview,
    read_csv_export,
    replace_table,
    run_sql,
)
from estatelens.sources.tables import new_version_path
from estatelens.streaming import sale_changes as sc


# Pricing

def avg_price_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.avg_price_by_city(open_tables(spark, tables_dir).listings)


def price_per_sqft_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.price_per_sqft_by_type(open_tables(spark, tables_dir).listings)


def price_per_sqft_by_type_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.price_per_sqft_by_type_raw(open_tables(spark, tables_dir).listings)


def price_by_furnishing(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return pr.price_by_furnishing(t.listings, t.property_attributes)


def price_by_metro_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return pr.price_by_metro_bucket(t.listings, t.property_attributes)


def price_by_metro_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return pr.price_by_metro_band(t.listings, t.property_attributes)


def price_by_rented(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return pr.price_by_rented(t.listings, t.property_attributes)


def price_by_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return pr.price_by_rooms(t.listings, t.property_attributes)


def price_by_amenities(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return pr.price_by_amenities(t.listings, t.property_attributes)


def price_by_year_built(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return pr.price_by_year_built(t.listings, t.property_attributes)


def median_price_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.median_price_by_city(open_tables(spark, tables_dir).listings)


def price_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.price_buckets(open_tables(spark, tables_dir).listings)


def price_buckets_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.price_buckets_ordered(open_tables(spark, tables_dir).listings)


# Sales

def days_on_market_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return sa.days_on_market_by_city(t.listings, t.home_sales)


def fastest_selling_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return sa.fastest_selling_types(t.listings, t.home_sales)


def slowest_selling_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return sa.slowest_selling_types(t.listings, t.home_sales)


def pct_sold_above_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return sa.pct_sold_above_list(t.listings, t.home_sales)


def sale_to_list_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return sa.sale_to_list_ratio(t.listings, t.home_sales)


def slow_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return sa.slow_sales(t.listings, t.home_sales)


def days_on_market_by_metro(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return sa.days_on_market_by_metro(t.listings, t.home_sales, t.property_attributes)


def days_on_market_by_metro_direct(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return sa.days_on_market_by_metro_direct(t.property_attributes, t.home_sales)


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sa.monthly_sales(open_tables(spark, tables_dir).home_sales)


def unsold_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return sa.unsold_listings(t.listings, t.home_sales)


# Agents

def agent_sales_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return ag.agent_sales_closed(t.listings, t.agents, t.home_sales)


def agent_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return ag.agent_revenue(t.listings, t.agents, t.home_sales)


def agent_closing_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ag.agent_closing_speed(open_tables(spark, tables_dir).agents)


def deals_by_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ag.deals_by_experience(open_tables(spark, tables_dir).agents)


def agent_rating_vs_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ag.agent_rating_vs_speed(open_tables(spark, tables_dir).agents)


def agent_avg_commission(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return ag.agent_avg_commission(t.listings, t.agents, t.home_sales)


def agent_active_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return ag.agent_active_listings(t.listings, t.agents, t.home_sales)


# Buyers

def buyer_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return by.buyer_type_share(open_tables(spark, tables_dir).buyers)


def loan_uptake_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return by.loan_uptake_by_city(t.buyers, t.home_sales, t.listings)


def loan_amount_by_buyer_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return by.loan_amount_by_buyer_type(open_tables(spark, tables_dir).buyers)


def payment_mode_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return by.payment_mode_usage(open_tables(spark, tables_dir).buyers)


def days_on_market_by_loan(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return by.days_on_market_by_loan(t.buyers, t.home_sales)


# Explorer

def output_root(spark: SparkSession) -> str:
    """Where jobs write: ``spark.estatelens.output.dir``, else under the warehouse."""
    configured = spark.conf.get("spark.estatelens.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/estatelens"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; runs never share or reuse one."""
    return new_version_path(output_root(spark) + "/runs", job)


def run_table(name: str) -> str:
    """A catalog table name that no other run uses."""
    return f"{name}_{uuid.uuid4().hex[:12]}"


def _details_args(spark: SparkSession, tables_dir: str):
    t = open_tables(spark, tables_dir)
    return t.listings, t.agents, t.home_sales


def listing_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.listing_details(*_details_args(spark, tables_dir))


def facet_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return ex.facet_values(t.listings, t.agents)


def price_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.price_bounds(open_tables(spark, tables_dir).listings)


def search_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two cities, apartments, 500000-2000000, sold during 2022."""
    return ex.search_listings(*_details_args(spark, tables_dir),
                              cities=["Belmora", "Halvik"], property_type="Apartment",
                              price_range=(500000, 2000000), date_field="date_sold",
                              date_range=("2022-01-01", "2022-12-31"))


def search_agent_listed_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One agent name, listed in the first half of 2023, default price range."""
    return ex.search_listings(*_details_args(spark, tables_dir),
                              agent="Crestline Metro Realty Desk", date_field="date_listed",
                              date_range=("2023-01-01", "2023-06-30"))


def _matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.search_listings(*_details_args(spark, tables_dir))


def active_listing_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.active_listing_points(_matches(spark, tables_dir))


def search_avg_price_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.search_avg_price_by_city(_matches(spark, tables_dir))


def search_type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.search_type_distribution(_matches(spark, tables_dir))


def search_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.search_monthly_sales(_matches(spark, tables_dir))


def export_search_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the unfiltered matches as CSV and return them read back from it."""
    folder = run_folder(spark, "export_search_csv") + "/matches_csv"
    matches = _matches(spark, tables_dir)
    export_csv(matches, folder)
    return read_csv_export(spark, folder, matches.schema)


def explorer_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default refresh: every panel written under one run folder.

    The matches are computed once and written; the CSV export and the
    summaries read that copy instead of re-running the joins.
    """
    folder = run_folder(spark, "explorer_refresh")
    page = ex.explorer_page(*_details_args(spark, tables_dir))
    page.matches.write.parquet(f"{folder}/matches")
    matches = spark.read.parquet(f"{folder}/matches")
    export_csv(matches, f"{folder}/matches_csv")
    panels = ex.ExplorerPage(
        facets=page.facets, bounds=page.bounds, matches=matches,
        points=ex.active_listing_points(matches),
        avg_price_by_city=ex.search_avg_price_by_city(matches),
        type_distribution=ex.search_type_distribution(matches),
        monthly_sales=ex.search_monthly_sales(matches))
    for name, df in panels.panels().items():
        df.write.parquet(f"{folder}/{name}")
    return matches


def explorer_summary_cube(spark: SparkSession, tables_dir: str, monthly_table: str | None = None) -> DataFrame:
    """The explorer's summaries for every choice of filters; monthly sales go to ``monthly_table`` or a table of this run."""
    cells = cut_lineage(ex.summary_cells(ex.search_listings(*_details_args(spark, tables_dir))))
    replace_table(ex.explorer_monthly_cube(cells), monthly_table or run_table("explorer_monthly_sales"), output_root(spark) + "/tables")
    return ex.explorer_summary_cube(cells)


# Loading, catalog and data quality

def _raw(tables_dir: str, table: str) -> lo.RawExport:
    return lo.RawExport(f"{tables_dir.rstrip('/')}/{table}.parquet", "parquet")


def _load(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return lo.load_table(spark, table, _raw(tables_dir, table), output_root(spark) + "/tables")


def load_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, "listings")


def load_property_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, "property_attributes")


def load_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, "agents")


def load_home_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, "home_sales")


def load_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, "buyers")


def reload_all_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    sources = {t: _raw(tables_dir, t) for t in TABLES}
    return lo.reload_all_tables(spark, sources, output_root(spark) + "/tables")


def describe_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the five loaded tables with simple SQL type names and positions."""
    out = None
    for name in TABLES:
        table = run_table(name)
        lo.load_table(spark, name, _raw(tables_dir, name), output_root(spark) + "/tables", table)
        columns = describe_table(spark, table).withColumn("table_name", F.lit(name))
        out = columns if out is None else out.unionByName(columns)
    return out


def table_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the five tables from creation to removal, in a database of their own."""
    database = run_table("lifecycle")
    spark.sql(f"CREATE DATABASE {database}")
    report = lo.table_lifecycle(spark, {name: _raw(tables_dir, name) for name in TABLES}, output_root(spark) + "/tables", database)
    spark.sql(f"DROP DATABASE {database}")  # fails unless all its tables are gone
    return report


def preview_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five cleaned buyers with the smallest buyer_id."""
    return preview(clean_buyers(open_tables(spark, tables_dir).buyers), "buyer_id", 5)


def run_sql_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caller SQL with positional parameters over the five tables, as views."""
    sql = ("SELECT l.city, count(*) AS sales, avg(s.sale_price) AS avg_sale_price "
           "FROM listings l JOIN home_sales s ON s.listing_id = l.listing_id "
           "WHERE s.sale_price BETWEEN ? AND ? AND s.date_sold >= ? GROUP BY l.city")
    return run_sql(spark, sql, [500000, 2000000, dt.date(2020, 1, 1)],
                   tables=open_tables(spark, tables_dir).as_dict())


def run_insight(spark: SparkSession, tables_dir: str,
                title: str = "Sales revenue per agent") -> DataFrame:
    """Run one menu insight, export it as CSV and return the exported rows."""
    folder = run_folder(spark, "run_insight") + "/result_csv"
    result = ins.run_insight(open_tables(spark, tables_dir), title, export_path=folder)
    return read_csv_export(spark, folder, result.schema)


def refresh_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the five tables, export all insights as CSV and report how many records each has.

    Each run writes to a new folder. The table ``insight_exports`` is moved to the new files once all
    are written, so it always lists one whole refresh, and a run that stopped changes nothing."""
    database, root = run_table("insights"), output_root(spark) + "/tables"
    spark.sql(f"CREATE DATABASE {database}")
    lo.reload_all_tables(spark, {name: _raw(tables_dir, name) for name in TABLES}, root, database)
    tables = Tables(**{name: spark.table(f"{database}.{name}") for name in TABLES})
    folder = run_folder(spark, "refresh_insights")
    rows = ins.export_insights(tables, folder)
    report = spark.createDataFrame([(name, n, f"{folder}/{name}") for name, n in rows.items()], "insight string, row_count bigint, path string")
    replace_table(report, "insight_exports", root)
    return report.select("insight", "row_count")


def audit_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return qa.audit_keys(t.listings, t.property_attributes, t.agents, t.home_sales, t.buyers)


def city_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.city_name_variants(open_tables(spark, tables_dir).listings)


def duplicate_listing_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.duplicate_listing_versions(open_tables(spark, tables_dir).listings)


def quarantine_invalid_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean and quarantined listings tables; return the quarantine."""
    t = open_tables(spark, tables_dir)
    clean, quarantined = qa.quarantine_invalid_listings(t.listings, t.agents)
    root = output_root(spark) + "/tables"
    replace_table(clean, "listings_clean", root)
    replace_table(quarantined, "listings_quarantine", root)
    return current_table(spark, "listings_quarantine")


# Reports

def city_market_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return rp.city_market_report(t.listings, t.home_sales)


def agent_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return rp.agent_scorecard(t.listings, t.home_sales, t.agents)


def buyer_financing_by_city_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return rp.buyer_financing_by_city_type(t.buyers, t.home_sales, t.listings)


def monthly_market_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return rp.monthly_market_trend(t.listings, t.home_sales)


def resale_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.resale_gains(open_tables(spark, tables_dir).home_sales)


def top_agents_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return rp.top_agents_by_city(t.listings, t.home_sales, t.agents)


def listing_inventory_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return rp.listing_inventory_by_month(t.listings, t.home_sales)


def unsold_listing_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return rp.unsold_listing_age(t.listings, t.home_sales)


def days_on_market_percentiles_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return rp.days_on_market_percentiles_by_city(t.listings, t.home_sales)


def sales_rolling_90d_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return rp.sales_rolling_90d_by_city(t.listings, t.home_sales)


def price_outliers_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.price_outliers_by_city(open_tables(spark, tables_dir).listings)


def agent_city_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.agent_city_share(open_tables(spark, tables_dir).listings)


def listing_hotspots_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return rp.listing_hotspots_grid(t.listings, t.home_sales)


# Approximate statistics

def approx_median_price_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ap.approx_median_price_by_city(open_tables(spark, tables_dir).listings)


def approx_price_deciles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ap.approx_price_deciles_by_type(open_tables(spark, tables_dir).listings)


def approx_distinct_listings_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ap.approx_distinct_listings_by_agent(open_tables(spark, tables_dir).listings)


def approx_days_on_market_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ap.approx_days_on_market_quantiles(open_tables(spark, tables_dir).home_sales)


# Table maintenance and the price index

def merge_sales_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the keyed sales table of one home_sales export, as a table of its own.

    To keep a table current over many exports, call ``merge_sales_into`` with its name.
    """
    increment = open_tables(spark, tables_dir).home_sales
    return mt.merge_sales_into(spark, increment, run_table("sales_by_key"), run_table("sales_quarantine"),
                               output_root(spark) + "/tables")


def upsert_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the one-row-per-listing table of one listings export, as a table of its own.

    To keep a table current over many exports, call ``upsert_listings_into`` with its name.
    """
    export = open_tables(spark, tables_dir).listings
    return mt.upsert_listings_into(spark, export, run_table("listings_current"), output_root(spark) + "/tables")


def repeat_sales_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pi.repeat_sales_price_index(open_tables(spark, tables_dir).home_sales)


# Locations

def nearest_unsold_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return geo.nearest_unsold_listings(t.listings, t.home_sales)


def comparable_sales_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return geo.comparable_sales_estimate(t.listings, t.home_sales)


def listing_location_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    points, _ = geo.listing_location_clusters(t.listings, t.home_sales)
    return points


# Models

def _record_metric(spark: SparkSession, run: md.ModelRun, model_name: str) -> None:
    metrics = spark.createDataFrame([(model_name, run.metric_name, run.metric)],
                                    "model string, metric string, value double")
    replace_table(metrics, f"{model_name}_metrics", output_root(spark) + "/tables")


def price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on labelled non-hold-out listings; predicted price per listing_id.

    The hold-out median absolute percentage error goes to price_model_metrics.
    """
    t = open_tables(spark, tables_dir)
    run = md.price_model(t.listings, t.property_attributes)
    _record_metric(spark, run, "price_model")
    return run.predictions


def loan_taken_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan probability per buyer; hold-out AUC goes to loan_taken_model_metrics."""
    t = open_tables(spark, tables_dir)
    run = md.loan_taken_model(t.buyers, t.home_sales, t.listings)
    _record_metric(spark, run, "loan_taken_model")
    return run.predictions


def days_on_market_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted days on market for unsold listings; hold-out error to the metrics table."""
    t = open_tables(spark, tables_dir)
    run = md.days_on_market_model(t.listings, t.property_attributes, t.agents, t.home_sales)
    _record_metric(spark, run, "days_on_market_model")
    return run.predictions


# Further market views

def agent_sell_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return rp.agent_sell_through(t.listings, t.home_sales, t.agents)


def city_yearly_median_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.city_yearly_median_price(open_tables(spark, tables_dir).listings)


# Price history, sale changes and buyers over time

def _parquet(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def listing_price_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ph.listing_price_revisions(_parquet(spark, tables_dir, "listing_exports"))


def price_cut_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ph.price_cut_outcomes(_parquet(spark, tables_dir, "listing_exports"), open_tables(spark, tables_dir).home_sales)


def apply_sale_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow the stream of sale changes to its end, into a table of its own, and return the current sales.

    To keep a table current, call ``follow_changes`` with its name and a lasting checkpoint."""
    table, folder = run_table("sales_by_number"), run_folder(spark, "apply_sale_changes")
    # A stream takes a single file only if its path is a pattern.
    changes = sc.arriving_changes(spark, f"{tables_dir.rstrip('/')}/sale_changes.parque[t]")
    sc.follow_changes(changes, table, folder, f"{folder}/_checkpoint").awaitTermination()
    return sc.current_sales(spark, table)


def lender_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fi.lender_exposure(open_tables(spark, tables_dir).buyers, _parquet(spark, tables_dir, "buyer_persons"),
                              apply_sale_changes(spark, tables_dir))


def buyer_repeat_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fi.buyer_repeat_purchases(open_tables(spark, tables_dir).buyers, _parquet(spark, tables_dir, "buyer_persons"))


def agent_client_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ac.agent_client_retention(_parquet(spark, tables_dir, "buyer_persons"), apply_sale_changes(spark, tables_dir),
                                     open_tables(spark, tables_dir).listings)


def agent_commission_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return ac.agent_commission_statements(_parquet(spark, tables_dir, "sale_changes"), t.listings, t.agents)


def unsold_share_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return sa.unsold_share_curve(t.listings, t.home_sales)
