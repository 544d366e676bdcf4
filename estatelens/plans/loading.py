"""Load jobs: raw exports to typed tables, as full, atomic replacements.

Each load reads with the table's explicit schema (failing on a missing column
or a value of another type), turns NaN into null in double columns, applies
the buyers cleaning rule where it belongs, and swaps the table in with
``replace_table``: a rerun, or a restart after a stop, ends with the same
table, and readers never see a half-written one.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.plans.sqlbase import CLEAN_TABLES
from estatelens.schemas import TABLES
from estatelens.sources import clean_buyers, create_table, current_table, drop_table, read_raw, replace_table
from estatelens.sources.tables import new_version_path


@dataclass(frozen=True)
class RawExport:
    """Where one raw export lives and in which format: json (a record
    a line), json-array, csv or parquet."""

    path: str | list[str]
    fmt: str


def typed_rows(spark: SparkSession, table: str, source: RawExport) -> DataFrame:
    """The rows a load writes: typed, NaN as null, buyers cleaned."""
    df = read_raw(spark, source.path, table, source.fmt)
    return clean_buyers(df) if table == "buyers" else df


def load_table(spark: SparkSession, table: str, source: RawExport, root: str,
               name: str | None = None) -> DataFrame:
    """Load one raw export into the catalog table ``name`` (default: ``table``).

    Returns the loaded table. Rows are neither dropped nor deduplicated.
    """
    target = name or table
    replace_table(typed_rows(spark, table, source), target, root)
    return current_table(spark, target)


def reload_all_tables(spark: SparkSession, sources: Mapping[str, RawExport], root: str,
                      database: str | None = None) -> DataFrame:
    """Load all five tables in one run; one row per table with rows written.

    Each table is swapped in on its own, so a stop part-way leaves every table
    either at its old or its new version; rerunning completes the refresh.
    """
    missing = set(TABLES) - set(sources)
    if missing:
        raise ValueError(f"no source for {sorted(missing)}")
    counts = []
    for table in TABLES:
        name = f"{database}.{table}" if database else table
        loaded = load_table(spark, table, sources[table], root, name)
        counts.append(loaded.agg(F.count(F.lit(1)).alias("rows_written"))
                      .select(F.lit(table).alias("table_name"), "rows_written"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def table_lifecycle(spark: SparkSession, sources: Mapping[str, RawExport], root: str, database: str) -> DataFrame:
    """Create, fill, widen and drop the typed tables in ``database``, and report on each stage.

    Stages: ``created`` (empty, only if absent), ``loaded``, ``created_again`` (which leaves the rows as
    they are), ``widened`` (the same rows with the time of loading) and ``dropped``. One row per stage and
    table: ``present``, and its ``column_count`` and ``row_count`` while it exists.
    """
    names = {table: f"{database}.{table}" for table in TABLES}

    def create() -> None:
        for table, name in names.items():
            create_table(spark, name, table, new_version_path(root, table))

    def load() -> None:
        for table, name in names.items():
            load_table(spark, table, sources[table], root, name)

    def widen() -> None:
        for name in names.values():
            replace_table(current_table(spark, name).withColumn("loaded_at", F.current_timestamp()), name, root)

    def drop() -> None:
        for name in names.values():
            drop_table(spark, name)

    report = []
    for stage, run in {"created": create, "loaded": load, "created_again": create, "widened": widen, "dropped": drop}.items():
        run()
        for table, name in names.items():
            held = current_table(spark, name) if spark.catalog.tableExists(name) else None
            report.append((stage, table, held is not None, held and len(held.columns), held and held.count()))
    return spark.createDataFrame(report, "stage string, table_name string, present boolean, column_count bigint, row_count bigint")


# What each load writes, as reference SQL over the raw exports.
LOAD_LISTINGS_SQL = CLEAN_TABLES + "SELECT * FROM l"
LOAD_PROPERTY_ATTRIBUTES_SQL = CLEAN_TABLES + "SELECT * FROM p"
LOAD_AGENTS_SQL = CLEAN_TABLES + "SELECT * FROM a"
LOAD_HOME_SALES_SQL = CLEAN_TABLES + "SELECT * FROM s"
LOAD_BUYERS_SQL = CLEAN_TABLES + "SELECT * FROM b"
PREVIEW_BUYERS_SQL = CLEAN_TABLES + "SELECT * FROM b ORDER BY buyer_id LIMIT 5"
RELOAD_ALL_TABLES_SQL = CLEAN_TABLES + """
SELECT 'listings' AS table_name, count(*) AS rows_written FROM l
UNION ALL SELECT 'property_attributes', count(*) FROM p
UNION ALL SELECT 'agents', count(*) FROM a
UNION ALL SELECT 'home_sales', count(*) FROM s
UNION ALL SELECT 'buyers', count(*) FROM b
"""
