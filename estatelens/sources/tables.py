"""Table sinks and catalog helpers: create, replace atomically, drop, describe,
preview, run SQL, and export CSV.

Tables are external Parquet tables in the session catalog. ``replace_table``
writes every refresh to a new version folder and only then points the catalog
at it, so a reader sees either the old table or the new one, never a mix, and
a job stopped part-way leaves the current table untouched. Earlier version
folders are kept; removing them is a retention decision for the operator.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.schemas import schema_of

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _checked(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def _qualified(spark: SparkSession, name: str) -> str:
    """``database.name`` for an unqualified name, so a temporary view of the
    same name (as ``run_sql`` registers) never shadows the catalog table."""
    _checked(name)
    return name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"


def _quote_path(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def columns_ddl(fields) -> str:
    """Column definitions for SQL; tables don't enforce that a column has no nulls."""
    return T.StructType([T.StructField(f.name, f.dataType) for f in fields]).toDDL()


def new_version_path(root: str, table: str) -> str:
    """A fresh, never reused folder for one write of ``table`` under ``root``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{root.rstrip('/')}/{table}/version={stamp}-{uuid.uuid4().hex[:12]}"


def create_table(spark: SparkSession, name: str, table: str, location: str) -> None:
    """Create an empty typed table ``name`` at ``location`` unless it exists."""
    ddl = schema_of(table).toDDL()
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_qualified(spark, name)} ({ddl}) USING parquet "
              f"LOCATION '{_quote_path(location)}'")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop the catalog entry if present. The files of an external table stay."""
    spark.sql(f"DROP TABLE IF EXISTS {_qualified(spark, name)}")


def replace_table(df: DataFrame, name: str, root: str) -> str:
    """Full refresh of ``name``'s rows, atomically for readers; new columns are added.

    The rows are written to a new version folder under ``root``; the write job
    commits all its files or none. Only then does the catalog entry move to
    the new folder (or get created). The entry is never dropped in between: columns
    that it lacks are added first and read as null until it moves, and those that ``df``
    lacks stay and read as null. A column of another type raises ``ValueError`` before
    anything is written. Rerunning after a stop at any point ends with the same table.
    Returns the new location.
    """
    spark = df.sparkSession
    name = _qualified(spark, name)
    exists = spark.catalog.tableExists(name)
    held = {f.name.lower(): f.dataType for f in spark.table(name).schema} if exists else {}
    for f in df.schema:
        if held.get(f.name.lower(), f.dataType) != f.dataType:
            raise ValueError(f"{name}: column {f.name!r} is {f.dataType.simpleString()}, "
                             f"but the table has {held[f.name.lower()].simpleString()}; drop the table first")
    location = new_version_path(root, name.split(".")[-1])
    df.write.mode("errorifexists").format("parquet").save(location)
    quoted = _quote_path(location)
    if exists:
        if added := [f for f in df.schema if f.name.lower() not in held]:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({columns_ddl(added)})")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{quoted}'")
    else:
        spark.sql(f"CREATE TABLE {name} ({columns_ddl(df.schema)}) USING parquet LOCATION '{quoted}'")
    spark.catalog.refreshTable(name)
    return location


def current_table(spark: SparkSession, name: str) -> DataFrame:
    """Read ``name`` at its current version.

    A table swapped by another session (a streaming job's micro-batches run
    in a cloned session) may still be cached here; refresh before reading.
    """
    name = _qualified(spark, name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Columns of a table: table_name, column_name, data_type, position (1-based)."""
    schema = spark.table(_qualified(spark, name)).schema
    return describe_schema(spark, name.split(".")[-1], schema)


def describe_schema(spark: SparkSession, table_name: str, schema: T.StructType) -> DataFrame:
    """One (table_name, column_name, data_type, position) row per column."""
    rows = [(table_name.lower(), f.name.lower(), f.dataType.simpleString(), pos)
            for pos, f in enumerate(schema.fields, start=1)]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, position bigint")


def preview(df: DataFrame, order_by: str | Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_by``; the sort makes it repeatable.

    Planned as a top-k (each task keeps its best ``n``), not a full sort.
    """
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*keys).limit(n)


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Expose DataFrames to SQL under their table names (session-scoped views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(_checked(name))


def run_sql(spark: SparkSession, sql: str, params: Sequence[object] | Mapping[str, object] | None = None,
            tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Run caller SQL with optional ``?`` (sequence) or ``:name`` (mapping) parameters.

    Parameters are bound by Spark, never spliced into the text. ``tables``,
    when given, are registered as views first.
    """
    if tables:
        register_views(tables)
    if params is None:
        return spark.sql(sql)
    return spark.sql(sql, args=params if isinstance(params, Mapping) else list(params))


def _plain_double(name: str) -> Column:
    """A double column as text without exponent notation; null stays null."""
    printed = F.col(f"`{name}`").cast("string")

    def part(group: int) -> Column:
        return F.regexp_extract(printed, r"^(-?)(\d)\.(\d+)E(-?\d+)$", group)
    # Shift the point within the printed digits, so that none is lost.
    digits = F.concat(part(2), F.regexp_replace(part(3), "0+$", ""))
    whole = part(4).try_cast("int") + 1
    shifted = (F.when(whole <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -whole), digits))
               .when(F.length(digits) <= whole, F.rpad(digits, whole, "0"))
               .otherwise(F.concat(F.left(digits, whole), F.lit("."), F.substring(digits, whole + 1, F.length(digits)))))
    return F.when(F.contains(printed, F.lit("E")), F.concat(part(1), shifted)).otherwise(printed)


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header into the folder ``path``.

    One part file per task, each with the header line; nothing funnels through
    one task. Null is an empty field; a field holding a comma, quote or line
    break is quoted with inner quotes doubled; spaces and non-ASCII text are
    kept; dates are yyyy-MM-dd; doubles never use exponent notation.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = _plain_double(f.name)
        cols.append(c.alias(f.name))
    (df.select(*cols).write.mode("errorifexists")
     .option("header", True)
     .option("escape", '"')
     .option("quote", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd")
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .option("encoding", "UTF-8")
     .csv(path))


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``export_csv`` back with the given types."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("escape", '"')
            .option("quote", '"')
            .option("multiLine", True)
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
            .csv(path))
