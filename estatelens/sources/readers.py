"""Read the raw exports and give each table its names and types.

The raw exports come as JSON records (listings, property attributes, agents,
buyers), a CSV file (home sales) or Parquet. Every reader applies the table's
explicit schema instead of inferring one, fails fast on a value of the wrong
type, and ``conform`` then turns NaN into null in every double column, since
the exports are pandas-style and NaN there means "missing".
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.functions import nan_to_null
from estatelens.schemas import EXPORT_NAMES, TABLES, schema_of, source_schema


class SchemaMismatch(ValueError):
    """A raw export lacks a column or carries one with another type."""


def _field_names(spark: SparkSession, path: str | list[str], multi_line: bool) -> list[str]:
    """Every field name that occurs in any record of a JSON export."""
    return (spark.read.option("multiLine", multi_line).option("primitivesAsString", True)
            .option("dropFieldIfAllNull", False).json(path).columns)


def read_json(spark: SparkSession, path: str | list[str], table: str,
              multi_line: bool = False, source_names: list[str] | None = None) -> DataFrame:
    """Read JSON records with the table's schema.

    JSON Lines (one record per line) is the default because it splits across
    tasks; ``multi_line=True`` reads files that each hold one JSON array, which
    Spark cannot split, so give it many files rather than one large one.
    Spark matches JSON field names by case, so the fields are spelled as in
    the export: ``source_names`` if given, else the names found in all of its
    records. A column that no record has raises ``SchemaMismatch``; one that
    only some records have is null in the others. Types are always ours.
    """
    names = _field_names(spark, path, multi_line) if source_names is None else source_names
    present = {n.lower() for n in names or EXPORT_NAMES[table]}  # an empty export has no names
    missing = [c for c in schema_of(table).fieldNames() if c not in present]
    if missing:
        raise SchemaMismatch(f"{table}: no record has {', '.join(missing)}")
    schema = source_schema(table, names)
    df = (spark.read.schema(schema)
          .option("mode", "FAILFAST")
          .option("multiLine", multi_line)
          .option("dropFieldIfAllNull", False)
          .json(path))
    return conform(df, table)


def read_csv(spark: SparkSession, path: str | list[str], table: str) -> DataFrame:
    """Read a CSV export with a header, matching columns by header name.

    ``enforceSchema=False`` makes Spark check the header against the schema
    rather than apply the schema by position, and ``FAILFAST`` rejects a value
    that does not parse as its column's type.
    """
    schema = schema_of(table)
    df = (spark.read.schema(schema)
          .option("header", True)
          .option("enforceSchema", False)
          .option("mode", "FAILFAST")
          .option("escape", '"')
          .option("multiLine", True)
          .option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False)
          .option("timestampFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
          .csv(path))
    return conform(df, table)


def read_parquet(spark: SparkSession, path: str | list[str], table: str) -> DataFrame:
    """Read a Parquet export, checking its stored types against the schema."""
    paths = [path] if isinstance(path, str) else list(path)
    return conform(spark.read.parquet(*paths), table)


def read_json_array(spark: SparkSession, path: str | list[str], table: str) -> DataFrame:
    """Read files that each hold one JSON array of records."""
    return read_json(spark, path, table, multi_line=True)


_READERS = {"json": read_json, "json-array": read_json_array, "csv": read_csv, "parquet": read_parquet}


def read_raw(spark: SparkSession, path: str | list[str], table: str, fmt: str) -> DataFrame:
    """Read one raw export in ``fmt`` (json, json-array, csv or parquet) and conform it."""
    try:
        reader = _READERS[fmt]
    except KeyError:
        raise ValueError(f"unsupported format {fmt!r}; expected one of {sorted(_READERS)}") from None
    return reader(spark, path, table)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the table's columns in schema order, check types, NaN -> null.

    Fails with ``SchemaMismatch`` if a column is missing or has another type.
    Names are matched case-insensitively and written lower case. Nothing else
    changes: strings keep case, spaces and Unicode form; rows are not dropped.
    """
    schema = schema_of(table)
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        src = by_lower.get(field.name)
        if src is None:
            raise SchemaMismatch(f"{table}: column {field.name!r} is missing")
        if src.dataType != field.dataType and not _same_instant_type(src.dataType, field.dataType):
            raise SchemaMismatch(
                f"{table}: column {field.name!r} is {src.dataType.simpleString()}, "
                f"expected {field.dataType.simpleString()}")
        c = F.col(f"`{src.name}`")
        if src.dataType != field.dataType:
            c = c.cast(field.dataType)
        if isinstance(field.dataType, T.DoubleType):
            c = nan_to_null(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def _same_instant_type(got: T.DataType, want: T.DataType) -> bool:
    # A zoned timestamp is accepted for a wall-clock column and cast below.
    return isinstance(got, T.TimestampType) and isinstance(want, T.TimestampNTZType)


def clean_buyers(buyers: DataFrame) -> DataFrame:
    """Set loan_provider to 'No Loan' where loan_taken is false.

    Whatever the provider held is overwritten; a true or null flag leaves it as is.
    """
    return buyers.withColumn(
        "loan_provider",
        F.when(F.col("loan_taken") == F.lit(False), F.lit("No Loan")).otherwise(F.col("loan_provider")),
    )


@dataclass(frozen=True)
class Tables:
    """The five typed tables, as lazy DataFrames."""

    listings: DataFrame
    property_attributes: DataFrame
    agents: DataFrame
    home_sales: DataFrame
    buyers: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLES}


def open_tables(spark: SparkSession, tables_dir: str) -> Tables:
    """Open ``<tables_dir>/<table>.parquet`` for all five tables, conformed."""
    root = tables_dir.rstrip("/")
    return Tables(**{name: read_parquet(spark, f"{root}/{name}.parquet", name) for name in TABLES})
