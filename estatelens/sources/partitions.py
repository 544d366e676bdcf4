"""Catalog tables of which single partitions are replaced, so that a stop loses nothing.

New rows of a partition are written to a new folder first; then the catalog's entry for this
partition is pointed at it. So ``spark.table`` reads each partition either as it was or as it
is now. A stop in between leaves some partitions as they were, and running the merge again
brings them up to date. Earlier folders are kept; removing them is a retention decision for
the operator. One writer at a time may replace partitions of a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.sources.tables import _qualified, _quote_path, columns_ddl, current_table, new_version_path


def partitioned_table(spark: SparkSession, name: str) -> DataFrame | None:
    """The table's current rows; None if there is no table yet."""
    return current_table(spark, name) if spark.catalog.tableExists(_qualified(spark, name)) else None


def replace_partitions(rows: DataFrame, name: str, root: str, partition: str, *order: str) -> DataFrame:
    """Replace all partitions of table ``name`` that ``rows`` has rows of, and return the table.

    ``partition`` is a column of dates or whole numbers, or null. ``rows`` may come from
    the table itself, as its old files stay where they are.
    """
    spark, short = rows.sparkSession, name.split(".")[-1]
    name = _qualified(spark, name)
    rows = rows.select(*[c for c in rows.columns if c != partition], partition)
    location = new_version_path(root, short)
    # Range-partitioning gives each task a contiguous run of partitions, so the write makes
    # about tasks + partitions files, not tasks x partitions.
    rows.repartitionByRange(partition, *order).write.partitionBy(partition).parquet(location)
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} ({columns_ddl(rows.schema)}) USING parquet PARTITIONED BY (`{partition}`) "
                  f"LOCATION '{_quote_path(root.rstrip('/'))}/{short}/unlisted'")
    written = spark.read.schema(rows.schema).parquet(location).select(F.col(partition).cast("string")).distinct()
    listed = {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    new = []
    for (value,) in written.collect():  # one short value for each partition
        folder = f"{partition}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
        part = f"PARTITION (`{partition}` = {'null' if value is None else repr(value)})"
        place = f"LOCATION '{_quote_path(f'{location}/{folder}')}'"
        if folder in listed:
            spark.sql(f"ALTER TABLE {name} {part} SET {place}")
        else:
            new.append(f"{part} {place}")
    if new:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(new)}")
    return current_table(spark, name)
