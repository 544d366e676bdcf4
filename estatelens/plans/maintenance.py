"""Keeping keyed tables current from repeated and conflicting exports.

Both merges pick one winner per key with ``max`` over a struct whose fields
are the tie-break order. ``max`` is associative, commutative and idempotent,
so increments can be applied in any grouping, in any order, or twice, and
the table comes out the same. It is also combined map-side, so a key with
many records is reduced before the shuffle rather than sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators.lineage import cut_lineage
from estatelens.plans.sqlbase import CLEAN_TABLES
from estatelens.schemas import HOME_SALES, LISTINGS
from estatelens.sources.partitions import partitioned_table, replace_partitions

SALE_KEY = ["listing_id", "date_sold"]
MERGED_SALE_COLUMNS = ["listing_id", "date_sold", "sale_price", "days_on_market", "recorded_at"]


def latest_sale_per_key(rows: DataFrame) -> DataFrame:
    """One row per (listing_id, date_sold): the greatest recorded_at wins, then the
    greater sale_price, then the greater days_on_market (nulls lowest)."""
    winner = F.max(F.struct("recorded_at", "sale_price", "days_on_market")).alias("_w")
    return (rows.groupBy(*SALE_KEY).agg(winner)
            .select("listing_id", "date_sold", "_w.sale_price", "_w.days_on_market", "_w.recorded_at"))


def merge_sales(current: DataFrame | None, increment: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert ``increment`` into the keyed sales rows ``current``.

    Returns (merged table rows, undated increment rows for quarantine).
    """
    dated = increment.where(F.col("date_sold").isNotNull()).select(*MERGED_SALE_COLUMNS)
    undated = increment.where(F.col("date_sold").isNull()).select(*HOME_SALES.fieldNames())
    combined = dated if current is None else current.select(*MERGED_SALE_COLUMNS).unionByName(dated)
    return latest_sale_per_key(combined), undated


def merge_quarantine(current: DataFrame | None, undated: DataFrame) -> DataFrame:
    """Quarantined rows so far plus new ones; a re-applied row is kept once."""
    rows = undated if current is None else current.unionByName(undated)
    return rows.distinct()


def merge_sales_into(spark: SparkSession, increment: DataFrame, table: str, quarantine: str, root: str) -> DataFrame:
    """Merge one increment into the keyed catalog table ``table``, whose files lie under ``root``.

    The table is partitioned by month of sale and only the months the
    increment touches are replaced: their current rows and the increment are
    reduced to one winner per key, cut from the table's lineage by a
    checkpoint, then written as those months' new files. The undated
    rows go to the table ``quarantine``, partitioned by month recorded, the same way.
    Re-applying an increment, also after a stop at any point, ends with the
    same rows. Returns the whole table.
    """
    month = F.trunc("date_sold", "month").alias("sale_month")
    dated = increment.where(F.col("date_sold").isNotNull()).select(*MERGED_SALE_COLUMNS)
    months = dated.select(month).distinct()
    rows = dated
    current = partitioned_table(spark, table)
    if current is not None:
        rows = rows.unionByName(current.join(months, "sale_month", "left_semi").select(*MERGED_SALE_COLUMNS))
    merged = latest_sale_per_key(rows).withColumn("sale_month", month).transform(cut_lineage)
    merged_table = replace_partitions(merged, table, root, "sale_month", "listing_id")

    recorded = F.trunc(F.col("recorded_at").cast("date"), "month").alias("recorded_month")
    undated = (increment.where(F.col("date_sold").isNull()).select(*HOME_SALES.fieldNames())
               .withColumn("recorded_month", recorded))
    held = partitioned_table(spark, quarantine)
    if held is not None:
        touched = undated.select(F.col("recorded_month").alias("_touched")).distinct()
        held = held.join(touched, F.col("recorded_month").eqNullSafe(F.col("_touched")), "left_semi")
        undated = undated.unionByName(held.select(*undated.columns))
    replace_partitions(undated.distinct().transform(cut_lineage), quarantine, root, "recorded_month", "listing_id")
    return merged_table.select(*MERGED_SALE_COLUMNS)


MERGE_SALES_INCREMENT_SQL = CLEAN_TABLES + """
, r AS (SELECT *, row_number() OVER (PARTITION BY listing_id, date_sold
                                      ORDER BY recorded_at DESC, sale_price DESC NULLS LAST,
                                               days_on_market DESC NULLS LAST) AS rn
        FROM s WHERE date_sold IS NOT NULL)
SELECT listing_id, date_sold, sale_price, days_on_market, recorded_at FROM r WHERE rn = 1
"""


def _filled(cols: list[str]):
    total = None
    for c in cols:
        term = F.col(c).isNotNull().cast("int")
        total = term if total is None else total + term
    return total


def current_listing_versions(rows: DataFrame) -> DataFrame:
    """One current row per listing_id from repeated and conflicting exports.

    The version listed most recently wins; among versions listed the same day,
    the most complete one (fewest nulls), then the lower price, which is how
    a price cut appears in the exports; remaining ties go to the greater row
    so the choice never depends on arrival order. Nulls rank lowest.
    """
    other = [c for c in LISTINGS.fieldNames() if c != "listing_id"]
    rank = F.struct(F.col("date_listed").alias("_d"), _filled(other).alias("_f"),
                    (-F.col("price")).alias("_p"), *[F.col(c) for c in other])
    return (rows.groupBy("listing_id").agg(F.max(rank).alias("_w"))
            .select("listing_id", *[F.col(f"_w.{c}").alias(c) for c in other]))


def upsert_listings(current: DataFrame | None, export: DataFrame) -> DataFrame:
    """Merge one listings export into the current-listings rows."""
    rows = export if current is None else current.unionByName(export.select(*current.columns))
    return current_listing_versions(rows)


LISTING_BUCKETS = 256  # hash buckets of listing_id in the current-listings table


def upsert_listings_into(spark: SparkSession, export: DataFrame, table: str, root: str,
                         buckets: int = LISTING_BUCKETS) -> DataFrame:
    """Fold one listings export into the catalog table ``table``, whose files lie under ``root``.

    The table is partitioned by a hash bucket of listing_id; only the buckets
    holding ids of this export are read, merged with it and rewritten, so a
    partial export costs what it touches. A full snapshot touches every
    bucket. Re-applying an export leaves the same table. Returns the table.
    """
    bucket = F.pmod(F.xxhash64("listing_id"), F.lit(buckets)).cast("int").alias("listing_bucket")
    rows = export.select(*LISTINGS.fieldNames())
    held = partitioned_table(spark, table)
    if held is not None:
        touched = rows.select(bucket).distinct()
        rows = rows.unionByName(held.join(touched, "listing_bucket", "left_semi").select(*LISTINGS.fieldNames()))
    current = current_listing_versions(rows).withColumn("listing_bucket", bucket).transform(cut_lineage)
    return replace_partitions(current, table, root, "listing_bucket", "listing_id").select(*LISTINGS.fieldNames())
