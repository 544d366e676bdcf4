"""A current sales table, kept from a stream of new, corrected and cancelled sales.

The change that decides about a sale is the greatest one in a fixed order. So changes can be
applied late, twice or grouped in any way, and the table ends the same. It holds the
deciding change of each sale, cancellations too, so that an older change that arrives later
doesn't bring a cancelled sale back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estatelens.functions import nan_to_null
from estatelens.operators.lineage import cut_lineage
from estatelens.plans.sqlbase import CLEAN_TABLES
from estatelens.sources import current_table
from estatelens.sources.partitions import partitioned_table, replace_partitions

SALE_CHANGES = ("sale_no bigint, change_type string, listing_id string, sale_price double, "
                "date_sold date, changed_at timestamp_ntz")
_COLUMNS = ("sale_no", "change_type", "listing_id", "sale_price", "date_sold", "changed_at")
#: Hash buckets of sale_no in the table; a batch rewrites those that it has sales of.
BUCKETS = 64


def deciding_changes(changes: DataFrame, *within: str) -> DataFrame:
    """One row per ``sale_no``, and per value of the columns ``within``: its latest change. Of changes at
    the same time a cancellation decides, then a correction, then the greater price, date and listing; nulls are lowest."""
    weight = F.when(F.col("change_type") == "cancel", 2).when(F.col("change_type") == "correct", 1).otherwise(0)
    ranked = F.struct("changed_at", weight.alias("weight"), "sale_price", "date_sold", "listing_id", "change_type")
    return (changes.groupBy("sale_no", *within).agg(F.max(ranked).alias("last"))
            .select("sale_no", *within, *(f"last.{c}" for c in _COLUMNS[1:])))


def apply_changes(changes: DataFrame, table: str, root: str, buckets: int = BUCKETS) -> DataFrame:
    """Bring the catalog table ``table`` (files under ``root``) up to date with some changes, and return it."""
    bucket = F.pmod(F.xxhash64("sale_no"), F.lit(buckets)).cast("int").alias("sale_bucket")
    rows = changes.select(*_COLUMNS).withColumn("sale_price", nan_to_null("sale_price")).transform(deciding_changes)
    held = partitioned_table(changes.sparkSession, table)
    if held is not None:
        touched = held.join(rows.select(bucket).distinct(), "sale_bucket", "left_semi")
        rows = deciding_changes(rows.unionByName(touched.select(*_COLUMNS)))
    return replace_partitions(rows.select("*", bucket).transform(cut_lineage), table, root, "sale_bucket", "sale_no")


def follow_changes(changes: DataFrame, table: str, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` current with a stream of changes.

    Progress lives in ``checkpoint``. A batch that was stopped while it wrote is applied again
    after a restart, which changes nothing that it had written."""
    def write(batch: DataFrame, _batch_id: int) -> None:
        apply_changes(batch, table, root)

    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def arriving_changes(spark: SparkSession, path: str, files_per_trigger: int = 100) -> DataFrame:
    """Change records in Parquet files at ``path``, as they appear."""
    return spark.readStream.schema(SALE_CHANGES).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def current_sales(spark: SparkSession, table: str) -> DataFrame:
    """The sales that stand, with their latest values."""
    sales = current_table(spark, table).where(~F.col("change_type").eqNullSafe("cancel"))
    return sales.select("sale_no", "listing_id", "sale_price", "date_sold", "changed_at")


CURRENT_SALES = """
, c AS (SELECT sale_no, change_type, listing_id, CASE WHEN isnan(sale_price) THEN NULL ELSE sale_price END AS sale_price,
               date_sold, changed_at FROM sale_changes),
current_sales AS (
  SELECT sale_no, listing_id, sale_price, date_sold, changed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_no ORDER BY changed_at DESC NULLS LAST,
             CASE change_type WHEN 'cancel' THEN 2 WHEN 'correct' THEN 1 ELSE 0 END DESC,
             sale_price DESC NULLS LAST, date_sold DESC NULLS LAST, listing_id DESC NULLS LAST) AS place FROM c)
  WHERE place = 1 AND change_type IS DISTINCT FROM 'cancel')
"""

APPLY_SALE_CHANGES_SQL = CLEAN_TABLES + CURRENT_SALES + "SELECT * FROM current_sales"
