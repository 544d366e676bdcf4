"""Home sales as an arriving stream: deduplicated ingest and running totals.

Records arrive as files in any order. Every job here:

* reads them with the home_sales schema and turns NaN into null;
* drops exact repeats (all five columns equal, nulls equal), however late one
  arrives, and keeps every new sale, however late it arrives;
* keeps its progress in a checkpoint folder: a restart resumes from the last
  committed micro-batch and neither loses nor doubles a row.

Ingest appends through the file sink, whose commit log makes each batch land
exactly once. Totals are stateful aggregations. Totals that nearly every batch
touches throughout (per month, per agent) run in complete mode and each batch
swaps the whole table atomically. Totals keyed by day (per day and city) run
in update mode: a batch changes recent days only, so it rewrites just the
keys it changed in the months they fall in. Values are absolute either way,
so replaying a batch is harmless.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estatelens.functions import month_start
from estatelens.operators.lineage import cut_lineage
from estatelens.schemas import HOME_SALES
from estatelens.sources import conform, current_table, replace_table
from estatelens.sources.partitions import partitioned_table, replace_partitions

SALE_COLUMNS = HOME_SALES.fieldNames()


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its progress and writes its output."""

    checkpoint: str
    output: str


def arriving_sales(spark: SparkSession, source_dir: str, files_per_trigger: int = 1,
                   raw_schema=None) -> DataFrame:
    """Home-sale files appearing in ``source_dir``, typed."""
    reader = spark.readStream.schema(raw_schema or HOME_SALES).option("maxFilesPerTrigger", files_per_trigger)
    return conform(reader.parquet(source_dir), "home_sales")


def distinct_sales(stream: DataFrame) -> DataFrame:
    """Exact repeats dropped across the whole stream, however late either arrives.

    There is no watermark, as it would also drop new sales that arrive out of
    order. So the state has a key for each distinct sale; keep it in RocksDB."""
    return stream.dropDuplicates(SALE_COLUMNS)


def ingest_sales(stream: DataFrame, paths: StreamPaths,
                 available_now: bool = True) -> StreamingQuery:
    """Append each distinct sale once to the Parquet table at ``paths.output``."""
    writer = (distinct_sales(stream).select(*SALE_COLUMNS).writeStream
              .format("parquet")
              .outputMode("append")
              .option("checkpointLocation", paths.checkpoint)
              .option("path", paths.output))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def monthly_sales_totals(distinct: DataFrame) -> DataFrame:
    """Distinct dated sales and their value per month of sale."""
    return (distinct.where(F.col("date_sold").isNotNull())
            .groupBy(month_start("date_sold").alias("month"))
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.coalesce(F.sum("sale_price"), F.lit(0.0)).alias("sale_value")))


def is_late(lateness_days: int = 30):
    """Recorded more than ``lateness_days`` after midnight of the sale date."""
    deadline = F.col("date_sold").cast("timestamp_ntz") + F.make_interval(days=F.lit(lateness_days))
    return F.col("recorded_at") > deadline


def late_sales_totals(distinct: DataFrame, lateness_days: int = 30) -> DataFrame:
    """On-time and late distinct sales per month of sale."""
    late = is_late(lateness_days)
    return (distinct.where(F.col("date_sold").isNotNull())
            .groupBy(month_start("date_sold").alias("month"))
            .agg(F.count_if(~late).alias("on_time_sales"), F.count_if(late).alias("late_sales")))


def late_sales_rows(distinct: DataFrame, lateness_days: int = 30) -> DataFrame:
    """The late distinct sales themselves, for the late-data table."""
    return distinct.where(F.col("date_sold").isNotNull() & is_late(lateness_days)).select(*SALE_COLUMNS)


def agent_revenue_totals(distinct: DataFrame, listings: DataFrame, agents: DataFrame) -> DataFrame:
    """Running sales and revenue per agent; each sale joins every distinct
    (listing_id, agent_id) pair of its listing (a stream-static join)."""
    pairs = listings.select("listing_id", "agent_id").where(F.col("agent_id").isNotNull()).distinct()
    owners = pairs.join(agents.select("agent_id", "name"), "agent_id")
    joined = distinct.join(owners, "listing_id")
    return joined.groupBy("agent_id", "name").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("sale_price").alias("revenue"))


def daily_city_totals(distinct: DataFrame, listings: DataFrame) -> DataFrame:
    """Distinct dated sales per (date_sold, city); each sale joins every distinct
    (listing_id, city) pair of its listing, a null city included."""
    cities = listings.select("listing_id", "city").distinct()
    joined = distinct.where(F.col("date_sold").isNotNull()).join(cities, "listing_id")
    return joined.groupBy("date_sold", "city").agg(F.count(F.lit(1)).alias("sales"))


def maintain_table(totals: DataFrame, table: str, root: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Keep catalog table ``table`` equal to the running ``totals``.

    Complete mode hands each micro-batch the full totals; the batch replaces
    the table atomically, so a replayed batch rewrites the same content.
    """
    def write(batch: DataFrame, _batch_id: int) -> None:
        replace_table(batch, table, root)

    writer = (totals.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _null_safe_anti(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return left.join(right, cond, "left_anti")


def upsert_totals(totals: DataFrame, keys: list[str], partition: Column, table: str, root: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Keep the catalog table ``table`` equal to the running ``totals``, per key.

    Update mode hands each micro-batch only the keys whose totals changed,
    with their new absolute values. The batch replaces those keys in the
    partitions (of ``partition``) it touches and leaves the rest of the table
    alone, so a batch costs what it changed, not the size of the table. The
    values are absolute, so a replayed batch, also one that was stopped while
    it wrote, ends with the same rows.
    """
    def write(batch: DataFrame, _batch_id: int) -> None:
        if batch.isEmpty():  # a batch of repeats changes no total
            return
        spark = batch.sparkSession
        fresh = batch.withColumn("_part", partition)
        rows = fresh
        held = partitioned_table(spark, table)
        if held is not None:
            touched = held.join(fresh.select("_part").distinct(), "_part", "left_semi")
            rows = _null_safe_anti(touched, fresh, keys).unionByName(fresh)
        replace_partitions(rows.transform(cut_lineage), table, root, "_part", *keys)

    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    """The table kept by ``upsert_totals``, without its partition column."""
    return current_table(spark, table).drop("_part")


def month_partition(date_col: str = "date_sold") -> Column:
    return month_start(date_col)


def append_rows(rows: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Append stream rows exactly once to the Parquet folder ``paths.output``."""
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", paths.checkpoint).option("path", paths.output))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_sales_streams(spark: SparkSession, source_dir: str, root: str, listings: DataFrame,
                      agents: DataFrame, files_per_trigger: int = 100,
                      available_now: bool = True) -> list[StreamingQuery]:
    """Start every sales stream over the landing folder ``source_dir``.

    Ingest appends to ``<root>/home_sales_stream`` and late rows to
    ``<root>/late_sales``; totals are kept in the catalog tables stream_monthly_sales,
    stream_late_sales, stream_agent_revenue and stream_daily_city_sales (read the last
    with ``read_totals``). Progress lives under ``<root>/_checkpoints``, one
    folder per query, so restarting with the same ``root`` resumes each.
    ``available_now`` processes what has landed and stops; otherwise the
    queries keep running on a one-minute trigger.
    """
    ck = f"{root.rstrip('/')}/_checkpoints"
    tables = f"{root.rstrip('/')}/tables"

    def distinct() -> DataFrame:
        return distinct_sales(arriving_sales(spark, source_dir, files_per_trigger))

    raw = arriving_sales(spark, source_dir, files_per_trigger)
    return [
        ingest_sales(raw, StreamPaths(f"{ck}/ingest", f"{root}/home_sales_stream"), available_now),
        maintain_table(monthly_sales_totals(distinct()), "stream_monthly_sales", tables, f"{ck}/monthly",
                       available_now),
        maintain_table(late_sales_totals(distinct()), "stream_late_sales", tables, f"{ck}/late", available_now),
        append_rows(late_sales_rows(distinct()), StreamPaths(f"{ck}/late_rows", f"{root}/late_sales"),
                    available_now),
        maintain_table(agent_revenue_totals(distinct(), listings, agents), "stream_agent_revenue", tables,
                       f"{ck}/agents", available_now),
        upsert_totals(daily_city_totals(distinct(), listings), ["date_sold", "city"], month_partition(),
                      "stream_daily_city_sales", tables, f"{ck}/daily_city", available_now),
    ]
