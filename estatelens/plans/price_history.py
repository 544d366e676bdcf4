"""How asking prices changed over the export records of a listing, and whether cuts pay.

A listing's prices are ordered by day, and within a day from high to low. So of a day's
prices only the number, the highest and the lowest matter to what comes before and after,
and no window holds more rows of a listing than there are days, however often it was exported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions import nan_to_null
from estatelens.plans.sqlbase import CLEAN_TABLES


#: Rows that a task gets on average, at most: with larger tables there are more tasks, not larger ones.
ROWS_PER_TASK = 250_000


def _dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal ``df`` out by ``keys`` so that tasks stay small. For few ``rows``, Spark's own number of tasks is enough."""
    tasks = -(-rows // ROWS_PER_TASK)
    return df.repartition(tasks, *keys) if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def _distinct_prices(exports: DataFrame, rows: int) -> DataFrame:
    prices = exports.select("listing_id", "exported_on", nan_to_null("price").alias("price")).where("price IS NOT NULL")
    return _dealt(prices, rows, "listing_id", "exported_on").distinct()


def _days(prices: DataFrame) -> DataFrame:
    """Per listing and day: ``first`` (highest) and ``last`` price, and their number."""
    return (prices.groupBy("listing_id", "exported_on")
            .agg(F.max("price").alias("first"), F.min("price").alias("last"), F.count(F.lit(1)).alias("prices")))


def listing_price_revisions(exports: DataFrame) -> DataFrame:
    """The asking prices of each listing in turn, without repeats of the one just before.

    Listings whose price never changed are left out. ``revision`` counts from 0; ``change_amount`` and
    ``change_pct`` compare with the previous price and are null for the first one."""
    rows = exports.count()
    prices = _distinct_prices(exports, rows)
    in_time = Window.partitionBy("listing_id").orderBy("exported_on")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, -1)
    repeats = F.coalesce((F.col("first") == F.col("before")).cast("long"), F.lit(0))
    days = (_dealt(_days(prices), rows, "listing_id").withColumn("before", F.lag("last").over(in_time))
            .withColumns({"repeats": repeats, "kept": F.col("prices") - repeats})
            .withColumn("revisions_before", F.coalesce(F.sum("kept").over(so_far), F.lit(0)))
            .withColumn("revisions", F.sum("kept").over(Window.partitionBy("listing_id"))).where("revisions > 1"))
    in_day = Window.partitionBy("listing_id", "exported_on").orderBy(F.desc("price"))
    placed = (prices.join(days, ["listing_id", "exported_on"])
              .withColumns({"place": F.row_number().over(in_day), "previous": F.coalesce(F.lag("price").over(in_day), "before")})
              .where("place > repeats"))
    change = F.col("price") - F.col("previous")
    return placed.select("listing_id", (F.col("revisions_before") + F.col("place") - F.col("repeats") - 1).alias("revision"),
                         "exported_on", "price", change.alias("change_amount"),
                         F.try_divide(change * 100, F.col("previous")).alias("change_pct"))


def price_cut_outcomes(exports: DataFrame, sales: DataFrame) -> DataFrame:
    """Speed of sale and price reached, by the number of price cuts before the sale.

    Days with sales and days with exports are put in one sequence per listing, so each sale meets the
    prices known on its date without being paired with every export."""
    rows = exports.count() + sales.count()
    sales = sales.select("listing_id", "sale_price", "date_sold", "days_on_market", "recorded_at").where("date_sold IS NOT NULL")
    # A listing's sales of a day share what was known on that day, so they are one event.
    sold = (_dealt(sales, rows, "listing_id", "date_sold").distinct().groupBy("listing_id", F.col("date_sold").alias("day"))
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("days_on_market").alias("days"), F.count("days_on_market").alias("with_days"),
                 F.sum("sale_price").alias("paid"), F.count("sale_price").alias("with_price")))
    days = _days(_distinct_prices(exports, rows).where("price > 0")).withColumnRenamed("exported_on", "day")
    # One order serves all windows: by day, and a day's prices before its sales.
    in_time = Window.partitionBy("listing_id").orderBy("day", F.col("sales").isNotNull())
    before = F.last("last", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    known = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = (_dealt(days.unionByName(sold, allowMissingColumns=True), rows, "listing_id")
             .withColumn("cuts", F.col("prices") - 1 + F.coalesce((F.col("first") < before).cast("long"), F.lit(0)))
             .withColumns({"cuts": F.sum("cuts").over(known), "first": F.first("first", ignorenulls=True).over(known),
                           "last": F.last("last", ignorenulls=True).over(known)})
             .where("sales IS NOT NULL AND first IS NOT NULL"))
    return (state.groupBy("cuts")
            .agg(F.sum("sales").alias("sales"), F.try_divide(F.sum("days"), F.sum("with_days")).alias("avg_days_on_market"),
                 *(F.try_divide(F.sum(F.col("paid") / F.col(price)), F.sum("with_price")).alias(f"sale_to_{price}_price") for price in ("first", "last"))))


_PRICES = """
, e AS (SELECT DISTINCT listing_id, exported_on, price FROM listing_exports WHERE price IS NOT NULL AND NOT isnan(price))
"""

LISTING_PRICE_REVISIONS_SQL = CLEAN_TABLES + _PRICES + """
, steps AS (SELECT *, lag(price) OVER w AS previous FROM e WINDOW w AS (PARTITION BY listing_id ORDER BY exported_on, price DESC)),
kept AS (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY exported_on, price DESC) - 1 AS revision,
                count(*) OVER (PARTITION BY listing_id) AS revisions
         FROM steps WHERE previous IS NULL OR price <> previous)
SELECT listing_id, revision, exported_on, price, price - previous AS change_amount,
       CASE WHEN previous <> 0 THEN (price - previous) * 100 / previous END AS change_pct
FROM kept WHERE revisions > 1
"""

PRICE_CUT_OUTCOMES_SQL = CLEAN_TABLES + _PRICES + """
, ds AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM s WHERE date_sold IS NOT NULL)),
steps AS (SELECT ds.*, e.price, e.exported_on, lag(e.price) OVER (PARTITION BY id ORDER BY exported_on, price DESC) AS previous
          FROM ds JOIN e ON e.listing_id = ds.listing_id AND e.exported_on <= ds.date_sold WHERE e.price > 0),
sold AS (SELECT id, any_value(days_on_market) AS days, any_value(sale_price) AS paid, count(*) FILTER (price < previous) AS cuts,
                first(price ORDER BY exported_on, price DESC) AS first_price, last(price ORDER BY exported_on, price DESC) AS last_price
         FROM steps GROUP BY id)
SELECT cuts, count(*) AS sales, avg(days) AS avg_days_on_market, avg(paid / first_price) AS sale_to_first_price,
       avg(paid / last_price) AS sale_to_last_price
FROM sold GROUP BY cuts
"""
