"""What agents earn as sales are corrected and cancelled, and how many of their clients come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions import month_start, nan_to_null
from estatelens.operators.sequences import with_previous
from estatelens.plans.sqlbase import CLEAN_TABLES
from estatelens.streaming.sale_changes import CURRENT_SALES, deciding_changes


def _listing_agents(listings: DataFrame) -> DataFrame:
    return listings.where("agent_id IS NOT NULL").select("listing_id", "agent_id").distinct()


def agent_commission_statements(changes: DataFrame, listings: DataFrame, agents: DataFrame) -> DataFrame:
    """What each agent earned and had reclaimed per month, by the changes to sales made in it.

    A sale's last change in a month says how it stands at the month's end. It is compared with the
    month before in which the sale changed: the new commission is booked and the old one taken back,
    which may concern different agents. Changes that leave an agent's commission as it was are left out."""
    in_time = Window.partitionBy("sale_no").orderBy("month")
    stands = F.when(~F.col("change_type").eqNullSafe("cancel"), F.struct("listing_id", "sale_price"))
    states = (changes.withColumns({"sale_price": nan_to_null("sale_price"), "month": month_start(F.col("changed_at").cast("date"))})
              .transform(deciding_changes, "month")
              .select("sale_no", "month", stands.alias("now")).withColumn("before", F.lag("now").over(in_time)))
    entry = F.explode(F.array(F.struct(F.lit(1.0).alias("sign"), F.col("now").alias("sale")),
                              F.struct(F.lit(-1.0).alias("sign"), F.col("before").alias("sale")))).alias("entry")
    booked = (states.select("sale_no", "month", entry)
              .select("sale_no", "month", "entry.sign", "entry.sale.listing_id", "entry.sale.sale_price").where("sale_price IS NOT NULL"))
    rates = agents.where("commission_rate IS NOT NULL").select("agent_id", "commission_rate")
    differences = (booked.join(_listing_agents(listings), "listing_id").join(rates, "agent_id")
                   .groupBy("agent_id", "month", "sale_no")
                   .agg(F.sum(F.col("sign") * F.col("sale_price") * F.col("commission_rate")).alias("difference")).where("difference <> 0"))
    return differences.groupBy("agent_id", "month").agg(
        F.count(F.lit(1)).alias("changed_sales"), F.sum(F.greatest("difference", F.lit(0.0))).alias("earned"),
        F.sum(F.least("difference", F.lit(0.0))).alias("reclaimed"))


def agent_client_retention(persons: DataFrame, current_sales: DataFrame, listings: DataFrame) -> DataFrame:
    """How often the people who bought through an agent make their next purchase through the same one.

    A purchase is a person's part in one sale, whatever the number of buyer records. One who buys very
    often is spread over many tasks when purchases are put in order."""
    purchases = (persons.where("person_id IS NOT NULL").select("person_id", "sale_no").distinct()
                 .join(current_sales.where("date_sold IS NOT NULL").select("sale_no", "listing_id", "date_sold"), "sale_no"))
    # From the latest to the earliest, so that the row before is the next purchase.
    followed = with_previous(purchases, ["person_id"], [F.desc("date_sold"), F.desc("sale_no")], ["sale_no", "listing_id"], "next_")
    pairs = _listing_agents(listings)
    same = pairs.select(F.col("listing_id").alias("next_listing_id"), "agent_id", F.lit(True).alias("kept"))
    return (followed.join(pairs, "listing_id").join(same, ["next_listing_id", "agent_id"], "left").groupBy("agent_id")
            .agg(F.count(F.lit(1)).alias("purchases"), F.count("next_sale_no").alias("followed"), F.count("kept").alias("kept"))
            .withColumn("retention_pct", F.try_divide(F.col("kept") * 100.0, F.col("followed"))))


_PAIRS = """
, pairs AS (SELECT DISTINCT listing_id, agent_id FROM l WHERE agent_id IS NOT NULL)
"""

AGENT_COMMISSION_STATEMENTS_SQL = CLEAN_TABLES + _PAIRS + """
, c AS (SELECT DISTINCT sale_no, change_type, listing_id, CASE WHEN isnan(sale_price) THEN NULL ELSE sale_price END AS sale_price,
               date_sold, changed_at FROM sale_changes),
ends AS (SELECT DISTINCT sale_no, CAST(date_trunc('month', changed_at) AS DATE) AS month FROM c),
ranked AS (
  SELECT ends.month, c.*, row_number() OVER (PARTITION BY c.sale_no, ends.month ORDER BY changed_at DESC,
         CASE change_type WHEN 'cancel' THEN 2 WHEN 'correct' THEN 1 ELSE 0 END DESC,
         sale_price DESC NULLS LAST, date_sold DESC NULLS LAST, listing_id DESC NULLS LAST) AS place
  FROM ends JOIN c ON c.sale_no = ends.sale_no AND c.changed_at < ends.month + INTERVAL 1 MONTH),
parties AS (SELECT DISTINCT sale_no, agent_id, commission_rate FROM c JOIN pairs USING (listing_id) JOIN a USING (agent_id)),
amounts AS (
  SELECT r.sale_no, month, q.agent_id, CASE WHEN change_type IS DISTINCT FROM 'cancel' AND pairs.agent_id IS NOT NULL
         THEN coalesce(sale_price * commission_rate, 0) ELSE 0 END AS amount
  FROM ranked r JOIN parties q ON q.sale_no = r.sale_no
  LEFT JOIN pairs ON pairs.listing_id = r.listing_id AND pairs.agent_id = q.agent_id WHERE place = 1),
steps AS (SELECT agent_id, month, amount - lag(amount, 1, 0) OVER (PARTITION BY sale_no, agent_id ORDER BY month) AS d FROM amounts)
SELECT agent_id, month, count(*) AS changed_sales, sum(greatest(d, 0)) AS earned, sum(least(d, 0)) AS reclaimed
FROM steps WHERE d <> 0 GROUP BY agent_id, month
"""

AGENT_CLIENT_RETENTION_SQL = CLEAN_TABLES + CURRENT_SALES + _PAIRS + """
, bought AS (SELECT DISTINCT person_id, sale_no, listing_id, date_sold FROM buyer_persons JOIN current_sales USING (sale_no)
             WHERE person_id IS NOT NULL AND date_sold IS NOT NULL),
steps AS (SELECT *, lead(sale_no) OVER w AS next_sale, lead(listing_id) OVER w AS next_listing
          FROM bought WINDOW w AS (PARTITION BY person_id ORDER BY date_sold, sale_no))
SELECT agent_id, count(*) AS purchases, count(next_sale) AS followed, count(*) FILTER (kept) AS kept,
       CASE WHEN count(next_sale) > 0 THEN count(*) FILTER (kept) * 100.0 / count(next_sale) END AS retention_pct
FROM (SELECT pairs.agent_id, next_sale, EXISTS (SELECT 1 FROM pairs p WHERE p.listing_id = next_listing AND p.agent_id = pairs.agent_id) AS kept
      FROM steps JOIN pairs USING (listing_id)) GROUP BY agent_id
"""
