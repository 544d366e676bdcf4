"""Data-quality queries: key audit, city spelling variants, duplicate listing
versions and validation of listings before they feed pricing queries.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.plans.sqlbase import CLEAN_TABLES
from estatelens.schemas import LISTINGS, TABLES


def _key_rules(df: DataFrame, table: str, key: str) -> DataFrame:
    stats = df.agg(F.count_if(F.col(key).isNull()).alias("nulls"),
                   (F.count(key) - F.count_distinct(key)).alias("dups"))
    return stats.select(
        F.explode(F.array(
            F.struct(F.lit(f"{table}_null_key").alias("rule"), F.col("nulls").alias("violations")),
            F.struct(F.lit(f"{table}_duplicate_key").alias("rule"), F.col("dups").alias("violations")),
        )).alias("r")).select("r.rule", "r.violations")


def _orphans(df: DataFrame, ref: str, target: DataFrame, target_key: str, rule: str) -> DataFrame:
    keys = target.select(F.col(target_key).alias(ref)).where(F.col(ref).isNotNull())
    orphans = df.select(ref).where(F.col(ref).isNotNull()).join(keys, ref, "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(rule).alias("rule"), "violations")


def audit_keys(listings: DataFrame, attributes: DataFrame, agents: DataFrame,
               sales: DataFrame, buyers: DataFrame) -> DataFrame:
    """Null keys, duplicate keys and orphan references: twelve (rule, violations) rows.

    A duplicate count is rows with a non-null key minus distinct non-null keys.
    Buyers reference sales through sale_id = home_sales.listing_id.
    """
    parts = [
        _key_rules(listings, "listings", "listing_id"),
        _key_rules(attributes, "property_attributes", "attribute_id"),
        _key_rules(agents, "agents", "agent_id"),
        _key_rules(buyers, "buyers", "buyer_id"),
        _orphans(listings, "agent_id", agents, "agent_id", "listings_orphan_agent"),
        _orphans(attributes, "listing_id", listings, "listing_id", "property_attributes_orphan_listing"),
        _orphans(sales, "listing_id", listings, "listing_id", "home_sales_orphan_listing"),
        _orphans(buyers, "sale_id", sales, "listing_id", "buyers_orphan_sale"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _key_sql(table: str, alias: str, key: str) -> str:
    return (f"SELECT '{table}_null_key' AS rule, count(*) FILTER (WHERE {key} IS NULL) AS violations FROM {alias}\n"
            f"UNION ALL SELECT '{table}_duplicate_key', count({key}) - count(DISTINCT {key}) FROM {alias}")


def _orphan_sql(rule: str, alias: str, ref: str, target: str, key: str) -> str:
    return (f"SELECT '{rule}', count(*) FROM {alias} WHERE {ref} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {target} t WHERE t.{key} = {alias}.{ref})")


AUDIT_KEYS_SQL = CLEAN_TABLES + "\n" + "\nUNION ALL ".join([
    _key_sql("listings", "l", "listing_id"),
    _key_sql("property_attributes", "p", "attribute_id"),
    _key_sql("agents", "a", "agent_id"),
    _key_sql("buyers", "b", "buyer_id"),
    _orphan_sql("listings_orphan_agent", "l", "agent_id", "a", "agent_id"),
    _orphan_sql("property_attributes_orphan_listing", "p", "listing_id", "l", "listing_id"),
    _orphan_sql("home_sales_orphan_listing", "s", "listing_id", "l", "listing_id"),
    _orphan_sql("buyers_orphan_sale", "b", "sale_id", "s", "listing_id"),
])


def normalized_city(c: str | Column = "city") -> Column:
    """City without surrounding spaces (U+0020 only), lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def city_name_variants(listings: DataFrame) -> DataFrame:
    """Stored city spellings that differ only by case or surrounding spaces.

    One row per distinct non-null stored city sharing its normalized form with
    another stored spelling, with the rows holding exactly that spelling.
    """
    per_city = (listings.where(F.col("city").isNotNull())
                .groupBy("city").agg(F.count(F.lit(1)).alias("listings"))
                .withColumn("normalized_city", normalized_city()))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalized_city"))
    return (per_city.withColumn("_spellings", spellings).where(F.col("_spellings") > 1)
            .select("city", "normalized_city", "listings"))


CITY_NAME_VARIANTS_SQL = CLEAN_TABLES + """
, per_city AS (SELECT city, lower(trim(city, ' ')) AS normalized_city, count(*) AS listings
               FROM l WHERE city IS NOT NULL GROUP BY city)
SELECT city, normalized_city, listings FROM per_city
WHERE normalized_city IN (SELECT normalized_city FROM per_city GROUP BY 1 HAVING count(*) > 1)
"""


def duplicate_listing_versions(listings: DataFrame) -> DataFrame:
    """Listing ids on two or more rows, with rows and distinct versions.

    Versions compare all nine columns with nulls equal; 1 means exact repeats.
    """
    versions = listings.groupBy(*LISTINGS.fieldNames()).agg(F.count(F.lit(1)).alias("_rows"))
    return (versions.groupBy("listing_id")
            .agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows") >= 2))


DUPLICATE_LISTING_VERSIONS_SQL = CLEAN_TABLES + """
, v AS (SELECT listing_id, count(*) AS n FROM l
        GROUP BY listing_id, city, property_type, price, sqft, agent_id, date_listed, latitude, longitude)
SELECT listing_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions FROM v GROUP BY listing_id HAVING sum(n) >= 2
"""

# Validation rules for listings, in the order they are checked.
LISTING_RULES = ["missing_price", "non_positive_price", "missing_area", "non_positive_area",
                 "missing_date", "unknown_agent"]


def listing_failure(known_agent: Column) -> Column:
    """Name of the first rule a listings row fails, or null if it passes."""
    price, sqft = F.col("price"), F.col("sqft")
    return (F.when(price.isNull(), "missing_price")
            .when(price <= 0, "non_positive_price")
            .when(sqft.isNull(), "missing_area")
            .when(sqft <= 0, "non_positive_area")
            .when(F.col("date_listed").isNull(), "missing_date")
            .when(F.col("agent_id").isNull() | ~known_agent, "unknown_agent"))


def validate_listings(listings: DataFrame, agents: DataFrame) -> DataFrame:
    """Every listings row with ``reason``: its first failed rule, or null."""
    known = agents.select("agent_id").where(F.col("agent_id").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    checked = listings.join(known, "agent_id", "left")
    reason = listing_failure(F.coalesce(F.col("_known"), F.lit(False)))
    return checked.withColumn("reason", reason).select(*LISTINGS.fieldNames(), "reason")


def quarantine_invalid_listings(listings: DataFrame, agents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split listings into (clean rows, quarantined (listing_id, reason) rows)."""
    checked = validate_listings(listings, agents)
    clean = checked.where(F.col("reason").isNull()).drop("reason")
    quarantined = checked.where(F.col("reason").isNotNull()).select("listing_id", "reason")
    return clean, quarantined


QUARANTINE_INVALID_LISTINGS_SQL = CLEAN_TABLES + """
SELECT listing_id, CASE WHEN price IS NULL THEN 'missing_price' WHEN price <= 0 THEN 'non_positive_price'
  WHEN sqft IS NULL THEN 'missing_area' WHEN sqft <= 0 THEN 'non_positive_area'
  WHEN date_listed IS NULL THEN 'missing_date'
  WHEN agent_id IS NULL OR agent_id NOT IN (SELECT agent_id FROM a WHERE agent_id IS NOT NULL) THEN 'unknown_agent'
  END AS reason
FROM l WHERE reason IS NOT NULL
"""


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each table: its rows, non-null values and different non-null values.

    Two loads of the same data have the same profile, so it tells whether one lost a value.
    Each table is read once; values are first made distinct per column, so no task holds all of them."""
    profile = None
    for name, df in tables.items():
        values = df.select(F.posexplode(F.array(*[F.col(f"`{c}`").cast("string") for c in df.columns])).alias("place", "value"))
        counts = (values.groupBy("place", "value").agg(F.count(F.lit(1)).alias("n")).groupBy("place")
                  .agg(F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("filled"),
                       F.count("value").alias("distinct_values")))
        columns = df.sparkSession.createDataFrame(list(enumerate(map(str.lower, df.columns))), "place int, column_name string")
        rows = columns.join(counts, "place", "left").select(
            F.lit(name.lower()).alias("table_name"), "column_name",
            *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "filled", "distinct_values")))
        profile = rows if profile is None else profile.unionByName(rows)
    return profile


PROFILE_COLUMNS_SQL = CLEAN_TABLES + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count({column}) AS filled, "
    f"count(DISTINCT {column}) AS distinct_values FROM {alias}"
    for alias, table in {"l": "listings", "p": "property_attributes", "a": "agents", "s": "home_sales", "b": "buyers"}.items()
    for column in TABLES[table].fieldNames())
