"""The listing explorer: the joined row set, its filters, the default price
range, facet choices, and the summaries drawn beside the result grid.

``listing_details`` joins each listing to its agent (inner: a listing with an
unknown agent is not shown) and to any sales (left: an unsold listing keeps
one row with empty sale columns). ``search_listings`` ANDs the active filters
onto it; each filter is a plain Column predicate, so Catalyst pushes the
listing-side ones into the Parquet scan. The price bounds are a scalar
subquery, never collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions import month_start, share_of_total
from estatelens.plans.sqlbase import CLEAN_TABLES

DETAIL_COLUMNS = ["listing_id", "city", "property_type", "price", "date_listed", "agent_name",
                  "date_sold", "days_on_market", "latitude", "longitude"]

DateLike = dt.date | str


def listing_details(listings: DataFrame, agents: DataFrame, sales: DataFrame) -> DataFrame:
    """Each listing with its agent's name and any sale rows (one row per sale)."""
    with_agent = listings.join(
        agents.select("agent_id", F.col("name").alias("agent_name")), "agent_id", "inner")
    with_sales = with_agent.join(sales.select("listing_id", "date_sold", "days_on_market"),
                                 "listing_id", "left")
    return with_sales.select(*DETAIL_COLUMNS)


LISTING_DETAILS_FROM = """
FROM l JOIN a ON l.agent_id = a.agent_id LEFT JOIN s ON s.listing_id = l.listing_id"""
LISTING_DETAILS_SELECT = """
SELECT l.listing_id, l.city, l.property_type, l.price, l.date_listed, a.name AS agent_name,
       s.date_sold, s.days_on_market, l.latitude, l.longitude"""

LISTING_DETAILS_SQL = CLEAN_TABLES + LISTING_DETAILS_SELECT + LISTING_DETAILS_FROM


# Filters: each returns a predicate, or None when the filter is not active.

def filter_cities(cities: Sequence[str] | None) -> Column | None:
    """Any of the listed cities; an empty or missing list is no filter."""
    return F.col("city").isin(list(cities)) if cities else None


def filter_property_type(value: str | None) -> Column | None:
    """Exact, case-sensitive type; None means all types."""
    return F.col("property_type") == value if value is not None else None


def filter_agent(value: str | None) -> Column | None:
    """The agent's display name (every agent with that name matches)."""
    return F.col("agent_name") == value if value is not None else None


def filter_price(lo: float | Column, hi: float | Column) -> Column:
    """Inclusive price range; a missing price never passes."""
    return F.col("price").between(lo, hi)


def _date_range(column: str, start: DateLike | None, end: DateLike | None) -> Column | None:
    if start is None or end is None:
        return None
    return F.col(column).between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def filter_date_listed(start: DateLike | None, end: DateLike | None) -> Column | None:
    """Inclusive listed-date range; active only when both ends are given."""
    return _date_range("date_listed", start, end)


def filter_date_sold(start: DateLike | None, end: DateLike | None) -> Column | None:
    """Inclusive sold-date range; active only with both ends. Drops unsold listings."""
    return _date_range("date_sold", start, end)


def price_bounds(listings: DataFrame) -> DataFrame:
    """Lowest and highest price, truncated toward zero to whole numbers (one row)."""
    return listings.agg(F.min("price").cast("long").alias("min_p"),
                        F.max("price").cast("long").alias("max_p"))


PRICE_BOUNDS_SQL = CLEAN_TABLES + """
SELECT CAST(trunc(min(price)) AS BIGINT) AS min_p, CAST(trunc(max(price)) AS BIGINT) AS max_p FROM l
"""


def default_price_range(listings: DataFrame) -> tuple[Column, Column]:
    """The slider's default range as two scalar subqueries over ``price_bounds``."""
    bounds = price_bounds(listings)
    return bounds.select("min_p").scalar(), bounds.select("max_p").scalar()


def search_listings(listings: DataFrame, agents: DataFrame, sales: DataFrame, *,
                    cities: Sequence[str] | None = None,
                    property_type: str | None = None,
                    agent: str | None = None,
                    price_range: tuple[float, float] | None = None,
                    date_field: str | None = None,
                    date_range: tuple[DateLike | None, DateLike | None] | None = None) -> DataFrame:
    """``listing_details`` restricted by the AND of the active filters.

    ``price_range`` defaults to the full truncated range of listed prices, so a
    missing price never passes and a fractional top price is excluded.
    ``date_field`` is 'date_listed' or 'date_sold'; the date filter applies only
    when both ends of ``date_range`` are given. Adding a filter never adds rows.
    """
    lo, hi = price_range if price_range is not None else default_price_range(listings)
    preds = [filter_cities(cities), filter_property_type(property_type), filter_agent(agent),
             filter_price(lo, hi)]
    if date_field is not None and date_range is not None:
        start, end = date_range
        if date_field == "date_listed":
            preds.append(filter_date_listed(start, end))
        elif date_field == "date_sold":
            preds.append(filter_date_sold(start, end))
        else:
            raise ValueError(f"date_field must be 'date_listed' or 'date_sold', not {date_field!r}")
    out = listing_details(listings, agents, sales)
    for p in preds:
        if p is not None:
            out = out.where(p)
    return out


_DEFAULT_RANGE = """
l.price BETWEEN (SELECT trunc(min(price)) FROM l) AND (SELECT trunc(max(price)) FROM l)"""

# The unfiltered matches: every detail row within the default price range.
EXPLORER_MATCHES_SQL = CLEAN_TABLES + LISTING_DETAILS_SELECT + LISTING_DETAILS_FROM + "\nWHERE" + _DEFAULT_RANGE

SEARCH_LISTINGS_SQL = CLEAN_TABLES + LISTING_DETAILS_SELECT + LISTING_DETAILS_FROM + """
WHERE l.city IN ('Belmora', 'Halvik') AND l.property_type = 'Apartment'
  AND l.price BETWEEN 500000 AND 2000000
  AND s.date_sold BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
"""

SEARCH_AGENT_LISTED_WINDOW_SQL = CLEAN_TABLES + LISTING_DETAILS_SELECT + LISTING_DETAILS_FROM + """
WHERE a.name = 'Crestline Metro Realty Desk'
  AND l.date_listed BETWEEN DATE '2023-01-01' AND DATE '2023-06-30'
  AND""" + _DEFAULT_RANGE


def facet_values(listings: DataFrame, agents: DataFrame) -> DataFrame:
    """Distinct cities, property types and agent names as (facet, value) rows.

    Values are exact (case, spaces and Unicode form matter); a null is one row.
    """
    def facet(df: DataFrame, name: str, column: str) -> DataFrame:
        return df.select(F.lit(name).alias("facet"), F.col(column).alias("value")).distinct()

    return (facet(listings, "city", "city")
            .unionByName(facet(listings, "property_type", "property_type"))
            .unionByName(facet(agents, "agent_name", "name")))


FACET_VALUES_SQL = CLEAN_TABLES + """
SELECT DISTINCT 'city' AS facet, city AS value FROM l
UNION ALL SELECT DISTINCT 'property_type', property_type FROM l
UNION ALL SELECT DISTINCT 'agent_name', name FROM a
"""


def active_listing_points(matches: DataFrame) -> DataFrame:
    """Coordinates of matches with no sale date and both coordinates present.

    Duplicates and (0, 0) are kept; a sale row without a date counts as unsold.
    """
    return (matches.where(F.col("date_sold").isNull())
            .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select("latitude", "longitude"))


ACTIVE_LISTING_POINTS_SQL = CLEAN_TABLES + f"""
SELECT latitude, longitude FROM ({LISTING_DETAILS_SELECT} {LISTING_DETAILS_FROM} WHERE {_DEFAULT_RANGE}) x
WHERE date_sold IS NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
"""


def search_avg_price_by_city(matches: DataFrame) -> DataFrame:
    """Mean list price of the matches per non-null city, in city order."""
    return (matches.where(F.col("city").isNotNull())
            .groupBy("city").agg(F.avg("price").alias("price")).orderBy("city"))


SEARCH_AVG_PRICE_BY_CITY_SQL = CLEAN_TABLES + f"""
SELECT city, avg(price) AS price FROM ({LISTING_DETAILS_SELECT} {LISTING_DETAILS_FROM} WHERE {_DEFAULT_RANGE}) x
WHERE city IS NOT NULL GROUP BY city ORDER BY city
"""


def search_type_distribution(matches: DataFrame) -> DataFrame:
    """Count and percentage of each non-null property type, largest first."""
    counts = (matches.where(F.col("property_type").isNotNull())
              .groupBy("property_type").agg(F.count(F.lit(1)).alias("listings")))
    return (counts.withColumn("percentage", share_of_total("listings"))
            .orderBy(F.col("listings").desc(), "property_type"))


SEARCH_TYPE_DISTRIBUTION_SQL = CLEAN_TABLES + f"""
SELECT property_type, count(*) AS listings, count(*) * 100.0 / sum(count(*)) OVER () AS percentage
FROM ({LISTING_DETAILS_SELECT} {LISTING_DETAILS_FROM} WHERE {_DEFAULT_RANGE}) x
WHERE property_type IS NOT NULL GROUP BY property_type ORDER BY listings DESC, property_type
"""


def search_monthly_sales(matches: DataFrame) -> DataFrame:
    """Sold matches per month (first day); empty months are absent."""
    return (matches.where(F.col("date_sold").isNotNull())
            .groupBy(month_start("date_sold").alias("month"))
            .agg(F.count(F.lit(1)).alias("sales_count")).orderBy("month"))


SEARCH_MONTHLY_SALES_SQL = CLEAN_TABLES + f"""
SELECT CAST(date_trunc('month', date_sold) AS DATE) AS month, count(*) AS sales_count
FROM ({LISTING_DETAILS_SELECT} {LISTING_DETAILS_FROM} WHERE {_DEFAULT_RANGE}) x
WHERE date_sold IS NOT NULL GROUP BY 1 ORDER BY 1
"""


#: The explorer's drop-down filters.
CHOICES = ("city", "property_type", "agent_name")


def summary_cells(matches: DataFrame) -> DataFrame:
    """The matches counted per city, type, agent and month of sale, from which both cubes are added up."""
    sold, placed = F.col("date_sold").isNotNull(), F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return (matches.groupBy(*CHOICES, month_start("date_sold").alias("month"))
            .agg(F.count(F.lit(1)).alias("matches"), F.sum("price").alias("price"),
                 F.count_if(~sold & placed).alias("map_points"), F.count_if(sold).alias("sales")))


def _per_choice(cells: DataFrame, fixed: Sequence[str], *sums: Column) -> DataFrame:
    """Sums for every way to fix or leave open each of ``CHOICES``; null means open, so a null value can't be chosen."""
    sets = [[*chosen, *fixed] for n in range(len(CHOICES) + 1) for chosen in combinations(CHOICES, n)]
    grouped = cells.groupingSets(sets, *CHOICES, *fixed).agg(*sums, *(F.grouping(c).alias(f"_open_{c}") for c in CHOICES))
    for c in CHOICES:
        grouped = grouped.where((F.col(f"_open_{c}") == 1) | F.col(c).isNotNull()).drop(f"_open_{c}")
    return grouped


def explorer_summary_cube(cells: DataFrame) -> DataFrame:
    """Number of matches, mean price, points on the map and sales for every choice of filters that has a match."""
    return _per_choice(cells, [], F.sum("matches").alias("matches"), (F.sum("price") / F.sum("matches")).alias("avg_price"),
                       F.sum("map_points").alias("map_points"), F.sum("sales").alias("sales"))


def explorer_monthly_cube(cells: DataFrame) -> DataFrame:
    """Sales per month for every choice of filters, without empty months."""
    return _per_choice(cells.where("month IS NOT NULL"), ["month"], F.sum("sales").alias("sales"))


_MATCHES = CLEAN_TABLES + f"""
, m AS ({LISTING_DETAILS_SELECT} {LISTING_DETAILS_FROM} WHERE {_DEFAULT_RANGE})"""
_CHOSEN = """
HAVING (grouping(city) = 1 OR city IS NOT NULL) AND (grouping(property_type) = 1 OR property_type IS NOT NULL)
  AND (grouping(agent_name) = 1 OR agent_name IS NOT NULL)"""

EXPLORER_SUMMARY_CUBE_SQL = _MATCHES + """
SELECT city, property_type, agent_name, count(*) AS matches, avg(price) AS avg_price,
       count(*) FILTER (date_sold IS NULL AND latitude IS NOT NULL AND longitude IS NOT NULL) AS map_points, count(date_sold) AS sales
FROM m GROUP BY CUBE (city, property_type, agent_name)""" + _CHOSEN

EXPLORER_MONTHLY_CUBE_SQL = _MATCHES + """
SELECT city, property_type, agent_name, CAST(date_trunc('month', date_sold) AS DATE) AS month, count(*) AS sales
FROM m WHERE date_sold IS NOT NULL GROUP BY CUBE (city, property_type, agent_name), 4""" + _CHOSEN


@dataclass(frozen=True)
class ExplorerPage:
    """Everything one explorer refresh shows, as lazy DataFrames."""

    facets: DataFrame
    bounds: DataFrame
    matches: DataFrame
    points: DataFrame
    avg_price_by_city: DataFrame
    type_distribution: DataFrame
    monthly_sales: DataFrame

    def panels(self) -> dict[str, DataFrame]:
        return {"facets": self.facets, "bounds": self.bounds, "points": self.points,
                "avg_price_by_city": self.avg_price_by_city,
                "type_distribution": self.type_distribution, "monthly_sales": self.monthly_sales}


def explorer_page(listings: DataFrame, agents: DataFrame, sales: DataFrame, **filters) -> ExplorerPage:
    """The matches for ``filters`` (default: none) and every summary drawn from them."""
    matches = search_listings(listings, agents, sales, **filters)
    return ExplorerPage(
        facets=facet_values(listings, agents),
        bounds=price_bounds(listings),
        matches=matches,
        points=active_listing_points(matches),
        avg_price_by_city=search_avg_price_by_city(matches),
        type_distribution=search_type_distribution(matches),
        monthly_sales=search_monthly_sales(matches),
    )
