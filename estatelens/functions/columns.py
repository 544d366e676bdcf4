"""Reusable column expressions.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
it stays inside whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088  # mean Earth radius used for great-circle distances


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN means missing in pandas-style exports; Spark's avg would turn it into NaN."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def price_per_sqft(price: str | Column = "price", sqft: str | Column = "sqft") -> Column:
    """price / sqft, or null when either side is null or the area is zero."""
    return F.try_divide(_col(price), _col(sqft))


def round_half_up(c: str | Column, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, halves away from zero (Spark's ``round``)."""
    return F.round(_col(c), scale)


def band(value: str | Column, edges: Sequence[tuple[str, float]], last: str,
         inclusive: bool = True) -> Column:
    """Label ``value`` with the first band whose upper edge it does not pass.

    ``edges`` is ``[(label, upper), ...]`` in ascending order; a value above every
    edge, or null, falls in ``last``. ``inclusive`` chooses ``<=`` or ``<``.
    """
    v = _col(value)
    expr = None
    for label, upper in edges:
        test = v <= upper if inclusive else v < upper
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return expr.otherwise(last)


def band_order(label: str | Column, labels: Sequence[str]) -> Column:
    """Position of a band label in ``labels`` (for ORDER BY band position)."""
    lab = _col(label)
    expr = None
    for pos, name in enumerate(labels):
        expr = F.when(lab == name, pos) if expr is None else expr.when(lab == name, pos)
    return expr.otherwise(len(labels))


def share_of_total(count_col: str | Column, *partition_by: str) -> Column:
    """``count * 100 / sum(count)`` over the partition (whole frame if none).

    Use it after a ``groupBy`` so the window sees one row per group, never raw rows.
    """
    c = _col(count_col)
    return c * 100.0 / F.sum(c).over(Window.partitionBy(*partition_by))


def month_start(d: str | Column) -> Column:
    """First day of the date's calendar month, as a date."""
    return F.trunc(_col(d), "month")


def haversine_km(lat1: str | Column, lon1: str | Column,
                 lat2: str | Column, lon2: str | Column) -> Column:
    """Great-circle distance in km on a sphere of the mean Earth radius."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
