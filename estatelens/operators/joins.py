"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where null equals null (a null group key is a real group).

    Output: ``left``'s columns, then ``right``'s non-key columns.
    """
    keys = list(keys)
    lt, rt = left.alias("_l"), right.alias("_r")
    cond = None
    for k in keys:
        term = F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}"))
        cond = term if cond is None else cond & term
    right_cols = [F.col(f"_r.`{c}`") for c in right.columns if c not in keys]
    return lt.join(rt, cond, how).select("_l.*", *right_cols)
