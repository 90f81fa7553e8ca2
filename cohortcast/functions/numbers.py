"""Null-aware arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_sql(num: str, den: str) -> str:
    """SQL text of :func:`ratio` for two column names or SQL expressions."""
    return f"try_divide(CAST({num} AS DOUBLE), nullif(CAST({den} AS DOUBLE), 0D))"


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when either side is NULL or den is 0 (never infinity)."""
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(ratio_sql(f"`{num}`", f"`{den}`"))
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), F.nullif(d.cast("double"), F.lit(0.0)))


def null_as_zero(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(0.0))
