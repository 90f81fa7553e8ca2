"""Row filters shared by the cohort jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def paid_traffic(
    apps: Sequence[str],
    platforms: Sequence[str],
    organic_label: str,
    app_col: str = "app_name",
    platform_col: str = "platform",
    source_col: str = "source",
) -> Column:
    """App and platform in the lists, and the source not organic.

    Matching is exact and case-sensitive.  A NULL source compares to NULL and
    so drops the row, as a SQL ``<>`` does.
    """
    return (
        F.col(app_col).isin(list(apps))
        & F.col(platform_col).isin(list(platforms))
        & (F.col(source_col) != F.lit(organic_label))
    )


def in_range(c: Column | str, lo: dt.date | None, hi: dt.date | None) -> Column:
    """Half-open ``lo <= c < hi``; a None bound is open."""
    col = F.col(c) if isinstance(c, str) else c
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (col >= F.lit(lo))
    if hi is not None:
        cond = cond & (col < F.lit(hi))
    return cond


def same_or_both_null(left, right, cols: Sequence[str]) -> Column:
    """Join condition on ``cols`` where NULL matches NULL."""
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond
