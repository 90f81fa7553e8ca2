"""Date arithmetic on columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def lit_date(d: dt.date) -> Column:
    return F.lit(d).cast("date")


def week_start(date_col: Column | str) -> Column:
    """Monday on or before the date, as a DATE (``trunc`` keeps the type)."""
    return F.trunc(F.col(date_col) if isinstance(date_col, str) else date_col, "week")


def age_in_days(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later`` as INT (negative when earlier is later)."""
    return F.datediff(later, earlier)


def align_to_year(date_col: Column | str, year: int) -> Column:
    """Same month and day in ``year``; 29 February becomes 28 February.

    ``add_months`` clamps to the end of the month, which is exactly the
    wanted treatment of leap days.
    """
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.add_months(c, (F.lit(year) - F.year(c)) * 12)


def epoch_day(ts_col: Column | str) -> Column:
    """UTC calendar day of a timestamp as days since 1970-01-01.

    Independent of the session time zone, unlike ``to_date``.
    """
    c = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int")
