"""Column-level helpers built from Spark's own expressions (no Python UDFs)."""

from cohortcast.functions.dates import age_in_days, align_to_year, epoch_day, week_start
from cohortcast.functions.numbers import null_as_zero, ratio
from cohortcast.functions.predicates import in_range, paid_traffic, same_or_both_null

__all__ = [
    "age_in_days", "align_to_year", "epoch_day", "week_start",
    "null_as_zero", "ratio",
    "in_range", "paid_traffic", "same_or_both_null",
]
