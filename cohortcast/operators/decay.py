"""Geometric-decay completion of young curves.

For a cumulative curve C over ages 0..H:

    increment  D(d) = C(d) - C(d-1), NULL when not positive        d = 1..H
    ratio      R(d) = D(d) / D(d-1)                                d >= decay_start + 2
    rate       r    = mean over curves of (mean over d of R(d))    unweighted
    filled     F(d) = D(a) * r^(d-a), a = latest age <= d with D(a) observed
    completed  C'(d) = C(0) + F(1) + ... + F(d)

F(1) is never imputed: a curve whose first increment is NULL has a NULL
completed value at every age from 1 on.  The closed form of F replaces the
step-by-step recurrence ``F(d) = F(d-1) * r``; both give the same numbers.

The power is taken in log space, D(a) * r^k = exp(ln D(a) + k ln r), which
stays finite wherever the step-by-step product does (D(a) > 0, and r > 0
as a mean of ratios of positive increments).

All steps are windows over one curve (at most H + 1 rows) ordered by age.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.functions import ratio


def _by_age(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy("day")


def _increment(value: str, keys: Sequence[str]):
    prev = F.lag(value).over(_by_age(keys))
    diff = F.col(value) - prev
    return F.when(diff > 0, diff)


def _with_increment(curve: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    return curve.select(*keys, "day", value, _increment(value, keys).alias("increment"))


def curve_increments(curve: DataFrame, keys: Sequence[str], value: str = "revenue_cumulative") -> DataFrame:
    """Positive day-over-day increments, ages 1 onward; flat or falling days are NULL.

    Running totals are sums at a fixed scale, so a flat day differs by exactly 0.
    """
    return curve.select(*keys, "day", _increment(value, keys).alias("increment")).filter(F.col("day") >= 1)


def decay_ratios(increments: DataFrame, keys: Sequence[str], decay_start: int) -> DataFrame:
    """Ratios of consecutive increments from ``decay_start + 2`` on, with each curve's mean.

    This table is also the diagnostic view of the fit: one row per curve and age.
    """
    r = ratio(F.col("increment"), F.lag("increment").over(_by_age(keys)))
    ratios = increments.select(*keys, "day", r.alias("ratio")).filter(F.col("day") >= decay_start + 2)
    return ratios.withColumn("curve_mean", F.avg("ratio").over(Window.partitionBy(*keys)))


def decay_rate(ratios: DataFrame, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Mean over curves of each curve's mean ratio, and how many curves.

    With no ``by`` columns the result is one row (NULL rate when no curve has
    a ratio).  With ``by`` (for example the app, or platform and tier) it is
    one row per group that has a qualifying curve.
    """
    per_curve = ratios.groupBy(*keys).agg(F.first("curve_mean", ignorenulls=True).alias("curve_mean"))
    qualified = per_curve.filter(F.col("curve_mean").isNotNull())
    grouped = qualified.groupBy(*by) if by else qualified
    return grouped.agg(F.avg("curve_mean").alias("decay_rate"), F.count(F.lit(1)).alias("curves"))


def curve_completion(curve: DataFrame, rate: DataFrame, keys: Sequence[str], value: str = "revenue_cumulative") -> DataFrame:
    """Extend curves by geometric decay from each curve's last observed increment.

    ``rate`` is :func:`decay_rate` grouped by a non-empty subset of ``keys``
    (the app for one rate per app, or segment columns); curves without a
    rate get NULL filled terms.  The rate frame has one row per group, a
    handful of rows, so it is broadcast.  Increments are recomputed inside
    the same window pass, so the curve is read once and never self-joined.
    """
    keys = list(keys)
    rate_keys = [c for c in rate.columns if c in keys]
    if not rate_keys:
        raise ValueError("rate must be keyed by at least one of the curve keys")
    r = F.broadcast(rate.select(*rate_keys, "decay_rate"))
    base = _with_increment(curve, keys, value)
    base = base.join(r, rate_keys, "left")
    run = _by_age(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_inc = F.last("increment", ignorenulls=True).over(run)
    last_age = F.last(F.when(F.col("increment").isNotNull(), F.col("day")), ignorenulls=True).over(run)
    filled = (
        base.withColumn("_a", last_age)
        .withColumn("_d_a", last_inc)
        .withColumn(
            "_f",
            F.when(F.col("day") == 0, F.col(value))
            .when(F.col("increment").isNotNull(), F.col("increment"))
            .when(F.col("day") == 1, F.lit(None).cast("double"))
            .otherwise(F.exp(F.ln("_d_a") + (F.col("day") - F.col("_a")) * F.ln("decay_rate"))),
        )
    )
    nulls_so_far = F.sum(F.when(F.col("_f").isNull(), 1).otherwise(0)).over(run)
    total = F.sum("_f").over(run)
    return filled.select(*keys, "day", F.when(nulls_so_far == 0, total).alias(value))
