"""Cumulative revenue curves in long form: (keys..., day, value).

Long form is the canonical shape.  Wide ``day_N`` columns appear only at
the edges (:func:`curve_pivot`), with an explicit list of ages so the
schema never depends on the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.functions.numbers import ratio_sql


def _last_age_sql(as_of: dt.date, horizon: int) -> str:
    return f"least({int(horizon)}, datediff(DATE'{as_of.isoformat()}', install_date) - 1)"


def _last_age(as_of: dt.date, horizon: int):
    """Oldest complete age of a cohort: min(horizon, as_of - install_date - 1)."""
    return F.least(F.lit(horizon), F.datediff(F.lit(as_of), F.col("install_date")) - 1)


def exact_sum(column: str) -> Column:
    """Sum of amounts at a fixed scale of 12 decimals.

    The result does not depend on the order of the rows, so a day without
    revenue leaves a running total exactly as it was.  Amounts that are no
    number are skipped.
    """
    return F.sum(F.expr(f"try_cast({column} AS DECIMAL(38, 12))"))


def dense_cumulative_curve(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    horizon: int,
    as_of: dt.date,
    out: str = "revenue_cumulative",
) -> DataFrame:
    """Fill ages without revenue with 0 and take the running total.

    One row per cohort and age 0 .. min(horizon, as_of - install_date - 1);
    ``keys`` must contain ``install_date``.  Rows at negative ages or beyond
    the range are ignored, but a cohort holding only such rows still gets
    an all-zero curve.  Cohorts installed on or after ``as_of`` get no rows.

    Plan: one aggregation per cohort gathers its at most ``horizon + 1``
    in-range (day, value) pairs into a map; the ages are generated with
    ``sequence`` and the running total is a window over the same cohort
    keys, so it reuses the aggregation's partitioning.  No join, and no
    window partition exceeds ``horizon + 1`` rows.
    """
    keys = list(keys)
    last = _last_age(as_of, horizon)
    in_range = (F.col("day") >= 0) & (F.col("day") <= last)
    per_cohort = (
        df.filter(F.col("install_date") < F.lit(as_of))
        .groupBy(*keys)
        .agg(
            F.map_from_entries(
                F.collect_list(F.when(in_range, F.struct(F.col("day"), F.coalesce(F.col(value), F.lit(0.0)))))
            ).alias("_by_day")
        )
    )
    spine = per_cohort.select(*keys, "_by_day", F.explode(F.sequence(F.lit(0), last)).alias("day"))
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spine.select(
        *keys,
        "day",
        F.coalesce(exact_sum("try_element_at(_by_day, day)").over(w).cast("double"), F.lit(0.0)).alias(out),
    )


def checkpoint_values(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    days: Sequence[int],
    horizon: int,
    as_of: dt.date,
) -> DataFrame:
    """Cumulative value at the listed ages straight from sparse daily rows.

    Equals :func:`dense_cumulative_curve` read at ``days`` (NULL where the
    cohort has not reached the age), without generating the dense rows: one
    aggregation with a conditional sum per age.  Columns are ``day_N``.
    """
    last = _last_age(as_of, horizon)
    aggs = []
    for d in days:
        reached = F.lit(d) <= F.max(last)
        s = F.coalesce(
            F.sum(F.when((F.col("day") >= 0) & (F.col("day") <= d), F.coalesce(F.col(value), F.lit(0.0)))),
            F.lit(0.0),
        )
        aggs.append(F.when(reached, s).alias(f"day_{d}"))
    return df.filter(F.col("install_date") < F.lit(as_of)).groupBy(*keys).agg(*aggs)


def checkpoint_sums(
    df: DataFrame,
    group_keys: Sequence[str],
    value: str,
    days: Sequence[int],
    horizon: int,
    as_of: dt.date,
) -> DataFrame:
    """Per group, the sum over its daily cohorts of the cumulative value at each age.

    S(a) = sum of ``value`` over rows with 0 <= day <= a of cohorts that have
    reached age a (a <= min(horizon, as_of - install_date - 1)); a cohort
    that has not reached a adds 0, and so does a group with no rows there.
    Each row's cohort age limit depends only on its install date, so this is
    a single aggregation by ``group_keys``.  Columns are ``day_N``.
    """
    last = _last_age_sql(as_of, horizon)
    aggs = [
        F.expr(
            f"coalesce(sum(CASE WHEN day >= 0 AND day <= {int(d)} AND {int(d)} <= {last} "
            f"THEN coalesce(`{value}`, 0D) END), 0D)"
        ).alias(f"day_{d}")
        for d in days
    ]
    return df.filter(F.col("install_date") < F.lit(as_of)).groupBy(*group_keys).agg(*aggs)


def curve_pivot(
    curve: DataFrame, keys: Sequence[str], days: Sequence[int], value: str = "revenue_cumulative",
    strict: bool = True,
) -> DataFrame:
    """Long curve to one ``day_N`` column per listed age.

    A missing cell is NULL.  With ``strict``, two rows for one cell raise an
    error instead of being combined.
    """
    cols = []
    for d in days:
        v = f"max(CASE WHEN day = {int(d)} THEN `{value}` END)"
        if strict:
            v = (
                f"CASE WHEN count(CASE WHEN day = {int(d)} THEN 1 END) > 1 "
                f"THEN CAST(raise_error('curve_pivot: several rows for day {int(d)} of one key') AS DOUBLE) ELSE {v} END"
            )
        cols.append(F.expr(v).alias(f"day_{d}"))
    return curve.filter(F.col("day").isin(list(days))).groupBy(*keys).agg(*cols)


def unpivot_days(wide: DataFrame, keys: Sequence[str], days: Sequence[int], out: str = "revenue_cumulative") -> DataFrame:
    """Inverse of :func:`curve_pivot`: ``day_N`` columns back to rows, NULLs kept."""
    pairs = ", ".join(f"struct({int(d)} AS day, CAST(`day_{d}` AS DOUBLE) AS `{out}`)" for d in days)
    return wide.select(*keys, F.expr(f"inline(array({pairs}))"))


def curve_rollup(curve: DataFrame, keys: Sequence[str], horizon: int, value: str = "revenue_cumulative") -> DataFrame:
    """Sum daily cohort curves to a coarser grain for every age 0 .. horizon.

    A cohort with no row at an age adds 0, so the rolled-up curve sags as
    younger cohorts drop out and reads 0 past every cohort's last age.
    """
    keys = list(keys)
    summed = curve.groupBy(*keys, "day").agg(exact_sum(f"`{value}`").cast("double").alias("_v"))
    per_group = summed.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("day", "_v"))).alias("_by_day"))
    return per_group.select(
        *keys,
        F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("day"),
        "_by_day",
    ).select(*keys, "day", F.coalesce(F.try_element_at("_by_day", F.col("day")), F.lit(0.0)).alias(value))


def growth_from_wide(wide: DataFrame, keys: Sequence[str], checkpoints: Sequence[int], horizon: int) -> DataFrame:
    """Long (keys, day, growth) from ``day_N`` totals: growth = day_H / day_d."""
    pairs = ", ".join(
        f"struct({int(d)} AS day, {ratio_sql(f'`day_{horizon}`', f'`day_{d}`')} AS growth)" for d in checkpoints
    )
    return wide.select(*keys, F.expr(f"inline(array({pairs}))"))


def growth_multipliers(
    curve: DataFrame, keys: Sequence[str], checkpoints: Sequence[int], horizon: int, value: str = "revenue_cumulative",
    missing_is_zero: bool = True,
) -> DataFrame:
    """G(d) = sum of C(horizon) / sum of C(d) per group: a ratio of sums.

    A member with no value at an age adds 0; G(d) is NULL when the
    denominator is 0.  With ``missing_is_zero`` off, an age at which a group
    has no value at all is unknown, and so is every ratio that needs it.
    One row per group and checkpoint.
    """
    days = list(checkpoints) + [horizon]
    total = "coalesce(sum({0}), 0D)" if missing_is_zero else "sum({0})"
    sums = curve.groupBy(*keys).agg(
        *[F.expr(total.format(f"CASE WHEN day = {int(d)} THEN `{value}` END")).alias(f"day_{d}") for d in days]
    )
    return growth_from_wide(sums, keys, checkpoints, horizon)
