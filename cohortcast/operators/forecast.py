"""Scoring recent campaign cohorts against the growth targets.

Plan shape: each campaign cohort becomes one wide row of actuals (a pivot
of its checkpoint rows), meets one wide row of multipliers for its aligned
reference week, gets every prediction and break-even target as plain
column expressions, and is expanded to one row per report day with
``inline``.  The only shuffles are the pivot's aggregation and, if the
planner chooses, the target join; the target table is keyed by week, app,
platform and tier, so it is bounded by the calendar and broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.config import RunConfig
from cohortcast.functions import align_to_year, week_start
from cohortcast.functions.numbers import ratio_sql
from cohortcast.operators import curves

TARGET_KEY = ["app_name", "platform", "tier"]


def reference_week_alignment(df: DataFrame, cfg: RunConfig, date_col: str = "install_date") -> DataFrame:
    """Adds ``aligned_date`` (same month and day in the reference year) and its Monday."""
    aligned = align_to_year(date_col, cfg.reference_year)
    return df.withColumn("aligned_date", aligned).withColumn("aligned_week", week_start("aligned_date"))


def campaign_curve_pivot(campaign_revenue: DataFrame, cfg: RunConfig) -> DataFrame:
    """One wide row per campaign cohort; cost and installs are part of the key.

    The (cohort, day) rows are unique by construction of the campaign
    aggregation, so the pivot does not re-check for duplicate cells.
    """
    return curves.curve_pivot(campaign_revenue, list(cfg.campaign_keys), cfg.checkpoints, strict=False)


def targets_wide(targets: DataFrame, cfg: RunConfig) -> DataFrame:
    """One row per (install_week, app, platform, tier) with ``growth_N_to_H`` columns."""
    return targets.groupBy("install_week", *TARGET_KEY).agg(
        *[F.expr(f"max(CASE WHEN day = {int(d)} THEN growth END)").alias(f"growth_{d}_to_{cfg.horizon}") for d in cfg.checkpoints]
    )


def match_targets(pivot: DataFrame, targets: DataFrame, cfg: RunConfig) -> DataFrame:
    """Inner match on aligned week, app, platform and tier; plain equality, so a
    NULL tier never matches and unmatched cohorts drop."""
    tw = F.broadcast(
        targets_wide(targets, cfg).withColumnRenamed("install_week", "_t_week")
        .select("_t_week", *[F.col(c).alias(f"_t_{c}") for c in TARGET_KEY], *[f"growth_{d}_to_{cfg.horizon}" for d in cfg.checkpoints])
    )
    left = reference_week_alignment(pivot, cfg).drop("aligned_date")
    cond = left["aligned_week"] == tw["_t_week"]
    for c in TARGET_KEY:
        cond = cond & (left[c] == tw[f"_t_{c}"])
    return left.join(tw, cond, "inner").drop("_t_week", *[f"_t_{c}" for c in TARGET_KEY])


def _latest_sql(checkpoints: Sequence[int]) -> tuple[str, str]:
    later_first = sorted(checkpoints, reverse=True)
    day = "CASE " + " ".join(f"WHEN `day_{d}` IS NOT NULL THEN {int(d)}" for d in later_first) + " END"
    val = "coalesce(" + ", ".join(f"CAST(`day_{d}` AS DOUBLE)" for d in later_first) + ")"
    return day, val


def latest_checkpoint_cols(checkpoints: Sequence[int]) -> tuple[Column, Column]:
    """(latest_day, latest_actual): greatest checkpoint with a non-NULL ``day_N``."""
    day, val = _latest_sql(checkpoints)
    return F.expr(day).cast("int"), F.expr(val)


def latest_checkpoint(pivot: DataFrame, cfg: RunConfig) -> DataFrame:
    day, val = latest_checkpoint_cols(cfg.checkpoints)
    return pivot.select(*cfg.campaign_keys, day.alias("latest_day"), val.alias("latest_actual"))


def score(matched: DataFrame, cfg: RunConfig) -> DataFrame:
    """Adds predictions and break-even targets for every checkpoint and the horizon.

    Let A be the actuals, m the latest checkpoint with one and G the matched
    multipliers.  Predicted: A(d) for d <= m when cost > 0 (else NULL);
    A(m) * G(m) / G(d) for m < d < H; A(m) * G(m) at H.  Target: cost / G(d)
    when cost > 0 (else NULL), and cost itself at H.
    """
    h = cfg.horizon
    m, a_m = _latest_sql(cfg.checkpoints)
    g_m = "CASE _m " + " ".join(f"WHEN {int(d)} THEN `growth_{d}_to_{h}`" for d in cfg.checkpoints) + " END"
    df = matched.select("*", F.expr(m).alias("_m"), F.expr(a_m).alias("_a_m")).select("*", F.expr(g_m).alias("_g_m"))
    out = []
    for d in cfg.checkpoints:
        g_d = f"`growth_{d}_to_{h}`"
        pred = (
            f"CASE WHEN {int(d)} <= _m THEN (CASE WHEN cost > 0 THEN `day_{d}` END) "
            f"ELSE {ratio_sql('_a_m * _g_m', g_d)} END"
        )
        out.append(F.expr(pred).alias(f"day_{d}_predicted_cumulative_revenue"))
    out.append(F.expr("_a_m * _g_m").alias(f"day_{h}_predicted_cumulative_revenue"))
    for d in cfg.checkpoints:
        tgt = f"CASE WHEN cost > 0 THEN {ratio_sql('cost', f'`growth_{d}_to_{h}`')} END"
        out.append(F.expr(tgt).alias(f"day_{d}_target_cumulative_revenue"))
    out.append(F.col("cost").alias(f"day_{h}_target_cumulative_revenue"))
    return df.select(*matched.columns, *out)


def scored_columns(cfg: RunConfig) -> list[str]:
    h = cfg.horizon
    return (
        list(cfg.campaign_keys) + ["aligned_week"]
        + [f"day_{d}" for d in cfg.checkpoints]
        + [f"growth_{d}_to_{h}" for d in cfg.checkpoints]
        + [f"day_{d}_predicted_cumulative_revenue" for d in cfg.target_days]
        + [f"day_{d}_target_cumulative_revenue" for d in cfg.target_days]
    )


REPORT_KEYS = [
    "install_date", "app_name", "platform", "tier", "source", "campaign", "campaign_type",
    "network_group", "cost", "installs",
]


def forecast_long(scored: DataFrame, cfg: RunConfig) -> DataFrame:
    """Wide actual, predicted and target columns to one row per cohort and report day.

    NULLs are kept; the actual at the horizon is always NULL.  Exactly
    ``len(checkpoints) + 1`` rows per cohort, produced without a shuffle.
    """
    rows = []
    for d in cfg.target_days:
        actual = f"CAST(`day_{d}` AS DOUBLE)" if d in cfg.checkpoints else "CAST(NULL AS DOUBLE)"
        rows.append(
            f"struct({int(d)} AS day, {actual} AS actual_cumulative_revenue, "
            f"`day_{d}_predicted_cumulative_revenue` AS predicted_cumulative_revenue, "
            f"`day_{d}_target_cumulative_revenue` AS target_cumulative_revenue)"
        )
    return scored.select(*REPORT_KEYS, F.expr(f"inline(array({', '.join(rows)}))"))


def report_rows(scored: DataFrame, cfg: RunConfig) -> DataFrame:
    """Cohorts with a horizon forecast, in long form, stamped with the run date."""
    kept = scored.filter(F.col(f"day_{cfg.horizon}_predicted_cumulative_revenue").isNotNull())
    return forecast_long(kept, cfg).withColumn("upload_date", F.lit(cfg.as_of).cast("date"))


def target_match_long(matched: DataFrame, cfg: RunConfig) -> DataFrame:
    """Matched cohorts in long form: one row per checkpoint with its actual and growth."""
    h = cfg.horizon
    rows = ", ".join(
        f"struct({int(d)} AS day, `day_{d}` AS actual, `growth_{d}_to_{h}` AS growth)" for d in cfg.checkpoints
    )
    return matched.select(*cfg.campaign_keys, "aligned_week", F.expr(f"inline(array({rows}))"))


def forecast_by_day(scored: DataFrame, cfg: RunConfig, measure: str) -> DataFrame:
    """One of the scored measures (``predicted`` or ``target``) in long form."""
    name = f"{measure}_cumulative_revenue"
    rows = ", ".join(f"struct({int(d)} AS day, `day_{d}_{name}` AS {name})" for d in cfg.target_days)
    return scored.select(*cfg.campaign_keys, F.expr(f"inline(array({rows}))"))
