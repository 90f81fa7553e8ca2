"""Growth targets: weekly multipliers for mature apps, transferred to the young app.

Target tables are keyed by (install week, app, platform, tier, checkpoint),
a key space bounded by the calendar and the dimension values, never by event
volume, so they stay small at any data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.config import RunConfig
from cohortcast.functions import in_range, ratio
from cohortcast.operators import curves, decay

DAILY_COHORT = ["install_date", "install_week", "app_name", "platform", "tier", "installs"]
MATURE_GROUP = ["install_week", "app_name", "platform", "tier"]
YOUNG_CURVE = ["install_week", "app_name", "platform"]


def mature_targets(sized_revenue: DataFrame, cfg: RunConfig) -> DataFrame:
    """Weekly G(d) = S(H) / S(d) for mature apps, cohorts with a known tier only.

    S(a) sums the daily cohorts' cumulative revenue at age a.  This reads the
    group sums at the checkpoints straight from the sparse daily rows in one
    aggregation (:func:`curves.checkpoint_sums`) instead of building 271
    dense rows per cohort; the result equals the dense route.
    """
    days = list(cfg.target_days)
    sums = curves.checkpoint_sums(
        sized_revenue.filter(F.col("tier").isNotNull()), MATURE_GROUP, "revenue_on_day", days, cfg.horizon, cfg.as_of
    )
    return curves.growth_from_wide(sums, MATURE_GROUP, cfg.checkpoints, cfg.horizon)


def mature_targets_dense(dense_curve: DataFrame, cfg: RunConfig) -> DataFrame:
    """The same multipliers computed from the dense curve (the literal route)."""
    return curves.growth_multipliers(
        dense_curve.filter(F.col("tier").isNotNull()), MATURE_GROUP, cfg.checkpoints, cfg.horizon
    )


def anchor_targets(targets: DataFrame, cfg: RunConfig) -> DataFrame:
    """Mean multiplier per (platform, tier, day) over the anchor weeks and all mature apps."""
    lo, hi = cfg.anchor_window
    return (
        targets.filter(in_range("install_week", lo, hi))
        .groupBy("platform", "tier", "day")
        .agg(F.avg("growth").alias("anchor_growth"), F.count(F.lit(1)).alias("rows"))
    )


def anchor_join(targets: DataFrame, anchors: DataFrame) -> DataFrame:
    """Each mature target with its anchor mean and the shift growth / anchor."""
    a = F.broadcast(anchors.select("platform", "tier", "day", "anchor_growth"))
    return targets.join(a, ["platform", "tier", "day"], "left").select(
        *MATURE_GROUP, "day", "growth", "anchor_growth", ratio("growth", "anchor_growth").alias("shift")
    )


def seasonal_index(targets: DataFrame, cfg: RunConfig, anchors: DataFrame | None = None) -> DataFrame:
    """Mean over mature apps of growth / anchor, per week, platform, tier and day."""
    anchors = anchor_targets(targets, cfg) if anchors is None else anchors
    return (
        anchor_join(targets, anchors)
        .groupBy("install_week", "platform", "tier", "day")
        .agg(F.avg("shift").alias("seasonal_index"))
    )


def young_daily_curves(sized_recent: DataFrame, cfg: RunConfig) -> DataFrame:
    """Dense daily curves of the young app's sized cohorts with a known tier."""
    return curves.dense_cumulative_curve(
        sized_recent.filter(F.col("tier").isNotNull()), DAILY_COHORT, "revenue_on_day", cfg.horizon, cfg.as_of
    )


def young_weekly_rollup(sized_recent: DataFrame, cfg: RunConfig, weeks: tuple | None = None) -> DataFrame:
    """Young daily curves summed to (install_week, app, platform) for ages 0..H.

    ``weeks`` (a half-open range) restricts the install weeks before the
    curves are built.
    """
    src = sized_recent if weeks is None else sized_recent.filter(in_range("install_week", *weeks))
    return curves.curve_rollup(young_daily_curves(src, cfg), YOUNG_CURVE, cfg.horizon)


class YoungFit:
    """Intermediate frames of the young-app fit, built once and shared.

    The calibration weeks are selected before any curve is built.  ``keep``
    is applied to the calibration curves, which every later step reads.
    """

    def __init__(self, sized_recent: DataFrame, cfg: RunConfig, curve_keys: Sequence[str] = YOUNG_CURVE,
                 rate_by: Sequence[str] = ("app_name",), keep=lambda df: df):
        self.cfg = cfg
        keys = list(curve_keys)
        src = sized_recent.filter(in_range("install_week", *cfg.calibration_window))
        self.curves = keep(curves.curve_rollup(young_daily_curves(src, cfg), keys, cfg.horizon))
        self.increments = decay.curve_increments(self.curves, keys)
        self.ratios = decay.decay_ratios(self.increments, keys, cfg.decay_start)
        self.rate = decay.decay_rate(self.ratios, keys, by=list(rate_by))
        self.completed = decay.curve_completion(self.curves, self.rate, keys)
        self.multipliers = curves.growth_multipliers(self.completed, keys, cfg.checkpoints, cfg.horizon, missing_is_zero=False)

    def global_rate(self) -> DataFrame:
        """One row: the mean of curve means over all calibration curves."""
        keys = [c for c in self.ratios.columns if c not in ("day", "ratio", "curve_mean")]
        return decay.decay_rate(self.ratios, keys)


def young_level(young_multipliers: DataFrame, cfg: RunConfig) -> DataFrame:
    """Mean completed multiplier per platform and day over the calibration weeks."""
    lo, hi = cfg.calibration_window
    return (
        young_multipliers.filter(in_range("install_week", lo, hi))
        .groupBy("platform", "day")
        .agg(F.avg("growth").alias("level"), F.count("growth").alias("weeks"))
    )


def young_app_targets(level: DataFrame, index: DataFrame, cfg: RunConfig) -> DataFrame:
    """Young multipliers: level(platform, day) x seasonal index(week, platform, tier, day).

    The output weeks and tiers are the mature apps'.
    """
    lv = F.broadcast(level.select("platform", "day", "level"))
    return index.join(lv, ["platform", "day"], "left").select(
        "install_week",
        F.lit(cfg.young_app).alias("app_name"),
        "platform",
        "tier",
        "day",
        (F.col("level") * F.col("seasonal_index")).alias("growth"),
    )


def all_targets(mature: DataFrame, young: DataFrame) -> DataFrame:
    cols = ["install_week", "app_name", "platform", "tier", "day", "growth"]
    return mature.select(*cols).unionByName(young.select(*cols))
