"""Cohort-level jobs: install counts, daily cohort revenue, dense curves, ARPU and LTV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.config import DEFAULT, RunConfig
from cohortcast.functions import ratio
from cohortcast.operators import curves
from cohortcast.operators.targets import DAILY_COHORT
from cohortcast.plans.job import ForecastJob


def _job(spark, source_dir, cfg) -> ForecastJob:
    return ForecastJob.from_dir(spark, source_dir, cfg)


def cohort_installs(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Paid installs per install date, app, platform and tier, from day-0 feed rows."""
    return _job(spark, source_dir, cfg).cohort_installs


def mature_cohort_revenue(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Revenue per daily cohort and age for mature apps past the horizon."""
    return _job(spark, source_dir, cfg).mature_revenue


def recent_cohort_revenue(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Revenue per daily cohort and age for the young app over its lookback."""
    return _job(spark, source_dir, cfg).recent_revenue


def sized_mature_cohort_revenue(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Mature cohort revenue with the cohort size attached; small cohorts dropped."""
    return _job(spark, source_dir, cfg).sized_mature


def sized_recent_cohort_revenue(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Young cohort revenue with the cohort size attached; small cohorts dropped."""
    return _job(spark, source_dir, cfg).sized_recent


def _dense(sized: DataFrame, cfg: RunConfig) -> DataFrame:
    return curves.dense_cumulative_curve(sized, DAILY_COHORT, "revenue_on_day", cfg.horizon, cfg.as_of).select(
        "install_date", "install_week", "app_name", "platform", "tier", "installs", "day", "revenue_cumulative"
    )


def dense_cumulative_curve(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Dense daily cumulative revenue per sized mature cohort, ages 0 .. min(H, as_of - install - 1)."""
    return _dense(_job(spark, source_dir, cfg).sized_mature, cfg)


def mature_curve_pivot(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Dense mature curves read at the checkpoints and the horizon, one row per cohort."""
    dense = _dense(_job(spark, source_dir, cfg).sized_mature, cfg)
    return curves.curve_pivot(dense, DAILY_COHORT, cfg.target_days, strict=True).select(
        "install_date", "install_week", "app_name", "platform", "tier", "installs",
        *[f"day_{d}" for d in cfg.target_days],
    )


def cohort_arpu_curve(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Cumulative revenue per paid install by sized daily cohort and age (mature and young apps)."""
    job = _job(spark, source_dir, cfg)
    both = job.sized_mature.unionByName(job.sized_recent)
    return _dense(both, cfg).select(
        "install_date", "app_name", "platform", "tier", "installs", "day",
        ratio("revenue_cumulative", "installs").alias("arpu"),
    )


def weekly_ltv_matrix(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Mature cumulative revenue per install by install week and platform, one column per checkpoint."""
    job = _job(spark, source_dir, cfg)
    days = list(cfg.target_days)
    per_cohort = curves.checkpoint_values(job.sized_mature, DAILY_COHORT, "revenue_on_day", days, cfg.horizon, cfg.as_of)
    weekly = per_cohort.groupBy("install_week", "app_name", "platform").agg(
        F.sum("installs").alias("installs"), *[F.sum(f"day_{d}").alias(f"s_{d}") for d in days]
    )
    return weekly.select(
        "install_week", "app_name", "platform", "installs",
        *[ratio(f"s_{d}", "installs").alias(f"ltv_{d}") for d in days],
    )
