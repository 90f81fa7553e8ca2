"""Cohort extraction: install counts, daily cohort revenue, cohort sizing.

Scale notes.  ``user_revenue`` is the only table that grows with event
volume, and one install (a bot) can hold a large share of its rows.  Revenue
is therefore summed per (install, earning date) before it meets the install
table: the partial aggregation collapses the hot install inside each map
task, so the join shuffle carries at most one row per install and day.
Everything downstream of that join is keyed by daily cohort and age, whose
size is bounded by the calendar and the dimension values, not by volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.config import RunConfig
from cohortcast.functions import age_in_days, in_range, paid_traffic, week_start
from cohortcast.schemas import REVENUE_MEASURES

COHORT = ["install_date", "app_name", "platform", "tier"]


def with_tier(df: DataFrame, tiers: DataFrame, code_col: str = "country_code") -> DataFrame:
    """Left-join the country tier on an exactly equal country code.

    The tier table holds one row per country, so the planner broadcasts it.
    """
    t = tiers.select(F.col("country_code").alias("_tier_code"), "tier")
    return df.join(t, df[code_col] == t["_tier_code"], "left").drop("_tier_code")


def daily_install_revenue(user_revenue: DataFrame) -> DataFrame:
    """Revenue per (install_pk, date): sum with NULLs skipped, and row count."""
    return user_revenue.groupBy("install_pk", "date").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("events")
    )


def cohort_installs(attribution: DataFrame, tiers: DataFrame, cfg: RunConfig) -> DataFrame:
    """Paid installs per install date, app, platform and tier (day-0 feed rows)."""
    rows = attribution.filter(
        (F.col("day") == 0)
        & (F.col("install_date") >= F.lit(cfg.history_start))
        & paid_traffic(cfg.all_apps, cfg.platforms, cfg.organic_label)
    )
    return (
        with_tier(rows.select("install_date", "app_name", "platform", "country_code", "users"), tiers)
        .groupBy(*COHORT)
        .agg(F.sum("users").alias("installs"))
    )


def _cohort_revenue(user_revenue, installs, tiers, install_filter) -> DataFrame:
    inst = with_tier(
        installs.filter(install_filter).select(
            "install_pk", "install_date", "app_name", "platform", "country_code"
        ),
        tiers,
    ).drop("country_code")
    joined = daily_install_revenue(user_revenue).join(inst, "install_pk")
    return (
        joined.withColumn("day", age_in_days("date", "install_date"))
        .groupBy(*COHORT, "day")
        .agg(F.sum("revenue").alias("revenue_on_day"))
        .select(
            "install_date", week_start("install_date").alias("install_week"),
            "app_name", "platform", "tier", "day", "revenue_on_day",
        )
    )


def mature_cohorts(cfg: RunConfig) -> Column:
    """Install dates and apps of the mature fit: mature apps older than the horizon."""
    return (
        in_range("install_date", cfg.history_start, None)
        & (F.col("install_date") < F.date_sub(F.lit(cfg.as_of), cfg.horizon))
        & F.col("app_name").isin(list(cfg.mature_apps))
    )


def recent_cohorts(cfg: RunConfig) -> Column:
    """Install dates and app of the young fit: the young app over its lookback."""
    return (F.col("install_date") > F.date_sub(F.lit(cfg.as_of), cfg.young_lookback)) & (
        F.col("app_name") == F.lit(cfg.young_app)
    )


def mature_cohort_revenue(user_revenue, installs, tiers, cfg: RunConfig) -> DataFrame:
    """Revenue per daily cohort and age for mature apps older than the horizon.

    Ages are kept as they come (negative, past the horizon, after as_of);
    later steps pick the range they need.
    """
    cond = mature_cohorts(cfg) & paid_traffic(cfg.mature_apps, cfg.platforms, cfg.organic_label)
    return _cohort_revenue(user_revenue, installs, tiers, cond)


def recent_cohort_revenue(user_revenue, installs, tiers, cfg: RunConfig) -> DataFrame:
    """Revenue per daily cohort and age for the young app over its lookback."""
    cond = recent_cohorts(cfg) & paid_traffic([cfg.young_app], cfg.platforms, cfg.organic_label)
    return _cohort_revenue(user_revenue, installs, tiers, cond)


def all_cohort_revenue(user_revenue, installs, tiers, cfg: RunConfig, first_as_of: dt.date | None = None) -> DataFrame:
    """Revenue per daily cohort and age for both fits of every run from ``first_as_of`` on.

    The result is bounded by the calendar and the dimensions.  Each fit is a
    filter on it (:func:`mature_cohorts`, :func:`recent_cohorts`), and so is
    an earlier run date, since revenue is earned on install_date + day.
    """
    first = min(cfg.history_start, (first_as_of or cfg.as_of) - dt.timedelta(days=cfg.young_lookback))
    cond = (F.col("install_date") >= F.lit(first)) & paid_traffic(cfg.all_apps, cfg.platforms, cfg.organic_label)
    return _cohort_revenue(user_revenue, installs, tiers, cond)


def sized_cohort_revenue(revenue: DataFrame, sizes: DataFrame, min_installs: int) -> DataFrame:
    """Attach the cohort's paid install count; keep cohorts above ``min_installs``.

    A NULL tier matches a NULL tier.  ``sizes`` has one row per cohort, so
    the join never multiplies rows.  Its rows are bounded by install dates
    times the configured apps and platforms times the tiers (a few thousand
    per year of history), whatever the event volume, so it is broadcast and
    the revenue side is not shuffled for the join.
    """
    s = F.broadcast(
        sizes.filter(F.col("installs") > min_installs).select(*[F.col(c).alias(f"_s_{c}") for c in COHORT], "installs")
    )
    cond = None
    for c in COHORT:
        e = revenue[c].eqNullSafe(s[f"_s_{c}"])
        cond = e if cond is None else cond & e
    return revenue.join(s, cond, "inner").select(
        "install_date", "install_week", "app_name", "platform", "tier", "installs", "day", "revenue_on_day"
    )


def _row_revenue():
    """Total of the five cumulative revenue measures of a feed row, NULL as 0."""
    total = F.lit(0.0)
    for c in REVENUE_MEASURES:
        total = total + F.coalesce(F.col(c), F.lit(0.0))
    return total


def campaign_cohort_revenue(attribution, tiers, types, groups, cfg: RunConfig, checkpoints=None) -> DataFrame:
    """Cost, installs and cumulative revenue per recent paid campaign cohort and age.

    The feed's rows with equal keys are partial counts, so they are summed,
    and only the sums meet the lookups.  Campaign type and network group come
    from exact (campaign, source) lookups; a NULL campaign never matches.  The
    lookups grow with the campaign catalogue, so their join strategy is left
    to the planner and adaptive execution rather than forced to broadcast.
    """
    days = list(cfg.checkpoints if checkpoints is None else checkpoints)
    cond = paid_traffic(cfg.all_apps, cfg.platforms, cfg.organic_label) & F.col("day").isin(days)
    if cfg.campaign_lookback is not None:
        cond = cond & (F.col("install_date") >= F.date_sub(F.lit(cfg.as_of), cfg.campaign_lookback))
    rows = attribution.filter(cond).select(
        "install_date", "app_name", "platform", "country_code", "source", "campaign", "day", "users",
        F.coalesce("cost", F.lit(0.0)).alias("cost"),
        _row_revenue().alias("rev"),
    )
    sums = with_tier(rows, tiers).groupBy(*COHORT, "source", "campaign", "day").agg(
        F.sum("cost").alias("cost"), F.sum("users").alias("installs"), F.sum("rev").alias("revenue_cumulative")
    )
    t = types.select(F.col("campaign").alias("_t_c"), F.col("source").alias("_t_s"), "campaign_type")
    g = groups.select(F.col("campaign").alias("_g_c"), F.col("source").alias("_g_s"), "network_group")
    return (
        sums.join(t, (sums["campaign"] == t["_t_c"]) & (sums["source"] == t["_t_s"]), "left")
        .join(g, (sums["campaign"] == g["_g_c"]) & (sums["source"] == g["_g_s"]), "left")
        .select(
            "install_date", week_start("install_date").alias("install_week"), "app_name", "platform", "tier",
            "source", "campaign", "network_group", "campaign_type", "cost", "installs", "day",
            "revenue_cumulative",
        )
    )
