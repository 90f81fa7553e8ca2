"""Decisions on spending: the split of the ad budget, the value of an install, and gaps in the campaign lookups."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.config import DEFAULT, RunConfig
from cohortcast.functions import age_in_days, in_range, null_as_zero, paid_traffic, week_start
from cohortcast.operators import extract
from cohortcast.operators.names import near_names
from cohortcast.plans.job import ForecastJob
from cohortcast.plans.outlook import latest_variants
from cohortcast.session import materialize, send_package
from cohortcast.sources import load_sources

CAMPAIGN = ["app_name", "source", "campaign"]


def rising_fit(y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The non-decreasing values with the least squared error from ``y``."""
    blocks: list[list[float]] = []  # mean, weight, members
    for value, w in zip(y, weight):
        blocks.append([value, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            (a, m, i), (b, n, j) = blocks[-2:]
            blocks[-2:] = [[(a * m + b * n) / (m + n), m + n, i + j]]
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def return_curve(spend: np.ndarray, revenue: np.ndarray) -> list[tuple[float, float, float]]:
    """The curve of revenue by spend as stretches of ``start``, ``end`` and revenue per unit, which falls from one to the next.

    Revenue is fitted so that it never falls with spend, and covered by the
    lowest concave curve from no spend and no revenue.
    """
    x, place = np.unique(spend, return_inverse=True)
    weight = np.bincount(place)
    fitted = rising_fit(np.bincount(place, revenue) / weight, weight)
    hull = [(0.0, 0.0)]
    slope = lambda a, b: (b[1] - a[1]) / (b[0] - a[0])
    for point in zip(x.tolist(), np.maximum(fitted, 0.0).tolist()):
        while len(hull) > 1 and slope(hull[-2], hull[-1]) <= slope(hull[-1], point):
            hull.pop()
        hull.append(point)
    return [(a[0], b[0], slope(a, b)) for a, b in zip(hull, hull[1:])]


def _stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch["stretches"] = [
            [{"start": a, "end": b, "per_unit": s} for a, b, s in return_curve(*np.array([(p["x"], p["y"]) for p in points]).T)] for points in batch["points"]
        ]
        yield batch.drop(columns="points")


def best_split(stretches: DataFrame, budget: DataFrame, keys: list[str]) -> DataFrame:
    """``stretches`` with ``planned``: the part of each that is paid for when the budget goes to the highest returns first.

    ``budget`` has one row with ``budget``.  Ties go to the smaller keys.
    Stretches are counted in buckets of similar return first, so only those of
    one bucket are put in order together.
    """
    placed = stretches.withColumn("bucket", F.floor(F.log("per_unit") * 1024)).withColumn("length", F.col("end") - F.col("start"))
    better = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)  # a row for each bucket
    buckets = placed.groupBy("bucket").agg(F.sum("length").alias("size")).withColumn("before", null_as_zero(F.sum("size").over(better))).drop("size")
    inside = Window.partitionBy("bucket").orderBy(F.desc("per_unit"), *keys, "start").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("budget") - F.col("before") - null_as_zero(F.sum("length").over(inside))
    return placed.join(buckets, "bucket").crossJoin(F.broadcast(budget)).withColumn("planned", F.greatest(F.least(left, "length"), F.lit(0.0)))


def budget_split(
    spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT,
    first_week: dt.date = dt.date(2022, 5, 2), weeks: int = 26,
) -> DataFrame:
    """The usual weekly budget, split over campaigns so that it brings the most horizon revenue.

    Each week of a campaign is a point: what was spent and what it is forecast
    to bring.  From these comes a curve of revenue by weekly spend.  No
    campaign is given more than it has ever spent in a week, and nothing is
    spent where it adds nothing.
    """
    job = ForecastJob.from_dir(spark, source_dir, cfg, both_fits=True)
    cohorts = latest_variants(job.scored, cfg).filter(in_range("install_date", first_week, first_week + dt.timedelta(weeks=weeks)))
    points = (
        cohorts.groupBy(*CAMPAIGN, week_start("install_date").alias("week"))
        .agg(F.sum("cost").alias("x"), F.sum(f"day_{cfg.horizon}_predicted_cumulative_revenue").alias("y")).filter("x > 0")
        .groupBy(*CAMPAIGN).agg(F.count("*").alias("weeks"), (F.sum("x") / weeks).alias("current_spend"), F.collect_list(F.struct("x", "y")).alias("points"))
    )
    fields = ", ".join(f"{c} string" for c in CAMPAIGN) + ", weeks long, current_spend double"
    send_package(spark)
    campaigns = materialize(points.mapInPandas(_stretches, f"{fields}, stretches array<struct<start double, end double, per_unit double>>"))
    stretches = campaigns.select(*CAMPAIGN, F.inline("stretches")).filter("per_unit > 0")
    split = best_split(stretches, campaigns.agg(F.sum("current_spend").alias("budget")), CAMPAIGN)
    campaign = F.struct(*CAMPAIGN)  # equal where the same parts are NULL
    planned = split.groupBy(campaign.alias("planned_for")).agg(F.sum("planned").alias("planned_spend"), F.sum(F.col("planned") * F.col("per_unit")).alias("planned_revenue"))
    now = "aggregate(stretches, 0D, (total, s) -> total + greatest(least(current_spend, s.end) - s.start, 0D) * s.per_unit)"
    after = "coalesce(try_element_at(filter(stretches, s -> s.start <= current_spend and current_spend < s.end), 1).per_unit, 0D)"
    return campaigns.join(planned, campaign == F.col("planned_for"), "left").select(
        *CAMPAIGN, "weeks", "current_spend", F.expr(now).alias("current_revenue"), F.expr(after).alias("next_dollar"),
        null_as_zero("planned_spend").alias("planned_spend"), null_as_zero("planned_revenue").alias("planned_revenue"),
    )


# --- the value of an install ---------------------------------------------------------

SIGNS = ["revenue_7", "largest", "late", "active_days", "tier_1", "tier_2", "ios"]


def install_signs(source_dir: str, spark: SparkSession, cfg: RunConfig, first: dt.date, last: dt.date) -> DataFrame:
    """Paid installs of ``first`` to ``last`` with what their first week shows and their revenue up to the horizon."""
    s = load_sources(spark, source_dir)
    paid = s.installs.filter(paid_traffic(cfg.all_apps, cfg.platforms, cfg.organic_label) & F.col("install_date").between(first, last))
    installs = extract.with_tier(paid, s.country_tiers).select("install_pk", "install_date", "app_name", "platform", "tier")
    amount = F.coalesce("revenue", F.lit(0.0))
    daily = s.user_revenue.groupBy("install_pk", "date").agg(F.sum(amount).alias("revenue"), F.max(amount).alias("largest"))
    age = age_in_days("date", "install_date")
    total = lambda value, ages: null_as_zero(F.sum(F.when(ages, F.col(value))))
    revenue = (
        daily.join(installs.select("install_pk", "install_date"), "install_pk").withColumn("age", age).filter(F.col("age").between(0, cfg.horizon))
        .groupBy("install_pk").agg(
            total("revenue", F.col("age") < 7).alias("revenue_7"), total("revenue", F.col("age").between(4, 6)).alias("late"),
            null_as_zero(F.max(F.when(F.col("age") < 7, F.col("largest")))).alias("largest"),
            F.count_if(F.col("age") < 7).cast("double").alias("active_days"), null_as_zero(F.sum("revenue")).alias("revenue_all"),
        )
    )
    flags = {"tier_1": F.col("tier").eqNullSafe("T1"), "tier_2": F.col("tier").eqNullSafe("T2"), "ios": F.col("platform") == "ios"}
    return installs.join(revenue, "install_pk", "left").fillna(0.0, ["revenue_7", "late", "largest", "active_days", "revenue_all"]).withColumns(
        {name: flag.cast("double") for name, flag in flags.items()}
    )


def install_value_forecast(
    spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT,
    learn: tuple[dt.date, dt.date] = (dt.date(2021, 4, 1), dt.date(2021, 10, 31)), until: dt.date = dt.date(2022, 10, 25),
) -> DataFrame:
    """What each paid install is expected to earn up to the horizon, from its first week.

    A ridge regression on older installs: revenue of the first week, its
    largest amount and its last three days, active days, tier and platform.
    Without older installs the forecast is the first week's revenue.
    ``actual_270`` is NULL where the horizon is not over yet.
    """
    older = materialize(install_signs(source_dir, spark, cfg, *learn))
    newer = install_signs(source_dir, spark, cfg, learn[1] + dt.timedelta(days=1), until)
    if older.isEmpty():
        scored = newer.withColumn("prediction", F.col("revenue_7"))
    else:
        together = VectorAssembler(inputCols=SIGNS, outputCol="signs")
        model = LinearRegression(featuresCol="signs", labelCol="revenue_all", regParam=0.1).fit(together.transform(older))
        scored = model.transform(together.transform(newer))
    over = F.date_add("install_date", cfg.horizon) < F.lit(cfg.as_of)
    return scored.select(
        "install_pk", "install_date", "app_name", "platform", "revenue_7", F.col("prediction").alias("predicted_270"),
        F.when(over, F.col("revenue_all")).alias("actual_270"),
    )


def install_value_errors(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT, learn: tuple[dt.date, dt.date] = (dt.date(2021, 4, 1), dt.date(2021, 10, 31))) -> DataFrame:
    """Mean squared error of the install values on installs that the fit has not seen, beside two simple rules.

    ``mean_rule`` expects the older installs' mean revenue of everyone,
    ``ratio_rule`` the first week's revenue times its usual growth.
    """
    usual = install_signs(source_dir, spark, cfg, *learn).agg(
        F.avg("revenue_all").alias("mean"), F.try_divide(F.sum("revenue_all"), F.nullif(F.sum("revenue_7"), F.lit(0.0))).alias("growth")
    )
    off = lambda forecast: F.avg(F.pow(forecast - F.col("actual_270"), 2))
    held_out = install_value_forecast(spark, source_dir, cfg, learn).filter("actual_270 is not null")
    return held_out.crossJoin(F.broadcast(usual)).agg(
        F.count("*").alias("installs"), off(F.col("predicted_270")).alias("forecast"), off(F.col("mean")).alias("mean_rule"),
        off(F.col("revenue_7") * F.col("growth")).alias("ratio_rule"),
    )


# --- campaign lookups -----------------------------------------------------------------

def campaign_lookup_repair(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Campaigns without a type or network group, their spend, and the lookup entry that they probably misspell.

    An entry is suggested if it has the same source and digits and its name is
    two edits away at most; case and white space around a name cost nothing.
    """
    s = load_sources(spark, source_dir)
    spend = materialize(
        s.attribution.filter("campaign is not null and source is not null").groupBy("campaign", "source")
        .agg(F.sum(F.when(F.col("day") == 0, null_as_zero("cost")).otherwise(0.0)).alias("cost"))
    )
    found = []
    for lookup, value in (("campaign_types", "campaign_type"), ("network_groups", "network_group")):
        entries = getattr(s, lookup).select("source", F.col("campaign").alias("name"), F.col(value).alias("value"))
        lacking = spend.join(entries.select("source", F.col("name").alias("campaign")), ["campaign", "source"], "left_anti")
        near = near_names(lacking.select("source", F.col("campaign").alias("name")), entries, "source")
        best = near.groupBy(F.col("name").alias("campaign"), "source").agg(F.min(F.struct("edits", "entry", "value")).alias("best"))
        found.append(lacking.join(best, ["campaign", "source"], "left").select(
            F.lit(lookup).alias("lookup"), "campaign", "source", "cost",
            F.col("best.entry").alias("suggested_campaign"), F.col("best.value").alias("suggested_value"), F.col("best.edits").alias("edits"),
        ))
    return found[0].union(found[1])
