"""What is still to come: revenue that has not landed yet, and the young app's curves up to the horizon."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.config import DEFAULT, RunConfig
from cohortcast.functions import epoch_day, ratio, week_start
from cohortcast.operators import curves, decay, extract
from cohortcast.session import materialize
from cohortcast.sources import load_sources


def landed_by_day(user_revenue: DataFrame, installs: DataFrame) -> DataFrame:
    """Revenue per app, earning date and the UTC day on which it landed (``loaded``, in days since 1970).

    Rows are summed per install first, so that one with very many rows meets
    the install table as a row per date and load day.
    """
    per_install = user_revenue.groupBy("install_pk", "date", epoch_day("loaded_at").alias("loaded")).agg(
        F.sum(F.coalesce("revenue", F.lit(0.0))).alias("revenue")
    )
    return per_install.join(installs.select("install_pk", "app_name"), "install_pk", "left").groupBy(
        "app_name", "date", "loaded"
    ).agg(F.sum("revenue").alias("revenue"))


def late_revenue_completion(
    spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT,
    read_days: Sequence[dt.date] = (dt.date(2022, 8, 1), dt.date(2022, 11, 3)), last_lag: int = 90,
) -> DataFrame:
    """Revenue of recent days, completed by what usually lands later.

    For each read day, ``landed`` is what was known at its start and
    ``expected`` is that times the growth which older dates have shown from
    each lag to the next.  ``actual`` is what had landed by the last read day,
    which proves the earlier ones.
    """
    s = load_sources(spark, source_dir)
    landed = materialize(landed_by_day(s.user_revenue, s.installs))  # bounded by the calendar and the apps
    last_read = max(read_days)
    reads = F.explode(F.array(*[F.lit(d) for d in read_days]))
    known = (
        landed.withColumn("read_day", reads).filter("loaded < unix_date(read_day)")
        .withColumn("lag", F.greatest(F.col("loaded") - F.unix_date("date"), F.lit(0)))
        .withColumn("seen", F.datediff("read_day", "date") - 1)
    )
    # A date takes part in the growth from lag k to k + 1 once it has seen lag k + 1.
    steps = known.groupBy("read_day", "seen", "lag").agg(F.sum("revenue").alias("revenue")).filter(f"seen >= 1 and lag <= {last_lag + 1}")
    growth = (
        steps.withColumn("k", F.explode(F.expr(f"sequence(0, least(seen - 1, {last_lag}))"))).filter("lag <= k + 1")
        .groupBy("read_day", "k").agg(ratio(F.sum("revenue"), F.sum(F.when(F.col("lag") <= F.col("k"), F.col("revenue")).otherwise(0.0))).alias("growth"))
        .filter("growth is not null").groupBy("read_day").agg(F.map_from_entries(F.collect_list(F.struct("k", "growth"))).alias("growth"))
    )
    to_come = F.expr(f"aggregate(sequence(seen, {last_lag}), 1D, (total, k) -> total * coalesce(try_element_at(growth, k), 1D))")
    by_last_read = F.sum(F.when(F.col("loaded") < F.unix_date(F.lit(last_read)), F.col("revenue")))
    actual = landed.groupBy("date", "app_name").agg(by_last_read.alias("actual")).withColumnsRenamed({"date": "a_date", "app_name": "a_app"})
    recent = (
        known.filter(f"seen between 0 and {last_lag}").groupBy("read_day", "date", "app_name", "seen").agg(F.sum("revenue").alias("landed"))
        .join(growth, "read_day", "left")
    )
    return recent.join(actual, (recent["date"] == actual["a_date"]) & recent["app_name"].eqNullSafe(actual["a_app"])).select(
        "read_day", "date", "app_name", "landed", (F.col("landed") * to_come).alias("expected"),
        F.when(F.col("read_day") < F.lit(last_read), F.col("actual")).alias("actual"),
    )


# --- the young app's curves ------------------------------------------------------

#: Typical installs of the mature apps that are added to the young app's growth, and of the young app to each of its cohorts.
MATURE_PRIOR, COHORT_PRIOR = 200, 200


def _per_day_growth(known: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per run date, platform and ``day``: ``index`` (the growth since day 0) and ``level`` (the young app's revenue per install).

    Growth from a day to the next is that of all young cohorts which have seen
    both, with a fixed number of typical mature installs added.  Where the
    young app has much revenue its own shape counts, elsewhere the mature one.
    """
    cohort = Window.partitionBy("run_date", "install_date", "app_name", "platform").orderBy("day")
    young = F.col("app_name") == cfg.young_app
    steps = known.withColumn("next", F.lead("revenue_cumulative").over(cohort)).filter("next is not null")
    each = lambda is_young, value: F.coalesce(F.sum(F.when(is_young, F.col(value))), F.lit(0.0))
    sums = steps.groupBy("run_date", "platform", "day").agg(
        each(young, "revenue_cumulative").alias("y0"), each(young, "next").alias("y1"), each(young, "installs").alias("y"),
        each(~young, "revenue_cumulative").alias("m0"), each(~young, "next").alias("m1"), each(~young, "installs").alias("m"),
    )
    prior = lambda value: F.coalesce(ratio(value, "m") * MATURE_PRIOR, F.lit(0.0))
    growth = ratio(F.col("y1") + prior("m1"), F.col("y0") + prior("m0"))
    earlier = Window.partitionBy("run_date", "platform").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = sums.withColumn("growth", F.when(growth > 0, growth).otherwise(1.0)).select(
        "run_date", "platform", "day", "growth", F.coalesce(ratio("y0", "y"), ratio("m0", "m"), F.lit(0.0)).alias("level")
    )
    days = days.union(days.select("run_date", "platform").distinct().select("run_date", "platform", F.lit(cfg.horizon), F.lit(1.0), F.lit(0.0)))
    return days.withColumn("index", F.exp(F.coalesce(F.sum(F.ln("growth")).over(earlier), F.lit(0.0)))).drop("growth")


def _one_rate_forecast(known: DataFrame, cfg: RunConfig) -> DataFrame:
    """Weekly curves completed by one decay rate for all of them, for comparison."""
    keys = ["run_date", "install_week", "platform"]
    weekly = materialize(curves.curve_rollup(known.filter(F.col("app_name") == cfg.young_app), keys, cfg.horizon))
    ratios = decay.decay_ratios(decay.curve_increments(weekly, keys), keys, cfg.decay_start)
    completed = decay.curve_completion(weekly, decay.decay_rate(ratios, keys, by=["run_date"]), keys)
    return completed.select(*keys, "day", F.col("revenue_cumulative").alias("one_rate_forecast"))


def young_curve_forecast(
    spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT,
    proofs: Sequence[dt.date] = (dt.date(2022, 6, 1), dt.date(2022, 7, 1), dt.date(2022, 8, 1)),
) -> DataFrame:
    """The young app's revenue per install week and platform, forecast to the horizon.

    Each cohort keeps the revenue it has.  What is still to come follows the
    pooled growth of its platform, applied to the cohort's revenue per install,
    which is pulled towards that of the whole app by a fixed number of typical
    installs: much for a small cohort, little for a large one.

    One row per ``run_date``, install week and platform.  Run dates before
    ``as_of`` are the proof: they see only revenue earned before them, and
    ``day`` is the latest age that the whole week has reached since, with its
    ``actual`` revenue.  For ``as_of`` itself ``day`` is the horizon.
    ``one_rate_forecast`` is what one decay rate for all curves gives.
    """
    s = load_sources(spark, source_dir)
    cohort = ["install_date", "app_name", "platform"]
    revenue = extract.all_cohort_revenue(s.user_revenue, s.installs, s.country_tiers, cfg)
    sizes = extract.cohort_installs(s.attribution, s.country_tiers, cfg).groupBy(*cohort).agg(F.sum("installs").alias("installs"))
    sized = revenue.join(sizes.filter("installs > 0"), cohort).groupBy(*cohort, "installs", "day").agg(F.sum("revenue_on_day").alias("revenue"))
    daily = materialize(curves.dense_cumulative_curve(sized, [*cohort, "installs"], "revenue", cfg.horizon, cfg.as_of))
    run_dates = F.explode(F.array(*[F.lit(d) for d in (*proofs, cfg.as_of)]))
    known = materialize(
        daily.withColumn("run_date", run_dates).filter(F.date_add("install_date", F.col("day")) < F.col("run_date"))
        .withColumn("install_week", week_start("install_date"))
    )

    growth = materialize(_per_day_growth(known, cfg))
    reached = F.datediff(F.lit(cfg.as_of), "install_week") - 7  # by the youngest cohort of the week
    target = F.when(F.col("run_date") < F.lit(cfg.as_of), F.least(reached, F.lit(cfg.horizon))).otherwise(cfg.horizon)
    latest = (
        known.filter(F.col("app_name") == cfg.young_app).groupBy("run_date", "install_week", "install_date", "platform", "installs")
        .agg(F.max("day").alias("seen"), F.max_by("revenue_cumulative", "day").alias("revenue")).withColumn("day", target).filter("day >= seen")
    )
    then = growth.select("run_date", "platform", "day", F.col("index").alias("target_index"))
    now = growth.select("run_date", "platform", F.col("day").alias("seen"), F.col("index").alias("seen_index"), "level")
    pulled = F.col("installs") * (F.col("revenue") + COHORT_PRIOR * F.col("level")) / (F.col("installs") + COHORT_PRIOR)
    forecast = F.col("revenue") + pulled * (F.col("target_index") / F.col("seen_index") - 1)
    weekly = (
        latest.join(then, ["run_date", "platform", "day"]).join(now, ["run_date", "platform", "seen"])
        .groupBy("run_date", "install_week", "platform", "day")
        .agg(F.sum("installs").alias("installs"), F.sum("revenue").alias("revenue"), F.sum(forecast).alias("forecast"))
    )
    actual = (
        daily.filter(F.col("app_name") == cfg.young_app).groupBy(week_start("install_date").alias("install_week"), "platform", "day")
        .agg(F.sum("revenue_cumulative").alias("later"))
    )
    return (
        weekly.join(_one_rate_forecast(known, cfg), ["run_date", "install_week", "platform", "day"], "left")
        .join(actual, ["install_week", "platform", "day"], "left")
        .select(
            "run_date", "install_week", "platform", "installs", "revenue", "day", "forecast", "one_rate_forecast",
            F.when(F.col("run_date") < F.lit(cfg.as_of), F.col("later")).alias("actual"),
        )
    )
