"""Revenue analytics over user_revenue: daily totals, concentration, quantiles, lateness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.config import DEFAULT, RunConfig
from cohortcast.functions import age_in_days, epoch_day, paid_traffic, week_start
from cohortcast.operators import extract
from cohortcast.sources import load_sources


def daily_app_revenue(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Revenue, row count and earning installs per calendar day and app.

    Rows are first summed per (install, day), so each pre-aggregated row is
    one earning install of that day and the distinct count needs no second
    shuffle.  Revenue without a known install keeps a NULL app.
    """
    s = load_sources(spark, source_dir)
    rev = extract.daily_install_revenue(s.user_revenue)
    j = rev.join(s.installs.select("install_pk", "app_name"), "install_pk", "left")
    return j.groupBy("date", "app_name").agg(
        F.sum("revenue").alias("revenue"), F.sum("events").alias("events"),
        F.count(F.lit(1)).alias("installs_earning"),
    )


def late_arrival_profile(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Rows and revenue by whole days between the earning date and the load time (UTC)."""
    rev = load_sources(spark, source_dir).user_revenue
    lateness = (epoch_day("loaded_at") - F.unix_date("date")).cast("int")
    return rev.groupBy(lateness.alias("lateness")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("revenue").alias("revenue")
    )


def install_totals(user_revenue: DataFrame, installs: DataFrame) -> DataFrame:
    """Total revenue per known install with its app (NULLs skipped, repeats counted)."""
    per_install = user_revenue.groupBy("install_pk").agg(F.sum("revenue").alias("total"))
    return per_install.join(installs.select("install_pk", "app_name"), "install_pk")


def whale_concentration(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT, share: float = 0.01) -> DataFrame:
    """Share of each app's revenue earned by its top ``share`` of paying installs.

    Exact without sorting an app's installs in one task: totals are bucketed
    on a fine log scale (about 0.4% per bucket) and counted per (app,
    bucket); a window over that small histogram finds the bucket holding
    the boundary, and only the installs inside that one bucket are ranked.
    Ties at the boundary do not change the sum.
    """
    s = load_sources(spark, source_dir)
    payers = install_totals(s.user_revenue, s.installs).filter(F.col("total") > 0)
    payers = payers.withColumn("_b", F.floor(F.ln("total") * F.lit(256.0)))
    stats = payers.groupBy("app_name").agg(
        F.count(F.lit(1)).alias("payers"), F.sum("total").alias("_sum"), F.max("total").alias("_max")
    ).withColumn("top_n", F.ceil(F.col("payers") * F.lit(share)).cast("long"))
    hist = payers.groupBy("app_name", "_b").agg(F.count(F.lit(1)).alias("_cnt"), F.sum("total").alias("_bsum"))
    w = Window.partitionBy("app_name").orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_cnt").over(w)).join(stats.select("app_name", "top_n"), "app_name")
    hist = hist.withColumn("_before", F.col("_cum") - F.col("_cnt"))
    full = hist.filter(F.col("_cum") < F.col("top_n")).groupBy("app_name").agg(F.sum("_bsum").alias("_full"))
    boundary = hist.filter((F.col("_before") < F.col("top_n")) & (F.col("_cum") >= F.col("top_n"))).select(
        "app_name", "_b", (F.col("top_n") - F.col("_before")).alias("_need")
    )
    edge_rows = payers.join(boundary, ["app_name", "_b"])
    rn = F.row_number().over(Window.partitionBy("app_name").orderBy(F.col("total").desc()))
    edge = edge_rows.withColumn("_rn", rn).filter(F.col("_rn") <= F.col("_need")).groupBy("app_name").agg(
        F.sum("total").alias("_edge")
    )
    out = stats.join(full, "app_name", "left").join(edge, "app_name", "left")
    top = F.coalesce("_full", F.lit(0.0)) + F.coalesce("_edge", F.lit(0.0))
    return out.select(
        "app_name", "payers", "top_n", (top / F.col("_sum")).alias("top_share"),
        (F.col("_max") / F.col("_sum")).alias("max_share"),
    )


def revenue_quantiles_per_week(
    spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT,
    window_days: int = 30, installed_before: dt.date = dt.date(2022, 10, 2), accuracy: int = 10_000,
) -> DataFrame:
    """Approximate p50, p90 and p99 of per-install early revenue per install week, app and platform.

    ``percentile_approx`` is a mergeable sketch, so a large group never has
    to be gathered or sorted in one task.
    """
    s = load_sources(spark, source_dir)
    inst = s.installs.filter(
        F.col("app_name").isin(list(cfg.all_apps)) & F.col("platform").isin(list(cfg.platforms))
        & (F.col("install_date") < F.lit(installed_before))
    ).select("install_pk", "install_date", "app_name", "platform")
    rev = extract.daily_install_revenue(s.user_revenue)
    early = rev.join(inst.select("install_pk", "install_date"), "install_pk").filter(
        age_in_days("date", "install_date").between(0, window_days)
    ).groupBy("install_pk").agg(F.sum("revenue").alias("value"))
    values = inst.join(early, "install_pk", "left").withColumn("value", F.coalesce("value", F.lit(0.0)))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    agg = values.groupBy(week_start("install_date").alias("install_week"), "app_name", "platform").agg(
        F.count(F.lit(1)).alias("installs"), q.alias("_q")
    )
    return agg.select(
        "install_week", "app_name", "platform", "installs",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_payers_per_cohort(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct paying installs per daily paid cohort (HyperLogLog++)."""
    s = load_sources(spark, source_dir)
    paying = s.user_revenue.filter(F.col("revenue") > 0).select("install_pk").distinct()
    inst = extract.with_tier(
        s.installs.filter(paid_traffic(cfg.all_apps, cfg.platforms, cfg.organic_label)).select(
            "install_pk", "install_date", "app_name", "platform", "country_code"
        ),
        s.country_tiers,
    )
    j = paying.join(inst, "install_pk")
    return j.groupBy("install_date", "app_name", "platform", "tier").agg(
        F.approx_count_distinct("install_pk", rsd).cast("double").alias("payers_est")
    )
