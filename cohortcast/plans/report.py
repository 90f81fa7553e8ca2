"""Scoring jobs: campaign cohorts, targets matching, forecasts and the report run."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast import schemas
from cohortcast.config import DEFAULT, RunConfig
from cohortcast.functions import ratio, week_start
from cohortcast.operators import forecast
from cohortcast.plans.job import ForecastJob, past_jobs
from cohortcast.plans.targets import run_growth_targets
from cohortcast.session import run_dir
from cohortcast.sources import Sources, load_sources, sinks
from cohortcast.sources.dated_parts import DatedParts


def _job(spark, source_dir, cfg) -> ForecastJob:
    return ForecastJob.from_dir(spark, source_dir, cfg, both_fits=True)


def campaign_cohort_revenue(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Cost, installs and cumulative revenue per recent paid campaign cohort and checkpoint."""
    return _job(spark, source_dir, cfg).campaign_revenue


def campaign_curve_pivot(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Campaign cohorts with one cumulative revenue column per checkpoint."""
    return _job(spark, source_dir, cfg).campaign_pivot


def reference_week_alignment(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Each recent campaign install date mapped to its reference-year Monday."""
    dates = _job(spark, source_dir, cfg).campaign_revenue.select("install_date").distinct()
    return forecast.reference_week_alignment(dates, cfg)


def campaign_target_match(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Campaign cohorts with the multipliers of their aligned week, one row per checkpoint."""
    return forecast.target_match_long(_job(spark, source_dir, cfg).matched, cfg)


def latest_checkpoint(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Per campaign cohort, the greatest checkpoint with an observed actual, and that actual."""
    return forecast.latest_checkpoint(_job(spark, source_dir, cfg).campaign_pivot, cfg)


def revenue_forecast(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Predicted cumulative revenue per matched cohort at each checkpoint and the horizon."""
    return forecast.forecast_by_day(_job(spark, source_dir, cfg).scored, cfg, "predicted")


def break_even_targets(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Revenue needed at each checkpoint to earn back the cost by the horizon."""
    return forecast.forecast_by_day(_job(spark, source_dir, cfg).scored, cfg, "target")


def forecast_long(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Actual, predicted and target revenue per matched cohort and report day."""
    return _job(spark, source_dir, cfg).forecast_long


def forecast_report(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The break-even report: cohorts with a horizon forecast, stamped with the run date."""
    return _job(spark, source_dir, cfg).report


def scored_campaign_cohorts(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Wide scored snapshot of every matched cohort, written as a headed CSV and read back."""
    job = _job(spark, source_dir, cfg)
    path = f"{out_dir or run_dir(spark, 'scored')}/scored_cohorts"
    sinks.write_table(job.scored, path)
    sinks.write_csv_snapshot(spark.read.parquet(path), f"{path}_csv")
    return spark.read.parquet(path)


# --- the scheduled run -------------------------------------------------------

def run_forecast(sources: Sources, cfg: RunConfig, out_dir: str) -> DataFrame:
    """One scheduled run: checks all sources, writes the targets and the scored cohorts, returns the report rows.

    The targets are written first and read back for scoring, which cuts the
    lineage: a lost executor during scoring recomputes from the written
    targets, not from the raw sources.
    """
    job = ForecastJob(sources.check(), cfg, both_fits=True)
    targets = run_growth_targets(job, out_dir)
    scored_path = f"{out_dir}/scored_cohorts"
    sinks.write_table(job.scored_with(targets), scored_path)
    scored = sources.spark.read.parquet(scored_path)
    sinks.write_csv_snapshot(scored, f"{out_dir}/scored_cohorts_csv")
    return forecast.report_rows(scored, cfg).select(*schemas.REPORT.fieldNames())


def roi_forecast_run(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """The whole scheduled run; returns the report rows it appended."""
    out_dir = out_dir or run_dir(spark, "roi_forecast")
    report = run_forecast(load_sources(spark, source_dir), cfg, out_dir)
    sinks.append_report(report, f"{out_dir}/report", cfg.batch_rows, upload_dates=[cfg.as_of])
    return sinks.read_report(spark, f"{out_dir}/report", schemas.REPORT, cfg.as_of)


def rerun_forecast(sources: Sources, table: DatedParts, cfg: RunConfig, out_dir: str) -> None:
    """Run for an as_of whose report the table may hold already; this run's rows take its place.

    Snapshots go to a new folder under ``out_dir``, so any process can rerun
    what another one ran, finished or not.
    """
    report = run_forecast(sources, cfg, f"{out_dir}/run-{cfg.as_of}-{uuid.uuid4().hex[:12]}")
    table.add(report, cfg.as_of, cfg.batch_rows)


def roi_forecast_rerun(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Run for an as_of, then run again for the same as_of, as a scheduler does after a stop or failure.

    The report ends with exactly the rows of the second run.
    """
    out_dir = out_dir or run_dir(spark, "roi_forecast_rerun")
    table = DatedParts(spark, f"{out_dir}/report", schemas.REPORT)
    for _ in range(2):
        rerun_forecast(load_sources(spark, source_dir), table, cfg, out_dir)
    return table.read().filter(F.col("upload_date") == F.lit(cfg.as_of))


def default_backfill_dates() -> list[dt.date]:
    """Each Monday from 2022-09-05 to 2022-10-31."""
    start = dt.date(2022, 9, 5)
    return [start + dt.timedelta(weeks=i) for i in range(9)]


def forecast_backfill(
    spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT,
    run_dates: Sequence[dt.date] | None = None, out_dir: str | None = None, parallel_runs: int = 3,
) -> DataFrame:
    """Rebuild the report for past run dates, each seeing only data known before it.

    Each run writes its own ``upload_date`` partition of one report table.
    Revenue is read and summed per cohort and age once, for all run dates.
    Runs are independent, so up to ``parallel_runs`` are submitted at once;
    dynamic partition overwrite stages every write separately, so concurrent
    runs never see each other's files, and a failed run raises.
    """
    sources = load_sources(spark, source_dir)
    out_dir = out_dir or run_dir(spark, "backfill")
    report_path = f"{out_dir}/report"

    dates = list(run_dates or default_backfill_dates())
    replay = past_jobs(sources, cfg, dates)

    def one(x: dt.date) -> None:
        job = replay[x]
        sinks.replace_report_partitions(
            job.report.select(*schemas.REPORT.fieldNames()), report_path, cfg.batch_rows, upload_dates=[x]
        )

    with ThreadPoolExecutor(max_workers=max(1, parallel_runs)) as pool:
        for f in [pool.submit(one, x) for x in dates]:
            f.result()
    return sinks.read_report(spark, report_path, schemas.REPORT)


def catch_up_report(
    sources: Sources, table: DatedParts, run_date: dt.date, cfg: RunConfig = DEFAULT,
    first_date: dt.date = dt.date(2022, 9, 5), parallel_runs: int = 3,
) -> None:
    """Add the reports of all Mondays from ``first_date`` to ``run_date`` that the table lacks.

    Reports that are complete stay as they are.  A report is in the table as
    a whole or not at all, so a start after a stop only adds what is missing.
    """
    scheduled = [first_date + dt.timedelta(weeks=i) for i in range((run_date - first_date).days // 7 + 1)]
    done = table.recorded()
    missing = [x for x in scheduled if x not in done]
    if not missing:
        return
    jobs = past_jobs(sources, cfg, missing)
    with ThreadPoolExecutor(max_workers=parallel_runs) as pool:
        for f in [pool.submit(table.add, jobs[x].report.select(*schemas.REPORT.fieldNames()), x) for x in missing]:
            f.result()


def report_table_catch_up(
    spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT, out_dir: str | None = None,
    starts: Sequence[dt.date] = (dt.date(2022, 9, 19), dt.date(2022, 10, 17), dt.date(2022, 10, 31), dt.date(2022, 10, 31)),
) -> DataFrame:
    """One report table kept up to date by scheduled starts, some of them late or repeated.

    Give the same ``out_dir`` to a later process to go on with its table.
    """
    path = f"{out_dir or run_dir(spark, 'report_table')}/report"
    for run_date in starts:
        catch_up_report(load_sources(spark, source_dir), DatedParts(spark, path, schemas.REPORT), run_date, cfg)
    return DatedParts(spark, path, schemas.REPORT).read()


def latest_forecast_per_cohort(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """From a report holding several run dates, the latest row per cohort and day."""
    rep = forecast_backfill(spark, source_dir, cfg)
    return latest_rows(rep)


def latest_rows(report: DataFrame) -> DataFrame:
    """Row with the greatest upload_date per report key (NULL keys are values).

    A hash aggregation with ``max_by``: partial aggregation keeps one
    candidate per key and map task, so no key's history is gathered in one place.
    """
    keys = forecast.REPORT_KEYS + ["day"]
    vals = [c for c in report.columns if c not in keys]
    agg = report.groupBy(*keys).agg(F.max_by(F.struct(*vals), F.col("upload_date")).alias("_r"))
    return agg.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in vals]).select(*schemas.REPORT.fieldNames())


def forecast_backtest(
    spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT, predicted_at: dt.date = dt.date(2022, 8, 1)
) -> DataFrame:
    """Revenue predicted at a past run date against the actual observed later.

    Only report days beyond the cohort's latest observed checkpoint at
    prediction time are compared, where a later actual exists.
    """
    sources = load_sources(spark, source_dir)
    pred_job = ForecastJob(sources.restricted_to(predicted_at), cfg.with_as_of(predicted_at))
    later = ForecastJob(sources, replace(cfg, campaign_lookback=None)).campaign_revenue
    return compare_with_actuals(pred_job.scored, later, cfg)


def compare_with_actuals(scored: DataFrame, later: DataFrame, cfg: RunConfig) -> DataFrame:
    """Predictions of scored cohorts at checkpoints beyond their latest actual, with what ``later`` campaign revenue shows there."""
    match = ["install_date", "app_name", "platform", "tier", "source", "campaign", "network_group", "campaign_type"]
    day, _ = forecast.latest_checkpoint_cols(cfg.checkpoints)
    scored = scored.filter(F.col(f"day_{cfg.horizon}_predicted_cumulative_revenue").isNotNull())
    rows = [
        F.struct(F.lit(d).alias("day"), F.col(f"day_{d}_predicted_cumulative_revenue").alias("predicted"))
        for d in cfg.checkpoints
    ]
    pred = scored.select(*match, day.alias("_m"), F.inline(F.array(*rows))).filter(F.col("day") > F.col("_m"))
    act = later.select(*[F.col(c).alias(f"a_{c}") for c in match], F.col("day").alias("a_day"),
                       F.col("revenue_cumulative").alias("actual"))
    cond = pred["day"] == act["a_day"]
    for c in match:
        cond = cond & pred[c].eqNullSafe(act[f"a_{c}"])
    j = pred.join(act, cond, "inner")
    err = F.col("predicted") - F.col("actual")
    return j.select(
        "install_date", "app_name", "platform", "tier", "source", "campaign", "day", "predicted", "actual",
        err.alias("error"), ratio(F.abs(err), "actual").alias("ape"),
    )


# --- report analytics -----------------------------------------------------------

def payback_day_estimate(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """First report day at which actual or predicted revenue reaches the cohort's cost."""
    rep = _job(spark, source_dir, cfg).report
    keys = forecast.REPORT_KEYS
    pred, act = F.col("predicted_cumulative_revenue"), F.col("actual_cumulative_revenue")
    agg = rep.groupBy(*keys).agg(
        F.min(F.when(pred.isNotNull() & (pred >= F.col("cost")), F.col("day"))).alias("_first"),
        F.max(F.when(act.isNotNull() & (act >= F.col("cost")), 1).otherwise(0)).alias("_obs"),
    )
    return agg.select(
        *keys,
        F.when(F.col("cost") != 0, F.col("_first")).cast("int").alias("paid_back_day"),
        (F.col("_obs") == 1).alias("observed"),
    )


def campaign_roi_summary(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Per matched cohort: latest actual, horizon forecast, return on spend and on-track flag.

    Read straight off the wide scored row, so it needs no shuffle.
    """
    scored = _job(spark, source_dir, cfg).scored
    day, val = forecast.latest_checkpoint_cols(cfg.checkpoints)
    h = cfg.horizon
    s = scored.withColumn("latest_day", day).withColumn("latest_actual", val)
    tgt = F.lit(None).cast("double")
    for d in cfg.checkpoints:
        tgt = F.when(F.col("latest_day") == d, F.col(f"day_{d}_target_cumulative_revenue")).otherwise(tgt)
    return s.select(
        *forecast.REPORT_KEYS, "latest_day", "latest_actual",
        F.col(f"day_{h}_predicted_cumulative_revenue").alias("predicted_270"),
        ratio(f"day_{h}_predicted_cumulative_revenue", "cost").alias("roas_270"),
        F.when(tgt.isNotNull(), F.col("latest_actual") >= tgt).alias("on_track"),
    )


CAMPAIGN = ["app_name", "platform", "source", "campaign", "campaign_type", "network_group"]


def campaign_payback_rollup(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Per campaign over its recent cohorts: spend, horizon forecast and forecast return on spend."""
    rep = _job(spark, source_dir, cfg).report.filter(F.col("day") == cfg.horizon)
    agg = rep.groupBy(*CAMPAIGN).agg(
        F.count(F.lit(1)).alias("cohorts"),
        F.sum("target_cumulative_revenue").alias("cost"),
        F.sum("predicted_cumulative_revenue").alias("predicted_revenue"),
    )
    return agg.withColumn("predicted_roas", ratio("predicted_revenue", "cost"))


def top_campaigns_by_roas(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT, k: int = 10) -> DataFrame:
    """The ``k`` campaigns with the highest forecast return on spend per app.

    Two-stage top-k: rank inside (app, hash bucket of the campaign) first,
    then rank the few survivors per app.  The exact top k of an app is
    among the per-bucket top k's, and no task ever sorts all of one app's
    campaigns.
    """
    roll = campaign_payback_rollup(spark, source_dir, cfg).filter(F.col("predicted_roas").isNotNull())
    order = [
        F.col("predicted_roas").desc(), F.col("cost").desc(),
        F.col("source").asc_nulls_last(), F.col("campaign").asc_nulls_last(),
        F.col("platform").asc_nulls_last(), F.col("campaign_type").asc_nulls_last(),
        F.col("network_group").asc_nulls_last(),
    ]
    bucket = F.abs(F.xxhash64("source", "campaign", "platform")) % 64
    first = roll.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("app_name", "_b").orderBy(*order))
    ).filter(F.col("_r") <= k)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("app_name").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select(
        "app_name", F.col("rank").cast("int"), "platform", "source", "campaign", "campaign_type",
        "network_group", "cost", "predicted_roas",
    )


def _weekly_totals(report: DataFrame, by: str) -> DataFrame:
    return report.groupBy(week_start("install_date").alias("install_week"), "app_name", by, "day").agg(
        F.count(F.lit(1)).alias("cohorts"), F.sum("cost").alias("cost"),
        F.sum("actual_cumulative_revenue").alias("actual"),
        F.sum("predicted_cumulative_revenue").alias("predicted"),
        F.sum("target_cumulative_revenue").alias("target"),
    )


def weekly_network_group_report(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Report totals per install week, app, network group and day."""
    return _weekly_totals(_job(spark, source_dir, cfg).report, "network_group")


def campaign_type_report(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Report totals per install week, app, campaign type and day."""
    return _weekly_totals(_job(spark, source_dir, cfg).report, "campaign_type")


def forecast_accuracy_by_checkpoint(
    spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT, predicted_at: dt.date = dt.date(2022, 8, 1)
) -> DataFrame:
    """How far ahead the forecast can be trusted: backtest errors per app and checkpoint.

    ``comparisons`` counts backtest rows; ``mape`` is the mean absolute
    percentage error over rows with a non-zero actual; ``mean_error`` is the
    mean signed error (positive: the forecast ran high).
    """
    bt = forecast_backtest(spark, source_dir, cfg, predicted_at)
    return bt.groupBy("app_name", "day").agg(
        F.count(F.lit(1)).alias("comparisons"),
        F.avg("ape").alias("mape"),
        F.avg("error").alias("mean_error"),
    )
