"""Target jobs: mature multipliers, seasonality, the young-app fit and the targets run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import schemas
from cohortcast.config import DEFAULT, RunConfig
from cohortcast.functions import ratio
from cohortcast.operators import targets
from cohortcast.plans.job import ForecastJob, past_jobs
from cohortcast.session import run_dir
from cohortcast.sources import load_sources, sinks


def _job(spark, source_dir, cfg, both_fits: bool = False) -> ForecastJob:
    return ForecastJob.from_dir(spark, source_dir, cfg, both_fits=both_fits)


def mature_targets(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Weekly growth multipliers to the horizon for mature apps."""
    return _job(spark, source_dir, cfg).mature_targets


def anchor_targets(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Mean mature multiplier per platform, tier and checkpoint over the anchor weeks.

    Also writes the anchor join (each target with its anchor mean and shift)
    as a snapshot next to the result.
    """
    job = _job(spark, source_dir, cfg)
    out_dir = out_dir or run_dir(spark, "anchor_targets")
    sinks.write_csv_snapshot(job.anchor_join, f"{out_dir}/anchor_join")
    return job.anchors


def seasonal_index(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Each mature week's multiplier relative to the anchor mean, averaged over apps."""
    return _job(spark, source_dir, cfg).seasonal_index


def young_weekly_rollup(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Young daily cohort curves summed to install week and platform, ages 0..H."""
    return targets.young_weekly_rollup(_job(spark, source_dir, cfg).sized_recent, cfg)


def curve_increments(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Positive daily increments of the calibration-week curves."""
    return _job(spark, source_dir, cfg).young.increments


def decay_ratios(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Increment ratios from the decay start on, with each curve's mean."""
    return _job(spark, source_dir, cfg).young.ratios


def decay_rate(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The global geometric decay rate (mean of curve means) and the curve count."""
    return _job(spark, source_dir, cfg).young.global_rate()


def curve_completion(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Calibration curves extended to the horizon by geometric decay."""
    return _job(spark, source_dir, cfg).young.completed


def young_growth_multipliers(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Multipliers to the horizon on the completed calibration curves."""
    return _job(spark, source_dir, cfg).young.multipliers


def young_level(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The young app's multiplier level per platform and checkpoint."""
    return _job(spark, source_dir, cfg).young_level


def young_app_targets(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Young-app multipliers: level times the mature seasonal index."""
    return _job(spark, source_dir, cfg, both_fits=True).young_targets


def all_targets(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Mature and young multipliers in one table."""
    return _job(spark, source_dir, cfg, both_fits=True).all_targets


def decay_rate_by_segment(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """A decay rate per platform and tier, fitted on tier-level calibration curves.

    The calibration curves are rolled up by (week, app, platform, tier) instead
    of (week, app, platform); each segment's rate is the mean of its curves'
    mean ratios.  Also reports the segment's completed multipliers' level at
    the first checkpoint, to show what the segment rate does to the targets.
    """
    job = _job(spark, source_dir, cfg)
    keys = ["install_week", "app_name", "platform", "tier"]
    fit = targets.YoungFit(job.sized_recent, cfg, curve_keys=keys, rate_by=("app_name", "platform", "tier"))
    first = cfg.checkpoints[0]
    level = (
        fit.multipliers.filter(F.col("day") == first)
        .groupBy("app_name", "platform", "tier")
        .agg(F.avg("growth").alias(f"level_{first}"))
    )
    return fit.rate.join(level, ["app_name", "platform", "tier"], "left").select(
        "app_name", "platform", "tier", "decay_rate", "curves", f"level_{first}"
    )


def run_growth_targets(job: ForecastJob, out_dir: str) -> DataFrame:
    """Write the targets and the young-fit diagnostics under ``out_dir``; return the targets read back.

    Each snapshot is written as Parquet (the copy later steps read) and as a
    headed CSV: completed young curves, young multipliers, decay diagnostics
    and rate, the anchor join and the targets.
    """
    spark = job.src.spark
    y = job.young
    for name, df in (
        ("completed_young_curves", y.completed),
        ("young_multipliers", y.multipliers),
        ("decay_diagnostics", y.ratios),
        ("decay_rate", y.global_rate()),
        ("anchor_join", job.anchor_join),
        ("targets", job.all_targets),
    ):
        sinks.write_table(df, f"{out_dir}/{name}")
        sinks.write_csv_snapshot(spark.read.parquet(f"{out_dir}/{name}"), f"{out_dir}/{name}_csv")
    return spark.read.schema(schemas.TARGETS).parquet(f"{out_dir}/targets")


def growth_targets_run(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Targets-only run: multipliers for every app plus the young-fit snapshots."""
    return run_growth_targets(_job(spark, source_dir, cfg, both_fits=True), out_dir or run_dir(spark, "growth_targets"))


def targets_csv_snapshot(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Write all targets as a headed CSV folder (replacing it) and read it back."""
    path = f"{out_dir or run_dir(spark, 'targets_csv')}/targets"
    sinks.write_csv_snapshot(_job(spark, source_dir, cfg, both_fits=True).all_targets, path)
    return sinks.read_csv_snapshot(spark, path, schemas.TARGETS)


def target_drift(
    spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT,
    old_as_of: dt.date = dt.date(2022, 10, 1), new_as_of: dt.date = dt.date(2022, 11, 1),
) -> DataFrame:
    """How much each growth target moves between two run dates.

    The earlier run sees only the data known before its date.
    """
    src = load_sources(spark, source_dir)
    jobs = past_jobs(src, cfg, [old_as_of, new_as_of])
    old, new = jobs[old_as_of].all_targets, jobs[new_as_of].all_targets
    keys = ["install_week", "app_name", "platform", "tier", "day"]
    o = old.select(*[F.col(k).alias(f"o_{k}") for k in keys], F.col("growth").alias("growth_old"))
    n = new.select(*[F.col(k).alias(f"n_{k}") for k in keys], F.col("growth").alias("growth_new"))
    cond = None
    for k in keys:
        e = o[f"o_{k}"].eqNullSafe(n[f"n_{k}"])
        cond = e if cond is None else cond & e
    j = o.join(n, cond, "full_outer")
    return j.select(
        *[F.coalesce(f"n_{k}", f"o_{k}").alias(k) for k in keys],
        "growth_old", "growth_new",
        (ratio("growth_new", "growth_old") - F.lit(1.0)).alias("change"),
    )
