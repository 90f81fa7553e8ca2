"""The forecasting job as a set of lazily built, shared DataFrames."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.config import DEFAULT, RunConfig
from cohortcast.operators import extract, forecast, targets
from cohortcast.session import materialize
from cohortcast.sources import Sources, load_sources


class ForecastJob:
    """Every intermediate of one run; each attribute is a lazy DataFrame.

    Attributes share sub-plans, so one action over a late attribute reads
    each source once and Spark reuses the common exchanges.  The small
    intermediates that several steps read (mature targets, the calibration
    curves, all targets) are checkpointed on first use, which computes them
    once and cuts the lineage of everything built on them.
    """

    def __init__(self, sources: Sources, cfg: RunConfig = DEFAULT, checkpoint_intermediates: bool = True,
                 both_fits: bool = False, cohort_revenue: DataFrame | None = None):
        """With ``both_fits`` the revenue table is read once for the mature and the young fit.

        ``cohort_revenue`` (see :func:`extract.all_cohort_revenue`) takes the
        place of that read, so that runs for several dates can share it.
        """
        self.src = sources
        self._both_fits = both_fits or cohort_revenue is not None
        self._given_revenue = cohort_revenue
        self.cfg = cfg.validate()
        self._keep = materialize if checkpoint_intermediates else (lambda df: df)

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT,
                 checkpoint_intermediates: bool = True, both_fits: bool = False) -> "ForecastJob":
        return cls(load_sources(spark, source_dir), cfg, checkpoint_intermediates, both_fits)

    # cohorts -------------------------------------------------------------
    @cached_property
    def cohort_installs(self) -> DataFrame:
        return extract.cohort_installs(self.src.attribution, self.src.country_tiers, self.cfg)

    @cached_property
    def all_revenue(self) -> DataFrame:
        if self._given_revenue is not None:
            return self._given_revenue
        s = self.src
        return self._keep(extract.all_cohort_revenue(s.user_revenue, s.installs, s.country_tiers, self.cfg))

    @cached_property
    def mature_revenue(self) -> DataFrame:
        if self._both_fits:
            return self.all_revenue.filter(extract.mature_cohorts(self.cfg))
        s = self.src
        return extract.mature_cohort_revenue(s.user_revenue, s.installs, s.country_tiers, self.cfg)

    @cached_property
    def recent_revenue(self) -> DataFrame:
        if self._both_fits:
            return self.all_revenue.filter(extract.recent_cohorts(self.cfg))
        s = self.src
        return extract.recent_cohort_revenue(s.user_revenue, s.installs, s.country_tiers, self.cfg)

    @cached_property
    def sized_mature(self) -> DataFrame:
        return extract.sized_cohort_revenue(self.mature_revenue, self.cohort_installs, self.cfg.min_installs)

    @cached_property
    def sized_recent(self) -> DataFrame:
        return extract.sized_cohort_revenue(self.recent_revenue, self.cohort_installs, self.cfg.min_installs)

    # targets -------------------------------------------------------------
    @cached_property
    def mature_targets(self) -> DataFrame:
        return self._keep(targets.mature_targets(self.sized_mature, self.cfg))

    @cached_property
    def anchors(self) -> DataFrame:
        return targets.anchor_targets(self.mature_targets, self.cfg)

    @cached_property
    def anchor_join(self) -> DataFrame:
        return targets.anchor_join(self.mature_targets, self.anchors)

    @cached_property
    def seasonal_index(self) -> DataFrame:
        return targets.seasonal_index(self.mature_targets, self.cfg, self.anchors)

    @cached_property
    def young(self) -> targets.YoungFit:
        return targets.YoungFit(self.sized_recent, self.cfg, keep=self._keep)

    @cached_property
    def young_level(self) -> DataFrame:
        return targets.young_level(self.young.multipliers, self.cfg)

    @cached_property
    def young_targets(self) -> DataFrame:
        return targets.young_app_targets(self.young_level, self.seasonal_index, self.cfg)

    @cached_property
    def all_targets(self) -> DataFrame:
        return self._keep(targets.all_targets(self.mature_targets, self.young_targets))

    # scoring -------------------------------------------------------------
    @cached_property
    def campaign_revenue(self) -> DataFrame:
        s = self.src
        return extract.campaign_cohort_revenue(
            s.attribution, s.country_tiers, s.campaign_types, s.network_groups, self.cfg
        )

    @cached_property
    def campaign_pivot(self) -> DataFrame:
        return forecast.campaign_curve_pivot(self.campaign_revenue, self.cfg)

    def matched_with(self, all_targets: DataFrame) -> DataFrame:
        return forecast.match_targets(self.campaign_pivot, all_targets, self.cfg)

    def scored_with(self, all_targets: DataFrame) -> DataFrame:
        return forecast.score(self.matched_with(all_targets), self.cfg).select(*forecast.scored_columns(self.cfg))

    @cached_property
    def matched(self) -> DataFrame:
        return self.matched_with(self.all_targets)

    @cached_property
    def scored(self) -> DataFrame:
        return self.scored_with(self.all_targets)

    @cached_property
    def forecast_long(self) -> DataFrame:
        return forecast.forecast_long(self.scored, self.cfg)

    @cached_property
    def report(self) -> DataFrame:
        return forecast.report_rows(self.scored, self.cfg)


def past_jobs(sources: Sources, cfg: RunConfig, run_dates: Sequence[dt.date]) -> dict[dt.date, ForecastJob]:
    """A job for each run date that sees only what was known before it.

    All of them share one table of revenue per cohort and age.
    """
    revenue = materialize(extract.all_cohort_revenue(
        sources.user_revenue, sources.installs, sources.country_tiers, cfg, min(run_dates)
    ))
    return {
        x: ForecastJob(
            sources.restricted_to(x), cfg.with_as_of(x),
            cohort_revenue=revenue.filter(F.date_add("install_date", F.col("day")) < F.lit(x)),
        )
        for x in run_dates
    }
