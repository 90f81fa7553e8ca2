"""Daily merge job for the cohort revenue table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortcast.config import DEFAULT, RunConfig
from cohortcast.session import run_dir
from cohortcast.sources import load_sources
from cohortcast.streaming.common import paid_installs
from cohortcast.streaming.merge_table import CohortRevenueTable


def cohort_revenue_upsert(
    spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT, out_dir: str | None = None,
    today: dt.date | None = None,
) -> DataFrame:
    """Bring the cohort-by-age revenue table up to date with all load days that are over.

    The first run adds the whole history, one partial sum per load day, in
    one distributed job; a daily schedule on the same ``out_dir`` adds a day
    at a time.  Running it again changes nothing.
    """
    s = load_sources(spark, source_dir)
    table = CohortRevenueTable(spark, f"{out_dir or run_dir(spark, 'cohort_revenue_table')}/table")
    paid = paid_installs(s.installs, s.country_tiers, cfg)
    table.merge(s.user_revenue, paid, today or dt.datetime.now(dt.timezone.utc).date())
    return table.read()
