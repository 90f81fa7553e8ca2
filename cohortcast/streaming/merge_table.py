"""A keyed cohort revenue table that grows by one partial sum per load day.

The table is the sum of its partials.  They are added in whole parts
(:mod:`cohortcast.sources.dated_parts`), so a merge stopped on the way changes
nothing, and load days that are recorded are not merged again.  Partials are
keyed by load day, cohort and age, so their size follows the calendar and not
the number of events.  Merges that overlap in time may both hold a load day; it
is then read from the earlier of their parts alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions import epoch_day
from cohortcast.sources.dated_parts import DatedParts
from cohortcast.streaming.common import COHORT_DAY, cohort_revenue_of

PARTIAL_DDL = (
    "merged_before DATE, load_day DATE, install_date DATE, app_name STRING, platform STRING, tier STRING, day INT, revenue DOUBLE, events BIGINT"
)


def _midnight(d: dt.date):
    return F.lit(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc))


class CohortRevenueTable:
    """Parts are recorded under the date before which all load days are in the table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.partials = DatedParts(spark, path, PARTIAL_DDL)

    def read(self) -> DataFrame:
        dates = sorted(self.partials.recorded())
        since = self.spark.createDataFrame(list(zip(dates, [dt.date(1, 1, 1), *dates])), "merged_before DATE, since DATE")  # a row per part
        own = self.partials.read().join(since, "merged_before").filter("load_day >= since")
        return own.groupBy(*COHORT_DAY).agg(F.sum("revenue").alias("revenue"), F.sum("events").alias("events"))

    def merge(self, user_revenue: DataFrame, paid_installs: DataFrame, before: dt.date) -> None:
        """Add the rows of all load days before ``before`` that are not merged yet.

        A load day may be merged once it is over; rows of later days stay for
        later merges.  The filter is on ``loaded_at`` itself, so that a daily
        merge reads only the row groups of its day.
        """
        rows = user_revenue.filter(F.col("loaded_at") < _midnight(before))
        merged_before = max(self.partials.recorded(), default=None)
        if merged_before is not None:
            if before <= merged_before:
                return
            rows = rows.filter(F.col("loaded_at") >= _midnight(merged_before))
        load_day = F.date_from_unix_date(epoch_day("loaded_at"))
        sums = cohort_revenue_of(rows.withColumn("load_day", load_day), paid_installs, by=["load_day"])
        self.partials.add(sums.withColumn("merged_before", F.lit(before)), before)
