"""Whole jobs.

Each public function here takes ``(spark, source_dir)``, reads the source
tables stored as ``{source_dir}/{table}.parquet`` with their declared
schemas, and returns the job's result as a lazy DataFrame (jobs that write
return their output read back).  :class:`ForecastJob` holds the shared
intermediate frames for a custom configuration.
"""

from cohortcast.plans.job import ForecastJob

__all__ = ["ForecastJob"]
