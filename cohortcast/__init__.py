"""cohortcast: cohort revenue forecasting on Spark DataFrames.

The package turns install, revenue and campaign-attribution tables into
growth multipliers (how much a cohort's cumulative revenue still grows
until a horizon day), extends young products' curves by geometric decay,
transfers seasonality from established products, and scores every recent
paid campaign cohort against the revenue it needs to break even.

Layout:

- ``config``      run parameters (one frozen dataclass)
- ``schemas``     declared schemas of the source tables and the report
- ``functions``   column-level helpers (dates, ratios, label filters)
- ``sources``     readers, the stored campaign query, snapshot and report sinks
- ``operators``   DataFrame -> DataFrame building blocks
- ``plans``       whole jobs: each takes a SparkSession and a source folder
- ``streaming``   incremental versions of the cohort revenue jobs
"""

from cohortcast.config import RunConfig

__all__ = ["RunConfig"]
