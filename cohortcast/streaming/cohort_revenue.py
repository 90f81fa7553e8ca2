"""Cohort-by-age revenue kept current from a stream of landed revenue rows.

Each micro-batch is aggregated as an ordinary batch job (where adaptive
execution and map-side aggregation apply) and its partial sums are written
under the batch id.  The checkpoint records which batches were committed, so
a stopped query resumes where it stopped; a batch replayed after a crash
rewrites only its own folder.  The current table is the sum of the partials
per key.  Nothing is kept in streaming state, so late rows of any lateness
are included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortcast.config import DEFAULT, RunConfig
from cohortcast.streaming.common import (
    COHORT_DAY, batch_partitions_writer, cohort_revenue_of, paid_installs, revenue_stream, sum_partials,
)

PARTIAL_DDL = "install_date DATE, app_name STRING, platform STRING, tier STRING, day INT, revenue DOUBLE, events BIGINT"


def start(
    spark: SparkSession, landing_dir: str, installs: DataFrame, tiers: DataFrame, sink_dir: str,
    checkpoint_dir: str, cfg: RunConfig = DEFAULT, available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what has landed and stops."""
    paid = paid_installs(installs, tiers, cfg)
    writer = batch_partitions_writer(sink_dir, lambda b: cohort_revenue_of(b, paid))
    w = revenue_stream(spark, landing_dir).writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()


def current(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Revenue and row count per (cohort, age) over everything committed so far."""
    return sum_partials(spark, sink_dir, COHORT_DAY, PARTIAL_DDL)
