"""Daily revenue per app from a stream that drops late arrivals.

A row counts when it lands before midnight UTC at the end of the
``accept_days``-th day after its earning date; later rows are dropped and
counted as dropped.  That is decided by each row's own ``loaded_at`` and by
nothing else, so neither the grouping into micro-batches nor a row with a
wrong date can make another row late.

Each micro-batch is reduced to one row per date and app, and the totals are
the sums of these.  There is no other state.  A date is closed once rows have
been seen that landed after its last chance; files land in load order, so its
totals no longer change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortcast.streaming.common import batch_partitions_writer, read_partials, revenue_stream

PARTIAL = "date DATE, app_name STRING, revenue DOUBLE, rows BIGINT, dropped BIGINT, loaded_until TIMESTAMP, accept_days INT"


def _closes(accept_days) -> Column:
    """When rows of a date stop counting."""
    return F.timestamp_seconds((F.unix_date("date") + accept_days + 1).cast("long") * 86_400)


def daily_partials(rows: DataFrame, installs: DataFrame, accept_days: int) -> DataFrame:
    """Revenue rows of one batch as one row per date and app.

    They are summed per install first, so an install with very many rows is
    one row per date when it meets the install table.
    """
    on_time = F.col("loaded_at") < _closes(F.lit(accept_days))
    per_install = rows.groupBy("install_pk", "date").agg(
        F.sum(F.when(on_time, F.col("revenue"))).alias("revenue"), F.count_if(on_time).alias("rows"),
        F.count_if(~on_time).alias("dropped"), F.max("loaded_at").alias("loaded_until"),
    )
    return per_install.join(installs.select("install_pk", "app_name"), "install_pk").groupBy("date", "app_name").agg(
        F.sum("revenue").alias("revenue"), F.sum("rows").alias("rows"), F.sum("dropped").alias("dropped"),
        F.max("loaded_until").alias("loaded_until"), F.lit(accept_days).alias("accept_days"),
    )


def start(
    spark: SparkSession, landing_dir: str, installs: DataFrame, sink_dir: str, checkpoint_dir: str,
    accept_days: int = 3, available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; it resumes from ``checkpoint_dir`` without loss or double counting."""
    query = (
        revenue_stream(spark, landing_dir).writeStream
        .foreachBatch(batch_partitions_writer(sink_dir, lambda rows: daily_partials(rows, installs, accept_days)))
        .option("checkpointLocation", checkpoint_dir)
    )
    return (query.trigger(availableNow=True) if available_now else query).start()


def current(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Counted revenue and rows, and dropped rows, per date and app."""
    return read_partials(spark, sink_dir, PARTIAL).groupBy("date", "app_name").agg(
        F.sum("revenue").alias("revenue"), F.sum("rows").alias("rows"), F.sum("dropped").alias("dropped")
    )


def closed_dates(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Dates whose totals are final."""
    parts = read_partials(spark, sink_dir, PARTIAL)
    seen = parts.agg(F.max("loaded_until").alias("seen"))  # one row
    return (
        parts.select("date", _closes(F.col("accept_days")).alias("closes")).distinct()
        .join(F.broadcast(seen), F.col("seen") >= F.col("closes")).select("date")
    )
