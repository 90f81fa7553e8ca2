"""Helpers that several corpus operators share."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast import session
from cohortcast.session import send_package

__all__ = ["discard", "map_batches", "materialize", "read_table", "running_total", "send_package", "word_count", "WORD"]

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Setting of Spark that deletes the shuffle files of a query when it ends.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, with a new lineage.

    The shuffles behind them are then no longer needed, so Spark is told to
    delete their files when the write ends: a job of many steps needs disk for
    one step at a time.  What else the driver keeps for them goes with its
    garbage, which is collected here.
    """
    spark = rows.sparkSession
    folder = session.run_dir(spark, "intermediate")
    with session.setting(spark, CLEAN_SHUFFLES, "true"):
        rows.write.mode("errorifexists").parquet(folder)
    written = spark.read.schema(rows.schema).parquet(folder)
    written.own_folder = folder
    for _ in range(2):
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.3)
    return written


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`materialize` wrote in this run and that nothing reads any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(table.own_folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def map_batches(rows: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``rows.mapInPandas``, with this package at hand on the executors."""
    send_package(rows.sparkSession)
    return rows.mapInPandas(function, schema)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_total(rows: DataFrame, keys: list[str], order: str, ties: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same keys that come earlier.

    ``order`` is a hash (long, evenly spread) that decides the sequence,
    ``ties`` settle equal hashes, and the keys are never null.  The range of
    the hash is cut into 4,096 blocks.  Sums per block are added up first, so
    that a window holds one block of one key and a key with most of the rows
    is still spread over many tasks.
    """
    blocked = rows.withColumn("_block", F.shiftright(F.col(order), 52))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        blocked.groupBy(*keys, "_block").agg(F.sum(value).alias("_sum"))
        .withColumn("_blocks_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
        .drop("_sum")
    )
    inside = (
        Window.partitionBy(*keys, "_block").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        blocked.join(blocks, [*keys, "_block"])
        .withColumn(name, F.col("_blocks_before") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_block", "_blocks_before")
    )
