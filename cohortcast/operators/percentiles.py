"""Exact percentiles of large groups without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Buckets for each factor e by which values grow.
_FINENESS = 4096


def exact_percentiles(values: DataFrame, group: str, value: str, shares: Mapping[str, float]) -> DataFrame:
    """Percentiles of ``value`` per ``group``, linearly interpolated at rank 1 + share * (n - 1).

    ``shares`` gives a share for each result column.  Values are finite.  They
    are counted in narrow buckets first; running counts over the buckets show
    which ones hold the wanted ranks, and only the values in those are put in order.
    """
    v = F.col(value)
    placed = values.select(F.col(group).alias("g"), v.alias("v"), (F.signum(v) * F.floor(F.log1p(F.abs(v)) * _FINENESS)).cast("long").alias("bucket"))
    so_far = Window.partitionBy("g").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = placed.groupBy("g", "bucket").agg(F.count("*").alias("size")).select(
        "g", "bucket", (F.sum("size").over(so_far) - F.col("size")).alias("before"), F.sum("size").over(so_far).alias("until"),
        F.sum("size").over(Window.partitionBy("g")).alias("n"),
    )
    ranks = F.array(*[
        F.struct(F.lit(name).alias("name"), F.expr(f"1 + {share}D * (n - 1)").alias("rank")) for name, share in shares.items()
    ])
    wanted = (
        buckets.select("g", "bucket", "before", "until", F.inline(ranks))
        .select("*", F.explode(F.array_distinct(F.array(F.floor("rank"), F.ceil("rank")))).alias("whole"))
        .filter("whole > before and whole <= until")
    )
    in_bucket = Window.partitionBy("g", "bucket").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = (
        placed.join(wanted.select("g", "bucket", "before").distinct(), ["g", "bucket"])
        .groupBy("g", "bucket", "before", "v").agg(F.count("*").alias("size"))
        .withColumn("last", F.col("before") + F.sum("size").over(in_bucket))
    )
    found = ordered.join(wanted.drop("before", "until"), ["g", "bucket"]).filter("whole <= last and whole > last - size")
    # Each of the two neighbours counts by how near the rank is; a whole rank has one neighbour with full weight.
    weighted = F.sum(F.col("v") * (1 - F.abs(F.col("rank") - F.col("whole"))))
    per_name = found.groupBy("g", "name").agg(weighted.alias("percentile"))
    return per_name.groupBy(F.col("g").alias(group)).agg(
        *[F.max(F.when(F.col("name") == name, F.col("percentile"))).alias(name) for name in shares]
    )
