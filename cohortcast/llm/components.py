"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each id that occurs in ``links``.

    ``links`` has the long columns ``a`` and ``b``.  Returns ``id`` and
    ``component``.  Links are replaced until every one leads to the smallest
    id of its component: each id first hands its larger neighbours to its
    smallest one, then its smaller neighbours.  The number of steps grows with
    the logarithm of the longest path, and all of it stays distributed.
    """
    links = materialize(
        links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a")
        links = materialize(
            smaller.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(least.select("a", "low")).distinct()
        )
        was, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if was == state:
            break
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
