"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents.  A document's virtual finish
time is the number of words its source has sent by its end, divided by the
words the source is due.  Serving all queues in the order of that time keeps
every source at its share at any moment, and all of them reach their targets
together at time 1, where the word budget is used up and the mix ends.  A
source that is due more than it holds starts over with its first document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import materialize, read_table, running_total, word_count

#: Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: How often a document may occur in the mix.
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words due from each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size``.  The total is shared by weight.  No
    target exceeds ``max_repeats`` times its source; what a source cannot give
    is shared by weight among the others.  That is a common level L with
    target = min(cap, L * weight): with the sources in the order of
    cap / weight, L is the first level that does not exceed the next cap.
    The windows here see one row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("_room", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("_place"), F.lit(len(weights))) + 1).cast("int"))
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("_place", F.row_number().over(ordered) - 1)
        .withColumn("_weight", weight)
        .withColumn("_cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("_room", F.col("_cap") / F.col("_weight"))
        .withColumn("_used", F.coalesce(F.sum("_cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("_left", F.sum("_weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_level", (F.sum("source_size").over(everything) - F.col("_used")) / F.col("_left"))
        .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_room"), F.col("_level"))).over(everything))
        .select("source", "source_size", F.least("_cap", F.coalesce("_level", F.lit(0.0)) * F.col("_weight")).alias("target"))
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 7, carried: tuple[str, ...] = ()) -> DataFrame:
    """How much of each document the mix takes; one row for each row of ``docs``.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are
    ignored, but those named in ``carried`` are returned too.  Returns ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (both of its source), ``taken`` (words in the mix, repeats
    counted) and ``finish`` (virtual finish time of its first turn, NULL for a
    source that is due nothing).  Only the document at which a source reaches
    its target is taken in part.  A missing or empty text has size 0 and gives
    nothing; rows without a source form a source of their own, the last one.
    The shuffle is a hash of the id, or of the text if there is none, so reruns
    agree; repeated rows take their turns one after the other.
    """
    shuffled = F.xxhash64(F.lit(seed), F.coalesce("doc_id", F.xxhash64("text"))).alias("_shuffled")
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), shuffled, *carried))
    targets = source_targets(sized, weights, max_repeats)
    keyed = sized.select(
        "doc_id", "size", F.coalesce("source", F.lit("")).alias("_source"), F.col("source").isNull().alias("_none"),
        "_shuffled", *carried,
    )
    queued = running_total(keyed, ["_source", "_none"], "_shuffled", ["doc_id", "size", *carried], "size", "_before")
    due = targets.select(
        F.coalesce("source", F.lit("")).alias("_source"), F.col("source").isNull().alias("_none"), "source_size", "target",
    )
    due_words = F.round("target").cast("long")
    turns = [
        F.greatest(F.lit(0), F.least(F.col("size"), due_words - F.col("source_size") * turn - F.col("_before")))
        for turn in range(max_repeats)
    ]
    return queued.join(due, ["_source", "_none"]).select(
        "doc_id", "size", "source_size", "target", sum(turns[1:], turns[0]).cast("long").alias("taken"),
        F.when(F.col("target") > 0, (F.col("_before") + F.col("size")) / F.col("target")).alias("finish"), *carried,
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix in the order of their turns, with the columns of ``docs``.

    A document occurs once for each time the mix takes at least half of it.
    Rows are numbered first, so those without an id or with a repeated one
    count as documents of their own.
    """
    columns = docs.columns
    docs = materialize(docs.withColumn("_row", F.monotonically_increasing_id()))
    turns = F.round(F.col("taken") / F.col("size")).cast("int")
    plan = (
        mix_sources(docs, carried=("_row",)).filter(F.col("size") > 0)
        .withColumn("_turns", turns).filter(F.col("_turns") > 0)
        .withColumn("_turn", F.explode(F.sequence(F.lit(1), F.col("_turns"))))
        .select("_row", (F.col("finish") + (F.col("_turn") - 1) * F.col("source_size") / F.col("target")).alias("_time"))
    )
    return (
        docs.join(plan, "_row")
        .repartitionByRange("_time").sortWithinPartitions("_time", "doc_id")
        .select(*columns)
    )


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mixture of all documents: words taken from each."""
    return mix_sources(read_table(spark, source_dir, "documents"))
