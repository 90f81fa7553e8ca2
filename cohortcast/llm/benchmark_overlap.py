"""Finding benchmark passages in documents by a prefix-filtered join.

A benchmark item is cut into windows of ten consecutive words.  A document
that holds a window holds all of its words, so it is enough to look for the
one that documents use least.  Where a document has such a word, the place of
the word in the window says where the window would have to start; only starts
inside the document are taken, and only there is the whole window compared.

All of it is made of built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import materialize, read_table

WINDOW_WORDS = 10
#: Windows that are looked for in one pass over the documents, at most.  They are sent to every executor, about 200 bytes each.
PASS_WINDOWS = 250_000

#: What separates words: ASCII characters other than letters and digits.  They are listed one by one, which matches faster than ranges.
_SEPARATORS = "[" + "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum()) + "]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _with_words(rows: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and the array ``words`` of the column ``text``, as they are written; empty for a missing text."""
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), _SEPARATORS), "")
    return rows.select(*columns, words.alias("words"))


def _windows(benchmark: DataFrame) -> DataFrame:
    """Each distinct window: ``window`` (its words in lower case, with spaces), its words and the ids of its items."""
    starts = F.explode(F.expr(f"sequence(0, greatest(size(words) - {WINDOW_WORDS}, 0))"))
    return (
        _with_words(benchmark, F.col("item_id").cast("string").alias("item")).filter("size(words) > 0")
        .select("item", "words", starts.alias("start"))
        .select("item", F.expr(f"slice(words, start + 1, {WINDOW_WORDS})").alias("words"))
        .select("item", F.translate(F.array_join("words", " "), _UPPER, _LOWER).alias("window"))
        .groupBy("window").agg(F.sort_array(F.collect_set("item")).alias("items"))
        .withColumn("words", F.split("window", " "))
    )


def _rarest_words(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """``windows`` with the word that occurs least in all documents (``word``) and its place (``at``)."""
    used = (
        _with_words(docs).select(F.explode_outer("words").alias("word"))
        .groupBy(F.xxhash64(F.lower("word")).alias("hash")).agg(F.count("*").alias("uses"))
    )
    words = (
        windows.select("window", F.posexplode("words").alias("at", "word"))
        .withColumn("word", F.lower("word")).withColumn("hash", F.xxhash64("word"))
    )
    rarest = F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "word", "at")).alias("rarest")
    return (
        words.join(used, "hash", "left").groupBy("window").agg(rarest)
        .join(windows, "window").select("window", "items", F.size("words").alias("length"), "rarest.word", "rarest.at")
    )


def _occurrences(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Where windows occur: ``doc_id``, ``digest`` (of the text), ``start``, ``end`` (exclusive) and ``items``."""
    clues = windows.select("word", "at", "length").distinct()
    return (
        _with_words(docs, "doc_id", F.xxhash64("text").alias("digest"))
        .select("doc_id", "digest", "words", F.posexplode_outer("words").alias("place", "word")).withColumn("word", F.lower("word"))
        .join(F.broadcast(clues), "word")
        .withColumn("start", F.col("place") - F.col("at"))
        .filter("start >= 0 and start + length <= size(words)")
        .withColumn("window", F.translate(F.array_join(F.expr("slice(words, greatest(start, 0) + 1, length)"), " "), _UPPER, _LOWER))
        .select("doc_id", "digest", "start", (F.col("start") + F.col("length")).alias("end"), "window")
        .join(F.broadcast(windows.select("window", "items")), "window").drop("window")
    )


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document also stands in a benchmark.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  Words are runs of letters and digits
    (and of all characters beyond ASCII), A to Z in lower case.  A window is
    ten words in a row of an item, or all words of a shorter one.  Returns a
    row for each row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside an occurrence of a window) and ``items``, the sorted ids of the
    items whose windows occur, as strings.  Missing and empty texts have no
    words.  Items without an id are looked for but not listed, and items that
    repeat an id count as one.
    """
    docs = docs.select("doc_id", "text")
    windows = materialize(_rarest_words(materialize(_windows(benchmark)), docs))
    passes = -(-windows.count() // PASS_WINDOWS)
    found = None
    for i in range(max(passes, 1)):
        part = windows.filter(F.pmod(F.xxhash64("window"), F.lit(max(passes, 1))) == i)
        some = _occurrences(docs, part)
        found = some if found is None else found.union(some)

    earlier = Window.partitionBy("doc_id", "digest").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    seen_until = F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    hits = (
        found.withColumn("new", F.greatest(F.col("end") - seen_until, F.lit(0)))
        .groupBy(F.col("doc_id").alias("hit_id"), F.col("digest").alias("hit_digest"))
        .agg(F.sum("new").alias("n_hit"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    )
    counted = _with_words(docs, "doc_id", F.xxhash64("text").alias("digest")).select("doc_id", "digest", F.size("words").cast("long").alias("n_words"))
    return counted.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("digest") == F.col("hit_digest")), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all columns, in which no window of the benchmark occurs; rows without an id stay."""
    hit = benchmark_overlap(docs, benchmark).filter("n_hit > 0 and doc_id is not null").select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)


def check_corpus_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages in all documents, with a digest of the items that occur in each."""
    found = benchmark_overlap(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
