"""How the wording of each source differs from the other sources of its language.

The common terms of a language are numbered, and every source becomes sorted
arrays of (term id, count), the count as a smoothed share.  For each pair of sources the two arrays are merged
once: terms of both are found by galloping through the longer array, terms of
one side are set against the smoothed share of the other, and terms of neither
are priced by their number alone.  The result counts for both sources.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import map_batches, materialize, read_table, running_total, send_package

#: Documents of a language that must hold a term.
MIN_DOCUMENTS = 30
#: Shares are whole numbers of a billionth, with this count added to every term.
SCALE, ADDED = 1_000_000_000, 5
#: Terms with the largest surplus that are listed for a source.
LISTED_TERMS = 50
#: Terms in an array, and sources in a block whose arrays are in memory together with those of another block.
RANGE_TERMS, BLOCK_SOURCES = 65_536, 16
#: Distinct terms that a counting task holds before it hands them on, and bytes of text whose terms make a bucket.
HELD_TERMS, BUCKET_BYTES = 1_000_000, 2**24

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def terms(text: str) -> list[bytes]:
    """Runs of letters A to Z, in lower case, and of characters beyond ASCII, as UTF-8."""
    return text.encode().translate(_LETTERS).split()


def _counter(buckets: int):
    """A function that counts the terms of each source in batches of texts and packs the counts by language and bucket of terms."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, documents = {}, {}
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                words = terms(text)
                counts.setdefault((lang, source), Counter()).update(words)
                documents.setdefault((lang, source), Counter()).update(set(words))
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield _packed(counts, documents, buckets)
                counts, documents = {}, {}
        yield _packed(counts, documents, buckets)

    return count


def _packed(counts: dict, documents: dict, buckets: int) -> pd.DataFrame:
    """A row for each source and bucket with terms; bucket 0 is there for every source."""
    found = []
    for (lang, source), held in counts.items():
        words = np.fromiter(held, object, len(held))
        numbers = np.fromiter(held.values(), np.int64, len(held)), np.fromiter(map(documents[lang, source].get, held), np.int64, len(held))
        bucket = np.fromiter(map(zlib.crc32, held), np.int64, len(held)) % buckets
        order = np.argsort(bucket, kind="stable")
        ends = np.searchsorted(bucket[order], np.arange(buckets), "right")
        for i, (start, end) in enumerate(zip([0, *ends], ends)):
            if end > start or i == 0:
                at = order[start:end]
                found.append((lang, i, source, b" ".join(words[at]), *(n[at].tobytes() for n in numbers)))
    return pd.DataFrame(found, columns=["lang", "bucket", "source", "terms", "counts", "documents"])


def _keep_terms(rows: pd.DataFrame) -> pd.DataFrame:
    """Counts of the terms of one language and bucket that enough documents hold, and a row without a term for every source in bucket 0."""
    words = [packed.split() for packed in rows["terms"]]
    all_terms = pd.DataFrame({
        "source": np.repeat(rows["source"].to_numpy(), [len(w) for w in words]), "term": list(chain.from_iterable(words)),
        "count": np.frombuffer(b"".join(rows["counts"]), np.int64), "documents": np.frombuffer(b"".join(rows["documents"]), np.int64),
    })
    in_lang = all_terms.groupby("term")[["count", "documents"]].sum()
    in_lang = in_lang[in_lang["documents"] >= MIN_DOCUMENTS]["count"].rename("lang_count")
    kept = all_terms[all_terms["term"].isin(in_lang.index)].groupby(["source", "term"], as_index=False)["count"].sum().join(in_lang, "term")
    if rows["bucket"].iloc[0] == 0:
        kept = pd.concat([kept, pd.DataFrame({"source": rows["source"].unique(), "term": None, "count": 0, "lang_count": 0})])
    return kept.assign(lang=rows["lang"].iloc[0])[["lang", "source", "term", "count", "lang_count"]]


def share(count: str, total: str, kept: str) -> str:
    """SQL for the smoothed share of a term with ``count`` of ``total`` occurrences, among ``kept`` terms."""
    return f"1 + (cast({SCALE} as decimal(10, 0)) * cast({count} + {ADDED} as decimal(19, 0))) div cast({total} + {ADDED} * {kept} as decimal(19, 0))"


def gallop(wanted: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Where each of the sorted ``wanted`` would stand in the sorted ``ids``.

    For every stretch of 64 wanted ids the steps through ``ids`` double until
    they have passed it, and only what lies between is searched.
    """
    places, at = np.empty(len(wanted), np.int64), 0
    for first in range(0, len(wanted), 64):
        stretch, step = wanted[first : first + 64], 64
        while at + step < len(ids) and ids[at + step] < stretch[-1]:
            step *= 2
        places[first : first + 64] = at + np.searchsorted(ids[at : at + step + 1], stretch)
        at = places[min(first + 64, len(wanted)) - 1]
    return places


def merged_difference(a: tuple, b: tuple, kept: int) -> int:
    """Sum of the differences between the shares of two sources over ``kept`` terms.

    A source is its sorted term ids, their shares, and the share of a term that it lacks.
    """
    (ids, shares, absent), (others, other_shares, other_absent) = sorted((a, b), key=lambda side: len(side[0]))
    places = gallop(ids, others)
    both = places < len(others)
    both[both] = others[places[both]] == ids[both]
    places = places[both]
    one_sided = np.abs(other_shares - absent)
    total = np.abs(shares[both] - other_shares[places]).sum() + np.abs(shares[~both] - other_absent).sum() + one_sided.sum() - one_sided[places].sum()
    return int(total) + (kept - len(ids) - len(others) + len(places)) * abs(int(absent) - int(other_absent))


def _compare_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """All pairs of sources between two blocks, over one range of terms."""
    sides = [
        (np.asarray(ids, np.int64), np.asarray(shares, np.int64), absent)
        for ids, shares, absent in zip(rows["ids"], rows["shares"], rows["absent"])
    ]
    source, block, kept = rows["source"].to_numpy(), rows["block"].to_numpy(), int(rows["kept"].iloc[0])
    same = rows["low"].iloc[0] == rows["high"].iloc[0]
    found = [
        (rows["lang"].iloc[0], source[i], source[j], merged_difference(sides[i], sides[j], kept))
        for i in range(len(rows)) for j in range(i) if same or block[i] != block[j]
    ]
    return pd.DataFrame(found, columns=["lang", "source", "item", "value"])


def _pairs(groups: DataFrame, counted: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and ``value`` for all ordered pairs of sources."""
    arrays = (
        counted.withColumn("range", F.expr(f"id div {RANGE_TERMS}"))
        .groupBy("lang", "source", "range").agg(F.sort_array(F.collect_list(F.struct("id", "share"))).alias("terms"))
    )
    here = (
        groups.withColumn("blocks", F.expr(f"int(ceil(sources / {BLOCK_SOURCES}))"))
        .withColumn("block", F.expr("int(pmod(xxhash64(source), blocks))"))
        .withColumn("range", F.explode(F.expr(f"sequence(0L, greatest(all_kept - 1, 0) div {RANGE_TERMS})")))
        .withColumn("kept", F.expr(f"least(all_kept - range * {RANGE_TERMS}, {RANGE_TERMS})"))
        .join(arrays, ["lang", "source", "range"], "left")
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select(
            "lang", "source", "range", "kept", "absent", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
            F.expr("coalesce(terms.id, array())").alias("ids"), F.expr("coalesce(terms.share, array())").alias("shares"),
        )
    )
    send_package(groups.sparkSession)
    found = (
        here.groupBy("lang", "range", "low", "high").applyInPandas(_compare_blocks, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    both_ways = F.inline(F.expr("array(struct(source, item), struct(item AS source, source AS item))"))
    return found.select("lang", "value", both_ways)


def source_divergence(docs: DataFrame) -> DataFrame:
    """What sets the sources of each language apart.

    ``docs`` has ``text``, ``lang`` and ``source``; missing ones count as
    empty, and other columns are ignored.  Terms are runs of letters, and a
    language keeps those that stand in 30 of its documents or more.  A term's
    share is counted in billionths, with 5 added to each count.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` has a row for every other source of the language: the sum of
    the differences between both shares over all kept terms.  Part ``term``
    lists the 50 terms of the source whose share is most above that in the
    whole language.  Ranks start from the largest value; ties are in the order
    of the items.  A source without terms, or a language that keeps none, has
    pairs all the same.  Repeated rows count as often as they stand there.

    Counts may go up to about 10^18 in all.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    size = texts.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    send_package(docs.sparkSession)
    counts = materialize(
        map_batches(texts, _counter(size // BUCKET_BYTES + 1), "lang string, bucket long, source string, terms binary, counts binary, documents binary")
        .groupBy("lang", "bucket").applyInPandas(_keep_terms, "lang string, source string, term binary, count long, lang_count long")
        .withColumn("term", F.col("term").cast("string"))
    )
    kept = counts.filter("term is not null").select("lang", "term", "lang_count", F.xxhash64("term").alias("hash"), F.lit(1).alias("one")).distinct()
    kept = materialize(running_total(kept, ["lang"], "hash", ["term"], "one", "id").drop("hash", "one"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("all_kept"), F.sum("lang_count").alias("lang_total"))
    counted = materialize(counts.filter("term is not null").drop("lang_count").join(kept, ["lang", "term"]))
    totals = counted.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = materialize(
        counts.filter("term is null").select("lang", "source").join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
        .withColumns({c: F.coalesce(c, F.lit(0)) for c in ("all_kept", "lang_total", "total")})
        .withColumn("absent", F.when(F.col("all_kept") > 0, F.expr(share("0", "total", "all_kept"))).otherwise(0))
        .withColumn("sources", F.count("*").over(Window.partitionBy("lang")))
    )
    priced = counted.join(groups, ["lang", "source"]).withColumns({
        "share": F.expr(share("count", "total", "all_kept")), "lang_share": F.expr(share("lang_count", "lang_total", "all_kept")),
    })

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _pairs(groups, priced.select("lang", "source", "id", "share")).withColumn("rank", F.row_number().over(order))
    surplus = (
        priced.filter("share > lang_share").select("lang", "source", F.col("term").alias("item"), F.expr("share - lang_share").alias("value"))
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= LISTED_TERMS)
    )
    result = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(*result).union(surplus.withColumn("part", F.lit("term")).select(*result))


def compare_corpus_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Differences between the sources of all documents."""
    return source_divergence(read_table(spark, source_dir, "documents"))
