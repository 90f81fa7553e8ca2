"""Document fingerprints from closed syncmers.

A k-mer of characters is a closed syncmer if the smallest of its inner s-mers
lies at one of its ends.  Whether it is one depends on the k-mer alone and not
on its surroundings, so texts that share a passage share its anchors, wherever
the passage stands.  The fingerprint keeps all anchors, and where they lie, so
that it grows with the text and short passages of long texts are found too.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import map_batches, read_table

#: Characters of a k-mer and of its inner substrings.
K, S = 16, 5
#: Characters of texts whose fingerprints are returned together, about.
RETURNED_CHARS = 2_000_000
#: Documents that one slice of the id range holds, about; slices at most.
SLICE_ROWS, MAX_SLICES = 5_000, 10_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53], np.uint64)
Anchors = tuple[np.ndarray, np.ndarray]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def anchors(text: str) -> Anchors:
    """Hashes of the distinct anchors, ascending, and their first positions (code points).

    A text shorter than a k-mer is one anchor as a whole, an empty one has none.
    """
    points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    if len(points) < K:
        whole = hashlib.blake2b(text.encode(), digest_size=4).digest()
        return np.frombuffer(whole if text else b"", "<u4"), np.zeros(int(text != ""), np.uint32)
    inner = np.zeros(len(points) - S + 1, np.uint64)
    for i, power in enumerate(_POWERS):
        inner += points[i : len(points) - S + 1 + i] * power
    inner = _mixed(inner)
    width = K - S + 1
    least, reach = inner, 1
    while reach < width:  # the minimum over 2, 4, 8 and so on s-mers
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    first, last = inner[: len(least)], inner[width - 1 :]
    at = np.flatnonzero((first == least) | (last == least))
    parts = [inner[at + i] * power for i, power in zip((0, S, 2 * S, width - 1), _POWERS)]
    hashes = (_mixed(parts[0] + parts[1] + parts[2] + parts[3]) >> np.uint64(32)).astype(np.uint32)
    hashes, where = np.unique(hashes, return_index=True)
    return hashes, at[where].astype(np.uint32)


def fingerprint(found: Anchors) -> str:
    """Eight hex digits of hash and eight of position for each anchor."""
    return np.stack(found, axis=1).astype(">u4").tobytes().hex()


def likeness(a: Anchors, b: Anchors) -> float:
    """Share of all anchors of two texts that both have in the same order.

    These are the longest chain of common anchors whose positions rise in both
    texts, so a passage that is inserted or cut costs no more than its own
    anchors and those across its edges.
    """
    if not len(a[0]) or not len(b[0]):
        return float(len(a[0]) == len(b[0]))
    both, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    return _longest_rise(b[1][j][np.argsort(a[1][i])]) / (len(a[0]) + len(b[0]) - len(both))


def _longest_rise(positions: np.ndarray) -> int:
    """Length of the longest rising subsequence of distinct positions."""
    if (positions[1:] > positions[:-1]).all():
        return len(positions)
    ends: list[int] = []  # the least end of a chain of each length
    for position in positions.tolist():
        if not ends or position > ends[-1]:
            ends.append(position)
        else:
            ends[bisect_left(ends, position)] = position
    return len(ends)


def _slices(docs: DataFrame) -> tuple[np.ndarray, dict[int, int]]:
    """Cut the range of ids into slices of about equal size, from the highest id down.

    Returns the cuts and, for the first id of each slice, the slice before it.
    """
    ids = docs.select("_key")
    n = min(MAX_SLICES, 1 + ids.count() // SLICE_ROWS)
    shares = [i / n for i in range(1, n)]
    cuts = ids.agg(F.percentile_approx("_key", shares, F.lit(10 * n))).head()[0] if shares else None
    cuts = np.unique(np.array(cuts or [], np.int64))

    def heads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch["_key"].to_numpy()
            yield pd.DataFrame({"slice": _slice_of(keys, cuts), "_key": keys}).groupby("slice", as_index=False).max()

    found = map_batches(ids, heads, "slice int, _key long").groupBy("slice").agg(F.max("_key").alias("head")).collect()
    found = sorted((row["slice"], row["head"]) for row in found)  # a row per slice
    return cuts, {head: found[i - 1][0] for i, (_, head) in enumerate(found)}


def _slice_of(keys: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    return (len(cuts) - np.searchsorted(cuts, keys, side="left")).astype(np.int32)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy of it.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  In the
    edited copy the last third of the characters has been replaced by the
    beginning of the next document, in descending order of the ids; the first
    document follows the last.  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the
    likeness of the fingerprint to that of the edited copy (``near_edited``)
    and of the next document (``near_next``).  A missing text counts as empty,
    and rows without an id come last.

    Each slice of the id range is read in order in one task, with the first
    document of the following slice behind it, so texts move once.
    """
    lowest = -(2**63)
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("_key"), F.coalesce("text", F.lit("")).alias("text"))
    cuts, before = _slices(keyed)

    @F.pandas_udf("int")
    def slice_of(keys: pd.Series) -> pd.Series:
        return pd.Series(_slice_of(keys.to_numpy(), cuts))

    @F.pandas_udf("int")
    def slice_before(keys: pd.Series) -> pd.Series:
        return keys.map(before).astype("int32")

    heads = keyed.filter(F.col("_key").isin(list(before))).dropDuplicates(["_key"])
    ordered = (
        keyed.withColumns({"slice": slice_of("_key"), "ahead": F.lit(False)})
        .unionByName(heads.withColumns({"slice": slice_before("_key"), "ahead": F.lit(True)}))
        .repartition("slice").sortWithinPartitions("slice", "ahead", F.desc("_key"), "text")
    )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["_key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        last = None
        for batch in batches:
            out, chars = [], 0
            for key, text, part, ahead in batch.itertuples(index=False):
                found = anchors(text)
                if last and last[2] == part:
                    out.append(_compared(last[0], last[1], last[3], text, found))
                last = None if ahead else (key, text, part, found)
                chars += len(text)
                if chars > RETURNED_CHARS:
                    yield pd.DataFrame(out, columns=columns)
                    out, chars = [], 0
            yield pd.DataFrame(out, columns=columns)

    schema = "_key long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    result = map_batches(ordered, read, schema)
    return result.select(F.when(F.col("_key") != lowest, F.col("_key")).alias("doc_id"), *result.columns[1:])


def _compared(key: int, text: str, own: Anchors, following: str, next_own: Anchors) -> tuple:
    third = len(text) // 3
    edited = text[: len(text) - third] + following[:third]
    changed = anchors(edited)
    digest = hashlib.sha256(edited.encode()).hexdigest()
    return key, len(text), digest, fingerprint(own), fingerprint(changed), likeness(own, changed), likeness(own, next_own)


def fingerprint_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return fingerprint_documents(read_table(spark, source_dir, "documents"))
