"""Near-duplicate documents by min-max hashing.

A document is the set of its five-word shingles.  Each of 64 permutations of
all shingles gives two values of a document: its smallest and its largest
element.  Both agree between two sets with a probability equal to their
similarity, so half the hashing yields as many values as min-hashing, with a
lower variance.  The values are cut into bands; documents that share a band are
candidates, and candidates are linked only if their full sets are similar
enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import CELL, by_cell, cell_pairs, in_blocks, whole_cells
from .common import discard, map_batches, materialize, read_table
from .components import connected_components

SHINGLE_WORDS = 5
#: Similarity from which documents are linked, in hundredths.
MIN_SIMILARITY = 75
#: 64 permutations give 128 values in 32 bands of four.  At similarity 0.75 a pair shares no band once in 200,000 times.
PERMUTATIONS, BAND_VALUES = 64, 4

#: Share of equal values from which a pair is worth a comparison of full sets.  At similarity 0.75 a pair misses it
#: once in 300,000 times.
MIN_EQUAL_VALUES = 0.57
#: Shingles that take as much room in a block as a member does, so that blocks of long documents have fewer members.
SHINGLES_PER_MEMBER = 8192

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 2**63, (2, PERMUTATIONS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_FACTORS = _RANDOM.integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_FACTORS = _RANDOM.integers(0, 2**63, BAND_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text.

    A to Z count as lower case.  Words are separated by ASCII white space;
    fewer than five are one shingle together, none give an empty set.
    """
    words = text.encode().lower().split() if text else []
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(len(words) - SHINGLE_WORDS + 1, min(len(words), 1))
    total = np.full(n, min(len(words), SHINGLE_WORDS), np.uint64)
    for i, factor in enumerate(_WORD_FACTORS[: len(words)]):
        total = _mixed(total + hashes[i : i + n] * factor)
    return np.unique(total)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest and largest element of a set under each permutation."""
    low = np.full((PERMUTATIONS, 1), np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros((PERMUTATIONS, 1), np.uint64)
    for at in range(0, len(shingles), 4096):
        permuted = shingles[at : at + 4096] * _FACTORS[0]
        permuted ^= permuted >> np.uint64(32)
        permuted *= _FACTORS[1]
        low = np.minimum(low, permuted.min(axis=1, keepdims=True))
        high = np.maximum(high, permuted.max(axis=1, keepdims=True))
    return _mixed(np.hstack([low, high])).ravel()


def band_keys(values: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of a signature."""
    bands = values.reshape(-1, BAND_VALUES)
    return _mixed((bands * _BAND_FACTORS).sum(axis=1, dtype=np.uint64) + np.arange(len(bands), dtype=np.uint64)).view(np.int64)


def _signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``same`` (equal for equal sets), ``bands`` and ``values`` (a byte of each value); NULL for an empty set."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text) for text in batch["text"]]
            signatures = [signature(s) if len(s) else None for s in sets]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n_shingles": [len(s) for s in sets],
                "same": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "bands": [None if s is None else band_keys(s) for s in signatures],
                "values": [None if s is None else s.astype(np.uint8).tobytes() for s in signatures],
            })

    return map_batches(docs.select("doc_id", "text"), sign, "doc_id long, n_shingles long, same binary, bands array<long>, values binary")


def _pairs_to_compare(rows: pd.DataFrame, key: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs in the cells of ``rows`` that are in different components and have enough equal values."""
    values = np.frombuffer(b"".join(rows["values"]), np.uint8).reshape(len(rows), -1)
    component = rows["component"].to_numpy()
    found = [(np.empty(0, np.int64),) * 2]
    for a, b in cell_pairs(rows, key):
        apart = component[a] != component[b]
        a, b = a[apart], b[apart]
        likely = (values[a] == values[b]).mean(axis=1) >= MIN_EQUAL_VALUES
        found.append((a[likely], b[likely]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _likely_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Likely pairs in the cells of bands: each document (``a``) that has any, with one (``b``) that they lead to.

    A cell returns fewer rows than it has members, however many pairs it holds.
    """
    for rows in whole_cells(batches, "band"):
        a, b = _pairs_to_compare(rows, "band")
        group, before = np.arange(len(rows)), None
        while before is None or (group != before).any():
            before = group.copy()
            least = np.minimum(group[a], group[b])
            np.minimum.at(group, a, least)
            np.minimum.at(group, b, least)
            group = group[group]
        ids, joined = rows["a"].to_numpy(), np.flatnonzero(group != np.arange(len(rows)))
        pairs = np.stack([ids[joined], ids[group[joined]]], axis=1)
        yield pd.DataFrame({"a": pairs.max(axis=1), "b": pairs.min(axis=1)}).drop_duplicates()


def _similar(own: np.ndarray, other: np.ndarray) -> bool:
    shared = len(np.intersect1d(own, other, assume_unique=True))
    return 100 * shared >= MIN_SIMILARITY * (len(own) + len(other) - shared)


def _joining_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between different components in the cells of groups, confirmed on full sets.

    Pairs that links of the same cell already hold together are passed over,
    so a cell returns fewer links than it has members.
    """
    for rows in whole_cells(batches, "group"):
        a, b = _pairs_to_compare(rows, "group")
        ids, component, texts = (rows[c].to_numpy() for c in ("a", "component", "text"))
        cell = rows.groupby(["group", *CELL]).ngroup().to_numpy()
        order = np.argsort(cell[a], kind="stable")
        links, sets, at = [], {}, None
        for i, j in zip(a[order].tolist(), b[order].tolist()):
            if cell[i] != at:
                at, sets, leader = cell[i], {}, {}
            roots = []
            for c in (component[i], component[j]):
                while c in leader:
                    c = leader[c]
                roots.append(c)
            if roots[0] == roots[1]:
                continue
            for k in (i, j):
                if k not in sets:
                    sets[k] = shingle_set(texts[k])
            if _similar(sets[i], sets[j]):
                leader[max(roots)] = min(roots)
                links.append((ids[i], ids[j]))
        yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of documents whose full sets are similar enough; ``texts`` has ``a`` and ``text``."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, known = None, None  # pairs arrive in the order of b
        for batch in batches:
            linked = []
            for text, b, text_b in zip(batch["text"], batch["b"], batch["text_b"]):
                if b != last:
                    last, known = b, shingle_set(text_b)
                linked.append(_similar(shingle_set(text), known))
            yield batch.loc[linked, ["a", "b"]]

    both = pairs.join(texts, "a").join(texts.select(F.col("a").alias("b"), F.col("text").alias("text_b")), "b")
    return map_batches(both.select("a", "text", "b", "text_b"), compare, "a long, b long")


def _apart(members: DataFrame, key: str, weight: Column | None = None) -> DataFrame:
    """The members (``a``, ``component``) of each group in cells where all pairs meet that may join components."""
    sizes = members.groupBy(key, "component").agg(F.count("*").alias("size"))
    largest = (
        sizes.groupBy(key).agg(F.max_by("component", F.struct("size", "component")).alias("largest"), F.count("*").alias("parts"))
        .filter("parts > 1").select(key, "largest")
    )
    return in_blocks(members.join(largest, key), key, "a", F.col("component") != F.col("largest"), weight).select(key, "a", "component", "block", *CELL)


def link_near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that are near copies of each other.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    a row for each distinct id: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id that a chain of links leads to, its own included) and
    ``kept``, true for one document of each group.  Documents without words
    are linked with nothing.  An id that repeats with another text has the
    links of both, and rows without an id are left out.

    Documents with equal sets are represented by one of them.  The centre of a
    band is the document with most company in all its bands, and each document
    is first compared with the one that is the centre of most of its bands.
    In a group of copies that is their original or close to it, so a large
    group costs one comparison per member.
    Members of a band that are still in different components are then compared
    by their signatures.  Likely pairs make groups, and the full sets of a
    group are compared block by block, so that no row is made for a pair that
    joins nothing.  Only texts of documents that share a band are moved more
    than once.
    """
    docs = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")
    signed = materialize(_signatures(docs))
    classes = materialize(
        signed.filter("same IS NOT NULL").groupBy("same")
        .agg(F.min_by(F.struct("doc_id", "n_shingles", "bands", "values"), "doc_id").alias("first"))
        .select("same", F.col("first.doc_id").alias("a"), "first.n_shingles", "first.bands", "first.values")
    )
    members = classes.select("a", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    members = materialize(members.join(shared, "band"))
    texts = materialize(docs.withColumnRenamed("doc_id", "a").join(members.select("a").distinct(), "a", "left_semi"))

    central = members.groupBy("a").agg(F.sum("size").alias("near"))
    banded = members.select("a", "band").join(central, "a")
    centres = banded.groupBy("band").agg(F.max(F.struct("near", "a")).alias("centre"))
    nearest = materialize(
        banded.join(centres, "band").filter("a != centre.a").groupBy("a", "centre").agg(F.count("*").alias("bands"))
        .groupBy("a").agg(F.max(F.struct("bands", "centre")).alias("best")).select("a", F.col("best.centre.a").alias("b"))
    )
    links = materialize(_confirmed(nearest, texts))
    found = materialize(connected_components(links))

    component = found.select(F.col("id").alias("a"), "component")
    grouped = members.select("a", "band").join(component, "a", "left").withColumn("component", F.coalesce("component", "a"))
    signatures = classes.select("a", "values")
    likely = map_batches(by_cell(_apart(grouped, "band").join(signatures, "a"), "band"), _likely_pairs, "a long, b long")
    groups = materialize(connected_components(likely).select(F.col("id").alias("a"), F.col("component").alias("group")))
    grouped = (
        groups.join(component, "a", "left").withColumn("component", F.coalesce("component", "a"))
        .join(classes.select("a", "n_shingles"), "a")
    )
    cells = _apart(grouped, "group", 1 + F.col("n_shingles") / SHINGLES_PER_MEMBER).join(signatures, "a").join(texts, "a")
    more = map_batches(by_cell(cells, "group"), _joining_links, "a long, b long")

    equal = signed.join(classes.select("same", F.col("a").alias("b")), "same").select(F.col("doc_id").alias("a"), "b")
    linked = connected_components(links.union(more).union(equal))
    discard(classes, members, texts, nearest, links, found, groups)
    found = linked
    per_id = signed.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    return (
        per_id.join(found, per_id["doc_id"] == found["id"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, with all columns; rows without an id stay.

    Of rows that repeat an id the first text in code point order stays.
    """
    gone = materialize(link_near_duplicates(docs).filter(~F.col("kept")).select("doc_id"))
    repeated = materialize(docs.filter("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("_rows")).filter("_rows > 1").select("doc_id"))
    row = F.struct(*[docs[c] for c in docs.columns])
    first = (
        docs.join(repeated, "doc_id", "left_semi").join(gone, "doc_id", "left_anti")
        .groupBy("doc_id").agg(F.min_by(row, F.struct("text", F.to_json(row))).alias("_first")).select("_first.*")
    )
    return docs.join(gone.union(repeated), "doc_id", "left_anti").select(*docs.columns).union(first)


def link_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return link_near_duplicates(read_table(spark, source_dir, "documents"))
