"""Near-duplicate vectors by Euclidean locality-sensitive hashing.

Vectors are normalised, projected on random Gaussian directions and the
projections cut into steps of equal width: near vectors mostly fall into the
same steps.  Fourteen projections make a bucket of one table, and 45 tables
make up for near vectors that a cut separates.  Vectors that share a bucket are
compared exactly.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import by_cell, cell_pairs, in_blocks, whole_cells
from .common import map_batches, materialize, read_table
from .components import connected_components

#: Cosine from which vectors are linked.
MIN_COSINE = 0.93
#: At cosine 0.93 a pair shares a bucket of one table with probability 0.10, and of any table with 0.99.
TABLES, PROJECTIONS, STEP = 45, 14, 2.0


@functools.lru_cache(maxsize=8)
def _directions(dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(dimensions)
    return random.standard_normal((dimensions, TABLES * PROJECTIONS)), random.uniform(0, STEP, TABLES * PROJECTIONS)


def _buckets(unit: np.ndarray, label: int) -> np.ndarray:
    """A 64-bit bucket key of each table for one vector of length 1."""
    directions, shift = _directions(len(unit))
    steps = np.floor((unit @ directions + shift) / STEP).astype("<i4").reshape(TABLES, PROJECTIONS)
    return np.array([xxhash.xxh3_64_intdigest(row.tobytes(), seed=table) ^ (label * 0x9E3779B97F4A7C15 % 2**64) for table, row in enumerate(steps)], np.uint64).view(np.int64)


def _hashed(vectors: DataFrame) -> DataFrame:
    """Usable vectors with their unit vector as bytes, a digest that equal ones share, and their buckets."""

    def hash_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for vec_id, values, label in zip(batch["vec_id"], batch["embedding"], batch["label"]):
                vector = np.array(values, np.float64)
                largest = np.abs(vector).max() if len(vector) else 0.0
                if not np.isfinite(largest) or not largest:
                    continue
                vector /= largest  # so that squares neither overflow nor vanish
                vector /= np.linalg.norm(vector)
                data = vector.tobytes()
                out.append((vec_id, data, xxhash.xxh3_128_digest(data + int(label).to_bytes(8, "little", signed=True)), _buckets(vector, int(label))))
            yield pd.DataFrame(out, columns=["vec_id", "vector", "same", "buckets"])

    usable = vectors.filter("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
    return map_batches(usable.select("vec_id", "embedding", "label"), hash_rows, "vec_id long, vector binary, same binary, buckets array<long>")


def _compare_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For sorted members of buckets: links found here first and the local component of each."""
    return map(_links, whole_cells(batches, "bucket"))


def _links(rows: pd.DataFrame) -> pd.DataFrame:
    if len(rows) < 2:
        return pd.DataFrame({"a": [], "n_links": [], "b": []}).astype("int64")
    raw = [np.frombuffer(v) for v in rows["vector"]]
    vectors = np.zeros((len(raw), max(map(len, raw))))
    for row, v in zip(vectors, raw):
        row[: len(v)] = v
    buckets = np.stack(rows["buckets"].to_numpy())
    ids, copies, bucket = (rows[c].to_numpy() for c in ("vec_id", "copies", "bucket"))
    pairs = []
    for a, b in cell_pairs(rows, "bucket"):
        near = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= MIN_COSINE
        a, b = a[near], b[near]
        first = buckets[a, (buckets[a] == buckets[b]).argmax(axis=1)] == bucket[a]
        pairs.append((a[first], b[first]))
    a, b = (np.concatenate(side) for side in zip(*pairs)) if pairs else (np.empty(0, int), np.empty(0, int))
    n_links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    component = ids.copy()
    while True:  # spread the smallest id along the links
        before = component.copy()
        np.minimum.at(component, a, component[b])
        np.minimum.at(component, b, component[a])
        if (component == before).all():
            break
    linked = n_links > 0
    return pd.DataFrame({"a": ids[linked], "n_links": n_links[linked].astype(np.int64), "b": component[linked]})


def link_similar_vectors(vectors: DataFrame) -> DataFrame:
    """Link vectors of equal label whose cosine is at least 0.93.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  Returns a row for each distinct id: ``vec_id``, ``n_links`` (other vectors linked with it
    directly), ``component_id`` (the smallest id that links lead to, its own
    included) and ``kept``, true for one vector of each component.  Vectors
    that are missing, zero, or hold a missing or infinite number, and those
    without a label, are linked with nothing.  Rows without an id are left out;
    of rows that repeat an id, each is compared as a vector of its own.

    Equal vectors are compared once, for all of them.  A pair that shares
    several buckets counts in the first of them.  Pairs never leave the task
    that compares them: it returns numbers of links and local components.
    """
    hashed = materialize(_hashed(vectors))
    classes = materialize(
        hashed.groupBy("same").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("vector").alias("vector"), F.first("buckets").alias("buckets"))
    )
    members = classes.select("same", F.explode("buckets").alias("bucket"))
    cells = by_cell(in_blocks(members, "bucket", "same").join(classes, "same").drop("same"), "bucket")
    found = materialize(map_batches(cells, _compare_members, "a long, n_links long, b long"))

    per_class = found.groupBy(F.col("a").alias("first")).agg(F.sum("n_links").alias("n_links"))
    copies = hashed.select("vec_id", "same").join(classes.select("same", "copies", F.col("vec_id").alias("first")), "same")
    counted = (
        copies.join(per_class, "first", "left")
        .groupBy("vec_id").agg(F.max(F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"))
    )
    components = connected_components(found.select("a", "b").union(copies.select("vec_id", "first")))
    return (
        vectors.filter("vec_id IS NOT NULL").select("vec_id").distinct()
        .join(counted, "vec_id", "left").join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def link_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings."""
    return link_similar_vectors(read_table(spark, source_dir, "embeddings"))
