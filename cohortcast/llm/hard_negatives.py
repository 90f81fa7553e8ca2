"""Hard negatives for contrastive training, by bounds along spanning trees of anchors.

An anchor's hard negatives are rows of another label that score a little lower
than one of its positives.  The score is the inner product, so the scores of
two anchors with the same row differ by no more than the distance of the
anchors times the length of the row.  Anchors are joined to a minimum spanning
tree, and the scores at an anchor bound those at its children; only rows whose
bounds reach the wanted scores are scored again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import map_batches, materialize, read_table, send_package

#: Positives of an anchor, and negatives of a positive.
POSITIVES, NEGATIVES = 5, 3
#: A negative scores between these shares of the positive's score, in hundredths.
LEAST_SHARE, MOST_SHARE = 50, 95
#: Vectors are kept in steps of 1/256.
STEPS = 256
#: Anchors in a tree, and rows that a task compares with a tree, about.
TREE_ANCHORS, BLOCK_ROWS = 2_048, 65_536
#: Beyond this size of a component scores could leave 64 bits.
LARGEST = 2**27


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` (whole numbers as bytes) of the rows that take part, one for each id."""

    def quantise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for vec_id, label, values in zip(batch["vec_id"], batch["label"], batch["embedding"]):
                steps = np.floor(np.array(values, np.float64) * STEPS)
                if (np.abs(steps) < LARGEST).all():  # false for missing and infinite numbers too
                    found.append((vec_id, label, steps.astype("<i4").tobytes()))
            yield pd.DataFrame(found, columns=["vec_id", "label", "vector"])

    complete = vectors.filter("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
    rows = map_batches(complete.select("vec_id", F.col("label").cast("long"), "embedding"), quantise, "vec_id long, label long, vector binary")
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows, with zeros at the end of short ones; as doubles where these hold every score exactly."""
    rows = [np.frombuffer(v, "<i4") for v in vectors]
    out = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for row, values in zip(out, rows):
        row[: len(values)] = values
    largest = float(np.abs(out).max(initial=0))
    return out.astype(np.float64) if out.shape[1] * largest**2 < 2**52 else out


def spanning_tree(points: np.ndarray) -> tuple[list[list[int]], np.ndarray]:
    """Children of each point in a minimum spanning tree from point 0, and its distance to its parent.

    Children with the most descendants come first.  The distance of point 0 is that to the origin.
    """
    n = len(points)
    points = points.astype(np.float64)
    parent, distance, order = np.zeros(n, int), np.full(n, np.inf), [0]
    outside, last = np.arange(n) > 0, 0
    for _ in range(n - 1):
        apart = np.sqrt(((points - points[last]) ** 2).sum(axis=1))
        closer = outside & (apart < distance)
        parent[closer], distance[closer] = last, apart[closer]
        last = int(np.where(outside, distance, np.inf).argmin())
        outside[last] = False
        order.append(last)
    distance[0] = np.sqrt((points[0] ** 2).sum())
    size = np.ones(n, int)
    children: list[list[int]] = [[] for _ in range(n)]
    for point in reversed(order[1:]):
        size[parent[point]] += size[point]
        children[parent[point]].append(point)
    for below in children:
        below.sort(key=lambda point: -size[point])
    return children, distance


def bounded_scores(anchors: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each anchor with a lower and an upper bound of its score with every row.

    Whoever takes them may put true scores in place of bounds; those then bound
    the scores of the anchor's children.  The largest branch of the tree is
    walked last, so that few bounds are in memory at a time.
    """
    children, distance = spanning_tree(anchors)
    length = np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1))
    origin = np.zeros(len(rows))
    waiting = [(0, origin, origin)]
    while waiting:
        anchor, lower, upper = waiting.pop()
        reach = distance[anchor] * length * (1 + 1e-9) + 1  # more than rounding can take away
        lower, upper = lower - reach, upper + reach
        yield anchor, lower, upper
        waiting += [(child, lower, upper) for child in children[anchor]]


def _score(wanted: np.ndarray, anchor: np.ndarray, rows: np.ndarray, lower: np.ndarray, upper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the wanted rows and their true scores, which take the place of the bounds."""
    at = np.flatnonzero(wanted)
    scores = rows[at] @ anchor
    lower[at] = upper[at] = scores
    return at, scores.astype(np.int64)


def _first(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Positions of the first ``n`` rows: high scores first, then small ids."""
    if len(scores) > n:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - n)[len(scores) - n])
        return near[np.lexsort((ids[near], -scores[near]))[:n]]
    return np.lexsort((ids, -scores))


def _compare(anchors: pd.DataFrame, rows: pd.DataFrame, find: Callable) -> list[tuple]:
    """What ``find`` returns for each anchor of a tree and the rows of a block."""
    if not len(anchors) or not len(rows):
        return []
    both = _matrix(pd.concat([anchors["vector"], rows["vector"]]))
    points, vectors = both[: len(anchors)], both[len(anchors) :]
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    found = []
    for i, lower, upper in bounded_scores(points, vectors):
        found += find(anchors.iloc[i], points[i], vectors, ids, labels, lower, upper)
    return found


def _find_positives(anchor, point, vectors, ids, labels, lower, upper) -> list[tuple]:
    others = (labels == anchor["label"]) & (ids != anchor["vec_id"])
    sure = lower[others]
    least = np.partition(sure, len(sure) - POSITIVES)[len(sure) - POSITIVES] if len(sure) > POSITIVES else -np.inf
    at, scores = _score(others & (upper >= least), point, vectors, lower, upper)
    return [(anchor["vec_id"], ids[at[k]], scores[k]) for k in _first(ids[at], scores, POSITIVES)]


def _find_negatives(anchor, point, vectors, ids, labels, lower, upper) -> list[tuple]:
    positives = [(p["id"], int(p["score"])) for p in anchor["positives"] if p["score"] >= 0]  # no score lies in the window of a negative one
    if not positives:
        return []
    low, high = LEAST_SHARE * min(s for _, s in positives) / 100, MOST_SHARE * max(s for _, s in positives) / 100
    reached = (labels != anchor["label"]) & (upper >= low - 1) & (lower <= high + 1)
    at, scores = _score(reached, point, vectors, lower, upper)
    found = []
    for positive, score in positives:
        inside = np.flatnonzero((scores >= -(-LEAST_SHARE * score // 100)) & (scores <= MOST_SHARE * score // 100))
        found += [(anchor["vec_id"], positive, score, ids[at[inside[k]]], scores[inside[k]]) for k in _first(ids[at[inside]], scores[inside], NEGATIVES)]
    return found


def _in_trees(anchors: DataFrame, rows: DataFrame, trees: int, blocks: int, find: Callable, schema: str) -> DataFrame:
    """``find`` for every tree of anchors with every block of rows, each in a task of its own."""
    names = [field.split()[0] for field in schema.split(", ")]

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_compare(left, right, find), columns=names)

    tree, block = F.pmod(F.xxhash64("vec_id"), F.lit(trees)), F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    each = lambda n: F.explode(F.expr(f"sequence(0L, {n - 1}L)"))
    send_package(rows.sparkSession)
    return (
        anchors.withColumn("tree", tree).withColumn("block", each(blocks)).groupBy("tree", "block")
        .cogroup(rows.withColumn("block", block).withColumn("tree", each(trees)).groupBy("tree", "block"))
        .applyInPandas(compare, schema)
    )


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """The rows that are hardest to tell from the positives of each anchor.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a
    condition on ``vec_id`` and ``label``.  The positives of an anchor are the
    5 other rows of its label with the highest scores.  For each of them, up to
    3 rows of other labels are returned that score between 50 and 95 percent of
    it, the highest first: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score``, ``negative_score``.  Ties go to the
    smaller id.  Positives without such a row are not listed.

    Scores are inner products of the vectors in whole steps of 1/256, rounded
    down, and exact.  Rows without an id, label or vector, or with a missing,
    infinite or very large number (524,288 or more) in the vector, take no part.  Short vectors are
    filled up with zeros.  Of rows that repeat an id the first by label and vector counts.

    Every anchor is compared with every row, so the work grows with the product of both.
    """
    rows = materialize(_usable(vectors))
    anchors = rows.filter(is_anchor)
    trees = -(-max(anchors.count(), 1) // TREE_ANCHORS)
    blocks = max(-(-rows.count() // BLOCK_ROWS), rows.sparkSession.sparkContext.defaultParallelism // trees, 1)

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    positives = (
        _in_trees(anchors, rows, trees, blocks, _find_positives, "anchor_id long, id long, score long")
        .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= POSITIVES)
        .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    return (
        _in_trees(materialize(anchors.join(positives, "vec_id")), rows, trees, blocks, _find_negatives, schema)
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= NEGATIVES)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )


def mine_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, with the label of every seventh moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(read_table(spark, source_dir, "embeddings").withColumn("label", moved), F.col("vec_id") % 50 == 0)
