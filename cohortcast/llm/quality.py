"""Telling good documents from junk by the shape of their text.

An additive model (:mod:`.additive_model`) is learned from labelled documents.
It sees how a text is built and nothing else: no labels, language, source or
id enter a score.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import additive_model
from .common import read_table, send_package

#: Documents with a lower score are rejected.
THRESHOLD = 0.3
#: Labelled documents the model is fitted to at most.
SAMPLE_ROWS = 20_000

_UPPER, _LOWER, _DIGITS = (np.arange(*map(ord, ends)) for ends in ("A[", "a{", "0:"))
_STOPS = np.frombuffer(b".,;:?", np.uint8)
_QUOTES = np.frombuffer(b"\"'()-", np.uint8)


def text_features(text: str | None) -> tuple[float, ...]:
    """What the model sees of one text; all 0 for an empty one."""
    words = text.split() if text else []
    if not words:
        return (0.0,) * 14
    n = len(words)
    counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    upper, lower, digits = int(counts[_UPPER].sum()), int(counts[_LOWER].sum()), int(counts[_DIGITS].sum())
    stops, quotes = int(counts[_STOPS].sum()), int(counts[_QUOTES].sum())
    symbols = int(counts[33:127].sum()) - upper - lower - digits - stops - quotes
    lines = text.split("\n")
    lengths = np.fromiter(map(len, words), np.int64, n)
    return (
        np.log1p(n),
        float(lengths.mean()),
        float(lengths.std()),
        float(lengths.max()),
        len(set(words)) / n**0.8,
        sum(map(eq, words, words[1:])) / n,
        upper / (upper + lower + 1),
        digits / n,
        symbols / n,
        stops / n,
        quotes / n,
        float((lengths == 1).mean()),
        n / len(lines),
        len(set(lines)) / len(lines),
    )


def _features(texts: pd.Series) -> np.ndarray:
    return np.array([text_features(text) for text in texts], float).reshape(len(texts), -1)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, to measure the model on: a fifth of all ids."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> additive_model.AdditiveModel:
    """Fit the model to labelled documents that are not held out.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 junk; others are ignored).  The fit uses at most
    ``sample_rows`` of them, those with the smallest hash of the id; only the
    features of that bounded sample reach the driver.  Without usable labels
    every document scores one half.
    """
    send_package(docs.sparkSession)
    sample = (
        labels.filter(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1))
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )

    def describe(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "features": list(_features(batch["text"]))})

    rows = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        .mapInPandas(describe, "doc_id long, quality int, features array<double>")
        .toPandas().sort_values("doc_id", kind="stable")
    )
    features = np.array(rows["features"].tolist(), float).reshape(len(rows), len(text_features(None)))
    return additive_model.fit(features, rows["quality"].to_numpy(float))


def quality_score(model: additive_model.AdditiveModel) -> Callable[[Column], Column]:
    """A column function from a text to its score, 0 to 1; a missing text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.predict(_features(texts)))

    return score


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the model does not reject, with all their columns."""
    model = learn_quality(docs, labels)
    return docs.filter(quality_score(model)(docs["text"]) >= THRESHOLD)


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of all documents: ``doc_id``, ``held_out``, ``score`` and ``predicted``."""
    docs = read_table(spark, source_dir, "documents")
    model = learn_quality(docs, read_table(spark, source_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
