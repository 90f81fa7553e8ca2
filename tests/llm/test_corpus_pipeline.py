"""All stages from raw documents to packed sequences, on documents that are made up for the test."""

import random

import pytest

import corpus_pipeline
from cohortcast.llm.common import materialize

WORDS = [f"w{i}" for i in range(400)]
SHARED = " ".join(f"notice{i}" for i in range(12))


def sentence(seed: int, n: int = 60) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory) -> str:
    """Good documents 0 to 299, junk from 1000, near copies of the first ten from 2000, two that share a line from 3000."""
    rows = [(i, " ".join(sentence(i)) + ".") for i in range(300)]
    rows += [(1000 + i, " ".join(w.upper() + "!!" for w in sentence(i + 500))) for i in range(100)]
    rows += [(2000 + i, " ".join([*sentence(i)[:57], "changed", *sentence(i)[58:]]) + ".") for i in range(10)]
    rows += [(3000 + i, " ".join(sentence(3000 + i)) + f".\n{SHARED}") for i in range(2)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, text, "abc"[i % 3], "x") for i, text in rows], "doc_id long, text string, source string, size string")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(not 1000 <= i < 2000)) for i, _ in rows]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, source_dir):
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, source_dir))
        kept[name] = docs.toPandas()
        assert name == "packing" or docs.columns == columns
    clean = {*range(300), 3000, 3001}

    assert set(kept["quality classifier"]["doc_id"]) == clean | {*range(2000, 2010)}
    lines = kept["line dedup"].set_index("doc_id")["text"]
    assert clean <= set(lines.index)
    assert SHARED in lines[3000] and SHARED not in lines[3001] and " ".join(sentence(3001)) in lines[3001]
    near = kept["near dedup"]
    assert set(near["doc_id"]) == clean and near["text"].str.len().min() > 0
    mixed = kept["source mixing"]
    words = mixed["text"].str.split().str.len().groupby(mixed["source"]).sum()
    assert words["a"] > 2 * words["b"] > 3 * words["c"]
    assert mixed["doc_id"].value_counts().max() <= 3 and abs(words.sum() / near["text"].str.split().str.len().sum() - 1) < 0.05
    packed = kept["packing"]
    assert sorted(packed.loc[packed["piece"] == 0, "doc_id"]) == sorted(mixed["doc_id"])
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *sequence["length"].cumsum()[:-1]]
