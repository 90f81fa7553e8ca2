"""Operators that compare documents, sources or vectors, against plain versions, on small rows that are made up for the test."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortcast.llm import benchmark_overlap, hard_negatives, source_divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sentence(seed: int, n: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{k}" for k in random.Random(seed).choices(range(300), k=n))


# --- benchmark passages -------------------------------------------------------

DOCS = "doc_id long, text string, words string, window string, start string, items string, n_hit string, digest string"
ITEMS = "item_id long, text string, word string, at string, uses string, hash string"


def word_list(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def overlap(text, items):
    words, hit, found = word_list(text), set(), set()
    for item, passage in items:
        theirs = word_list(passage)
        size = min(len(theirs), 10)
        windows = {tuple(theirs[k : k + size]) for k in range(len(theirs) - size + 1)} if theirs else set()
        for k in range(len(words) - size + 1):
            if tuple(words[k : k + size]) in windows:
                hit |= set(range(k, k + size))
                found |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(found)


@pytest.fixture(scope="module")
def items():
    return [
        (1, sentence(1, 30)), (2, sentence(2, 12)), (3, "Élan vital"), (4, "the"), (5, None), (6, ""), (7, "?!"), (10, sentence(1, 30)),
        (8, "a a a a a a a a a a a a"), (None, sentence(3, 15)), (9, sentence(4, 10)), (9, sentence(5, 10)),
    ]


@pytest.fixture(scope="module")
def texts(items):
    first = items[0][1]
    return [
        (1, f"before {first} after"), (2, first.upper().replace(" ", ", ")), (3, " ".join(first.split()[:9])), (4, None), (5, ""), (6, "...\n"),
        (7, "élan vital"), (8, "ÉLAN VITAL Élan Vital"), (9, "the end of THE"), (10, "a " * 25), (11, "a " * 9), (12, items[9][1]),
        (13, f"{sentence(4, 10)} {sentence(5, 10)}"), (14, f"{sentence(6, 60_000)} {items[1][1]} {sentence(7, 5)}"), (1, f"before {first} after"),
        (1, "another text of the same id"), (None, "the"), (None, "nothing"), (15, f"{first}\x00{first} W1"), (16, items[1][1][1:]),
    ]


def test_benchmark_passages_equal_brute_force(spark, texts, items, monkeypatch):
    docs = spark.createDataFrame([(i, t, *"xxxxxx") for i, t in texts], DOCS)
    benchmark = spark.createDataFrame([(i, t, *"xxxx") for i, t in items], ITEMS)
    expected = sorted(((i, *overlap(t, items)) for i, t in texts), key=str)
    for windows_in_a_pass in (benchmark_overlap.PASS_WINDOWS, 20):
        monkeypatch.setattr(benchmark_overlap, "PASS_WINDOWS", windows_in_a_pass)
        assert sorted(map(tuple, benchmark_overlap.benchmark_overlap(docs, benchmark).collect()), key=str) == expected
    clean = benchmark_overlap.without_benchmark_passages(docs, benchmark)
    hit = {i for i, _, n, _ in expected if n}
    assert clean.columns == docs.columns
    assert sorted((r["doc_id"] for r in clean.collect()), key=str) == sorted((i for i, _ in texts if i is None or i not in hit), key=str)


def test_benchmark_passages_in_empty_tables(spark, texts, items):
    docs, benchmark = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert benchmark_overlap.benchmark_overlap(docs.limit(0), benchmark).count() == 0
    assert {r["n_hit"] for r in benchmark_overlap.benchmark_overlap(docs, benchmark.limit(0)).collect()} == {0}


# --- sources ------------------------------------------------------------------

CORPUS = "text string, lang string, source string, term string, id string, share string, block string, value string, total string"


def divergence(rows, least=30, added=5, scale=10**9, listed=50):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    found = []
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        sources = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + added * len(kept)
            return {t: 1 + scale * (count[t] + added) // total for t in kept}

        whole = shares(sum(sources.values(), Counter()))
        for source, count in sources.items():
            own = shares(count)
            pairs = [(sum(abs(own[t] - v) for t, v in shares(c).items()), other) for other, c in sources.items() if other != source]
            surplus = [(own[t] - whole[t], t) for t in kept if count[t] and own[t] > whole[t]]
            for part, values, last in (("pair", pairs, len(pairs)), ("term", surplus, listed)):
                values = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:last]
                found += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(values, 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def corpus():
    rows = [(f"{sentence(i, 200, chr(97 + i % 3))} x{i} Straße ÉTÉ the-The", "en", f"s{i % 21}") for i in range(150)]
    rows += [("nothing in common", "en", None), (None, "en", "silent"), ("", None, None), ("the " * 40, None, "b"), ("rare words", "fr", "s1"), ("others", "fr", "s2")]
    return rows + rows[:3] + [(" ".join(sentence(9, 70_000, "long").split()), "en", "s1")]


def test_source_divergence_equals_brute_force(spark, corpus, monkeypatch):
    docs = spark.createDataFrame([(*row, *"xxxxxx") for row in corpus], CORPUS)
    expected = divergence(corpus)
    assert {r[2] for r in expected} == {"pair", "term"}
    assert sorted(map(tuple, source_divergence.source_divergence(docs).collect())) == expected
    # The same with more than one range of terms and bucket.
    monkeypatch.setattr(source_divergence, "RANGE_TERMS", 2)
    monkeypatch.setattr(source_divergence, "BUCKET_BYTES", 100_000)
    assert sorted(map(tuple, source_divergence.source_divergence(docs).collect())) == expected
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_galloping_finds_the_place_of_every_id():
    random_ids = np.random.default_rng(1)
    for size, wanted in ((0, 5), (5, 0), (1, 3), (10_000, 70), (10_000, 3_000), (64, 64)):
        ids, looked_for = (np.unique(random_ids.integers(0, 20_000, n)) for n in (size, wanted))
        assert (source_divergence.gallop(looked_for, ids) == np.searchsorted(ids, looked_for)).all()


# --- hard negatives -----------------------------------------------------------

VECTORS = "vec_id long, embedding array<float>, label int, score string, tree string, block string, positives string"


def negatives(rows):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for anchor, label, vector in rows:
        if anchor % 5:
            continue
        scored = sorted(((-dot(vector, v), i, other) for i, other, v in rows if i != anchor))
        for positive, i, _ in [s for s in scored if s[2] == label][:5]:
            inside = [(-s, j) for s, j, other in scored if other != label and 50 * -positive <= 100 * -s <= 95 * -positive][:3]
            found += [(anchor, i, rank, j, -positive, s) for rank, (s, j) in enumerate(inside, 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((6, 8))
    rows = [(i, [float(x) for x in np.float32(centres[i % 6] + draw.standard_normal(8) * 0.7)], i % 4) for i in range(300)]
    rows += [(300 + i, rows[i][1], (rows[i][2] + i) % 4) for i in range(12)]  # ties
    return rows + [(400, [0.0] * 8, 1), (405, [], 1), (410, [3.0], 2), (415, [-1.0] * 8, 9)]


def test_hard_negatives_equal_brute_force(spark, vectors, monkeypatch):
    odd = [(None, [1.0] * 8, 1), (500, None, 1), (505, [1.0] * 8, None), (510, [1.0, None], 1), (515, [float("nan")] * 8, 1), (520, [float("inf")] * 8, 1), (525, [1e30] * 8, 1)]
    table = spark.createDataFrame([(*row, *"xxxx") for row in vectors + vectors[:9] + odd], VECTORS)
    expected = negatives(vectors)
    assert len(expected) > 300
    for tree, block in ((hard_negatives.TREE_ANCHORS, hard_negatives.BLOCK_ROWS), (20, 40)):
        monkeypatch.setattr(hard_negatives, "TREE_ANCHORS", tree)
        monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
        assert sorted(map(tuple, hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0).collect())) == expected
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_bounds_hold_all_scores_and_leave_rows_out():
    """Along a tree of near anchors most rows need no score of their own."""
    draw = np.random.default_rng(3)
    rows = np.floor(draw.standard_normal((500, 16)) * 100)
    anchors = np.floor(draw.standard_normal(16) * 100 + draw.standard_normal((60, 16)) * 2)
    scored = 0
    for anchor, lower, upper in hard_negatives.bounded_scores(anchors, rows):
        scores = rows @ anchors[anchor]
        assert (lower <= scores).all() and (scores <= upper).all()
        wanted = upper >= np.sort(scores)[-5]
        lower[wanted] = upper[wanted] = scores[wanted]
        scored += wanted.sum()
    assert scored < 0.2 * len(anchors) * len(rows)


def test_large_components_are_scored_exactly(spark):
    rows = [(0, [500_000.5, 1.0], 1), (1, [500_000.25, 1.0], 1), (2, [450_000.125, 1.0], 2), (3, [449_999.0, 2.5], 2)]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == negatives(rows)
