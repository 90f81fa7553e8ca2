"""Packing tokenised documents into sequences of fixed length.

Only documents longer than a sequence are cut.  Which pieces share a sequence
is decided on the number of pieces of each length, a table with one entry per
possible length however large the corpus is: single lengths, sums of two and
sums of three lengths are looked up for the exact complement of what a
sequence still lacks, as often as pieces of these lengths are available, and
what has no exact complement goes where it fits best.  The pieces are then
dealt to the planned places by their running number within their length.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import map_batches, materialize, read_table, running_total

SEQUENCE_LENGTH = 4096
#: Closes every document.
END_ID = 1
#: Words whose ids a worker remembers at most.
REMEMBERED_WORDS = 1_000_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@functools.lru_cache(maxsize=1)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition), {}


def _token_bytes(text: str, tokenizer, known: dict[str, bytes]) -> bytes:
    """Ids of a text as little-endian 32-bit numbers.

    The tokenizer splits at white space and treats each part by itself, so
    the ids of parts seen before are reused.
    """
    parts = text.replace("\n", " ").split(" ")
    new = [part for part in dict.fromkeys(parts) if part not in known]
    if new:
        if len(known) + len(new) > REMEMBERED_WORDS:
            known.clear()
            new = list(dict.fromkeys(parts))
        for part, coded in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            known[part] = np.array(coded.ids, dtype="<u4").tobytes()
    return b"".join(map(known.__getitem__, parts))


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and cut what is longer than ``length``.

    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length`` and ``ids_crc32``.  A missing or empty
    text consists of the closing id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([END_ID], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, known = _tokenizer(definition.value)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = _token_bytes(text or "", tokenizer, known) + end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), cut, PIECES)


def plan_sequences(counts: np.ndarray, length: int = SEQUENCE_LENGTH) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how many sequences use each.

    ``counts[n]`` is the number of pieces of length ``n``.  The longest piece
    left opens a sequence.  Its gap is filled by one, two or three lengths
    that add up to it exactly, longer ones first, in as many sequences as the
    counts allow; without such a combination the longest piece that fits is
    added and the search goes on with the smaller gap.
    """
    left = counts.astype(np.int64).copy()
    plan = []
    while left.any():
        combination: list[int] = []
        gap = length
        while gap:
            lengths = np.flatnonzero(left[: gap + 1])
            if not len(lengths):
                break
            filled = _complement(left, lengths, gap) if combination else None
            chosen = filled or [int(lengths[-1])]
            for n in chosen:
                left[n] -= 1
            combination += chosen
            gap -= sum(chosen)
        needed = np.bincount(combination, minlength=len(left))
        used = np.flatnonzero(needed)
        more = int((left[used] // needed[used]).min())
        left[used] -= more * needed[used]
        plan.append((tuple(sorted(combination, reverse=True)), 1 + more))
    return plan


def _complement(left: np.ndarray, lengths: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths that add up to ``gap``, if there are any."""
    if left[gap]:
        return [gap]
    pair = _pair(left, lengths, gap)
    if pair:
        return pair
    for first in lengths[::-1]:
        rest = gap - int(first)
        if rest < 2:
            continue
        if 3 * first < gap:
            break
        left[first] -= 1
        pair = _pair(left, lengths, rest)
        left[first] += 1
        if pair:
            return [int(first), *pair]
    return None


def _pair(left: np.ndarray, lengths: np.ndarray, total: int) -> list[int] | None:
    longer = lengths[(2 * lengths >= total) & (lengths < total)]
    shorter = total - longer
    fits = np.flatnonzero((left[longer] > 0) & (left[shorter] > (longer == shorter)))
    return [int(longer[fits[-1]]), int(shorter[fits[-1]])] if len(fits) else None


def _places(plan: list[tuple[tuple[int, ...], int]], length: int) -> tuple[np.ndarray, ...]:
    """The plan by length: for running numbers from ``first`` on, the sequences that take them.

    Arrays sorted by length and first running number: length, first running
    number, first sequence, pieces of this length per sequence, offset of the
    first of them.
    """
    given = np.zeros(length + 1, np.int64)
    sequence = 0
    rows = []
    for combination, times in plan:
        offset = 0
        for n in dict.fromkeys(combination):
            each = combination.count(n)
            rows.append((n, given[n], sequence, each, offset))
            given[n] += each * times
            offset += each * n
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return tuple(table.T)


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` ids.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    the columns of :func:`token_pieces` and each piece's ``sequence_id`` and
    ``offset`` in it.  Pieces fill a sequence from 0 without gaps.  Every row
    is packed, repeated rows and rows without an id too.
    """
    pieces = materialize(token_pieces(docs, tokenizer_file, length))
    counts = np.zeros(length + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # one row per length
        counts[row["length"]] = row["count"]
    places = docs.sparkSession.sparkContext.broadcast(_places(plan_sequences(counts, length), length))
    numbered = running_total(
        pieces.withColumns({"_order": F.xxhash64("doc_id", "piece", "ids_crc32"), "_one": F.lit(1)}),
        ["length"], "_order", ["doc_id", "piece", "ids_crc32"], "_one", "number",
    )

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lengths, first, sequence, each, offset = places.value
        wide = np.int64(2) ** 40
        for batch in batches:
            n, number = batch["length"].to_numpy(), batch.pop("number").to_numpy()
            at = np.searchsorted(lengths * wide + first, n * wide + number, side="right") - 1
            turn, slot = np.divmod(number - first[at], each[at])
            yield batch.assign(sequence_id=sequence[at] + turn, offset=offset[at] + slot * n)

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return map_batches(numbered.select(*columns, "number"), deal, f"{PIECES}, sequence_id long, offset long")


def pack_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sequences made of all documents."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, source_dir, "documents"), tokenizer_file)
