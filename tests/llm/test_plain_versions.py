"""Operators against plain loops over whole texts; all texts are made up for the test."""

import hashlib
import os
import random
import re
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from cohortcast.llm import credentials, mixing, packing, personal_data

SECRET_PARTS = [
    "password", "Secret", "api_key", "APIKEY", "token", '"', "'", ":", "=", " ", "  ", "\n", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "ff", "x", "é", "😀", "/", ".", "hunter2hunter2",
]
PERSONAL_PARTS = [
    "a.b", "@", "mail", ".org", ".", "-", "_", "10", "255", "256", "1.2.3.4", "4111111111111111", "4111 1111 1111 1111", " ", "+", "+1 (743) 555-3824", "(", ")", "7", "00", "é", "😀", "\n", "x",
]


def made_up(parts: list[str], seed: int) -> str:
    return "".join(random.Random(seed).choices(parts, k=30))


def digest(spans: list[tuple]) -> str:
    return hashlib.sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()).hexdigest()


def test_secrets_of_known_form_equal_plain_search(spark):
    texts = [None, "", *(made_up(SECRET_PARTS, i) for i in range(1500))]
    found = credentials.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    kinds = {
        "assign": (r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 8),
        "access": (r"(AKIA[A-Z0-9]+)", 16),
        "hex": (r"([0-9a-f]+)", 32),
    }
    order = list(kinds)
    total = 0
    for row in found.collect():
        text = texts[row["doc_id"]] or ""
        spans = [(k, m.start(), m.end()) for k, (pattern, least) in kinds.items() for m in re.finditer(pattern, text) if len(m[1]) >= least]
        spans.sort(key=lambda s: (s[1], order.index(s[0])))
        assert row["base_sha256"] == digest(spans), text
        assert [row[f"n_{k}"] for k in kinds] == [sum(s[0] == k for s in spans) for k in kinds]
        total += len(spans)
    assert total > 500


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data_equals_plain_search(spark):
    texts = [None, "", *(made_up(PERSONAL_PARTS, i) for i in range(1500))]
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and passes_luhn(digits(s))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    total = 0
    for row in found.select("doc_id", *kinds).collect():
        text = texts[row["doc_id"]] or ""
        for kind, (pattern, holds) in kinds.items():
            expected = [(m.start(), m.end()) for m in re.finditer(pattern, text) if holds(m[0])]
            assert [(m["first"], m["past"]) for m in row[kind]] == expected, (kind, text)
            total += len(expected)
    assert total > 500


def test_pieces_hold_the_ids_of_whole_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["", "one", " lead", "é😀 \n\n x", *(made_up(SECRET_PARTS, i) for i in range(50)), " ".join(f"word{i % 700}" for i in range(9000)), "ab" * 8000]
    pieces = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    tokenizer, expected = Tokenizer.from_file(path), {}
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            own = ids[start : start + 4096]
            expected[i, piece] = (start, len(own), zlib.crc32(struct.pack(f"<{len(own)}I", *own)))
    assert {(p["doc_id"], p["piece"]): (p["start"], p["length"], p["ids_crc32"]) for p in pieces} == expected
    assert len(pieces) == len(expected)


@pytest.mark.parametrize("sizes", [[100, 100, 100], [10, 500, 900, 40], [1, 1, 1000], [700, 3, 9, 20, 5]])
def test_targets_equal_a_plain_sharing_loop(spark, sizes):
    """Words that a source cannot give are shared by weight among the others, again and again."""
    weights = [mixing.WEIGHTS[i % 3] for i in range(len(sizes))]
    target, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        share = {i: left * weights[i] / sum(weights[k] for k in open_) for i in open_}
        full = {i for i in open_ if share[i] > 3 * sizes[i]}
        for i in full or open_:
            target[i] = 3.0 * sizes[i] if full else share[i]
        left -= sum(target[i] for i in full)
        open_ = open_ - full if full else set()
    rows = spark.createDataFrame([(f"s{i}", size) for i, size in enumerate(sizes)], "source string, size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
    assert [found[f"s{i}"] for i in range(len(sizes))] == pytest.approx(target)
