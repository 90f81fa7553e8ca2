"""Finding secrets in text: keys and tokens by their form, others by their entropy.

Some secrets give themselves away by what stands before them or by their
alphabet.  For the rest a window slides over every long unbroken string and
keeps the Shannon entropy of the characters in it, by character class; a string
that is near random anywhere is reported unless the allow-list knows that part
of it as harmless.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from math import log2

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import map_batches, read_table

#: Kinds of secrets known by their form, in the order in which they are listed.
ASSIGNMENT = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
#: A run of at least 32 digits; shorter runs are never secrets of this kind.
HEX_RUN = re.compile(r"[0-9a-f]{32,}")
MIN_ASSIGNED, MIN_ACCESS_KEY = 8, 16
KINDS = ("assign", "access", "hex", "entropy")

#: Unbroken strings long enough for one window.
WINDOW = 20
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
#: Character classes: runs of their characters, and bits a character from which a window counts as random.  Of random
#: windows in the alphabet of a class (16, 32 and 64 characters) one in 200 has less; with 36 characters they have more.
CLASSES = (
    (re.compile(r"[0-9a-f]{%d,}|[0-9A-F]{%d,}" % (WINDOW, WINDOW)), 2.82),
    (re.compile(r"[a-z0-9]{%d,}" % WINDOW), 3.28),
    (re.compile(r"[A-Z0-9]{%d,}" % WINDOW), 3.28),
    (re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW), 3.6),
)
#: Harmless strings: those without a digit or without a letter, and words joined by signs.
ALLOWED = re.compile(r"[^0-9]+|[^A-Za-z]+|[+/_=-]*(?:[A-Za-z]+|[0-9]+)(?:[+/_=-]+(?:[A-Za-z]+|[0-9]+))*[+/_=-]*")
#: Harmless parts of a string, which say nothing about the rest of it: UUIDs, sample keys of manuals, and unbroken
#: stretches of letters and digits with a placeholder in them.
ALLOWED_PART = re.compile(r"(?<![0-9a-f])[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9a-f])|[A-Za-z0-9+/]{30}EXAMPLEKEY")
STRETCH = re.compile(r"[A-Za-z0-9]+")
PLACEHOLDER = re.compile(r"EXAMPLE|example|x{6}|X{6}|0{8}|1234567")

_TERMS = [0.0, *(n * log2(n) for n in range(1, WINDOW + 2))]
Span = tuple[int, int, int]


def random_stretch(text: str, threshold: float) -> tuple[int, int] | None:
    """From the first to the last window of ``text`` whose entropy reaches ``threshold``.

    One character enters and one leaves at each step, so only two counts and
    their terms of the entropy change.
    """
    counts: dict[str, int] = {}
    total, first, last = 0.0, None, None
    for end, new in enumerate(text, 1):
        n = counts.get(new, 0)
        total += _TERMS[n + 1] - _TERMS[n]
        counts[new] = n + 1
        if end > WINDOW:
            old = text[end - WINDOW - 1]
            n = counts[old]
            total += _TERMS[n - 1] - _TERMS[n]
            counts[old] = n - 1
        if end >= WINDOW and log2(WINDOW) - total / WINDOW >= threshold:
            first, last = end - WINDOW if first is None else first, end
    return None if first is None else (first, last)


def known_secrets(text: str) -> list[Span]:
    """Secrets known by their form: (start, kind, end), sorted; one that is too short hides what it covers."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= MIN_ACCESS_KEY]
    found += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    return sorted(found)


def _suspect_parts(candidate: str) -> Iterator[tuple[int, str]]:
    """What lies between the harmless parts of a string, if it fills a window, with its start."""
    harmless = [m.span() for m in ALLOWED_PART.finditer(candidate)]
    if PLACEHOLDER.search(candidate):
        harmless += [m.span() for m in STRETCH.finditer(candidate) if PLACEHOLDER.search(m[0])]
    at = 0
    for start, end in [*sorted(harmless), (len(candidate), len(candidate))]:
        if start - at >= WINDOW and not ALLOWED.fullmatch(candidate, at, start):
            yield at, candidate[at:start]
        at = max(at, end)


def random_strings(text: str) -> list[Span]:
    """Strings that look random and that the allow-list doesn't know: (start, kind, end)."""
    found = []
    for candidate in CANDIDATE.finditer(text):
        for at, part in _suspect_parts(candidate[0]):
            hits = [
                (run.start() + stretch[0], run.start() + stretch[1])
                for characters, threshold in CLASSES for run in characters.finditer(part)
                if (stretch := random_stretch(run[0], threshold))
            ]
            if hits:
                at += candidate.start()
                found.append((at + min(hits)[0], 3, at + max(end for _, end in hits)))
    return found


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every document: a row for each row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and a
    missing text counts as empty.  Returns ``doc_id``, the number of secrets
    of each known form (``n_assign``, ``n_access``, ``n_hex``),
    ``base_sha256`` (digest of the list of these) and ``spans``: all secrets
    as kind:start:end, in code points, by start.  Random strings are added
    where no secret of known form lies.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                base = known_secrets(text)
                more = [s for s in random_strings(text) if all(s[2] <= b[0] or b[2] <= s[0] for b in base)]
                kinds = [kind for _, kind, _ in base]
                digest = hashlib.sha256(_listed(base).encode()).hexdigest()
                out.append((kinds.count(0), kinds.count(1), kinds.count(2), digest, _listed(sorted(base + more))))
            found = pd.DataFrame(out, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])
            found.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield found

    rows = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    found = map_batches(rows, scan, "doc_id string, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def find_corpus_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(read_table(spark, source_dir, "documents"))
