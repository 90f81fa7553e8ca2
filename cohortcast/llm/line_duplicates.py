"""Removing repeated lines by an exact set-similarity join.

A line is the set of its five-word shingles, and two lines match if their sets
have a Jaccard similarity of at least 0.75.  Shingles are put in one order for
all lines, rare ones first.  Two lines that match then share one of their first
shingles, so only these are joined.  The numbers of shingles, the place of the
shared one and the number of first shingles that both have rule out most of the
rest, so that few whole sets are made and compared.

All of it is made of built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import discard, materialize, read_table

SHINGLE_WORDS = 5
#: Similarity 3/4; the sets of two lines of m and n shingles then share at least 3/7 of m + n.
LENGTH_RATIO, SHARED = "3 * greatest(n, m) <= 4 * least(n, m)", "7 * ({shared}) >= 3 * (n + m)"
#: Shingles are counted by hash class to tell which ones are frequent.  16 classes, 4 bits each, share a number.
CLASSES = 262_144
#: So many classes are counted side by side in one row.
COUNTERS = 8


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with words: ``doc_id``, ``line`` (from 0), ``content`` with single spaces between words."""
    other = " or ".join(rf"contains(text, '{space}')" for space in ("  ", r"\t", r"\u000b", r"\u000c", r"\r"))
    spaced = F.expr(rf"if({other}, regexp_replace(text, r'[ \t\x0B-\r]+', ' '), text)")
    return (
        docs.withColumn("text", F.lower("text")).select("doc_id", F.posexplode(F.split(spaced, "\n")).alias("line", "content"))
        .withColumn("content", F.trim("content")).filter("content != ''")
    )


def _shingled(lines: DataFrame, hash_function: str) -> DataFrame:
    """``lines`` with the set of their ``shingles``, hashed by ``hash_function``, in place of the ``words``.

    Lines of fewer than five words have none.
    """
    # Each word is hashed once, not once for each of its five shingles.
    hashed = lines.withColumn("words", F.expr(f"transform(words, w -> {hash_function}(w))"))
    following = ", ".join(f"get(words, i + {k})" for k in range(1, SHINGLE_WORDS))
    starts = f"slice(words, 1, greatest(0, size(words) - {SHINGLE_WORDS - 1}))"
    shingles = F.expr(f"array_distinct(transform({starts}, (w, i) -> {hash_function}(w, {following})))")
    return hashed.withColumn("shingles", shingles).drop("words")


def _hashed(lines: DataFrame) -> DataFrame:
    """``lines`` with two hashes of the content, ``k`` and ``l``, and its ``shingles`` in the order of their hashes.

    The shingles only find candidates here, so 32 bits of each are enough.
    Lines of fewer than five words match nothing but copies and have none.
    """
    words = lines.select(
        "doc_id", "line", F.xxhash64("content").alias("k"), F.xxhash64(F.lit(1), "content").alias("l"),
        F.split("content", " ").alias("words"),  # a single character needs no regular expression
    )
    return _shingled(words, "hash").withColumn("shingles", F.sort_array("shingles"))


def _leading(count: str) -> str:
    """SQL for the first of ``count`` shingles: as many as a match must share one of."""
    return f"{count} - ceil(3 * {count} / 4) + 1"


def _frequency(sets: DataFrame) -> str:
    """SQL for the frequency, from 0 to 15, of the shingle ``s``.

    It only puts shingles in order, so any value gives the same matches.
    Shingles are counted by hash class, and classes well above the usual
    chance variation hold a frequent shingle.
    """
    rows = CLASSES // COUNTERS  # few enough for Spark's fast hash table
    counters = [F.count_if(F.expr(f"s & {CLASSES - rows} = {rows * i}")).alias(f"n{i}") for i in range(COUNTERS)]
    counts = (
        sets.select(F.explode("shingles").alias("s")).groupBy(F.expr(f"s & {rows - 1}").alias("row")).agg(*counters)
        .select("row", F.posexplode(F.array(*[f"n{i}" for i in range(COUNTERS)])).alias("i", "count"))
        .select(F.expr(f"row + {rows} * i").alias("class"), "count")
    )
    usual = Window.partitionBy()  # a row per class
    above = counts.withColumn("usual", F.sum("count").over(usual) / CLASSES).withColumn("excess", F.expr("(count - usual) / (3 * sqrt(usual) + 3)"))
    packed = [0] * (CLASSES // 16)
    for row in above.filter("excess > 1").select("class", F.expr("int(least(15, 1 + floor(log2(excess))))").alias("level")).collect():
        packed[row["class"] // 16] |= row["level"] << 4 * (row["class"] % 16)
    numbers = ",".join(str(p - 2**64 if p >= 2**63 else p) for p in packed)
    # A shift by 4 * s counts modulo 64, so the last 4 bits of the shingle choose the place in the number.
    return f"(shiftright(get(cast(split('{numbers}', ',') as array<bigint>), shiftright(s & {CLASSES - 1}, 4)), shiftleft(s, 2)) & 15)"


def _with_leading(sets: DataFrame) -> DataFrame:
    """``sets`` with their number of shingles ``size`` and the ``leading`` ones, rare ones first, in place of all."""
    frequency, count = _frequency(sets), f"int({_leading('size(shingles)')})"
    # Rare shingles are in the order of their hashes already, and mostly there are enough of them near the start.
    rare = F.expr(f"filter(slice(shingles, 1, 1 + 3 * {count} div 2), s -> {frequency} = 0)")
    ordered = f"slice(sort_array(transform(shingles, s -> shiftleft(bigint({frequency}), 32) + s)), 1, {count})"
    return sets.withColumn("rare", rare).select(
        "doc_id", "line", "k", "l", F.size("shingles").alias("size"),
        F.expr(f"if(size(rare) >= {count}, slice(rare, 1, {count}), transform({ordered}, s -> int(((s + 2147483648) & 4294967295) - 2147483648)))").alias("leading"),
    )


def _similar(pairs: DataFrame, first_lines: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``id`` of each line whose whole set matches that of the ``other`` line in one of its ``pairs``.

    Of two lines, the one whose leading shingles end first shares no more than
    those that are leading in both, and all that follow its own.  What passes
    this is compared by full hashes, made anew from the texts, since those of
    all lines take more room than the texts.
    """
    # All columns of both have new names, so that Spark sees the same table twice and shuffles it once.
    one, two = (
        first_lines.select(F.struct("doc_id", "line").alias(id), F.col("size").alias(size), F.col("leading").alias(leading))
        for id, size, leading in [("id", "n", "ours"), ("other", "m", "theirs")]
    )
    most = "size(array_intersect(ours, theirs)) + greatest(n - size(ours), m - size(theirs))"
    # The pairs are few: a hash table of them saves sorting all lines.
    both = pairs.distinct().hint("shuffle_hash").join(one, "id").hint("shuffle_hash").join(two, "other")
    near = materialize(both.filter(SHARED.format(shared=most)).select("id", "other"))

    compared = near.select("id").union(near.select("other")).distinct().select("id.doc_id", "id.line")
    texts = docs.join(compared.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_semi")
    lines = _lines(texts).join(compared.hint("shuffle_hash"), ["doc_id", "line"], "left_semi")
    lines = _shingled(lines.select("doc_id", "line", F.split("content", " ").alias("words")), "xxhash64")
    lines = materialize(lines.select(F.struct("doc_id", "line").alias("id"), "shingles", F.size("shingles").alias("n")))
    others = lines.select(F.col("id").alias("other"), F.col("shingles").alias("theirs"), F.col("n").alias("m"))
    matching = near.hint("shuffle_hash").join(lines, "id").join(others, "other").filter(SHARED.format(shared="size(array_intersect(shingles, theirs))"))
    found = materialize(matching.select("id").distinct())
    discard(near, lines)
    return found


def kept_lines(docs: DataFrame) -> DataFrame:
    """The lines that match no earlier line: ``doc_id`` and ``line``.

    ``docs`` has ``doc_id`` and ``text``.  Lines are in the order of the ids
    and then of the text.  Copies are reduced to their first line.  The
    others are compared with the first line that shares one of their leading
    shingles, and only lines that do not match it with all earlier ones, so
    that a large group of similar lines costs one comparison for each.
    """
    sets = materialize(_hashed(_lines(docs)))
    copies = _with_leading(sets).groupBy("k", "l").agg(F.min(F.struct("doc_id", "line", "size", "leading")).alias("first"))
    first_lines = materialize(copies.select("first.*"))
    discard(sets)
    leading = (
        first_lines.select("doc_id", "line", "size", F.posexplode("leading").alias("at", "shingle"))
        .select("doc_id", "line", F.expr("shiftleft(bigint(size), 32) + at").alias("place"), "shingle")  # narrow rows: there are many
    )
    repeated = materialize(leading.groupBy("shingle").agg(F.count("*").alias("size")).filter("size > 1"))
    shared = materialize(
        leading.join(repeated.hint("shuffle_hash"), "shingle")
        .select("shingle", "size", F.struct("doc_id", "line").alias("id"), F.expr("int(shiftright(place, 32))").alias("n"), F.expr("int(place & 2147483647)").alias("at"))
    )
    discard(repeated)
    firsts = shared.groupBy("shingle").agg(F.min("id").alias("first"), F.min_by(F.struct("n", "at"), F.struct("id", "at")).alias("_of"))
    reachable = f"{LENGTH_RATIO} and {SHARED.format(shared='least(n - at, m - there)')}"

    nearest = shared.join(firsts.hint("shuffle_hash"), "shingle").filter("id != first").withColumns({"m": F.col("_of.n"), "there": F.col("_of.at")}).filter(reachable)
    matched = _similar(nearest.select("id", F.col("first").alias("other")), first_lines, docs)
    unmatched = shared.filter("size > 2").join(matched.hint("shuffle_hash"), "id", "left_anti")
    still = unmatched.join(firsts.hint("shuffle_hash"), "shingle").select("shingle", "id", "n", "at", "first")
    earlier = shared.select("shingle", F.col("id").alias("other"), F.col("n").alias("m"), F.col("at").alias("there"))
    pairs = still.join(earlier, "shingle").filter(f"other < id and other != first and {reachable}").select("id", "other")
    also = _similar(pairs, first_lines, docs)
    discard(shared)
    repeats = matched.union(also).select("id.doc_id", "id.line").distinct()
    kept = materialize(first_lines.select("doc_id", "line").join(repeats, ["doc_id", "line"], "left_anti"))
    discard(first_lines, matched, also)
    return kept


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with lines removed that match an earlier line of any document.

    ``docs`` has ``doc_id`` and ``text``; all columns are kept, and
    ``lines_removed`` is added, in place of a column of that name.  Blank lines stay, as do texts of rows without
    an id, and missing and empty texts.  Rows that repeat an id count as one
    document and keep the same lines.  A document that repeats others as a
    whole is left with an empty text.
    """
    docs = docs.drop("lines_removed")
    keyed = docs.filter("doc_id is not null and text is not null")
    kept = kept_lines(keyed.select("doc_id", "text")).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("line").alias("_kept"))
    rest = F.expr(r"""filter(_all, (content, i) -> array_contains(_kept, i) or btrim(content, ' \t\r\u000b\u000c') = '')""")
    text = F.when(F.col("_rest").isNull(), docs["text"]).otherwise(F.array_join("_rest", "\n"))
    return (
        docs.join(kept.hint("shuffle_hash"), docs["doc_id"] == kept["_id"], "left")
        .withColumn("_kept", F.coalesce("_kept", F.array().cast("array<int>")))
        .withColumn("_all", F.when(docs["doc_id"].isNotNull(), F.split(docs["text"], "\n")))
        .withColumn("_rest", rest)
        .select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns], F.coalesce(F.size("_all") - F.size("_rest"), F.lit(0)).alias("lines_removed"))
    )


def unrepeated_documents(docs: DataFrame) -> DataFrame:
    """Documents without their repeated lines, with the columns of ``docs``; those left without any words go."""
    whole = F.struct(*docs.columns).alias("whole")  # so that no column of the table can clash with an added one
    cleaned = without_repeated_lines(docs.select("doc_id", "text", whole))
    return cleaned.filter(r"lines_removed = 0 or text rlike '[^\\x20\\x09-\\x0D]'").select(
        *[F.col("text") if c == "text" else F.col("whole").getField(c).alias(c) for c in docs.columns]
    )


def clean_corpus_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without repeated lines: ``doc_id``, ``text`` and ``lines_removed``."""
    return without_repeated_lines(read_table(spark, source_dir, "documents").select("doc_id", "text"))
