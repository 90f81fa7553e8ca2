"""Finding misspelt names without comparing every name with every other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2


def compared_form(name: Column | str) -> Column:
    """A name in lower case, without white space around it."""
    return F.regexp_replace(F.lower(name), r"(?U)^\s+|\s+$", "")


def near_names(names: DataFrame, entries: DataFrame, by: str) -> DataFrame:
    """Pairs of a name and an entry with equal ``by`` and digits whose names differ by two edits at most.

    Both have the columns ``by`` and ``name``; ``entries`` may have others.
    Returns ``name``, ``by``, ``entry`` (the name as the entry writes it), the
    entry's other columns and ``edits``.

    An entry is cut into three parts.  Two edits leave at least one of them as
    it is and move it by two places at most, so only names that hold a part
    near its place are compared.
    """
    parts = MAX_EDITS + 1
    digits = F.regexp_replace("form", "[^0-9]", "").alias("digits")
    others = [c for c in entries.columns if c not in (by, "name")]
    cut = (
        entries.withColumn("form", compared_form("name")).withColumn("length", F.char_length("form"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        .withColumn("start", F.expr(f"part * length div {parts}")).withColumn("end", F.expr(f"(part + 1) * length div {parts}"))
        .select(by, digits, "length", "part", F.expr("substr(form, int(start + 1), int(end - start))").alias("piece"), F.col("form").alias("entry_form"), F.col("name").alias("entry"), *others)
    )
    looked_up = (
        names.select(by, "name").distinct().withColumn("form", compared_form("name")).select("*", digits)
        .withColumn("length", F.explode(F.expr(f"sequence(greatest(char_length(form) - {MAX_EDITS}, 0), char_length(form) + {MAX_EDITS})")))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        .withColumn("start", F.expr(f"part * length div {parts}")).withColumn("end", F.expr(f"(part + 1) * length div {parts}"))
        .withColumn("at", F.explode(F.expr(f"sequence(greatest(start - {MAX_EDITS}, 0), start + {MAX_EDITS})")))
        .select(by, "name", "form", "digits", "length", "part", F.expr("substr(form, int(at + 1), int(end - start))").alias("piece")).distinct()
    )
    pairs = looked_up.join(cut, [by, "digits", "length", "part", "piece"])
    return (
        pairs.withColumn("edits", F.levenshtein("form", "entry_form", MAX_EDITS)).filter("edits >= 0")
        .select("name", by, "entry", *others, "edits").distinct()
    )
