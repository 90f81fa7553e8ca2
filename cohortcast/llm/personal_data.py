"""Finding personal data, and the words that give it away.

Addresses and numbers are found by their form.  Removing them is not enough
where other words reveal them: a name that hardly ever occurs without a certain
phone number beside it discloses that number.  How strongly a word does so is
estimated from the whole corpus, as the share of its documents that have the
protected value too, copies of a text counted once.  Words above the threshold
are replaced too, wherever they occur.

All of it is made of built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import materialize, read_table

#: What personal data looks like, in the order in which kinds are listed.  Quantifiers give nothing
#: back where that cannot matter, so that long runs of digits or letters cost one pass.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_IP = r"^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})){3}$"
_DIGITS = "regexp_replace(m.value, '[^0-9]', '')"
#: Sum of digits, every second one from the right doubled and cast back to one digit.
_LUHN = f"""aggregate(sequence(1, length({_DIGITS})), 0, (total, i) -> total
    + (2 - i % 2) * int(substr({_DIGITS}, -i, 1)) - if((2 - i % 2) * int(substr({_DIGITS}, -i, 1)) > 9, 9, 0)) % 10 = 0"""
#: What a match must fulfil besides.
CONDITIONS = {
    "email": "true",
    "ip": f"m.value rlike r'{_IP}'",
    "card": f"length({_DIGITS}) between 16 and 19 and {_LUHN}",
    "phone": f"length({_DIGITS}) between 8 and 15",
}
#: A text without this character has no match.
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}

#: Words on either side of a protected value that make up its surroundings.
NEIGHBOURS = 3
#: A word discloses a value if their common documents show the value in so many different surroundings at least,
MIN_SURROUNDINGS = 3
#: and are so large a share of the documents that have the word.
MIN_DISCLOSURE = 0.5
_LETTER = r"[\p{L}\p{N}]"
#: A word between white space, without the signs around it; apostrophes, hyphens and the like may stand inside.
_WORD = rf"(?<!\S)[^\p{{L}}\p{{N}}\s]*+((?:{_LETTER}++|[_.%+\x27\u2019-]++(?={_LETTER}))++)[^\p{{L}}\p{{N}}\s]*+(?!\S)"


def _matches(text: str, pattern: str) -> str:
    """SQL for all matches of a pattern with ``first`` and ``past`` (code points, end exclusive) and ``value``.

    The texts between matches and the matches take turns; their lengths add up to the positions.
    """
    return f"""aggregate(
        arrays_zip(split({text}, {pattern}, -1), regexp_extract_all({text}, {pattern}, 0)),
        named_struct('at', 0, 'found', cast(array() as array<struct<first: int, past: int, value: string>>)),
        (s, m) -> named_struct(
            'at', s.at + char_length(m.`0`) + coalesce(char_length(m.`1`), 0),
            'found', if(m.`1` is null, s.found, concat(s.found, array(named_struct(
                'first', s.at + char_length(m.`0`), 'past', s.at + char_length(m.`0`) + char_length(m.`1`), 'value', m.`1`))))),
        s -> s.found)"""


def _base(kind: str) -> Column:
    """All valid matches of one kind in the column ``text``."""
    found = f"filter({_matches('text', f"r'{PATTERNS[kind]}'")}, m -> {CONDITIONS[kind]})"
    return F.expr(f"if(contains(text, '{NEEDED[kind]}'), {found}, array())")


def _words(text: str) -> str:
    """SQL for the words of a text in lower case."""
    return f"regexp_extract_all(lower({text}), r'{_WORD}', 1)"


def disclosing_words(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Words that disclose a protected value: ``word``, ``disclosure`` and the documents that have them, ``doc_id``.

    ``found`` has ``text`` and an array per kind of protected values.  Copies
    of a text count once.  Copies of a passage count as one surrounding, so
    that copying it into other documents makes no word suspicious.
    """
    values = "concat(" + ", ".join(PATTERNS) + ")"
    left, right = _words("substring(text, greatest(m.first - 79, 1), least(m.first, 80))"), _words("substring(text, m.past + 1, 80)")
    surroundings = f"xxhash64(slice(reverse({left}), 1, {NEIGHBOURS}), slice({right}, 1, {NEIGHBOURS}))"
    beside = materialize(
        found.select(F.xxhash64("text").alias("copy"), "text", F.expr(f"explode({values})").alias("m"))
        .select("copy", F.expr("lower(m.value)").alias("value"), F.expr(surroundings).alias("surroundings"))
        .groupBy("copy", "value").agg(F.min("surroundings").alias("surroundings"))
    )
    repeated = beside.groupBy("value", "surroundings").agg(F.count("*").alias("n")).groupBy("value").agg(F.count("*").alias("n")).filter(F.col("n") >= MIN_SURROUNDINGS)
    beside = beside.join(repeated.select("value"), "value")
    own_words = f"array_except({_words('text')}, flatten(transform({values}, m -> {_words('m.value')})))"  # parts of numbers are no words
    suspects = (
        found.select("text", F.expr(own_words).alias("words")).groupBy(F.xxhash64("text").alias("copy")).agg(F.any_value("words").alias("words"))
        .join(beside, "copy").select("value", "surroundings", F.explode("words").alias("word"))
        .groupBy("word", "value", "surroundings").agg(F.count("*").alias("n"))
        .groupBy("word", "value").agg(F.sum("n").alias("beside"), F.count("*").alias("surroundings")).filter(F.col("surroundings") >= MIN_SURROUNDINGS)
        .groupBy("word").agg(F.max("beside").alias("beside"))
    )
    each_word = F.explode(F.expr(f"array_distinct({_words('text')})")).alias("word")
    having = docs.select("text").distinct().select(each_word).groupBy("word").agg(F.count("*").alias("having"))
    strength = materialize(
        having.join(suspects, "word").select("word", (F.col("beside") / F.col("having")).alias("disclosure")).filter(F.col("disclosure") >= MIN_DISCLOSURE)
    )
    return docs.select("doc_id", each_word).join(strength, "word").select("word", "disclosure", "doc_id")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every document: a row for each row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and a
    missing text counts as empty.  Returns ``doc_id``, ``text``, an array of
    (first, past, value) for each of ``email``, ``ip``, ``card`` and
    ``phone``, and ``word`` with the words that disclose one of them.
    Positions are code points, the end exclusive.  Values of different kinds
    may overlap; disclosing words never overlap values.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = docs.select("*", *[_base(kind).alias(kind) for kind in PATTERNS])
    protected = found.filter(" or ".join(f"size({kind}) > 0" for kind in PATTERNS))
    words = disclosing_words(protected, docs).groupBy(F.col("doc_id").alias("_id")).agg(F.sort_array(F.collect_set("word")).alias("_words"))
    pattern = rf"concat(r'(?iu)(?<!{_LETTER})(?:\Q', array_join(_words, r'\E|\Q'), r'\E)(?!{_LETTER})')"
    values = "concat(" + ", ".join(PATTERNS) + ")"
    word = f"if(_words is null, array(), filter({_matches('text', pattern)}, w -> not exists({values}, m -> m.first < w.past and w.first < m.past)))"
    return found.join(words, found["doc_id"] == words["_id"], "left").withColumn("word", F.expr(word)).drop("_id", "_words")


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with all that was found replaced by its kind in square brackets."""
    spans = "concat(" + ", ".join(f"transform({kind}, m -> struct(m.first, m.past, '[{kind}]' as tag))" for kind in [*PATTERNS, "word"]) + ")"
    text = f"""aggregate(array_sort({spans}), named_struct('at', 0, 'out', ''),
        (s, m) -> named_struct(
            'at', greatest(s.at, m.past),
            'out', if(m.first < s.at, s.out, concat(s.out, substring(text, s.at + 1, m.first - s.at), m.tag))),
        s -> concat(s.out, substring(text, s.at + 1)))"""
    return find_personal_data(docs).select("doc_id", F.expr(text).alias("text"))


def find_corpus_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in all documents: number of each kind, a digest of their places, and all places."""
    listed = lambda kind: f"transform({kind}, m -> concat_ws(':', '{kind}', m.first, m.past))"
    base = ", ".join(map(listed, PATTERNS))
    return find_personal_data(read_table(spark, source_dir, "documents")).select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
        F.expr(f"sha2(array_join(concat({base}), ','), 256)").alias("base_sha256"),
        F.expr(f"array_join(concat({base}, {listed('word')}), ',')").alias("spans"),
    )
