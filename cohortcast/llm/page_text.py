"""Main text of web pages, by wrappers inferred from the pages of each host.

Pages of one host come from the same template.  A page is read as a stream of
sections: the elements that hold its text, in page order.  The streams of a
host are aligned one after the other into a wrapper, a regular expression
without alternatives: a section that some pages lack is optional, one that
occurs several times in a row is repeated, and text that differs between pages
is a slot.  The slots together are the article, on pages with an article or main
element those inside it; what is the same on different pages, or stands in parts
that never hold an article, is not.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Collection, Iterator
from difflib import SequenceMatcher

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import map_batches, materialize, read_table

#: Comments, elements whose content is no text, declarations and tags.  A tag that is not closed ends where the next one
#: starts, and nothing is read twice, so broken pages take no longer than others.
_ATTRIBUTES = r"""(?:"[^"]*"|'[^']*'|[^'"<>])*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)({_ATTRIBUTES})(?:>|(?=<)|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that belong to the running text and do not end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that structure the text inside a section.
TEXT_BLOCKS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption blockquote pre figure figcaption br hr center address".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an element of the same kind closes.
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
#: Elements and names of elements that never hold an article.
NO_ARTICLE = frozenset("nav footer aside form button select dialog menu head".split())
NO_ARTICLE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|gdpr|notices?|popup|modal|overlay|sidebar|"
    r"nav|navigation|navbar|menu|breadcrumbs?|footer|masthead|site-header|page-header|comments?|replies|respond|disqus|share|sharing|social|"
    r"related|recommended|newsletter|subscribe|signup|login|search|widget|pagination|complementary|contentinfo)(?:$|[\s_-])", re.I,
)
ARTICLE = ("article", "main")
#: Elements inside each other; deeper ones count as neighbours, as in browsers, so that unclosed ones don't pile up.
MAX_DEPTH = 128
Block = tuple[str, str]


def _section(tag: str, attributes: str) -> str:
    names = " ".join(sorted({n for m in _NAMES.findall(attributes) for n in "".join(m).split() if not re.search(r"\d", n)}))
    return f"{tag}.{names}" if names else tag


def _holds_no_article(path: str) -> bool:
    inside = False
    for part in path.split("/"):
        tag, _, names = part.partition(".")
        if tag in NO_ARTICLE or (tag == "header" and not inside) or (names and tag != "body" and NO_ARTICLE_NAMES.search(names)):
            return True
        inside |= tag in ARTICLE
    return False


def _without_layout_names(blocks: list[Block]) -> list[Block]:
    """Take names like ``no-sidebar`` or ``has-comments`` from elements that hold the page itself.

    A name that merely contains the name of a side part does not make one of an
    element with more than half of the page's text, unless the page's article
    or main element lies elsewhere.
    """
    parts_found = {part for path in {path for path, _ in blocks} for part in path.split("/")}
    if not any(NO_ARTICLE_NAMES.search(part.partition(".")[2]) for part in parts_found):
        return blocks
    split = [(path.split("/") if path else [], len(text)) for path, text in blocks]
    tags = [[part.partition(".")[0] for part in parts] for parts, _ in split]
    has_article = any(t in ARTICLE for own in tags for t in own)
    held: dict[tuple[str, ...], list[int]] = {}
    for (parts, size), own in zip(split, tags):
        for i, part in enumerate(parts):
            if NO_ARTICLE_NAMES.search(part.partition(".")[2]):
                counts = held.setdefault(tuple(parts[: i + 1]), [0, 0])
                counts[0] += size
                counts[1] += any(t in ARTICLE for t in own[i:])
    most = sum(size for _, size in split) / 2
    outer = {path for path, (size, articles) in held.items() if size > most and (articles or not has_article)}
    if not outer:
        return blocks

    def plain(part: str) -> str:
        tag, _, names = part.partition(".")
        kept = [n for n in names.split() if not NO_ARTICLE_NAMES.search(n) or NO_ARTICLE_NAMES.fullmatch(n)]
        return ".".join([tag, " ".join(kept)]) if kept else tag

    return [
        ("/".join(plain(part) if tuple(parts[: i + 1]) in outer else part for i, part in enumerate(parts)), text)
        for (parts, _), (_, text) in zip(split, blocks)
    ]


def page_blocks(page: str) -> list[Block]:
    """Text blocks in page order, each with the path of the section it stands in."""
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = []
    text: list[str] = []

    def close_block() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            blocks.append(("/".join(name for tag, name in stack if tag not in TEXT_BLOCKS), joined))

    at = 0
    for m in _MARKUP.finditer(page):
        text.append(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag in INLINE:
            continue
        close_block()
        if tag in VOID:
            continue
        open_tags = [t for t, _ in stack]
        if m[2]:
            if tag in open_tags:
                del stack[len(open_tags) - 1 - open_tags[::-1].index(tag) :]
            continue
        if tag in CLOSED_BY_NEXT and tag in open_tags:
            last = len(open_tags) - 1 - open_tags[::-1].index(tag)
            if all(t in CLOSED_BY_NEXT for t in open_tags[last:]):
                del stack[last:]
        del stack[MAX_DEPTH - 1 :]
        stack.append((tag, _section(tag, m[4])))
    text.append(page[at:])
    close_block()
    return _without_layout_names(blocks)


#: A part of a wrapper: path, digest of its text ("" if it differs), digest of its page ("" if different pages have it), optional, repeated.
Part = tuple[str, str, str, bool, bool]


def page_stream(blocks: list[Block]) -> list[Part]:
    """A page as a wrapper of its own: neighbouring blocks of a section are one part."""
    parts: list[list] = []
    for path, text in blocks:
        if parts and parts[-1][0] == path:
            parts[-1][1].append(text)
        else:
            parts.append([path, [text]])
    digests = [(path, xxhash.xxh3_64_hexdigest("\n".join(t))) for path, t in parts]
    page = xxhash.xxh3_64_hexdigest(repr([d for d in digests if not _holds_no_article(d[0])]))
    return _folded([(path, digest, page, False, False) for path, digest in digests])


def _joined(a: Part, b: Part, repeated: bool = False) -> Part:
    return a[0], a[1] if a[1] == b[1] else "", a[2] if a[2] == b[2] else "", a[3] or b[3], a[4] or b[4] or repeated


def _folded(parts: list[Part]) -> list[Part]:
    """Turn a part, or a sequence of parts, that follows itself into a repeated one."""
    for length in (1, 2, 3):
        out: list[Part] = []
        i = 0
        while i < len(parts):
            group = parts[i : i + length]
            if len(out) >= length and [p[0] for p in out[-length:]] == [p[0] for p in group]:
                out[-length:] = [_joined(a, b, True) for a, b in zip(out[-length:], group)]
                i += length
            else:
                out.append(parts[i])
                i += 1
        parts = out
    return parts


def align(wrapper: list[Part], other: list[Part]) -> list[Part]:
    """The smallest wrapper found that covers both: parts that only one of them has become optional."""
    a, b = [p[0] for p in wrapper], [p[0] for p in other]
    if a == b:
        return [_joined(p, q) for p, q in zip(wrapper, other)]
    merged: list[Part] = []
    for kind, i, i_end, j, j_end in SequenceMatcher(None, a, b, autojunk=False).get_opcodes():
        if kind == "equal":
            merged += [_joined(p, q) for p, q in zip(wrapper[i:i_end], other[j:j_end])]
        else:
            merged += [(*p[:3], True, p[4]) for p in [*wrapper[i:i_end], *other[j:j_end]]]
    return _folded(merged)


def article_sections(wrapper: list[Part]) -> list[str]:
    """Paths of all sections that may hold article text: those whose text is not the same on different pages."""
    sections: dict[str, Part] = {}
    for part in wrapper:
        sections[part[0]] = _joined(sections[part[0]], part) if part[0] in sections else part
    return [path for path, digest, page, _, _ in sections.values() if not (digest and not page) and not _holds_no_article(path)]


def main_text(page: str, sections: Collection[str]) -> str:
    """Blocks of the page in its host's article sections; a page without any of them is judged by itself."""
    blocks = page_blocks(page)
    found = [b for b in blocks if b[0] in sections] or [b for b in blocks if not _holds_no_article(b[0])]
    marked = [b for b in found if any(part.partition(".")[0] in ARTICLE for part in b[0].split("/"))]
    return "\n".join(text for _, text in marked or found)


def _host(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of each ``host`` of ``pages`` (``host``, ``html``), as JSON in ``wrapper``.

    Every page is aligned.  Each task first aligns the pages it reads, so
    that only one small wrapper of each host and task moves; these are aligned
    in groups and then together.
    """

    def align_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wrappers: dict[str, list[Part]] = {}
        for batch in batches:
            for host, page in zip(batch["host"], batch["html"]):
                stream = page_stream(page_blocks(page))
                wrappers[host] = align(wrappers[host], stream) if host in wrappers else stream
        yield pd.DataFrame({"host": wrappers.keys(), "wrapper": map(json.dumps, wrappers.values())}, dtype=object)

    def align_wrappers(group: pd.DataFrame) -> pd.DataFrame:
        first, *others = (list(map(tuple, json.loads(w))) for w in sorted(group["wrapper"]))
        for other in others:
            first = align(first, other)
        return pd.DataFrame({"host": group["host"].iloc[:1], "wrapper": [json.dumps(first)]})

    partial = map_batches(pages.select("host", "html"), align_pages, "host string, wrapper string")
    some = partial.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(64)).alias("part")).applyInPandas(align_wrappers, "host string, wrapper string")
    return some.groupBy("host").applyInPandas(align_wrappers, "host string, wrapper string")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: a row for each row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are
    ignored.  Returns ``page_id``, ``url``, ``text`` and ``n_chars``.
    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line ends.  A missing or empty page, and
    one without text outside menus and the like, has an empty text.  Pages
    without a usable address count as one host.
    """
    pages = pages.select(F.col("page_id"), "url", _host(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"host": batch["host"], "sections": [json.dumps(article_sections(json.loads(w))) for w in batch["wrapper"]]})

    sections = materialize(map_batches(infer_wrappers(pages), choose, "host string, sections string"))

    @F.pandas_udf("string")
    def text_of(html_text: pd.Series, sections: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, set(json.loads(s or "[]"))) for page, s in zip(html_text, sections)], dtype=object)

    return (
        pages.join(sections, "host", "left")
        .select("page_id", "url", text_of("html", "sections").alias("text"))
        .withColumn("n_chars", F.char_length("text").cast("long"))
    )


def extract_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(read_table(spark, source_dir, "pages"))
