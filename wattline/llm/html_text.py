"""Extracting the main text of web pages as a maximum-scoring run of tokens.

A page is read as a sequence of words and tags.  Words score positive and
tags negative, each by a weight learned from pages whose markup labels their
main text (an ``article`` or ``main`` element); one linear scan then finds the
contiguous run with the highest total.  Menus, notices and footers have few
words between many tags and fall outside it.  The run is widened to whole
blocks, and elements that never hold an article's text (scripts, forms,
navigation, adverts, reader comments) are left out even inside it.  An element
that only looks like one of these, but holds the article, counts as a wrapper.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LABELLED_PAGES = 2_000   # labelled pages that the weights are fitted on

_PIECES = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(?P<cdata>.*?)(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"([a-zA-Z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")

# Elements whose content is not text of the page.
RAW = {"script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "title", "math", "canvas", "xmp"}
# Elements that hold other things than the article.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "head", "label", "fieldset"}
# Words in class, id or role that say the same.
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|comments?|commentlist|respond|replies|disqus|menu|nav\w*|"
    r"breadcrumbs?|side-?bar|footer|header|masthead|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|"
    r"signup|login|search|social|share|sharing|related|recommended|widget|pager|pagination|toolbar|copyright|"
    r"complementary|contentinfo|navigation)(?:$|[\s_-])", re.I)
# Class and id names of reader comments, which can hold ``article`` elements and more words than the article.
COMMENTS = re.compile(r"(?:^|\s)(?:comment(?:[_-]\S*)?|comments|commentlist|respond|replies|disqus\S*)(?:$|\s)", re.I)
# Elements that end a block of text.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir", "div",
          "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head",
          "header", "hgroup", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "option", "p", "pre", "section",
          "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
MAIN = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


@dataclass(eq=False)
class Element:
    """An element that may be an aside, or one that labels the main text; ``around`` are the asides it lies in."""

    around: tuple[Element, ...]
    comments: bool
    words: int = 0
    wrapper: bool = False


@dataclass
class Block:
    """Text between two block borders, and the tags read since the block before it.

    ``own`` leaves out tags of elements that are no part of an article.
    ``inside`` are the possible asides around the block, ``tags_inside`` those around each tag.
    """

    parts: list[str] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    own: list[str] = field(default_factory=list)
    inside: tuple[Element, ...] = ()
    tags_inside: list[tuple[Element, ...]] = field(default_factory=list)
    aside: bool = False
    labelled: bool = False

    @cached_property
    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def find_wrappers(blocks: list[Block], asides: list[Element], mains: list[Element]) -> None:
    """Mark possible asides that hold the main text: a labelled element, or else most of the page's words.

    Labelled elements count from the longest on, as long as they hold more
    words than the labelled text found so far; this leaves out teasers.
    """
    def shown(inside: tuple[Element, ...]) -> bool:
        return all(e.wrapper for e in inside)

    def labelled() -> int:
        return sum(len(b.text.split()) for b in blocks if b.labelled and shown(b.inside))

    found = labelled()
    for main in sorted(mains, key=lambda e: -e.words):
        if main.words > found and not main.comments and not any(e.comments for e in main.around) and not shown(main.around):
            for e in main.around:
                e.wrapper = True
            found = labelled()
    if not found:
        half = sum(len(b.text.split()) for b in blocks) / 2
        for e in asides:
            e.wrapper = e.wrapper or e.words > half and not e.comments


def read_blocks(page: str) -> list[Block]:
    """The page's blocks in order; malformed markup is read as far as it goes."""
    blocks, now = [], Block()
    open_tags: list[tuple[str, Element | None, Element | None]] = []  # name, as a possible aside, as a label
    asides: list[Element] = []
    mains: list[Element] = []
    inside: tuple[Element, ...] = ()
    at = 0

    def border() -> None:
        nonlocal now
        if now.parts:
            labels = [m for _, _, m in open_tags if m]
            now.inside, now.labelled = inside, bool(labels)
            if inside or labels:
                words = len(now.text.split())
                for e in (*inside, *labels):
                    e.words += words
            blocks.append(now)
            now = Block()

    while True:
        found = _PIECES.search(page, at)
        if found is None or found.start() > at:
            now.parts.append(page[at:found.start() if found else len(page)])
        if found is None:
            break
        at = found.end()
        if found["cdata"] is not None:
            now.parts.append(html.escape(found["cdata"]))
        if not found["name"]:
            continue
        name = found["name"].lower()
        if name in RAW:
            if not found["close"] and not found["rest"].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*[^>]*(?:>|\Z)", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name in BLOCKS:
            border()
        elif name == "br":
            now.parts.append(" ")
        now.tags.append(found["close"] + name)
        now.tags_inside.append(inside)
        if found["close"]:
            depth = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == name), None)
            if depth is not None:
                del open_tags[depth:]
                inside = tuple(e for _, e, _ in open_tags if e)
        elif name not in EMPTY and name in BLOCKS | ASIDE:
            if name == "p" and open_tags and open_tags[-1][0] == "p":
                open_tags.pop()
            marks = " ".join(v for k, *values in _ATTRIBUTE.findall(found["rest"]) if k.lower() in ("class", "id", "role")
                             for v in values)
            is_aside = name in ASIDE or (name not in MAIN | {"body", "html"} and ASIDE_WORDS.search(marks) is not None)
            comments = COMMENTS.search(marks) is not None
            aside = Element(inside, comments) if is_aside else None
            main = Element(inside, comments) if name in MAIN else None
            open_tags.append((name, aside, main))
            if aside:
                asides.append(aside)
                inside += (aside,)
            if main:
                mains.append(main)
    border()
    find_wrappers(blocks, asides, mains)
    for block in blocks:
        block.aside = not all(e.wrapper for e in block.inside)
        block.own = [t for t, around in zip(block.tags, block.tags_inside) if all(e.wrapper for e in around)]
    return blocks


Weights = dict[str, float]


def count_tokens(page: str) -> Counter:
    """How often words and each tag occur inside (``+``) and outside (``-``) the labelled main text."""
    counts: Counter = Counter()
    for block in read_blocks(page):
        side = "+" if block.labelled and not block.aside else "-"
        counts[side + "word"] += len(block.text.split())
        for tag in block.tags:
            counts[side + "<" + tag] += 1
    return counts


def fit_weights(counts: dict[str, int]) -> Weights:
    """Log odds of lying inside the main text, kept positive for words and negative for tags.

    Tags cost 0.5 to 3, so that one container seldom seen in labelled pages
    cannot cut an article off.
    """
    inside = sum(n for k, n in counts.items() if k[0] == "+") + 1
    outside = sum(n for k, n in counts.items() if k[0] == "-") + 1

    def log_odds(name: str) -> float:
        return math.log((counts.get("+" + name, 0) + 1) / inside) - math.log((counts.get("-" + name, 0) + 1) / outside)

    tags = {k[1:] for k in counts if k[1:2] == "<"}
    return {"word": max(log_odds("word"), 0.6)} | {t: min(max(log_odds(t) - 1.0, -3.0), -0.5) for t in tags}


def main_text(page: str, weights: Weights) -> str:
    """Text of the best-scoring run of blocks, one line per block."""
    blocks = read_blocks(page)
    best, best_range = 0.0, (0, 0)
    total, start = 0.0, 0
    texts = [b.text for b in blocks]
    for k, block in enumerate(blocks):
        if block.aside:  # left out in any case, so it hardly counts against a run that goes on behind it
            total -= 0.5
            continue
        cost = sum(weights.get("<" + t, -1.0) for t in block.own)
        if total + cost <= 0:
            total, start, cost = 0.0, k, 0.0
        total += cost + weights["word"] * len(texts[k].split())
        if total > best:
            best, best_range = total, (start, k + 1)
    first, last = widen(blocks, *best_range)
    return "\n".join(texts[k] for k in range(first, last) if texts[k] and not blocks[k].aside)


def widen(blocks: list[Block], first: int, last: int) -> tuple[int, int]:
    """Take in the heading above the run, and the rest of a labelled main element that it reaches into."""
    if 0 < first < last and not blocks[first - 1].aside and HEADINGS & set(blocks[first - 1].tags):
        first -= 1
    if any(b.labelled for b in blocks[first:last]):
        while first and blocks[first - 1].labelled:
            first -= 1
        while last < len(blocks) and blocks[last].labelled:
            last += 1
        while first < last and not blocks[first].labelled:
            first += 1
        while last > first and not blocks[last - 1].labelled:
            last -= 1
    return first, last


def learn_weights(pages: DataFrame, html_col: str = "html", max_pages: int = MAX_LABELLED_PAGES) -> Weights:
    """Fit token weights on up to ``max_pages`` pages that label their main text."""
    labelled = pages.where(F.col(html_col).rlike("(?i)<(article|main)[ >]")).select(F.col(html_col).alias("html")).limit(max_pages)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for page in batch["html"].to_pylist():
                counts.update(count_tokens(page))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                         names=["token", "n"])

    rows = labelled.mapInArrow(count, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return fit_weights({r["token"]: r["n"] for r in rows.orderBy(F.desc("n"), "token").limit(1_000).collect()})


def extract_text(pages: DataFrame, weights: Weights | None = None, html_col: str = "html",
                 text_col: str = "main_text") -> DataFrame:
    """Add ``text_col``: the main text of every page, blocks in order, one per line.

    White space within a block becomes one space and character references are
    decoded.  Null and empty pages, and pages without words, give an empty
    text; a column already named ``text_col`` is replaced; all other columns
    and repeated rows stay.  Weights are learned from ``pages`` unless given.
    """
    if weights is None:
        weights = learn_weights(pages, html_col)
    kept = pages.drop(text_col)
    schema = kept.select("*", F.lit("").alias(text_col)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p, weights) if p else "" for p in batch.column("__html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*batch.schema.names[:-1], text_col])

    return kept.select("*", pages[html_col].alias("__html")).mapInArrow(run, schema)
