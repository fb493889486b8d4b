"""The main text of web pages, found by the ratios of their tag paths.

Text blocks that a page lays out alike, under the same path of tags from the root,
are judged together.  An article's blocks are long and have punctuation; menus and
lists of links are short and have none.  So each path has a mean text length and a
mean number of punctuation marks per block.  Both are smoothed along the page,
which carries headings and short paragraphs inside an article over, then fused into
one score, and paths well below the page's usual score are left out.

Length alone cannot tell reader comments or a long notice from an article.  Parts
that a page itself declares to be such, by tag, role or class, are never judged.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.llm import documents

# Half a standard deviation of the page's scores.
THRESHOLD = 0.5

# Weights of the blocks next to a block and one further, by a normal curve of width 1; less for blocks in another part of the page.
NEIGHBOUR_WEIGHTS = (0.607, 0.135)
APART = 0.25

# Elements that hold no article text.
SKIPPED_TAGS = frozenset(
    "aside audio button canvas datalist dialog fieldset footer form head iframe input label menu nav noscript object"
    " option script select style svg template textarea title video".split()
)
SKIPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words in class names and ids that say what a part is for.
SKIPPED_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " discussion disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices outbrain pager"
    " pagination popup promo promoted promotion related replies reply responses share sharing sidebar signup skip social"
    " sponsor sponsored subscribe taboola toolbar".split()
)

# Tags inside a line of text; all others begin a new block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# What a new item, row or cell ends, up to the element that holds it.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINERS = frozenset("article body div main section td".split())
_HOLDERS = frozenset("article blockquote body div dl main ol section table ul".split())

_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？،؛؟।]")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as "with-sidebar" say what stands beside a part.
_LAYOUT = re.compile(r"(?:has|no|with|without)[-_]")
_TAG_START = re.compile(r"</?[a-zA-Z]|<[!?]|</?$")
# Comments, scripts and styles with all that is in them, else a tag; a comment or script without an end takes the rest.
_MARKUP = re.compile(
    r"""<(?:!--.*?--|(script|style)\b.*?</\1\s*)> | (?P<unclosed><(?:!--|(?:script|style)\b).*) | <(?:[!?]|/[^a-zA-Z>])[^>]*>
    | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*+"|'[^']*+')*+|[^>]*)>""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+))?""")


def _declares_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    if tag in SKIPPED_TAGS or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "main"):
        return False
    named = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    words = {word.lower() for name in named if not _LAYOUT.match(name) for word in _NAME_PARTS.findall(name)}
    return (
        attributes.get("role", "").lower() in SKIPPED_ROLES
        or "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "").lower()
        or not words.isdisjoint(SKIPPED_WORDS)
    )


class Block(NamedTuple):
    """A block's text.

    ``path`` numbers the page's different tag paths, ``container`` the elements that
    lay out a part of the page; ``own`` counts the characters outside links.
    """

    path: int
    container: int
    heading: bool
    text: str
    own: int
    in_article: bool


class _Element(NamedTuple):
    tag: str
    path: int
    container: int
    in_article: bool


class _Blocks:
    """Collects the text blocks of a page, without those that it declares to be no article text."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._paths: dict[tuple[int, str], int] = {}
        self._containers = 0
        self._open = [_Element("", 0, 0, False)]  # inline elements are left out
        self._counts: Counter[str] = Counter()
        self._skipped = 0  # how many elements were open where a skipped part began
        self._text: list[str] = []
        self._linked, self._in_link = 0, False

    def start(self, tag: str, attributes: str) -> None:
        if tag in INLINE_TAGS:
            self._in_link = self._in_link or tag == "a"
        elif tag in VOID_TAGS:
            self._text.append(" ")
        else:
            self.end_block()
            self._close_implied(tag)
            values = {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes)}
            _, path, container, in_article = self._open[-1]
            if not self._skipped and _declares_boilerplate(tag, values, in_article):
                self._skipped = len(self._open)
            named = " ".join([tag, *sorted(values.get("class", "").split())])
            path = self._paths.setdefault((path, named), len(self._paths) + 1)
            if tag in _CONTAINERS:
                container = self._containers = self._containers + 1
            self._open.append(_Element(tag, path, container, in_article or tag in ("article", "main")))
            self._counts[tag] += 1

    def end(self, tag: str) -> None:
        if tag in INLINE_TAGS:
            self._in_link = self._in_link and tag != "a"
        elif tag not in VOID_TAGS:
            self.end_block()
            if self._counts[tag]:
                self._close(next(i for i in range(len(self._open) - 1, 0, -1) if self._open[i].tag == tag))

    def text(self, raw: str) -> None:
        if raw and not self._skipped:
            self._text.append(unescape(raw))
            self._linked += len(self._text[-1]) if self._in_link else 0

    def _close_implied(self, tag: str) -> None:
        """Ends what a start tag ends without an end tag: an open paragraph, the item or cell before."""
        if self._open[-1].tag == "p":
            self._close(len(self._open) - 1)
        ended = _ENDS.get(tag, ())
        for at in range(len(self._open) - 1, 0, -1) if ended else ():
            if self._open[at].tag in ended:
                return self._close(at)
            if self._open[at].tag in _HOLDERS:
                return None

    def _close(self, at: int) -> None:
        self._counts.subtract(element.tag for element in self._open[at:])
        del self._open[at:]
        if at <= self._skipped:
            self._skipped = 0

    def end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            tag, path, container, in_article = self._open[-1]
            self.blocks.append(Block(path, container, tag in _HEADINGS, text, max(0, len(text) - self._linked), in_article))
        self._text, self._linked, self._in_link = [], 0, False


def text_blocks(html: str) -> list[Block]:
    """The page's blocks in order; only those inside ``article`` or ``main`` if it has such."""
    page, at = _Blocks(), 0
    # Behind the last ">" no tag is complete, and one that the page's end cuts off is no text.
    last = html.rfind(">") + 1
    for markup in _MARKUP.finditer(html, 0, last):
        page.text(html[at : markup.start()])
        at = len(html) if markup["unclosed"] else markup.end()
        if markup["tag"]:
            if markup["end"]:
                page.end(markup["tag"].lower())
            else:
                page.start(markup["tag"].lower(), markup["attributes"])
    cut = _TAG_START.search(html, max(at, last))
    page.text(html[at : cut.start() if cut else len(html)])
    page.end_block()
    return [b for b in page.blocks if b.in_article] or page.blocks


def _per_path(values: np.ndarray, paths: np.ndarray) -> np.ndarray:
    """For each block the mean of its path's blocks."""
    return (np.bincount(paths, values) / np.maximum(np.bincount(paths), 1))[paths]


def _smoothed(values: np.ndarray, containers: np.ndarray, headings: np.ndarray) -> np.ndarray:
    """Weighted means of the blocks nearby; those in other parts of the page count less, but not for a heading that they follow."""
    total, weights = values.copy(), np.ones(len(values))
    for distance, weight in enumerate(NEIGHBOUR_WEIGHTS, 1):
        near = np.where(containers[distance:] == containers[:-distance], weight, weight * APART)
        ahead = np.where(headings[:-distance], weight, near)
        total[:-distance] += ahead * values[distance:]
        weights[:-distance] += ahead
        total[distance:] += near * values[:-distance]
        weights[distance:] += near
    return total / weights


def main_text(html: str | None, threshold: float = THRESHOLD) -> str:
    """The page's article as one line of text; empty if there is none, or no page."""
    blocks = text_blocks(html or "")
    if not blocks:
        return ""
    paths, containers, headings = (np.array(c) for c in list(zip(*blocks))[:3])
    lengths = _per_path(np.array([b.own for b in blocks], float), paths)
    marks = _per_path(np.array([len(_PUNCTUATION.findall(b.text)) if b.own else 0 for b in blocks], float), paths)
    length, punctuation = (_smoothed(ratio, containers, headings) for ratio in (lengths, marks))
    scores = _per_path(length * (1 + punctuation), paths)
    chosen = (scores >= threshold * scores.std()) & (lengths > 0)
    return " ".join(b.text for b, keep in zip(blocks, chosen) if keep)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``pages`` with the main text of ``html_col`` as ``text_col``, in place of that column if there is one.

    White space inside a block becomes one space, and one space stands between
    blocks.  NULL and empty pages, and those without an article, have an empty text.
    Pages are independent: nothing is shuffled, and repeated rows stay.
    """
    kept = [c for c in pages.columns if c not in (html_col, text_col)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html, threshold) for html in batch.column(len(kept)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(texts, pa.string())], [*kept, text_col])

    rows = pages.select(*kept, F.col(html_col).cast("string"))
    schema = rows.select(*kept, F.lit("").alias(text_col)).schema
    return rows.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all ``pages`` and its length."""
    return extract_text(documents.read(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )
