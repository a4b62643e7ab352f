"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped to lines, one per block element. Menus, notices, forms and
the like are left out, and text inside links weighs nothing. The weights are
summed over sliding windows; the main text lies between the points where the
sums surge and where they dive back to nothing, and every line between them
belongs to it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 3
#: Characters that a window needs for a surge when the page does not mark its article.
SURGE = 60
#: A page of short lines needs only this share of its fullest window.
SURGE_SHARE = 0.25

#: Comments, elements without readable text, tags, and tags that are cut off by the next one or the end of the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|svg|iframe|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*(?:>|\Z)|<[a-z][^<>]*>?",
    re.S | re.I,
)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td"
    " tfoot th thead tr ul".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when the next one of the same kind opens inside the same parent.
SELF_CLOSING = {"p": BLOCKS - {"p"}, "li": {"ul", "ol", "menu"}, "dd": {"dl"}, "dt": {"dl"}, "td": {"tr"}, "tr": {"table"}}
NOISE_ELEMENTS = frozenset("aside button dialog fieldset footer form head menu nav".split())
ARTICLES = frozenset(("article", "main"))
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
#: Names of page parts that are not the article.
NOISE_NAMES = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies copyright disqus footer gdpr header legal login masthead menu modal nav navbar navigation"
    " newsletter notice pagination pager popup promo promotion recommended related replies respond search share sharing"
    " sidebar signup skip social sponsor sponsored subscribe tags toc toolbar widget".split()
)
#: Words that may stand beside those without making the name one of something else, unlike in "with-sidebar".
PLACES = frozenset(
    "area bar block bottom box buttons container content footer global inner left links list main message outer page"
    " panel posts primary right secondary section site sticky top wrap wrapper".split()
)


def is_noise_name(name: str) -> bool:
    """Whether a class, id or role names a part that is not the article, such as "sidebar" or "cookie-notice"."""
    words = [w for w in re.split(r"[^a-z]+", name.lower()) if w]
    return any(w in NOISE_NAMES for w in words) and all(w in NOISE_NAMES or w in PLACES for w in words)


class Element(NamedTuple):
    """An open element, with the innermost noise and article around its content (-1: none)."""

    name: str
    noise: int
    article: int
    is_link: bool


class Page:
    """The lines of one page, with their weights."""

    def __init__(self, source: str):
        self.open = [Element("", -1, -1, False)]
        self.names: Counter[str] = Counter()
        self.noise: list[tuple[int, str]] = []  # the noise around it, and its element
        self.articles: list[int] = []  # the noise around it
        self.blocks: list[list[tuple[str, Element]]] = [[]]
        end = 0
        for found in MARKUP.finditer(source):
            self._text(source[end : found.start()])
            end = found.end()
            if found[3]:
                self._tag(found[3].lower(), bool(found[2]), found[4])
        self._text(source[end:])
        self._weigh(self._is_noise())

    def _text(self, text: str) -> None:
        if text:
            self.blocks[-1].append((text, self.open[-1]))

    def _tag(self, name: str, closes: bool, attributes: str) -> None:
        if name in BLOCKS:
            self.blocks.append([])
        elif name == "br":
            self._text(" ")
        if closes:
            self._close(name, frozenset())
        elif name not in EMPTY:
            if name in SELF_CLOSING:
                self._close(name, SELF_CLOSING[name])
            elif name in BLOCKS:
                self._close("p", SELF_CLOSING["p"])
            self._open(name, attributes)

    def _open(self, name: str, attributes: str) -> None:
        _, noise, article, is_link = self.open[-1]
        if name in ARTICLES:
            self.articles.append(noise)
            article = len(self.articles) - 1
        elif name not in ("html", "body"):
            named = (value for found in ATTRIBUTE.findall(attributes) for value in "".join(found).split())
            if (
                name in NOISE_ELEMENTS
                or name == "header" and article < 0
                or attributes and (any(map(is_noise_name, named)) or HIDDEN.search(attributes))
            ):
                self.noise.append((noise, name))
                noise = len(self.noise) - 1
        self.names[name] += 1
        self.open.append(Element(name, noise, article, is_link or name == "a"))

    def _close(self, name: str, within: frozenset[str] | set[str]) -> None:
        """Close the innermost ``name`` and all it holds, unless an element of ``within`` lies between."""
        if not self.names[name]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].name == name:
                self.names.subtract(element.name for element in self.open[i:])
                del self.open[i:]
                return
            if self.open[i].name in within:
                return

    def _is_noise(self) -> list[bool]:
        """Whether each noise element is left out; one that wraps the whole article, or most text, is not."""
        parts = [(len(text.strip()), element) for block in self.blocks for text, element in block]
        wrappers: set[int] = set()

        def left_out() -> list[bool]:
            result: list[bool] = []
            for number, (around, _) in enumerate(self.noise):
                result.append(number not in wrappers or around >= 0 and result[around])
            return [*result, False]  # -1: no noise around

        out = left_out()
        if not any(size and element.article >= 0 and not out[element.noise] for size, element in parts):
            sizes, inside = Counter(), Counter()
            for size, element in parts:
                sizes[element.article] += size
                inside[element.noise] += size
            del sizes[-1]
            if sizes.total():
                around = self.articles[max(sizes, key=sizes.__getitem__)]
                while around >= 0:
                    wrappers.add(around)
                    around = self.noise[around][0]
            else:
                for number in range(len(self.noise) - 1, -1, -1):
                    around, name = self.noise[number]
                    if name == "form" and 2 * inside[number] > sum(size for size, _ in parts):
                        wrappers.add(number)
                    inside[around] += inside[number]
            out = left_out()
        return out

    def _weigh(self, left_out: list[bool]) -> None:
        self.lines: list[str] = []
        self.weights: list[int] = []
        self.inside: list[bool] = []
        for block in self.blocks:
            kept = [(text, element) for text, element in block if not left_out[element.noise]]
            line = _line(text for text, _ in kept)
            if line or block:
                self.lines.append(line)
                self.weights.append(len(line) - len(_line(text for text, element in kept if element.is_link)))
                self.inside.append(bool(line) and any(element.article >= 0 for _, element in kept))


def _line(texts: Iterator[str]) -> str:
    return " ".join(html.unescape("".join(texts)).split())


def main_text(source: str, window: int = WINDOW, surge: int = SURGE) -> str:
    """The article of a page, one line per block."""
    page = Page(source)
    weights, inside = np.maximum(np.array(page.weights, np.int64), 0), np.array(page.inside, bool)
    if inside.any():
        # The page says where its article is, so each of its lines counts, links too.
        weights, surge = inside.astype(np.int64), 1
    if not weights.any():
        return ""
    ahead = np.convolve(weights, np.ones(window, np.int64))[window - 1 :]  # each line with the lines after it
    surge = max(1, min(surge, int(SURGE_SHARE * ahead.max())))
    kept, within = [], False
    for line, weight_ahead, is_inside in zip(page.lines, ahead.tolist(), inside.tolist()):
        within = weight_ahead >= surge if not within else weight_ahead > 0
        if within and line and (is_inside or not inside.any()):
            kept.append(line)
    return "\n".join(kept)


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Extract the article of every page.

    Returns ``id_col``, ``url_col`` and ``text`` for every row, repeated rows
    included. Character references are decoded, white space inside a block
    becomes one space, and blocks follow each other in page order, one per line.
    A null or empty page and one without readable text have an empty text; null
    ids and addresses stay null; other columns are left out. Damaged pages take
    time in proportion to their length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(source or "") for source in batch.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["key", "address", "text"])

    rows = pages.select(F.col(id_col).alias("key"), F.col(url_col).alias("address"), F.col(html_col).cast("string").alias("html"))
    schema = T.StructType([*rows.schema.fields[:2], T.StructField("text", T.StringType())])
    return rows.mapInArrow(run, schema).toDF(id_col, url_col, "text")
