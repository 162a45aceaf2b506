"""Extract the main text of web pages with boosted trees over their elements.

Each element has features: how much text its subtree holds and how much of that is
links, what its tag and attribute words say, its depth and its siblings. Trees learn
from elements whose role the page's own markup gives away, and score all others. Decoding goes
from the root down: an element adds its score to part of its parent's, and a
rejected element takes everything below it along, so no text is kept inside a rejected part.
Text that stands directly in the body, or outside any element, is scored too: each run of it, with
the inline elements in it, counts as a paragraph.

A null or empty page, or one without any main text, gives an empty string.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from marketframe.llm.boosted_trees import BoostedTrees
from marketframe.llm.tables import read

#: Pages learned from, picked by hash, and elements taken of each at most.
LEARNED_PAGES, ELEMENTS_PER_PAGE = 400, 200
#: How much of its parent's score an element starts with.
INHERITED = 0.6

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    # what holds no text of the page is skipped with all that is in it; drawings may close themselves or be left open
    r"|<(?P<raw>script|style|textarea|title|iframe)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<svg(?:\s[^>]*)?/>|<(?P<other>template|noscript|select|svg)(?=[\s/>])[^>]*>.*?</(?P=other)\s*>"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:[^'\">]|\"[^\"]*\"|'[^']*')*+)>",
    re.S | re.I,
)
_ATTRIBUTE_WORDS = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold both kinds of text and decide nothing, and the element made for a run of text directly in them.
HOLDERS, RUN = {"#page", "html", "body"}, "#run"
#: What an opening tag closes if it is still open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that implied closing doesn't leave.
BOUNDS = {"html", "body", "table", "ul", "ol", "dl", "div", "section", "article", "main", "nav", "aside", "header", "footer", "form", "blockquote"}

MAIN_TAGS = {"article", "main"}
SIDE_TAGS = {"nav", "aside", "header", "footer", "form", "button", "menu", "dialog"}
MAIN_WORDS = {"article", "content", "entry", "main", "post", "story", "body", "text", "articlebody"}
SIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner", "nav", "navigation", "menu", "breadcrumb", "header", "footer",
    "sidebar", "aside", "widget", "related", "share", "social", "comment", "comments", "reply", "disqus", "notice", "cookie", "consent",
    "alert", "newsletter", "subscribe", "signup", "login", "form", "search", "popup", "modal", "complementary", "contentinfo",
}


class Page:
    """A page's elements in document order, and its text pieces by element and block."""

    def __init__(self, html: str):
        self.tags, self.parents, self.words = ["#page"], [-1], [frozenset()]
        self.pieces: list[tuple[int, int, str]] = []
        stack, block, at = [0], 0, 0
        for m in _TOKEN.finditer(html):
            if m.start() > at:
                self._text(stack, block, html[at : m.start()])
            at = m.end()
            if not (tag := m["tag"]):
                continue
            tag = tag.lower()
            if tag not in INLINE:
                block += 1
                if self.tags[stack[-1]] == RUN:
                    stack.pop()
            if m["end"]:
                for depth in range(len(stack) - 1, 0, -1):
                    if self.tags[stack[depth]] == tag:
                        del stack[depth:]
                        break
                    if self.tags[stack[depth]] in BOUNDS and tag not in BOUNDS:
                        break
                continue
            if tag == "br":
                self.pieces.append((stack[-1], block, " "))
            if tag in EMPTY:
                continue
            closes = CLOSES.get(tag, {"p"} if tag not in INLINE else ())
            for depth in range(len(stack) - 1, 0, -1) if closes else ():
                if self.tags[stack[depth]] in closes:
                    del stack[depth:]
                    break
                if self.tags[stack[depth]] in BOUNDS:
                    break
            if tag in INLINE and self.tags[stack[-1]] in HOLDERS:
                self._open(stack, RUN)
            given = " ".join(_ATTRIBUTE_WORDS.findall(m["attributes"])) if "=" in m["attributes"] else ""
            self._open(stack, tag, frozenset(re.findall(r"[a-z]+", given.lower())) if given else frozenset())
        self._text(stack, block, html[at:])

    def _open(self, stack: list[int], tag: str, words: frozenset[str] = frozenset()) -> None:
        self.tags.append(tag)
        self.parents.append(stack[-1])
        self.words.append(words)
        stack.append(len(self.tags) - 1)

    def _text(self, stack: list[int], block: int, text: str) -> None:
        if text:
            if self.tags[stack[-1]] in HOLDERS and not text.isspace():
                self._open(stack, RUN)
            self.pieces.append((stack[-1], block, unescape(text) if "&" in text else text))

    def features(self) -> np.ndarray:
        """One row per element."""
        n = len(self.tags)
        text, links, stops, below = np.zeros(n), np.zeros(n), np.zeros(n), np.ones(n)
        in_link, depth = [False] * n, np.zeros(n)
        siblings: dict[tuple[int, str], int] = {}
        for e in range(1, n):
            up = self.parents[e]
            in_link[e] = in_link[up] or self.tags[e] == "a"
            depth[e] = depth[up] + 1
            siblings[up, self.tags[e]] = siblings.get((up, self.tags[e]), 0) + 1
        for e, _, piece in self.pieces:
            size = len(piece.strip())
            text[e] += size
            links[e] += size * in_link[e]
            stops[e] += piece.count(".") + piece.count(",")
        for e in range(n - 1, 0, -1):
            up = self.parents[e]
            text[up] += text[e]
            links[up] += links[e]
            stops[up] += stops[e]
            below[up] += below[e]
        alike = np.array([1.0] + [siblings[self.parents[e], self.tags[e]] for e in range(1, n)])
        tag = np.array(
            [
                (t in MAIN_TAGS, t in SIDE_TAGS, t in ("p", RUN), t[0] == "h" and t[1:].isdigit(), t in ("ul", "ol", "li"), t in INLINE, t == "table",
                 len(w & MAIN_WORDS), len(w & SIDE_WORDS))
                for t, w in zip(self.tags, self.words)
            ],
            float,
        )
        size = np.maximum(text, 1)
        return np.column_stack([tag, depth, alike, np.log1p(text), links / size, stops / size, below / size, text / max(text[0], 1)])

    def roles(self) -> list[bool | None]:
        """Whether the markup places each element in the main text; None where it doesn't say."""
        out: list[bool | None] = [None] * len(self.tags)
        for e in range(1, len(self.tags)):
            out[e] = out[self.parents[e]]
            if self.tags[e] in SIDE_TAGS or self.words[e] & SIDE_WORDS and not self.words[e] & MAIN_WORDS:
                out[e] = False
            elif out[e] is None and self.tags[e] in MAIN_TAGS:
                out[e] = True
        return out

    def main_text(self, scores: np.ndarray) -> str:
        """The text of all elements that decoding keeps, one line per block."""
        total = np.zeros(len(self.tags))
        keep = [True] * len(self.tags)
        for e in range(1, len(self.tags)):
            up = self.parents[e]
            total[e] = 0 if self.tags[e] in HOLDERS else INHERITED * total[up] + scores[e]
            keep[e] = keep[up] and total[e] >= 0
        keep[0] = False
        blocks: dict[int, list[str]] = {}
        for e, block, piece in self.pieces:
            if keep[e] and self.tags[e] not in HOLDERS | {"head"}:
                blocks.setdefault(block, []).append(piece)
        lines = (" ".join("".join(b).split()) for b in blocks.values())
        return "\n".join(line for line in lines if line)


@arrow_udf(T.ArrayType(T.ArrayType(T.DoubleType())))
def _labelled_elements(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Features, then the role (0 or 1), of each page's elements whose role is known, spread over the page."""
    for batch in batches:
        out = []
        for html in batch:
            page = Page(html.as_py() or "")
            known = [(e, role) for e, role in enumerate(page.roles()) if role is not None]
            known = known[:: -(-len(known) // ELEMENTS_PER_PAGE) or 1]
            features = page.features()
            out.append([[*features[e].tolist(), float(role)] for e, role in known])
        yield pa.array(out, pa.list_(pa.list_(pa.float64())))


def train(pages: DataFrame, learned: int = LEARNED_PAGES) -> BoostedTrees:
    """Learn from the elements of at most ``learned`` of the ``pages`` (page_id, html) whose markup tells their role."""
    picked = pages.select("page_id").where("page_id is not null").orderBy(F.xxhash64("page_id"), "page_id").limit(learned).distinct()
    rows = (
        pages.join(F.broadcast(picked), "page_id")
        .select("page_id", _labelled_elements("html").alias("e"))
        .select("page_id", F.explode("e").alias("e"))
        .toArrow()
    )
    table = np.array(rows["e"].to_pylist() or [[0.0] * (len(Page("").features()[0]) + 1)])
    order = np.lexsort(table.T)
    return BoostedTrees().fit(table[order, :-1], table[order, -1])


def text_column(model: BoostedTrees):
    """A column function: html -> main text."""

    @arrow_udf(T.StringType())
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for start in range(0, len(batch), 64):
                pages = [Page(h.as_py() or "") for h in batch.slice(start, 64)]
                features = [p.features() for p in pages]
                scores = np.split(model.scores(np.concatenate(features)), np.cumsum([len(f) for f in features])[:-1])
                out += [p.main_text(s) for p, s in zip(pages, scores)]
            yield pa.array(out, pa.string())

    return extract


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read(spark, data_dir, "pages")
    return pages.select("page_id", "url", text_column(train(pages))("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
