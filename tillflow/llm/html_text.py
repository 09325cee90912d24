"""Main text of web pages by tag-path ratios.

A page is read as blocks of text, each with its path of tags from the root. Blocks that share a
path usually play the same role, so text length and punctuation are averaged over each path.
Both ratios are smoothed along the page, multiplied and cut at a threshold (after Wu et al.,
"Web News Extraction via Path Ratios"). The element that holds the chosen blocks is the
article, and all its blocks are kept, so that short paragraphs and the heading stay.

Names of elements and classes remove menus, adverts, comments and the like. They don't overrule the
ratios: an element with such a name that holds the heading and most of the text is the page's frame.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.
RAW = {"script", "style", "noscript", "template", "title", "textarea", "svg", "iframe", "object", "annotation", "annotation-xml"}
#: Elements that never hold the article.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
    "q", "rb", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
    # Formulas
    "math", "merror", "mfrac", "mi", "mmultiscripts", "mn", "mo", "mover", "mpadded", "mphantom", "mroot", "mrow", "ms", "msqrt", "mstyle", "msub", "msubsup",
    "msup", "mtable", "mtd", "mtext", "mtr", "munder", "munderover", "semantics",
}
#: Elements that a new element of the same name ends, and those that any new block ends.
ITEMS = {"li", "td", "th", "tr", "dt", "dd", "option"}
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
#: Words in a class, id or role that mark what readers wrote.
COMMENT_WORDS = re.compile(r"(?:^|[\s_-])(?:comments?|replies|disqus|discussion|respond)(?:$|[\s_-])", re.IGNORECASE)
#: Words that mark menus, adverts, notices and the like.
SIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|subscri\w*|signup|login"
    r"|nav\w*|menu|breadcrumbs?|sidebar|side|aside|footer|header|masthead|toolbar|pagination|pager|share|sharing"
    r"|social|related|recommend\w*|widget|contentinfo|complementary|navigation|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Names that hold such a word but mark content: an article's own header, and layouts such as "has-sidebar".
NOT_SIDE = re.compile(r"\b(?:(?:article|post|entry|story|page|content|main)[_-]+header\b|(?:has|with|no|without)[_-]+[\w-]+)", re.IGNORECASE)
ATTRIBUTES = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^'">])*+[^>]*+)>|[^<]++|<""", re.DOTALL)
PUNCTUATION = re.compile(r"[^\w\s]")
#: An element with more than this share of the page's text, weighted by path, may be its frame.
FRAME = 0.6


#: An element is content, or no content unless it frames the page, or never content.
CONTENT, SIDE, NEVER = range(3)


@dataclass(slots=True, eq=False)
class Element:
    """An element of the page. ``path`` numbers its tags from the root; equal paths have equal numbers."""

    name: str
    path: int
    parent: Element | None
    kind: int = CONTENT
    in_article: bool = False
    dropped: bool = False
    heading: bool = False
    held: float = 0.0


@dataclass(slots=True, eq=False)
class Block:
    element: Element
    parts: list[tuple[Element, str]] = field(default_factory=list)
    text: str = ""

    def read(self) -> str:
        """The text without dropped elements."""
        return " ".join(html.unescape("".join(part for element, part in self.parts if not element.dropped)).split())


def _kind(name: str, attributes: str, in_article: bool) -> int:
    if name in ASIDE or name == "header" and not in_article:
        return SIDE if name == "form" else NEVER
    found = CONTENT
    for key, *values in ATTRIBUTES.findall(attributes) if attributes.strip() else ():
        key, value = key.lower(), "".join(values)
        if key in ("class", "id", "role") and name not in ("html", "body", "article", "main"):
            own = NOT_SIDE.sub("", value)
            if COMMENT_WORDS.search(own):
                return NEVER
            if SIDE_WORDS.search(own):
                found = SIDE
        if key == "hidden" or key == "aria-hidden" and value == "true" or key == "style" and re.search(r"display\s*:\s*none", value):
            return NEVER
    return found


def _parse(page: str) -> tuple[list[Element], list[Block]]:
    """All elements, parents first, and all blocks in page order."""
    top = Element("", 0, None)
    now, elements, blocks, at = top, [top], [Block(top)], 0
    paths: dict[tuple[int, str], int] = {}
    still_open: Counter[str] = Counter()
    # No tag ends after the last ">"; a tag that was cut off there is dropped.
    last = page.rfind(">") + 1
    page = page[:last] + re.sub(r"<[a-zA-Z/!].*", "", page[last:], count=1, flags=re.DOTALL)
    while token := TOKEN.match(page, at):
        at = token.end()
        closing, name, attributes = token.groups()
        if name is None:
            if not token[0].startswith("<") or token[0] == "<":
                blocks[-1].parts.append((now, token[0]))
            continue
        name = name.lower()
        if name in RAW and not closing:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name in VOID:
            if name in ("br", "hr"):
                blocks[-1].parts.append((now, " "))
            continue
        if closing:
            if not still_open[name]:
                continue
            there = now
            while there.name != name and not (name in INLINE and there.name not in INLINE):
                there = there.parent
            if there.name != name:
                continue
            while now is not there.parent:
                still_open[now.name] -= 1
                now = now.parent
        else:
            kind = _kind(name, attributes, now.in_article)
            if name in INLINE and kind == CONTENT:
                continue
            if name not in INLINE and now.name in PARAGRAPHS or name == now.name and name in ITEMS:
                still_open[now.name] -= 1
                now = now.parent
            path = paths.setdefault((now.path, name), len(paths) + 1)
            now = Element(name, path, now, kind, now.in_article or name in ("article", "main"))
            still_open[name] += 1
            elements.append(now)
        if name not in INLINE:
            blocks.append(Block(now))
    return elements, blocks


def _find_headings(elements: list[Element]) -> None:
    """Set whether each element holds a main heading."""
    for e in elements:
        e.heading = e.name == "h1" and not e.dropped
    for e in reversed(elements[1:]):
        e.parent.heading |= e.heading


def _sum_up(elements: list[Element], blocks: list[Block], weights: np.ndarray) -> None:
    """Set the weight of all blocks in each element."""
    for e in elements:
        e.held = 0.0
    for b, weight in zip(blocks, weights.tolist(), strict=True):
        b.element.held += weight
    for e in reversed(elements[1:]):
        e.parent.held += e.held


def _readable(blocks: list[Block]) -> list[Block]:
    for b in blocks:
        b.text = b.read()
    return [b for b in blocks if b.text]


def blocks_of(page: str) -> tuple[list[Element], list[Block]]:
    """The page's elements, and its blocks that have text, in order, without elements that are no content."""
    elements, blocks = _parse(page)
    _find_headings(elements)
    if any(e.kind == SIDE and e.heading for e in elements):
        for e in elements[1:]:
            e.dropped = e.parent.dropped or e.kind == NEVER
        whole = _readable(blocks)
        _sum_up(elements, whole, path_scores(whole))
        for e in elements:
            if e.kind == SIDE and e.heading and e.held > FRAME * elements[0].held:
                e.kind = CONTENT
    for e in elements[1:]:
        e.dropped = e.parent.dropped or e.kind != CONTENT
    _find_headings(elements)
    return elements, _readable(blocks)


def _smooth(values: np.ndarray) -> np.ndarray:
    """Gaussian smoothing over two neighbours on each side."""
    kernel = np.exp(-np.arange(-2, 3) ** 2 / 2.0)
    return np.convolve(np.pad(values, 2, mode="edge"), kernel / kernel.sum(), mode="valid")


def path_scores(blocks: list[Block]) -> np.ndarray:
    """Each block's score: the text length and the punctuation of its path, smoothed along the page and multiplied."""
    if not blocks:
        return np.zeros(0)
    length = np.array([len(b.text) for b in blocks], dtype=float)
    signs = np.array([len(PUNCTUATION.findall(b.text)) for b in blocks], dtype=float)
    _, path, members = np.unique([b.element.path for b in blocks], return_inverse=True, return_counts=True)
    text_ratio = np.bincount(path, length) / members
    sign_ratio = np.bincount(path, signs) / members + 1
    return _smooth(text_ratio[path]) * _smooth(sign_ratio[path])


def content_blocks(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """The blocks of the article."""
    if not blocks:
        return []
    score = path_scores(blocks)
    chosen = score >= min(score.std(), score.max())
    weights = np.where(chosen, [len(b.text) for b in blocks], 0.0)
    _sum_up(elements, blocks, weights)
    # The lowest element with nearly all chosen text; from there up to the article's own
    # element, or to the one that holds the heading too.
    article = blocks[int(weights.argmax())].element
    while article.parent is not None and article.held < 0.9 * weights.sum():
        article = article.parent
    above = article
    while above is not None and above.name not in ("article", "main"):
        above = above.parent
    if above is None and not article.heading:
        above = article
        while above.parent is not None and not above.heading:
            above = above.parent
        above = above if above.heading and above.name not in ("", "html", "body") else None
    article = above or article
    inside = {article}
    for e in elements:
        if e.parent in inside:
            inside.add(e)
    return [b for b in blocks if b.element in inside]


def main_text(page: str) -> str:
    """The article of a page: blocks in page order, joined by an empty line."""
    return "\n\n".join(b.text for b in content_blocks(*blocks_of(page)))


def with_main_text(pages: DataFrame, html_col: str = "html", into: str = "text") -> DataFrame:
    """The rows with the main text of each whole page.

    Null, empty and text-free pages get an empty text. Markup that was never closed is
    closed at the end. All other columns stay; an earlier column named ``into`` is replaced.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text).astype(object)

    return pages.withColumn(into, extract(F.coalesce(F.col(html_col), F.lit(""))))
