"""The main text of web pages, by scoring the page's tree.

Every paragraph earns points for its length and its commas and passes them to
its ancestors, a smaller part with each level; an element's points count less
the more of its text stands in links. The element with most points, or the
article around it, is the page's text, together with those of its siblings
that read like it. Parts that are never read as text, such as menus, forms and
adverts, are cut from the tree first.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.storage import table

# Attributes end at the first ">" outside quotes; what is never closed ends with the page.
MARKUP = re.compile(
    r"<!--(?:-?>|(?s:.*?)(?:--!?>|\Z))"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)"
    r"(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)"
)
ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*+=\s*+(?:\"([^\"]*)\"?|'([^']*)'?|(\S+)))?")

# Elements whose content is no markup; it ends with their own closing tag.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements within a line; those that are not listed break it.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
    "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# An opening tag closes the open elements beside it, up to the element that holds them.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}

NEVER_TEXT = {
    "head", "nav", "footer", "aside", "noscript", "template", "object", "canvas", "svg", "audio", "video", "button",
    "select", "datalist", "dialog", "menu",
} | RAW
NEVER_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert", "menu", "menubar"}
# First or last words of class names and ids of parts that are no article text.
SIDE_WORDS = {
    "ad", "ads", "adsense", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "login", "masthead", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pager", "pagination", "popup", "promo",
    "promotion", "recommended", "related", "replies", "reply", "respond", "share", "sharing", "sidebar", "signup",
    "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget", "widgets",
}
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPHS = {"p", "pre", "blockquote", "ul", "ol", "dl", "table", "figure"} | HEADINGS
# A sibling belongs to the text from this share of the best element's points.
SIBLING_SHARE = 0.2
# Elements nested deeper are taken as closed at once, and their text goes to the one around them.
DEEPEST = 500
# How many levels up a paragraph's points are passed.
LEVELS = 12


def _side_name(names: str) -> bool:
    for name in names.split():
        words = [w.lower() for w in NAME.findall(name)]
        if words and (words[0] in SIDE_WORDS or words[-1] in SIDE_WORDS) and not {"has", "with", "no", "without"} & set(words):
            return True
    return False


def _named_parts(attributes: str) -> tuple[bool, bool]:
    """Whether an element is hidden or of a role that is never text, and whether its names say that it is a side part."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(attributes):
        found.setdefault(name.lower(), "".join(values))
    style = found.get("style", "").replace(" ", "").lower()
    never = (
        "hidden" in found
        or found.get("aria-hidden", "").lower() == "true"
        or "display:none" in style
        or "visibility:hidden" in style
        or found.get("role", "").lower() in NEVER_ROLES
    )
    return never, _side_name(found.get("class", "") + " " + found.get("id", ""))


class Element:
    """An element of a page with its text and elements in order; ``start`` and ``end`` are its places in the page."""

    def __init__(self, tag: str, parent: Element | None, start: int):
        self.tag, self.parent, self.start, self.end = tag, parent, start, start
        self.depth = parent.depth + 1 if parent else 0
        # The element whose lines hold this one's text.
        self.block: Element = parent.block if parent and tag in INLINE else self
        self.in_link: bool = tag == "a" or bool(parent and parent.in_link)
        self.parts: list[Element | str] = []
        self.never = self.side = self.cut = False
        self.length = self.linked = 0
        self.points = 0.0

    def up(self) -> Iterator[Element]:
        """The element and all that hold it."""
        x = self
        while x:
            yield x
            x = x.parent

    def score(self) -> float:
        return self.points * (1 - self.linked / self.length) if self.length else 0.0


class PageReader:
    """Builds the tree of a page, closing elements as browsers do."""

    def __init__(self, page: str):
        self.at = self.root = Element("html", None, 0)
        # How many elements of each tag are open, so that a stray closing tag costs no search.
        self.open: dict[str, int] = {}
        read = 0
        while found := MARKUP.search(page, read):
            self.text(page[read : found.start()])
            read = found.end()
            tag = (found["tag"] or "").lower()
            if tag in RAW and not found["close"]:
                end = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(page, read)
                read = end.start() if end else len(page)
            elif tag and found["close"]:
                self.close(tag, read)
            elif tag == "br":
                self.text(" ")
            elif tag:
                self.start(tag, found["attributes"], found.start())
        self.text(page[read:])
        while self.at.parent:
            self.leave(len(page))
        self.root.end = len(page)

    def text(self, raw: str) -> None:
        if raw:
            self.at.parts.append(html.unescape(raw))

    def leave(self, place: int) -> None:
        self.open[self.at.tag] -= 1
        self.at.end = place
        self.at = self.at.parent

    def close(self, tag: str, place: int) -> None:
        if not self.open.get(tag):
            if tag == "p":
                self.at.parts.append(Element("p", self.at, place))
            return
        to = next(x for x in self.at.up() if x.tag == tag or tag in INLINE and x.tag not in INLINE)
        if to.tag == tag:
            while self.at is not to:
                self.leave(place)
            self.leave(place)

    def start(self, tag: str, attributes: str, place: int) -> None:
        if tag not in INLINE and self.open.get("p"):
            self.close("p", place)
        beside, holders = CLOSES.get(tag, ((), ()))
        if any(self.open.get(t) for t in beside):
            to = next((x for x in self.at.up() if x.tag in beside or x.tag in holders), None)
            if to and to.tag in beside:
                self.close(to.tag, place)
        child = Element(tag, self.at, place)
        self.at.parts.append(child)
        if tag not in ("html", "body", "main"):
            child.never, child.side = _named_parts(attributes) if "=" in attributes or "hidden" in attributes else (False, False)
            child.never |= tag in NEVER_TEXT
        if tag not in VOID and child.depth < DEEPEST:
            self.at = child
            self.open[tag] = self.open.get(tag, 0) + 1


def _in_order(root: Element) -> list[Element]:
    """The elements that aren't cut, each before those within it."""
    order, todo = [], [root]
    while todo:
        order.append(x := todo.pop())
        todo.extend(p for p in reversed(x.parts) if not isinstance(p, str) and not p.cut)
    return order


def _cut_side_parts(root: Element) -> None:
    """Cut what is never text and side parts, but none that holds the main element or the page's only title."""
    order = _in_order(root)
    titles = [x for x in order if x.tag == "h1"]
    main: set[Element] = set()
    for x in [x for x in order if x.tag == "main"] + titles[: len(titles) == 1]:
        main.update(x.up())
    for x in order:
        # A form around most of the page is no form to fill in.
        form = x.tag == "form" and 2 * (x.end - x.start) < root.end
        header = x.tag == "header" and not any(a.tag in ("article", "main") for a in x.up())
        x.cut = x.never or header or form or x.side and x not in main


def _give_points(order: list[Element]) -> None:
    """Measure texts and links, and pass every paragraph's points to the elements around it."""
    for x in reversed(order):
        own = sum(len(p) for p in x.parts if isinstance(p, str))
        x.length += own
        x.linked += own if x.in_link else 0
        if x.parent:
            x.parent.length += x.length
            x.parent.linked += x.linked
    for x in order:
        own = [p for p in x.parts if isinstance(p, str) and not p.isspace()]
        if not own or x.in_link or x.block.tag in HEADINGS:
            continue
        points = sum(p.count(",") + len(p) / 100 for p in own)
        for level, a in enumerate(x.block.up()):
            a.points += points / max(1, level)
            if level == LEVELS:
                break


def _text_elements(root: Element) -> list[Element]:
    """The best element, or the article around it, and the siblings that belong to the text."""
    order = _in_order(root)
    _give_points(order)
    best = max((x for x in order if x.tag not in INLINE), key=Element.score)
    whole = [x for x in best.up() if x.tag == "article"] or [x for x in best.up() if x.tag == "main"]
    if not best.score():
        # No paragraph at all: a title alone, or links.
        whole = [x for x in order if x.tag in ("article", "main")][:1] or [root]
    best = whole[-1] if whole else best
    if not best.parent:
        return [best]
    least = SIBLING_SHARE * best.score()
    chosen = []
    for x in best.parent.parts:
        if isinstance(x, str):
            continue
        alike = x.tag == best.tag if whole else x.tag in PARAGRAPHS or x.score() >= least
        if x is best or not x.cut and alike and (x.score() >= least or x.tag in PARAGRAPHS and 2 * x.linked <= x.length):
            chosen.append(x)
    return chosen


def main_text(page: str | None) -> str:
    """The blocks of the page's main text, one a line; empty for a page without text."""
    root = PageReader(page or "").root
    _cut_side_parts(root)
    blocks: list[list[str]] = [[]]
    todo: list[Element | str | None] = list(reversed(_text_elements(root)))
    while todo:
        x = todo.pop()
        if isinstance(x, str):
            blocks[-1].append(x)
        elif x is None:
            blocks.append([])
        elif not x.cut:
            if x.tag not in INLINE:
                blocks.append([])
                todo.append(None)
            todo.extend(reversed(x.parts))
    lines = (" ".join("".join(b).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(page) for page in batch.column("html").to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, the main text and its number of code points, for every row of ``pages``.

    A null page has an empty text. White space within a block becomes one
    space, and blocks are joined by line breaks in page order. Repeated rows
    are read one by one, and other columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    found = rows.mapInArrow(_extracted, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def main_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    return main_texts(table(spark, folder, "pages"))
