"""Extract the main text of web pages by scoring the page's tree.

Paragraphs earn points for their length and commas, less the share of their
text that is links, and pass them to the elements around them. The element with
the most points holds the article. Its siblings are kept if they have a fair
share of its points, as articles are often split over several elements. Parts
that are never article text (menus, forms, adverts and so on) are left out by
their tags, roles and class names before anything is scored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkcast.llm.text import slices
from parkcast.session import table_path

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end the line of text before and after them.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose text is never part of an article.
SKIPPED = frozenset("aside button dialog footer form head iframe nav noscript object script select style svg template textarea title".split())
SKIPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words in class names and ids of elements that are left out.
SKIPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|modal|nav|navbar|navigation"
    r"|newsletter|notice|pagination|popup|promo|related|replies|respond|share|sharing|sidebar|social|sponsor(?:ed)?|subscribe|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: A new element of the key ends an open one of these.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Share of the best element's points from which a sibling is kept, and least length of a scored paragraph.
SIBLING_SHARE, SCORED_CHARS = 0.2, 25


class _Node:
    __slots__ = ("tag", "parent", "skipped", "points")

    def __init__(self, tag: str, parent: _Node | None, skipped: bool):
        self.tag, self.parent, self.skipped, self.points = tag, parent, skipped, 0.0


class _Page(HTMLParser):
    """Reads a page into lines of text, each with the element that holds it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.here = _Node("", None, False)
        self.lines: list[tuple[_Node, str, int]] = []
        self.pieces: list[str] = []
        self.links = self.linked = 0

    def end_line(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text:
                holder = self.here
                while holder.parent and holder.tag not in BLOCKS:
                    holder = holder.parent
                self.lines.append((holder, text, self.linked))
            self.pieces, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.pieces.append(" ")
            if tag in BLOCKS:
                self.end_line()
            return
        if tag in BLOCKS:
            self.end_line()
            self.leave("p")
            for other in CLOSES.get(tag, ()):
                self.leave(other)
        named = dict(attrs)
        names = f"{named.get('class') or ''} {named.get('id') or ''}"
        skipped = (
            self.here.skipped
            or tag in SKIPPED
            or (tag == "header" and not self.inside("article", "main"))
            or "hidden" in named
            or (named.get("role") or "").lower() in SKIPPED_ROLES
            or (tag not in ("html", "body", "article", "main") and SKIPPED_NAMES.search(names) is not None)
        )
        self.here = _Node(tag, self.here, skipped)
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.leave(tag)

    def inside(self, *tags: str) -> bool:
        node = self.here
        while node and node.tag not in tags:
            node = node.parent
        return node is not None

    def leave(self, tag: str) -> None:
        """Leave the innermost open ``tag``; an inline one or a paragraph only within the same block."""
        node = self.here
        while node.parent and node.tag != tag:
            if node.tag in BLOCKS and (tag not in BLOCKS or tag in ("p", "li", "dt", "dd", "tr", "td", "th")):
                return
            node = node.parent
        if node.parent:
            while self.here is not node:
                self.links -= self.here.tag == "a"
                self.here = self.here.parent
            self.links -= node.tag == "a"
            self.here = node.parent

    def handle_data(self, data: str) -> None:
        if not self.here.skipped:
            self.pieces.append(data)
            if self.links:
                self.linked += len(data)


def _ancestors(node: _Node) -> Iterator[_Node]:
    while node:
        yield node
        node = node.parent


def main_text(html: str) -> str:
    """The article of one page, one line for each block; empty if the page has no text."""
    page = _Page()
    page.feed(html)
    page.close()
    page.end_line()
    best = page.root
    for holder, text, linked in page.lines:
        if len(text) >= SCORED_CHARS:
            points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(1, linked / len(text)))
            around = holder.parent if holder.parent and holder.tag in ("p", "pre", "blockquote", "li", "td") else holder
            for share, node in zip((1, 1 / 2, 1 / 4, 1 / 8), _ancestors(around)):
                node.points += points * share
                if node.points > best.points:
                    best = node
    # An element that is marked as the article is taken whole.
    best = next((x for x in _ancestors(best) if x.tag in ("article", "main")), best)
    kept = lambda node: node is best or (node.parent is best.parent and node.points >= SIBLING_SHARE * best.points > 0)
    return "\n".join(text for holder, text, _ in page.lines if any(map(kept, _ancestors(holder))))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, to each page.

    A null or empty page and one without text give an empty string. All of the
    page is read, broken markup as browsers read it, and no text of the article
    is dropped or cut.
    """
    pages = pages.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = pa.array([main_text(x) if x else "" for x in part["html"].to_pylist()], pa.string())
                yield pa.record_batch([*part.columns, texts], [*part.schema.names, "text"])

    return pages.mapInArrow(run, T.StructType(list(pages.schema)).add("text", "string"))


def page_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its number of characters."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
