"""Visible text of web pages, laid out as a text browser would show it.

The markup is read once, front to back, and becomes a tree, with the end tags that
HTML lets authors leave out.  Neither unclosed tags nor any number of open elements
make a page slow to read.
A walk over the tree emits all text a reader would see: blocks on lines of
their own, a blank line around paragraphs, marked and indented list items, and
table cells aligned in columns.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import text as tx
from candlewick.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style template noscript title iframe object canvas audio video datalist".split())
# Anything else, and any text, ends a head whose end tag was left out.
HEAD_ONLY = frozenset("html head base link meta noscript script style template title noframes".split())
UNDRAWN = frozenset("title desc defs metadata symbol clippath mask pattern marker".split())  # parts of an svg
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure".split())
BLOCKS = SPACED | frozenset(
    "html body div section article aside header footer nav main address form fieldset li dt dd tr caption "
    "figcaption details summary center hr option legend".split())
# A start tag ends these open elements, up to the nearest element that contains them.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "td": {"td", "th"},
        "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "tbody": {"td", "th", "tr", "thead", "tbody"},
        "tfoot": {"td", "th", "tr", "thead", "tbody"}, "body": {"head"}}
CONTAINERS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "option": {"select"}, "body": {"html"}}
MAX_DEPTH = 400  # of the tree, and as much again in drawings; what is deeper lies flat in the deepest element
# Their content is text up to their own end tag.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in
       ("script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp")}
MAX_CELL_PADDING = 40  # wider cells don't widen their column
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
_SPACES = re.compile(r"[ \t\n\r\f]+")
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
_GAP = re.compile(r"[\s/]*")
_ATTRIBUTE = re.compile(r"""(=?[^\s/>=]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")


class Node:
    """An element: its tag, attributes, and children (elements and strings)."""

    __slots__ = ("attributes", "children", "tag")

    def __init__(self, tag: str, attributes: dict[str, str | None]) -> None:
        self.tag, self.attributes, self.children = tag, attributes, []

    def is_visible(self) -> bool:
        a = self.attributes
        return not (self.tag in HIDDEN or "hidden" in a or (a.get("type") or "").lower() == "hidden"
                    or self.tag == "dialog" and "open" not in a or _INVISIBLE.search(a.get("style") or ""))


class TreeBuilder:
    """Builds the tree, closing elements whose end tags are implied."""

    def __init__(self) -> None:
        self.open = [Node("root", {})]
        self.places: dict[str, list[int]] = {}  # of the open elements, by tag
        self.depth = 0  # open elements that have a place in the tree

    def feed(self, html: str) -> None:
        """Read a whole page.  A last tag that never ends is text."""
        at = 0
        while (start := html.find("<", at)) >= 0:
            tag = _TAG.match(html, start)
            comment = html.startswith("<!--", start)
            if not (tag or comment or html.startswith(("<!", "<?", "</"), start)):
                self.text(html[at:start + 1])
                at = start + 1
                continue
            self.text(html[at:start])
            if comment:
                short = re.compile("-?>").match(html, start + 4)
                end = short.start() if short else html.find("-->", start + 4)
                at = html.index(">", end) + 1 if end >= 0 else len(html)
                continue
            end = html.find(">", start)
            attributes, slash = {}, False
            if tag and end >= 0:
                attributes, slash, end = self._attributes(html, tag.end())
            if end < 0:
                at = start
                break
            at = end + 1
            if tag and tag[1]:
                self.end(tag[2].lower())
            elif tag:
                name = tag[2].lower()
                self.start(name, attributes, slash)
                if name in RAW and not (slash and self.places.get("svg")):
                    close = RAW[name].search(html, at)
                    until = close.start() if close else len(html)
                    self.text(html[at:until], name in ("title", "textarea"))
                    at = until
        self.text(html[at:])

    @staticmethod
    def _attributes(html: str, at: int) -> tuple[dict[str, str | None], bool, int]:
        """A tag's attributes, whether a slash ends it, and where it ends (-1: nowhere)."""
        found: dict[str, str | None] = {}
        while True:
            gap = _GAP.match(html, at)
            at = gap.end()
            if at >= len(html):
                return found, False, -1
            if html[at] == ">":
                return found, gap[0].endswith("/"), at
            attribute = _ATTRIBUTE.match(html, at)
            value = attribute[2]
            if value and value[0] in "\"'" and len(value) > 1 and value[-1] == value[0]:
                value = value[1:-1]
            found.setdefault(attribute[1].lower(), value and unescape(value))
            at = attribute.end()

    def _nearest(self, tags: set[str]) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def _cut(self, place: int) -> None:
        """Close the element at a place and all in it."""
        for node in self.open[place:]:
            self.places[node.tag].pop()
        del self.open[place:]
        self.depth = min(self.depth, place - 1)

    def _close(self, tags: set[str], within: set[str]) -> None:
        """End the outermost of ``tags`` that is open inside the nearest of ``within``."""
        barrier = self._nearest(within)
        inside = [places[k] for places in map(self.places.get, tags)
                  if places and (k := bisect_right(places, barrier)) < len(places)]
        if inside:
            self._cut(min(inside))

    def start(self, tag: str, attributes: dict[str, str | None], slash: bool = False) -> None:
        if self.open[-1].tag == "head" and tag not in HEAD_ONLY:
            self._cut(len(self.open) - 1)
        if tag in ENDS:
            self._close(ENDS[tag], CONTAINERS.get(tag, {"table"}))
        elif tag in BLOCKS:
            self._close({"p"}, {"td", "th", "li", "table", "div", "button"})
            if tag != "html":
                self._close({"head"}, {"body"})
        node = Node(tag, attributes)
        self.open[-1].children.append(node)
        drawing = tag == "svg" or bool(self.places.get("svg"))
        if tag in VOID or slash and drawing:  # only in drawings does the slash end an element
            return
        if self.depth < MAX_DEPTH * (1 + drawing):
            self.depth += 1
        elif node.is_visible():  # its content follows it; that of a hidden element stays in it
            node = Node(tag, attributes)
            node.children = self.open[-1].children
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append(node)

    def end(self, tag: str) -> None:
        place = self._nearest({tag})
        if place and (tag == "table" or place > self._nearest({"table"})):
            self._cut(place)

    def text(self, data: str, references: bool = True) -> None:
        if self.open[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self._cut(len(self.open) - 1)
        if data:
            self.open[-1].children.append(unescape(data) if references else data)


class Layout:
    """Lines of text under construction."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.indent, self.marker, self.blank, self.listed = 0, "", False, 0

    def write(self, text: str) -> None:
        text = _SPACES.sub(" ", text)
        if not self.parts or self.parts[-1].endswith(" "):
            text = text.removeprefix(" ")
        if text:
            self.parts.append(text)

    def end_line(self, blank: bool = False) -> None:
        line = "".join(self.parts).rstrip(" ")
        self.parts = []
        if line:
            self.put(line)
        self.blank |= blank

    def put(self, line: str) -> None:
        if self.blank and self.lines:
            self.lines.append("")
        lead = " " * max(self.indent - 2 * bool(self.marker), 0) + self.marker
        self.lines.append(lead + line)
        self.blank, self.marker = False, ""

    def node(self, node: Node, counter: list[int] | None = None) -> None:
        tag = node.tag
        if not node.is_visible():
            return
        if tag == "br":
            line_was_empty = not self.parts
            self.end_line(blank=line_was_empty)
            return
        if tag == "svg":
            self.write(_labels(node))
            return
        block, spaced = tag in BLOCKS, tag in SPACED and not self.listed
        if block:
            self.end_line(spaced)
        if tag == "table":
            self.table(node)
        elif tag == "pre":
            for line in _plain(node).strip("\n").split("\n"):
                self.put(line.rstrip())
        else:
            step = {"li": 2, "dd": 2, "blockquote": 2}.get(tag, 0)
            self.indent += step
            if tag == "li":
                self.listed += 1
                if counter and counter[0]:
                    self.marker = f"{counter[0]}. "
                    counter[0] += 1
                else:
                    self.marker = "- "
            items = None
            if tag in ("ul", "ol"):
                start = node.attributes.get("start") or "1"
                items = [int(start) if start.isascii() and start.isdigit() else 1] if tag == "ol" else [0]
            for child in node.children:
                if isinstance(child, str):
                    self.write(child)
                else:
                    self.node(child, items if items and child.tag == "li" else None)
            if block:
                self.end_line()
            if tag == "li":
                self.marker = ""
                self.listed -= 1
            self.indent -= step
        if block:
            self.end_line(spaced)

    def table(self, table: Node) -> None:
        rows: list[list[str]] = []
        todo = [table]
        while todo:
            node = todo.pop()
            cells = [c for c in node.children if isinstance(c, Node) and c.tag in ("td", "th") and c.is_visible()]
            if cells:
                row = []
                for cell in cells:
                    span = cell.attributes.get("colspan") or "1"
                    inner = Layout()
                    for child in cell.children:
                        inner.write(child) if isinstance(child, str) else inner.node(child)
                    inner.end_line()
                    row.append(" ".join(filter(None, map(str.strip, inner.lines))))
                    row += [""] * (min(int(span), 100) - 1 if span.isascii() and span.isdigit() else 0)
                rows.append(row)
            rest = []
            for child in node.children:
                if isinstance(child, Node):
                    if child.tag not in ("td", "th") and child.is_visible():
                        rest.append(child)
                elif child.strip():
                    rows.append([_SPACES.sub(" ", child).strip()])
            if node.tag not in ("table", "thead", "tbody", "tfoot", "tr", "colgroup"):
                if not cells:
                    inner = Layout()
                    inner.node(node)
                    rows += [[line] for line in inner.lines if line]
                continue
            todo += reversed(rest)
        widths: dict[int, int] = {}
        for row in rows:
            for k, cell in enumerate(row):
                widths[k] = max(widths.get(k, 0), len(cell) if len(cell) <= MAX_CELL_PADDING else 0)
        for row in rows:
            line = "  ".join(cell.ljust(widths[k]) for k, cell in enumerate(row)).rstrip()
            if line:
                self.put(line)


def _plain(node: Node) -> str:
    if node.tag == "svg":
        return _labels(node)
    return "".join(c if isinstance(c, str) else "\n" if c.tag == "br" else _plain(c) if c.is_visible() else ""
                   for c in node.children)


def _labels(node: Node, in_label: bool = False) -> str:
    """The labels of a drawing, set apart by spaces; other text in it is not shown."""
    out = []
    for child in node.children:
        if isinstance(child, str):
            out.append(child if in_label else "")
        elif (child.tag in UNDRAWN or not child.is_visible() or child.attributes.get("display") == "none"
              or child.attributes.get("visibility") == "hidden"):
            continue
        elif child.tag == "foreignobject":  # a piece of page
            inner = Layout()
            inner.node(child)
            inner.end_line()
            out += [" ", " ".join(filter(None, map(str.strip, inner.lines))), " "]
        else:
            placed = child.tag == "text" or child.tag == "tspan" and {"x", "y", "dy"} & set(child.attributes)
            apart = " " if placed else ""
            out += [apart, _labels(child, in_label or child.tag == "text"), apart]
    return "".join(out)


def visible_text(html: str) -> str:
    """The text a reader of the page would see."""
    builder = TreeBuilder()
    builder.feed(html)
    layout = Layout()
    layout.node(builder.open[0])
    layout.end_line()
    return "\n".join(layout.lines)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tx.slices(batches, "html"):
        pages = batch.column("html").to_pylist()
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([p if p is None else visible_text(p) for p in pages], pa.string())],
            names=["id", "text"])


def extract_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """Visible text of every page: ``id_column`` and ``text``.

    A null page gives null, and a page without visible text an empty string.
    Plain text without markup comes back with its white space collapsed.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(html_column).alias("html"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_extract, f"id {id_type}, text string").withColumnRenamed("id", id_column)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Visible text of every row of the ``pages`` table."""
    return extract_text(read_table(spark, tables, "pages"))
