"""Render web pages as plain text the way a reader sees them.

Markup is read into a tree with the tags that HTML leaves out (closing a
paragraph at the next block, a cell at the next cell, and so on), and elements
that a browser does not show are left out. The rest is laid out: blocks stand
on lines of their own, paragraphs and headings have an empty line around them,
list items carry a bullet or their number and are indented by depth, cells of
a table are padded so that columns line up, and preformatted text keeps its
spacing. All visible text is kept, navigation and footers too.

Pages are independent of each other, so the job is one pass without a shuffle.
Null and empty pages give an empty text. Broken markup is read as far as it
goes. Repeated rows give equal texts; the other columns are kept.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = set("head script style template noscript iframe object svg math canvas audio video datalist select title meta link".split())
#: Elements that may stand in a head; any other one, or text, ends it.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = set(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table ul".split()
)
#: Blocks with an empty line before and after them.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
#: tag: (open elements that it ends, elements beyond which it does not look)
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "thead": ({"caption", "colgroup"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tr", "td", "th"}, {"table"}),
    "body": ({"head"}, {"html"}),
}
#: Elements that scope an open paragraph: a block inside them does not end a paragraph outside.
SCOPES = {"td", "th", "table", "button", "caption", "object"}
INVISIBLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.I)
#: Attribute with an element's number: of a list's first item, of an item, or of the columns that a cell spans.
NUMBERS = {"ol": "start", "li": "value", "td": "colspan", "th": "colspan"}
#: Columns that a cell can span, and width up to which the cells of a column are padded; longer ones stick out.
MOST_SPANNED, WIDEST = 1000, 60
UNENDED = re.compile(r"<[a-zA-Z/!?]")
SPACES = re.compile(r"[ \t\n\r\f]+")
#: Depth beyond which the content of visible elements stands beside them, not in them.
DEEPEST = 200


class Node:
    __slots__ = ("tag", "children", "hidden", "number")

    def __init__(self, tag: str, hidden: bool = False, number: int | None = None):
        self.tag, self.hidden, self.number = tag, hidden, number
        self.children: list[Node | str] = []


class TreeBuilder(HTMLParser):
    """Elements and texts as a tree; ends that the markup leaves out are filled in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        self.tags = ["html"]  # of the open elements
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where each tag is open, the root aside

    def _last(self, tags: set[str]) -> int:
        """Place of the innermost open element of ``tags``, 0 if there is none."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def _close(self, place: int) -> None:
        """End the open element at ``place`` and all within it."""
        while len(self.open) > place:
            node, tag = self.open.pop(), self.tags.pop()
            self.places[tag].pop()
            if len(self.open) >= DEEPEST and not node.hidden:
                self._part(tag)

    def _part(self, tag: str) -> None:
        """Keep what stands before and after the edge of a too deep element apart."""
        if tag in BLOCK or tag == "tr":
            self.open[-1].children.append(Node("div"))
        elif tag in {"td", "th"}:
            self.open[-1].children.append(" ")

    def _end(self, tags: set[str], limits: set[str]) -> None:
        """End the outermost open element of ``tags`` that is not beyond one of ``limits``."""
        floor = self._last(limits)
        inside = [places[i] for t in tags if (places := self.places[t]) and (i := bisect_right(places, floor)) < len(places)]
        if inside:
            self._close(min(inside))

    def _end_head(self) -> None:
        if self.tags[-1] == "head":
            self._close(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in IMPLIED_ENDS:
            self._end(*IMPLIED_ENDS[tag])
        if tag in BLOCK:
            self._end({"p"}, SCOPES)
        if tag not in IN_HEAD:
            self._end_head()
        values = dict(attrs) if attrs else {}
        hidden = tag in HIDDEN or "hidden" in values or bool(INVISIBLE.search(values.get("style") or ""))
        number = values.get(NUMBERS.get(tag, "")) or ""
        node = Node(tag, hidden, int(number) if number.isascii() and number.isdigit() and len(number) < 10 else None)
        self.open[-1].children.append(node)
        if tag == "img" and not hidden and values.get("alt"):
            node.children.append(values["alt"])
        if tag in VOID:
            return
        if len(self.open) >= DEEPEST and not hidden:
            self._part(tag)
            node = Node(tag)
            node.children = self.open[-1].children
        self.places[tag].append(len(self.open))
        self.open.append(node)
        self.tags.append(tag)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash does not close an HTML element

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.open[-1].children.append(Node("br"))
        limits = {"table"} if tag not in {"table", "body", "html"} else set()
        place = self._last({tag})
        if place > self._last(limits):
            self._close(place)

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\r\f"):
            self._end_head()
        self.open[-1].children.append(data)


class Layout:
    """Lines of text that grow block by block."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False  # an empty line is due before the next text

    def text(self, data: str, keep: bool) -> None:
        if keep:
            first, *more = data.split("\n")
            self._add(first)
            for part in more:
                self.lines.append("".join(self.line))
                self.line = [part]
            return
        data = SPACES.sub(" ", data)
        if data[:1] == " " and (not self.line or self.line[-1][-1:] in ("", " ")):
            data = data[1:]
        self._add(data)

    def _add(self, data: str) -> None:
        if data:
            if self.gap and self.lines and self.lines[-1]:
                self.lines.append("")
            self.gap = False
            self.line.append(data)

    def end_line(self, spaced: bool = False) -> None:
        line = "".join(self.line).rstrip(" ")
        if line:
            self.lines.append(line)
        self.line = []
        self.gap |= spaced

    def result(self) -> list[str]:
        self.end_line()
        return self.lines


def _width(text: str) -> int:
    """Columns that a text takes in a fixed-width font."""
    return len(text) if text.isascii() else sum((unicodedata.east_asian_width(c) in "WF") + (not unicodedata.combining(c)) for c in text)


def _cells(node: Node) -> Iterator[Node]:
    """Visible rows of a table, not those of tables within it."""
    for child in node.children:
        if isinstance(child, Node) and not child.hidden:
            if child.tag == "tr":
                yield child
            elif child.tag in {"thead", "tbody", "tfoot"}:
                yield from _cells(child)


def _table(node: Node, layout: Layout) -> None:
    """Rows with their cells side by side; everything else in the table stands before them."""
    rows = []
    for row in _cells(node):
        cells = [c for c in row.children if isinstance(c, Node) and c.tag in {"td", "th"} and not c.hidden]
        loose = Node("div")
        loose.children = [c for c in row.children if not (isinstance(c, Node) and c.tag in {"td", "th"})]
        _block(loose, layout)
        if cells:
            rows.append([(_lines(c), min(max(c.number or 1, 1), MOST_SPANNED)) for c in cells])
    rest = Node("div")
    rest.children = [c for c in node.children if not (isinstance(c, Node) and c.tag in {"tr", "thead", "tbody", "tfoot"})]
    _block(rest, layout)
    widths: list[int] = []
    for row in rows:
        at = 0
        for cell, span in row:
            widths += [0] * (at + span - len(widths))
            if span == 1:
                widths[at] = max([widths[at], *(w for w in map(_width, cell) if w <= WIDEST)])
            at += span
    for row in rows:
        at, columns = 0, []
        for cell, span in row:
            columns.append((cell, sum(widths[at : at + span]) + 2 * (span - 1)))
            at += span
        for k in range(max(len(cell) for cell, _ in row)):
            parts = [(cell[k] if k < len(cell) else "", width) for cell, width in columns]
            layout._add("  ".join(p + " " * (w - _width(p)) for p, w in parts).rstrip())
            layout.end_line()


def _lines(node: Node) -> list[str]:
    inner = Layout()
    for child in node.children:
        _render(child, inner, False)
    return inner.result()


def _block(node: Node, layout: Layout) -> None:
    layout.end_line()
    for child in node.children:
        _render(child, layout, False)
    layout.end_line()


def _items(node: Node, layout: Layout) -> None:
    """List items, the lines after the first one indented below it."""
    number = 1 if node.number is None else node.number
    for child in node.children:
        if not (isinstance(child, Node) and child.tag == "li"):
            _render(child, layout, False)
            continue
        if child.hidden:
            continue
        layout.end_line()
        number = number if child.number is None else child.number
        mark = f"{number}. " if node.tag == "ol" else "- "
        number += 1
        for i, line in enumerate(_lines(child)):
            layout._add((mark if not i else " " * len(mark)) + line if line else " ")
            layout.end_line()


def _render(node: Node | str, layout: Layout, keep: bool) -> None:
    if isinstance(node, str):
        layout.text(node, keep)
        return
    if node.hidden:
        return
    tag = node.tag
    if tag == "br":
        layout.end_line()
        return
    if tag in BLOCK:
        layout.end_line(tag in SPACED)
    if tag == "table":
        _table(node, layout)
    elif tag in {"ul", "ol", "menu"}:
        _items(node, layout)
    else:
        for child in node.children:
            _render(child, layout, keep or tag in {"pre", "textarea"})
    if tag in BLOCK:
        layout.end_line(tag in SPACED)


def page_text(html: str | None) -> str:
    """The visible text of a page."""
    if not html:
        return ""
    builder = TreeBuilder()
    # a tag that begins after the last ">" never ends, and browsers drop it with all that follows
    whole = html.rfind(">") + 1
    begun = UNENDED.search(html, whole)
    builder.feed(html[: begun.start()] if begun else html)
    builder.close()
    layout = Layout()
    _render(builder.root, layout, False)
    return "\n".join(layout.result()).strip("\n")


def extract_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the visible text as column ``out`` in place of ``html``; a column of that name is replaced."""
    others = [c for c in pages.columns if c not in (html, out)]
    names = [f"c{i}" for i in range(len(others))]
    plain = pages.select(*(F.col(f"`{c}`").alias(n) for c, n in zip(others, names, strict=True)), F.col(html).cast("string").alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([page_text(h.as_py()) for h in batch.column(len(names))], pa.string())
            yield pa.record_batch([*batch.columns[:-1], texts], [*names, "text"])

    fields = ", ".join([f"{n} {t}" for n, t in plain.dtypes[:-1]] + ["text string"])
    return plain.mapInArrow(run, fields).toDF(*others, out)
