"""Visible text of HTML pages, laid out as a browser would.

A small tree builder closes the tags that authors leave open, rules decide
what is visible, and a renderer keeps blocks apart, marks list items and lines
up the columns of tables.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Collection, Generator, Sequence
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head title script style template noscript iframe object canvas datalist audio video".split())
HIDDEN_IN_SVG = frozenset("defs desc metadata symbol".split())
# What may stand in a page's head; anything else ends it.
HEAD_PARTS = frozenset("title script style template noscript base link meta".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
BLOCKS = PARAGRAPHS | frozenset(
    "html body div section article aside header footer nav main address form fieldset li dt dd tr caption figcaption details summary hr option optgroup".split()
)
# A start tag closes these open elements, looking no further out than the given ones.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"tr", "tbody", "tfoot", "caption"}, {"table"}),
    "tbody": ({"tr", "thead", "tbody", "caption"}, {"table"}),
    "tfoot": ({"tr", "thead", "tbody"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "body": ({"head"}, {"html"}),
}
_BARRIERS = {"table", "td", "th", "body", "div", "article", "section"}
_TABLE_PARTS = frozenset("table thead tbody tfoot tr".split())
# Elements nested deeper than this count as children of the one at this depth; browsers set such a limit too.
MAX_DEPTH = 512
# Cells wider than this move the rest of their own row only, not the whole column.
WIDE_CELL = 80
MAX_SPAN = 1000
_NOT_SHOWN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.IGNORECASE)
_SPACE = re.compile(r"[ \t\r\n\f]+")


class Node:
    """An element with its children: nodes and strings."""

    __slots__ = ("tag", "shown", "start", "spans", "children")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag = tag
        hidden = tag in HIDDEN or "hidden" in attributes or _NOT_SHOWN.search(attributes.get("style") or "")
        self.shown = not hidden
        first = (attributes.get("start") or "") if tag == "ol" else ""
        self.start = int(first) if re.fullmatch(r"-?[0-9]{1,9}", first) else 1
        cell = tag in ("td", "th")
        self.spans = tuple(_span(attributes.get(name)) if cell else 1 for name in ("colspan", "rowspan"))
        self.children: list[Node | str] = []


def _span(value: str | None) -> int:
    digits = re.match(r"\s*([0-9]{1,9})", value or "")
    return min(max(int(digits[1]), 1), MAX_SPAN) if digits else 1


class _Tree(HTMLParser):
    """Builds the tree; the depths of open elements are kept by tag, so no step walks all of them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Node("html", {})]
        self.depths: defaultdict[str, list[int]] = defaultdict(list)

    def _innermost(self, tags: Collection[str]) -> int:
        """Depth of the innermost open element of ``tags``; 0 if there is none."""
        return max((self.depths[tag][-1] for tag in tags if self.depths[tag]), default=0)

    def _cut(self, depth: int) -> None:
        """Close the open elements from ``depth`` inwards."""
        while len(self.open) > depth:
            self.depths[self.open.pop().tag].pop()

    def _close(self, tags: Collection[str], barriers: Collection[str]) -> None:
        """Close the outermost open element of ``tags`` that no barrier encloses."""
        barrier, found = self._innermost(barriers), []
        for tag in tags:
            depths = self.depths[tag]
            found += depths[bisect_right(depths, barrier) :][:1] if depths and depths[-1] > barrier else []
        if found:
            self._cut(min(found))

    def _add(self, part: Node | str) -> None:
        self.open[min(len(self.open), MAX_DEPTH) - 1].children.append(part)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        around = self.open[-1]
        if tag == "html" or (tag == "form" and around.tag in _TABLE_PARTS):
            return
        if around.tag == "head" and tag not in HEAD_PARTS:
            self._cut(len(self.open) - 1)
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        elif tag in BLOCKS:
            self._close({"p"}, _BARRIERS)
            self._close({"head"}, {"body"})
        node = Node(tag, dict(attrs))
        node.shown &= self.open[-1].shown and not (tag in HIDDEN_IN_SVG and self.depths["svg"])
        self._add(node)
        if tag not in VOID:
            self.depths[tag].append(len(self.open))
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if self.depths["svg"] and self.open[-1].tag == tag:  # only there does the slash close an element
            self._cut(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        depth = self._innermost([tag])
        if depth and (tag in _TABLE_PARTS or self._innermost(("table", "td", "th")) <= depth):
            self._cut(depth)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._cut(len(self.open) - 1)
        if self.open[-1].shown:
            self._add(data)


class _Lines:
    """Lines of text being laid out; blank lines are asked for, not written twice."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.line = ""
        self.gap = False

    def text(self, data: str) -> None:
        data = _SPACE.sub(" ", data)
        if not self.line or self.line.endswith(" "):
            data = data.removeprefix(" ")
        self.line += data

    def end(self, gap: bool = False) -> None:
        if self.line.strip():
            if self.gap and self.done:
                self.done.append("")
            self.done.append(self.line.rstrip())
            self.gap = False
        self.line = ""
        self.gap |= gap

    def add(self, lines: Sequence[str]) -> None:
        """Lines laid out elsewhere, kept apart from the text around them."""
        self.end(gap=True)
        if lines:
            if self.done:
                self.done.append("")
            self.done += lines


def _width(text: str) -> int:
    """Columns a text takes; East Asian wide characters take two."""
    return len(text) if text.isascii() else sum(
        0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text
    )


# A layout step asks for parts of the page by yielding their steps, and is given their lines.
_Step = Generator["_Step", list[str], list[str]]


def _run(step: _Step) -> list[str]:
    """The lines of a step; steps wait on a list, so nesting isn't bounded by the interpreter's stack."""
    waiting, lines = [step], None
    while waiting:
        try:
            waiting.append(waiting[-1].send(lines))
            lines = None
        except StopIteration as done:
            waiting.pop()
            lines = done.value
    return lines


def _table(node: Node) -> _Step:
    """Rows of a table with their cells lined up; captions and text outside the cells come before them."""
    parts: list[Node | str] = []
    for child in node.children:
        section = isinstance(child, Node) and child.shown and child.tag in ("thead", "tbody", "tfoot")
        parts.extend(child.children if section else [child])
    rows: list[list[tuple[int, int, str]]] = []
    held: list[tuple[int, int, int]] = []  # columns that cells of earlier rows still take: from, to, until which row
    lines = []
    for part in parts:
        if isinstance(part, Node) and part.tag == "tr" and part.shown:
            outside = [child for child in part.children if isinstance(child, str) or child.tag not in ("td", "th")]
            lines += yield _lay_out(outside)
            held = sorted(place for place in held if place[2] > len(rows))
            row, column, passed = [], 0, 0
            for cell in part.children:
                if isinstance(cell, str) or cell.tag not in ("td", "th") or not cell.shown:
                    continue
                while passed < len(held) and held[passed][0] <= column:
                    column = max(column, held[passed][1])
                    passed += 1
                text = yield _lay_out(cell.children)
                wide, high = cell.spans
                row.append((column, wide, " ".join(line.strip() for line in text if line)))
                if high > 1:
                    held.append((column, column + wide, len(rows) + high))
                column += wide
            rows.append(row)
        else:
            lines += yield _lay_out([part])
    return [line for line in lines + _line_up(rows) if line]


def _line_up(rows: list[list[tuple[int, int, str]]]) -> list[str]:
    """Lines of rows whose cells (column, columns taken, text) start where their column does."""
    widths = {column: 0 for row in rows for column, _, _ in row}
    for row in rows:
        for column, wide, text in row[:-1]:
            if wide == 1 and (width := _width(text)) <= WIDE_CELL:
                widths[column] = max(widths[column], width)
    starts, start = {}, 0
    for column in sorted(widths):
        starts[column] = start
        start += widths[column] + 2
    lines = []
    for row in rows:
        line, end = [], -2
        for column, _, text in row:
            begin = max(starts[column], end + 2)
            line += [" " * (begin - max(end, 0)), text]
            end = begin + _width(text)
        lines.append("".join(line).rstrip())
    return lines


def _list(node: Node) -> _Step:
    """Items with a dash or their number; what follows the first line is indented."""
    lines, number = [], node.start
    for child in node.children:
        if isinstance(child, Node) and child.shown and child.tag == "li":
            mark = f"{number}. " if node.tag == "ol" else "- "
            number += 1
            own = yield _lay_out(child.children)
            lines += [(" " * len(mark) if i else mark) + line if line else "" for i, line in enumerate(own)]
        else:
            lines += yield _lay_out([child])
    return lines


def _preformatted(node: Node) -> list[str]:
    """The text of ``pre`` and ``textarea`` with its own spaces and line breaks."""
    text, stack = [], [node]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            text.append(part)
        elif part.tag == "br":
            text.append("\n")
        elif part.shown:
            stack.extend(reversed(part.children))
    return [line.rstrip() for line in "".join(text).strip("\n").split("\n")]


def _lay_out(parts: Sequence[Node | str]) -> _Step:
    """Lines of neighbouring parts of a page."""
    out, stack = _Lines(), [(iter(parts), "", False)]
    while stack:
        children, tag, gap = stack[-1]
        child = next(children, None)
        if child is None:
            stack.pop()
            if tag in BLOCKS:
                out.end(gap)
        elif isinstance(child, str):
            out.text(child)
        elif not child.shown:
            continue
        elif child.tag == "br":
            out.end()
        elif child.tag in ("pre", "textarea"):
            out.add(_preformatted(child))
        elif child.tag == "table":
            out.add((yield _table(child)))
        elif child.tag in ("ul", "ol"):
            out.add((yield _list(child)))
        else:
            gap = child.tag in PARAGRAPHS
            if child.tag in BLOCKS:
                out.end(gap)
            stack.append((iter(child.children), child.tag, gap))
    out.end()
    return out.done


def visible_text(html: str | None) -> str:
    """The visible text of a page; empty for a null or empty one.  Broken markup never fails."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    return "\n".join(_run(_lay_out(tree.open[0].children))).strip("\n")


def page_text(html: Column) -> Column:
    """``visible_text`` of a column."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([visible_text(page.as_py()) for page in pages], pa.string())

    return extract(html.cast("string"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and visible ``text`` of every page, repeated rows each for itself."""
    return pages.select("page_id", "url", page_text(F.col("html")).alias("text"))
