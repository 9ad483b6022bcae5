"""Layout-preserving extraction of visible text from HTML pages.

Blocks start new lines and paragraphs are separated by blank lines. List items get bullets or numbers and nest by
indentation, preformatted text keeps its whitespace, and table cells are padded into columns. Boilerplate is not
removed. Visibility follows tags, attributes and the page's own styles; no resources are fetched and no scripts are run.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from skyledger.llm.frames import sanitise_text
from skyledger.llm.html_style import StyleIndex
from skyledger.llm.html_tree import BLOCK_TAGS, CELL_TAGS, HEADING_TAGS, Element, parse

# Tags grouped by how browsers render them.
_UNRENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc head iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)
_MARGIN_TAGS = HEADING_TAGS | frozenset("blockquote dl figure hr p pre table".split())
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option", "tr"}
_LIST_TAGS = frozenset({"dir", "menu", "ol", "ul"})
_PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})
_INDENTED_TAGS = frozenset({"blockquote", "dd"})

# Cap padding to keep the output size proportional to the input. These limits never truncate content.
_MAX_INDENT = 40
_MAX_COLUMN_WIDTH = 80
_MAX_PADDING = 400
_MAX_SPAN = 32
_MAX_TABLE_DEPTH = 8
_COLUMN_GAP = 2

_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with the rendered ``text``, row by row and without a shuffle.

    Null pages and pages with no visible content produce an empty string. An existing ``text`` column is overwritten.
    """

    @arrow_udf("string")
    def render_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array([render(html.as_py()) for html in html_batch], pa.string())

    return pages.withColumn("text", render_udf(sanitise_text("html"))).drop("html")


def render(html: str) -> str:
    """Return the visible text of a page. Traversal is iterative, so deep nesting cannot hit the recursion limit."""
    root, writer = parse(html), _LineWriter()
    styles = StyleIndex(root)
    stack = [(iter([root]), _Box(writer))]
    while stack:
        children, box = stack[-1]
        child = next(children, None)
        if child is None:
            stack.pop()
            box.close()
        elif isinstance(child, str):
            box.write(child)
        elif child_box := box.open(child, styles.of(child)):
            stack.append((iter(_get_visible_children(child)), child_box))
    return "\n".join(writer.finished())


def _get_visible_children(element: Element) -> list[Element | str]:
    if element.tag == "details" and "open" not in element.attributes:
        return [
            child
            for child in element.children
            if isinstance(child, Element) and child.tag == "summary"
        ][:1]
    if (
        element.tag in _PREFORMATTED_TAGS
        and element.children
        and isinstance(element.children[0], str)
    ):
        return [element.children[0].removeprefix("\n"), *element.children[1:]]
    return element.children


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


class _LineWriter:
    """Buffers output lines, deferring spaces, line breaks and list markers until text follows."""

    def __init__(self) -> None:
        self._lines: list[list[str]] = []
        self._breaks = 0
        self._space = False
        self.marker = ""

    def gap(self, min_breaks: int) -> None:
        """Request at least ``min_breaks`` line breaks, collapsing the margins of adjacent blocks."""
        self._breaks = max(self._breaks, min_breaks)

    def line_break(self) -> None:
        self._breaks += 1

    def flow(self, text: str, indent: int) -> None:
        text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self.put(stripped, indent)
            self._space = text.endswith(" ")

    def put(self, text: str, indent: int) -> None:
        if self._breaks or not self._lines:
            self._lines += [[] for _ in range(self._breaks - 1) if self._lines]
            self._lines.append([self.marker.rjust(indent)])
        elif self._space:
            self._lines[-1].append(" ")
        self._lines[-1].append(text)
        self._breaks, self._space, self.marker = 0, False, ""

    def finished(self) -> list[str]:
        return ["".join(line).replace("\xa0", " ").rstrip() for line in self._lines]


@dataclass(slots=True)
class _Cell:
    columns: int
    rows: int
    align: str
    content: _LineWriter = field(default_factory=_LineWriter)


@dataclass(slots=True)
class _ListCounter:
    """Tracks list numbering. ``upcoming`` is the next item's number, or None for bulleted lists."""

    upcoming: int | None = None
    step: int = 1

    @classmethod
    def of(cls, element: Element) -> _ListCounter:
        if element.tag != "ol":
            return cls()
        if "reversed" not in element.attributes:
            return cls(_parse_int_attribute(element, "start", 1))
        item_count = sum(
            isinstance(child, Element) and child.tag == "li"
            for child in element.children
        )
        return cls(_parse_int_attribute(element, "start", item_count), -1)

    def marker(self, item: Element) -> str:
        if self.upcoming is None:
            return "* "
        number = _parse_int_attribute(item, "value", self.upcoming)
        self.upcoming = number + self.step
        return f"{number}. "


@dataclass(slots=True)
class _Box:
    """Rendering state for an open element's content. Child boxes do not inherit ``margin`` or ``tag``."""

    lines: _LineWriter
    indent: int = 0
    visible: bool = True
    preformatted: bool = False
    numbering: _ListCounter | None = None
    grid: list[list[_Cell]] | None = None
    table_depth: int = 0
    margin: int = 0
    tag: str = ""

    def write(self, text: str) -> None:
        if not self.visible:
            self.lines.flow(" ", self.indent)
        elif not self.preformatted:
            self.lines.flow(text, self.indent)
        else:
            for line_idx, line in enumerate(text.split("\n")):
                if line_idx:
                    self.lines.line_break()
                if line:
                    self.lines.put(line, self.indent)

    def open(self, element: Element, style: dict[str, str]) -> _Box | None:
        """Open a child box for the element's content, or return None if the element is not displayed."""
        tag, attributes = element.tag, element.attributes
        is_closed_dialog = tag == "dialog" and "open" not in attributes
        if (
            tag in _UNRENDERED_TAGS
            or "hidden" in attributes
            or is_closed_dialog
            or style.get("display") == "none"
        ):
            return None
        box = _Box(
            self.lines,
            self.indent,
            {"visible": True, "hidden": False, "collapse": False}.get(
                style.get("visibility"), self.visible
            ),
            style.get(
                "white-space",
                "pre" if self.preformatted or tag in _PREFORMATTED_TAGS else "",
            ).startswith("pre"),
            _ListCounter.of(element) if tag in _LIST_TAGS else self.numbering,
            self.grid,
            self.table_depth,
            self._margin(tag, style.get("display", "")),
            tag,
        )
        self.lines.gap(box.margin)
        box._begin(element, style)
        return box

    def _margin(self, tag: str, display: str) -> int:
        if display.startswith("inline") and tag not in ("li", "table"):
            return 0
        if tag in _MARGIN_TAGS or tag in _LIST_TAGS:
            return 1 if self.numbering or self.table_depth else 2
        return int(
            tag in _LINE_BREAK_TAGS
            or display in ("block", "flex", "grid", "list-item", "table", "table-row")
        )

    def _begin(self, element: Element, style: dict[str, str]) -> None:
        if self.tag == "br":
            self.lines.line_break()
        elif self.tag == "li":
            marker = (self.numbering or _ListCounter()).marker(element)
            self.lines.marker = (self.lines.marker + marker)[-_MAX_INDENT:]
            self.indent = min(self.indent + len(marker), _MAX_INDENT)
        elif self.tag in _INDENTED_TAGS:
            self.indent = min(self.indent + 2, _MAX_INDENT)
        elif self.tag == "table":
            self.table_depth += 1
            self.grid = [] if self.table_depth <= _MAX_TABLE_DEPTH else None
        elif self.tag == "tr" and self.grid is not None:
            self.grid.append([])
        elif self.tag in CELL_TAGS and self.grid is not None:
            colspan, rowspan = (
                min(max(_parse_int_attribute(element, attr, 1), 1), _MAX_SPAN)
                for attr in ("colspan", "rowspan")
            )
            cell = _Cell(
                colspan,
                rowspan,
                style.get("text-align", element.attributes.get("align", "")).lower(),
            )
            self.grid[-1].append(cell)
            self.lines, self.indent = cell.content, 0

    def close(self) -> None:
        if self.tag == "li":
            self.lines.marker = ""
        elif self.tag == "table" and self.grid:
            for line in _render_table(self.grid):
                self.lines.gap(1)
                self.lines.put(line, self.indent)
        self.lines.gap(self.margin)


def _render_table(grid: list[list[_Cell]]) -> list[str]:
    """Render cells in columns sized to their widest line, reserving space for row spans."""
    rows, occupied_until = [], {}
    for row_idx, cells in enumerate(grid):
        column, placed_cells = 0, []
        for cell in cells:
            while occupied_until.get(column, 0) > row_idx:
                column += 1
            if lines := cell.content.finished():
                placed_cells.append((column, column + cell.columns, cell.align, lines))
            occupied_until.update(
                dict.fromkeys(range(column, column + cell.columns), row_idx + cell.rows)
            )
            column += cell.columns
        rows.append(placed_cells)

    spans_by_end: dict[int, list[tuple[int, int]]] = {}
    for start, end, _, lines in (cell for row in rows for cell in row):
        spans_by_end.setdefault(end, []).append(
            (start, min(max(map(len, lines)), _MAX_COLUMN_WIDTH) + _COLUMN_GAP)
        )
    offsets = [0]
    for end in range(1, max(spans_by_end, default=0) + 1):
        offsets.append(
            max(
                [
                    offsets[-1],
                    *(
                        offsets[start] + width
                        for start, width in spans_by_end.get(end, ())
                    ),
                ]
            )
        )
    return [line for row in rows for line in _render_row(row, offsets)]


def _render_row(
    row: list[tuple[int, int, str, list[str]]], offsets: list[int]
) -> list[str]:
    height = max((len(lines) for *_, lines in row), default=0)
    parts = [[] for _ in range(height)]
    widths = [0] * height
    for start, end, align, lines in row:
        for line_idx, line in enumerate(lines):
            free_width = max(offsets[end] - offsets[start] - _COLUMN_GAP - len(line), 0)
            text_offset = offsets[start] + {
                "right": free_width,
                "center": free_width // 2,
            }.get(align, 0)
            padding = min(
                max(
                    text_offset - widths[line_idx],
                    _COLUMN_GAP if parts[line_idx] else 0,
                ),
                _MAX_PADDING,
            )
            parts[line_idx].append(" " * padding + line)
            widths[line_idx] += padding + len(line)
    return ["".join(line) for line in parts]
