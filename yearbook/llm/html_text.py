"""Extract the visible text from HTML pages, preserving the layout.

Block elements start a new line and paragraphs are separated by a blank line. List items get bullets
or numbers and hanging indents, preformatted text keeps its whitespace, and table cells are padded
into columns. Menus and footers are visible, so they are kept; `yearbook.llm.quality` removes such
boilerplate. Stylesheets and scripts are not evaluated. Rendering does not require a shuffle.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct

from yearbook.llm.batches import as_bytes, iter_text_slices
from yearbook.llm.documents import null_to_empty, with_struct_fields
from yearbook.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    PARAGRAPH_TAGS,
    Element,
    parse_html,
)

# Elements whose content a browser does not show.
_UNRENDERED_TAGS = frozenset(
    """script style title template noscript noembed noframes iframe datalist audio video canvas
    rp defs desc metadata annotation""".split()
)
_PREFORMATTED_TAGS = frozenset(["pre", "textarea", "xmp"])
_LIST_TAGS = frozenset(["ul", "ol", "menu"])
_LINE_BREAKING_TAGS = BLOCK_TAGS | {"caption", "option"}
_BLOCK_DISPLAYS = ("block", "flex", "grid", "list-item", "table")
_CSS_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]++)"
)
_SPACES = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")
_CELL_GAP = 2
# Cap column widths and indentation so that padding cannot dominate the output.
_MAX_COLUMN_WIDTH = 80
_MAX_INDENT = 400
_MAX_CELL_SPAN = 1000
# Each table reprocesses its nested tables, so cells beyond this depth render as plain blocks.
_MAX_TABLE_DEPTH = 16


def extract_text(pages: DataFrame) -> DataFrame:
    """Render the ``html`` column into a ``text`` column, overwriting any existing one.

    Null, empty and fully hidden pages produce an empty string. Pages are rendered in full, whatever
    their length or nesting depth. Each row is processed independently, so ids and duplicates have no
    effect.
    """

    @arrow_udf("string")
    def render_html_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_text_slices(batch):
                decoded = (
                    html.decode(errors="replace") for html in as_bytes(batch[row_slice])
                )
                yield pa.array([render_html(html) for html in decoded], pa.string())

    return with_struct_fields(
        pages, struct(render_html_udf(null_to_empty("html")).alias("text"))
    )


def render_html(html: str) -> str:
    """Return the visible text of an HTML page."""
    flow = _TextFlow()
    # Use an explicit stack because nesting can exceed Python's recursion limit.
    stack = [_render_element(parse_html(html), _RenderContext(flow))]
    while stack:
        if (child := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(_render_element(*child))
    return "\n".join(flow.finish())


class _TextFlow:
    """Line buffer for a page or cell. Line breaks are deferred until text follows, so they collapse."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.breaks_owed = 0
        self.space_owed = False
        self.indent = 0
        self.marker = ""

    def owe_breaks(self, count: int) -> None:
        self.breaks_owed = max(self.breaks_owed, count)

    def add_text(self, text: str) -> None:
        collapsed = _SPACES.sub(" ", text)
        self.space_owed |= collapsed.startswith(" ")
        if stripped := collapsed.strip(" "):
            self.add_verbatim(stripped)
            self.space_owed = collapsed.endswith(" ")

    def add_lines(self, lines: list[str]) -> None:
        for i, line in enumerate(lines):
            self.breaks_owed += i > 0
            if line:
                self.add_verbatim(line)

    def add_verbatim(self, text: str) -> None:
        if self.breaks_owed and self.line:
            self.lines += [
                "".join(self.line).rstrip(" "),
                *[""] * (self.breaks_owed - 1),
            ]
            self.line = []
        if not self.line:
            self.line.append(self.marker.rjust(min(self.indent, _MAX_INDENT)))
        elif self.space_owed:
            self.line.append(" ")
        self.line.append(text)
        self.breaks_owed, self.space_owed, self.marker = 0, False, ""

    def finish(self) -> list[str]:
        return [*self.lines, "".join(self.line).rstrip(" ")] if self.line else []


@dataclass
class _Cell:
    lines: list[str]
    columns: int
    rows: int
    first_column: int = 0


@dataclass
class _ListCounter:
    """Tracks the next item number of a list. ``next`` is None for unordered lists."""

    next: int | None

    def marker(self, item: Element) -> str:
        if self.next is None:
            return "* "
        self.next = _number(item, "value", self.next) + 1
        return f"{self.next - 1}. "


@dataclass
class _RenderContext:
    """Rendering state that an element inherits from its ancestors."""

    flow: _TextFlow
    is_visible: bool = True
    is_preformatted: bool = False
    numbering: _ListCounter | None = None
    table: list[list[_Cell]] | None = None
    table_depth: int = 0


def _render_element(
    element: Element, parent_ctx: _RenderContext
) -> Iterator[tuple[Element, _RenderContext]]:
    """Render an element into its text flow, yielding each child element for the caller to render."""
    tag, flow = element.tag, parent_ctx.flow
    style = dict(_CSS_DECLARATION.findall(element.attributes.get("style", "").lower()))
    if _is_hidden(element, style):
        return
    if tag == "br":
        flow.breaks_owed += 1
        return
    child_ctx = _build_child_context(element, style, parent_ctx)
    num_breaks = _count_line_breaks(tag, style, parent_ctx)
    marker = (
        (parent_ctx.numbering or _ListCounter(None)).marker(element)
        if tag == "li"
        else ""
    )
    if not flow.marker:
        flow.owe_breaks(num_breaks)
    if marker and num_breaks:
        flow.indent, flow.marker = flow.indent + len(marker), flow.marker + marker
    if tag == "tr" and parent_ctx.table is not None:
        parent_ctx.table.append([])

    for child in _get_visible_children(element):
        if isinstance(child, Element):
            yield child, child_ctx
        elif not child_ctx.is_visible:
            child_ctx.flow.space_owed = True
        elif child_ctx.is_preformatted:
            child_ctx.flow.add_lines(child.split("\n"))
        else:
            child_ctx.flow.add_text(child)

    if child_ctx.flow is not flow:
        spans = _get_cell_span(element, "colspan"), _get_cell_span(element, "rowspan")
        parent_ctx.table[-1].append(_Cell(child_ctx.flow.finish(), *spans))
    elif tag == "table" and child_ctx.table:
        flow.owe_breaks(1)
        flow.add_lines(_render_table_lines(child_ctx.table))
    elif marker and num_breaks:
        flow.indent, flow.marker = (
            flow.indent - len(marker),
            flow.marker[: -len(marker)],
        )
    flow.owe_breaks(num_breaks)


def _is_hidden(element: Element, style: dict[str, str]) -> bool:
    if element.tag in _UNRENDERED_TAGS or style.get("display") == "none":
        return True
    is_closed_dialog = element.tag == "dialog" and "open" not in element.attributes
    return "display" not in style and (
        "hidden" in element.attributes or is_closed_dialog
    )


def _get_visible_children(element: Element) -> list[Element | str]:
    children = element.children
    if element.tag == "details" and "open" not in element.attributes:
        return [c for c in children if isinstance(c, Element) and c.tag == "summary"][
            :1
        ]
    if element.tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
        return [children[0].removeprefix("\n"), *children[1:]]
    return children


def _build_child_context(
    element: Element, style: dict[str, str], parent_ctx: _RenderContext
) -> _RenderContext:
    tag, child_ctx = element.tag, _RenderContext(**vars(parent_ctx))
    if style.get("visibility", "inherit") != "inherit":
        child_ctx.is_visible = style["visibility"] not in ("hidden", "collapse")
    if "white-space" in style or tag in _PREFORMATTED_TAGS:
        child_ctx.is_preformatted = style.get("white-space", "pre").startswith("pre")
    if tag in _LIST_TAGS:
        child_ctx.numbering = _ListCounter(
            _number(element, "start", 1) if tag == "ol" else None
        )
    elif tag == "table":
        child_ctx.table_depth += 1
        child_ctx.table = [] if child_ctx.table_depth <= _MAX_TABLE_DEPTH else None
    elif tag in CELL_TAGS and parent_ctx.table:
        child_ctx.flow, child_ctx.numbering, child_ctx.table = _TextFlow(), None, None
    return child_ctx


def _count_line_breaks(
    tag: str, style: dict[str, str], parent_ctx: _RenderContext
) -> int:
    """Return the line breaks around an element: 0 for inline, 1 for a new line, 2 for a blank line."""
    display = style.get("display", "")
    if display.startswith("inline"):
        return 0
    if tag in PARAGRAPH_TAGS:
        return 1 if parent_ctx.numbering else 2
    return int(
        tag in _LINE_BREAKING_TAGS
        or display in _BLOCK_DISPLAYS
        or tag in CELL_TAGS
        and not parent_ctx.table
    )


def _render_table_lines(rows: list[list[_Cell]]) -> list[str]:
    column_offsets = _compute_column_offsets(rows)
    lines = []
    for row in rows:
        height = max((len(cell.lines) for cell in row), default=0)
        line_parts, line_widths = [[] for _ in range(height)], [0] * height
        for cell in row:
            for i, text in enumerate(cell.lines):
                padding = max(
                    column_offsets[cell.first_column] - line_widths[i],
                    _CELL_GAP if line_widths[i] else 0,
                )
                line_parts[i].append(" " * padding + text)
                line_widths[i] += padding + _display_width(text)
        lines += ["".join(line).rstrip(" ") for line in line_parts]
    return lines


def _compute_column_offsets(rows: list[list[_Cell]]) -> list[int]:
    """Assign cells to columns, honoring row spans, and return column offsets that fit the content."""
    row_spans: dict[int, tuple[int, int]] = {}
    for row_index, row in enumerate(rows):
        column = 0
        for cell in row:
            while (span := row_spans.get(column)) and span[0] > row_index:
                column += span[1]
            cell.first_column = min(column, _MAX_CELL_SPAN)
            if cell.rows > 1 and column < _MAX_CELL_SPAN:
                row_spans[column] = row_index + cell.rows, cell.columns
            column += cell.columns
    cells = sorted(
        (cell for row in rows for cell in row), key=lambda cell: cell.columns
    )
    widths = [0] * max((cell.first_column + cell.columns for cell in cells), default=0)
    for cell in (cell for cell in cells if cell.lines):
        required_width = (
            min(max(map(_display_width, cell.lines)), _MAX_COLUMN_WIDTH) + _CELL_GAP
        )
        end = cell.first_column + cell.columns
        widths[end - 1] += max(required_width - sum(widths[cell.first_column : end]), 0)
    return [min(offset, _MAX_INDENT) for offset in accumulate(widths, initial=0)]


def _display_width(text: str) -> int:
    """Return the monospace width, counting wide East Asian characters as 2 and combining marks as 0."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)


def _get_cell_span(cell: Element, attribute: str) -> int:
    return min(max(_number(cell, attribute, 1), 1), _MAX_CELL_SPAN)


def _number(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
