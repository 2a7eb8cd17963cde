"""Extract the visible text of web pages, laid out the way a text browser would show it."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Generator
from itertools import zip_longest
from textwrap import wrap
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.llm.html_style import Element
from forecourt.llm.html_tree import BLOCKS, CELLS, HEADINGS, LISTS, ROW_GROUPS, Page
from forecourt.llm.support.arrays import to_structs
from forecourt.llm.support.columns import annotate

_MARGIN_TAGS = {
    *HEADINGS,
    *LISTS,
    "blockquote",
    "dl",
    "figure",
    "hr",
    "p",
    "pre",
    "table",
}
_LINE_BREAK_TAGS = {*BLOCKS, "caption", "option", "text", "textarea"}
_PREFORMATTED = {"pre", "textarea", "xmp"}
_INDENTED = {"blockquote", "dd"}
_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")
_TRANSPARENT = re.compile(r"[0.]+%?")
# The Roman numerals for each digit in the hundreds, tens and ones places.
_ROMAN_DIGITS = (
    ["", "c", "cc", "ccc", "cd", "d", "dc", "dcc", "dccc", "cm"],
    ["", "x", "xx", "xxx", "xl", "l", "lx", "lxx", "lxxx", "xc"],
    ["", "i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix"],
)
_COLUMN_GAP, _PAGE_WIDTH = 2, 400
# The HTML standard clamps colspan to this value.
_MAX_CELL_SPAN = 1000

# A layout step. It yields sub-steps and is sent their results, so `_run_trampoline` needs no recursion.
_Step = Generator["_Step", Any, Any]


def render_pages(pages: DataFrame) -> DataFrame:
    """Add the `title` and all visible `text` of each `html`, without a shuffle.

    Blocks start a new line, and blank lines surround paragraphs, headings, lists and tables. List items
    get bullets, numbers or letters, nested content is indented, and table cells are left-, right- or centre-aligned
    in columns. Whitespace collapses, except in preformatted text. Scripts, styles, comments and content
    hidden by attributes or style sheets are omitted. Menus, footers and the text in form fields are visible,
    so they are kept, as is SVG text. A cell may span any number of rows and, as in HTML, up to 1,000
    columns. To stop padding from inflating the output, cells before the last column wrap at 400 characters,
    and list indentation is capped at the same width. Elements may be nested to any depth.

    A null page gives null for both columns, an empty page an empty text, and a page without a title a null title.
    Malformed markup is repaired, and long pages are not truncated. Rows are independent, so duplicate rows pass
    through, as do other columns, except those named `title` and `text`. Empty input produces no rows.
    """

    def render_batch(html_batch: pa.Array) -> pa.StructArray:
        titles, texts = zip(
            *[
                (None, None) if html is None else render_page(html)
                for html in html_batch.to_pylist()
            ]
        )
        return to_structs(
            title=pa.array(titles, pa.string()), text=pa.array(texts, pa.string())
        )

    return annotate(pages, "html", render_batch, "title string, text string")


def render_page(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of one page."""
    page = Page(html)
    document = Element("", {})
    document.children.append(page.root)
    return page.title, "\n".join(
        _run_trampoline(_render_lines(document, _Context(page)))
    )


def _run_trampoline(step: _Step) -> Any:
    stack, result = [step], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as exc:
            stack.pop()
            result = exc.value
    return result


class _Context(NamedTuple):
    """The layout state that an element inherits from its ancestors."""

    page: Page
    visible: bool = True
    preformatted: bool = False
    in_item: bool = False
    indent: int = 0

    def inside(self, element: Element, style: dict[str, str]) -> _Context:
        if not style and element.tag not in _PREFORMATTED and element.tag != "li":
            return self
        visibility = style.get("visibility", "visible" if self.visible else "hidden")
        white_space = style.get(
            "white-space",
            "pre" if self.preformatted or element.tag in _PREFORMATTED else "normal",
        )
        visible = visibility not in ("hidden", "collapse")
        in_item = self.in_item or element.tag == "li"
        return _Context(
            self.page, visible, white_space.startswith("pre"), in_item, self.indent
        )


class _Cell(NamedTuple):
    """A table cell's lines, column span, row span and `text-align`."""

    lines: list[str]
    columns: int
    rows: float
    alignment: str

    def indent(self, line: str, width: int) -> int:
        padding = max(width - len(line), 0)
        return {"right": padding, "end": padding, "center": padding // 2}.get(
            self.alignment, 0
        )


class _Flow:
    """A buffer of completed lines and the current line. Blank lines between blocks collapse like CSS margins."""

    def __init__(self):
        self.lines: list[str] = []
        self._parts: list[str] = []
        self._set_apart = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._parts.append(line)
                self.break_line()
        else:
            text = (
                _COLLAPSIBLE_WHITESPACE.sub(" ", text)
                if "  " in text or not text.isprintable()
                else text
            )
            if not self._parts or self._parts[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._parts.append(text)

    def break_line(self) -> None:
        line, self._parts = "".join(self._parts).replace("\xa0", " ").rstrip(), []
        if line or (self.lines and not self._set_apart):
            self.add_lines([line])

    def end_block(self, has_margin: bool = False) -> None:
        if self._parts:
            self.break_line()
        self._set_apart |= has_margin

    def add_lines(self, lines: list[str]) -> None:
        if lines:
            self.lines += (
                ["", *lines]
                if self._set_apart and self.lines and self.lines[-1]
                else lines
            )
            self._set_apart = False


def _get_layout_children(
    parent: Element, context: _Context
) -> list[tuple[Element | str, _Context, str]]:
    """Return the children that take part in layout, each with its context and `display` value."""
    is_collapsed = parent.tag == "details" and "open" not in parent.attributes
    children = []
    for child in parent.children:
        if isinstance(child, str):
            if context.visible and not is_collapsed:
                children.append((child, context, "inline"))
        elif not is_collapsed or child.tag == "summary":
            style = context.page.style_of(child)
            display = style.get(
                "display", "block" if child.tag in _LINE_BREAK_TAGS else "inline"
            )
            if display != "none" and not (
                "opacity" in style and _TRANSPARENT.fullmatch(style["opacity"])
            ):
                children.append((child, context.inside(child, style), display))
    return children


def _render_lines(element: Element, context: _Context) -> _Step:
    flow = _Flow()
    yield _lay_out(element, context, flow)
    flow.end_block()
    while flow.lines and not flow.lines[-1]:
        flow.lines.pop()
    return flow.lines


def _lay_out(parent: Element, parent_context: _Context, flow: _Flow) -> _Step:
    children = _get_layout_children(parent, parent_context)
    increment = 1
    default_start = 1
    if "reversed" in parent.attributes:
        increment = -1
        default_start = sum(
            isinstance(child, Element) and child.tag == "li" for child, _, _ in children
        )
    item_number = _get_int_attribute(parent, "start", default_start) - increment
    for child, context, display in children:
        if isinstance(child, str):
            flow.write(child, context.preformatted)
        elif child.tag == "br":
            flow.break_line()
        elif display.startswith(("inline", "contents")) and child.tag != "table":
            yield _lay_out(child, context, flow)
        else:
            has_margin = child.tag in _MARGIN_TAGS and not (
                context.in_item and child.tag in LISTS
            )
            flow.end_block(has_margin)
            if child.tag == "table":
                flow.add_lines((yield _render_table(child, context)))
            elif child.tag == "li":
                item_number = _get_int_attribute(
                    child, "value", item_number + increment
                )
                marker = (
                    f"{_format_list_number(item_number, parent.attributes.get('type'))}. "
                    if parent.tag == "ol"
                    else "* "
                )
                yield _lay_out_indented(child, context, flow, marker)
            elif child.tag in _INDENTED:
                yield _lay_out_indented(child, context, flow, "  ")
            else:
                yield _lay_out(child, context, flow)
            flow.end_block(has_margin)


def _lay_out_indented(
    element: Element, context: _Context, flow: _Flow, marker: str
) -> _Step:
    if context.indent >= _PAGE_WIDTH:
        flow.write(marker, False)
        yield _lay_out(element, context, flow)
    else:
        lines = yield _render_lines(
            element, context._replace(indent=context.indent + len(marker))
        )
        flow.add_lines(
            [
                ((" " * len(marker) if i else marker) + line).rstrip()
                for i, line in enumerate(lines)
            ]
        )


def _format_list_number(number: int, list_type: str | None) -> str:
    """Format a number as letters for list type `a` or `A`, Roman numerals for `i` or `I`, and digits otherwise."""
    if list_type in ("a", "A") and number > 0:
        quotient, letter_index = divmod(number - 1, 26)
        return (_format_list_number(quotient, list_type) if quotient else "") + chr(
            ord(list_type) + letter_index
        )
    if list_type in ("i", "I") and 0 < number < 4000:
        thousands, remainder = divmod(number, 1000)
        roman = "m" * thousands + "".join(
            numerals[int(digit)]
            for numerals, digit in zip(_ROMAN_DIGITS, f"{remainder:03}")
        )
        return roman.upper() if list_type == "I" else roman
    return str(number)


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    value = element.attributes.get(attribute)
    return int(value) if value and re.fullmatch(r" *-?[0-9]{1,9} *", value) else default


def _render_table(table: Element, table_context: _Context) -> _Step:
    """Render a table, placing the caption and any content outside cells above the rows, as browsers do."""
    leading_lines: list[str] = []
    row_groups: list[list[list[_Cell]]] = [[]]

    def collect_rows(parent: Element, parent_context: _Context) -> _Step:
        non_cell_content = Element("div", {})
        for child, context, _ in _get_layout_children(parent, parent_context):
            tag = "" if isinstance(child, str) else child.tag
            if tag in CELLS and parent.tag == "tr":
                row_groups[-1][-1].append(
                    _build_cell(
                        (yield _render_lines(child, context)), child, context.page
                    )
                )
            elif tag == "tr":
                row_groups[-1].append([])
                yield collect_rows(child, context)
            elif tag in ROW_GROUPS:
                row_groups.append([])
                yield collect_rows(child, context)
                row_groups.append([])
            else:
                non_cell_content.children.append(child)
        leading_lines.extend((yield _render_lines(non_cell_content, parent_context)))

    yield collect_rows(table, table_context)
    return leading_lines + _align_rows(
        [row for group in row_groups for row in _assign_cell_columns(group)]
    )


def _build_cell(lines: list[str], element: Element, page: Page) -> _Cell:
    """A `rowspan` of 0 reaches to the end of the group of rows."""
    colspan = min(max(_get_int_attribute(element, "colspan", 1), 1), _MAX_CELL_SPAN)
    rowspan = _get_int_attribute(element, "rowspan", 1)
    alignments = (
        page.style_of(node).get("text-align") or node.attributes.get("align")
        for node in (element, element.parent)
    )
    return _Cell(
        lines,
        colspan,
        max(rowspan or math.inf, 1),
        next(filter(None, alignments), "left").lower(),
    )


def _assign_cell_columns(rows: list[list[_Cell]]) -> list[dict[int, _Cell]]:
    """Assign each cell in a row group to the next column not occupied by a cell spanning from an earlier row."""
    positioned_rows, occupied_until = [], Counter()
    for row_index, row in enumerate(rows):
        positioned_rows.append({})
        column = 0
        for cell in row:
            while occupied_until[column] > row_index:
                column += 1
            positioned_rows[-1][column] = cell
            for spanned_column in (
                range(column, column + cell.columns) if cell.rows > 1 else ()
            ):
                occupied_until[spanned_column] = row_index + cell.rows
            column += cell.columns
    return positioned_rows


def _align_rows(rows: list[dict[int, _Cell]]) -> list[str]:
    """Align each cell within its columns, placing each column boundary as far left as the cells ending there allow."""
    last_start = max((column for row in rows for column in row), default=0)
    rows = [
        {
            column: _wrap_cell(cell) if column < last_start else cell
            for column, cell in row.items()
        }
        for row in rows
    ]
    width_constraints = {
        (
            column + cell.columns,
            column,
            max((len(line) + _COLUMN_GAP for line in cell.lines), default=0),
        )
        for row in rows
        for column, cell in row.items()
    }
    column_offsets, max_offset = {}, 0
    for end, start, width in sorted(
        width_constraints | {(start, start, 0) for _, start, _ in width_constraints}
    ):
        column_offsets[end] = max_offset = max(
            max_offset, column_offsets.get(start, 0) + width
        )

    aligned_lines = []
    for row in rows:
        for cell_lines in zip_longest(*[cell.lines for cell in row.values()]):
            line = ""
            for (column, cell), cell_line in zip(row.items(), cell_lines):
                if cell_line:
                    left = column_offsets[column]
                    right = column_offsets[column + cell.columns] - _COLUMN_GAP
                    indent = cell.indent(cell_line, min(right - left, _PAGE_WIDTH))
                    line = (line and line + " " * _COLUMN_GAP).ljust(
                        left + indent
                    ) + cell_line
            aligned_lines.append(line)
    return aligned_lines


def _wrap_cell(cell: _Cell) -> _Cell:
    wrapped_lines = (
        wrap(line, _PAGE_WIDTH) if len(line) > _PAGE_WIDTH else [line]
        for line in cell.lines
    )
    return cell._replace(lines=[part for parts in wrapped_lines for part in parts])
