"""Render an HTML element tree as plain text."""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import zip_longest
from typing import NamedTuple

import pyarrow as pa

from wakeline.llm.kernels.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Element,
    build_tree,
)

PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
# Blocks with a blank line above and below. Other blocks only start a new line.
PARAGRAPH_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
INDENTS = {"blockquote": "  ", "dd": "  "}
COLUMN_GAP = " | "
# Wider cells overflow their column, so that one long value does not pad every row.
MAX_COLUMN_WIDTH = 80
# Ignore rowspan from this column onward, so that staggered row spans cannot cause quadratic padding.
MAX_SPANNED_COLUMN = 100

_WHITESPACE_RE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_INTEGER_RE = re.compile(r"\s*(-?[0-9]{1,9})")


def visible_texts(pages: pa.Array) -> list[pa.Array]:
    """Extract the visible text of each HTML page."""
    normalized = (
        html.removeprefix("\ufeff").replace("\r\n", "\n").replace("\r", "\n")
        for html in pages.to_pylist()
    )
    return [
        pa.array(
            [
                "\n".join(_render_lines(build_tree(html.replace("\0", "")).children))
                for html in normalized
            ]
        )
    ]


class _Cell(NamedTuple):
    column: int
    end_column: int
    lines: list[str]


class _LineBuffer:
    """Layout state for one box: its completed lines, the current line, and whether a blank line is pending."""

    def __init__(self, in_item: bool) -> None:
        self.in_item = in_item
        self.lines: list[str] = []
        self.line: list[str] = []
        self.owes_gap = False
        self.counters: list[tuple[int, int] | None] = [None]

    def add(self, nodes: Iterable[Element | str], verbatim: bool) -> None:
        for node in nodes:
            if isinstance(node, str):
                self._text(node, verbatim)
            elif node.name == "br":
                self.end_line(even_if_empty=True)
            else:
                self._element(node, verbatim)

    def end_line(self, even_if_empty: bool = False) -> None:
        if self.line or even_if_empty:
            self._emit(["".join(self.line).replace("\xa0", " ").rstrip(" ")])
            self.line = []

    def _emit(self, lines: list[str]) -> None:
        if lines:
            self.lines += [""] * bool(
                self.owes_gap and self.lines and self.lines[-1] and lines[0]
            ) + lines
            self.owes_gap = False

    def _text(self, text: str, verbatim: bool) -> None:
        if verbatim:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self.line.append(line)
                self.end_line()
        else:
            text = _WHITESPACE_RE.sub(" ", text)
            text = (
                text
                if self.line and not self.line[-1].endswith(" ")
                else text.lstrip(" ")
            )
        if text:
            self.line.append(text)

    def _element(self, element: Element, verbatim: bool) -> None:
        name = element.name
        display = element.style.get("display")
        white_space = element.style.get(
            "white-space", "pre" if verbatim or name in PREFORMATTED_TAGS else "normal"
        )
        verbatim = white_space.startswith("pre")
        if (
            display.startswith("inline")
            if display
            else name not in BLOCK_TAGS and name != "option"
        ):
            self.add(element.children, verbatim)
            return
        is_paragraph = name in PARAGRAPH_TAGS and not (
            name in LIST_TAGS and self.in_item
        )
        self.end_line()
        self.owes_gap |= is_paragraph
        self._block(element, verbatim)
        self.end_line()
        self.owes_gap |= is_paragraph

    def _block(self, element: Element, verbatim: bool) -> None:
        if element.name == "table":
            unmatched = []
            rows = [
                list(_iter_table_parts(row, CELL_TAGS, unmatched))
                for row in _iter_table_parts(element, {"tr"}, unmatched)
            ]
            self._emit(
                _render_lines(unmatched, verbatim)
                + _align_columns(list(_assign_cell_columns(rows, verbatim)))
            )
        elif element.name in LIST_TAGS:
            self.counters.append(_get_list_numbering(element))
            self.add(element.children, verbatim)
            self.counters.pop()
        elif element.name == "li" or element.name in INDENTS:
            marker = INDENTS.get(element.name) or self._marker(element)
            lines = _render_lines(element.children, verbatim, element.name == "li")
            self._emit(
                [
                    line and (" " * len(marker) if i else marker) + line
                    for i, line in enumerate(lines)
                ]
            )
        else:
            self.add(element.children, verbatim)

    def _marker(self, item: Element) -> str:
        if not self.counters[-1]:
            return "- "
        next_number, step = self.counters[-1]
        number = _get_int_attribute(item, "value", next_number)
        self.counters[-1] = number + step, step
        return f"{number}. "


def _render_lines(
    nodes: Iterable[Element | str], verbatim: bool = False, in_item: bool = False
) -> list[str]:
    """Render nodes as lines of text, stripping leading and trailing blank lines."""
    buffer = _LineBuffer(in_item)
    buffer.add(nodes, verbatim)
    buffer.end_line()
    text = "\n".join(buffer.lines).strip("\n")
    return text.split("\n") if text else []


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_RE.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _get_list_numbering(element: Element) -> tuple[int, int] | None:
    """Return the start number and step of an ordered list, or ``None`` for other lists."""
    if element.name != "ol":
        return None
    if "reversed" in element.attributes:
        return (
            _get_int_attribute(
                element, "start", len(list(_iter_table_parts(element, {"li"}, [])))
            ),
            -1,
        )
    return _get_int_attribute(element, "start", 1), 1


def _iter_table_parts(
    parent: Element, names: set[str], unmatched: list[Element | str]
) -> Iterator[Element]:
    """Yield the rows of a table or the cells of a row.

    Captions and misplaced content are appended to ``unmatched``, to be rendered above the table.
    """
    for node in parent.children:
        if isinstance(node, Element) and node.name in names:
            yield node
        elif isinstance(node, Element) and node.name in (
            "form",
            "tbody",
            "tfoot",
            "thead",
        ):
            yield from _iter_table_parts(node, names, unmatched)
        else:
            unmatched.append(node)


def _assign_cell_columns(
    rows: list[list[Element]], verbatim: bool
) -> Iterator[list[_Cell]]:
    """Assign each cell a column range, skipping columns occupied by a rowspan from an earlier row."""
    rowspans: dict[int, tuple[int, int]] = {}
    for row_index, row in enumerate(rows):
        cells, column = [], 0
        for cell in row:
            while column in rowspans and rowspans[column][0] > row_index:
                column = rowspans[column][1]
            end_column = column + max(_get_int_attribute(cell, "colspan", 1), 1)
            if column < MAX_SPANNED_COLUMN:
                rowspans[column] = (
                    row_index + (_get_int_attribute(cell, "rowspan", 1) or len(rows)),
                    end_column,
                )
            cells.append(
                _Cell(column, end_column, _render_lines(cell.children, verbatim))
            )
            column = end_column
        yield cells


def _align_columns(rows: list[list[_Cell]]) -> list[str]:
    """Render a table as lines, padded so that all cells in a column start at the same offset."""
    cells_by_end_column: dict[int, list[_Cell]] = {}
    for cell in (cell for row in rows for cell in row):
        cells_by_end_column.setdefault(cell.end_column, []).append(cell)
    offsets, offset = {0: 0}, 0
    for end_column in sorted(cells_by_end_column):
        for cell in cells_by_end_column[end_column]:
            width = max(
                (
                    width
                    for width in map(_display_width, cell.lines)
                    if width <= MAX_COLUMN_WIDTH
                ),
                default=0,
            )
            offset = max(offset, offsets[cell.column] + width + len(COLUMN_GAP))
        offsets[end_column] = offset

    def format_line(row: list[_Cell], texts: tuple[str, ...]) -> str:
        segments, line_width = [], 0
        for cell, text in zip(row, texts):
            segments.append(
                COLUMN_GAP.rjust(offsets[cell.column] - line_width) + text
                if cell.column
                else text
            )
            line_width += _display_width(segments[-1])
        return "".join(
            segments[: max((i + 1 for i, text in enumerate(texts) if text), default=0)]
        )

    return [
        format_line(row, texts)
        for row in rows
        for texts in zip_longest(*(cell.lines for cell in row), fillvalue="")
    ]


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a fixed-width font."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )
