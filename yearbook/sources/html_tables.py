"""Parse HTML pages into tables, rows and cells, in Arrow batches on the executors.

Only this step runs in Python; table selection and type casting are done in Spark. The parser scans
only the relevant tags and builds no DOM, so it is several times faster than a full parser and
tolerates malformed markup. End tags are optional for cells and rows, and a spanning cell counts
once. A nested table is returned separately and adds no text to its enclosing cell.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRING_LIST_TYPE = pa.list_(pa.string())
_LINK_TYPE = pa.struct(
    {
        "row_pos": pa.int32(),
        "cell_pos": pa.int32(),
        "text": pa.string(),
        "href": pa.string(),
    }
)
_TABLE_TYPE = pa.struct(
    {
        "id": pa.string(),
        "classes": _STRING_LIST_TYPE,
        "headings": _STRING_LIST_TYPE,
        "headers": _STRING_LIST_TYPE,
        "rows": pa.list_(_STRING_LIST_TYPE),
        "links": pa.list_(_LINK_TYPE),
    }
)
_PAGES_PER_BATCH = 256

# Possessive quantifiers prevent backtracking, keeping match time linear in the page size.
_TAG_NAME_END = r"(?=[\s/>])"
_TAG_REST = rf"""{_TAG_NAME_END}(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>?+"""


def _pattern_until_tags(tags: str) -> str:
    """Build a regex matching everything up to the next start or end tag named in ``tags``."""
    return f"(?:[^<]++|<(?!/?(?:{tags}){_TAG_NAME_END}))*+"


_NON_RENDERED_MARKUP = re.compile(
    rf"(?is)<(?:!--.*?(?:-->|\Z)|(script|style){_TAG_NAME_END}.*?(?:</\1\s*>|\Z))"
)
_HEADING_OR_TABLE_TAG = re.compile(
    f"(?i)<(?:h2{_TAG_REST}(?=(?P<heading>{_pattern_until_tags('h2|table')}))"
    f"|table(?P<start>{_TAG_REST})|(?P<end>/table{_TAG_REST}))"
)
_ROW = re.compile(f"(?i)<tr{_TAG_REST}({_pattern_until_tags('tr')})")
_CELL = re.compile(f"(?i)<t[dh]{_TAG_REST}({_pattern_until_tags('t[dh]')})")
_DATA_CELL = re.compile(f"(?i)<td{_TAG_NAME_END}")
_ANCHOR = re.compile(f"(?i)<a({_TAG_REST})({_pattern_until_tags('a')})")
_LINE_BREAK = re.compile(f"(?i)<br{_TAG_REST}")
_TAG = re.compile(rf"</?[a-zA-Z][^\s/>]*+(?:{_TAG_REST})?+")
_OVERLONG_ENTITY = re.compile("&#[0-9]{100,};?")
_ATTRIBUTE = re.compile(
    r"""([^\s/=>]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?+"""
)


def parse_tables(pages_df: DataFrame) -> DataFrame:
    """Replace the ``html`` column with ``tables``, an array of table structs in document order.

    Each struct contains the table's ``id`` and ``classes``; the h2 ``headings`` since the previous
    table; ``headers``, the cell text of the first row if it has no td cells; ``rows``, the cell
    text of all other rows; and ``links``, the first link in each cell, with 1-based positions.
    """
    tables_field = StructField("tables", from_arrow_type(pa.list_(_TABLE_TYPE)))
    return pages_df.mapInArrow(
        _parse_batches, StructType([*pages_df.drop("html").schema, tables_field])
    )


def extract_page_tables(html: str) -> list[dict]:
    """Extract one page's tables as described in `parse_tables`, ignoring comments and scripts."""
    markup = _NON_RENDERED_MARKUP.sub("", html)
    tables = []
    body_stack = []
    headings = []
    offset = 0
    for match in _HEADING_OR_TABLE_TAG.finditer(markup):
        if body_stack:
            body_stack[-1].append(markup[offset : match.start()])
        offset = match.end()
        if match.lastgroup == "heading":
            headings.append(_extract_text(match["heading"]))
        elif match.lastgroup == "start":
            body_stack.append([])
            tables.append((match["start"], body_stack[-1], headings))
            headings = []
        elif body_stack:
            body_stack.pop()
    if body_stack:
        body_stack[-1].append(markup[offset:])
    return [
        _parse_table(tag, "".join(body), table_headings)
        for tag, body, table_headings in tables
    ]


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _PAGES_PER_BATCH):
            pages = batch.slice(start, _PAGES_PER_BATCH)
            tables = [
                extract_page_tables(html or "") for html in pages["html"].to_pylist()
            ]
            tables_array = pa.array(tables, pa.list_(_TABLE_TYPE))
            yield pages.drop_columns("html").append_column("tables", tables_array)


def _parse_table(tag: str, body: str, headings: list[str]) -> dict:
    rows = _ROW.findall(body)
    header_row = rows.pop(0) if rows and not _DATA_CELL.search(rows[0]) else ""
    cells_by_row = [_CELL.findall(row) for row in rows]
    attributes = _parse_attributes(tag)
    return {
        "id": attributes.get("id"),
        "classes": attributes.get("class", "").split(),
        "headings": headings,
        "headers": [_extract_text(cell) for cell in _CELL.findall(header_row)],
        "rows": [[_extract_text(cell) for cell in cells] for cells in cells_by_row],
        "links": (
            list(_extract_first_links(cells_by_row)) if _ANCHOR.search(body) else []
        ),
    }


def _extract_first_links(
    cells_by_row: list[list[str]],
) -> Iterator[tuple[int, int, str, str]]:
    for row_pos, cells in enumerate(cells_by_row, start=1):
        for cell_pos, cell in enumerate(cells, start=1):
            for tag, label in _ANCHOR.findall(cell):
                href = _parse_attributes(tag).get("href")
                if href is not None:
                    yield row_pos, cell_pos, _decode_entities(
                        _TAG.sub("", label)
                    ).strip(), href
                    break


def _parse_attributes(tag: str) -> dict[str, str]:
    """Parse a start tag's attributes, keyed by lowercase name, keeping the first of duplicates."""
    matches = reversed(_ATTRIBUTE.findall(tag))
    return {
        name.lower(): _decode_entities("".join(value_groups))
        for name, *value_groups in matches
    }


def _extract_text(markup: str) -> str:
    """Return the visible text: strip tags, turn line breaks into spaces and collapse whitespace."""
    if "<" in markup:
        markup = _TAG.sub("", _LINE_BREAK.sub(" ", markup))
    return " ".join(_decode_entities(markup).split())


def _decode_entities(text: str) -> str:
    """Decode HTML entities, replacing overlong ones that could exceed Python's int digit limit."""
    return unescape(_OVERLONG_ENTITY.sub("\ufffd", text)) if "&" in text else text
