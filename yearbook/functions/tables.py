"""Select an HTML table from a page and map its columns to measures.

The input tables come from `yearbook.sources.html_tables.parse_tables`. Lookups return null if no
table matches. Keyword matching is case-sensitive.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_position,
    coalesce,
    exists,
    get,
    lit,
    lower,
    size,
    struct,
    transform,
    when,
)

from yearbook.functions import ColumnOrName


@dataclass(frozen=True)
class ColumnRole:
    """A logical column with required (``holds``) and excluded (``lacks``) header keywords.

    Keywords must be lowercase.
    """

    name: str
    holds: tuple[str, ...]
    lacks: tuple[str, ...] = ()

    def fits(self, header: Column) -> Column:
        """Return whether a lowercase header matches this role."""
        condition = _contains_all(header, self.holds)
        for keyword in self.lacks:
            condition &= ~header.contains(keyword)
        return condition


def find_table_by_id(tables: ColumnOrName, table_id: str) -> Column:
    """Return the first table with the given ID."""
    return get(F.filter(tables, lambda table: table["id"] == table_id), 0)


def find_table_by_header(tables: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Return the first table in which a single header contains all the keywords."""
    return get(
        F.filter(tables, lambda table: _any_contains_all(table["headers"], keywords)), 0
    )


def find_table_after_heading(
    tables: ColumnOrName, keywords: Sequence[str], css_class: str
) -> Column:
    """Return the first table with ``css_class`` after the first heading containing all keywords."""
    heading_matches = transform(
        tables, lambda table: _any_contains_all(table["headings"], keywords)
    )
    candidates = F.slice(tables, position_of(heading_matches, lit(True)), size(tables))
    return get(
        F.filter(candidates, lambda t: array_contains(t["classes"], css_class)), 0
    )


def position_of(items: ColumnOrName, item: str | Column) -> Column:
    """Return the 1-based index of the item's first occurrence in an array, or null if absent."""
    position = array_position(items, item).cast("int")
    return when(position > 0, position)


def resolve_columns(headers: ColumnOrName, roles: Sequence[ColumnRole]) -> Column:
    """Return a struct mapping each role to its 1-based header index, or null if unmatched.

    Headers are assigned greedily, left to right, to the first unassigned role they match. For
    example, 'Yearly % Change' maps to the year role unless an earlier header already matched it.
    """

    def assign_role(assigned: Column, header: Column) -> Column:
        candidates = [
            when(r.fits(header) & ~array_contains(assigned, r.name), r.name)
            for r in roles
        ]
        return array_append(assigned, coalesce(*candidates, lit("")))

    def to_positions(assigned: Column) -> Column:
        return struct(
            *[position_of(assigned, role.name).alias(role.name) for role in roles]
        )

    lowercase_headers = transform(headers, lambda header: lower(header))
    return aggregate(
        lowercase_headers, array().cast("array<string>"), assign_role, to_positions
    )


def _contains_all(text: Column, keywords: Sequence[str]) -> Column:
    condition = lit(True)
    for keyword in keywords:
        condition &= text.contains(keyword)
    return condition


def _any_contains_all(texts: Column, keywords: Sequence[str]) -> Column:
    return exists(texts, lambda text: _contains_all(text, keywords))
