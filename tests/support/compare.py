"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

Rows = DataFrame | pa.Table | Sequence[Mapping]


def as_dicts(rows: Rows) -> list[dict]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def as_tuples(rows: Rows) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls last."""
    values = [tuple(row.values()) for row in as_dicts(rows)]
    return sorted(values, key=lambda row: [(value is None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual: Rows, expected: Rows, may_be_empty: bool = False) -> None:
    """Assert the same columns in the same order, and the same rows including duplicates."""
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        actual = actual.toArrow()
        schemas = [
            list(zip(t.schema.names, t.schema.types)) for t in (actual, expected)
        ]
        assert schemas[0] == schemas[1], f"columns {schemas[0]}, expected {schemas[1]}"
    actual, expected = (
        sorted(as_dicts(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        assert list(found) == list(
            wanted
        ), f"columns {list(found)}, expected {list(wanted)}"
        assert all(
            map(_close, found.values(), wanted.values())
        ), f"{found}\nexpected {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    assert expected or may_be_empty, "there were no rows to compare"


def _row_sort_key(row: Mapping) -> tuple:
    non_float_key = [
        "" if isinstance(value, float) else str(value) + "." for value in row.values()
    ]
    return non_float_key, [
        float(f"{value:.9g}") for value in row.values() if isinstance(value, float)
    ]


def _close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-10)
    return found == wanted
