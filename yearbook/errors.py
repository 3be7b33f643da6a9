"""Failures that a job reports before it changes anything."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """An input lacks columns that a job needs."""


class MissingSettingError(RuntimeError):
    """The session lacks a setting that a job needs."""


class ConstraintViolationError(RuntimeError):
    """Rows that were offered to a strict load break a constraint."""


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> DataFrame:
    """Return ``df`` if it has all the columns, else name the absent ones and their ``source``."""
    present = set(df.columns)
    absent = [column for column in columns if column not in present]
    if absent:
        raise MissingColumnsError(f"{source} lacks the columns {absent}")
    return df
