"""Relational table definitions shared by Spark validation and the database schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's column types and constraints.

    ``foreign_keys`` maps a column to the referenced table, whose primary key has the same name.
    ``max_lengths`` is measured in Unicode code points.
    """

    name: str
    columns: Mapping[str, str]
    primary_key: Sequence[str]
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: Mapping[str, str] = field(default_factory=dict)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns by name, in schema order, and cast to the declared types."""
        return df.selectExpr(
            *[f"CAST({c} AS {t}) AS {c}" for c, t in self.columns.items()]
        )
