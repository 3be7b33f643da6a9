"""Small lookup tables defined in code, such as the levels of a categorical column."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit, map_from_entries
from pyspark.sql.types import ArrayType, StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed rows of numbers, strings and booleans as a literal in the query plan.

    Unlike a DataFrame created from a Python list, the optimizer knows it is small when planning
    joins, and it needs no Python workers on the executors.
    """
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    return spark.tvf.inline(from_json(lit(rows_json), ArrayType(row_type)))


def literal_map(entries: Mapping, key_type: str, value_type: str) -> Column:
    """Convert a small dictionary to a literal map column."""
    entries_json = json.dumps(
        [{"key": key, "value": value} for key, value in entries.items()]
    )
    entry_type = f"struct<key: {key_type}, value: {value_type}>"
    return map_from_entries(from_json(lit(entries_json), f"array<{entry_type}>"))
