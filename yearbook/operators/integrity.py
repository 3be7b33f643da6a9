"""Spark checks for the relational integrity constraints that Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    char_length,
    explode,
    expr,
    isnotnull,
    isnull,
    when,
)

from yearbook.sources.scratch import stage_as_table
from yearbook.sources.table_spec import TableSpec


def find_duplicate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    return (
        df.groupBy(*columns).agg(expr("count(*) AS row_count")).filter("row_count > 1")
    )


def find_orphan_rows(
    df: DataFrame, parent: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows whose foreign key contains no nulls and has no match in ``parent``."""
    return df.dropna(subset=list(columns)).join(parent, list(columns), "left_anti")


def not_null_rules(columns: Sequence[str]) -> dict[str, Column]:
    """Build NOT NULL rules for use with `broken_rules`."""
    return {f"required:{column}": isnull(column) for column in columns}


def max_length_rules(limits: Mapping[str, int]) -> dict[str, Column]:
    """Build maximum string length rules for use with `broken_rules`."""
    return {
        f"too_long:{column}": char_length(column) > n for column, n in limits.items()
    }


def broken_rules(rules: Mapping[str, Column]) -> Column:
    """Return an array of the names of the violated rules, i.e. those whose condition is true."""
    rule_names = [
        when(is_violated, name).otherwise("") for name, is_violated in rules.items()
    ]
    return array_remove(array(*rule_names), "")


def list_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return one row per input row and violated ``rule``; valid rows are omitted."""
    invalid_df = df.filter(reduce(or_, rules.values()))
    return invalid_df.withColumn("rule", explode(broken_rules(rules)))


def flag_violations(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Add ``broken_rules``, an array of the constraints each row violates (empty if valid).

    All rows with a duplicate primary key are flagged, as there is no way to tell which is correct.
    ``parents`` holds the valid rows of the tables referenced by the foreign keys.

    Keys are counted first and only the duplicates are joined back, so ``df`` is read more than once
    and should come from a stored table.
    """
    primary_key = list(spec.primary_key)
    rules = {**not_null_rules(primary_key), **max_length_rules(spec.max_lengths)}

    duplicate_keys = find_duplicate_keys(df, primary_key).withColumnRenamed(
        "row_count", "_repeats"
    )
    joined = df.join(stage_as_table(duplicate_keys), primary_key, "left")
    rules["primary_key"] = isnotnull("_repeats")

    for column, parent in spec.foreign_keys.items():
        parent_keys = parents[parent].selectExpr(column, f"true AS _has_{column}")
        joined = joined.join(parent_keys, column, "left")
        rules[f"foreign_key:{column}"] = expr(
            f"{column} IS NOT NULL AND _has_{column} IS NULL"
        )

    return joined.select(*df.columns, broken_rules(rules).alias("broken_rules"))
