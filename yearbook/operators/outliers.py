"""The box-plot rule: exact quartiles, fences, whiskers and the values beyond them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from yearbook.operators.ordering import (
    RangePartitionedOrdering,
    Distribution,
    apply_by_group_size,
)
from yearbook.operators.profiling import EPSILON, QUARTILES
from yearbook.operators.relational import join_null_safe
from yearbook.sources.scratch import stage_as_table

# How many interquartile ranges the fences lie outside the box.
IQR_MULTIPLIER = 1.5


class BoxPlot:
    """The box plots of a column for a few groups of any size, from one pass over the rows."""

    def __init__(
        self,
        df: DataFrame,
        groups: Sequence[str],
        column: str,
        weight: str | None = None,
    ) -> None:
        distribution = Distribution(df, groups, column, weight)
        quartiles = distribution.quantiles(QUARTILES)
        self.groups = groups
        self._marked = _flag_outliers(distribution.values, "value", quartiles, groups)

    def stats(self) -> DataFrame:
        """Per group: its size, quartiles and whiskers, and how many of its rows are outliers."""
        return self._marked.groupBy(*self.groups).agg(
            expr("sum(row_count) AS row_count"),
            *[expr(f"max({quartile}) AS {quartile}") for quartile in QUARTILES],
            expr("min(value) FILTER (WHERE NOT is_outlier) AS lower_whisker"),
            expr("max(value) FILTER (WHERE NOT is_outlier) AS upper_whisker"),
            expr("sum(IF(is_outlier, row_count, 0)) AS outlier_count"),
        )

    def outliers(self) -> DataFrame:
        """The distinct outlying values with their fences, counted and ranked in ascending order."""
        values = self._marked.filter("is_outlier")
        return (
            RangePartitionedOrdering(self.groups)
            .number(values, ["value"], "outlier_rank")
            .select(
                *self.groups,
                "outlier_rank",
                "value",
                "row_count",
                "lower_fence",
                "upper_fence",
            )
        )


def find_outliers(df: DataFrame, groups: Sequence[str], column: str) -> DataFrame:
    """The rows that are outliers in their group, with its quartiles and fences.

    This suits many groups of uneven size. The rows are read three times, so materialize them.
    """
    quartiles = apply_by_group_size(
        df, groups, lambda rows, ops: ops.quantiles(rows, column, QUARTILES)
    )
    return (
        _flag_outliers(df, column, quartiles, groups)
        .filter("is_outlier")
        .drop("is_outlier")
    )


def _flag_outliers(
    df: DataFrame, column: str, quartiles: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """The fences are stored first: if they turn out to be few, no row is shuffled to meet them."""
    fences = quartiles.selectExpr(
        "*",
        f"q1 - {IQR_MULTIPLIER} * (q3 - q1) AS lower_fence",
        f"q3 + {IQR_MULTIPLIER} * (q3 - q1) AS upper_fence",
    )
    fenced = join_null_safe(df, stage_as_table(fences), groups, "inner")
    beyond = f"lower_fence - {column} > {EPSILON} OR {column} - upper_fence > {EPSILON}"
    return fenced.withColumn("is_outlier", expr(beyond))
