"""Row numbers, lag/lead and exact quantiles within groups of any size.

A window function or exact percentile shuffles each group to a single task. That is cheapest for
most groups, but prohibitive for a skewed one that holds a third of the table.
`SinglePartitionOrdering` and `RangePartitionedOrdering` provide the same operations for these two
cases, and `apply_by_group_size` routes each group to the appropriate one. In all of them,
``order_by`` must uniquely identify the rows within a group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lead, percentile, row_number

from yearbook.functions.measures import row_weight
from yearbook.operators.balance import get_skew_threshold, find_skewed_keys
from yearbook.operators.relational import join_null_safe
from yearbook.sources.scratch import materialize, stage_as_table


class Distribution:
    """Range-partitioned counts of a column's non-null values, for a small number of groups.

    The input is read once. ``values`` exposes each group's distinct ``value``s and their
    ``row_count`` for further analysis. If ``weight`` is given, rows are weighted by that column.
    """

    def __init__(
        self,
        df: DataFrame,
        group_by: Sequence[str],
        column: str,
        weight: str | None = None,
    ) -> None:
        value = col(column).cast("double").alias("value")
        grouped = df.filter(isnotnull(column)).groupBy(*group_by, value)
        value_counts = grouped.agg(F.sum(row_weight(weight)).alias("row_count"))
        self.groups = group_by
        self._sorted = _range_partition_and_sort(value_counts, [*group_by, "value"])
        self.values = self._sorted.drop("_range", "_place")

    def quantiles(self, probs: Mapping[str, float]) -> DataFrame:
        """Compute exact quantiles per group; ``probs`` maps output column names to probabilities.

        Quantile p is at position p * (n - 1) of the sorted values, linearly interpolated. The
        cumulative counts are computed only for the partitions that contain such a position.
        """
        ranks = {
            name: f"{probability}D * (_total - 1)"
            for name, probability in probs.items()
        }
        range_totals = _compute_range_totals(
            self._sorted, self.groups, weight="row_count"
        ).filter(
            " OR ".join(
                f"{r} > _before - 1 AND {r} < _before + _weight" for r in ranks.values()
            )
        )
        range_window = Window.partitionBy(*self.groups, "_range").orderBy("value")
        ranked = _join_range_totals(self._sorted, range_totals, self.groups).withColumn(
            "_through", col("_before") + F.sum("row_count").over(range_window)
        )

        def interpolate(rank: str) -> str:
            lower = f"min(value) FILTER (WHERE _through > floor({rank}))"
            upper = f"min(value) FILTER (WHERE _through > ceil({rank}))"
            return f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))"

        return ranked.groupBy(*self.groups).agg(
            *[expr(f"{interpolate(rank)} AS {name}") for name, rank in ranks.items()]
        )


@dataclass(frozen=True)
class SinglePartitionOrdering:
    """Ordered operations for groups known to be small enough for a single partition."""

    groups: Sequence[str]

    def number(
        self, df: DataFrame, order_by: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add the 1-based row number within each group as ``output_col``."""
        window = Window.partitionBy(*self.groups).orderBy(*order_by)
        return df.withColumn(output_col, row_number().over(window).cast("bigint"))

    def neighbour(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        column: str,
        offset: int,
        output_col: str,
    ) -> DataFrame:
        """Add the lag (``offset`` -1) or lead (1) of ``column`` in each group as ``output_col``."""
        window = Window.partitionBy(*self.groups).orderBy(*order_by)
        return df.withColumn(output_col, lead(column, offset).over(window))

    def quantiles(
        self, df: DataFrame, column: str, probs: Mapping[str, float]
    ) -> DataFrame:
        """Compute exact quantiles of ``column`` per group; see `Distribution.quantiles`."""
        percentiles = percentile(column, list(probs.values())).alias("_found")
        agg_df = df.filter(isnotnull(column)).groupBy(*self.groups).agg(percentiles)
        return agg_df.selectExpr(
            *self.groups, *[f"_found[{i}] {q}" for i, q in enumerate(probs)]
        )


@dataclass(frozen=True)
class RangePartitionedOrdering:
    """The `SinglePartitionOrdering` operations for a few large groups that span many partitions.

    Rows are sorted into range partitions of similar size. Only one summary row per partition and
    group has to be combined across partitions.
    """

    groups: Sequence[str]

    def number(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        output_col: str,
        size: str | None = None,
    ) -> DataFrame:
        """See `SinglePartitionOrdering.number`. ``size`` optionally names a group size column."""
        sorted_df = _range_partition_and_sort(df, [*self.groups, *order_by])
        range_totals = _compute_range_totals(sorted_df, self.groups, weight="1")
        joined = _join_range_totals(sorted_df, range_totals, self.groups)
        new_columns = [expr(f"_before + _place - _first + 1 AS {output_col}")]
        if size:
            new_columns.append(col("_total").alias(size))
        return joined.select(*df.columns, *new_columns)

    def neighbour(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        column: str,
        offset: int,
        output_col: str,
    ) -> DataFrame:
        """See `SinglePartitionOrdering.neighbour`.

        The sorted rows are split into blocks, and boundary rows are copied to the adjacent block.
        """
        block_size = get_skew_threshold(df.sparkSession)
        block_id = f"_number DIV {block_size}"
        overlap_block_id = f"(_number - ({offset})) DIV {block_size}"
        blocks = add_global_row_number(
            df, [*self.groups, *order_by], "_number"
        ).selectExpr(
            "*",
            f"explode(array_distinct(array({block_id}, {overlap_block_id}))) AS _block",
        )
        block_ordering = SinglePartitionOrdering(["_block", *self.groups])
        shifted = block_ordering.neighbour(
            blocks, ["_number"], column, offset, output_col
        )
        return shifted.filter(f"_block = {block_id}").drop("_block", "_number")

    def quantiles(
        self, df: DataFrame, column: str, probs: Mapping[str, float]
    ) -> DataFrame:
        """See `SinglePartitionOrdering.quantiles`."""
        return Distribution(df, self.groups, column).quantiles(probs)


Ordering = SinglePartitionOrdering | RangePartitionedOrdering


def apply_by_group_size(
    df: DataFrame,
    group_by: Sequence[str],
    func: Callable[[DataFrame, Ordering], DataFrame],
) -> DataFrame:
    """Apply ``func`` to small and skewed groups separately, each with the appropriate `Ordering`.

    Group sizes are counted first, so an expensive input should be materialized.
    """
    skewed_keys = find_skewed_keys(df, group_by)
    if skewed_keys.isEmpty():
        return func(df, SinglePartitionOrdering(group_by))
    small_df = func(
        join_null_safe(df, skewed_keys, group_by, "left_anti"),
        SinglePartitionOrdering(group_by),
    )
    skewed_df = func(
        join_null_safe(df, skewed_keys, group_by, "left_semi"),
        RangePartitionedOrdering(group_by),
    )
    return small_df.unionByName(skewed_df)


def add_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number as ``output_col`` without a single-partition shuffle.

    Rows are sorted into range partitions, whose row counts determine each one's starting number.
    """
    sorted_df = _range_partition_and_sort(df, order_by)
    stats_df = sorted_df.groupBy("_range").agg(expr("count(*)"), F.min("_place"))
    range_stats = sorted(stats_df.collect())
    starts = accumulate((size for _, size, _ in range_stats), initial=1)
    offsets = {
        index: start - first_id
        for (index, _, first_id), start in zip(range_stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    return sorted_df.select(
        *df.columns, expr(f"_place + array({offsets_sql})[_range] AS {output_col}")
    )


def _range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort rows, adding ``_range`` (partition ID) and ``_place`` (consecutive within a partition).

    Range boundaries vary between executions, so the result is checkpointed to fix the partitioning.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _place",
        )
    )


def _compute_range_totals(
    df: DataFrame, group_by: Sequence[str], weight: str
) -> DataFrame:
    """Sum ``weight`` per group and partition.

    ``_weight`` covers this partition, ``_before`` the preceding ones, and ``_total`` all of them.
    """
    group_window = Window.partitionBy(*group_by)
    running_total = F.sum("_weight").over(group_window.orderBy("_range"))
    range_totals = df.groupBy(*group_by, "_range").agg(
        expr(f"sum({weight}) AS _weight"), expr("min(_place) AS _first")
    )
    return range_totals.withColumns(
        {
            "_before": running_total - col("_weight"),
            "_total": F.sum("_weight").over(group_window),
        }
    )


def _join_range_totals(
    df: DataFrame, totals: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Join the partition totals, staging them so that Spark broadcasts them if small enough."""
    return join_null_safe(df, stage_as_table(totals), [*group_by, "_range"], "inner")
