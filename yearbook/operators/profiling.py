"""Statistics for summary tables, histograms, density curves and heat maps.

Most operators take long-format input: grouping columns, a double ``value`` and its frequency in
``row_count``. `unpivot_numeric` produces this from a wide table, so one narrow plan profiles any
number of columns. Histograms and density curves compute the value range first and scan their input
more than once, so materialize expensive inputs.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    expr,
    get,
    isnull,
    lit,
    when,
    zeroifnull,
)

from yearbook.functions import quoted
from yearbook.functions.measures import row_weight
from yearbook.functions.text import is_blank
from yearbook.operators.ordering import Distribution, apply_by_group_size
from yearbook.operators.relational import join_null_safe, union_all
from yearbook.sources.literals import literal_map
from yearbook.sources.scratch import materialize, stage_as_table

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Floating-point tolerance for outlier fences, bin edges and density curve heights.
EPSILON = 1e-9
# At this many bandwidths a Gaussian kernel decays to 1e-37, negligible for heights above EPSILON.
_KERNEL_CUTOFF = 13


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Unpivot numeric columns to ``column_name``, ``value`` and ``row_count``, dropping nulls."""
    double_cols = [F.col(quoted(column)).cast("double") for column in columns]
    wide_df = df.select(row_weight(weight).alias("row_count"), *double_cols)
    return wide_df.unpivot("row_count", None, "column_name", "value").filter(
        "value IS NOT NULL"
    )


def profile_columns(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return each column's data type and its row, non-null, null and blank counts in one pass.

    ``weight`` optionally names a frequency weight column.
    """
    names, dtypes = zip(*(column for column in df.dtypes if column[0] != weight))

    def count_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, row_weight(weight))))

    cols = [F.col(quoted(name)) for name in names]
    blank_counts = [
        count_where(is_blank(c)) if dtype == "string" else lit(0)
        for c, dtype in zip(cols, dtypes)
    ]
    totals = df.agg(
        count_where(lit(True)).alias("row_count"),
        array(*(count_where(c.isNotNull()) for c in cols)).alias("filled"),
        array(*blank_counts).alias("blanks"),
    )
    return totals.selectExpr(
        "*", "posexplode(filled) AS (position, non_null_count)"
    ).select(
        get(lit(list(names)), "position").alias("column_name"),
        get(lit(list(dtypes)), "position").alias("data_type"),
        "row_count",
        "non_null_count",
        expr("row_count - non_null_count AS null_count"),
        expr("bigint(blanks[position]) AS blank_count"),
    )


def describe_numeric(values: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the mean, sample stddev, min, max and exact quartiles of ``value`` per group.

    Values are centered on the median before summing, which keeps the standard deviation
    numerically stable for large values with a small spread.
    """
    distribution = Distribution(values, group_cols, "value", "row_count")
    quartiles = stage_as_table(distribution.quantiles(QUARTILES))
    with_quartiles = join_null_safe(distribution.values, quartiles, group_cols, "inner")
    sums = with_quartiles.groupBy(*quartiles.columns).agg(
        expr("sum(row_count) AS n"),
        expr("sum(row_count * (value - median)) AS offsets"),
        expr("sum(row_count * pow(value - median, 2)) AS squares"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
    )
    return sums.selectExpr(
        *group_cols,
        "median + offsets / n AS mean",
        "sqrt(try_divide(squares - offsets * offsets / n, n - 1)) AS std_dev",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def value_counts(labels: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum ``row_count`` per group and non-null ``label``, and add a ``frequency_rank``."""
    counts = labels.filter("label IS NOT NULL").groupBy(*group_cols, "label")
    counts = counts.agg(expr("sum(row_count) AS row_count"))
    counts = materialize(counts.withColumn("_rarity", -F.col("row_count")))
    ranked = apply_by_group_size(
        counts,
        group_cols,
        lambda df, ordering: ordering.number(df, ["_rarity", "label"], "_rank"),
    )
    return ranked.selectExpr(
        *group_cols, "label", "row_count", "int(_rank) AS frequency_rank"
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair over pairwise-complete rows.

    The result is null if a pair has fewer than two such rows or either column is constant on them.
    An input row may summarize ``weight`` rows in which the columns vary independently; it then
    holds their means, plus ``<column>_variance`` for each non-constant column.

    A single pass computes central moments per null pattern and weight. Each pair then merges the
    few groups in which both of its columns are non-null.
    """
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    pairs_sql = ", ".join(
        f"({pair_index}, {a}, {b})" for pair_index, (a, b) in enumerate(pairs)
    )
    # An all-null placeholder row ensures every pair appears, even if the input is empty.
    placeholder = df.sparkSession.range(1, numPartitions=1)
    moments = (
        union_all([_compute_moments(df, columns, pairs, weight), placeholder])
        .selectExpr("*", f"inline(array({pairs_sql})) AS (number, a, b)")
        .withColumn(
            "size", expr("IF(means[a] IS NULL OR means[b] IS NULL, NULL, size)")
        )
    )
    pair_window = Window.partitionBy("a", "b")
    spread_aggs = []
    for side in "ab":
        mean = expr(f"means[{side}]")
        pooled_mean = F.sum(mean * F.col("size")).over(pair_window) / F.sum(
            "size"
        ).over(pair_window)
        moments = moments.withColumn(f"shift_{side}", mean - pooled_mean)
        has_variance = f"min(IF(size > 0, lows[{side}], NULL)) < max(IF(size > 0, highs[{side}], NULL))"
        spread_sql = f"sqrt(sum(size * (variances[{side}] + pow(shift_{side}, 2))))"
        spread_aggs.append(
            expr(f"IF({has_variance}, {spread_sql}, NULL) AS spread_{side}")
        )
    sums = moments.groupBy("a", "b").agg(
        expr("coalesce(sum(size), 0) AS pair_count"),
        expr("sum(size * (covariances[number] + shift_a * shift_b)) AS together"),
        *spread_aggs,
    )
    pearson_sql = "IF(a = b, 1, greatest(least(together / spread_a / spread_b, 1), -1))"
    upper_triangle = sums.selectExpr(
        "*", f"IF(spread_a * spread_b > 0, {pearson_sql}, NULL) AS correlation"
    )
    names = lit(list(columns))
    return upper_triangle.selectExpr(
        "*", "explode(array_distinct(array(a, b))) AS first"
    ).select(
        get(names, "first").alias("measure_a"),
        get(names, expr("a + b - first")).alias("measure_b"),
        "pair_count",
        "correlation",
    )


def histogram(values: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Count `unpivot_numeric` output in equal-width bins; ``bins`` maps columns to bin counts.

    Bins span a column's minimum to its maximum, widened by 0.5 on each side if the two are equal.
    Each bin includes its lower edge, and the last also includes the maximum. Empty bins are kept.
    """
    ranges = _compute_column_ranges(values, bins).selectExpr(
        "column_name",
        "bins",
        "IF(low = high, low - 0.5, low) AS low",
        "IF(low = high, high + 0.5, high) AS high",
        "IF(low = high, 1D, high - low) / bins AS width",
    )
    bin_sql = f"int(least(floor((value - low) / width + {EPSILON}) + 1, bins)) AS bin"
    counts = (
        values.join(broadcast(ranges), "column_name")
        .groupBy("column_name", expr(bin_sql))
        .agg(expr("sum(row_count) AS row_count"))
    )
    all_bins = ranges.selectExpr("*", "explode(sequence(1, bins)) AS bin")
    return all_bins.join(counts, ["column_name", "bin"], "left").selectExpr(
        "column_name",
        "bin",
        "low + (bin - 1) * width AS lower_edge",
        "IF(bin = bins, high, low + bin * width) AS upper_edge",
        "coalesce(row_count, 0) AS row_count",
    )


def density_curve(
    values: DataFrame, bins: Mapping[str, int], points: int = 200
) -> DataFrame:
    """Compute a Gaussian KDE per column of `unpivot_numeric` output, scaled to its `histogram`.

    The density is evaluated at ``points`` evenly spaced grid points from the minimum to the
    maximum, using Scott's rule for the bandwidth. Each value contributes only to the points within
    the kernel cutoff, which narrows as the table grows. Columns with fewer than two distinct values
    are omitted.
    """
    ranges = _compute_column_ranges(values, bins).filter("low < high")
    grouped = values.join(broadcast(ranges), "column_name").groupBy(*ranges.columns)
    kde_params = grouped.agg(
        expr("sum(row_count * pow(value - mean, 2)) AS squares")
    ).selectExpr(
        "*",
        f"(high - low) / {points - 1} AS step",
        "sqrt(squares / (size - 1)) * pow(size, -0.2D) AS bandwidth",
    )
    kde_params = materialize(kde_params)
    frequencies = values.groupBy("column_name", "value").agg(
        expr("sum(row_count) AS copies")
    )
    radius = f"{_KERNEL_CUTOFF} * bandwidth"
    first_index = f"greatest(floor((value - low - {radius}) / step), 0)"
    last_index = f"least(ceil((value - low + {radius}) / step), {points - 1})"
    kernel_sums = (
        frequencies.join(broadcast(kde_params), "column_name")
        .selectExpr(
            "*", f"explode(sequence(int({first_index}), int({last_index}))) AS index"
        )
        .selectExpr("*", "(low + index * step - value) / bandwidth AS distance")
        .groupBy("column_name", "index")
        .agg(expr("sum(copies * exp(-distance * distance / 2)) AS weight"))
    )
    grid = kde_params.selectExpr("*", f"explode(sequence(0, {points - 1})) AS index")
    height = f"weight / (bandwidth * {math.sqrt(math.tau)}D) * (high - low) / bins"
    return grid.join(kernel_sums, ["column_name", "index"], "left").selectExpr(
        "column_name",
        "index + 1 AS point",
        f"IF(index = {points - 1}, high, low + index * step) AS grid_value",
        f"IF({height} >= {EPSILON}, {height}, 0) AS height",
    )


def _compute_moments(
    df: DataFrame,
    columns: Sequence[str],
    pairs: Sequence[tuple[int, int]],
    weight: str | None,
) -> DataFrame:
    """Compute the weighted row count and column moments and ranges per null pattern and weight."""
    cols = [f"double({quoted(column)})" for column in columns]
    variance_cols = [f"{column}_variance" for column in columns]
    within_variances = [
        f"avg({quoted(name)})" if name in df.columns else 0 for name in variance_cols
    ]
    stats = {
        "means": [f"avg({col})" for col in cols],
        "lows": [f"min({col})" for col in cols],
        "highs": [f"max({col})" for col in cols],
        "variances": [
            f"var_pop({col}) + {within}" for col, within in zip(cols, within_variances)
        ],
        "covariances": [
            f"covar_pop({cols[a]}, {cols[b]})" if a < b else "0D" for a, b in pairs
        ],
    }
    weight_col = row_weight(weight)
    return df.groupBy(weight_col, *(isnull(quoted(column)) for column in columns)).agg(
        F.sum(weight_col).alias("size"),
        *(
            expr(f"array({', '.join(exprs)}) AS {name}")
            for name, exprs in stats.items()
        ),
    )


def _compute_column_ranges(values: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Compute the min, max, row count and mean of each column in ``bins``.

    The result has one row per column, so it is safe to broadcast.
    """
    return (
        values.filter(F.col("column_name").isin(*bins))
        .groupBy("column_name")
        .agg(
            expr("min(value) AS low"),
            expr("max(value) AS high"),
            expr("sum(row_count) AS size"),
            expr("sum(row_count * value) / sum(row_count) AS mean"),
        )
        .withColumn("bins", literal_map(bins, "string", "int")[F.col("column_name")])
    )
