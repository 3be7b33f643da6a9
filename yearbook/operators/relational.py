"""Reshaping, lookups and small aggregations that take more than one DataFrame call."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    max_by,
    posexplode,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from yearbook.functions import ColumnOrName, as_column, quoted
from yearbook.functions.measures import percent_of
from yearbook.sources.literals import literal_table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns that are not in ``exclude``."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def with_non_null_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is expensive to compute, and drop the rows where it is null."""
    # The explode blocks predicate pushdown, which would duplicate the expression in the filter.
    return df.withColumn(name, explode(array(value))).filter(isnotnull(name))


def collect_distinct_values(
    df: DataFrame, column: str, most: int = 1000
) -> list | None:
    """Collect a column's sorted, distinct non-null values for use in filtering other scans.

    Return None if there are more than ``most`` values.
    """
    rows = df.select(column).dropna().distinct().limit(most + 1).collect()
    return sorted(row[0] for row in rows) if len(rows) <= most else None


def array_of(
    columns: Sequence[str], data_type: str, null_as: str | None = None
) -> Column:
    """Build an array of the columns cast to ``data_type``; ``null_as`` is SQL to replace nulls."""
    items = [f"CAST({quoted(column)} AS {data_type})" for column in columns]
    if null_as:
        items = [f"coalesce({item}, {null_as})" for item in items]
    return expr(f"array({', '.join(items)})")


def unpivot_counts(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    read: Callable[[Column], Column] = as_column,
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``id_cols``, ``ordinal`` (1-based), ``name`` and ``value``.

    Nulls are kept. ``read`` parses each cell from its string form; it is compiled once rather than
    once per column.
    """
    exploded = df.select(
        *id_cols, posexplode(array_of(columns, "string")).alias("_index", "_cell")
    )
    return exploded.select(
        *id_cols,
        expr("_index + 1 AS ordinal"),
        get(lit(list(columns)), "_index").alias("name"),
        read(col("_cell")).alias("value"),
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Inner- or left-join on identically named keys using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(right_key)}"
        for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), expr(condition), how).drop(
        *right_keys.values()
    )


def join_lookup(
    df: DataFrame,
    key: str,
    lookup_df: DataFrame,
    defaults: Mapping[str, str] | None = None,
) -> DataFrame:
    """Left-join a lookup table with one row per key; unmatched rows get ``defaults`` or null.

    Spark broadcasts the lookup table if it is small enough and shuffles it otherwise.
    """
    joined = df.join(lookup_df, key, "left")
    return joined.fillna(dict(defaults)) if defaults else joined


def reindex_domain(
    df: DataFrame, key: str, domain: Sequence, position: str
) -> DataFrame:
    """Reindex to one row per ``domain`` value, in order, with a 1-based ``position`` column.

    Values missing from ``df`` get nulls, and rows with keys outside the domain are dropped.
    """
    schema = f"{key} {df.schema[key].dataType.simpleString()}, {position} int"
    domain_rows = [(level, index) for index, level in enumerate(domain, start=1)]
    return (
        literal_table(df.sparkSession, domain_rows, schema)
        .join(df, key, "left")
        .orderBy(position)
    )


def grouped_mean(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, ColumnOrName],
    weight: str | None = None,
) -> DataFrame:
    """Compute means per group, ignoring nulls separately for each measure.

    ``measures`` maps output names to input columns. ``weight`` optionally names a frequency weight
    column.
    """

    def mean(measure: Column) -> Column:
        if weight is None:
            return avg(measure)
        non_null_weight = when(isnotnull(measure), col(weight))
        return F.sum(measure * non_null_weight) / F.sum(non_null_weight)

    return df.groupBy(*keys).agg(
        *[mean(as_column(m)).alias(name) for name, m in measures.items()]
    )


def partial_cube(
    df: DataFrame, fixed_cols: Sequence[str], cube_cols: Sequence[str]
) -> GroupedData:
    """Group by ``fixed_cols`` combined with every subset of ``cube_cols``."""
    subsets = [
        subset
        for n in range(len(cube_cols) + 1)
        for subset in combinations(cube_cols, n)
    ]
    return df.groupingSets(
        [[*fixed_cols, *subset] for subset in subsets], *fixed_cols, *cube_cols
    )


def minmax_scale(df: DataFrame, column: str) -> DataFrame:
    """Rescale a column to 0-100 over the whole table; a constant column becomes null."""
    bounds = df.agg(
        struct(F.min(column).alias("low"), F.max(column).alias("high"))
    ).scalar()
    scaled = percent_of(col(column) - bounds["low"], bounds["high"] - bounds["low"])
    return df.withColumn(column, scaled)


def group_argmax(label: ColumnOrName, value: str, order: str) -> Column:
    """Aggregate to the ``label`` with the highest ``value``, breaking ties by lowest ``order``."""
    return max_by(label, struct(value, -col(order)))


def top_n_rows(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows by ``order``; the other columns break ties deterministically."""
    return df.orderBy(*order, *[c for c in df.columns if c not in order]).limit(n)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int, rank: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in column ``rank``.

    For ``n`` up to 1,000, Spark limits each group to ``n`` rows per task before the shuffle, so
    large groups do not cause skew.
    """
    ranked = df.withColumn(
        rank, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank) <= n)
