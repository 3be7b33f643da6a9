"""Operators on yearly time series.

Inputs have one row per entity and year, so each window partition is bounded by the number of
years, regardless of how many raw rows the entity had.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, last, lit, struct, when

from yearbook.operators.relational import union_all


def year_window(entity: str) -> WindowSpec:
    """Return a window partitioned by ``entity`` and ordered by year."""
    return Window.partitionBy(entity).orderBy("year")


def with_lagged_columns(series: DataFrame, entity: str, *columns: str) -> DataFrame:
    """Add ``previous_year`` and ``previous_<column>`` from the entity's preceding row."""
    window = year_window(entity)
    return series.withColumns(
        {f"previous_{c}": lag(c).over(window) for c in ("year", *columns)}
    )


def assign_run_ids(series: DataFrame, entity: str, continues: Column) -> DataFrame:
    """Add a per-entity ``run`` ID that increments on each row where ``continues`` is not true."""
    run_start_flag = when(continues, 0).otherwise(1)
    return series.withColumn("run", F.sum(run_start_flag).over(year_window(entity)))


def join_as_of(
    base: DataFrame, entity: str, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """As-of join each base row to the latest row of each source at or before its year.

    Each source becomes a struct column named after it, null if there is no match. The inputs are
    unioned and forward-filled in one window pass, which avoids a range join on year.
    """
    source_structs = [
        source.select(entity, "year", struct(*source.drop(entity).columns).alias(name))
        for name, source in sources.items()
    ]
    timeline = union_all([base.withColumn("_is_base", lit(True)), *source_structs])
    window = year_window(entity).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward_filled = {
        name: last(name, ignorenulls=True).over(window) for name in sources
    }
    return timeline.withColumns(forward_filled).filter("_is_base").drop("_is_base")


def interpolate(series: DataFrame, entity: str, value: str, max_gap: int) -> DataFrame:
    """Linearly interpolate missing years between observations at most ``max_gap`` years apart.

    Return the entity, ``year``, the value as a double and ``is_observed``.
    """
    observed = series.select(entity, "year", col(value).cast("double").alias("value"))
    with_gaps = with_lagged_columns(observed, entity, "value").withColumn(
        "gap", expr("bigint(year) - previous_year")
    )
    exploded = with_gaps.selectExpr(
        "*",
        f"explode(sequence(0, int(IF(gap <= {max_gap}, gap - 1, 0)))) AS years_back",
    )
    interpolated_sql = (
        "previous_value + (value - previous_value) * (gap - years_back) / gap"
    )
    return exploded.selectExpr(
        entity,
        "year - years_back AS year",
        f"IF(years_back = 0, value, {interpolated_sql}) AS {value}",
        "years_back = 0 AS is_observed",
    )
