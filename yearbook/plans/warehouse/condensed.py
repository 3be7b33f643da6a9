"""Pre-aggregated panel for summary statistics, using row weights instead of join fan-out.

The facts for a country-year are the Cartesian product of its rows in each source. Every value of an
indicator appears equally often in that product, so a single row can represent it, with each
indicator's mean and variance and the fact count as its weight. Any number of duplicates can then be
aggregated before the shuffle. Results are exact for the means and correlations of the indicators,
and for any statistic of the other columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from yearbook.domain import CONFLICT_LEVELS, COUNTRY_YEAR, LOW_CONFLICT
from yearbook.operators.balance import add_group_aggregate
from yearbook.operators.relational import numeric_columns, union_all
from yearbook.plans.intake.current import with_continent
from yearbook.plans.warehouse.panel import build_panel_base, prepare_sources
from yearbook.sources import feeds
from yearbook.sources.feeds import Feed


def build_aggregated_panel(
    base: DataFrame, sources: Mapping[Feed, DataFrame], variances: bool = False
) -> DataFrame:
    """Build the `with_indicators` panel with one row per base row, conflict level and religion.

    ``base`` must have a ``row_id`` column. ``weight`` is the number of facts a row represents. If
    ``variances`` is set, ``<indicator>_variance`` holds the variance across those facts.
    """
    source_rows = union_all(sources.values())
    measures = numeric_columns(source_rows, exclude=COUNTRY_YEAR)
    measure_aggs = [
        _mean_and_variance_sql(name) if variances else f"avg({name}) AS {name}"
        for name in measures
    ]
    combinations = " * ".join(
        f"greatest(double(count({name})), 1)" for name in measures
    )
    level_counts = [
        f"('{level}', count_if(conflict_level = '{level}'))"
        for level in CONFLICT_LEVELS
    ]
    summary = expr(f"""struct(
            struct({", ".join(measure_aggs)}) AS figures,
            {combinations} AS combinations,
            filter(array({", ".join(level_counts)}), level -> level.col2 > 0) AS levels,
            collect_set(dominant_religion) AS religions
        ) AS summary""")
    return (
        add_group_aggregate(
            base, COUNTRY_YEAR, summary, spread_by=["row_id"], over=source_rows
        )
        .selectExpr("*", "inline_outer(summary.levels) AS (level, reports)")
        .selectExpr(
            *base.columns,
            "summary.figures.*",
            f"coalesce(level, '{LOW_CONFLICT}') AS conflict_level",
            "explode_outer(summary.religions) AS religion",
            "coalesce(summary.combinations, 1) * coalesce(reports, 1) AS weight",
        )
    )


def read_aggregated_panel(
    spark: SparkSession,
    data_dir: str,
    continents: bool = False,
    variances: bool = False,
) -> DataFrame:
    """Run `build_aggregated_panel` on the archived history, optionally adding ``continent``."""
    inputs = feeds.read_tables(spark, data_dir, feeds.FEEDS)
    base = build_panel_base(inputs[feeds.HISTORY], carry=["row_id"])
    panel = build_aggregated_panel(base, prepare_sources(base, inputs), variances)
    return (
        with_continent(panel, feeds.CONTINENTS.read(spark, data_dir))
        if continents
        else panel
    )


def _mean_and_variance_sql(column: str) -> str:
    """Return mean and variance SQL aggregates that avoid rounding error for constant values."""
    is_constant = f"min({column}) = max({column})"
    return (
        f"IF({is_constant}, min({column}), avg({column})) AS {column}, "
        f"IF({is_constant}, 0, var_pop({column})) AS {column}_variance"
    )
