"""Star schema profiling: summary statistics and chart data, computed without sampling.

Functions that accept ``weight_col`` also support pre-aggregated rows, where the weight is the
number of facts a row represents. All jobs use weights to avoid expanding duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from yearbook.catalog import job
from yearbook.functions.measures import row_weight
from yearbook.operators import profiling
from yearbook.operators.outliers import BoxPlot
from yearbook.operators.panel import Panel
from yearbook.operators.relational import top_n_rows, numeric_columns, union_all
from yearbook.plans.intake.current import with_continent
from yearbook.plans.warehouse.build import (
    StarSchema,
    read_star_schema,
    build_religion_dimension,
)
from yearbook.plans.warehouse.condensed import read_aggregated_panel
from yearbook.plans.warehouse.panel import build_panel_base
from yearbook.plans.warehouse.schema import FACT, MEASURES, TABLES, Warehouse
from yearbook.session import map_concurrently
from yearbook.sources import feeds
from yearbook.sources.scratch import stage_as_table
from yearbook.sources.store import Store

PREVIEW_ROWS = 5
YEAR_BINS = 20
MEASURE_BINS = {"population": 30, "growth_rate": 20}


def column_profiles(warehouse: Warehouse, weight_col: str | None = None) -> DataFrame:
    """Profile each table's columns: data type, null count and, if numeric, summary statistics.

    If ``weight_col`` is set, the fact table must be the output of `weighted_facts`.
    """
    profile_dfs, value_dfs = [], []
    for spec, df in zip(TABLES, warehouse):
        table_name = lit(spec.name).alias("table_name")
        table_weight_col = weight_col if spec is FACT else None
        profile_df = profiling.profile_columns(df, table_weight_col).drop("blank_count")
        if table_weight_col:
            # Every fact has a year, so the maximum non-null count equals the row count.
            row_count = F.max("non_null_count").over(Window.partitionBy(lit(0)))
            profile_df = profile_df.withColumn("row_count", row_count)
            profile_df = profile_df.withColumn(
                "null_count", expr("row_count - non_null_count")
            )
        values_df = profiling.unpivot_numeric(
            df, numeric_columns(df, [table_weight_col]), table_weight_col
        )
        profile_dfs.append(profile_df.select(table_name, "*"))
        value_dfs.append(values_df.select(table_name, "*"))
    key_cols = ["table_name", "column_name"]
    stats_df = profiling.describe_numeric(union_all(value_dfs), key_cols)
    return union_all(profile_dfs).join(stats_df, key_cols, "left")


def weighted_facts(star: StarSchema, panel: Panel) -> DataFrame:
    """Return partial fact rows, with ``weight`` counting the facts that share their values."""
    return panel.weighted(star.defaults).select(*FACT.columns, "weight")


def preview_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the first rows of each table, ordered by primary key."""
    return {
        f"{spec.name}_preview": top_n_rows(df, PREVIEW_ROWS, spec.primary_key)
        for spec, df in zip(TABLES, warehouse)
    }


def category_counts(
    places_df: DataFrame,
    religions_df: DataFrame,
    facts_df: DataFrame,
    weight_col: str | None = None,
) -> DataFrame:
    """Count countries per continent, religions per class and facts per conflict level."""

    def select_labels(
        df: DataFrame, column: str, weight_col: str | None = None
    ) -> DataFrame:
        weighted_df = df.select(lit(column), column, row_weight(weight_col))
        return weighted_df.toDF("column_name", "label", "row_count")

    label_dfs = [
        select_labels(places_df, "continent"),
        select_labels(religions_df, "religion_class"),
        select_labels(facts_df, "conflict_level", weight_col),
    ]
    return profiling.value_counts(union_all(label_dfs), ["column_name"])


def fact_histograms(facts_df: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Compute histograms of distinct ``year`` values, population and growth rate."""
    years_df = profiling.unpivot_numeric(facts_df.select("year").distinct(), ["year"])
    values_df = years_df.unionByName(
        profiling.unpivot_numeric(facts_df, list(MEASURE_BINS), weight_col)
    )
    return profiling.histogram(values_df, {"year": YEAR_BINS, **MEASURE_BINS})


def fact_densities(facts_df: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Compute density curves for population and growth rate, scaled to their histograms."""
    values_df = profiling.unpivot_numeric(facts_df, list(MEASURE_BINS), weight_col)
    return profiling.density_curve(values_df, MEASURE_BINS)


def column_box_plots(df: DataFrame, weight_col: str | None = None) -> BoxPlot:
    """Build a box plot for each numeric column, keyed by ``column_name``."""
    values_df = profiling.unpivot_numeric(
        df, numeric_columns(df, [weight_col]), weight_col
    )
    return BoxPlot(values_df, ["column_name"], "value", "row_count")


@job
def profile_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile every column of the four tables and publish a preview of each table."""
    star = read_star_schema(spark, data_dir, feeds.STAR_INPUTS)
    dimensions = star.dimensions()
    panel = star.panel()

    def publish_previews() -> None:
        head_df = panel.leading(PREVIEW_ROWS, ["time_id", "place_id"])
        preview_df = head_df.fillna(star.defaults).select(*FACT.columns)
        Store(spark, output).publish(preview_tables(Warehouse(*dimensions, preview_df)))

    def compute_profiles() -> DataFrame:
        facts_df = stage_as_table(weighted_facts(star, panel))
        return column_profiles(Warehouse(*dimensions, facts_df), "weight")

    return map_concurrently(
        spark, lambda step: step(), [compute_profiles, publish_previews]
    )[0]


@job
def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per continent, religion class and conflict level, most frequent first."""
    countries_df = (
        build_panel_base(feeds.HISTORY.read(spark, data_dir))
        .select("country")
        .distinct()
    )
    places_df = with_continent(countries_df, feeds.CONTINENTS.read(spark, data_dir))
    facts_df = read_aggregated_panel(spark, data_dir)
    religions_df = build_religion_dimension(feeds.RELIGION.read(spark, data_dir))
    counts_df = category_counts(places_df, religions_df, facts_df, "weight")
    return counts_df.orderBy("column_name", "frequency_rank")


@job
def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the nine measures, excluding nulls pairwise."""
    facts_df = read_aggregated_panel(spark, data_dir, variances=True)
    return profiling.correlation_matrix(facts_df, list(MEASURES), "weight")


@job
def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of distinct years, population and growth rate."""
    facts_df = read_aggregated_panel(spark, data_dir).select(
        "year", *MEASURE_BINS, "weight"
    )
    return fact_histograms(stage_as_table(facts_df), "weight")


@job
def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density curves of population and growth rate to overlay on their histograms."""
    facts_df = read_aggregated_panel(spark, data_dir).select(*MEASURE_BINS, "weight")
    return fact_densities(stage_as_table(facts_df), "weight")


@job
def growth_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of population growth for each conflict level."""
    facts_df = read_aggregated_panel(spark, data_dir)
    return BoxPlot(facts_df, ["conflict_level"], "growth_rate", "weight").stats()


@job
def column_outliers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the outliers in every numeric fact column and publish the ``box_stats`` table."""
    star = read_star_schema(spark, data_dir)
    box_plots = column_box_plots(weighted_facts(star, star.panel()), "weight")
    Store(spark, output).publish({"box_stats": box_plots.stats()})
    return box_plots.outliers()
