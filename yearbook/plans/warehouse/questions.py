"""Standard analytical queries on religion, conflict and development.

Each query takes facts that include its grouping attributes: either `Warehouse.facts` for a stored
warehouse, or a pre-aggregated panel with its ``weight_col``, which avoids surrogate keys and row
expansion. Means are not population-weighted, and each mean ignores nulls independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearbook.catalog import job
from yearbook.domain import CONFLICT_LEVELS, UNREPORTED_RELIGION_CLASS
from yearbook.functions.measures import percent_of, rescale_unit
from yearbook.operators.relational import grouped_mean, reindex_domain
from yearbook.plans.intake.religion import classify_religion
from yearbook.plans.warehouse.condensed import read_aggregated_panel
from yearbook.plans.warehouse.load import load_archive
from yearbook.plans.warehouse.views import run_sql
from yearbook.sources.store import Store

GDP_AND_HEALTH_QUERY = """
    SELECT religion_class,
           avg(gdp_per_capita) AS mean_gdp,
           avg(life_expectancy) AS mean_life_expectancy,
           avg(mortality_rate) AS mean_mortality
    FROM fact_population JOIN dim_religion USING (religion_id)
    GROUP BY religion_class
"""


def means_by_religion(facts_df: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Compute mean GDP, life expectancy and mortality per ``religion_class``."""
    measures = {
        "mean_gdp": "gdp_per_capita",
        "mean_life_expectancy": "life_expectancy",
        "mean_mortality": "mortality_rate",
    }
    return grouped_mean(facts_df, ["religion_class"], measures, weight_col)


def urban_rate_by_year(facts_df: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Average the per-fact urbanization rate, grouped and sorted by ``year``, ``religion_class``.

    Facts with a population of 0 have a null rate and do not contribute to the mean.
    """
    group_cols = ["year", "religion_class"]
    measures = {"urban_rate": percent_of("urban_population", "population")}
    return grouped_mean(facts_df, group_cols, measures, weight_col).orderBy(*group_cols)


def means_by_conflict_level(
    facts_df: DataFrame, weight_col: str | None = None
) -> DataFrame:
    """Compute mean total and urban population (millions) and GDP, from low to high conflict."""
    measures = {
        "mean_population_millions": rescale_unit("population", 1e6),
        "mean_urban_millions": rescale_unit("urban_population", 1e6),
        "mean_gdp": "gdp_per_capita",
    }
    means_df = grouped_mean(facts_df, ["conflict_level"], measures, weight_col)
    return reindex_domain(
        means_df, "conflict_level", CONFLICT_LEVELS, position="level_order"
    )


def mortality_by_continent(
    facts_df: DataFrame, weight_col: str | None = None
) -> DataFrame:
    """Compute mean mortality per ``religion_class`` and ``continent``."""
    group_cols = ["religion_class", "continent"]
    return grouped_mean(
        facts_df, group_cols, {"mean_mortality": "mortality_rate"}, weight_col
    )


@job
def indicators_by_religion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean GDP, life expectancy and mortality across classes of dominant religion."""
    return means_by_religion(
        _with_religion_class(read_aggregated_panel(spark, data_dir)), "weight"
    )


@job
def urbanization_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean urbanization rate per year for each class of dominant religion."""
    return urban_rate_by_year(
        _with_religion_class(read_aggregated_panel(spark, data_dir)), "weight"
    )


@job
def conflict_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean population, urban population and GDP across the three conflict levels."""
    return means_by_conflict_level(read_aggregated_panel(spark, data_dir), "weight")


@job
def mortality_by_region_religion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean mortality by continent and class of dominant religion."""
    panel_df = read_aggregated_panel(spark, data_dir, continents=True)
    return mortality_by_continent(_with_religion_class(panel_df), "weight")


@job
def wealth_and_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the warehouse and query GDP and health indicators per religion class with SQL."""
    warehouse = load_archive(spark, data_dir, Store(spark, output))
    return run_sql(warehouse, GDP_AND_HEALTH_QUERY)


def _with_religion_class(panel_df: DataFrame) -> DataFrame:
    classified_df = panel_df.withColumn("religion_class", classify_religion("religion"))
    return classified_df.fillna({"religion_class": UNREPORTED_RELIGION_CLASS})
