"""Income, health and education indicators. Inputs have one row per country and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from yearbook.catalog import job
from yearbook.domain import COUNTRY_YEAR
from yearbook.functions.measures import safe_divide
from yearbook.operators.ordering import RangePartitionedOrdering
from yearbook.operators.series import join_as_of
from yearbook.plans.intake import current
from yearbook.sources import feeds

INCOME_GROUPS = 10


def population_weighted_means(panel: DataFrame) -> DataFrame:
    """Compute population-weighted means per year and ``continent``.

    Nulls are ignored separately for each measure, so each also reports the population it covers.
    """
    output_cols = {
        "gdp_per_capita": ("weighted_gdp", "gdp_population"),
        "life_expectancy": ("weighted_life_expectancy", "life_population"),
    }
    aggregates = [F.sum("population").alias("population")]
    for measure, (mean_col, coverage_col) in output_cols.items():
        total_weight = expr(f"sum(IF({measure} IS NULL, 0, population))")
        weighted_sum = expr(f"sum({measure} * population)")
        aggregates += [
            safe_divide(weighted_sum, total_weight).alias(mean_col),
            total_weight.alias(coverage_col),
        ]
    return panel.filter("population > 0").groupBy("year", "continent").agg(*aggregates)


def life_expectancy_by_income_decile(panel: DataFrame) -> DataFrame:
    """Compute mean life expectancy per year and decile of countries by GDP per capita.

    Each year contains every country, so the ranking is range-partitioned across many tasks.
    """
    ranked = RangePartitionedOrdering(["year"]).number(
        panel, ["gdp_per_capita", "country"], "rank", size="ranked"
    )
    decile = expr(f"int({INCOME_GROUPS} * (rank - 1) DIV ranked) + 1 AS decile")
    return ranked.groupBy("year", decile).agg(
        expr("count(*) AS countries"),
        expr("min(gdp_per_capita) AS min_gdp"),
        expr("max(gdp_per_capita) AS max_gdp"),
        expr("avg(life_expectancy) AS mean_life_expectancy"),
    )


def theil_indices(panel: DataFrame) -> DataFrame:
    """Compute the population-weighted Theil index of income per year.

    Each person is assigned their country's GDP per capita. The index is 0 under perfect equality
    and decomposes into between-``continent`` and within-``continent`` components.
    """
    valid_countries = panel.filter("population > 0 AND gdp_per_capita > 0")
    continent_totals = valid_countries.groupBy("year", "continent").agg(
        expr("count(*) AS countries"),
        expr("sum(double(population)) AS people"),
        expr("sum(population * gdp_per_capita) AS income"),
        expr("sum(population * gdp_per_capita * ln(gdp_per_capita)) AS weighted_log"),
    )
    world_log_mean = "ln(sum(income) / sum(people))"
    weighted_continent_log_mean = "sum(income * ln(income / people)) / sum(income)"
    yearly_indices = continent_totals.groupBy("year").agg(
        expr("sum(countries) AS countries"),
        expr(f"sum(weighted_log) / sum(income) - {world_log_mean} AS theil_index"),
        expr(f"{weighted_continent_log_mean} - {world_log_mean} AS between_continents"),
    )
    return yearly_indices.withColumn(
        "within_continents", expr("theil_index - between_continents")
    )


@job
def carry_forward_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill physician density and test scores for each country and year in the history."""
    indicators = {
        "physicians": current.read_physician_density(spark, data_dir).dropna(),
        "test": current.read_test_scores(spark, data_dir).dropna(),
    }
    history = current.keyed_rows(feeds.HISTORY.read(spark, data_dir), feeds.HISTORY)
    return join_as_of(
        history.select(*COUNTRY_YEAR).distinct(), "country", indicators
    ).selectExpr(
        *COUNTRY_YEAR,
        "physicians.physician_density",
        "physicians.year AS physician_year",
        "test.test_score",
        "test.year AS test_year",
    )


@job
def weighted_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population-weighted GDP and life expectancy per continent and year."""
    measures = [
        current.read_gdp(spark, data_dir),
        current.read_life_expectancy(spark, data_dir),
    ]
    return population_weighted_means(
        _read_measures_with_population(spark, data_dir, measures)
    )


@job
def life_by_income_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean life expectancy by country income decile for each year."""
    return life_expectancy_by_income_decile(
        current.read_gdp_and_life_expectancy(spark, data_dir)
    )


@job
def income_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly income inequality among countries, between and within continents."""
    return theil_indices(
        _read_measures_with_population(
            spark, data_dir, [current.read_gdp(spark, data_dir)]
        )
    )


def _read_measures_with_population(
    spark: SparkSession, data_dir: str, measures: list[DataFrame]
) -> DataFrame:
    """Read ``population`` from the history feed and join the measures and ``continent``."""
    history = current.read_history(spark, data_dir, "population")
    years = current.read_years(spark, data_dir, feeds.HISTORY)
    panel = current.join_current(history, measures, years)
    return current.with_continent(panel, feeds.CONTINENTS.read(spark, data_dir))
