"""Population size, growth and urbanization. Inputs have one row per country and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from yearbook.catalog import job
from yearbook.functions.measures import percent_of
from yearbook.operators.relational import top_n_per_group
from yearbook.operators.series import interpolate, assign_run_ids, with_lagged_columns
from yearbook.plans.intake.current import read_history, with_continent
from yearbook.sources import feeds

TOP_N_COUNTRIES = 10
MAX_INTERPOLATION_GAP = 10


def totals_by_continent(history: DataFrame) -> DataFrame:
    """Aggregate yearly population totals and shares per ``continent`` and worldwide.

    The urban share covers only the countries that report an urban population.
    """
    reporting_population = expr(
        "sum(population) FILTER (WHERE urban_population IS NOT NULL)"
    )
    totals = history.groupingSets(
        [["year", "continent"], ["year"]], "year", "continent"
    ).agg(
        expr("IF(grouping(continent) = 1, 'world', 'continent') AS scope"),
        expr("count(*) AS countries"),
        expr("sum(population) AS people"),
        percent_of(F.sum("urban_population"), reporting_population).alias(
            "urban_percent"
        ),
    )
    world_total = expr("max(IF(scope = 'world', people, NULL))").over(
        Window.partitionBy("year")
    )
    return totals.select(
        "year",
        "scope",
        expr("coalesce(continent, 'all') AS continent"),
        "countries",
        col("people").alias("population"),
        "urban_percent",
        percent_of("people", world_total).alias("world_share"),
    )


def rank_by_population(history: DataFrame, top_n: int = TOP_N_COUNTRIES) -> DataFrame:
    """Return the most populous countries per year and ``continent``, breaking ties by name."""
    order = [desc("population"), "country"]
    ranked = top_n_per_group(
        history, ["year", "continent"], order, top_n, rank="size_rank"
    )
    return ranked.select("year", "continent", "size_rank", "country", "population")


def annual_growth(history: DataFrame) -> DataFrame:
    """Compute compound annual growth since each country's previous observation, across any gap."""
    lagged = with_lagged_columns(
        history.filter("population > 0"), "country", "population"
    )
    growth_factor = (
        "pow(population / previous_population, 1 / (bigint(year) - previous_year))"
    )
    return lagged.filter("previous_year IS NOT NULL").selectExpr(
        "country",
        "year",
        "previous_year",
        "population - previous_population AS population_change",
        f"100 * ({growth_factor} - 1) AS annual_growth_percent",
        "growth_rate AS reported_growth_rate",
    )


def find_decline_periods(history: DataFrame) -> DataFrame:
    """Find each country's maximal runs of strictly decreasing population."""
    is_decline = expr("population < previous_population")
    lagged = with_lagged_columns(
        history.filter("population > 0"), "country", "population"
    )
    decline_runs = assign_run_ids(lagged, "country", continues=is_decline).filter(
        is_decline
    )
    return (
        decline_runs.groupBy("country", "run")
        .agg(
            expr("min(previous_year) AS start_year"),
            expr("max(year) AS end_year"),
            expr("int(count(*)) AS step_count"),
            expr("max(previous_population) - min(population) AS population_lost"),
        )
        .drop("run")
    )


def summarize_urbanization(history: DataFrame) -> DataFrame:
    """Return each country's first and last urban share and its first urban-majority year."""
    valid_rows = history.filter("population > 0 AND urban_population IS NOT NULL")
    shares = valid_rows.withColumn(
        "share", percent_of("urban_population", "population")
    )
    return shares.groupBy("country").agg(
        expr("min(year) AS first_year"),
        expr("max(year) AS last_year"),
        expr("min_by(share, year) AS first_share"),
        expr("max_by(share, year) AS last_share"),
        expr(
            "min(year) FILTER (WHERE urban_population > population DIV 2) AS majority_year"
        ),
    )


@job
def population_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly population and urban share to continent and world level."""
    return totals_by_continent(
        _read_history_with_continent(spark, data_dir, "population", "urban_population")
    )


@job
def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most populous countries per continent and year."""
    return rank_by_population(
        _read_history_with_continent(spark, data_dir, "population")
    )


@job
def growth_between_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualized growth rates from irregularly spaced observations."""
    return annual_growth(read_history(spark, data_dir, "population", "growth_rate"))


@job
def population_decline_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's periods of continuous population decline."""
    return find_decline_periods(read_history(spark, data_dir, "population"))


@job
def urban_majority_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each country's urbanization, including its first year with an urban majority."""
    return summarize_urbanization(
        read_history(spark, data_dir, "population", "urban_population")
    )


@job
def interpolate_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the population history to yearly values across gaps of at most ten years."""
    observed = read_history(spark, data_dir, "population").filter(
        "population IS NOT NULL"
    )
    return interpolate(observed, "country", "population", MAX_INTERPOLATION_GAP)


def _read_history_with_continent(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    history = read_history(spark, data_dir, *columns).filter("population IS NOT NULL")
    return with_continent(history, feeds.CONTINENTS.read(spark, data_dir))
