"""Least-squares trend models, solved from per-group aggregates without collecting any group."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    expm1,
    expr,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    try_element_at,
    when,
)

from yearbook.catalog import job
from yearbook.functions.measures import snap_to_zero
from yearbook.plans.intake import current
from yearbook.sources import feeds
from yearbook.sources.literals import literal_map
from yearbook.sources.scratch import materialize

BASE_YEAR = 2000
FORECAST_YEARS = 5
HALF_LIFE_YEARS = 5
FIXED_EFFECT_ITERATIONS = 10
# Fitted values this close to zero are reported as zero.
ZERO_TOLERANCE = 1e-6
# Two predictors are treated as collinear if their squared correlation is this close to 1.
COLLINEARITY_TOLERANCE = 1e-10


def fit_life_expectancy(gdp_life: DataFrame) -> DataFrame:
    """Fit a linear regression of life expectancy on log GDP and year for each ``continent``.

    The fit is null if there is no unique solution. R squared is also null if life expectancy is
    constant.
    """
    observations = gdp_life.filter("gdp_per_capita > 0").selectExpr(
        "continent",
        "ln(gdp_per_capita) AS gdp",
        f"double(year) - {BASE_YEAR} AS year",
        "life_expectancy AS life",
    )
    variables = ["gdp", "year", "life"]
    # Column 'a_b' is the covariance of a and b. The variance of a constant is set to exactly 0.
    moments = observations.groupBy("continent").agg(
        expr("count(*) AS observations"),
        *[expr(f"avg({a}) AS mean_{a}") for a in variables],
        *[
            expr(f"IF(min({a}) < max({a}), var_pop({a}), 0) AS {a}_{a}")
            for a in variables
        ],
        *[
            expr(f"covar_pop({a}, {b}) AS {a}_{b}")
            for a, b in combinations(variables, 2)
        ],
    )
    determinant = expr("gdp_gdp * year_year - gdp_year * gdp_year")
    is_full_rank = determinant > COLLINEARITY_TOLERANCE * expr("gdp_gdp * year_year")
    slopes = moments.withColumn(
        "determinant", when(is_full_rank, determinant)
    ).selectExpr(
        "*",
        "(gdp_life * year_year - year_life * gdp_year) / determinant AS log_gdp_slope",
        "(year_life * gdp_gdp - gdp_life * gdp_year) / determinant AS year_slope",
    )
    return slopes.selectExpr(
        "continent",
        "observations",
        "mean_life - log_gdp_slope * mean_gdp - year_slope * mean_year AS intercept",
        "log_gdp_slope",
        "year_slope",
        "try_divide(log_gdp_slope * gdp_life + year_slope * year_life, life_life) AS r_squared",
    )


def population_forecasts(history: DataFrame) -> DataFrame:
    """Extrapolate each country's exponential trend, using weights with a five-year half-life."""
    last_year = F.max("year").over(Window.partitionBy("country"))
    observations = history.filter("population > 0").withColumn("last_year", last_year)
    observations = observations.selectExpr(
        "country",
        "last_year",
        "double(year) - last_year AS x",
        "ln(population) AS y",
        f"pow(2, x / {HALF_LIFE_YEARS}) AS weight",
    )
    terms = {"x": "x", "y": "y", "xx": "x * x", "xy": "x * y"}
    weighted_means = observations.groupBy("country", "last_year").agg(
        expr("count(*) AS observations"),
        *[
            expr(f"sum(weight * {term}) / sum(weight) AS {name}")
            for name, term in terms.items()
        ],
    )
    fits = weighted_means.filter("observations > 1").withColumn(
        "slope", expr("try_divide(xy - x * y, xx - x * x)")
    )
    return fits.select(
        "country",
        "observations",
        "last_year",
        expr(f"try_add(last_year, {FORECAST_YEARS}) AS forecast_year"),
        snap_to_zero(expm1("slope") * 100, ZERO_TOLERANCE).alias("trend_percent"),
        expr(f"exp(y + slope * ({FORECAST_YEARS} - x)) AS forecast_population"),
    )


def backtest_forecasts(history: DataFrame) -> DataFrame:
    """Hold out each country's latest observation and forecast it from data five or more years older.

    Returns the percentage errors of the trend forecast and of a naive last-value baseline.
    """
    observed = history.filter("population > 0")
    held_out = F.max(struct("year", "population")).over(Window.partitionBy("country"))
    train = observed.withColumn("held_out", held_out).filter(
        f"bigint(year) + {FORECAST_YEARS} <= held_out.year"
    )
    actuals = train.groupBy("country", "held_out.year", "held_out.population").agg(
        expr("max_by(population, year) AS unchanged")
    )
    growth_sql = "pow(1 + trend_percent / 100, bigint(year) - forecast_year)"
    return actuals.join(
        population_forecasts(train).hint("merge"), "country"
    ).selectExpr(
        "country",
        "year",
        "population",
        f"100 * (forecast_population * {growth_sql} / population - 1) AS trend_error_percent",
        "100 * (unchanged / population - 1) AS baseline_error_percent",
    )


def fit_two_way_fixed_effects(
    series: DataFrame, measure: str, num_iterations: int = FIXED_EFFECT_ITERATIONS
) -> DataFrame:
    """Decompose a measure into country levels and year effects by alternating demeaning.

    Observations are grouped into one row per country, and the model's parameters are one effect per
    calendar year. Each iteration scans these rows in place and shuffles only per-year partial sums.
    """
    observation = struct("year", col(measure).alias("value"))
    by_country = series.filter(isnotnull(measure)).groupBy("country")
    countries = materialize(by_country.agg(collect_list(observation).alias("readings")))

    country_levels = _with_country_level(countries, effects={})
    for _ in range(num_iterations - 1):
        effects = (
            _estimate_year_effects(country_levels).select("year", "effect").collect()
        )
        country_levels = _with_country_level(countries, dict(effects))

    country_effects = country_levels.selectExpr(
        "'country'", "country", "bigint(size(readings))", "level"
    )
    year_effects = _estimate_year_effects(country_levels).selectExpr(
        "'year'", "string(year)", "observations", "effect"
    )
    all_effects = country_effects.union(year_effects).toDF(
        "kind", "member", "observations", "effect"
    )
    return all_effects.withColumn("effect", snap_to_zero("effect", ZERO_TOLERANCE))


@job
def life_expectancy_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress life expectancy on log GDP and year for each continent."""
    gdp_life = current.read_gdp_and_life_expectancy(spark, data_dir)
    continents = feeds.CONTINENTS.read(spark, data_dir)
    return fit_life_expectancy(current.with_continent(gdp_life, continents))


@job
def forecast_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's population five years ahead from its recent trend."""
    return population_forecasts(current.read_history(spark, data_dir, "population"))


@job
def backtest_population_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each country's population forecast error on a held-out year."""
    return backtest_forecasts(current.read_history(spark, data_dir, "population"))


@job
def life_country_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate country and year fixed effects for life expectancy."""
    series = current.read_life_expectancy(spark, data_dir)
    return fit_two_way_fixed_effects(series, "life_expectancy")


def _with_country_level(countries: DataFrame, effects: dict[int, float]) -> DataFrame:
    effects_by_year = literal_map(effects, "int", "double")

    def add_residual(acc: Column, observation: Column) -> Column:
        effect = coalesce(
            try_element_at(effects_by_year, observation["year"]), lit(0.0)
        )
        return acc + observation["value"] - effect

    level = aggregate("readings", lit(0.0), add_residual) / size("readings")
    return countries.withColumn("level", level)


def _estimate_year_effects(country_levels: DataFrame) -> DataFrame:
    return (
        country_levels.select("level", inline("readings"))
        .groupBy("year")
        .agg(expr("count(*) AS observations"), expr("avg(value - level) AS effect"))
    )
