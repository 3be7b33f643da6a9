"""Deaths by sex and age. Inputs are raw mortality feed rows; only the latest revisions are used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from yearbook.catalog import job
from yearbook.domain import AGE_BANDS, ALL_SEXES, STANDARD_POPULATION
from yearbook.functions.measures import decade, safe_divide
from yearbook.operators.relational import partial_cube
from yearbook.plans.intake.current import pivot_current_by_age, with_continent
from yearbook.sources import feeds

SEXES = ["Male", "Female"]


def standardized_rates(raw: DataFrame) -> DataFrame:
    """Compute age-standardized death rates by sex for each country, district and year.

    A rate is null unless all six age bands are reported for that sex.
    """
    sexes = [ALL_SEXES, *SEXES]
    rates_by_age = pivot_current_by_age(
        raw.filter(col("sex").isin(sexes)), "death_rate", AGE_BANDS
    )
    rate = sum(col(band) * weight for band, weight in STANDARD_POPULATION.items())
    rates_by_sex = rates_by_age.groupBy("country", "district", "year").agg(
        *[
            F.max(when(col("sex") == sex, rate)).alias(f"rate_{sex.lower()}")
            for sex in sexes
        ]
    )
    return rates_by_sex.withColumn("sex_ratio", safe_divide("rate_male", "rate_female"))


def deaths_cube(raw: DataFrame, continents: DataFrame) -> DataFrame:
    """Cube deaths by continent, decade, sex and age group; rolled-up dimensions are null.

    National and district reports cover the same people, so ``scope`` separates them to avoid
    double counting. The cube is built per country first, so a plain row count gives the distinct
    country count, and the grouping sets expand only pre-aggregated rows.
    """
    dimensions = ["decade", "sex", "age_group_code"]
    aggregates = [expr("sum(deaths) AS deaths"), expr("sum(row_count) AS row_count")]
    wide_df = pivot_current_by_age(
        raw.filter(col("sex").isin(SEXES)), "deaths", AGE_BANDS
    )
    long_df = wide_df.unpivot(
        wide_df.drop(*AGE_BANDS).columns, AGE_BANDS, "age_group_code", "deaths"
    )
    long_df = (
        long_df.filter("deaths IS NOT NULL")
        .withColumn("decade", decade("year"))
        .selectExpr(
            "*",
            "IF(district IS NULL, 'national', 'district') AS scope",
            "1 AS row_count",
        )
    )
    pre_aggregated = long_df.groupBy("scope", "country", *dimensions).agg(*aggregates)
    enriched = with_continent(pre_aggregated, continents)
    country_cube = partial_cube(
        enriched, ["scope", "continent", "country"], dimensions
    ).agg(*aggregates)
    cube = partial_cube(country_cube, ["scope", *dimensions], ["continent"]).agg(
        *aggregates, expr("count(*) AS countries")
    )
    return cube.select(
        "scope", "continent", *dimensions, "deaths", "row_count", "countries"
    )


@job
def age_standardized_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age-standardized death rates, comparable across different age structures."""
    return standardized_rates(feeds.MORTALITY.read(spark, data_dir))


@job
def mortality_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum deaths by every combination of continent, decade, sex and age group."""
    raw = feeds.MORTALITY.read(spark, data_dir)
    return deaths_cube(raw, feeds.CONTINENTS.read(spark, data_dir))
