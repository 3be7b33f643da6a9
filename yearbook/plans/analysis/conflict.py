"""Armed conflict episodes and their economic impact. Inputs have one row per country and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from yearbook.catalog import job
from yearbook.domain import (
    COUNTRY_YEAR,
    HIGH_CONFLICT_DEATHS,
    MEDIUM_CONFLICT_DEATHS,
    conflict_level,
)
from yearbook.functions.measures import percent_of
from yearbook.operators.relational import reindex_domain
from yearbook.operators.series import assign_run_ids, with_lagged_columns
from yearbook.plans.intake.current import read_conflict_deaths, read_gdp

ONSET_OFFSETS = range(-3, 6)


def find_conflict_episodes(deaths: DataFrame) -> DataFrame:
    """Find runs of consecutive years with reported deaths at or above the medium conflict level."""
    conflict_years = with_lagged_columns(
        deaths.filter(f"total_deaths >= {MEDIUM_CONFLICT_DEATHS}"), "country"
    )
    runs = assign_run_ids(
        conflict_years, "country", continues=expr("year = previous_year + 1")
    )
    return (
        runs.withColumnRenamed("total_deaths", "toll")
        .groupBy("country", "run")
        .agg(
            expr("min(year) AS start_year"),
            expr("max(year) AS end_year"),
            expr("sum(toll) AS total_deaths"),
            expr("min_by(year, struct(-toll, year)) AS peak_year"),
            conflict_level(F.max("toll")).alias("peak_level"),
        )
        .drop("run")
    )


def gdp_around_onsets(deaths: DataFrame, gdp: DataFrame) -> DataFrame:
    """Compute the mean GDP index by year offset from high-conflict onset (prior year = 100)."""
    onsets = with_lagged_columns(deaths, "country", "total_deaths").filter(
        f"total_deaths >= {HIGH_CONFLICT_DEATHS} AND year = previous_year + 1"
        f" AND previous_total_deaths < {HIGH_CONFLICT_DEATHS}"
    )
    non_null_gdp = gdp.filter("gdp_per_capita IS NOT NULL").hint("merge")
    baselines = onsets.selectExpr("country", "previous_year AS year").join(
        non_null_gdp, COUNTRY_YEAR
    )
    offsets_sql = (
        f"explode(sequence({ONSET_OFFSETS[0]}, {ONSET_OFFSETS[-1]})) AS year_offset"
    )
    gdp_by_offset = (
        baselines.filter("gdp_per_capita > 0")
        .selectExpr(*COUNTRY_YEAR, "gdp_per_capita AS baseline", offsets_sql)
        .withColumn("year", expr("try_add(year, 1 + year_offset)"))
        .join(non_null_gdp, COUNTRY_YEAR)
    )
    means = gdp_by_offset.groupBy("year_offset").agg(
        expr("count(*) AS onsets"),
        avg(percent_of("gdp_per_capita", "baseline")).alias("mean_gdp_index"),
    )
    all_offsets = reindex_domain(
        means, "year_offset", ONSET_OFFSETS, position="position"
    )
    return all_offsets.drop("position").fillna({"onsets": 0})


@job
def conflict_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each country's consecutive years of medium or high conflict into episodes."""
    return find_conflict_episodes(read_conflict_deaths(spark, data_dir))


@job
def gdp_around_conflict_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track GDP per capita from three years before high-conflict onset to five years after."""
    return gdp_around_onsets(
        read_conflict_deaths(spark, data_dir), read_gdp(spark, data_dir)
    )
