"""Plausibility checks on the mortality feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, percentile_approx, zeroifnull

from yearbook.catalog import job
from yearbook.domain import AGE_BANDS, ALL_AGES, UNKNOWN_AGE
from yearbook.functions.measures import safe_subtract, row_total
from yearbook.functions.numbers import finite
from yearbook.operators.outliers import find_outliers
from yearbook.operators.profiling import QUARTILES
from yearbook.plans.intake.current import (
    pivot_current_by_age,
    get_current_mortality_rows,
)
from yearbook.sources import feeds
from yearbook.sources.scratch import materialize

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 1000


def find_mismatched_totals(raw: DataFrame) -> DataFrame:
    """Return complete current reports whose all-ages deaths differ from the sum over age groups.

    Deaths at an unknown age are optional and are included in the sum when present.
    """
    reports = pivot_current_by_age(raw, "deaths", [ALL_AGES, *AGE_BANDS, UNKNOWN_AGE])
    totals = reports.select(
        "country",
        "district",
        "year",
        "sex",
        col(ALL_AGES).alias("reported_deaths"),
        row_total([*AGE_BANDS, zeroifnull(UNKNOWN_AGE)]).alias("summed_deaths"),
    )
    with_difference = totals.withColumn(
        "difference", safe_subtract("reported_deaths", "summed_deaths")
    )
    return with_difference.filter("reported_deaths != summed_deaths")


def find_outlier_rates(mortality: DataFrame) -> DataFrame:
    """Return current rows whose death rate is an outlier within their country and age group."""
    columns = ["row_id", "country", "age_group_code", "year", "death_rate"]
    rates = materialize(mortality.filter("age_group_code IS NOT NULL").select(*columns))
    outliers = find_outliers(rates, ["country", "age_group_code"], "death_rate")
    return outliers.select(*columns, "q1", "q3")


@job
def check_mortality_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the all-ages death counts that do not match the sum of their age groups."""
    return find_mismatched_totals(feeds.MORTALITY.read(spark, data_dir))


@job
def mortality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier death rates within each country and age group."""
    return find_outlier_rates(
        get_current_mortality_rows(feeds.MORTALITY.read(spark, data_dir))
    )


@job
def approx_mortality_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of all raw death rates for each country in a single pass."""
    mortality = feeds.MORTALITY.read(spark, data_dir).filter(
        feeds.MORTALITY.has_country()
    )
    rates = mortality.select(
        feeds.MORTALITY.country().alias("country"), finite("death_rate").alias("rate")
    ).dropna(subset="rate")
    summaries = rates.groupBy("country").agg(
        expr("count(*) AS row_count"),
        expr("min(rate) AS min_rate"),
        percentile_approx("rate", list(QUARTILES.values()), QUARTILE_ACCURACY).alias(
            "estimates"
        ),
        expr("max(rate) AS max_rate"),
    )
    quartiles = [
        f"estimates[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    ]
    return summaries.selectExpr(
        "country", "row_count", "min_rate", *quartiles, "max_rate"
    )
