"""Cast and clean the indicator feeds without normalizing names or deduplicating country-years."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull, when

from yearbook.catalog import job
from yearbook.domain import ALL_AGES, ALL_SEXES, conflict_level
from yearbook.functions.measures import row_total
from yearbook.functions.numbers import finite, to_number
from yearbook.operators.relational import minmax_scale, with_non_null_column
from yearbook.sources import feeds
from yearbook.sources.feeds import Feed
from yearbook.sources.store import Store


def total_conflict_deaths() -> Column:
    """Sum a conflict row's three death counts; the result is null if any of them is null."""
    return row_total(feeds.CONFLICT_DEATH_COLUMNS)


def is_all_demographics() -> Column:
    """Return whether a mortality row covers both sexes and all ages."""
    return expr(f"sex = '{ALL_SEXES}' AND age_group_code = '{ALL_AGES}'")


def is_national_total() -> Column:
    """Return whether a mortality row covers all demographics at national, not district, level."""
    return is_all_demographics() & isnull("district")


def typed_gdp(raw: DataFrame) -> DataFrame:
    """Return the GDP rows with a year and a numeric value, cast to ``gdp_per_capita``."""
    return _cast_indicator(raw, feeds.GDP, feeds.GDP_COLUMN, "gdp_per_capita")


def typed_education(raw: DataFrame) -> DataFrame:
    """Return numeric test scores with a year, min-max scaled to 0-100 as ``education_score``."""
    scores = _cast_indicator(
        raw, feeds.EDUCATION, feeds.TEST_SCORE_COLUMN, "education_score"
    )
    return minmax_scale(scores, "education_score")


def typed_life_expectancy(raw: DataFrame) -> DataFrame:
    """Return the rows with a year and a numeric value, cast to ``life_expectancy``."""
    return _cast_indicator(raw, feeds.LIFE, feeds.LIFE_COLUMN, "life_expectancy")


def typed_mortality(raw: DataFrame) -> DataFrame:
    """Return rows with a year for both sexes and all ages; ``mortality_rate`` may be null."""
    raw = feeds.MORTALITY.checked(raw, "sex", "age_group_code", "death_rate")
    return raw.filter(is_all_demographics() & isnotnull("year")).select(
        "row_id",
        col("country_name").alias("entity"),
        "year",
        finite("death_rate").alias("mortality_rate"),
    )


def typed_physicians(raw: DataFrame) -> DataFrame:
    """Return the physician rows whose period parses as a year and whose value is numeric."""
    dated = with_non_null_column(
        feeds.PHYSICIANS.checked(raw, "value"), "year", feeds.PHYSICIANS.year()
    )
    typed = with_non_null_column(dated, "physician_density", to_number("value"))
    return typed.select("row_id", "location", "year", "physician_density")


def typed_conflict(raw: DataFrame) -> DataFrame:
    """Return the conflict rows that have a year, with ``total_deaths`` and ``conflict_level``."""
    raw = feeds.CONFLICT.checked(raw, "code", *feeds.CONFLICT_DEATH_COLUMNS)
    totals = raw.filter("year IS NOT NULL").select(
        "row_id",
        "entity",
        "code",
        "year",
        total_conflict_deaths().alias("total_deaths"),
    )
    return totals.withColumn("conflict_level", conflict_level("total_deaths"))


def find_undated_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the raw rows whose year is missing or unparseable, with a rejection ``reason``."""
    is_missing = isnull(feed.year_column)
    reason = when(is_missing, "missing_year").otherwise(
        f"unreadable_{feed.year_column}"
    )
    return raw.filter(isnull(feed.year())).withColumn("reason", reason)


@job
def clean_gdp(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cast GDP per capita and drop invalid values; write undated rows to ``rejects``."""
    return _clean(feeds.GDP, typed_gdp, data_dir, Store(spark, output))


@job
def clean_education(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rescale valid test scores to 0-100; write undated rows to ``rejects``."""
    return _clean(feeds.EDUCATION, typed_education, data_dir, Store(spark, output))


@job
def clean_life_expectancy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cast life expectancy and drop invalid values; write undated rows to ``rejects``."""
    return _clean(feeds.LIFE, typed_life_expectancy, data_dir, Store(spark, output))


@job
def clean_mortality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep the death rates for both sexes and all ages; write undated rows to ``rejects``."""
    return _clean(feeds.MORTALITY, typed_mortality, data_dir, Store(spark, output))


@job
def clean_physicians(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cast physician density; write rows with an unparseable period to ``rejects``."""
    return _clean(feeds.PHYSICIANS, typed_physicians, data_dir, Store(spark, output))


@job
def classify_conflict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sum each row's conflict deaths and assign a level; write undated rows to ``rejects``."""
    return _clean(feeds.CONFLICT, typed_conflict, data_dir, Store(spark, output))


def _clean(
    feed: Feed, transform: Callable[[DataFrame], DataFrame], data_dir: str, store: Store
) -> DataFrame:
    raw = feed.read(store.spark, data_dir)
    cleaned = transform(raw)
    store.publish({"rejects": find_undated_rows(raw, feed)})
    return cleaned


def _cast_indicator(
    raw: DataFrame, feed: Feed, source_column: str, target_column: str
) -> DataFrame:
    dated = feed.checked(raw, "code", source_column).filter("year IS NOT NULL")
    typed = with_non_null_column(dated, target_column, to_number(source_column))
    return typed.select("row_id", "entity", "code", "year", target_column)
