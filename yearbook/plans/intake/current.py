"""Deduplicate redelivered and revised inputs to their current state.

Recency is determined by ``fetched_at``, with ties broken by the highest id. The latest row is kept
even if its measure is null, so a figure withdrawn by the publisher never reverts to an older value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from yearbook.domain import COUNTRY_YEAR, UNKNOWN_CONTINENT
from yearbook.functions import ColumnOrName
from yearbook.functions.numbers import finite, to_number
from yearbook.operators.balance import small_tasks
from yearbook.operators.relational import collect_distinct_values, join_lookup
from yearbook.operators.revisions import latest_per_category, latest_per_key
from yearbook.plans.intake.cleaning import is_national_total, total_conflict_deaths
from yearbook.plans.intake.religion import religion_name_at, with_largest_count
from yearbook.sources import feeds
from yearbook.sources.feeds import Feed
from yearbook.sources.scratch import stage_as_table

ROW_RECENCY_ORDER = ["fetched_at", "row_id"]
MORTALITY_KEY = ["country", "district", "year", "sex", "age_group_code"]


def is_successful_response(text_column: str) -> Column:
    """Return whether a response has a status below 400 and a non-null body."""
    return expr(f"status < 400 AND {text_column} IS NOT NULL")


def get_latest_responses(
    responses: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return the id, ``url``, ``fetched_at`` and body of each URL's latest successful response."""
    successful = responses.filter(is_successful_response(text_column))
    successful = successful.select(id_column, "url", "fetched_at", text_column)
    return latest_per_key(successful, ["url"], ["fetched_at", id_column])


def keyed_rows(raw: DataFrame, feed: Feed, *measures: ColumnOrName) -> DataFrame:
    """Select ``country``, ``year``, recency columns and measures from rows that have both keys."""
    keys = [feed.country().alias("country"), feed.year().alias("year")]
    rows_with_country = raw.filter(feed.has_country())
    return rows_with_country.select(*keys, *ROW_RECENCY_ORDER, *measures).filter(
        "year IS NOT NULL"
    )


def get_current_rows(raw: DataFrame, feed: Feed, *measures: ColumnOrName) -> DataFrame:
    """Return the latest row from `keyed_rows` for each country and year."""
    return latest_per_key(
        keyed_rows(raw, feed, *measures), COUNTRY_YEAR, ROW_RECENCY_ORDER
    )


def deduplicate_feed(raw: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate a feed to the latest row per country and year, preserving its schema.

    For the mortality feed, only national totals for both sexes and all ages are considered.
    """
    if feed is feeds.MORTALITY:
        raw = raw.filter(is_national_total())
    return get_current_rows(raw, feed, struct("*").alias("delivered")).select(
        "delivered.*"
    )


def keyed_mortality_rows(raw: DataFrame) -> DataFrame:
    """Return the mortality feed's `keyed_rows` with its full key, ``deaths`` and ``death_rate``."""
    rate = finite("death_rate").alias("death_rate")
    return keyed_rows(
        raw, feeds.MORTALITY, "district", "sex", "age_group_code", "deaths", rate
    )


def get_current_mortality_rows(raw: DataFrame) -> DataFrame:
    """Return the latest mortality row per country, district, year, sex and age group."""
    return latest_per_key(keyed_mortality_rows(raw), MORTALITY_KEY, ROW_RECENCY_ORDER)


def pivot_current_by_age(
    raw: DataFrame, measure: str, age_groups: Sequence[str]
) -> DataFrame:
    """Pivot the current ``measure`` by age group for each country, district, year and sex.

    Each task sorts all its rows to select the latest, so the result is staged under `small_tasks`.
    """
    *group_keys, age_column = MORTALITY_KEY
    rows = keyed_mortality_rows(raw)
    with small_tasks(raw):
        pivoted = latest_per_category(
            rows, group_keys, ROW_RECENCY_ORDER, age_column, age_groups, measure
        )
        return stage_as_table(pivoted)


def read_current(
    spark: SparkSession, data_dir: str, feed: Feed, *measures: ColumnOrName
) -> DataFrame:
    """Read ``country``, ``year`` and the given measures from a feed's current rows."""
    return get_current_rows(feed.read(spark, data_dir), feed, *measures).drop(
        *ROW_RECENCY_ORDER
    )


def read_history(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given columns from the current population history."""
    column_types = feeds.HISTORY.columns
    measures = [
        finite(c).alias(c) if column_types[c] == "double" else c for c in columns
    ]
    return read_current(spark, data_dir, feeds.HISTORY, *measures)


def read_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current ``gdp_per_capita``."""
    measure = to_number(feeds.GDP_COLUMN).alias("gdp_per_capita")
    return read_current(spark, data_dir, feeds.GDP, measure)


def read_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current ``test_score``, on the publisher's original scale."""
    measure = to_number(feeds.TEST_SCORE_COLUMN).alias("test_score")
    return read_current(spark, data_dir, feeds.EDUCATION, measure)


def read_life_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current ``life_expectancy``."""
    measure = to_number(feeds.LIFE_COLUMN).alias("life_expectancy")
    return read_current(spark, data_dir, feeds.LIFE, measure)


def read_physician_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current ``physician_density``."""
    measure = to_number("value").alias("physician_density")
    return read_current(spark, data_dir, feeds.PHYSICIANS, measure)


def read_conflict_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current ``total_deaths`` from the conflict feed."""
    measure = total_conflict_deaths().alias("total_deaths")
    return read_current(spark, data_dir, feeds.CONFLICT, measure)


def read_largest_religion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the largest ``religion`` and its ``adherents`` for each current row."""
    raw = feeds.RELIGION.read(spark, data_dir)
    rows = get_current_rows(
        with_largest_count(raw), feeds.RELIGION, "adherents", "ordinal"
    )
    return rows.select(
        *COUNTRY_YEAR, "adherents", religion_name_at(raw, "ordinal").alias("religion")
    )


def read_years(spark: SparkSession, data_dir: str, feed: Feed) -> list[int] | None:
    """Return a feed's distinct years, or None if there are too many to use as a filter."""
    return collect_distinct_values(
        feed.read(spark, data_dir).withColumn("year", feed.year()), "year"
    )


def join_current(
    base: DataFrame, others: Sequence[DataFrame], years: Sequence[int] | None
) -> DataFrame:
    """Left-join the current rows of other feeds, filtered to the ``years`` present in the base.

    Deduplication has already partitioned and sorted every side by country and year, so the
    sort-merge joins need no additional shuffle.
    """
    for other in others:
        filtered = other if years is None else other.filter(col("year").isin(years))
        base = base.join(filtered.hint("merge"), COUNTRY_YEAR, "left")
    return base


def read_gdp_and_life_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the country-years that have both ``gdp_per_capita`` and ``life_expectancy``."""
    gdp = read_gdp(spark, data_dir)
    life_expectancy = read_life_expectancy(spark, data_dir)
    joined = join_current(
        gdp, [life_expectancy], read_years(spark, data_dir, feeds.GDP)
    )
    return joined.filter("gdp_per_capita IS NOT NULL AND life_expectancy IS NOT NULL")


def with_continent(df: DataFrame, continents: DataFrame) -> DataFrame:
    """Add ``continent`` by looking up each row's ``country``, defaulting to `UNKNOWN_CONTINENT`."""
    lookup = continents.select("country", "continent")
    return join_lookup(df, "country", lookup, defaults={"continent": UNKNOWN_CONTINENT})
