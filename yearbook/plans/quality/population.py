"""Consistency checks for population data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull

from yearbook.catalog import job
from yearbook.domain import COUNTRY_YEAR
from yearbook.functions.measures import percent_of
from yearbook.operators.integrity import list_violations
from yearbook.plans.crawl.history import normalize_history, read_country_pages
from yearbook.plans.crawl.index import read_snapshot
from yearbook.plans.crawl.site import Site
from yearbook.plans.intake.current import read_history
from yearbook.sources import feeds

# Rounding tolerance between the published and computed percentages, in percentage points.
PERCENT_TOLERANCE = 0.5

_POPULATION_COLUMNS = ["population", "urban_population", "urban_percent"]


def find_population_violations(history: DataFrame) -> DataFrame:
    """Validate population counts, returning one row per country-year and violated ``rule``.

    The warehouse stores a missing count as 0, which looks like a real value and lowers the means.
    """
    computed_percent = percent_of("urban_population", "population")
    rules = {
        "no_population": expr("coalesce(population, 0) <= 0"),
        "no_urban_population": isnull("urban_population"),
        "urban_above_total": expr("urban_population > population"),
        "percent_differs": F.abs(computed_percent - col("urban_percent"))
        > PERCENT_TOLERANCE,
    }
    return list_violations(history, rules).select(
        *COUNTRY_YEAR, "rule", *_POPULATION_COLUMNS
    )


def find_population_mismatches(
    snapshot: DataFrame, history: DataFrame, year: int
) -> DataFrame:
    """Return countries whose index population differs from their country page for ``year``.

    A mismatch indicates a link to the wrong page, shifted columns, or a page from another edition.
    """
    page_populations = history.filter(col("year") == year).selectExpr(
        "url AS country_url", "population AS page_population"
    )
    joined = snapshot.join(page_populations.distinct(), "country_url")
    return joined.filter("population != page_population").selectExpr(
        "page_id AS index_page_id",
        "row_pos AS index_pos",
        "country",
        "country_url",
        "population AS listed_population",
        "page_population",
    )


@job
def check_history_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archived population counts that are missing, invalid or contradict their percentage."""
    return find_population_violations(
        read_history(spark, data_dir, *_POPULATION_COLUMNS)
    )


@job
def check_snapshot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List countries whose population differs between the index and their country page."""
    history = normalize_history(
        read_country_pages(feeds.COUNTRY_PAGES.read(spark, data_dir))
    )
    return find_population_mismatches(
        read_snapshot(spark, data_dir), history, Site.of(spark).edition
    )
