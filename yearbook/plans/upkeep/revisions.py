"""Revision history and change detection for published data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, min_by, struct

from yearbook.catalog import job
from yearbook.domain import COUNTRY_YEAR
from yearbook.functions.numbers import to_number
from yearbook.operators.ordering import Ordering, apply_by_group_size
from yearbook.plans.crawl.history import extract_history_tables, normalize_history
from yearbook.plans.crawl.pages import PAGE_RECENCY_ORDER
from yearbook.plans.intake.current import (
    ROW_RECENCY_ORDER,
    is_successful_response,
    keyed_rows,
)
from yearbook.sources import feeds
from yearbook.sources.html_tables import parse_tables
from yearbook.sources.scratch import materialize

_CHANGE_TYPE_SQL = """CASE
    WHEN bool_and(is_later) THEN 'added'
    WHEN NOT bool_or(is_later) THEN 'removed'
    ELSE 'changed'
END"""


def build_value_versions(records: DataFrame, measure: str) -> DataFrame:
    """Build SCD Type 2 validity intervals for each country-year's ``measure``.

    ``records`` is the output of `keyed_rows`. On ``fetched_at`` ties, the highest row ID wins.
    """

    def build_versions(rows: DataFrame, ordering: Ordering) -> DataFrame:
        with_next = ordering.neighbour(
            rows, ROW_RECENCY_ORDER, "fetched_at", 1, "next_at"
        )
        # Wrap the value in a struct to distinguish "no previous row" from "previous value is null".
        deduplicated = with_next.filter("NOT fetched_at <=> next_at").withColumn(
            "now", struct(measure)
        )
        with_previous = ordering.neighbour(
            deduplicated, ROW_RECENCY_ORDER, "now", -1, "before"
        )
        changes = ordering.number(
            with_previous.filter("NOT now <=> before"), ROW_RECENCY_ORDER, "version"
        )
        return ordering.neighbour(
            changes, ROW_RECENCY_ORDER, "fetched_at", 1, "valid_to"
        )

    return apply_by_group_size(records, COUNTRY_YEAR, build_versions).selectExpr(
        *COUNTRY_YEAR,
        "int(version) AS version",
        measure,
        "fetched_at AS valid_from",
        "valid_to",
    )


def pair_consecutive_responses(responses: DataFrame) -> DataFrame:
    """Pair consecutive successful responses per ``url`` as ``earlier_page_id`` and ``page_id``."""
    successful = materialize(
        responses.filter(is_successful_response("html")).select(
            "url", *PAGE_RECENCY_ORDER
        )
    )
    paired = apply_by_group_size(
        successful,
        ["url"],
        lambda rows, ordering: ordering.neighbour(
            rows, PAGE_RECENCY_ORDER, "page_id", -1, "earlier_page_id"
        ),
    )
    return paired.filter("earlier_page_id IS NOT NULL").drop("fetched_at")


def find_population_changes(responses: DataFrame) -> DataFrame:
    """Return the years whose population differs within each `pair_consecutive_responses` pair.

    Pages that were fetched only once are never parsed, and the others are parsed once.
    """
    pair_sides = materialize(
        pair_consecutive_responses(responses).selectExpr(
            "page_id AS later_page_id",
            "url",
            "stack(2, earlier_page_id, false, page_id, true) AS (side_page_id, is_later)",
        )
    ).withColumnRenamed("side_page_id", "page_id")
    pages = responses.join(pair_sides, "page_id", "left_semi").select(
        "page_id", "url", "html"
    )
    populations = (
        normalize_history(extract_history_tables(parse_tables(pages)))
        .filter("year IS NOT NULL")
        .groupBy("page_id", "year")
        .agg(min_by("population", "row_pos").alias("population"))
    )
    compared = (
        populations.join(pair_sides, "page_id")
        .groupBy(col("later_page_id").alias("page_id"), "year", "url")
        .agg(
            expr(f"{_CHANGE_TYPE_SQL} AS change_type"),
            expr("max(population) FILTER (WHERE NOT is_later) AS old_population"),
            expr("max(population) FILTER (WHERE is_later) AS new_population"),
        )
    )
    return compared.filter(
        "change_type != 'changed' OR NOT old_population <=> new_population"
    )


@job
def gdp_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each GDP value with its validity interval."""
    gdp = to_number(feeds.GDP_COLUMN).alias("gdp_per_capita")
    records = keyed_rows(feeds.GDP.read(spark, data_dir), feeds.GDP, gdp)
    return build_value_versions(records, "gdp_per_capita")


@job
def page_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the population values that the site added, removed or changed between fetches."""
    return find_population_changes(feeds.COUNTRY_PAGES.read(spark, data_dir))
