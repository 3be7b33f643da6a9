"""Extract population history from the country pages, regardless of column layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, try_element_at

from yearbook.catalog import job
from yearbook.functions.measures import safe_subtract
from yearbook.functions.numbers import parse_grouped_int, parse_percent, to_int
from yearbook.functions.tables import resolve_columns, find_table_after_heading
from yearbook.operators.integrity import broken_rules
from yearbook.plans.crawl.pages import parse_current_pages
from yearbook.plans.crawl.site import (
    HISTORY_HEADING_WORDS,
    HISTORY_ROLES,
    HISTORY_TABLE_CLASS,
)
from yearbook.sources import feeds
from yearbook.sources.scratch import materialize
from yearbook.sources.store import Store

ROLE_NAMES = [role.name for role in HISTORY_ROLES]


def extract_history_tables(parsed_pages: DataFrame) -> DataFrame:
    """Replace ``tables`` with the history table's ``rows`` and column ``positions`` by role.

    Both are null for a page without a history table.
    """
    history_table = find_table_after_heading(
        "tables", HISTORY_HEADING_WORDS, HISTORY_TABLE_CLASS
    )
    resolved = parsed_pages.withColumn("history", history_table).select(
        "*",
        resolve_columns("history.headers", HISTORY_ROLES).alias("positions"),
        "history.rows",
    )
    return resolved.drop("tables", "history")


def read_country_pages(responses: DataFrame) -> DataFrame:
    """Parse the current country pages and extract their history tables, one row per URL."""
    return extract_history_tables(parse_current_pages(responses))


def normalize_history(pages: DataFrame) -> DataFrame:
    """Explode history tables into typed rows. Unparseable cells become null; no row is dropped."""
    cell_by_role = {
        role: try_element_at("cells", f"positions.{role}") for role in ROLE_NAMES
    }
    rows = pages.selectExpr(
        "page_id", "url", "positions", "posexplode(rows) AS (row_index, cells)"
    )
    typed = rows.select(
        "page_id",
        expr("row_index + 1 AS row_pos"),
        "url",
        to_int(cell_by_role["year"]).alias("year"),
        parse_grouped_int(cell_by_role["population"]).alias("population"),
        parse_percent(cell_by_role["growth"]).alias("growth_rate"),
        parse_percent(cell_by_role["urban_percent"]).alias("urban_percent"),
        parse_grouped_int(cell_by_role["urban_population"]).alias("urban_population"),
    )
    return typed.withColumn(
        "rural_population", safe_subtract("population", "urban_population")
    )


def find_history_errors(pages: DataFrame) -> DataFrame:
    """Return pages missing a history table or columns; ``details`` lists the unresolved roles."""
    missing_roles = broken_rules(
        {role: isnull(f"positions.{role}") for role in ROLE_NAMES}
    )
    return pages.select(
        "page_id",
        "url",
        expr("IF(positions IS NULL, 'no_history_table', 'missing_columns') AS reason"),
        missing_roles.alias("details"),
    ).filter("size(details) > 0")


@job
def resolve_history_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the column position of each measure per history table, to detect layout changes."""
    pages = read_country_pages(feeds.COUNTRY_PAGES.read(spark, data_dir))
    positions = [f"positions.{role} AS {role}_pos" for role in ROLE_NAMES]
    return pages.filter("rows IS NOT NULL").selectExpr("page_id", *positions)


@job
def country_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract yearly figures from every country page; write page errors to ``problems``."""
    pages = materialize(read_country_pages(feeds.COUNTRY_PAGES.read(spark, data_dir)))
    Store(spark, output).publish({"problems": find_history_errors(pages)})
    return normalize_history(pages)
