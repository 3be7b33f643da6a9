"""Shared page parsing helpers and a job that dumps every HTML table from every page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearbook.catalog import job
from yearbook.operators.balance import repartition_small_scan
from yearbook.operators.relational import union_all
from yearbook.plans.intake.current import get_latest_responses
from yearbook.sources import feeds
from yearbook.sources.html_tables import parse_tables

PAGE_RECENCY_ORDER = ["fetched_at", "page_id"]


def parse_current_pages(responses: DataFrame) -> DataFrame:
    """Parse the latest successful response for each URL.

    Returns ``page_id``, ``url``, ``fetched_at`` and ``tables``. Parsing is far more expensive
    than deduplication, so superseded responses are dropped first.
    """
    return parse_tables(get_latest_responses(responses, "page_id", "html"))


def explode_table_rows(pages: DataFrame) -> DataFrame:
    """Parse the ``html`` column and explode it into one row per data row of each table."""
    id_columns = pages.drop("html").columns
    tables = parse_tables(pages).selectExpr(
        *id_columns, "posexplode(tables) AS (table_index, found)"
    )
    rows = tables.selectExpr(
        *id_columns,
        "table_index + 1 AS table_pos",
        "found.id AS table_id",
        "found.headers",
        "posexplode(found.rows) AS (row_index, cells)",
    )
    return rows.selectExpr(
        *id_columns,
        "table_pos",
        "row_index + 1 AS row_pos",
        "table_id",
        "headers",
        "cells",
    )


@job
def extract_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the headers and cells of every table in every fetched page, regardless of status."""
    pages = union_all(
        table.read(spark, data_dir).selectExpr(
            f"'{table.name}' AS source", "page_id", "html"
        )
        for table in (feeds.INDEX_PAGES, feeds.COUNTRY_PAGES)
    )
    return explode_table_rows(
        repartition_small_scan(pages.filter("html IS NOT NULL"), "page_id")
    )
