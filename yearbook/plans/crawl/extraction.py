"""Join index entries to country pages and report the extraction outcome for each country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, isnotnull

from yearbook.catalog import job
from yearbook.domain import COUNTRY_YEAR
from yearbook.functions.text import is_blank, normalize_key
from yearbook.operators.revisions import first_per_key
from yearbook.plans.crawl.history import (
    find_history_errors,
    normalize_history,
    read_country_pages,
)
from yearbook.plans.crawl.index import (
    find_index_errors,
    read_index,
    read_snapshot,
    build_snapshot,
)
from yearbook.plans.intake.current import is_successful_response
from yearbook.sources import feeds
from yearbook.sources.scratch import materialize, stage_as_table
from yearbook.sources.store import Store

# Sort key that reproduces the order of the history rows on the site.
INDEX_ORDER = ["index_page_id", "index_pos", "row_pos"]

_OUTCOME_SQL = """CASE
    WHEN country_url IS NULL THEN 'no_link'
    WHEN url IS NULL THEN 'not_fetched'
    WHEN is_good IS NULL THEN 'fetch_failed'
    WHEN history_rows IS NULL THEN 'no_table'
    WHEN history_rows = 0 THEN 'empty_table'
    ELSE 'ok'
END"""


def join_linked_history(snapshot: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each listed country to its page's history rows, using the name from the index."""
    history = (
        normalize_history(pages).drop("page_id").withColumnRenamed("url", "country_url")
    )
    measures = history.drop("row_pos", "country_url").columns
    return (
        _select_index_entries(snapshot)
        .join(history, "country_url")
        .select(*INDEX_ORDER, "country", *measures)
    )


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Deduplicate `join_linked_history` by country key and year; keep the first in site order."""
    valid_rows = history.filter(~is_blank("country") & isnotnull("year"))
    normalized = valid_rows.withColumn("country", normalize_key("country"))
    return first_per_key(normalized, COUNTRY_YEAR, INDEX_ORDER)


def country_outcomes(
    snapshot: DataFrame, pages: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the extraction ``outcome`` and ``history_rows`` count for each listed country."""
    fetched_urls = responses.select("url").distinct()
    page_stats = pages.selectExpr(
        "url", "true AS is_good", "array_size(rows) AS history_rows"
    )
    index_entries = _select_index_entries(snapshot)
    # Stage this side separately so adaptive query execution can split a skewed URL in the join.
    url_stats = stage_as_table(fetched_urls.join(page_stats, "url", "left"))
    joined = index_entries.join(url_stats, expr("country_url = url"), "left")
    return joined.selectExpr(
        *index_entries.columns,
        f"{_OUTCOME_SQL} AS outcome",
        "bigint(coalesce(history_rows, 0)) AS history_rows",
    )


def build_extraction_tables(
    index_responses: DataFrame, country_responses: DataFrame
) -> dict[str, DataFrame]:
    """Build all extraction outputs, keyed by table name, parsing each page only once."""
    index = read_index(index_responses)
    snapshot = materialize(build_snapshot(index))
    pages = materialize(read_country_pages(country_responses))
    return {
        "snapshot": snapshot,
        "history": join_linked_history(snapshot, pages),
        "outcomes": country_outcomes(snapshot, pages, country_responses),
        "problems": find_index_errors(index).unionByName(find_history_errors(pages)),
    }


def find_unfetched_links(snapshot: DataFrame, responses: DataFrame) -> DataFrame:
    """Return linked URLs with no successful response, with their attempt count and last attempt."""
    attempts = responses.groupBy(col("url").alias("country_url")).agg(
        expr("count(*) AS attempts"),
        count_if(is_successful_response("html")).alias("successes"),
        expr("max(struct(fetched_at, page_id, status)) AS latest"),
    )
    links = snapshot.select("country_url").dropna().distinct()
    pending = links.join(attempts, "country_url", "left").filter(
        "coalesce(successes, 0) = 0"
    )
    return pending.selectExpr(
        "country_url",
        "coalesce(attempts, 0) AS attempts",
        "latest.status AS last_status",
        "latest.fetched_at AS last_fetched_at",
    )


@job
def all_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the histories of all countries that the index links to."""
    pages = read_country_pages(feeds.COUNTRY_PAGES.read(spark, data_dir))
    return join_linked_history(read_snapshot(spark, data_dir), pages)


@job
def extract_population(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full page extraction and return the outcome for every listed country.

    Replaces four tables together: ``snapshot``, ``history``, per-page ``problems`` and per-country
    ``outcomes``. Any outcome other than 'ok' explains why a country has no history rows.
    """
    tables = build_extraction_tables(
        feeds.INDEX_PAGES.read(spark, data_dir),
        feeds.COUNTRY_PAGES.read(spark, data_dir),
    )
    return Store(spark, output).publish(tables).read("outcomes")


@job
def crawl_frontier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the country URLs an interrupted crawl has yet to fetch to the ``frontier`` table."""
    responses = feeds.COUNTRY_PAGES.read(spark, data_dir)
    frontier = find_unfetched_links(read_snapshot(spark, data_dir), responses)
    return Store(spark, output).publish({"frontier": frontier}).read("frontier")


def _select_index_entries(snapshot: DataFrame) -> DataFrame:
    return snapshot.selectExpr(
        "page_id AS index_page_id", "row_pos AS index_pos", "country", "country_url"
    )
