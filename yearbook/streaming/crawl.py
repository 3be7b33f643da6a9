"""Streaming jobs that process responses from an ongoing crawl of the country pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr, window

from yearbook.catalog import job
from yearbook.operators.revisions import latest_per_key
from yearbook.plans.crawl.history import normalize_history, read_country_pages
from yearbook.plans.crawl.pages import PAGE_RECENCY_ORDER
from yearbook.plans.intake.current import is_successful_response
from yearbook.sources import feeds
from yearbook.sources.store import Store
from yearbook.sources.stored_tables import MergeOnReadTable
from yearbook.streaming.arrivals import for_each_batch, stream_table

# Hourly counts are small and partially aggregated per task, so few state partitions are needed.
HOURLY_STATE_PARTITIONS = 2


def open_history_table(store: Store) -> MergeOnReadTable:
    """Open the `stream_page_history` table: one row per URL with its latest page's history.

    A page with no history still gets a row, so that an older page's history cannot reappear.
    """
    return MergeOnReadTable(
        store.child("history"),
        lambda df: latest_per_key(df, ["url"], PAGE_RECENCY_ORDER),
    )


def aggregate_hourly_health(responses_df: DataFrame) -> DataFrame:
    """Count responses per UTC hour: successes, HTTP errors and the remainder as ``no_answer``."""
    hourly_df = responses_df.groupBy(window("fetched_at", "1 hour")).agg(
        expr("count(*) AS responses"),
        count_if(is_successful_response("html")).alias("good"),
        expr("count_if(status >= 400) AS http_errors"),
    )
    return hourly_df.selectExpr(
        "window.start AS window_start",
        "responses",
        "good",
        "http_errors",
        "responses - good - http_errors AS no_answer",
    )


@job
def stream_page_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the ``history`` table from each country page's latest successful response."""
    store = Store(spark, output)
    history_table = open_history_table(store)
    responses_df = stream_table(spark, data_dir, feeds.COUNTRY_PAGES, store)
    for_each_batch(
        responses_df, store, lambda df: history_table.add(read_country_pages(df))
    )
    history_table.compact()
    return normalize_history(history_table.read())


@job
def stream_crawl_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly counts of successful, failed and unanswered requests in ``health``.

    Responses can arrive weeks late, so there is no watermark; the state is one row per hour.
    """
    store = Store(spark, output)
    health_store = store.child("health")
    hourly_df = aggregate_hourly_health(
        stream_table(spark, data_dir, feeds.COUNTRY_PAGES, store)
    )
    shuffle_conf = {"spark.sql.shuffle.partitions": str(HOURLY_STATE_PARTITIONS)}
    for_each_batch(
        hourly_df,
        store,
        lambda df: health_store.publish({"hours": df}),
        "complete",
        shuffle_conf,
    )
    return health_store.current().read("hours")
