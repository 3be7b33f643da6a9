"""Fetch URLs and load the results into the response tables.

The tables are append-only. Downstream extraction selects which response to use for each URL,
so an interrupted fetch is safe to rerun.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, xxhash64

from yearbook.operators.ordering import add_global_row_number
from yearbook.plans.crawl.extraction import find_unfetched_links
from yearbook.plans.crawl.index import read_snapshot
from yearbook.plans.crawl.site import Site
from yearbook.plans.intake.current import is_successful_response
from yearbook.plans.intake.downloads import validate_records, unpivot_indicators
from yearbook.sources import feeds
from yearbook.sources.feeds import Table
from yearbook.sources.web import Fetcher, fetch_all

log = logging.getLogger(__name__)

# Responses are written in batches, so an interrupted crawl loses only the batch in progress.
SMALLEST_WAVE = 10_000
MAX_FETCH_ROUNDS = 50


def fetch_pages(
    urls: DataFrame, table: Table, data_dir: str, fetcher: Fetcher
) -> DataFrame:
    """Fetch each distinct ``url`` once, append the responses to a table and return that table.

    ``table`` is the index page, country page or CSV download table. Requests that get no response
    are also recorded, with a null status and the reason in the ``error`` column.
    """
    spark = urls.sparkSession
    id_column, *_, text_column = table.columns
    # Order by hash to spread each host's URLs across all batches.
    hashed = urls.select("url").dropna().distinct().withColumn("hash", xxhash64("url"))
    numbered = add_global_row_number(hashed, ["hash"], "number")
    last_id = table.last_id(spark, data_dir)
    url_count = numbered.count()
    batch_size = max(SMALLEST_WAVE, math.ceil(url_count / MAX_FETCH_ROUNDS))
    for offset in range(0, max(url_count, 1), batch_size):
        batch = numbered.filter(col("number").between(offset + 1, offset + batch_size))
        responses = fetch_all(
            batch.selectExpr(f"number + {last_id} AS {id_column}", "url"), fetcher
        )
        metrics = Observation()
        responses = responses.observe(
            metrics, count_if(is_successful_response("body")).alias("good")
        )
        table.append(responses.withColumnRenamed("body", text_column), data_dir)
        request_count = min(batch_size, url_count - offset)
        log.info(
            "%s: %d of %d responses are good",
            table.name,
            metrics.get["good"],
            request_count,
        )
    return table.read(spark, data_dir)


def scan_remote_csv(urls: DataFrame, data_dir: str, fetcher: Fetcher) -> DataFrame:
    """Download and store the indicator files, then return the typed rows of all current files."""
    downloads = fetch_pages(urls, feeds.CSV_DOWNLOADS, data_dir, fetcher)
    return unpivot_indicators(validate_records(downloads)).drop("fetched_at")


def crawl_countries(
    spark: SparkSession, data_dir: str, fetcher: Fetcher, refetch: bool = False
) -> DataFrame:
    """Fetch the country pages linked from the index that have no successful response yet.

    With ``refetch``, all linked pages are fetched to pick up revised figures. Links to other
    hosts are not followed.
    """
    links = read_snapshot(spark, data_dir)
    if feeds.COUNTRY_PAGES.exists(spark, data_dir) and not refetch:
        links = find_unfetched_links(links, feeds.COUNTRY_PAGES.read(spark, data_dir))
    is_same_origin = col("country_url").startswith(f"{Site.of(spark).origin}/")
    urls = links.filter(is_same_origin).selectExpr("country_url AS url")
    return fetch_pages(urls, feeds.COUNTRY_PAGES, data_dir, fetcher)
