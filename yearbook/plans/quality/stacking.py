"""Run a report across multiple feeds and union the results."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from yearbook.operators.relational import union_all
from yearbook.session import map_concurrently
from yearbook.sources.feeds import Feed


def union_feed_reports(
    spark: SparkSession,
    data_dir: str,
    input_feeds: Iterable[Feed],
    report_fn: Callable[[DataFrame, Feed], DataFrame],
) -> DataFrame:
    """Union the result of ``report_fn`` on each raw feed, adding the feed name as ``source``."""

    def build_report(feed: Feed) -> DataFrame:
        return report_fn(feed.read(spark, data_dir), feed).selectExpr(
            f"'{feed.name}' AS source", "*"
        )

    return union_all(map_concurrently(spark, build_report, input_feeds))
