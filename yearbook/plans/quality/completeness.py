"""Completeness reports for the feeds: cardinality, nulls, coverage and silent cast failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from yearbook.catalog import job
from yearbook.domain import COUNTRY_YEAR, RELIGIONS
from yearbook.functions.measures import decade, percent_of
from yearbook.functions.numbers import to_number
from yearbook.operators.profiling import profile_columns
from yearbook.operators.relational import union_all, unpivot_counts
from yearbook.plans.intake.current import keyed_rows
from yearbook.plans.quality.stacking import union_feed_reports
from yearbook.plans.warehouse.panel import prepare_sources
from yearbook.sources import feeds
from yearbook.sources.feeds import Feed

# String columns that are expected to contain numeric values.
NUMERIC_TEXT_COLUMNS = {
    feeds.GDP: [feeds.GDP_COLUMN],
    feeds.EDUCATION: [feeds.TEST_SCORE_COLUMN],
    feeds.LIFE: [feeds.LIFE_COLUMN],
    feeds.PHYSICIANS: ["period", "value"],
    feeds.RELIGION: RELIGIONS,
}
# A sketch keeps 2^14 hashes: exact up to that many distinct values, about 0.8% error beyond that.
SKETCH_SIZE_LOG2 = 14


def coverage(history: DataFrame, sources: dict[Feed, DataFrame]) -> DataFrame:
    """Count how many of the history's country-years each source covers, by decade.

    Each input sets its own bit in a per-key bitmask, so one aggregation replaces a join per source.
    """
    inputs = [*sources.values(), keyed_rows(history, feeds.HISTORY)]
    tagged_keys = union_all(
        df.selectExpr(*COUNTRY_YEAR, f"{1 << bit} AS mark")
        for bit, df in enumerate(inputs)
    )
    key_bitmasks = tagged_keys.groupBy(*COUNTRY_YEAR).agg(expr("bit_or(mark) AS marks"))
    decade_counts = (
        key_bitmasks.filter(f"getbit(marks, {len(sources)}) = 1")
        .groupBy(decade("year").alias("decade"))
        .agg(
            expr("count(*) AS history_keys"),
            *[
                expr(f"sum(getbit(marks, {bit})) AS {s.name}")
                for bit, s in enumerate(sources)
            ],
        )
    )
    return decade_counts.unpivot(
        ["decade", "history_keys"], None, "source", "matched_keys"
    ).select(
        "source",
        "decade",
        "history_keys",
        "matched_keys",
        percent_of("matched_keys", "history_keys").alias("coverage_percent"),
    )


@job
def source_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, nulls and blank strings in every column of every raw feed."""
    columns = ["column_name", "row_count", "null_count", "blank_count"]
    return union_feed_reports(
        spark,
        data_dir,
        feeds.FEEDS,
        lambda raw, _: profile_columns(raw).select(*columns),
    )


@job
def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the population history each cleaned source covers, by decade."""
    inputs = feeds.read_tables(spark, data_dir, feeds.FEEDS)
    history = inputs[feeds.HISTORY]
    return coverage(history, prepare_sources(history, inputs))


@job
def check_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the strings that fail numeric parsing and are treated as missing during cleaning."""

    def unpivot_numeric_columns(raw: DataFrame, feed: Feed) -> DataFrame:
        return unpivot_counts(raw, [], NUMERIC_TEXT_COLUMNS[feed])

    raw_values = union_feed_reports(
        spark, data_dir, NUMERIC_TEXT_COLUMNS, unpivot_numeric_columns
    )
    return (
        raw_values.filter(isnotnull("value") & isnull(to_number("value")))
        .groupBy(
            "source", col("name").alias("column_name"), col("value").alias("raw_text")
        )
        .agg(expr("count(*) AS row_count"))
    )


@job
def approx_source_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct country and country-year counts per feed and across 'all' feeds.

    Per-feed Theta sketches are merged for the total, so each feed is scanned once and no keys are
    shuffled. The estimates are unaffected by row order or duplicates.
    """
    keys = union_feed_reports(spark, data_dir, feeds.FEEDS, keyed_rows)
    sketches = keys.groupBy("source").agg(
        expr("count(*) AS row_count"),
        theta_sketch_agg(xxhash64("country"), SKETCH_SIZE_LOG2).alias("countries"),
        theta_sketch_agg(xxhash64(*COUNTRY_YEAR), SKETCH_SIZE_LOG2).alias(
            "country_years"
        ),
    )
    feed_names = spark.tvf.explode(lit([feed.name for feed in feeds.FEEDS])).toDF(
        "source"
    )
    rollup_input = feed_names.join(sketches, "source", "left").withColumn(
        "source", expr("explode(array(source, 'all'))")
    )
    estimates = [
        theta_sketch_estimate(theta_union_agg(column, SKETCH_SIZE_LOG2)).alias(column)
        for column in ("countries", "country_years")
    ]
    return rollup_input.groupBy("source").agg(
        expr("coalesce(sum(row_count), 0) AS row_count"), *estimates
    )
