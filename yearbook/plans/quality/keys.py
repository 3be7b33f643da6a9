"""Constraint checks for rows that would fan out, be dropped or be rejected in the warehouse load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, expr, isnull, lit, octet_length

from yearbook.catalog import job
from yearbook.domain import COUNTRY_YEAR
from yearbook.functions.text import is_blank, trimmed
from yearbook.operators import integrity
from yearbook.operators.balance import small_tasks
from yearbook.operators.relational import union_all
from yearbook.plans.intake.current import keyed_rows
from yearbook.plans.quality.stacking import union_feed_reports
from yearbook.plans.warehouse.build import (
    StarSchema,
    read_star_schema,
    build_religion_dimension,
)
from yearbook.plans.warehouse.panel import union_sources
from yearbook.plans.warehouse.schema import DIMENSIONS, FACT, MAX_NAME_LENGTH, MEASURES
from yearbook.sources import feeds
from yearbook.sources.feeds import Feed
from yearbook.sources.scratch import stage_as_table


def find_duplicate_fact_keys(star: StarSchema) -> DataFrame:
    """Return duplicate fact keys; ``distinct_rows`` is 1 if the rows are exact duplicates.

    A key's facts are the Cartesian product of its input rows, so both counts are products of
    per-input counts. Counting distinct rows keeps each one in memory, so the result is computed and
    staged within `small_tasks`.
    """
    with small_tasks(*star.inputs.values()):
        return stage_as_table(_count_duplicate_keys(star))


def _count_duplicate_keys(star: StarSchema) -> DataFrame:
    panel = star.panel()
    rows = panel.rows.drop("_row")
    distinct_rows = rows.groupBy(*rows.columns).agg(expr("count(*) AS copies"))
    measure_inputs = [
        index
        for index, columns in enumerate(panel.own_columns)
        if MEASURES.keys() & columns
    ]

    def product_sql(agg_sql: str) -> str:
        return " * ".join(
            f"greatest({agg_sql} FILTER (WHERE _input = {i}), 1)"
            for i in measure_inputs
        )

    key_counts = distinct_rows.groupBy(*COUNTRY_YEAR).agg(
        expr("max(time_id) AS time_id"),
        expr("max(place_id) AS place_id"),
        expr("collect_set(religion_id) AS religions"),
        expr(
            "collect_list(nvl2(conflict_level, (conflict_level, copies), NULL)) AS levels"
        ),
        expr(f"{product_sql('sum(copies)')} AS row_count"),
        expr(f"{product_sql('count(*)')} AS distinct_rows"),
    )
    return (
        key_counts.selectExpr("*", "inline_outer(levels)")
        .withColumn("row_count", expr("row_count * coalesce(copies, 1)"))
        .filter("time_id IS NOT NULL AND row_count > 1")
        .selectExpr("*", "explode_outer(religions) AS religion_id")
        .fillna(star.defaults)
        .select(*FACT.primary_key, "row_count", "distinct_rows")
    )


def require_unique_ids(dimensions: Sequence[DataFrame]) -> None:
    """Raise ``ValueError`` on duplicate dimension ids, which make fact foreign keys ambiguous."""
    duplicates = union_all(
        integrity.find_duplicate_keys(dimension, spec.primary_key).selectExpr(
            f"'{spec.name}' AS table_name", f"{spec.primary_key[0]} AS id"
        )
        for spec, dimension in zip(DIMENSIONS, dimensions)
    )
    duplicate = duplicates.first()
    if duplicate:
        raise ValueError(
            f"{duplicate.table_name} has the id {duplicate.id} more than once"
        )


def dimension_keys(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the dimension keys a feed references, as ``dimension``, ``key`` and ``row_count``.

    Names and years are grouped by raw value before being normalized, so a key may appear more than
    once.
    """
    columns = [feed.name_column, feed.year_column]
    raw_value_counts = raw.groupingSets(
        [[column] for column in columns], *columns
    ).count()
    keys = raw_value_counts.select(
        col("count").alias("row_count"),
        feed.country().alias("dim_place"),
        feed.year().cast("string").alias("dim_time"),
    )
    return keys.unpivot("row_count", None, "dimension", "key").filter("key != ''")


def incomplete_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Validate names and years, returning one row per ``row_id`` and violated ``rule``."""
    name = col(feed.name_column)
    # The cheap byte-length check avoids trimming and counting characters for nearly all names.
    may_be_too_long = octet_length(name) > MAX_NAME_LENGTH
    rules = {
        "name_missing": isnull(name) | is_blank(name),
        "name_too_long": may_be_too_long
        & (char_length(trimmed(name)) > MAX_NAME_LENGTH),
        "year_missing": isnull(feed.year()),
    }
    return integrity.list_violations(raw, rules).select(
        "row_id", "rule", name.alias("raw_name")
    )


@job
def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate fact keys after validating that dimension ids are unique."""
    star = read_star_schema(spark, data_dir)
    require_unique_ids(
        [star.years, star.places, build_religion_dimension(star.inputs[feeds.RELIGION])]
    )
    return find_duplicate_fact_keys(star)


@job
def check_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each input's duplicate country-year keys, which cause join fan-out in the panel."""
    inputs = feeds.read_tables(spark, data_dir, feeds.FEEDS)
    history = keyed_rows(inputs[feeds.HISTORY], feeds.HISTORY)
    rows = union_all(
        [union_sources(inputs), history.withColumn("source", lit(feeds.HISTORY.name))]
    )
    return integrity.find_duplicate_keys(
        rows.filter("country != ''"), ["source", *COUNTRY_YEAR]
    )


@job
def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source countries and years missing from the dimensions, with dropped row counts."""
    dated_history = feeds.HISTORY.read(spark, data_dir).filter("year IS NOT NULL")
    valid_keys = dimension_keys(dated_history, feeds.HISTORY)
    referenced_keys = union_feed_reports(spark, data_dir, feeds.SOURCES, dimension_keys)
    orphans = integrity.find_orphan_rows(
        referenced_keys, valid_keys, ["dimension", "key"]
    )
    by_key = orphans.groupBy("source", "dimension", col("key").alias("missing_key"))
    return by_key.agg(expr("sum(row_count) AS row_count"))


@job
def check_required_and_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw rows with a missing name or year, or a name over the warehouse's length limit."""
    return union_feed_reports(spark, data_dir, feeds.FEEDS, incomplete_rows).distinct()
