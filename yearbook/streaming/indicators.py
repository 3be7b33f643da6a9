"""Streaming jobs for the indicator feeds, which contain duplicate, revised and late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, lit, struct

from yearbook.catalog import job
from yearbook.domain import COUNTRY_YEAR, conflict_level
from yearbook.functions.measures import utc_date
from yearbook.functions.numbers import finite, to_number
from yearbook.operators.relational import union_all
from yearbook.operators.revisions import latest_per_key
from yearbook.plans.intake.cleaning import is_all_demographics, total_conflict_deaths
from yearbook.plans.intake.current import ROW_RECENCY_ORDER, keyed_rows
from yearbook.sources import feeds
from yearbook.sources.feeds import Feed
from yearbook.sources.scratch import stage_as_table
from yearbook.sources.store import Store
from yearbook.sources.stored_tables import BucketedTable, MergeOnReadTable
from yearbook.streaming.arrivals import for_each_batch, stream_table

# The landing table is append-only, so it is compacted only to limit the file count.
LANDING_COMPACTION_THRESHOLD = 32
# Each micro-batch queries every part of the tolls table, so it is compacted while the stream runs.
TOLLS_COMPACTION_THRESHOLD = 4


def insert_new_rows(landing_table: MergeOnReadTable, batch_df: DataFrame) -> None:
    """Deduplicate the batch and append the rows whose ``row_id`` is not already stored.

    Rows are checked against the table itself, so replaying a batch is idempotent. IDs are offsets
    in the feed, so filtering on their range lets the scan skip most of the stored files.
    """
    new_df = batch_df.distinct()
    if landing_table.parts():
        min_id, max_id = batch_df.selectExpr("min(row_id)", "max(row_id)").first()
        in_range_df = landing_table.read_unsettled().filter(
            col("row_id").between(min_id, max_id)
        )
        existing_df = in_range_df.join(
            batch_df.select("row_id").distinct(), "row_id", "left_semi"
        )
        new_df = new_df.join(
            stage_as_table(existing_df.select("row_id")), "row_id", "left_anti"
        )
    landing_table.add(new_df)


def aggregate_daily_intake(mortality_df: DataFrame) -> DataFrame:
    """Count total rows, all-ages rows and missing rates per country and UTC fetch date."""
    return mortality_df.groupBy(
        feeds.MORTALITY.country().alias("country"),
        utc_date("fetched_at").alias("fetch_date"),
    ).agg(
        expr("count(*) AS row_count"),
        count_if(is_all_demographics()).alias("all_ages_rows"),
        count_if(isnull(finite("death_rate"))).alias("missing_rates"),
    )


def latest_tolls(reports: DataFrame) -> DataFrame:
    """Return the latest report for each country and year."""
    return latest_per_key(reports, COUNTRY_YEAR, ROW_RECENCY_ORDER)


def upsert_conflict_reports(tolls_table: BucketedTable, batch_df: DataFrame) -> None:
    """Upsert a batch of reports and atomically update the ``counts`` per year and conflict level.

    Only the batch's country-years are read and aggregated: their previous values are retracted and
    their current values added. For a stale or duplicate report, the two deltas cancel out.
    """
    keyed_df = keyed_rows(
        batch_df, feeds.CONFLICT, total_conflict_deaths().alias("toll")
    )
    reports_df = stage_as_table(latest_tolls(keyed_df))
    deltas = [_to_count_deltas(reports_df, +1)]
    if tolls_table.parts():
        before_df = tolls_table.read_matching(reports_df)
        after_df = latest_tolls(before_df.unionByName(reports_df))
        deltas = [
            tolls_table.store.current().read("counts"),
            _to_count_deltas(before_df, -1),
            _to_count_deltas(after_df, +1),
        ]
    counts_df = (
        union_all(deltas)
        .groupBy("year", "conflict_level")
        .agg(
            expr("sum(countries) AS countries"),
            expr("sum(total_deaths) AS total_deaths"),
        )
    )
    tolls_table.add(reports_df, counts=counts_df.filter("countries > 0"))
    tolls_table.compact(TOLLS_COMPACTION_THRESHOLD)


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest ``gdp`` and latest ``life`` reading for each country and year.

    Each reading is a struct whose leading fields are the recency columns, so its max is the latest.
    """
    agg_exprs = [F.max(indicator).alias(indicator) for indicator in ("gdp", "life")]
    return readings.groupBy(*COUNTRY_YEAR).agg(*agg_exprs)


def open_landing_table(store: Store) -> MergeOnReadTable:
    """Open the table of mortality rows written by `stream_mortality_intake`."""
    return MergeOnReadTable(store.child("landed"), settle=lambda df: df)


def open_tolls_table(store: Store) -> BucketedTable:
    """Open the table of conflict reports written by `stream_conflict_levels`."""
    return BucketedTable(store.child("tolls"), latest_tolls, COUNTRY_YEAR)


def open_panel_table(store: Store) -> MergeOnReadTable:
    """Open the table of readings written by `stream_wealth_health_panel`."""
    return MergeOnReadTable(store.child("panel"), latest_readings)


@job
def stream_mortality_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest deduplicated mortality rows into the ``landed`` table and return daily counts.

    Duplicates can arrive arbitrarily late. Stateful streaming deduplication would have to retain
    every ID indefinitely, and would shuffle all duplicates of a row to a single task.
    """
    store = Store(spark, output)
    landing_table = open_landing_table(store)
    stream_df = stream_table(spark, data_dir, feeds.MORTALITY, store)
    for_each_batch(stream_df, store, lambda df: insert_new_rows(landing_table, df))
    landing_table.compact(LANDING_COMPACTION_THRESHOLD)
    return aggregate_daily_intake(landing_table.read())


@job
def stream_conflict_levels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain country counts per year and conflict level as the ``tolls`` table is updated."""
    store = Store(spark, output)
    tolls_table = open_tolls_table(store)
    stream_df = stream_table(spark, data_dir, feeds.CONFLICT, store)
    for_each_batch(
        stream_df, store, lambda df: upsert_conflict_reports(tolls_table, df)
    )
    return tolls_table.store.current().read("counts")


@job
def stream_wealth_health_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a ``panel`` table of the latest values from the GDP and life expectancy feeds.

    A stream-stream outer join would require a watermark and could not update emitted rows, so both
    feeds are upserted into the table instead.
    """
    store = Store(spark, output)
    panel_table = open_panel_table(store)

    def stream_readings(feed: Feed, column: str, indicator: str) -> DataFrame:
        reading = struct(*ROW_RECENCY_ORDER, to_number(column).alias("value")).alias(
            indicator
        )
        keyed_df = keyed_rows(stream_table(spark, data_dir, feed, store), feed, reading)
        return keyed_df.drop(*ROW_RECENCY_ORDER)

    gdp_df = stream_readings(feeds.GDP, feeds.GDP_COLUMN, "gdp")
    life_df = stream_readings(feeds.LIFE, feeds.LIFE_COLUMN, "life")
    for_each_batch(
        union_all([gdp_df, life_df]),
        store,
        lambda df: panel_table.add(latest_readings(df)),
    )
    panel_table.compact()
    return panel_table.read().selectExpr(
        *COUNTRY_YEAR,
        "gdp.row_id AS gdp_row_id",
        "gdp.value AS gdp_per_capita",
        "life.row_id AS life_row_id",
        "life.value AS life_expectancy",
    )


def _to_count_deltas(reports: DataFrame, sign: int) -> DataFrame:
    return reports.select(
        "year",
        conflict_level("toll").alias("conflict_level"),
        lit(sign).alias("countries"),
        expr(f"{sign} * coalesce(toll, 0) AS total_deaths"),
    )
