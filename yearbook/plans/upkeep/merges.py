"""Merge incremental batches into stored tables.

Each job runs an initial load unless ``output`` already contains a table, and then merges. The
tables are partitioned by year and only partitions with incoming rows are rewritten. Merges are
atomic, and merging the same rows twice changes no measure values, so an interrupted job can safely
be rerun. The ``action`` column records each row's status: 'kept' from the initial load, 'updated'
or 'inserted'.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from yearbook.catalog import job
from yearbook.domain import COUNTRY_YEAR
from yearbook.functions.numbers import to_number
from yearbook.functions.text import normalize_key
from yearbook.operators.revisions import KEPT, latest_per_key_range_partitioned, upsert
from yearbook.operators.star import keys_first_seen
from yearbook.plans.crawl.extraction import all_history, deduplicate_history
from yearbook.plans.crawl.index import read_snapshot
from yearbook.plans.intake import current
from yearbook.plans.intake.downloads import (
    validate_records,
    get_latest_indicator_values,
)
from yearbook.plans.warehouse.build import build_place_dimension, assign_place_keys
from yearbook.plans.warehouse.schema import DIM_PLACE
from yearbook.sources import feeds
from yearbook.sources.scratch import stage_as_table
from yearbook.sources.store import Store
from yearbook.sources.stored_tables import PartitionedTable

HISTORY_MEASURES = ["population", "growth_rate", "urban_percent", "urban_population"]
# Mortality rows fetched at or after this timestamp form the incremental batch.
MORTALITY_CUTOFF = datetime(2025, 3, 1, tzinfo=UTC)


def upsert_by_year(
    store: Store,
    initial: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    newer_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``incoming`` into the store's table and return the merged table.

    A new table is seeded with the latest ``initial`` row per key. The year is the leading key so
    that the shuffle that co-locates each key's rows also clusters them for the partitioned write.
    """
    keys = ["year", *(key for key in keys if key != "year")]
    table = PartitionedTable(store, "year", arranged=True)
    if not store.is_published():
        initial_load = latest_per_key_range_partitioned(
            stage_as_table(initial), keys, newer_by
        )
        table.write(initial_load.withColumn("action", lit(KEPT)))
    table.merge(
        stage_as_table(incoming),
        lambda stored, updates: upsert(stored, updates, keys, newer_by),
    )
    return table.read()


def append_new_places(
    table: PartitionedTable, snapshot: DataFrame, continents: DataFrame
) -> int:
    """Append the snapshot's new countries to the place dimension as a new ``edition`` partition.

    Returns the maximum ``place_id`` before the append. New members are numbered after it.
    """
    stored = table.read()
    last_id, edition = stored.selectExpr(
        "coalesce(max(place_id), 0)", "coalesce(max(edition), 0) + 1"
    ).first()
    countries = snapshot.withColumn("country", normalize_key("country")).filter(
        "country != ''"
    )
    new_countries = countries.join(stored, "country", "left_anti")
    places = keys_first_seen(
        new_countries, "country", ["page_id", "row_pos"], "place_id", after=last_id
    )
    if not places.isEmpty():
        members = build_place_dimension(places, continents).withColumn(
            "edition", lit(edition)
        )
        table.write(members, replacing=[edition])
    return last_id


@job
def upsert_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the site's current history into the archive, keeping years the site has dropped."""
    incoming = deduplicate_history(all_history(spark, data_dir))
    return upsert_by_year(
        Store(spark, output),
        current.read_history(spark, data_dir, *HISTORY_MEASURES),
        incoming.select(*COUNTRY_YEAR, *HISTORY_MEASURES),
        keys=COUNTRY_YEAR,
    )


@job
def merge_gdp_downloads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge downloaded GDP files into the GDP table; only newer values replace stored ones."""
    columns = [*COUNTRY_YEAR, "gdp_per_capita", "fetched_at"]
    stored_gdp = to_number(feeds.GDP_COLUMN).alias("gdp_per_capita")
    initial = current.get_current_rows(
        feeds.GDP.read(spark, data_dir), feeds.GDP, stored_gdp
    )

    records = validate_records(
        feeds.CSV_DOWNLOADS.read(spark, data_dir), feeds.GDP_COLUMN
    )
    incoming = get_latest_indicator_values(records).filter(
        col("indicator") == feeds.GDP_COLUMN
    )
    incoming = incoming.withColumnRenamed("value", "gdp_per_capita")
    return upsert_by_year(
        Store(spark, output),
        initial.select(*columns),
        incoming.select(*columns),
        keys=COUNTRY_YEAR,
        newer_by=["fetched_at"],
    )


@job
def merge_mortality_increment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut: datetime = MORTALITY_CUTOFF,
) -> DataFrame:
    """Merge mortality rows fetched at or after ``cut`` into the table of earlier rows."""
    raw = feeds.MORTALITY.read(spark, data_dir)
    is_before_cutoff = col("fetched_at") < cut
    merged = upsert_by_year(
        Store(spark, output),
        current.keyed_mortality_rows(raw.filter(is_before_cutoff)),
        current.keyed_mortality_rows(raw.filter(~is_before_cutoff)),
        keys=current.MORTALITY_KEY,
        newer_by=current.ROW_RECENCY_ORDER,
    )
    return merged.select(
        "row_id", *current.MORTALITY_KEY, "deaths", "death_rate", "action"
    )


@job
def extend_dim_place(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append newly listed countries to the place dimension without rewriting existing members."""
    continents = feeds.CONTINENTS.read(spark, data_dir)
    table = PartitionedTable(Store(spark, output), "edition")
    if not table.store.is_published():
        archived = build_place_dimension(
            assign_place_keys(feeds.HISTORY.read(spark, data_dir)), continents
        )
        table.write(archived.withColumn("edition", lit(0)))
    last_id = append_new_places(table, read_snapshot(spark, data_dir), continents)
    return table.read().selectExpr(
        *DIM_PLACE.columns, f"place_id > {last_id} AS is_new"
    )
