"""End-to-end pipeline from fetched pages and raw sources to the warehouse, in restartable stages.

Each stage publishes to a subdirectory and records a fingerprint of its inputs. A stage is skipped
while its fingerprint is unchanged, so rerunning an interrupted pipeline resumes it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from yearbook.catalog import job
from yearbook.plans.crawl.extraction import (
    INDEX_ORDER,
    build_extraction_tables,
    deduplicate_history,
)
from yearbook.plans.crawl.site import Site
from yearbook.plans.warehouse import build, load
from yearbook.plans.warehouse.schema import DIM_PLACE, DIM_TIME, FACT
from yearbook.sources import feeds
from yearbook.sources.filesystem import fingerprint
from yearbook.sources.store import Store, Version

log = logging.getLogger(__name__)

_PAGE_TABLES = (feeds.INDEX_PAGES, feeds.COUNTRY_PAGES)
_SOURCE_TABLES = (*feeds.SOURCES, feeds.CONTINENTS)


def run_extraction_stage(root_store: Store, data_dir: str) -> Version:
    """Publish the pages' snapshot, history, outcomes and problems tables to ``extraction``."""

    def extract(store: Store, input_fingerprint: str) -> Version:
        response_dfs = feeds.read_tables(
            root_store.spark, data_dir, _PAGE_TABLES
        ).values()
        return store.publish(
            build_extraction_tables(*response_dfs), made_from=input_fingerprint
        )

    stage_fingerprint = f"{_fingerprint_tables(root_store.spark, data_dir, _PAGE_TABLES)} {Site.of(root_store.spark)}"
    return _run_stage(root_store, "extraction", stage_fingerprint, extract)


def run_export_stage(
    root_store: Store, data_dir: str, extraction_version: Version, latest_only: bool
) -> Version:
    """Clean the sources, join them to the extracted history and write CSV files to ``exports``."""

    def export(store: Store, input_fingerprint: str) -> Version:
        history_df = extraction_version.read("history")
        inputs = feeds.read_tables(root_store.spark, data_dir, _SOURCE_TABLES)
        deduplicated_df = deduplicate_history(history_df) if latest_only else None
        return build.export_star_schema(
            history_df,
            inputs,
            store,
            INDEX_ORDER,
            deduplicated_df,
            made_from=input_fingerprint,
        )

    stage_fingerprint = f"{_fingerprint_tables(root_store.spark, data_dir, _SOURCE_TABLES)} {extraction_version.name} {latest_only=}"
    return _run_stage(root_store, build.EXPORTS_FOLDER, stage_fingerprint, export)


def run_load_stage(root_store: Store, export_version: Version) -> Version:
    """Validate the exports against the constraints and load them into ``warehouse``."""

    def validate_and_load(store: Store, input_fingerprint: str) -> Version:
        validation_result = load.check_load(build.read_exports(export_version))
        return load.load_leniently(
            validation_result, store, made_from=input_fingerprint
        )

    return _run_stage(
        root_store, load.WAREHOUSE_FOLDER, export_version.name, validate_and_load
    )


@job
def refresh_from_pages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    latest_only: bool = False,
) -> DataFrame:
    """Extract the history from the pages, export the star schema and load it.

    Duplicate country-years in an input are quarantined, unless ``latest_only`` deduplicates each
    source to its latest revisions and each country to its first listing. Returns the stored facts
    with their year and country.
    """
    root_store = Store(spark, output)
    extraction_version = run_extraction_stage(root_store, data_dir)
    run_load_stage(
        root_store,
        run_export_stage(root_store, data_dir, extraction_version, latest_only),
    )
    facts_df = load.stored_warehouse(root_store.child(load.WAREHOUSE_FOLDER)).facts(
        DIM_TIME, DIM_PLACE
    )
    return facts_df.select(*FACT.columns, "year", "country")


def _fingerprint_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[feeds.Table]
) -> str:
    return fingerprint(spark, [table.path(data_dir) for table in tables])


def _run_stage(
    root_store: Store,
    name: str,
    input_fingerprint: str,
    stage_fn: Callable[[Store, str], Version],
) -> Version:
    store = root_store.child(name)
    is_up_to_date = (
        store.is_published()
        and store.current().notes.get("made_from") == input_fingerprint
    )
    version = store.current() if is_up_to_date else stage_fn(store, input_fingerprint)
    log.info(
        "stage %s %s: %s",
        name,
        "is up to date" if is_up_to_date else "ran",
        version.row_counts,
    )
    return version
