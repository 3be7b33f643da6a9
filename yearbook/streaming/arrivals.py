"""Helpers for reading an input table as a stream and processing all available data."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from yearbook.session import session_settings
from yearbook.sources import filesystem
from yearbook.sources.feeds import Table
from yearbook.sources.literals import literal_table
from yearbook.sources.store import Store

BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, store: Store
) -> DataFrame:
    """Read a table as a stream with its declared schema, splitting any backlog into micro-batches.

    A directory is streamed in place. A single file cannot grow or span micro-batches, so it is
    first split into a few files under ``store``, preserving row order.
    """
    path = table.path(data_dir)
    if filesystem.is_file(spark, path):
        path = _split_into_files(
            path, table.schema, store.child(f"{table.name}_arrivals")
        )
    num_files = filesystem.count_data_files(spark, path)
    files_per_batch = min(
        max(math.ceil(num_files / BACKLOG_BATCHES), 1), MAX_FILES_PER_BATCH
    )
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def for_each_batch(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame], object],
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Process all available data in micro-batches, checkpointing under ``store``.

    After a restart, the last batch may be replayed to ``process_batch``. If no batch has ever been
    committed, it is called with an empty DataFrame so that its output tables exist. A query copies
    the session config on start, so ``settings`` are applied to the session only until then.
    """
    spark = stream_df.sparkSession
    checkpoint_path = f"{store.root}/checkpoint"
    with session_settings(spark, settings or {}):
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(lambda batch_df, _: process_batch(batch_df))
            .option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not filesystem.count_data_files(spark, f"{checkpoint_path}/commits"):
        process_batch(literal_table(spark, [], stream_df.schema.toDDL()))


def _split_into_files(path: str, schema: str, store: Store) -> str:
    fingerprint = filesystem.fingerprint(store.spark, [path])
    if not store.is_published():
        df = store.spark.read.schema(schema).parquet(path)
        rows_per_file = math.ceil(df.count() / BACKLOG_BATCHES)
        with store.new_version(made_from=fingerprint) as version:
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                version.path("rows")
            )
    version = store.current()
    if version.notes["made_from"] != fingerprint:
        raise ValueError(
            f"{path} has changed since it was streamed; make the table a folder"
        )
    return version.path("rows")
