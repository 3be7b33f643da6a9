"""Publish the star schema to a relational database over JDBC for non-Spark consumers."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from yearbook.catalog import job
from yearbook.errors import MissingSettingError
from yearbook.plans.warehouse.load import load_archive
from yearbook.plans.warehouse.schema import DIMENSIONS, FACT, TABLES, Warehouse
from yearbook.plans.warehouse.views import PORTUGUESE_COLUMNS, PORTUGUESE_NAMES
from yearbook.sources.database import Database
from yearbook.sources.store import Store

JDBC_SETTINGS_PREFIX = "spark.yearbook.jdbc."
EMBEDDED_URL = "jdbc:derby:memory:yearbook;create=true"


def get_configured_database(spark: SparkSession, or_embedded: bool = False) -> Database:
    """Return the database configured by ``spark.yearbook.jdbc.url``.

    Other settings with the same prefix are passed as JDBC options. If no URL is set,
    ``or_embedded`` lets a local-mode session fall back to the in-memory Derby bundled with Spark.
    Use this only for testing: it is not visible to other processes and ends with the session.
    """
    options = {
        key.removeprefix(JDBC_SETTINGS_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(JDBC_SETTINGS_PREFIX)
    }
    if "url" in options:
        return Database(spark, options.pop("url"), options)
    if not (or_embedded and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)):
        raise MissingSettingError(
            f"set {JDBC_SETTINGS_PREFIX}url to a database that executors can reach"
        )
    # Prevent Derby from writing a log file to the working directory.
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", null_stream_method
    )
    return Database(spark, EMBEDDED_URL)


def publish_warehouse(warehouse: Warehouse, database: Database) -> None:
    """Replace the star schema tables in the database, which then enforces their constraints.

    Also creates views that expose the tables under their Portuguese names.
    """
    views = {}
    for table_name, column_aliases in PORTUGUESE_COLUMNS.items():
        select_list = ", ".join(
            f'"{column}" AS "{alias}"' for column, alias in column_aliases.items()
        )
        views[PORTUGUESE_NAMES[table_name]] = (
            f'SELECT {select_list} FROM "{table_name}"'
        )
    database.replace_tables(dict(zip(TABLES, warehouse)), views)


def read_database_warehouse(database: Database) -> Warehouse:
    """Read the four tables from the database using partitioned JDBC reads."""
    dimensions = [
        database.scan_table(spec.name, spec.primary_key[0]) for spec in DIMENSIONS
    ]
    return Warehouse(*dimensions, database.scan_table(FACT.name, "place_id"))


@job
def publish_to_database(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the warehouse, publish it to the configured database and read back the fact table."""
    database = get_configured_database(spark, or_embedded=True)
    publish_warehouse(load_archive(spark, data_dir, Store(spark, output)), database)
    return read_database_warehouse(database).fact_population
