"""Ingest downloaded indicator CSV files whose schemas vary from file to file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    expr,
    get,
    inline_outer,
    isnotnull,
    isnull,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from yearbook.catalog import job
from yearbook.domain import COUNTRY_YEAR
from yearbook.functions.delimited import csv_fields, csv_records
from yearbook.functions.numbers import to_int, to_number
from yearbook.functions.tables import position_of
from yearbook.functions.text import empty_to_null, is_blank, normalize_key
from yearbook.operators.revisions import latest_per_key
from yearbook.plans.intake.current import get_latest_responses
from yearbook.sources import feeds
from yearbook.sources.scratch import materialize
from yearbook.sources.store import Store, partitioned_parquet_writer

# Headers of indicator columns. The conflict files have several, matched by a shared prefix.
INDICATOR_HEADERS = (feeds.GDP_COLUMN, feeds.TEST_SCORE_COLUMN, feeds.LIFE_COLUMN)
INDICATOR_HEADER_PREFIX = "number_deaths_"

_RECORDS_PER_BLOCK = 10_000
_REJECTION_REASON_SQL = """CASE
    WHEN record IS NULL THEN 'empty_file'
    WHEN NOT is_readable THEN 'header_lacks_entity_or_year'
    WHEN size(fields) != width THEN 'wrong_field_count'
    WHEN year IS NULL THEN 'unreadable_year'
END"""


def validate_records(downloads: DataFrame, body_contains: str = "") -> DataFrame:
    """Parse and validate each URL's latest successful download, resolving columns by header name.

    ``record_no`` is the 1-based position after the header. ``reason`` is null for valid records;
    rejected records keep their raw text in ``record``. A file that is empty or has no Entity or
    Year header yields a single rejected row with ``record_no`` 0. Pass an indicator name as
    ``body_contains`` to skip files that cannot contain that indicator.
    """
    latest_downloads = get_latest_responses(downloads, "download_id", "body")
    files = _split_into_records(
        latest_downloads.filter(col("body").contains(body_contains))
    )
    records = (
        _explode_and_repartition_records(files)
        .filter("record_no > 0 OR NOT is_readable")
        .withColumn("fields", csv_fields("record"))
        .withColumn("year", to_int(try_element_at("fields", "year_at")))
        .withColumn("reason", expr(_REJECTION_REASON_SQL))
    )

    def parse_indicator(indicator: Column) -> Column:
        field = try_element_at("fields", indicator["position"])
        return struct(
            indicator["name"].alias("indicator"), to_number(field).alias("value")
        )

    return records.select(
        "download_id",
        "url",
        "fetched_at",
        "record_no",
        "reason",
        expr("IF(reason IS NULL, NULL, record) AS record"),
        empty_to_null(try_element_at("fields", "entity_at")).alias("entity"),
        empty_to_null(try_element_at("fields", "code_at")).alias("code"),
        "year",
        when(isnull("reason"), transform("indicators", parse_indicator)).alias(
            "readings"
        ),
    )


def unpivot_indicators(records: DataFrame) -> DataFrame:
    """Unpivot `validate_records` output to one row per valid record and indicator.

    Unparseable values are null.
    """
    readings = records.select("*", inline_outer("readings")).filter(
        "indicator IS NOT NULL"
    )
    return readings.select(
        "download_id",
        "record_no",
        "indicator",
        "entity",
        "code",
        "year",
        "value",
        "fetched_at",
    )


def get_latest_indicator_values(records: DataFrame) -> DataFrame:
    """Return the latest numeric ``value`` for each ``indicator``, ``country`` and year."""
    keys = ["indicator", *COUNTRY_YEAR]
    order_by = ["fetched_at", "download_id", "record_no"]
    valid = unpivot_indicators(records).filter(isnotnull("value") & ~is_blank("entity"))
    keyed = valid.withColumn("country", normalize_key("entity")).select(
        *keys, "value", *order_by
    )
    return latest_per_key(keyed, keys, order_by).drop("download_id", "record_no")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the records rejected by `validate_records`, with their reason and raw text."""
    rejected = records.filter("reason IS NOT NULL")
    return rejected.select("download_id", "url", "record_no", "reason", "record")


@job
def ingest_csv_downloads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the downloads into a typed ``indicators`` table and rejected rows into ``quarantine``.

    Returns the ``indicators`` table, which is partitioned by indicator.
    """
    records = materialize(validate_records(feeds.CSV_DOWNLOADS.read(spark, data_dir)))
    tables = {
        "indicators": unpivot_indicators(records).drop("fetched_at"),
        "quarantine": get_rejected_records(records),
    }
    published = Store(spark, output).publish(
        tables, {"indicators": partitioned_parquet_writer("indicator")}
    )
    return published.read("indicators")


def _split_into_records(downloads: DataFrame) -> DataFrame:
    """Replace each body with a ``records`` array and column metadata parsed from its header."""
    files = downloads.withColumn("records", csv_records("body"))
    header_metadata = {
        "entity_at": position_of("header", "Entity"),
        "code_at": position_of("header", "Code"),
        "year_at": position_of("header", "Year"),
        "indicators": _indicator_positions(col("header")),
        "width": size("header"),
    }
    return (
        files.withColumn("header", csv_fields(get("records", 0)))
        .withColumns(header_metadata)
        .withColumn(
            "is_readable", expr("entity_at IS NOT NULL AND year_at IS NOT NULL")
        )
        .withColumn("records", expr("IF(is_readable, records, array(get(records, 0)))"))
        .drop("body", "header")
    )


def _explode_and_repartition_records(files: DataFrame) -> DataFrame:
    """Explode files to one row per ``record``, numbered from 0.

    Records are repartitioned in blocks so that a large file is spread across many tasks.
    """
    block_starts = expr(
        f"explode(sequence(0, size(records) - 1, {_RECORDS_PER_BLOCK}))"
    )
    blocks = (
        files.withColumn("start", block_starts)
        .withColumn("records", F.slice("records", col("start") + 1, _RECORDS_PER_BLOCK))
        .repartition("download_id", "start")
    )
    records = blocks.selectExpr("*", "posexplode(records) AS (position, record)")
    return records.withColumn("record_no", expr("start + position"))


def _indicator_positions(header: Column) -> Column:
    indicator_names = F.filter(
        array_distinct(header),
        lambda name: name.isin(*INDICATOR_HEADERS)
        | name.startswith(INDICATOR_HEADER_PREFIX),
    )
    return transform(
        indicator_names,
        lambda name: struct(
            name.alias("name"), position_of(header, name).alias("position")
        ),
    )
