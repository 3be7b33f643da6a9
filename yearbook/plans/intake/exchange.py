"""Import publishers' CSV files into feeds and export feeds as CSV for spreadsheet users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit, monotonically_increasing_id

from yearbook.catalog import job
from yearbook.errors import require_columns
from yearbook.functions import as_column
from yearbook.functions.numbers import to_bigint, to_int, to_int_strict, to_number
from yearbook.functions.text import normalize_key
from yearbook.operators.integrity import find_duplicate_keys
from yearbook.sources import feeds
from yearbook.sources.csv_files import scan_csv, write_csv
from yearbook.sources.feeds import Feed
from yearbook.sources.store import Store

# Physician export columns, in output order, mapped to the headers that consumers expect.
PHYSICIAN_EXPORT_HEADERS = {
    "footnote": "Compiler’s note",
    "location": "Location",
    "period": "Period",
    "value": "Value per 10 000",
    "row_id": "Row id",
}

# Feed column names mapped to the publishers' CSV headers, where the two differ.
PUBLISHED_HEADERS = {
    "entity": "Entity",
    "code": "Code",
    "year": "Year",
    "country_name": "Country Name",
    "sex": "Sex",
    "age_group_code": "Age group code",
    "death_rate": "Death rate per 100 000 population",
    "location": "Location",
    "period": "Period",
    "value": "Value",
    "islam_shia": "islam_shi’a",
    "bahai_all": "baha’i_all",
}
# Columns that the warehouse does not require; filled with null when missing.
OPTIONAL_COLUMNS = ("code", "district", "deaths", "footnote", "urban_percent")

_PARSERS_BY_TYPE = {
    "string": as_column,
    "int": to_int,
    "bigint": to_bigint,
    "double": to_number,
}


def import_published_csv(
    spark: SparkSession,
    path: str,
    feed: Feed,
    data_dir: str,
    multi_line: bool = True,
    strict_years: bool = False,
) -> None:
    """Append a publisher's CSV file to a feed, with ``fetched_at`` set to the current time.

    Columns are matched by feed column name or publisher header; extra columns are ignored. New ids
    start after the existing ones and increase in record order, so a later record supersedes an
    earlier one. An unparseable year becomes null, or fails the whole import with ``strict_years``.
    """
    raw = scan_csv(spark, path, multi_line=multi_line)
    raw = raw.withColumnsRenamed(
        {
            header: column
            for column, header in PUBLISHED_HEADERS.items()
            if column not in raw.columns
        }
    )
    derived = {
        column: lit(None) for column in OPTIONAL_COLUMNS if column not in raw.columns
    }
    derived["row_id"] = (
        monotonically_increasing_id() + feed.last_id(spark, data_dir) + 1
    )
    derived["fetched_at"] = current_timestamp()
    require_columns(
        raw, [column for column in feed.columns if column not in derived], path
    )
    if strict_years:
        derived[feed.year_column] = to_int_strict(feed.year_column)

    def cast_column(column: str, data_type: str) -> Column:
        typed = (
            derived[column].cast(data_type)
            if column in derived
            else _PARSERS_BY_TYPE[data_type](column)
        )
        return typed.alias(column)

    feed.append(
        raw.select(*[cast_column(*field) for field in feed.columns.items()]), data_dir
    )


def import_continents(spark: SparkSession, path: str, data_dir: str) -> None:
    """Append new country mappings from a CSV file to the continent lookup table.

    Raises ``ValueError`` without writing anything if a country would map to multiple continents.
    """
    incoming = scan_csv(spark, path, feeds.CONTINENTS.columns).dropna()
    new_rows = combined = incoming.withColumn(
        "country", normalize_key("country")
    ).distinct()
    if feeds.CONTINENTS.exists(spark, data_dir):
        existing = feeds.CONTINENTS.read(spark, data_dir).select(*new_rows.columns)
        new_rows = new_rows.subtract(existing)
        combined = existing.union(new_rows)
    conflict = find_duplicate_keys(combined, ["country"]).first()
    if conflict:
        raise ValueError(f"{path} gives {conflict.country!r} a second continent")
    feeds.CONTINENTS.append(new_rows, data_dir)


def export_physicians(raw: DataFrame, store: Store) -> str:
    """Publish the physician feed as CSV, replacing the previous export, and return its path."""
    df = require_columns(raw, PHYSICIAN_EXPORT_HEADERS, feeds.PHYSICIANS.name)
    df = df.select(*PHYSICIAN_EXPORT_HEADERS).toDF(*PHYSICIAN_EXPORT_HEADERS.values())
    return store.publish({"physicians": df}, {"physicians": write_csv}).path(
        "physicians"
    )


def read_physician_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read a physician export back with the feed's column names and types."""
    feed_schema = {
        c: t
        for c, t in feeds.PHYSICIANS.columns.items()
        if c in PHYSICIAN_EXPORT_HEADERS
    }
    csv_schema = {
        PHYSICIAN_EXPORT_HEADERS[column]: data_type
        for column, data_type in feed_schema.items()
    }
    return scan_csv(spark, export_dir, csv_schema).toDF(*feed_schema)


@job
def csv_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the physician feed as CSV for spreadsheets and read it back.

    The round trip is lossless, except that empty strings become null.
    """
    export_dir = export_physicians(
        feeds.PHYSICIANS.read(spark, data_dir), Store(spark, output)
    )
    return read_physician_export(spark, export_dir)
