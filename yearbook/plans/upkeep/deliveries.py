"""Import downloaded indicator files into the warehouse's source feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    inline_outer,
    isnull,
    lit,
    map_from_entries,
    size,
    struct,
    transform,
    when,
)

from yearbook.catalog import job
from yearbook.domain import COUNTRY_YEAR
from yearbook.functions.numbers import to_number
from yearbook.operators.ordering import add_global_row_number
from yearbook.operators.relational import join_null_safe, union_all, unpivot_counts
from yearbook.plans.intake.current import get_current_rows, keyed_rows
from yearbook.plans.intake.downloads import (
    validate_records,
    get_latest_indicator_values,
    get_rejected_records,
)
from yearbook.sources import feeds
from yearbook.sources.feeds import Feed
from yearbook.sources.scratch import stage_as_table
from yearbook.sources.store import Store

REJECTS_FOLDER = "import_rejects"
# Measure columns of each feed that is published as a download.
DOWNLOADED_MEASURES = {
    feeds.GDP: [feeds.GDP_COLUMN],
    feeds.EDUCATION: [feeds.TEST_SCORE_COLUMN],
    feeds.LIFE: [feeds.LIFE_COLUMN],
    feeds.CONFLICT: feeds.CONFLICT_DEATH_COLUMNS,
}

_IMPORT_EFFECT_SQL = """CASE
    WHEN stored_at IS NULL THEN 'new'
    WHEN value <=> stored_value THEN 'confirmed'
    WHEN fetched_at > stored_at THEN 'revised'
    ELSE 'stale'
END"""


def validate_feed_records(downloads: DataFrame) -> DataFrame:
    """Validate each `validate_records` row once per ``feed`` whose measures it contains.

    The preview and the import share this validation. A record supersedes an entire feed row, so it
    needs a country name and a numeric value for each of the feed's measures, which are returned in
    ``readings``. Any other record is rejected with a ``reason``, so invalid input never overwrites
    a stored value with null.
    """

    def validate_for_feed(feed: Feed, measures: list[str]) -> Column:
        def cast_reading(reading: Column) -> Column:
            is_count = feed.columns[measures[0]] == "bigint"
            value = reading.value.try_cast("bigint") if is_count else reading.value
            return reading.withField("value", value.cast("double"))

        feed_readings = transform(
            F.filter("readings", lambda r: r.indicator.isin(measures)), cast_reading
        )
        reject_reason = (
            when(feed.country() == "", "missing_name")
            .when(size(feed_readings) < len(measures), "missing_measure")
            .when(
                exists(feed_readings, lambda reading: reading.value.isNull()),
                "unreadable_value",
            )
        )
        return struct(
            lit(feed.name).alias("feed"),
            feed_readings.alias("own"),
            reject_reason.alias("fault"),
        )

    feed_results = array(
        *(
            validate_for_feed(feed, measures)
            for feed, measures in DOWNLOADED_MEASURES.items()
        )
    )
    matched_feeds = inline_outer(
        F.filter(feed_results, lambda result: size(result.own) > 0)
    )
    return (
        validate_records(downloads)
        .select("*", matched_feeds)
        .selectExpr(
            "* EXCEPT (reason, record, readings, own, fault)",
            "coalesce(reason, fault, IF(feed IS NULL, 'no_known_measure', NULL)) AS reason",
            "IF(reason IS NULL, to_json(struct(entity, year, readings)), record) AS record",
            "IF(fault IS NULL, own, NULL) AS readings",
        )
    )


def import_downloads(spark: SparkSession, data_dir: str) -> None:
    """Append the current downloads' records that pass `validate_feed_records` to their feeds.

    The import is idempotent: each record keeps its download's fetch timestamp, which identifies it
    on reruns. Rejected records overwrite ``quarantine`` in the ``import_rejects`` subfolder.
    """
    records = stage_as_table(
        validate_feed_records(feeds.CSV_DOWNLOADS.read(spark, data_dir))
    )
    Store(spark, data_dir).child(REJECTS_FOLDER).publish(
        {"quarantine": get_rejected_records(records)}
    )
    values = map_from_entries("readings")
    for feed, measures in DOWNLOADED_MEASURES.items():
        rows = records.filter(
            (col("feed") == feed.name) & isnull("reason")
        ).withColumns(
            {
                "country": feed.country(),
                **{m: values[m].cast(feed.columns[m]) for m in measures},
            }
        )
        if feed.exists(spark, data_dir):
            stored = (
                keyed_rows(feed.read(spark, data_dir), feed).drop("row_id").distinct()
            )
            rows = join_null_safe(rows, stored, stored.columns, "left_anti")
        rows = add_global_row_number(rows, ["download_id", "record_no"], "row_id")
        if not rows.isEmpty():
            rows = rows.withColumn(
                "row_id", col("row_id") + feed.last_id(spark, data_dir)
            )
            feed.append(rows.select(*feed.columns), data_dir)


def unpivot_stored_values(raw: DataFrame, feed: Feed) -> DataFrame:
    """Unpivot a feed's current rows into ``indicator``, ``stored_value`` and ``stored_at``."""
    measures = DOWNLOADED_MEASURES[feed]
    rows = get_current_rows(raw, feed, *measures)
    unpivoted = unpivot_counts(
        rows, [*COUNTRY_YEAR, "fetched_at"], measures, read=to_number
    )
    return unpivoted.selectExpr(
        "name AS indicator",
        *COUNTRY_YEAR,
        "value AS stored_value",
        "fetched_at AS stored_at",
    )


@job
def preview_download_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each downloaded value as new, confirmed, revised or stale relative to its feed."""
    keys = ["indicator", *COUNTRY_YEAR]
    downloaded = get_latest_indicator_values(
        validate_feed_records(feeds.CSV_DOWNLOADS.read(spark, data_dir))
    )
    inputs = feeds.read_tables(spark, data_dir, DOWNLOADED_MEASURES)
    stored = union_all(unpivot_stored_values(raw, feed) for feed, raw in inputs.items())
    return downloaded.join(stored.hint("merge"), keys, "left").selectExpr(
        *keys,
        "stored_value",
        "value AS downloaded_value",
        f"{_IMPORT_EFFECT_SQL} AS effect",
    )
