"""Build the star schema from the panel and export it as CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct, to_json

from yearbook import domain
from yearbook.catalog import job
from yearbook.errors import require_columns
from yearbook.functions.measures import decade
from yearbook.functions.text import normalize_key
from yearbook.operators.panel import Panel
from yearbook.operators.relational import union_all
from yearbook.operators.star import keys_first_seen, keys_sorted, resolve_keys
from yearbook.plans.intake.cleaning import find_undated_rows
from yearbook.plans.intake.current import deduplicate_feed, with_continent
from yearbook.plans.intake.religion import get_religion_columns
from yearbook.plans.warehouse.panel import Inputs, build_panel_base, prepare_sources
from yearbook.plans.warehouse.schema import (
    DIM_PLACE,
    DIM_TIME,
    FACT,
    TABLES,
    Warehouse,
    as_dimension,
)
from yearbook.session import map_concurrently
from yearbook.sources import feeds
from yearbook.sources.csv_files import scan_csv, write_csv
from yearbook.sources.feeds import Feed, Table
from yearbook.sources.literals import literal_map, literal_table
from yearbook.sources.scratch import stage_as_table
from yearbook.sources.store import Store, Version

ARCHIVE_ORDER = ("row_id",)
EXPORTS_FOLDER = "exports"


def build_time_dimension(history: DataFrame) -> DataFrame:
    """Assign surrogate keys to the history's years in ascending order and add the decade."""
    return keys_sorted(history, "year", "time_id").withColumn("decade", decade("year"))


def assign_place_keys(
    history: DataFrame, order: Sequence[str] = ARCHIVE_ORDER
) -> DataFrame:
    """Assign country surrogate keys by first appearance in ``order``, skipping undated rows."""
    require_columns(history, [*order, *domain.COUNTRY_YEAR], "the population history")
    dated = history.filter("year IS NOT NULL").withColumn(
        "country", normalize_key("country")
    )
    return keys_first_seen(dated, "country", order, "place_id")


def build_place_dimension(places: DataFrame, continents: DataFrame) -> DataFrame:
    """Build the place dimension by adding the continent to each keyed country."""
    require_columns(continents, feeds.CONTINENTS.columns, feeds.CONTINENTS.name)
    return with_continent(places, continents).select(*DIM_PLACE.columns)


def assign_religion_ids(religion_source: DataFrame) -> dict[str, int]:
    """Assign IDs to the source's religions in column order, with the unreported member last."""
    members = [*get_religion_columns(religion_source), domain.UNREPORTED_RELIGION]
    return {
        religion: religion_id for religion_id, religion in enumerate(members, start=1)
    }


def build_religion_dimension(religion_source: DataFrame) -> DataFrame:
    """Build the religion dimension from `assign_religion_ids`, adding each religion's class."""
    members = [
        (
            religion_id,
            religion,
            domain.RELIGION_CLASSES.get(religion, domain.UNREPORTED_RELIGION_CLASS),
        )
        for religion, religion_id in assign_religion_ids(religion_source).items()
    ]
    schema = "religion_id int, religion string, religion_class string"
    return literal_table(religion_source.sparkSession, members, schema)


class StarSchema:
    """Star schema built from a history, the seven sources and the continent lookup.

    The panel only adds columns to history rows, so the time and place keys need only the history.
    """

    def __init__(
        self, history: DataFrame, inputs: Inputs, order: Sequence[str] = ARCHIVE_ORDER
    ) -> None:
        self.history, self.inputs = history, inputs
        self.years = build_time_dimension(history)
        self.places = assign_place_keys(history, order)
        self.religions = assign_religion_ids(inputs[feeds.RELIGION])
        # Default values for fact rows with no match in a source.
        self.defaults = {
            "religion_id": self.religions[domain.UNREPORTED_RELIGION],
            "conflict_level": domain.LOW_CONFLICT,
        }

    def dimensions(self) -> list[DataFrame]:
        """Return the time, place and religion dimensions."""
        places = build_place_dimension(self.places, self.inputs[feeds.CONTINENTS])
        return [
            self.years,
            places,
            build_religion_dimension(self.inputs[feeds.RELIGION]),
        ]

    def keep_latest(self, current_history: DataFrame) -> None:
        """Use ``current_history`` and the latest source revisions for facts; keys are unchanged."""
        self.history = stage_as_table(current_history)
        sources = {feed: self.inputs[feed] for feed in feeds.SOURCES}
        self.inputs = {
            **self.inputs,
            **deduplicate_inputs(current_history.sparkSession, sources),
        }

    def panel(self) -> Panel:
        """Return the facts before join fan-out, with both surrogate and natural keys."""
        base = build_panel_base(self.history)
        sources = prepare_sources(base, self.inputs)
        religion_id = literal_map(self.religions, "string", "int")[
            col("dominant_religion")
        ]
        sources[feeds.RELIGION] = sources[feeds.RELIGION].select(
            *domain.COUNTRY_YEAR, religion_id.alias("religion_id")
        )
        key_lookups = [
            as_dimension(DIM_TIME, self.years),
            as_dimension(DIM_PLACE, self.places),
        ]
        return Panel(
            resolve_keys(base, key_lookups), list(sources.values()), domain.COUNTRY_YEAR
        )

    def facts(self) -> DataFrame:
        """Return the fact table, including duplicate keys."""
        return self.panel().joined().fillna(self.defaults).select(*FACT.columns)


def export_star_schema(
    history: DataFrame,
    inputs: Inputs,
    store: Store,
    order: Sequence[str] = ARCHIVE_ORDER,
    current_history: DataFrame | None = None,
    **metadata: str,
) -> Version:
    """Replace the store's four CSV exports and its ``rejects`` table, which lists undated rows.

    If ``current_history`` is given, facts come from it and from the latest source revisions.
    Surrogate keys are the same as in a default export, and rows without a country name are also
    rejected because they cannot revise any record.
    """
    is_current = current_history is not None

    def find_rejects(feed: Feed) -> DataFrame:
        raw, id_columns = (
            (history, order) if feed is feeds.HISTORY else (inputs[feed], ["row_id"])
        )
        rows = find_undated_rows(raw, feed)
        if is_current:
            missing_name_rows = raw.filter(
                isnotnull(feed.year()) & (feed.country() == "")
            )
            rows = rows.unionByName(
                missing_name_rows.withColumn("reason", lit("missing_name"))
            )
        return rows.select(
            lit(feed.name).alias("source"),
            to_json(struct(*id_columns)).alias("row"),
            "reason",
        )

    star = StarSchema(history, inputs, order)
    if is_current:
        star.keep_latest(current_history)
    exports = Warehouse(*star.dimensions(), star.facts()).by_name()
    rejects = union_all(map(find_rejects, feeds.FEEDS))
    writers = dict.fromkeys(exports, write_csv)
    return store.publish({**exports, "rejects": rejects}, writers, **metadata)


def deduplicate_inputs(spark: SparkSession, inputs: Inputs) -> Inputs:
    """Deduplicate each feed to its current rows to prevent join fan-out in the fact table."""
    latest = map_concurrently(
        spark, lambda f: stage_as_table(deduplicate_feed(inputs[f], f)), inputs
    )
    return dict(zip(inputs, latest))


def read_exports(exports: Version) -> Warehouse:
    """Read the exported tables with their declared schemas, matching columns by name."""
    spark = exports.spark
    tables = map_concurrently(
        spark,
        lambda spec: scan_csv(spark, exports.path(spec.name), spec.columns),
        TABLES,
    )
    return Warehouse(*tables)


def read_star_schema(
    spark: SparkSession, data_dir: str, tables: Sequence[Table] = feeds.FEEDS
) -> StarSchema:
    """Build the star schema of the archived history.

    Only facts and keys are available unless ``tables`` includes the continent lookup.
    """
    inputs = feeds.read_tables(spark, data_dir, tables)
    return StarSchema(inputs[feeds.HISTORY], inputs)


def export_archive(spark: SparkSession, data_dir: str, root_store: Store) -> Version:
    """Export the star schema of the archived history to the ``exports`` subfolder."""
    inputs = feeds.read_tables(spark, data_dir, feeds.STAR_INPUTS)
    return export_star_schema(
        inputs[feeds.HISTORY], inputs, root_store.child(EXPORTS_FOLDER)
    )


@job
def build_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension of the archived history."""
    return build_time_dimension(feeds.HISTORY.read(spark, data_dir))


@job
def build_dim_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the place dimension of the archived history, including null or blank names."""
    places = assign_place_keys(feeds.HISTORY.read(spark, data_dir))
    return build_place_dimension(places, feeds.CONTINENTS.read(spark, data_dir))


@job
def build_dim_religion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the religion dimension from the source's count columns, in column order."""
    return build_religion_dimension(feeds.RELIGION.read(spark, data_dir))


@job
def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of the archived history, including duplicate keys."""
    return read_star_schema(spark, data_dir).facts()


@job
def build_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the star schema as CSV and return the exported facts with all dimension attributes."""
    return read_exports(export_archive(spark, data_dir, Store(spark, output))).facts()
