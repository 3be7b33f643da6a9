"""Join the population history and the seven indicators into one country-year panel."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, explode, lit

from yearbook.catalog import job
from yearbook.domain import (
    COUNTRY_YEAR,
    LOW_CONFLICT,
    UNREPORTED_RELIGION,
    conflict_level,
)
from yearbook.errors import require_columns
from yearbook.functions.measures import safe_subtract
from yearbook.functions.numbers import finite
from yearbook.functions.text import normalize_key
from yearbook.operators.panel import enrich_panel
from yearbook.operators.relational import collect_distinct_values, union_all
from yearbook.plans.intake import cleaning, current
from yearbook.plans.intake.religion import religion_winners
from yearbook.plans.warehouse.schema import MEASURES
from yearbook.session import map_concurrently
from yearbook.sources import feeds
from yearbook.sources.feeds import Feed, Table
from yearbook.sources.store import Store

Inputs = Mapping[Table, DataFrame]

# Per source: (cleaning function, country name column after cleaning, column added to the panel).
_CLEANERS = {
    feeds.GDP: (cleaning.typed_gdp, "entity", "gdp_per_capita"),
    feeds.EDUCATION: (cleaning.typed_education, "entity", "education_score"),
    feeds.LIFE: (cleaning.typed_life_expectancy, "entity", "life_expectancy"),
    feeds.MORTALITY: (cleaning.typed_mortality, "entity", "mortality_rate"),
    feeds.PHYSICIANS: (cleaning.typed_physicians, "location", "physician_density"),
    feeds.CONFLICT: (cleaning.typed_conflict, "entity", "conflict_level"),
    feeds.RELIGION: (religion_winners, "state", "dominant_religion"),
}


def conform_source(feed: Feed, raw: DataFrame) -> DataFrame:
    """Clean a source and project it to ``country``, ``year`` and its indicator column.

    Null names become empty strings, and null numeric values left after cleaning become 0. Religion
    rows are deduplicated when several spellings of a country have the same dominant religion.
    """
    clean, name_column, value_column = _CLEANERS[feed]
    rows = clean(raw).select(
        normalize_key(name_column, null_as="").alias("country"), "year", value_column
    )
    if feed is feeds.RELIGION:
        dominant_religions = rows.groupBy(*COUNTRY_YEAR).agg(
            collect_set(value_column).alias("winners")
        )
        return dominant_religions.select(
            *COUNTRY_YEAR, explode("winners").alias(value_column)
        )
    return rows.fillna(0.0, value_column)


def conform_and_prune_source(
    feed: Feed, raw: DataFrame, years: Sequence[int] | None
) -> DataFrame:
    """Apply `conform_source`, dropping rows that cannot join to a history of the given ``years``.

    The sources are annual while the history mostly has five-year intervals, so most rows are
    filtered out before parsing or shuffling. Test scores are first scaled over the whole feed.
    """
    if feed is feeds.EDUCATION:
        return conform_source(feed, raw).filter("country != ''")
    year_filter = lit(True) if years is None else feed.year().isin(years)
    return conform_source(
        feed, feed.checked(raw).filter(year_filter & feed.has_country())
    )


def union_sources(inputs: Inputs) -> DataFrame:
    """Union all conformed sources in long format, with a ``value`` or a ``label`` in each row."""

    def to_long_format(feed: Feed) -> DataFrame:
        rows = conform_source(feed, inputs[feed])
        column, data_type = rows.dtypes[-1]
        value_expr = f"{column} AS {'label' if data_type == 'string' else 'value'}"
        return rows.selectExpr(f"'{feed.name}' AS source", *COUNTRY_YEAR, value_expr)

    return union_all(map(to_long_format, feeds.SOURCES))


def prepare_sources(history: DataFrame, inputs: Inputs) -> dict[Feed, DataFrame]:
    """Apply `conform_and_prune_source` to all seven sources, using the years in ``history``."""
    years = collect_distinct_values(history, "year")
    sources = map_concurrently(
        history.sparkSession,
        lambda feed: conform_and_prune_source(feed, inputs[feed], years),
        feeds.SOURCES,
    )
    return dict(zip(feeds.SOURCES, sources))


def build_panel_base(history: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return dated history rows with normalized country keys, passing through ``carry`` columns.

    The rural population is computed before null population counts and growth rates are set to 0.
    """
    measure_columns = ["population", "urban_population", "growth_rate"]
    require_columns(
        history, [*carry, *COUNTRY_YEAR, *measure_columns], "the population history"
    )
    base = history.filter("year IS NOT NULL").select(
        *carry,
        normalize_key("country").alias("country"),
        "year",
        "population",
        "urban_population",
        safe_subtract("population", "urban_population").alias("rural_population"),
        finite("growth_rate").alias("growth_rate"),
    )
    return base.fillna(0, [*measure_columns, "rural_population"])


def with_indicators(base: DataFrame, sources: Mapping[Feed, DataFrame]) -> DataFrame:
    """Join the output of `prepare_sources` to that of `build_panel_base`, with the measures last.

    Unmatched indicators stay null, and a missing conflict level defaults to low. Nothing is
    deduplicated: a duplicate country-year in a source fans out the row, which the key check catches
    at load time. Join country attributes first, while the row count is still small.
    """
    panel = enrich_panel(base, list(sources.values()), COUNTRY_YEAR)
    attribute_columns = [column for column in base.columns if column not in MEASURES]
    return panel.fillna({"conflict_level": LOW_CONFLICT}).selectExpr(
        *attribute_columns, "conflict_level", "dominant_religion AS religion", *MEASURES
    )


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the archived history's panel: fact rows with natural instead of surrogate keys."""
    inputs = feeds.read_tables(spark, data_dir, feeds.FEEDS)
    history = inputs[feeds.HISTORY]
    return with_indicators(build_panel_base(history), prepare_sources(history, inputs))


@job
def conform_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the seven cleaned sources to a common join key and union them in long format."""
    return union_sources(feeds.read_tables(spark, data_dir, feeds.SOURCES))


@job
def integrate_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the archived history with all indicators; undated rows are stored as ``rejects``."""
    inputs = feeds.read_tables(spark, data_dir, feeds.FEEDS)
    history = inputs[feeds.HISTORY]
    panel = with_indicators(
        build_panel_base(history, carry=["row_id"]), prepare_sources(history, inputs)
    )
    Store(spark, output).publish(
        {"rejects": cleaning.find_undated_rows(history, feeds.HISTORY)}
    )
    return panel


@job
def current_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one row per country and year, using the latest revision of every input.

    Missing measures stay null and test scores are not rescaled.
    """
    national_totals = feeds.MORTALITY.read(spark, data_dir).filter(
        cleaning.is_national_total()
    )
    mortality_rates = current.get_current_rows(
        national_totals, feeds.MORTALITY, finite("death_rate").alias("mortality_rate")
    )
    sources = [
        current.read_gdp(spark, data_dir),
        current.read_test_scores(spark, data_dir),
        current.read_life_expectancy(spark, data_dir),
        current.read_physician_density(spark, data_dir),
        mortality_rates.drop(*current.ROW_RECENCY_ORDER),
        current.read_conflict_deaths(spark, data_dir).select(
            *COUNTRY_YEAR, conflict_level("total_deaths").alias("conflict_level")
        ),
        current.read_largest_religion(spark, data_dir).drop("adherents"),
    ]
    history = current.read_history(
        spark, data_dir, "population", "urban_population", "growth_rate"
    )
    years = current.read_years(spark, data_dir, feeds.HISTORY)
    panel = current.join_current(history, sources, years)
    return panel.fillna(
        {"conflict_level": LOW_CONFLICT, "religion": UNREPORTED_RELIGION}
    )
