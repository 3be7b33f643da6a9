"""Country name reconciliation. The panel's equi-joins depend on consistent spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from yearbook.catalog import job
from yearbook.functions.text import normalize_key, trimmed
from yearbook.operators.balance import add_group_aggregate
from yearbook.operators.components import connected_components
from yearbook.operators.revisions import first_per_key
from yearbook.operators.similarity import find_fuzzy_matches
from yearbook.plans.quality.stacking import union_feed_reports
from yearbook.sources import feeds
from yearbook.sources.feeds import Feed
from yearbook.sources.scratch import materialize, stage_as_table

MAX_EDIT_DISTANCE = 2


def find_nearest_known_names(unmatched: DataFrame, known: DataFrame) -> DataFrame:
    """Return the closest known name and tie count for each unmatched ``name`` with a fuzzy match."""
    by_distance = (
        find_fuzzy_matches(unmatched, known, MAX_EDIT_DISTANCE)
        .groupBy(col("probe").alias("unmatched_name"), "distance")
        .agg(
            expr("min(known) AS suggested_country"), expr("count(*) AS tied_candidates")
        )
    )
    nearest = first_per_key(by_distance, ["unmatched_name"], ["distance"])
    return nearest.select(
        "unmatched_name", "suggested_country", "distance", "tied_candidates"
    )


def group_aliases(codes: DataFrame) -> DataFrame:
    """Group distinct (``country``, ``code``) rows into components connected by non-empty codes.

    Each name is linked only to the alphabetically first name for its code, so the edge count is
    linear rather than quadratic in the number of names that share a code.
    """
    first_name = F.min("country").alias("first_name")
    edges = add_group_aggregate(
        codes.filter("code != ''"), ["code"], first_name, ["country"]
    )
    components = connected_components(edges, "country", "first_name")

    names = (
        codes.select("country")
        .distinct()
        .join(components, expr("country = node"), "left")
    )
    grouped = names.selectExpr("country", "coalesce(component, country) AS group_name")
    return add_group_aggregate(
        grouped, ["group_name"], expr("count(*) AS group_size"), ["country"]
    )


def resolve_names(names: DataFrame, codes: DataFrame) -> DataFrame:
    """Map each unknown name to a known ``country``, recording the method in ``matched_by``.

    A 'code' match takes precedence if shared codes lead to exactly one known name. The fallback is
    the unique closest 'spelling', unless both names have codes and are in different alias groups,
    like Gambia and Zambia. Unresolved names get a null ``country`` and need manual review.
    """
    known = names.filter("is_known")
    unmatched = names.filter("NOT is_known")
    alias_groups = materialize(
        group_aliases(codes).withColumnRenamed("country", "name")
    )
    canonical_names = (
        alias_groups.join(known, "name", "left_semi")
        .groupBy("group_name")
        .agg(expr("IF(count(*) = 1, min(name), NULL) AS by_code"))
    )
    code_matches = alias_groups.join(stage_as_table(canonical_names), "group_name")
    nearest = find_nearest_known_names(unmatched, known).filter("tied_candidates = 1")
    with_codes = alias_groups.join(
        codes.filter("code != ''"), expr("name = country"), "left_semi"
    )
    spelling_matches = (
        nearest.selectExpr("unmatched_name AS name", "suggested_country AS by_spelling")
        .join(with_codes.selectExpr("name", "group_name AS own_group"), "name", "left")
        .join(
            with_codes.selectExpr("name AS by_spelling", "group_name"),
            "by_spelling",
            "left",
        )
        .filter("coalesce(own_group = group_name, true)")
        .select("name", "by_spelling")
    )
    return (
        unmatched.join(code_matches, "name", "left")
        .join(spelling_matches, "name", "left")
        .selectExpr(
            "name AS source_name",
            "coalesce(by_code, by_spelling) AS country",
            "nvl2(by_code, 'code', nvl2(by_spelling, 'spelling', NULL)) AS matched_by",
        )
    )


def read_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct ``name`` keys of all feeds; ``is_known`` flags those in the history."""

    def select_names(raw: DataFrame, feed: Feed) -> DataFrame:
        return raw.selectExpr(
            f"{feed.name_column} AS name", f"{feed is feeds.HISTORY} AS is_known"
        )

    raw_names = (
        union_feed_reports(spark, data_dir, feeds.FEEDS, select_names)
        .drop("source")
        .distinct()
    )
    names = raw_names.groupBy(normalize_key("name").alias("name"))
    return materialize(names.agg(expr("bool_or(is_known) AS is_known"))).filter(
        "name != ''"
    )


def read_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct (``country``, ``code``) pairs from the seven sources."""

    def select_codes(raw: DataFrame, feed: Feed) -> DataFrame:
        return raw.selectExpr(f"{feed.name_column} AS name", "code")

    raw_codes = (
        union_feed_reports(spark, data_dir, feeds.SOURCES, select_codes)
        .drop("source")
        .distinct()
    )
    codes = raw_codes.select(
        normalize_key("name").alias("country"), trimmed("code").alias("code")
    )
    return materialize(codes.distinct()).filter("country != ''")


@job
def suggest_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a history country within edit distance 2 for each unmatched source name."""
    names = read_names(spark, data_dir)
    return find_nearest_known_names(
        names.filter("NOT is_known"), names.filter("is_known")
    )


@job
def country_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each country's alternative spellings and former names by their shared codes."""
    return group_aliases(read_codes(spark, data_dir))


@job
def resolve_source_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map source names that the panel join drops to history countries, where unambiguous."""
    return resolve_names(read_names(spark, data_dir), read_codes(spark, data_dir))
