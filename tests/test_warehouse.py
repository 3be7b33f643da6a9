"""Tests for building, refreshing, profiling and querying the warehouse."""

import json

import pytest
from pyspark.sql.functions import count

from tests.support import plain
from tests.support.compare import as_tuples, assert_same_rows
from yearbook.plans.quality.keys import check_primary_key
from yearbook.plans.warehouse import profile
from yearbook.plans.warehouse.build import StarSchema
from yearbook.plans.warehouse.panel import (
    conform_sources,
    current_panel,
    integrate_panel,
)
from yearbook.plans.warehouse.questions import conflict_impact
from yearbook.plans.warehouse.refresh import refresh_from_pages
from yearbook.plans.warehouse.schema import FACT, MAX_NAME_LENGTH, TABLES
from yearbook.sources import feeds
from yearbook.sources.store import Store


def test_constant_test_scores_normalize_to_zero(spark, empty, tmp_path):
    scores = [
        {"row_id": n, "entity": "A", "year": n, feeds.TEST_SCORE_COLUMN: "7"}
        for n in (1, 2)
    ]
    conformed_df = conform_sources(
        spark, empty.replacing(tmp_path, {feeds.EDUCATION: scores}).dir
    )
    assert as_tuples(conformed_df.select("year", "value")) == [(1, 0), (2, 0)]


def test_join_keeps_all_matches_when_years_exceed_filter_limit(spark, empty, tmp_path):
    rows = [
        {
            "row_id": n,
            "country": "A",
            "entity": "a",
            "year": n,
            feeds.GDP_COLUMN: str(n),
        }
        for n in range(1500)
    ]
    source = empty.replacing(tmp_path, {feeds.HISTORY: rows, feeds.GDP: rows})
    for job in (integrate_panel, current_panel):
        assert job(spark, source.dir).filter("gdp_per_capita = year").count() == len(
            rows
        )


@pytest.fixture
def trillion(empty, tmp_path):
    """Create inputs whose joins fan out to 1,000^4 fact rows for Arvia and one for Brem."""

    def make_duplicate_rows(feed, column, value):
        row = {feed.name_column: "Arvia", "year": 2000, column: value}
        return [{**row, "row_id": row_id} for row_id in range(1000)]

    tables = {
        feeds.HISTORY: make_duplicate_rows(feeds.HISTORY, "population", 10**6)
        + [{"row_id": -1, "country": "Brem", "year": 2000, "population": 10**18}],
        feeds.GDP: make_duplicate_rows(feeds.GDP, feeds.GDP_COLUMN, "5"),
        feeds.LIFE: make_duplicate_rows(feeds.LIFE, feeds.LIFE_COLUMN, "70"),
        feeds.EDUCATION: make_duplicate_rows(
            feeds.EDUCATION, feeds.TEST_SCORE_COLUMN, "400"
        ),
    }
    return empty.replacing(tmp_path, tables).dir


def test_means_do_not_materialize_join_fanout(spark, trillion):
    low_conflict_row, *_ = conflict_impact(spark, trillion).collect()
    assert tuple(low_conflict_row) == ("Baixo", 1, pytest.approx(2), 0, 5)


def test_profiling_does_not_materialize_join_fanout(spark, trillion):
    assert as_tuples(check_primary_key(spark, trillion)) == [
        (1, 2, 36, "Baixo", 10**12, 1)
    ]
    assert as_tuples(profile.column_outliers(spark, trillion)) == [
        ("place_id", 1, 1, 1, 2, 2),
        ("population", 1, 1e18, 1, 1e6, 1e6),
    ]
    correlations = {
        row[:2]: row[2:]
        for row in as_tuples(profile.correlation_matrix(spark, trillion))
    }
    assert correlations["population", "population"] == (10**12 + 1, 1)
    assert correlations["population", "gdp_per_capita"] == (10**12, None)
    column_stats = {
        row[1]: row[3:8]
        for row in as_tuples(profile.profile_warehouse(spark, trillion))
    }
    assert column_stats["gdp_per_capita"] == (10**12 + 1, 10**12, 1, 5, 0)


def test_preview_contains_first_facts_in_key_order(spark, awkward, tmp_path):
    profile.profile_warehouse(spark, awkward.dir, str(tmp_path))
    facts = awkward.stated("build_fact")
    sorted_facts = facts.sort_by(
        [(c, "ascending") for c in FACT.columns], null_placement="at_start"
    )
    version = Store(spark, str(tmp_path)).current()
    assert_same_rows(
        version.read("fact_population_preview"), sorted_facts[: profile.PREVIEW_ROWS]
    )


def test_religion_ids_follow_source_column_order(spark, empty, tmp_path):
    row = {"row_id": 1, "country": "A", "state": "A", "year": 2000, "islam_sunni": "9"}
    source = empty.replacing(tmp_path, {feeds.HISTORY: [row], feeds.RELIGION: [row]})
    inputs = feeds.read_tables(spark, source.dir, feeds.STAR_INPUTS)
    column_swaps = {"islam_sunni": "judaism_all", "judaism_all": "islam_sunni"}
    swapped_df = inputs[feeds.RELIGION].select(
        *[column_swaps.get(c, c) for c in feeds.RELIGION.columns]
    )
    for religion_df, sunni_id, judaism_id in [
        (inputs[feeds.RELIGION], 12, 11),
        (swapped_df, 11, 12),
    ]:
        star = StarSchema(
            inputs[feeds.HISTORY], {**inputs, feeds.RELIGION: religion_df}
        )
        ids = {
            name: religion_id for religion_id, name, _ in star.dimensions()[2].collect()
        }
        assert (ids["islam_sunni"], ids["judaism_all"]) == (sunni_id, judaism_id)
        assert star.facts().first().religion_id == sunni_id


def test_refresh_loads_changed_source_without_reparsing_pages(spark, awkward, tmp_path):
    store = Store(spark, str(tmp_path / "out"))
    source = awkward.without(tmp_path / "in", feeds.GDP).delivering(feeds.GDP, [])

    def refresh_and_count_gdp_facts():
        facts_df = refresh_from_pages(spark, source.dir, store.root)
        return facts_df.agg(count("gdp_per_capita")).first()[0]

    assert refresh_and_count_gdp_facts() == 0
    extraction_version = store.child("extraction").current().name
    source.delivering(feeds.GDP, awkward.rows(feeds.GDP))
    assert refresh_and_count_gdp_facts() > 0
    assert store.child("extraction").current().name == extraction_version


def test_latest_only_refresh_keeps_one_row_per_duplicate_year(spark, awkward):
    facts_df = refresh_from_pages(spark, awkward.dir, latest_only=True)
    continents = {
        row["country"]: row["continent"] for row in awkward.rows(feeds.CONTINENTS)
    }
    expected = {
        (country, row["year"]): row["population"] or 0
        for row in reversed(plain.expected_all_history(awkward))
        if (country := plain.name_key(row["country"])) and row["year"] is not None
        if max(len(country), len(continents.get(country, ""))) <= MAX_NAME_LENGTH
    }
    actual = as_tuples(facts_df.select("country", "year", "population"))
    assert actual == sorted((*key, population) for key, population in expected.items())
