"""Tests for data quality reports with no SQL equivalent, using exact counts and brute force."""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import product

import pytest

from tests.support import plain
from tests.support.compare import as_dicts, as_tuples, get_physical_plan
from yearbook.plans.quality.completeness import approx_source_cardinalities
from yearbook.plans.quality.keys import require_unique_ids
from yearbook.plans.quality.mortality import approx_mortality_quartiles
from yearbook.plans.quality.names import (
    read_codes,
    resolve_source_names,
    resolve_names,
    suggest_name_matches,
)
from yearbook.plans.quality.population import check_snapshot_totals
from yearbook.plans.warehouse.build import read_star_schema


def get_known_names_and_nearest_matches(inputs):
    """Return the history's names and a map from each other name to (edit distance, nearest matches)."""
    rows = as_dicts(inputs.stated("feed_rows").select(["source", "country"]))
    known_names = {
        row["country"] for row in rows if row["source"] == "history_archive"
    } - {None, ""}
    nearest_matches = {}
    for name in {row["country"] for row in rows} - known_names - {None, ""}:
        by_distance = defaultdict(list)
        for candidate in (
            known_name
            for known_name in known_names
            if abs(len(known_name) - len(name)) <= 2
        ):
            by_distance[plain.edit_distance(name, candidate)].append(candidate)
        distance = 1 if by_distance[1] else 2
        nearest_matches[name] = distance, by_distance[distance]
    return known_names, nearest_matches


def test_name_suggestions_match_brute_force(spark, inputs):
    _, nearest_matches = get_known_names_and_nearest_matches(inputs)
    expected = [
        (name, min(matches), d, len(matches))
        for name, (d, matches) in nearest_matches.items()
        if matches
    ]
    assert as_tuples(suggest_name_matches(spark, inputs.dir)) == sorted(expected) != []


def test_names_resolve_by_code_then_by_spelling(spark, inputs):
    known_names, nearest_matches = get_known_names_and_nearest_matches(inputs)
    alias_groups = {
        name: group
        for name, group, _ in as_tuples(inputs.stated("country_alias_groups"))
    }
    names_with_code = {
        row["country"] for row in as_dicts(read_codes(spark, inputs.dir)) if row["code"]
    }
    expected = []
    for name, (_, spelling_matches) in sorted(nearest_matches.items()):
        if (
            len(
                {
                    alias_groups[other]
                    for other in names_with_code & {name, *spelling_matches}
                }
            )
            > 1
        ):
            spelling_matches = []
        code_matches = [
            other
            for other in known_names
            if alias_groups.get(other) == alias_groups[name]
        ]
        by_method = {"code": code_matches, "spelling": spelling_matches, None: [None]}
        expected.append(
            next(
                (name, *matches, method)
                for method, matches in by_method.items()
                if len(matches) == 1
            )
        )
    assert as_tuples(resolve_source_names(spark, inputs.dir)) == expected


def test_spelling_match_with_conflicting_codes_stays_unresolved(table):
    known = {
        "zambia": "ZMB",
        "iraq": "IRQ",
        "nigeria": "NGA",
        "portugal": "PRT",
        "chile": None,
    }
    unknown = {
        "gambia": "GMB",
        "iran": "IRN",
        "niger": "NER",
        "portugl": None,
        "chili": "CHL",
    }
    names_df = table(
        "name string, is_known boolean", [(n, n in known) for n in known | unknown]
    )
    codes_df = table("country string, code string", (known | unknown).items())
    assert as_tuples(resolve_names(names_df, codes_df)) == [
        ("chili", "chile", "spelling"),
        ("gambia", None, None),
        ("iran", None, None),
        ("niger", None, None),
        ("portugl", "portugal", "spelling"),
    ]


def test_names_with_common_suffix_resolve_without_aggregating_deletion_variants(table):
    stems = [
        "".join(2 * letter for letter in letters)
        for letters in product("bcefghjk", repeat=3)
    ]
    corrections = {f"{stem[1:]} islands": f"{stem} islands" for stem in stems}
    rows = [
        *((name, False) for name in corrections),
        *((name, True) for name in corrections.values()),
    ]
    codes_df = table(
        "country string, code string", [(name, None) for name in corrections]
    )
    resolved_df = resolve_names(table("name string, is_known boolean", rows), codes_df)
    assert not re.search(
        r"Aggregate\(keys=\[name#\d+, block#", get_physical_plan(resolved_df)
    )
    assert as_tuples(resolved_df) == sorted(
        (*pair, "spelling") for pair in corrections.items()
    )


def test_approx_quartiles_are_within_one_percent_rank_error(spark, inputs):
    rates_by_country = dict(as_tuples(inputs.stated("delivered_death_rates")))
    actual = as_tuples(approx_mortality_quartiles(spark, inputs.dir))
    assert [country for country, *_ in actual] == list(rates_by_country)
    for country, count, *summary in actual:
        rates = rates_by_country[country]
        assert (count, summary[0], summary[-1]) == (len(rates), rates[0], rates[-1])
        assert summary == sorted(summary)
        for probability, estimate in zip((0.25, 0.5, 0.75), summary[1:]):
            assert bisect_left(rates, estimate) <= (probability + 0.01) * count + 1
            assert bisect_right(rates, estimate) >= (probability - 0.01) * count - 1


def test_approx_cardinalities_are_within_five_percent(spark, inputs):
    exact = as_tuples(inputs.stated("source_cardinalities"))
    actual = as_tuples(approx_source_cardinalities(spark, inputs.dir))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    for estimates, counts in zip(actual, exact):
        assert all(
            abs(e - n) <= max(0.05 * n, 2) for e, n in zip(estimates[2:], counts[2:])
        )


def test_key_check_rejects_dimension_with_duplicate_id(spark, awkward):
    star_schema = read_star_schema(spark, awkward.dir)
    with pytest.raises(ValueError, match="dim_time has the id"):
        require_unique_ids(
            [star_schema.years.union(star_schema.years), star_schema.places]
        )


def test_index_totals_are_reconciled_with_linked_pages(spark, given):
    populations_by_url = defaultdict(set)
    for row in plain.expected_country_history(given):
        if row["year"] == 2024 and row["population"] is not None:
            populations_by_url[row["url"]].add(row["population"])
    expected = [
        (
            row["page_id"],
            row["row_pos"],
            row["country"],
            row["country_url"],
            row["population"],
            page_population,
        )
        for row in plain.snapshot(given)
        for page_population in populations_by_url[row["country_url"]]
        - {row["population"]}
    ]
    assert as_tuples(check_snapshot_totals(spark, given.dir)) == sorted(expected) != []
