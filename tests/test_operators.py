"""Tests that compare the generic operators with plain Python, using skewed data with one hot key."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import plain
from tests.support.compare import as_tuples, get_physical_plan
from yearbook.functions.measures import percent_of
from yearbook.operators import relational, revisions
from yearbook.operators.balance import (
    SKEW_THRESHOLD_SETTING,
    add_group_aggregate,
    find_skewed_keys,
)
from yearbook.operators.components import connected_components
from yearbook.operators.integrity import flag_violations
from yearbook.operators.ordering import (
    RangePartitionedOrdering,
    SinglePartitionOrdering,
    apply_by_group_size,
)
from yearbook.operators.similarity import find_fuzzy_matches
from yearbook.session import session_settings
from yearbook.sources.table_spec import TableSpec

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def skewed():
    """Return (group, position, value) rows with skewed group sizes and unique positions."""
    rng = random.Random(5)
    groups = (
        ["hot"] * 120 + [None] * 40 + [f"g{n // 4}" for n in range(140)] + ["single"]
    )
    rng.shuffle(groups)
    return [
        (group, position, rng.randrange(30) / 2)
        for position, group in enumerate(groups)
    ]


def group_rows(rows):
    rows_by_group = defaultdict(list)
    for group, position, value in rows:
        rows_by_group[group].append((position, value))
    return rows_by_group


def largest_partition_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize(
    "kind", [SinglePartitionOrdering, RangePartitionedOrdering, None]
)
def test_row_number_lag_lead_and_quantiles(table, skewed, kind):
    skewed_df = table("team string, position int, value double", skewed)

    def apply_transform(transform):
        return (
            transform(skewed_df, kind(["team"]))
            if kind
            else apply_by_group_size(skewed_df, ["team"], transform)
        )

    def add_window_columns(df, ordering):
        df = ordering.neighbour(
            ordering.number(df, ["position"], "n"), ["position"], "value", -1, "before"
        )
        return ordering.neighbour(df, ["position"], "value", 1, "after").drop(
            "team", "value"
        )

    expected = []
    for members in group_rows(skewed).values():
        padded = [None, *(value for _, value in members), None]
        expected += [
            (p, n, padded[n - 1], padded[n + 1]) for n, (p, _) in enumerate(members, 1)
        ]
    assert as_tuples(apply_transform(add_window_columns)) == sorted(expected)

    probabilities = {"least": 0.0, "third": 1 / 3, "median": 0.5, "most": 1.0}
    actual = as_tuples(
        apply_transform(
            lambda df, ordering: ordering.quantiles(df, "value", probabilities)
        )
    )
    assert {group: quantiles for group, *quantiles in actual} == {
        group: pytest.approx(
            np.quantile([value for _, value in members], [*probabilities.values()])
        )
        for group, members in group_rows(skewed).items()
    }


def test_group_aggregate_is_added_to_every_row(table, skewed):
    df = table("team string, position int, value double", skewed)
    result_df = add_group_aggregate(
        df, ["team"], F.sum("value").alias("total"), ["position"]
    )
    totals = {
        group: sum(v for _, v in members)
        for group, members in group_rows(skewed).items()
    }
    expected = [(position, group and totals[group]) for group, position, _ in skewed]
    assert as_tuples(result_df.select("position", "total")) == expected


def test_group_aggregate_spreads_hot_key_across_partitions(table):
    df = table("team string, position int", [("hot", n) for n in range(400)])
    result_df = add_group_aggregate(
        df, ["team"], F.max("position").alias("last"), ["position"]
    )
    assert largest_partition_share(result_df) < 0.5


def test_finds_all_skewed_keys(spark):
    df = spark.range(24_000).selectExpr("id % 12000 AS team")
    with session_settings(spark, {SKEW_THRESHOLD_SETTING: "1"}):
        assert find_skewed_keys(df, ["team"]).count() == 12_000


@pytest.mark.parametrize("suffix", ["", " islands"])
def test_fuzzy_matching_finds_all_pairs_within_edit_distance(table, suffix):
    rng = random.Random(6)
    query_names, known_names = (
        {
            "".join(rng.choices("abcé🌍", k=rng.choice([1, 2, 4, 4, 4]))) + suffix
            for _ in range(400)
        }
        for _ in range(2)
    )
    pairs = [
        (q, k, plain.edit_distance(q, k)) for q in query_names for k in known_names
    ]
    matches_df = find_fuzzy_matches(
        *(table("name string", zip(names)) for names in (query_names, known_names)), 2
    )
    assert as_tuples(matches_df) == sorted(pair for pair in pairs if pair[2] <= 2)


def test_deletion_variants_are_partitioned_by_volume_and_not_aggregated(
    table, monkeypatch
):
    monkeypatch.setattr(
        "yearbook.operators.similarity.DELETIONS_PER_TASK", 500, raising=False
    )
    names = [
        "".join(letters) + " islands"
        for letters in itertools.product("abcde", repeat=4)
    ]
    query_names, known_names = names[::2], names[1::2]
    matches_df = find_fuzzy_matches(
        table("name string", zip(query_names)),
        table("name string", zip(known_names)),
        2,
    )
    plan = get_physical_plan(matches_df)
    assert not re.search(r"Aggregate\(keys=\[name#\d+, block#", plan)
    num_partitions = max(
        map(int, re.findall(r"hashpartitioning\(block#\w+, (\d+)\)", plan))
    )
    assert num_partitions >= len(names) * math.comb(len(names[0]), 2) / 500
    pairs = [
        (q, k, plain.edit_distance(q[:4], k[:4]))
        for q in query_names
        for k in known_names
    ]
    assert as_tuples(matches_df) == sorted(pair for pair in pairs if pair[2] <= 2)


def test_connected_components_handle_long_chains_and_hubs(table):
    chain = random.Random(7).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((50, n) for n in range(51)),
        (70, 70),
        (80, 81),
        (81, 80),
    ]
    expected = (
        [(n, 0) for n in range(1, 51)]
        + [(81, 80)]
        + [(n, 100) for n in range(101, 160)]
    )
    assert (
        as_tuples(connected_components(table("a int, b int", edges), "a", "b"))
        == expected
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_upsert_updates_only_from_strictly_newer_rows(spark, table, broadcast_limit):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    schema = "key string, at int, value string"
    existing_df = table(
        f"{schema}, action string", [(k, 5, "old", "kept") for k in [*"abc", None]]
    )
    incoming_df = table(
        schema, [("a", 4, "new"), ("b", 5, "new"), (None, 6, "new"), ("d", 1, "new")]
    )
    assert as_tuples(
        revisions.upsert(existing_df, incoming_df, ["key"], newer_by=["at"])
    ) == [
        ("a", 5, "old", "kept"),
        ("b", 5, "old", "kept"),
        ("c", 5, "old", "kept"),
        ("d", 1, "new", "inserted"),
        (None, 6, "new", "updated"),
    ]


def test_flags_violations_of_each_constraint_type(table):
    columns = {"id": "int", "home": "int", "name": "string"}
    spec = TableSpec(
        "people", columns, ["id"], {"name": 2}, foreign_keys={"home": "homes"}
    )
    violations_by_row = {
        (1, 1, "🌍🌍"): [],
        (2, None, None): [],
        (3, 1, "a"): ["primary_key"],
        (3, 9, "abc"): ["too_long:name", "primary_key", "foreign_key:home"],
        (None, 1, "a"): ["required:id"],
    }
    people_df = table("id int, home int, name string", violations_by_row)
    homes_df = table("home int", [[1]])
    flagged_df = flag_violations(people_df, spec, {"homes": homes_df})
    assert as_tuples(flagged_df) == [
        (*row, violations) for row, violations in violations_by_row.items()
    ]


def test_reindex_adds_missing_levels_and_drops_unlisted_levels(table):
    df = table("level string, n int", [("high", 3), ("low", 1), ("other", 9)])
    reindexed_df = relational.reindex_domain(
        df, "level", ["low", "medium", "high"], "position"
    )
    assert reindexed_df.collect() == [
        ("low", 1, 1),
        ("medium", 2, None),
        ("high", 3, 3),
    ]


def test_minmax_scale_spans_0_to_100_and_is_null_for_constant_column(table):
    def scale(*values):
        return as_tuples(relational.minmax_scale(table("x double", zip(values)), "x"))

    assert scale(300, 400, 500) == [(0,), (50,), (100,)]
    assert scale(7, 7) == [(None,), (None,)]


def test_grouped_mean_applies_frequency_weights_and_ignores_nulls(table):
    df = table("part int, total int, copies int", [(1, 2, 1), (1, 4, 4), (1, 0, 9)])
    measures = {"share": percent_of("part", "total")}
    assert as_tuples(relational.grouped_mean(df, [], measures)) == [(37.5,)]
    assert as_tuples(relational.grouped_mean(df, [], measures, "copies")) == [(30,)]


def test_collect_distinct_values_returns_none_above_limit(table):
    df = table("year int", zip([3, 1, None, 3, 2]))
    assert relational.collect_distinct_values(df, "year", most=3) == [1, 2, 3]
    assert relational.collect_distinct_values(df, "year", most=2) is None
