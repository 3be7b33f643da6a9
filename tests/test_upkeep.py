"""Test merge jobs against pure-Python reference results, including interruptions and reruns."""

from collections import defaultdict
from itertools import pairwise

import pytest

from tests.support import plain
from tests.support.compare import as_dicts, as_tuples, assert_same_rows
from tests.support.plans import grouped_task_rows, stored_plans
from yearbook.plans.upkeep import merges
from yearbook.plans.upkeep.revisions import page_revisions
from yearbook.session import session_settings
from yearbook.sources import feeds
from yearbook.sources.store import Store
from yearbook.sources.stored_tables import PartitionedTable


def expected_merge(target, updates, columns, replaces=lambda new, old: True):
    """Return the expected result of upserting ``updates`` by (country, year) into ``target``."""
    rows = {(row["country"], row["year"]): (row, "kept") for row in as_dicts(target)}
    for key, row in updates.items():
        if key not in rows:
            rows[key] = row, "inserted"
        elif replaces(row, rows[key][0]):
            rows[key] = row, "updated"
    return [
        {
            "country": country,
            "year": year,
            **{c: row[c] for c in columns},
            "action": action,
        }
        for (country, year), (row, action) in rows.items()
    ]


def expected_history(inputs):
    updates = {
        (plain.name_key(row["country"]), row["year"]): row
        for row in reversed(plain.expected_all_history(inputs))
        if plain.name_key(row["country"]) and row["year"] is not None
    }
    return expected_merge(
        inputs.stated("current_history"), updates, merges.HISTORY_MEASURES
    )


def expected_gdp(inputs):
    fetch_times = {
        row["download_id"]: row["fetched_at"]
        for row in inputs.rows(feeds.CSV_DOWNLOADS)
    }
    gdp_records = sorted(
        (fetch_times[row["download_id"]], *row.values())
        for row in plain.expected_downloaded_indicators(inputs)
        if row["indicator"] == feeds.GDP_COLUMN and row["value"] is not None
    )
    updates = {
        (plain.name_key(entity), year): {
            "gdp_per_capita": value,
            "fetched_at": fetched_at,
        }
        for fetched_at, *_, entity, _, year, value in gdp_records
        if plain.name_key(entity)
    }
    return expected_merge(
        inputs.stated("current_gdp"),
        updates,
        ["gdp_per_capita", "fetched_at"],
        replaces=lambda new, old: new["fetched_at"] > old["fetched_at"],
    )


def expected_places(inputs):
    members = [
        {**row, "is_new": False} for row in as_dicts(inputs.stated("build_dim_place"))
    ]
    continents = {
        row["country"]: row["continent"] for row in inputs.rows(feeds.CONTINENTS)
    }
    existing_keys = {"", *(row["country"] for row in members)}
    for country in dict.fromkeys(
        plain.name_key(row["country"]) for row in plain.snapshot(inputs)
    ):
        if country not in existing_keys:
            place = {
                "country": country,
                "continent": continents.get(country, "desconhecido"),
            }
            members.append({"place_id": len(members) + 1, **place, "is_new": True})
    return members


MERGES = {
    merges.upsert_history: expected_history,
    merges.merge_gdp_downloads: expected_gdp,
    merges.extend_dim_place: expected_places,
    merges.merge_mortality_increment: lambda inputs: inputs.stated(
        "merge_mortality_increment"
    ),
}


@pytest.mark.parametrize("merge", list(MERGES)[:3])
def test_merge_matches_reference(spark, given, merge):
    assert_same_rows(merge(spark, given.dir), MERGES[merge](given))


@pytest.mark.parametrize("merge", MERGES)
def test_merge_is_resumable_and_idempotent(
    spark, awkward, tmp_path, stop_before_publishing, merge
):
    stop_before_publishing(2)
    with pytest.raises(InterruptedError):
        merge(spark, awkward.dir, str(tmp_path))
    resumed_df = merge(spark, awkward.dir, str(tmp_path))
    assert_same_rows(resumed_df, MERGES[merge](awkward))
    rerun_df = merge(spark, awkward.dir, str(tmp_path))
    assert_same_rows(
        rerun_df.drop("action", "is_new"), resumed_df.drop("action", "is_new")
    )


def test_mortality_merge_rewrites_only_changed_partitions(spark, empty, tmp_path):
    rows = [
        {
            "row_id": row_id,
            "country_name": "Arvia",
            "year": year,
            "fetched_at": fetched_at,
        }
        for row_id, year, fetched_at in [
            (1, 2000, merges.MORTALITY_CUTOFF.replace(month=2)),
            (2, 2001, merges.MORTALITY_CUTOFF.replace(month=2)),
            (3, 2001, merges.MORTALITY_CUTOFF),
        ]
    ]
    source = empty.replacing(tmp_path / "in", {feeds.MORTALITY: rows})
    store = Store(spark, str(tmp_path / "out"))
    merges.merge_mortality_increment(spark, source.dir, store.root)
    partition_paths = PartitionedTable(store, "year").folders()
    assert {
        year: store.current().name in path for year, path in partition_paths.items()
    } == {
        2000: False,
        2001: True,
    }


def test_merge_shuffles_once_per_version(spark, given):
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, no_broadcast_conf), stored_plans() as write_plans:
        merged_df = merges.merge_mortality_increment(spark, given.dir)
    assert "".join(write_plans[spark]).count("Exchange") == 2
    assert len(merged_df.inputFiles()) < 2 * merged_df.select("year").distinct().count()


def test_merge_avoids_task_skew_on_hot_key(spark, empty, tmp_path, many_tasks):
    early = merges.MORTALITY_CUTOFF.replace(month=2)
    late = merges.MORTALITY_CUTOFF
    year_timestamps = (
        [(2000, early)] * 200 + [(2000, late)] * 200 + [(2001, early), (2002, late)]
    )
    source = empty.without(tmp_path, feeds.MORTALITY)
    rows = [
        {
            "row_id": row_id,
            "country_name": "Arvia",
            "year": year,
            "fetched_at": fetched_at,
        }
        for row_id, (year, fetched_at) in enumerate(year_timestamps)
    ]
    for file_index in range(4):
        source.delivering(feeds.MORTALITY, rows[file_index::4])
    file_per_task_conf = {"spark.sql.files.maxPartitionBytes": "1m"}
    with session_settings(spark, file_per_task_conf), grouped_task_rows(
        "district"
    ) as task_row_counts:
        merged_df = merges.merge_mortality_increment(spark, source.dir).select(
            "row_id", "action"
        )
    assert as_tuples(merged_df) == [(399, "updated"), (400, "kept"), (401, "inserted")]
    assert max(task_row_counts) < 100


def test_page_revisions(spark, inputs):
    fetches_by_url = defaultdict(list)
    for response in plain.filter_successful_responses(inputs.rows(feeds.COUNTRY_PAGES)):
        populations = {
            row["year"]: row["population"]
            for row in reversed(plain.parse_page_history(response))
        }
        fetches_by_url[response["url"]].append((response["page_id"], populations))
    expected = [
        {
            "page_id": page_id,
            "year": year,
            "url": url,
            "change_type": (
                "added" if year not in old else "changed" if year in new else "removed"
            ),
            "old_population": old.get(year),
            "new_population": new.get(year),
        }
        for url, pages in fetches_by_url.items()
        for (_, old), (page_id, new) in pairwise(pages)
        for year in {year for year, _ in old.items() ^ new.items()} - {None}
    ]
    assert expected
    assert_same_rows(page_revisions(spark, inputs.dir), expected)
