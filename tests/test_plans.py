"""Query plan tests for predicate pushdown, column pruning and avoiding unnecessary shuffles."""

import re

from tests.support.compare import as_tuples, get_physical_plan
from tests.support.inputs import fetch_timestamp
from tests.support.plans import (
    LARGE_PARTITION_SETTINGS,
    grouped_task_rows,
    stored_plans,
)
from yearbook.domain import AGE_BANDS, ALL_AGES
from yearbook.plans.analysis.population import top_countries
from yearbook.plans.crawl.history import resolve_history_headers
from yearbook.plans.intake.cleaning import clean_mortality
from yearbook.plans.quality.mortality import check_mortality_totals
from yearbook.plans.upkeep.merges import merge_mortality_increment
from yearbook.plans.warehouse.panel import current_panel, read_panel
from yearbook.session import session_settings
from yearbook.sources import feeds


def test_mortality_scan_pushes_down_filters_and_prunes_columns(spark, given):
    plan = get_physical_plan(clean_mortality(spark, given.dir))
    assert "EqualTo(sex,All), EqualTo(age_group_code,Age_all)" in plan
    assert "district" not in plan


def test_panel_pushes_down_history_years_and_avoids_broadcasts(spark, given):
    with stored_plans() as captured_plans:
        plan = get_physical_plan(read_panel(spark, given.dir))
    life_scan_pattern = f"FileScan.*{feeds.LIFE_COLUMN}(?s:.*?)ReadSchema"
    (scan,) = re.findall(life_scan_pattern, "".join([*captured_plans[spark], plan]))
    assert re.search(r"PushedFilters: .*In\(year, ", scan)
    assert "Broadcast" not in plan
    assert plan.count("Exchange hashpartitioning(country") == 8


def test_current_panel_shuffles_each_input_once(spark, given):
    assert get_physical_plan(current_panel(spark, given.dir)).count("Exchange") == 8


def test_rankings_apply_window_group_limit_before_shuffle(spark, given):
    assert re.search(
        "WindowGroupLimit.*Partial", get_physical_plan(top_countries(spark, given.dir))
    )


def test_pages_are_shuffled_and_parsed_once(spark, given):
    plan = get_physical_plan(resolve_history_headers(spark, given.dir))
    assert (plan.count("Exchange"), plan.count("MapInArrow")) == (1, 1)


def test_merge_scans_each_input_once(spark, awkward):
    with stored_plans() as captured_plans:
        merge_mortality_increment(spark, awkward.dir)
    assert (
        len(re.findall("FileScan.*country_name", "".join(captured_plans[spark]))) == 2
    )


def test_mortality_feed_is_not_sorted_in_a_single_task(spark, empty, tmp_path):
    dataset = empty.without(tmp_path, feeds.MORTALITY)
    age_groups = [ALL_AGES, *AGE_BANDS]
    for n in range(24):
        base_row = {
            "country_name": "Arvia",
            "year": 2000,
            "deaths": n,
            "fetched_at": fetch_timestamp(n),
        }
        rows = [
            {**base_row, "row_id": i, "age_group_code": age}
            for i, age in enumerate(age_groups, 7 * n)
        ]
        dataset.delivering(feeds.MORTALITY, rows)
    with session_settings(spark, LARGE_PARTITION_SETTINGS), grouped_task_rows(
        "district"
    ) as rows_per_task:
        mismatches_df = check_mortality_totals(spark, dataset.dir)
    assert as_tuples(mismatches_df) == [("arvia", None, 2000, None, 23, 138, -115)]
    assert sum(rows_per_task) == 24 * len(age_groups)
    assert max(rows_per_task) <= 4 * len(age_groups)
