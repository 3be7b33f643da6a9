"""Tests that the fact table's primary key check keeps tasks small regardless of session settings."""

from tests.support.compare import as_tuples
from tests.support.plans import LARGE_PARTITION_SETTINGS, grouped_task_rows
from yearbook.plans.quality.keys import check_primary_key
from yearbook.session import session_settings
from yearbook.sources import feeds


def test_primary_key_check_spreads_fact_rows_across_tasks(spark, empty, tmp_path):
    dataset = empty.without(tmp_path, feeds.HISTORY)
    for n in range(48):
        row = {"row_id": n, "country": "Arvia", "year": 2000, "population": n % 5}
        dataset.delivering(feeds.HISTORY, [row])
    with session_settings(spark, LARGE_PARTITION_SETTINGS), grouped_task_rows(
        "_input"
    ) as rows_per_task:
        original_settings = spark.conf.getAll
        duplicates_df = check_primary_key(spark, dataset.dir)
        assert spark.conf.getAll == original_settings
    assert as_tuples(duplicates_df) == [(1, 1, 36, "Baixo", 48, 5)]
    assert sum(rows_per_task) == 48
    assert max(rows_per_task) <= 16
