"""Tests for versioned publishing, stored tables, CSV files and database loads."""

import codecs
import random
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from tests.support.compare import as_tuples
from yearbook.operators.revisions import latest_per_key
from yearbook.plans.warehouse.publish import get_configured_database
from yearbook.session import session_settings
from yearbook.sources.scratch import CHECKPOINT_DIR_KEY, get_scratch_dir, stage_as_table
from yearbook.sources.store import Store
from yearbook.sources.stored_tables import PartitionedTable, MergeOnReadTable
from yearbook.sources.table_spec import TableSpec


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def test_interrupted_publish_keeps_previous_version_current(
    store, table, stop_before_publishing
):
    def publish(number):
        return store.publish({"numbers": table("n int", [[number]])})

    with pytest.raises(FileNotFoundError):
        store.current()
    stop_before_publishing(2)
    publish(1)
    with pytest.raises(InterruptedError):
        publish(2)
    assert as_tuples(store.current().read("numbers")) == [(1,)]
    latest_version = publish(3)
    assert as_tuples(store.current().read("numbers")) == [(3,)]
    assert len(store.unused_folders()) == 2
    assert f"{store.root}/{latest_version.name}" not in store.unused_folders()


def test_concurrent_writer_that_commits_second_fails(store, table):
    with pytest.raises(FileExistsError), store.new_version():
        store.publish({"numbers": table("n int", [[1]])})
    assert store.current().row_counts == {"numbers": 1}


def test_merge_rewrites_only_affected_partitions(store, table):
    partitioned_table = PartitionedTable(store, "year")
    partitioned_table.write(table("year int, n int", [(-5, 1), (2000, 2)]))
    folders_before = partitioned_table.folders()
    partitioned_table.merge(
        table("year int, n int", [(2000, 3), (2001, 4)]),
        lambda old, new: old.union(new),
    )
    assert as_tuples(partitioned_table.read()) == [
        (-5, 1),
        (2000, 2),
        (2000, 3),
        (2001, 4),
    ]
    assert [
        year
        for year in folders_before
        if partitioned_table.folders()[year] == folders_before[year]
    ] == [-5]
    assert store.unused_folders() == []


def test_compaction_skips_large_part(store, table):
    merge_on_read_table = MergeOnReadTable(
        store, lambda df: latest_per_key(df, ["key"], ["at"])
    )
    merge_on_read_table.add(table("key int, at int", [(key, 1) for key in range(20)]))
    merge_on_read_table.add(table("key int, at int", [(0, 3)]))
    merge_on_read_table.add(
        table("key int, at int", [(0, 2), (1, 0)]), summary=table("n int", [[7]])
    )
    expected = [(0, 3), *((key, 1) for key in range(1, 20))]
    assert as_tuples(merge_on_read_table.read()) == expected
    merge_on_read_table.compact()
    assert list(merge_on_read_table.parts().values()) == [20, 2]
    assert as_tuples(merge_on_read_table.read()) == expected
    assert as_tuples(store.current().read("summary")) == [(7,)]


def test_intermediate_tables_are_staged_in_checkpoint_dir(spark, table, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {CHECKPOINT_DIR_KEY: str(tmp_path)}):
            staged_df = stage_as_table(table("n int", [[1]]))
    assert staged_df.inputFiles()[0].startswith(tmp_path.as_uri())


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_database_load_is_atomic(spark, table):
    database = get_configured_database(spark, or_embedded=True)
    spec = TableSpec(
        "towns", {"id": "int", "name": "string"}, ["id"], max_lengths={"name": 4}
    )

    def replace_table(rows):
        database.replace_tables({spec: table("id int, name string", rows)})

    rows_with_duplicate = [(1, "Orsé"), (1, "Orsé"), (90, None)]
    replace_table(rows_with_duplicate)
    for invalid_rows in ([(1, "a"), (1, "b")], [(2, "too long")], [(None, "a")]):
        with pytest.raises(Py4JJavaError):
            replace_table(invalid_rows)
    assert as_tuples(database.scan_table("towns", "id")) == [(1, "Orsé"), (90, None)]
