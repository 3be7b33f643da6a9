"""Helpers for capturing a job's intermediate physical plans and partition sizes."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.classic.dataframe import DataFrame

from tests.support.compare import get_physical_plan

# These settings make Spark read all files of a small table into a single partition.
LARGE_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.minPartitionNum": "1",
}


@contextmanager
def stored_plans() -> Iterator[dict[SparkSession, list[str]]]:
    """Capture the physical plans of writes and checkpoints inside the block, keyed by session."""
    plans = defaultdict(list)

    def with_plan_capture(write_method):
        def wrapper(target, *args, **kwargs):
            df = target if isinstance(target, DataFrame) else target._df
            plans[df.sparkSession].append(get_physical_plan(df))
            return write_method(target, *args, **kwargs)

        return wrapper

    patch_targets = [
        (DataFrameWriter, "parquet"),
        (DataFrameWriter, "csv"),
        (DataFrame, "checkpoint"),
    ]
    with pytest.MonkeyPatch.context() as patch:
        for cls, method_name in patch_targets:
            patch.setattr(
                cls, method_name, with_plan_capture(getattr(cls, method_name))
            )
        yield plans


@contextmanager
def grouped_task_rows(key: str) -> Iterator[list[int]]:
    """Capture row counts per non-empty partition of DataFrames grouped by ``key`` in the block."""
    partition_sizes = []
    original_group_by = DataFrame.groupBy

    def record_and_group(df, *cols):
        if key in [name for name in cols if isinstance(name, str)]:
            partition_sizes.extend(
                Counter(df.select(spark_partition_id()).collect()).values()
            )
        return original_group_by(df, *cols)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "groupBy", record_and_group)
        yield partition_sizes
