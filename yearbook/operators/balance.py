"""Utilities for mitigating data skew from hot keys and for sizing tasks."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, lit, pmod

from yearbook.session import session_settings
from yearbook.sources.scratch import stage_as_table

SKEW_THRESHOLD_SETTING = "spark.yearbook.heavyGroupRows"
_DEFAULT_SKEW_THRESHOLD_ROWS = 100_000
# Several salts of a key may hash to the same task, so each gets a fraction of the per-task limit.
SALTS_PER_TASK = 4
_MIN_SALTS = 64
_SMALL_SCAN_BYTES_PER_CORE = 16 << 20
_SMALL_TASK_BYTES = 16 << 20
# Shuffle data is a few times larger than the same rows stored as Parquet.
_SHUFFLE_EXPANSION_FACTOR = 4
# A higher task count means Spark has no size estimate for an input and treats it as unbounded.
_MAX_TASKS = 1 << 24
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(
        spark.conf.get(SKEW_THRESHOLD_SETTING, str(_DEFAULT_SKEW_THRESHOLD_ROWS))
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys above the skew threshold, staged so that joins get accurate size stats."""
    group_sizes = df.groupBy(*keys).agg(expr("count(*) AS _size"))
    skewed_groups = group_sizes.filter(
        col("_size") > get_skew_threshold(df.sparkSession)
    )
    return stage_as_table(skewed_groups.drop("_size"))


def add_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Column,
    spread_by: Sequence[str],
    over: DataFrame | None = None,
) -> DataFrame:
    """Add an aliased group aggregate to every row, like a window function but skew-resistant.

    Rows are salted by the ``spread_by`` columns, and each group's result is replicated only to the
    salts present in that group: once for a single row, to every task for a hot key. Adaptive query
    execution can split this join further, which it cannot do for a join on the aggregation keys.

    The aggregate is null for rows with a null key. If ``over`` is given, the aggregate is computed
    over the rows with matching keys in that DataFrame instead, and must ignore nulls.
    """
    num_salts = max(
        SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession), _MIN_SALTS
    )
    salted = df.withColumn("_salt", pmod(F.hash(*spread_by), lit(num_salts)))
    agg_input = salted
    if over is not None:
        agg_input = salted.select(*keys, "_salt").unionByName(
            over, allowMissingColumns=True
        )
    aggregated = agg_input.groupBy(*keys).agg(
        aggregate, collect_set("_salt").alias("_salt")
    )
    # Use a sort-merge join: this side has about as many rows as the input, whatever Spark estimates.
    replicated = aggregated.withColumn("_salt", explode("_salt")).hint("merge")
    joined = salted.join(replicated, [*keys, "_salt"], "left")
    return joined.select(*df.columns, joined.columns[-1])


def input_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for the files and checkpoints that ``df`` reads."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the `input_bytes` of ``df`` are within the auto-broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return input_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


@contextmanager
def small_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Split the scans and shuffles that run in this context into as many small tasks as needed.

    Use this for aggregations over ``inputs`` that hold nearly all of a task's rows in memory. Spark
    sizes tasks by compressed bytes, and in-memory rows are 10 to 100 times larger. Session settings
    that are already smaller are kept. Evaluation is lazy, so materialize the result in the context.
    """
    spark = inputs[0].sparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    overrides = {}
    for name in _TASK_SIZE_SETTINGS:
        current_value = spark.conf.get(name, None)
        if current_value is None or parse_bytes(current_value) > _SMALL_TASK_BYTES:
            overrides[name] = str(_SMALL_TASK_BYTES)
    shuffle_bytes = _SHUFFLE_EXPANSION_FACTOR * sum(map(input_bytes, inputs))
    num_tasks = math.ceil(shuffle_bytes / _SMALL_TASK_BYTES)
    if get_shuffle_partitions(spark) < num_tasks <= _MAX_TASKS:
        overrides["spark.sql.shuffle.partitions"] = str(num_tasks)
    with session_settings(spark, overrides):
        yield


def repartition_small_scan(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition a table across all cores if it is small on disk, for expensive per-row work.

    With compressed pages, for example, Spark would read and parse a few megabytes in a single task.
    Larger scans already have enough input splits and are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = input_bytes(df) < num_cores * _SMALL_SCAN_BYTES_PER_CORE
    return df.repartition(num_cores, id_column) if is_small else df
