"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from yearbook.errors import MissingSettingError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data, which must be accessible from all nodes.

    It may be left unset only in local mode, where a temporary directory is created instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise MissingSettingError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="yearbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/yearbook-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a reliable checkpoint for reuse across multiple passes."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_dir(df.sparkSession))
    return df.checkpoint()


def stage_as_table(df: DataFrame) -> DataFrame:
    """Like `materialize`, but via Parquet, so downstream joins get accurate size statistics."""
    staging_path = new_scratch_path(df.sparkSession)
    df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(staging_path)
