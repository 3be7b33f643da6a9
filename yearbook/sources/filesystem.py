"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file rather than a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in ``folder`` that match a glob; empty if it does not exist."""
    return [
        status.getPath().getName() for status in _glob_status(spark, folder, pattern)
    ]


def last_matching_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last result of `list_matching_names` without fetching the rest from the JVM."""
    statuses = _glob_status(spark, folder, pattern)
    return statuses[len(statuses) - 1].getPath().getName() if len(statuses) else None


def count_data_files(spark: SparkSession, folder: str) -> int:
    """Count the entries in ``folder`` that Spark would read, excluding hidden and marker files."""
    return len(_glob_status(spark, folder, "[!._]*"))


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path.toString(), path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a newly written file to its final path, which must not already exist."""
    fs, target_path = _get_filesystem_and_path(spark, new_path)
    if fs.exists(target_path) or not fs.rename(
        _get_filesystem_and_path(spark, path)[1], target_path
    ):
        raise FileExistsError(new_path)


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a hash that changes when a file under ``paths`` is added, removed or rewritten."""
    files_df = spark.read.load(
        list(paths), format="binaryFile", recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _glob_status(
    spark: SparkSession, folder: str, pattern: str
) -> Sequence[JavaObject]:
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    return fs.globStatus(hadoop_path) or []
