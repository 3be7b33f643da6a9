"""Atomic, versioned publishing of a job's output tables.

Spark's overwrite mode deletes the old files before the new ones exist, and it cannot replace
several tables atomically. Instead, each run writes to a new directory and then commits a small
JSON manifest that points readers to the current version::

    root/_published/000000002.json
    root/version=v1-5f0c9a1e/<table>/part-*.parquet
    root/version=v2-b77d03c4/<table>/part-*.parquet

An interrupted run leaves a directory that no manifest references. Nothing is ever deleted, so
concurrent readers are safe; `Store.unused_folders` lists candidates for cleanup. A store
supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from yearbook.session import map_concurrently
from yearbook.sources import filesystem
from yearbook.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

Writer = Callable[[DataFrame, str], None]
Writers = Mapping[str, Writer]


def write_parquet(rows: DataFrame, folder: str) -> None:
    """Write a table as unpartitioned Parquet. This is the default writer."""
    rows.write.parquet(folder)


def partitioned_parquet_writer(column: str) -> Writer:
    """Return a writer that partitions by ``column``. Rebalance on it first to avoid small files."""
    return lambda rows, folder: rows.write.partitionBy(column).parquet(folder)


@dataclass
class Version:
    """The tables written by one run. ``notes`` holds arbitrary job metadata."""

    spark: SparkSession
    root: str
    name: str
    schemas: dict[str, dict] = field(default_factory=dict)
    row_counts: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def path(self, table_name: str) -> str:
        """Return the directory of a table in this version."""
        return f"{self.root}/{self.name}/{table_name}"

    def write(
        self, tables: Mapping[str, DataFrame], writers: Writers | None = None
    ) -> None:
        """Write tables concurrently and record row counts. ``writers`` defaults to Parquet."""

        def write_table(name: str) -> None:
            observation = Observation()
            writer = (writers or {}).get(name, write_parquet)
            writer(
                tables[name].observe(observation, expr("count(*) AS rows")),
                self.path(name),
            )
            self.schemas[name] = tables[name].schema.jsonValue()
            self.row_counts[name] = observation.get["rows"]
            log.info("wrote %d rows to %s", self.row_counts[name], self.path(name))

        map_concurrently(self.spark, write_table, tables)

    def schema(self, table_name: str) -> StructType:
        """Return the schema that a table was written with."""
        return StructType.fromJson(self.schemas[table_name])

    def read(self, table_name: str) -> DataFrame:
        """Read a Parquet table using its recorded schema."""
        schema = self.schema(table_name)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(table_name))
            .select(*schema.names)
        )


class Store:
    """A versioned output directory. ``root`` defaults to a new scratch path for the session."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or new_scratch_path(spark)).rstrip("/")
        self._notes_folder = f"{self.root}/_published"

    def child(self, name: str) -> Store:
        """Return an independent store in a subdirectory."""
        return Store(self.spark, f"{self.root}/{name}")

    def is_published(self) -> bool:
        """Return whether any version has been committed."""
        return self._last_number() > 0

    def current(self) -> Version:
        """Return the latest published version."""
        version_number = self._last_number()
        if not version_number:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        manifest = json.loads(
            filesystem.read_text(self.spark, self._note_path(version_number))
        )
        return Version(self.spark, self.root, **manifest)

    @contextmanager
    def new_version(self, **notes) -> Iterator[Version]:
        """Yield an empty version to write to, and commit it if the block exits without an error."""
        version_number = self._last_number() + 1
        name = f"version=v{version_number}-{uuid.uuid4().hex[:8]}"
        version = Version(self.spark, self.root, name, notes=notes)
        yield version
        manifest = {
            "name": name,
            "schemas": version.schemas,
            "row_counts": version.row_counts,
            "notes": version.notes,
        }
        filesystem.create_text(
            self.spark, self._note_path(version_number), json.dumps(manifest)
        )

    def publish(
        self, tables: Mapping[str, DataFrame], writers: Writers | None = None, **notes
    ) -> Version:
        """Atomically replace the store's tables with ``tables``."""
        with self.new_version(**notes) as version:
            version.write(tables, writers)
        return version

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted version directories, which new readers never open."""
        current = self.current()
        partitions = current.notes.get("partitions", {})
        parts = current.notes.get("parts", {})
        referenced = {current.name, *partitions.values(), *parts}
        names = filesystem.list_matching_names(self.spark, self.root, "version=*")
        return [f"{self.root}/{name}" for name in names if name not in referenced]

    def _last_number(self) -> int:
        name = filesystem.last_matching_name(self.spark, self._notes_folder, "*.json")
        return int(name.removesuffix(".json")) if name else 0

    def _note_path(self, version_number: int) -> str:
        return f"{self._notes_folder}/{version_number:09d}.json"
