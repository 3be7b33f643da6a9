"""Tables that support incremental updates without a full rewrite.

Each table is backed by a `Store`, so every update is atomic.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from yearbook.sources import filesystem
from yearbook.sources.scratch import stage_as_table
from yearbook.sources.store import Store

_TABLE_NAME = "rows"
# Compaction skips a part that has more than this many times the rows of all newer parts combined.
_COMPACTION_SIZE_RATIO = 4
BUCKET_ROWS = 1_000_000


class PartitionedTable:
    """A copy-on-write table in which an update rewrites only the affected partitions.

    The partition column must be a non-null, low-cardinality integer, such as a year. Each version
    stores the partitions it rewrote and records which versions store the others.

    Rows are shuffled by the partition column before writing to avoid small files. Set ``arranged``
    to skip the shuffle when the input is already clustered so that each task has few partitions.
    """

    def __init__(
        self, store: Store, partition_column: str, arranged: bool = False
    ) -> None:
        self.store = store
        self.partition_column = partition_column
        self.arranged = arranged

    def folders(self) -> dict[int, str]:
        """Map each partition value to its current directory."""
        return {
            int(value): f"{self.store.root}/{name}/{self.partition_column}={value}"
            for value, name in self.store.current().notes["partitions"].items()
        }

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        schema = self.store.current().schema(_TABLE_NAME)
        paths = [
            path
            for value, path in self.folders().items()
            if partitions is None or value in partitions
        ]
        reader = self.store.spark.read.schema(schema).option(
            "basePath", self.store.root
        )
        return reader.parquet(*paths).select(*schema.names)

    def write(self, rows: DataFrame, replacing: Collection[int] | None = None) -> None:
        """Overwrite the whole table, or only the partitions in ``replacing``."""
        partition_versions = {}
        if replacing is not None:
            existing = self.store.current().notes["partitions"]
            partition_versions = {
                value: name
                for value, name in existing.items()
                if int(value) not in replacing
            }
        prefix = f"{self.partition_column}="
        with self.store.new_version(partitions=partition_versions) as version:
            path = f"{self.store.root}/{version.name}"
            # Unlike a repartition, a rebalance can split a skewed partition across tasks.
            balanced_df = (
                rows if self.arranged else rows.hint("rebalance", self.partition_column)
            )
            balanced_df.write.partitionBy(self.partition_column).parquet(
                path, compression="zstd"
            )
            version.schemas[_TABLE_NAME] = rows.schema.jsonValue()
            for name in filesystem.list_matching_names(
                self.store.spark, path, f"{prefix}*"
            ):
                partition_versions[name.removeprefix(prefix)] = version.name

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, updates_df)``.

        ``updates_df`` is evaluated twice, so materialize it first if it is expensive to compute.
        """
        affected = {
            row[0]
            for row in updates_df.select(self.partition_column).distinct().collect()
        }
        if affected:
            self.write(merge_fn(self.read(affected), updates_df), replacing=affected)


class MergeOnReadTable:
    """A table for frequent, scattered updates, each of which writes only its own rows.

    Each update is appended as a separate part. ``settle`` merges the revisions of a record into its
    current state and must be order-independent. It runs on read until `compact` merges the parts.
    """

    def __init__(self, store: Store, settle: Callable[[DataFrame], DataFrame]) -> None:
        self.store = store
        self.settle = settle

    def parts(self) -> dict[str, int]:
        """Return the row count of each part, keyed by version name, oldest first."""
        return self.store.current().notes["parts"] if self.store.is_published() else {}

    def read(self) -> DataFrame:
        """Read the current rows, merging revisions across parts."""
        parts = self.parts()
        return self.settle(self._scan(parts)) if len(parts) > 1 else self._scan(parts)

    def read_unsettled(self) -> DataFrame:
        """Read all stored rows without merging, including superseded ones."""
        return self._scan(self.parts())

    def add(self, rows: DataFrame, **summaries: DataFrame) -> None:
        """Append a part and commit it together with the small ``summaries`` tables.

        Revisions within ``rows`` must already be merged.
        """
        self._publish(self.parts(), rows, summaries)

    def compact(self, min_parts: int = 2) -> None:
        """Compact the newest parts if at least ``min_parts`` are eligible.

        A large part becomes eligible only once enough rows have been appended after it, so both the
        part count and write amplification grow logarithmically with table size.
        """
        candidates, retained = self.parts(), {}
        for name, row_count in list(candidates.items()):
            if row_count <= _COMPACTION_SIZE_RATIO * (
                sum(candidates.values()) - row_count
            ):
                break
            retained[name] = candidates.pop(name)
        if len(candidates) >= min_parts:
            current = self.store.current()
            summaries = {
                name: current.read(name)
                for name in current.schemas
                if name != _TABLE_NAME
            }
            self._publish(retained, self.settle(self._scan(candidates)), summaries)

    def _scan(self, parts: Collection[str]) -> DataFrame:
        return self._read_folders(
            [f"{self.store.root}/{name}/{_TABLE_NAME}" for name in parts]
        )

    def _read_folders(self, paths: Collection[str]) -> DataFrame:
        reader = self.store.spark.read.schema(self.store.current().schema(_TABLE_NAME))
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _write_part(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path)

    def _publish(
        self, kept: dict[str, int], rows: DataFrame, summaries: dict[str, DataFrame]
    ) -> None:
        with self.store.new_version() as version:
            version.write(
                {_TABLE_NAME: rows, **summaries}, {_TABLE_NAME: self._write_part}
            )
            version.notes["parts"] = {
                **kept,
                version.name: version.row_counts[_TABLE_NAME],
            }


class BucketedTable(MergeOnReadTable):
    """A `MergeOnReadTable` that uses bucket pruning to look up keys without a full scan.

    Large parts are hash-bucketed by key into directories of about `BUCKET_ROWS` rows each, so
    lookup cost scales with the number of keys rather than with table size.
    """

    def __init__(
        self,
        store: Store,
        settle: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
    ) -> None:
        super().__init__(store, settle)
        self.keys = list(keys)

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows for the keys in ``keys_df``, which should be materialized."""
        spark, paths = self.store.spark, []
        for part_path in (
            f"{self.store.root}/{name}/{_TABLE_NAME}" for name in self.parts()
        ):
            if layout := filesystem.last_matching_name(spark, part_path, "buckets=*"):
                buckets_df = keys_df.select(
                    self._bucket(int(layout.removeprefix("buckets=")))
                )
                required = {
                    f"bucket={bucket}" for (bucket,) in buckets_df.distinct().collect()
                }
                existing = filesystem.list_matching_names(
                    spark, f"{part_path}/{layout}", "bucket=*"
                )
                paths += [
                    f"{part_path}/{layout}/{name}"
                    for name in existing
                    if name in required
                ]
            else:
                paths.append(part_path)
        return self.settle(
            self._read_folders(paths).join(keys_df, self.keys, "left_semi")
        )

    def _bucket(self, buckets: int) -> Column:
        return pmod(F.hash(*self.keys), lit(buckets))

    def _write_part(self, rows: DataFrame, path: str) -> None:
        rows = stage_as_table(rows)
        num_buckets = math.ceil(rows.count() / BUCKET_ROWS)
        if num_buckets > 1:
            bucketed_df = rows.withColumns(
                {"buckets": lit(num_buckets), "bucket": self._bucket(num_buckets)}
            )
            bucketed_df.repartition("bucket").write.partitionBy(
                "buckets", "bucket"
            ).parquet(path)
        else:
            rows.write.parquet(path)
