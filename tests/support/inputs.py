"""Test input tables stored as Parquet and readable from Spark, DuckDB and plain Python."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from yearbook.sources import feeds
from yearbook.sources.feeds import Table
from yearbook.statements import build_statement

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def fetch_timestamp(hours: float) -> datetime:
    """Return a fetch timestamp ``hours`` hours after 2025-02-20 00:00 UTC."""
    return datetime(2025, 2, 20, tzinfo=UTC) + timedelta(hours=hours)


def response(table: Table, response_id: int, body: str) -> dict:
    """Build an HTTP 200 response row with a unique URL, fetched ``response_id`` hours into the crawl."""
    url = f"https://stats.example/{response_id}"
    return dict(
        zip(table.columns, [response_id, url, fetch_timestamp(response_id), 200, body])
    )


def write_rows(path: Path, table: Table, rows: Sequence[Mapping]) -> None:
    """Write one Parquet file with the table's schema, filling missing columns with null."""
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in table.columns.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


class Inputs:
    def __init__(self, input_dir: Path) -> None:
        self.dir = str(input_dir)
        self.database = duckdb.connect()
        self.database.execute("SET GLOBAL TimeZone = 'UTC'")
        for table in feeds.TABLES:
            path = Path(table.path(self.dir))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                self.database.read_parquet(str(files)).create_view(table.name)

    @classmethod
    def write(
        cls, input_dir: Path, tables: Mapping[Table, Sequence[Mapping]]
    ) -> Inputs:
        for table, rows in tables.items():
            write_rows(Path(table.path(str(input_dir))), table, rows)
        return cls(input_dir)

    def rows(self, table: Table) -> list[dict]:
        return self.database.table(table.name).to_arrow_table().to_pylist()

    def stated(self, name: str, **overrides: pa.Table) -> pa.Table:
        """Run a library SQL statement in DuckDB, substituting ``overrides`` for its dependencies."""
        cursor = self.database.cursor()
        for view_name, rows in overrides.items():
            cursor.register(view_name, rows)
        return cursor.sql(build_statement(name, overrides)).to_arrow_table()

    def without(self, target_dir: Path, *tables: Table) -> Inputs:
        """Return a dataset in ``target_dir`` that symlinks every table except ``tables``."""
        target_dir.mkdir(parents=True, exist_ok=True)
        for table in set(feeds.TABLES) - set(tables):
            Path(table.path(str(target_dir))).symlink_to(table.path(self.dir))
        return Inputs(target_dir)

    def replacing(
        self, target_dir: Path, tables: Mapping[Table, Sequence[Mapping]]
    ) -> Inputs:
        """Return a dataset in ``target_dir`` with ``tables`` replaced and the rest symlinked."""
        self.without(target_dir, *tables)
        return Inputs.write(target_dir, tables)

    def delivering(self, table: Table, rows: Sequence[Mapping]) -> Inputs:
        """Append ``rows`` as a new Parquet file to a table stored as a directory."""
        table_dir = Path(table.path(self.dir))
        write_rows(table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table, rows)
        return self
