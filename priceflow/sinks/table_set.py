"""The storage layer for all tables: write data to a new directory, then commit it.

    <path>/<table>/load=<id>/   immutable Parquet files
    <path>/_commits/<n>         a small JSON commit file, written last, that lists the active loads

Readers only use the latest commit, so partial output from a failed job is never visible. Nothing is
overwritten or deleted, so writes never break a running read; `unused_folders` lists what is safe to delete.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock
from types import MappingProxyType
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from priceflow.functions.columns import alias_columns
from priceflow.paths import SharedPath
from priceflow.runtime import run_concurrently

ROW_COUNT = "row_count"

# Named row-level conditions, keyed by table name.
Conditions = Mapping[str, Mapping[str, Column]]
NO_CONDITIONS: Conditions = MappingProxyType({})

_commit_lock = Lock()


class MissingTableError(LookupError):
    """The requested table has not been written."""


class ConcurrentWriteError(RuntimeError):
    """Another writer replaced the rows that the staged tables were derived from."""


@dataclass(frozen=True)
class StagedTables:
    """Tables that are written and can be validated, but are not yet visible to readers.

    `counts` holds each table's `ROW_COUNT` and the number of rows matching each condition, observed during the write.
    """

    load: str
    tables: Mapping[str, DataFrame]
    counts: Mapping[str, Mapping[str, int]]


@dataclass(frozen=True)
class Commit:
    """The contents of a commit file: active load IDs, table schemas and writer metadata."""

    in_use: list[str]
    schemas: dict[str, dict]
    notes: dict


class TableSet:
    """A directory of tables that are loaded together, by one application at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._seen = 0

    def folder(self, table: str, load_id: str) -> str:
        return f"{self.path}/{table}/load={load_id}"

    def partitions(self, table: str, load_id: str) -> list[str]:
        """List the values of the first partition column for which a load wrote rows."""
        return [
            name.partition("=")[2]
            for name in SharedPath(self.spark, self.folder(table, load_id)).names()
        ]

    def latest(self) -> Commit:
        """Return the latest commit, or an empty one if nothing has been committed."""
        return self._read(self._count())

    def stage(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        counting: Conditions = NO_CONDITIONS,
        beside: StagedTables | None = None,
    ) -> StagedTables:
        """Write tables to a new load, or add them to the staged load `beside`, collecting row counts."""
        staged = beside or StagedTables(f"x{uuid4().hex}", {}, {})
        observations = {name: Observation() for name in tables}

        def write_table(name: str, df: DataFrame) -> DataFrame:
            count_exprs = {
                label: F.count_if(condition)
                for label, condition in counting.get(name, {}).items()
            }
            # Observe the counts in the write tasks so that a retried task is only counted once.
            observed_df = df.observe(
                observations[name],
                *alias_columns({ROW_COUNT: F.count(F.lit(1)), **count_exprs}),
            )
            output_df = (
                observed_df.sortWithinPartitions(*partition_by, *sort_by)
                if sort_by
                else observed_df
            )
            output_df.write.partitionBy(*partition_by).parquet(
                self.folder(name, staged.load)
            )
            return self.scan(name, df.schema, [self.folder(name, staged.load)])

        written_tables = run_concurrently(
            self.spark,
            {name: partial(write_table, name, df) for name, df in tables.items()},
        )
        return StagedTables(
            staged.load,
            {**staged.tables, **written_tables},
            {**staged.counts, **{name: observations[name].get for name in tables}},
        )

    def commit(
        self,
        staged: StagedTables,
        build_next_state: Callable[[Commit], tuple[list[str], dict]] | None = None,
    ) -> None:
        """Publish all staged tables to readers, replacing all earlier loads by default.

        `build_next_state` takes the latest commit and returns the active load IDs and notes for the next one.
        """
        schemas = {name: df.schema.jsonValue() for name, df in staged.tables.items()}
        with _commit_lock:
            latest_version = self._count()
            active_loads, notes = (
                build_next_state(self._read(latest_version))
                if build_next_state
                else ([staged.load], {})
            )
            self._record(latest_version + 1).create_text(
                json.dumps({"in_use": active_loads, "schemas": schemas, "notes": notes})
            )

    def unused_folders(self) -> list[str]:
        """List the directories of failed or superseded loads. Only call this when no write is in progress."""
        latest_commit = self.latest()
        active_folders = {f"load={load_id}" for load_id in latest_commit.in_use}
        return [
            f"{self.path}/{table}/{name}"
            for table in latest_commit.schemas
            for name in SharedPath(self.spark, f"{self.path}/{table}").names()
            if name not in active_folders
        ]

    def schema(self, table: str, commit: Commit) -> StructType:
        if table not in commit.schemas:
            raise MissingTableError(f"{self.path}/{table}")
        return StructType.fromJson(commit.schemas[table])

    def read(self, table: str, commit: Commit) -> DataFrame:
        """Read a table as of the given commit."""
        return self.scan(
            table,
            self.schema(table, commit),
            [self.folder(table, load_id) for load_id in commit.in_use],
        )

    def scan(self, table: str, schema: StructType, folders: Sequence[str]) -> DataFrame:
        """Read the given directories of a table. The schema may include the `load` partition column."""
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{table}"
        )
        return reader.parquet(*folders).select(*schema.names)

    def _record(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/_commits/{version:010d}")

    def _read(self, version: int) -> Commit:
        return (
            Commit(**json.loads(self._record(version).read_text()))
            if version
            else Commit([], {}, {})
        )

    def _count(self) -> int:
        """Count commits by binary search, avoiding a directory listing. Versions start at 1 and have no gaps."""
        latest_version, step = self._seen, 1
        while self._record(latest_version + step).exists():
            latest_version = latest_version + step
            step = 2 * step
        latest_version += bisect_left(
            range(latest_version + 1, latest_version + step),
            True,
            key=lambda version: not self._record(version).exists(),
        )
        self._seen = latest_version
        return latest_version
