"""Append-only tables with idempotent loads."""

import math
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from priceflow.functions.columns import all_of
from priceflow.operators.matching import null_safe_join
from priceflow.operators.sequences import keep_changes
from priceflow.runtime import materialize
from priceflow.sinks.table_set import (
    ROW_COUNT,
    Commit,
    ConcurrentWriteError,
    MissingTableError,
    TableSet,
)

MAX_FOLDERS = 16
ROWS_PER_FILE = 2_000_000

_ROWS = "rows"
# In a folder that contains multiple loads, this column stores each row's original load number.
_LOAD_NO = "_load_no"


class _LoadFolder(NamedTuple):
    load: str
    first: int
    last: int
    rows: int


class AppendTable:
    """An append-only table deduplicated by key. If the key includes the value, each revision becomes a new row.

    `opening` is an existing base table that this one extends without copying it. `prune_by` lists columns whose
    min/max range in a batch limits how much of the table is scanned for duplicates. They must be non-null and
    determined by the key, and files are sorted by them. Concurrent writers must not write overlapping keys.

    Loads are numbered from 1. Small loads are compacted as they accumulate, so a read scans at most about
    `max_folders` folders. Every row retains its original load number.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        prune_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        opening: DataFrame | None = None,
        max_folders: int = MAX_FOLDERS,
    ):
        self._files = TableSet(spark, path)
        self._key = key
        self._prune_by = prune_by
        self._partition_by = partition_by
        self._sort_by = [name for name in prune_by if name not in partition_by]
        self._opening = opening
        self._max_folders = max_folders

    def last_load(self) -> int:
        """Return the latest load number, or 0 if there are no loads."""
        return max(
            (folder.last for folder in _get_committed_folders(self._files.latest())),
            default=0,
        )

    def exists(self) -> bool:
        return self._opening is not None or self.last_load() > 0

    def appended(self, after: int = 0, through: float = math.inf) -> DataFrame:
        """Return the rows appended by loads in the range (`after`, `through`]. Defaults to all loads."""
        commit = self._files.latest()
        folders = [
            folder
            for folder in _get_committed_folders(commit)
            if folder.last > after and folder.first <= through
        ]
        df = self._scan(commit, folders)
        if any(folder.first <= after or folder.last > through for folder in folders):
            load_no = F.col(_LOAD_NO)
            df = df.filter(
                load_no.isNull()
                | load_no.between(after + 1, min(through, folders[-1].last))
            )
        return df.drop(_LOAD_NO, "load")

    def read(self, through: float = math.inf) -> DataFrame:
        """Return the base table plus the rows appended up to and including load `through`. Defaults to all loads."""
        if not self.last_load():
            if self._opening is None:
                raise MissingTableError(self._files.path)
            return self._opening
        appended = self.appended(through=through)
        return (
            appended
            if self._opening is None
            else self._opening.unionByName(appended, allowMissingColumns=True)
        )

    def append_new_versions(
        self, batch: DataFrame, **stored_key_exprs: Column
    ) -> DataFrame:
        """Append and return the rows whose key is not yet in the table. Keys must be unique within the batch.

        `stored_key_exprs` optionally transforms stored key columns before they are compared with the batch.
        """
        if not self.exists():
            return self.append(batch)
        if self._prune_by:
            batch = materialize(batch, "batch")
        existing_keys = (
            self._near(batch).withColumns(stored_key_exprs).select(*self._key)
        )
        return self.append(null_safe_join(batch, existing_keys, self._key, "left_anti"))

    def append_changes(
        self, batch: DataFrame, value_cols: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        """Append and return the rows whose `value_cols` (a subset of the key) differ from the previous version.

        Unlike `append_new_versions`, this records reversions to an earlier value, so keys may repeat. Every
        observation is stored in a side table, because a late-arriving row can turn a previously unchanged
        observation into a reversion. The latest version is therefore independent of load order.
        """
        entity_cols = [name for name in self._key if name not in value_cols]
        observation_key = [*self._key, *order]
        observations = AppendTable(
            self._files.spark,
            f"{self._files.path}/sightings",
            observation_key,
            self._prune_by,
        )
        batch = materialize(batch.dropDuplicates(observation_key), "sightings")
        observations.append_new_versions(batch)
        affected = null_safe_join(
            observations._near(batch),
            batch.select(*entity_cols),
            entity_cols,
            "left_semi",
        )
        versions = affected.select(*batch.columns).withColumn("_is_new", F.lit(True))
        if self.exists():
            existing = self._near(batch).select(
                *observation_key, F.lit(False).alias("_is_new")
            )
            versions = versions.unionByName(existing, allowMissingColumns=True)
        changes = keep_changes(
            versions, entity_cols, [*order, *value_cols, "_is_new"], value_cols
        )
        return self.append(changes.filter("_is_new").drop("_is_new"))

    def append(self, df: DataFrame) -> DataFrame:
        """Append and return rows without checking for duplicates. An empty load is committed only if it is the first."""
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        rebalanced = (
            df.hint("rebalance", *self._partition_by, *self._sort_by)
            if self._partition_by
            else df
        )
        staged = self._files.stage(
            {_ROWS: rebalanced}, self._partition_by, self._sort_by
        )
        row_count = staged.counts[_ROWS][ROW_COUNT]

        def add_load(commit: Commit) -> tuple[list[str], dict]:
            folders = _get_committed_folders(commit)
            load_no = folders[-1].last + 1 if folders else 1
            return _build_commit_metadata(
                [*folders, _LoadFolder(staged.load, load_no, load_no, row_count)]
            )

        if row_count or not self.last_load():
            self._files.commit(staged, add_load)
            # If another writer compacts the same loads first, there is nothing left to do.
            with suppress(ConcurrentWriteError):
                self._fold_newest()
        return staged.tables[_ROWS]

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Compact all loads into one folder, writing each partition as sorted files of about `rows_per_file` rows."""
        commit = self._files.latest()
        if (
            not (folders := _get_committed_folders(commit))
            or commit.notes.get("rows_per_file") == rows_per_file
        ):
            return
        df = self._numbered(commit, folders)
        range_cols = list(dict.fromkeys([*self._sort_by, *self._key]))
        partitions = [
            df.filter(
                all_of(
                    [
                        F.lit(True),
                        *map(
                            Column.eqNullSafe,
                            map(F.col, self._partition_by),
                            partition_values,
                        ),
                    ]
                )
            ).repartitionByRange(math.ceil(row_count / rows_per_file), *range_cols)
            for *partition_values, row_count in df.groupBy(*self._partition_by)
            .count()
            .filter("count > 0")
            .collect()
        ]
        self._replace(
            folders,
            reduce(DataFrame.union, partitions, df.limit(0)),
            rows_per_file=rows_per_file,
        )

    def remove(self, delete_keys: DataFrame) -> None:
        """Delete the rows that match `delete_keys` on all of its columns, rewriting only the affected folders."""
        commit = self._files.latest()
        matches = null_safe_join(
            self._scan(commit, _get_committed_folders(commit)),
            delete_keys,
            delete_keys.columns,
            "left_semi",
        )
        affected_loads = {
            load for (load,) in matches.select("load").distinct().collect()
        }
        if folders := [
            folder
            for folder in _get_committed_folders(commit)
            if folder.load in affected_loads
        ]:
            remaining = null_safe_join(
                self._numbered(commit, folders),
                delete_keys,
                delete_keys.columns,
                "left_anti",
            )
            self._replace(folders, self._clustered(remaining))

    def unused_folders(self) -> list[str]:
        """List the folders superseded by compaction or deletes, and those left by failed loads."""
        return self._files.unused_folders()

    def _fold_newest(self) -> None:
        """Compact the newest folders once the folder count exceeds `max_folders`.

        To limit write amplification, stop at the first older folder with over twice as many rows as those selected.
        """
        commit = self._files.latest()
        candidates = _get_committed_folders(commit)
        if len(candidates) > self._max_folders:
            to_compact = [candidates.pop(), candidates.pop()]
            while candidates and candidates[-1].rows <= 2 * sum(
                folder.rows for folder in to_compact
            ):
                to_compact.append(candidates.pop())
            self._replace(
                to_compact, self._clustered(self._numbered(commit, to_compact))
            )

    def _clustered(self, df: DataFrame) -> DataFrame:
        range_cols = [*self._partition_by, *self._sort_by]
        return (
            df.repartitionByRange(*range_cols, F.xxhash64(*self._key))
            if range_cols
            else df.hint("rebalance")
        )

    def _replace(
        self, folders: Sequence[_LoadFolder], df: DataFrame, **notes: object
    ) -> None:
        staged = self._files.stage({_ROWS: df}, self._partition_by, self._sort_by)
        first_load = min(folder.first for folder in folders)
        last_load = max(folder.last for folder in folders)

        def replace_folders(commit: Commit) -> tuple[list[str], dict]:
            current_folders = _get_committed_folders(commit)
            if not set(folders) <= set(current_folders):
                raise ConcurrentWriteError(self._files.path)
            other_folders = [
                folder for folder in current_folders if folder not in folders
            ]
            merged_folder = _LoadFolder(
                staged.load, first_load, last_load, staged.counts[_ROWS][ROW_COUNT]
            )
            return _build_commit_metadata(
                [*other_folders, merged_folder], **({} if other_folders else notes)
            )

        self._files.commit(
            replace(staged, tables={_ROWS: df.drop(_LOAD_NO)}), replace_folders
        )

    def _scan(self, commit: Commit, folders: Sequence[_LoadFolder]) -> DataFrame:
        schema = (
            self._files.schema(_ROWS, commit)
            .add(_LOAD_NO, "long")
            .add("load", "string")
        )
        return self._files.scan(
            _ROWS,
            schema,
            [self._files.folder(_ROWS, folder.load) for folder in folders],
        )

    def _numbered(self, commit: Commit, folders: Sequence[_LoadFolder]) -> DataFrame:
        load_numbers = F.create_map(
            *[
                F.lit(value)
                for folder in folders
                for value in (folder.load, folder.last)
            ]
        )
        df = self._scan(commit, folders)
        return df.withColumn(
            _LOAD_NO, F.coalesce(_LOAD_NO, load_numbers[F.col("load")])
        ).drop("load")

    def _near(self, batch: DataFrame) -> DataFrame:
        if not self._prune_by:
            return self.read()
        ranges = batch.select(
            *[F.array(F.min(name), F.max(name)) for name in self._prune_by]
        ).first()
        return self.read().filter(
            all_of(
                F.col(name).between(*bounds)
                for name, bounds in zip(self._prune_by, ranges)
            )
        )


def _get_committed_folders(commit: Commit) -> list[_LoadFolder]:
    return [_LoadFolder(*folder) for folder in commit.notes.get("folders", [])]


def _build_commit_metadata(
    folders: Sequence[_LoadFolder], **notes: object
) -> tuple[list[str], dict]:
    return [folder.load for folder in folders], {
        "folders": sorted(folders, key=lambda folder: folder.last),
        **notes,
    }
