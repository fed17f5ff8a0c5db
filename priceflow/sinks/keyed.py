"""Tables that are updated by key, reading and rewriting only the partitions affected by a batch.

Partitioning is defined by a SQL expression over key columns. It should colocate rows that arrive together and have
bounded cardinality, because the commit metadata maps every partition to its folder.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from priceflow.operators.matching import null_safe_join
from priceflow.operators.skew import estimate_num_partitions
from priceflow.operators.versions import get_latest_records
from priceflow.sinks.table_set import Commit, ConcurrentWriteError, TableSet

_ROWS = "rows"
_PART = "part"


def partition_by_month(date_col: str) -> str:
    """Return a monthly partition expression, for time series whose batches cover a few recent months."""
    return f"trunc({date_col}, 'month')"


def partition_by_id_range(
    id_col: str, range_size: int, num_partitions: int = 4096
) -> str:
    """Return a range partition expression for sequential IDs, where new rows fall into the latest ranges.

    Partition numbers wrap around after `num_partitions` ranges.
    """
    return f"pmod({id_col} div {range_size}, {num_partitions})"


def partition_by_hash(key: str, num_partitions: int) -> str:
    """Return a hash partition expression, for keys with no natural ordering."""
    return f"pmod(xxhash64({key}), {num_partitions})"


class KeyedTable:
    """A single-writer partitioned table. The partitioning is fixed by the first write.

    Each write can include a `progress` marker that is committed with the data, so a restarted job can tell
    which inputs have already been applied.
    """

    def __init__(self, spark: SparkSession, path: str, partitioning: str):
        self._files = TableSet(spark, path)
        self._partitioning = partitioning

    def exists(self) -> bool:
        return bool(self._files.latest().notes)

    def progress(self) -> object:
        """Return the progress marker from the latest write, if any."""
        return self._files.latest().notes.get("progress")

    def read(self) -> DataFrame:
        commit = self._files.latest()
        return self._scan(commit, commit.notes.get("holders", {}))

    def read_near(self, keys: DataFrame) -> DataFrame:
        """Read only the partitions that `keys` map to. No other files are opened or listed."""
        commit = self._files.latest()
        return self._scan(commit, self._touched(commit, keys))

    def read_groups(self, group_keys: DataFrame) -> DataFrame:
        """Read the rows that match `group_keys` on all of its columns."""
        return null_safe_join(
            self.read_near(group_keys), group_keys, group_keys.columns, "left_semi"
        )

    def upsert(
        self, batch: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> None:
        """Upsert the batch, keeping the latest row per key by `order` across existing and new rows."""
        self.merge(batch, lambda df: get_latest_records(df, key, order))

    def merge(
        self,
        batch: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        progress: object = None,
        key: Sequence[str] = (),
    ) -> None:
        """Rewrite the affected partitions by applying `combine` to the union of their existing rows and the batch.

        `key` is the grouping key of `combine`, and the partition value should increase with its first column. If given,
        a single range shuffle serves both the aggregation and the file layout, unless one key is too large for a task.
        """

        def merge_batch(existing: DataFrame, partition_expr: Column) -> DataFrame:
            df = existing.unionByName(batch)
            if not key or (num_partitions := estimate_num_partitions(df, key)) is None:
                return _rebalance(combine(df), partition_expr)
            num_partitions = max(
                num_partitions, df.sparkSession.sparkContext.defaultParallelism
            )
            return combine(df.repartitionByRange(num_partitions, *key)).withColumn(
                _PART, partition_expr
            )

        self._rewrite(batch, batch, merge_batch, progress)

    def replace_groups(
        self, df: DataFrame, group_keys: DataFrame, progress: object = None
    ) -> None:
        """Replace all existing rows of the given groups with `df`, leaving other groups unchanged.

        `group_keys` has the columns that identify a group, and each group must lie within a single partition.
        Groups with no rows in `df` are deleted.
        """

        def replace_rows(existing: DataFrame, partition_expr: Column) -> DataFrame:
            return _rebalance(
                null_safe_join(
                    existing, group_keys, group_keys.columns, "left_anti"
                ).unionByName(df),
                partition_expr,
            )

        self._rewrite(group_keys, df, replace_rows, progress)

    def unused_folders(self) -> list[str]:
        """List the folders of failed loads and of partitions superseded by a later write."""
        commit = self._files.latest()
        return self._files.unused_folders() + [
            self._folder(partition, load)
            for load in commit.in_use
            for partition in self._files.partitions(_ROWS, load)
            if commit.notes["holders"].get(partition) != load
        ]

    def _rewrite(
        self,
        keys: DataFrame,
        template: DataFrame,
        update: Callable[[DataFrame, Column], DataFrame],
        progress: object,
    ) -> None:
        base_commit = self._files.latest()
        affected_partitions: Collection[str] = ()
        existing = template.limit(0)
        if base_commit.notes:
            affected_partitions = self._touched(base_commit, keys)
            if not affected_partitions and progress is None:
                return
            existing = self._scan(base_commit, affected_partitions)

        staged = self._files.stage(
            {_ROWS: update(existing, F.expr(self._part(base_commit)))}, [_PART]
        )
        partition_loads = {
            partition: load
            for partition, load in base_commit.notes.get("holders", {}).items()
            if partition not in affected_partitions
        }
        partition_loads.update(
            dict.fromkeys(self._files.partitions(_ROWS, staged.load), staged.load)
        )

        def build_metadata(commit: Commit) -> tuple[list[str], dict]:
            if commit != base_commit:
                raise ConcurrentWriteError(self._files.path)
            return sorted(set(partition_loads.values())), {
                _PART: self._part(base_commit),
                "holders": partition_loads,
                "progress": progress,
            }

        self._files.commit(staged, build_metadata)

    def _part(self, commit: Commit) -> str:
        return commit.notes.get(
            _PART, f"coalesce(string({self._partitioning}), 'none')"
        )

    def _touched(self, commit: Commit, keys: DataFrame) -> set[str]:
        return {
            partition
            for (partition,) in keys.selectExpr(self._part(commit)).distinct().collect()
        }

    def _scan(self, commit: Commit, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions, each from the load that contains its current version."""
        schema = self._files.schema(_ROWS, commit)
        folders = [
            self._folder(partition, load)
            for partition, load in commit.notes["holders"].items()
            if partition in partitions
        ]
        return self._files.scan(_ROWS, schema, folders).drop(_PART)

    def _folder(self, partition: str, load: str) -> str:
        return f"{self._files.folder(_ROWS, load)}/{_PART}={partition}"


def _rebalance(df: DataFrame, partition_expr: Column) -> DataFrame:
    """Rebalance so that a small partition is written as one file and a large one is split across tasks."""
    return df.withColumn(_PART, partition_expr).hint("rebalance", _PART)
