"""Lazy, interdependent table definitions, each evaluated at most once per run."""

from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import partial
from threading import Lock, RLock

from pyspark.sql import DataFrame, SparkSession

from priceflow.runtime import materialize, run_concurrently


class Tables:
    """Thread-safe base class for defining DataFrames with `@table` methods."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._frames: dict[str, DataFrame] = {}
        self._kept: set[str] = set()
        self._locks: dict[str, RLock] = defaultdict(RLock)
        self._guard = Lock()

    def kept(self, name: str) -> DataFrame:
        """Materialize a table to scratch storage and return it. Later accesses reuse the materialized copy."""
        with self._lock(name):
            if name not in self._kept:
                self._frames[name] = materialize(getattr(self, name), name)
                self._kept.add(name)
            return self._frames[name]

    def adopt(self, materialized_tables: Mapping[str, DataFrame]) -> None:
        """Register externally materialized copies of tables for use by later accesses."""
        for name, df in materialized_tables.items():
            with self._lock(name):
                self._frames[name] = df
                self._kept.add(name)

    def is_kept(self, name: str) -> bool:
        with self._lock(name):
            return name in self._kept

    def keep(self, *names: str) -> list[DataFrame]:
        """Materialize the named tables concurrently and return them."""
        return self.together(*[partial(self.kept, name) for name in names])

    def get(self, *names: str) -> list[DataFrame]:
        """Return the named tables, running any materializations they depend on concurrently."""
        return self.together(*[partial(getattr, self, name) for name in names])

    def together(self, *tasks: Callable[[], DataFrame]) -> list[DataFrame]:
        return list(run_concurrently(self.spark, dict(enumerate(tasks))).values())

    def _once(self, name: str, define: Callable[[], DataFrame]) -> DataFrame:
        with self._lock(name):
            if name not in self._frames:
                self._frames[name] = define()
            return self._frames[name]

    def _lock(self, name: str) -> RLock:
        with self._guard:
            return self._locks[name]


def table(define: Callable[..., DataFrame]) -> property:
    """Turn a `Tables` method into a memoized property whose query plan is built on first access."""
    return property(
        lambda tables: tables._once(define.__name__, partial(define, tables)),
        doc=define.__doc__,
    )
