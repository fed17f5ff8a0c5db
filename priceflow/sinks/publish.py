"""Atomic publishing of a fixed set of tables."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceflow.operators.matching import union_sources
from priceflow.operators.skew import colocate
from priceflow.runtime import run_concurrently, create_scratch_dir
from priceflow.sinks.table_set import (
    NO_CONDITIONS,
    ROW_COUNT,
    Conditions,
    StagedTables,
    MissingTableError,
    TableSet,
)


class PublishValidationError(RuntimeError):
    """The new tables failed validation, so readers continue to see the previous release."""


class PublishBlockedByTestsError(PublishValidationError):
    """The new tables were staged, but failed data tests block their release."""


@dataclass(frozen=True)
class TableExpectations:
    """Checks a table must pass to be published: unique keys, at least one row if required, and no rule violations.

    `rules` maps each rule name to a SQL predicate that matches violating rows. Row and violation counts are collected
    during the write, so only the uniqueness check needs a second scan.
    """

    key: Sequence[str] = ()
    rows: bool = False
    rules: Mapping[str, str] = field(default_factory=dict)


class Release:
    """A snapshot of the latest table set at a path, pinned at creation so reads stay consistent during a publish."""

    def __init__(self, spark: SparkSession, path: str):
        self._files = TableSet(spark, path)
        self._commit = self._files.latest()
        if not self._commit.in_use:
            raise MissingTableError(f"nothing is published at {self._files.path}")

    def table(self, name: str) -> DataFrame:
        return self._files.read(name, self._commit)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in self._commit.schemas}


class Publication:
    """A set of tables published atomically: readers see either the entire previous set or the entire new one."""

    def __init__(
        self, spark: SparkSession, path: str, expected: Mapping[str, TableExpectations]
    ):
        self._files = TableSet(spark, path)
        self._expected = expected

    def publish(self, tables: Mapping[str, DataFrame]) -> Mapping[str, DataFrame]:
        """Stage, validate and commit a new table set, and return the published tables."""
        return self.release(self.stage(tables))

    def stage(
        self, tables: Mapping[str, DataFrame], counting: Conditions = NO_CONDITIONS
    ) -> StagedTables:
        """Write a new table set without committing it. It must match the expected table names and published schemas.

        `counting` specifies extra conditions whose matching rows are counted during the write, for the caller to check.
        """
        if mismatched_tables := sorted(tables.keys() ^ self._expected.keys()):
            raise PublishValidationError(
                f"missing or unlisted tables: {', '.join(mismatched_tables)}"
            )
        previous_commit = self._files.latest()
        for name in tables.keys() & previous_commit.schemas.keys():
            old_schema = self._files.schema(name, previous_commit).simpleString()
            new_schema = tables[name].schema.simpleString()
            if old_schema != new_schema:
                raise PublishValidationError(
                    f"the columns of {name} changed from {old_schema} to {new_schema}"
                )
        conditions = {
            name: {
                **counting.get(name, {}),
                **{
                    rule: F.expr(predicate)
                    for rule, predicate in expectations.rules.items()
                },
            }
            for name, expectations in self._expected.items()
        }
        return self._files.stage(tables, counting=conditions)

    def release(
        self, staged: StagedTables, failed_tests: Collection[str] = ()
    ) -> Mapping[str, DataFrame]:
        """Commit the staged tables. Raise if they fail their expectations or the caller reports failed tests."""
        if failed_tests:
            raise PublishBlockedByTestsError(f"blocked by {', '.join(failed_tests)}")
        run_concurrently(
            self._files.spark,
            {name: partial(self._check, name, staged) for name in staged.tables},
        )
        self._files.commit(staged)
        return staged.tables

    def read(self) -> dict[str, DataFrame]:
        """Read all tables in the latest release."""
        return Release(self._files.spark, self._files.path).tables()

    def _check(self, name: str, staged: StagedTables) -> None:
        expectations = self._expected[name]
        counts = staged.counts[name]
        if expectations.rows and not counts[ROW_COUNT]:
            raise PublishValidationError(f"{name} is empty")
        if violations := [
            f"{rule} in {counts[rule]} rows"
            for rule in expectations.rules
            if counts[rule]
        ]:
            raise PublishValidationError(f"{name} breaks {', '.join(violations)}")
        if expectations.key:
            keys = colocate(
                staged.tables[name].select(*expectations.key), expectations.key
            )
            if keys.groupBy(*expectations.key).count().filter("count > 1").count():
                raise PublishValidationError(
                    f"{name} repeats a key of {', '.join(expectations.key)}"
                )


def resolve_output_path(spark: SparkSession, folder: str | None, name: str) -> str:
    """Return `<folder>/<name>`, or a new scratch directory if no folder is given."""
    return f"{folder}/{name}" if folder else create_scratch_dir(spark, name)


def publish_table(
    rows: DataFrame, name: str, folder: str | None, key: Sequence[str] = ()
) -> DataFrame:
    """Publish a single table and read it back."""
    spark = rows.sparkSession
    return Publication(
        spark, resolve_output_path(spark, folder, name), {name: TableExpectations(key)}
    ).publish({name: rows})[name]


def read_published(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table from the latest release at `path`."""
    return Release(spark, path).table(name)


def row_counts(tables: Mapping[str, DataFrame], label: str = "table_name") -> DataFrame:
    return union_sources(
        {name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()},
        label,
    )
