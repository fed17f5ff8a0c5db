"""Helpers for comparing results, ignoring row order and allowing a floating-point tolerance."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from priceflow.definitions import sql_definition
from priceflow.sources.inputs import SCHEMAS

Rows = DataFrame | pa.Table | Iterable[dict]


def open_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in the directory."""
    connection = duckdb.connect()
    connection.execute("set timezone = 'UTC'")
    for name in SCHEMAS:
        path = Path(input_dir) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"create view {name} as from '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def add_loaded_rows(connection: duckdb.DuckDBPyConnection, **loads: str) -> None:
    """Append to each input table the rows returned by the named SQL definition of its load."""
    for name, load in loads.items():
        connection.execute(
            f"create table all_{name} as from {name} union all by name from ({sql_definition(load)})"
        )
        connection.execute(f"create or replace view {name} as from all_{name}")


def query_arrow(connection: duckdb.DuckDBPyConnection, query: str) -> pa.Table:
    return connection.sql(query).to_arrow_table()


def collect_records(rows: Rows) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def collect_column(rows: Rows, name: str) -> list:
    return [row[name] for row in collect_records(rows)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including node details."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and count the rows scanned after data skipping on Parquet statistics. AQE must be disabled."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def get_input_files(df: DataFrame) -> set[Path]:
    return {Path(file.removeprefix("file://")) for file in df.inputFiles()}


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite files with zeros so that any job that reads them fails."""
    contents = {file: file.read_bytes() for file in files}
    try:
        for file, content in contents.items():
            file.write_bytes(bytes(len(content)))
        yield
    finally:
        for file, content in contents.items():
            file.write_bytes(content)


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    actual_rows, expected_rows = (
        sorted(collect_records(rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert (
            row.keys() == expected_row.keys()
        ), f"columns {list(row)} are not {list(expected_row)}"
        diff = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_match(row[name], expected_row[name])
        }
        assert (
            not diff
        ), f"{diff} as (found, expected) in {row}; {len(actual_rows)} rows for {len(expected_rows)}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_floats = [str(value) for value in values if not isinstance(value, float)]
    return non_floats, [value for value in values if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-8)
    return actual == expected and type(actual) is type(expected)
