"""Generic data quality checks. Unless documented otherwise, an empty result means the check passed."""

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from priceflow.functions.columns import (
    all_matching_keys,
    first_matching_key,
    named_struct,
)
from priceflow.functions.dates import month_count
from priceflow.operators.grids import find_missing_ranges
from priceflow.operators.sequences import Ordering, apply_ordered_by_key
from priceflow.operators.skew import HOT_KEY_ROWS, colocate


def concat_key(keys: Sequence[str]) -> Column:
    """Concatenate key columns with `|` (nulls become empty strings) so results from any table can be unioned."""
    return F.array_join(
        F.array(*[F.col(name).cast("string") for name in keys]), "|", ""
    )


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys and their row counts."""
    key_counts = (
        colocate(df.select(*keys), keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts.filter("row_count > 1").select(
        concat_key(keys).alias("key_text"), "row_count"
    )


def check_columns(
    df: DataFrame,
    not_null: Sequence[str] = (),
    accepted_values: Mapping[str, Sequence[object]] | None = None,
) -> DataFrame:
    """Count violations in a single pass and return one row per rule, including rules that pass."""
    conditions = column_violation_conditions(not_null, accepted_values)
    return _summarize_violations(
        df,
        F.count("*"),
        {label: F.count_if(condition) for label, condition in conditions.items()},
    )


def column_violation_conditions(
    not_null: Sequence[str] = (),
    accepted_values: Mapping[str, Sequence[object]] | None = None,
) -> dict[str, Column]:
    """Return the `check_columns` conditions, keyed by `<rule> <column>`, so they can also be counted on write."""
    value_conditions = {
        f"accepted_values {name}": ~F.col(name).isin(*values)
        for name, values in (accepted_values or {}).items()
    }
    return {
        f"not_null {name}": F.col(name).isNull() for name in not_null
    } | value_conditions


def check_columns_from_counts(
    spark: SparkSession, row_count: int, violations: Mapping[str, int]
) -> DataFrame:
    """Build the `check_columns` result from precomputed counts of `column_violation_conditions`."""
    counts = {label: F.lit(count).cast("bigint") for label, count in violations.items()}
    return _summarize_violations(
        spark.range(1), F.lit(row_count).cast("bigint"), counts
    )


def _summarize_violations(
    df: DataFrame, row_count: Column, violations: Mapping[str, Column]
) -> DataFrame:
    def summarize_rule(label: str, count: Column) -> Column:
        rule, name = label.split(" ", 1)
        return named_struct(
            column_name=F.lit(name),
            rule=F.lit(rule),
            row_count=row_count,
            violations=count,
        )

    return df.agg(
        F.array(*starmap(summarize_rule, violations.items())).alias("tallies")
    ).select(F.inline("tallies"))


def find_orphan_rows(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose non-null foreign key is missing from the parent table."""
    return child_df.dropna(subset=list(keys)).join(parent_df, list(keys), "left_anti")


def check_references(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return non-null foreign keys missing from the parent table, with their row counts."""
    key_counts = (
        child_df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts.join(parent_df, list(keys), "left_anti").select(
        concat_key(keys).alias("key_text"), "row_count"
    )


def check_rules(df: DataFrame, violation_conditions: Mapping[str, Column]) -> DataFrame:
    """Return each row once per `rule` it violates. A condition that evaluates to null is not a violation."""
    return df.select(
        F.explode(all_matching_keys(violation_conditions)).alias("rule"), "*"
    )


def check_continuity(
    df: DataFrame, group_keys: Sequence[str], series_keys: Sequence[str]
) -> DataFrame:
    """Return missing month ranges: `gap` within a series, or `stopped` if it ends before its group's latest month."""
    group_ends = df.groupBy(*group_keys).agg(F.max("ref_month").alias("peers_end"))
    keys = [*group_keys, *series_keys]
    return find_missing_ranges(
        df.join(group_ends, list(group_keys)), keys, until=F.col("peers_end")
    ).select(
        *keys,
        F.when(F.col("is_tail"), "stopped").otherwise("gap").alias("problem"),
        F.col("first_month").alias("first_missing"),
        F.col("last_month").alias("last_missing"),
        month_count("first_month", "last_month").alias("month_count"),
    )


def check_complete_panel(
    df: DataFrame, group_keys: Sequence[str], first_dim: str, second_dim: str
) -> DataFrame:
    """Return groups missing any combination of their distinct values in two dimensions. Null counts as a value."""
    count_cols = {
        name: f"{name.removesuffix('_id')}_count" for name in (first_dim, second_dim)
    }
    cells = colocate(
        df.select(*group_keys, first_dim, second_dim), group_keys
    ).distinct()
    # Two distinct counts in one aggregation would shuffle every cell twice more. This stays within the group's partition.
    is_first_dim = F.col("_is_across")
    return (
        cells.withColumn("_is_across", F.explode(F.lit([True, False])))
        .groupBy(
            *group_keys,
            is_first_dim,
            F.when(is_first_dim, F.col(first_dim)),
            F.when(~is_first_dim, F.col(second_dim)),
        )
        .agg(F.count("*").alias("_cells"))
        .groupBy(*group_keys)
        .agg(
            F.count_if(is_first_dim).alias(count_cols[first_dim]),
            F.count_if(~is_first_dim).alias(count_cols[second_dim]),
            F.sum(F.when(is_first_dim, F.col("_cells"))).alias("cell_count"),
        )
        .withColumn(
            "missing_cells",
            F.col(count_cols[first_dim]) * F.col(count_cols[second_dim])
            - F.col("cell_count"),
        )
        .filter("missing_cells > 0")
    )


def check_sums(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    expected_total: float,
    tolerance: float,
) -> DataFrame:
    """Return groups whose sum is outside tolerance, with `part_count` and `part_sum` (rounded to four decimals)."""
    sums = df.groupBy(*keys).agg(
        F.count(value_col).cast("int").alias("part_count"),
        F.round(F.sum(value_col), 4).alias("part_sum"),
    )
    return sums.filter(F.abs(F.col("part_sum") - expected_total) > tolerance)


def check_reconciled(
    df: DataFrame, published_col: str, computed_col: str, tolerance: float
) -> DataFrame:
    """Return rows whose published and computed values differ by more than `tolerance`, with the `difference`."""
    return df.withColumn(
        "difference", F.col(published_col) - F.col(computed_col)
    ).filter(F.abs("difference") > tolerance)


def check_no_overlap(
    versions: DataFrame, keys: Sequence[str], hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return versions that start while earlier versions of the same key are still valid, with the overlap count.

    A sweep line avoids a self-join: each start adds one, each end subtracts one, and ends sort first on ties.
    """
    has_duration = F.expr("int(valid_to is null or valid_to > valid_from)")
    start = named_struct(
        at=F.col("valid_from"), is_start=F.lit(True), step=has_duration
    )
    end = named_struct(at=F.col("valid_to"), is_start=F.lit(False), step=-has_duration)
    boundaries = versions.select(
        *keys, "version_id", F.inline(F.array(start, end))
    ).filter("`at` is not null")

    def count_active_versions(df: DataFrame, ordering: Ordering) -> DataFrame:
        return ordering.scan(df, totals={"overlap_count": F.col("step")})

    overlap_counts = apply_ordered_by_key(
        boundaries,
        keys,
        ["at", "is_start", "version_id"],
        count_active_versions,
        hot_key_rows,
    )
    return overlap_counts.filter("is_start and overlap_count > 0").select(
        *keys, "version_id", "overlap_count"
    )


def leakage_aggregates(
    value_col: str, period_col: str, lag_months: int
) -> dict[str, Column]:
    """Build aggregates for look-ahead leakage: values present in a `ref_month` before their period was published."""
    is_leak = F.col(value_col).isNotNull() & (
        F.add_months(period_col, lag_months) > F.col("ref_month")
    )
    return {
        "row_count": F.count(value_col),
        "leaking_rows": F.count_if(is_leak),
        "first_leak_month": F.min(F.when(is_leak, F.col("ref_month"))),
    }


def check_freshness(series_stats: DataFrame, as_of: date) -> DataFrame:
    """Add `age_days` and `status` based on `row_count`, `newest_date`, `min_rows` and `max_age_days`.

    Low volume is an ERROR. Stale data is only a WARN, since the publisher may simply be late.
    """
    age = F.datediff(F.lit(as_of), "newest_date")
    status = first_matching_key(
        {
            "ERROR": F.col("row_count") < F.col("min_rows"),
            "WARN": age > F.col("max_age_days"),
        }
    )
    return series_stats.withColumns(
        {"age_days": age, "status": status.otherwise("OK")}
    ).drop("min_rows", "max_age_days")


def find_banned_columns(columns: Iterable[str], pattern: str) -> list[str]:
    """Return column names that match a pattern banned from public tables, ignoring case."""
    return [name for name in columns if re.search(pattern, name, re.IGNORECASE)]
