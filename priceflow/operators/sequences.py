"""Skew-tolerant lag, lead and running totals over each key's events.

A window sorts all rows of a key in one task. That is fine for monthly series, whose length is bounded,
but not for event logs. Here a hot key is range-partitioned into slices of similar size. Each slice is scanned
independently, and a second scan over one summary row per slice propagates values across slice boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceflow.functions.columns import alias_columns
from priceflow.operators.matching import null_safe_join
from priceflow.operators.skew import HOT_KEY_ROWS, find_hot_keys
from priceflow.runtime import materialize

Columns = Mapping[str, Column]
_NO_COLUMNS: Columns = MappingProxyType({})


@dataclass(frozen=True)
class Ordering:
    """Partition keys and sort order for a window scan. The order must be unique within each key."""

    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool = False

    def scan(
        self,
        rows: DataFrame,
        previous: Columns = _NO_COLUMNS,
        following: Columns = _NO_COLUMNS,
        totals: Columns = _NO_COLUMNS,
    ) -> DataFrame:
        """Add lag, lead and running total columns.

        `previous` gives the last non-null value in preceding rows, `following` the next row's value
        (the column must not contain nulls), and `totals` the sum over preceding rows, or 0 if there are none.
        """
        if not self.sliced:
            return rows.withColumns(
                _neighbour_columns(self.keys, self.order, previous, following, totals)
            )

        slice_keys = [*self.keys, "_slice"]
        sort_key = F.struct(*self.order)
        # Range boundaries come from sampling, so materialize the slices to keep them stable.
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitioned = rows.repartitionByRange(num_partitions, *self.keys, *self.order)
        sliced = materialize(
            partitioned.withColumn("_slice", F.spark_partition_id()), "slices"
        )
        slice_aggs = {
            **{
                name: F.max_by(value, F.when(value.isNotNull(), sort_key))
                for name, value in previous.items()
            },
            **{name: F.min_by(value, sort_key) for name, value in following.items()},
            **{name: F.sum(value) for name, value in totals.items()},
        }
        summary_columns = [
            {name: F.col(name) for name in group}
            for group in (previous, following, totals)
        ]
        carryover_struct = F.struct(
            *alias_columns(_neighbour_columns(self.keys, ["_slice"], *summary_columns))
        ).alias("_across")
        carryover = (
            sliced.groupBy(*slice_keys)
            .agg(*alias_columns(slice_aggs))
            .select(*slice_keys, carryover_struct)
        )
        slice_results = sliced.withColumns(
            _neighbour_columns(slice_keys, self.order, previous, following, totals)
        )
        return (
            null_safe_join(slice_results, carryover, slice_keys)
            .withColumns(
                {
                    **{
                        name: F.coalesce(name, f"_across.{name}")
                        for name in (*previous, *following)
                    },
                    **{name: F.col(name) + F.col(f"_across.{name}") for name in totals},
                }
            )
            .drop("_slice", "_across")
        )


def _neighbour_columns(
    keys: Sequence[str],
    order: Sequence[str],
    previous: Columns,
    following: Columns,
    totals: Columns,
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        **{
            name: F.last(value, ignorenulls=True).over(preceding_window)
            for name, value in previous.items()
        },
        **{name: F.lead(value).over(window) for name, value in following.items()},
        **{
            name: F.coalesce(F.sum(value).over(preceding_window), F.lit(0))
            for name, value in totals.items()
        },
    }


def apply_ordered_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame, Ordering], DataFrame],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Apply `transform` with a sliced ordering for hot keys and an unsliced ordering for all others.

    Only hot keys incur the extra shuffles of slicing. Detecting them evaluates `rows` eagerly, so it
    should be materialized or cheap to compute.
    """
    hot_keys = find_hot_keys(rows, keys, hot_key_rows)
    if hot_keys is None:
        return transform(rows, Ordering(keys, order))
    hot_keys = materialize(hot_keys, "hot-keys")
    regular_result = transform(
        null_safe_join(rows, hot_keys, keys, "left_anti"), Ordering(keys, order)
    )
    hot_key_result = transform(
        null_safe_join(rows, hot_keys, keys, "left_semi"),
        Ordering(keys, order, sliced=True),
    )
    return regular_result.unionByName(hot_key_result)


def forward_fill(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Replace nulls in `columns` with the last preceding non-null value for the same key."""

    def fill_nulls(df: DataFrame, ordering: Ordering) -> DataFrame:
        with_previous = ordering.scan(
            df, previous={f"_last_{name}": F.col(name) for name in columns}
        )
        filled = with_previous.withColumns(
            {name: F.coalesce(name, f"_last_{name}") for name in columns}
        )
        return filled.select(*rows.columns)

    return apply_ordered_by_key(rows, keys, order, fill_nulls, hot_key_rows)


def keep_changes(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Drop consecutive duplicates of `values` within each key, so A A B A becomes A B A."""
    state = F.struct(*values)

    def drop_unchanged(df: DataFrame, ordering: Ordering) -> DataFrame:
        with_previous = ordering.scan(df, previous={"_before": state})
        return with_previous.filter(~state.eqNullSafe(F.col("_before"))).drop("_before")

    return apply_ordered_by_key(rows, keys, order, drop_unchanged, hot_key_rows)
