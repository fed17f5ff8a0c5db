"""Resample hourly data to daily and daily data to monthly. Every step partially aggregates before the shuffle."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.functions.columns import ColumnOrName, to_column, alias_columns
from priceflow.functions.dates import truncate_to_month
from priceflow.functions.rates import growth_factor, growth_pct

MIN_HOURS_PER_DAY = 18


def exact_mean(value: ColumnOrName) -> Column:
    """Compute the mean using decimal arithmetic, so equal prices give exactly equal means."""
    return F.avg(to_column(value).cast("decimal(28,14)")).cast("double")


def last_non_null(value: ColumnOrName, order: ColumnOrName) -> Column:
    """Return the last non-null value in a group, ordered by `order`."""
    return F.max_by(value, F.when(to_column(value).isNotNull(), to_column(order)))


def hourly_to_daily(
    readings: DataFrame,
    keys: Sequence[str],
    metrics: Mapping[str, tuple[Callable[[Column], Column], str]],
    min_hours: int = MIN_HOURS_PER_DAY,
) -> DataFrame:
    """Aggregate hourly readings to one row per key; `keys` must include the day.

    `metrics` maps each output column to an aggregate function and its input column. Metrics are computed
    as decimals and rounded to three places, or are null with fewer than `min_hours` readings.
    `hours_recorded` counts hours with at least one reading; days with no readings are dropped.
    """
    aggregations = {
        name: F.when(
            F.count(measure) >= min_hours,
            agg_func(F.col(measure).cast("decimal(24,15)")),
        )
        for name, (agg_func, measure) in metrics.items()
    }
    recorded = readings.dropna(
        how="all", subset=[measure for _, measure in metrics.values()]
    )
    return recorded.groupBy(*keys).agg(
        *[
            expr.cast("decimal(10,3)").alias(name)
            for name, expr in aggregations.items()
        ],
        F.count("*").cast("int").alias("hours_recorded"),
    )


def resample_monthly(
    quotes: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute the counts, mean, close, min, max and standard deviation of a daily decimal per key and month.

    The close is the last non-null value. `extra_aggs` are additional aggregations over the same groups.
    """
    aggregations = {
        "quote_count": F.count("*").cast("int"),
        "observed_count": F.count(value_col).cast("int"),
        f"mean_{value_col}": exact_mean(value_col),
        f"close_{value_col}": last_non_null(F.col(value_col).cast("double"), date_col),
        f"min_{value_col}": F.min(value_col).cast("double"),
        f"max_{value_col}": F.max(value_col).cast("double"),
        f"stddev_{value_col}": F.stddev_samp(value_col),
    }
    return quotes.groupBy(*keys, truncate_to_month(date_col).alias("ref_month")).agg(
        *alias_columns(aggregations | extra_aggs)
    )


def compound_by_month(
    rates: DataFrame,
    keys: Sequence[str],
    date_col: str,
    pct_col: str,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute the day count, mean daily rate and compounded rate per key and month."""
    aggregations = {
        "rate_days": F.count("*").cast("int"),
        f"mean_{pct_col}": exact_mean(pct_col),
        "month_pct": growth_pct(F.product(growth_factor(pct_col))),
    }
    return rates.groupBy(*keys, truncate_to_month(date_col).alias("ref_month")).agg(
        *alias_columns(aggregations | extra_aggs)
    )


def days_present_bitmask(date_col: str, value_col: str) -> Column:
    """Aggregate to a bitmask with one bit set for each day of the month that has a non-null value."""
    return F.expr(
        f"bit_or(shiftleft(1L, day(`{date_col}`) - 1)) filter (where `{value_col}` is not null)"
    )


def missing_day_stats(
    present_mask: ColumnOrName, expected_days: Column
) -> tuple[Column, Column]:
    """Return the number of missing days and the longest gap within a month's first `expected_days` days.

    `present_mask` is the result of `days_present_bitmask`, or null for an empty month. Using a bitmask
    avoids building a date spine and running a window over it.
    """
    expected_mask = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), expected_days) - 1
    )
    missing_mask = expected_mask.bitwiseAND(
        F.bitwise_not(F.coalesce(present_mask, F.lit(0)))
    )
    return F.bit_count(missing_mask), F.length(
        F.array_max(F.split(F.bin(missing_mask), "0"))
    )


def pivot_aggregates(
    pivot_col: str, value_col: str, pivot_values: Mapping[str, object]
) -> list[Column]:
    """Build aggregations that pivot long to wide; `pivot_values` maps output names to values of `pivot_col`."""
    return [
        F.max(F.when(F.col(pivot_col) == key, F.col(value_col))).alias(name)
        for name, key in pivot_values.items()
    ]
