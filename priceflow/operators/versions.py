"""Deduplicate records by selecting one version per key.

Selection uses aggregations rather than ranking windows, so any number of duplicates of a key is
reduced before the shuffle. Nulls sort lowest.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceflow.operators.skew import colocate


def get_latest_records(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the last row per key by `order`, optionally adding the key's row count as `count_as`."""
    return _pick_row_per_key(F.max_by, rows, keys, order, count_as)


def first_version(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key by `order`, optionally adding the key's row count as `count_as`."""
    return _pick_row_per_key(F.min_by, rows, keys, order, count_as)


def _pick_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None,
) -> DataFrame:
    count_columns = [count_as] if count_as else []
    value_struct = F.struct(*[name for name in rows.columns if name not in keys])
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(value_struct, F.struct(*order)).alias("_row"),
        *[F.count("*").alias(name) for name in count_columns],
    )
    return deduplicated.select(
        *[name if name in keys else f"_row.{name}" for name in rows.columns],
        *count_columns,
    )


def number_versions(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a 1-based `version_no` per key and flag the latest as `is_current`. Assumes few versions per key."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {
            "version_no": F.row_number().over(window),
            "is_current": F.lead(F.lit(False), 1, True).over(window),
        }
    )


def overlay_provisional(
    rows: DataFrame,
    keys: Sequence[str],
    date_col: str,
    official_flag_col: str,
    order: Sequence[str],
) -> DataFrame:
    """Return the latest row per key and day, using provisional rows only after the last official day.

    The cutoff is the same for all keys, so an estimate never masks a gap in the official data.
    """
    cutoff_date = rows.filter(official_flag_col).select(F.max(date_col)).scalar()
    eligible = colocate(rows, keys).filter(
        F.col(official_flag_col) | (F.col(date_col) > cutoff_date)
    )
    return get_latest_records(eligible, [*keys, date_col], order)
