"""Monthly grids: gap filling, gap detection and splitting ranges at period boundaries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceflow.functions.columns import named_struct
from priceflow.functions.dates import month_sequence

MONTH_COLUMN = "ref_month"


def fill_missing_months(
    rows: DataFrame,
    keys: Sequence[str],
    since: Column | None = None,
    until: Column | None = None,
    counts: Sequence[str] = (),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key and month, by default from the key's first month through its last.

    `since` and `until` override these bounds. In added months, `counts` columns are 0, `carried` columns
    are forward-filled from the previous row, and the rest are null. Each row is exploded into the months
    up to the next row, which avoids a join and lets windows over the same keys reuse the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(MONTH_COLUMN)
    row_month = F.col(MONTH_COLUMN)
    gap_end = F.add_months(F.lead(MONTH_COLUMN).over(window), -1)
    first_month = row_month
    if since is not None:
        first_month = F.when(F.row_number().over(window) == 1, since).otherwise(
            F.greatest(row_month, since)
        )
    last_month = (
        F.coalesce(gap_end, row_month) if until is None else F.least(gap_end, until)
    )

    is_original = F.col("_month") == row_month
    preserved_columns = (*keys, MONTH_COLUMN, *carried)
    fill_exprs = {
        name: F.when(is_original, F.col(name)).otherwise(0 if name in counts else None)
        for name in rows.columns
        if name not in preserved_columns
    }
    return (
        rows.withColumns({"_first": first_month, "_last": last_month})
        .withColumn("_month", F.explode(month_sequence("_first", "_last")))
        .withColumns({**fill_exprs, MONTH_COLUMN: F.col("_month")})
        .select(*rows.columns)
    )


def find_missing_ranges(
    months: DataFrame, keys: Sequence[str], until: Column | None = None
) -> DataFrame:
    """Return the gaps after each key's first month as `first_month`, `last_month` ranges.

    If `until` is given, the trailing gap up to that month is also returned, flagged `is_tail`.
    """
    next_month = F.lead(MONTH_COLUMN).over(
        Window.partitionBy(*keys).orderBy(MONTH_COLUMN)
    )
    gap_end = F.add_months(next_month, -1)
    return months.select(
        *keys,
        F.add_months(MONTH_COLUMN, 1).alias("first_month"),
        (gap_end if until is None else F.least(gap_end, until)).alias("last_month"),
        next_month.isNull().alias("is_tail"),
    ).filter("first_month <= last_month")


def split_by_validity(
    ranges: DataFrame,
    periods: Sequence[tuple[object, date, date | None]],
    label_col: str,
) -> DataFrame:
    """Split inclusive `first_month` to `last_month` ranges into their intersections with `periods`.

    Each period is a tuple of its `label_col` value, first month and last month (None if open-ended).
    """
    intersections = [
        named_struct(
            **{label_col: F.lit(label)},
            first_month=F.greatest("first_month", F.lit(start)),
            last_month=F.least("last_month", F.lit(end).cast("date")),
        )
        for label, start, end in periods
    ]
    other_columns = [
        name for name in ranges.columns if name not in ("first_month", "last_month")
    ]
    return ranges.select(*other_columns, F.inline(F.array(*intersections))).filter(
        "first_month <= last_month"
    )
