"""Calendar-aware windows over monthly series.

Frames are measured in months, not rows, so a gap in a series never pulls in an older value, and
calculations never look ahead. A series has one row per month, which bounds the partition size.
"""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from priceflow.functions.columns import ColumnOrName, to_column
from priceflow.functions.dates import month_index
from priceflow.functions.rates import (
    growth_factor,
    growth_pct,
    percent_change,
    safe_divide,
)


class MonthlySeries:
    """Window expressions over a table with at most one row per key and month."""

    def __init__(self, *keys: str, month: str = "ref_month"):
        self._keys = keys
        self._month = month
        self._along = Window.partitionBy(*keys).orderBy(month_index(month))

    @property
    def whole(self) -> WindowSpec:
        """Unbounded window over all months of the series."""
        return self._along.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    @property
    def so_far(self) -> WindowSpec:
        """Expanding window up to and including the current month."""
        return self._along.rowsBetween(Window.unboundedPreceding, 0)

    @property
    def earlier_years(self) -> WindowSpec:
        """Window over the same calendar month in all prior years."""
        seasonal_window = Window.partitionBy(*self._keys, F.month(self._month))
        return seasonal_window.orderBy(self._month).rowsBetween(
            Window.unboundedPreceding, -1
        )

    def trailing(self, months: int) -> WindowSpec:
        """Return a trailing window of `months` months, including the current one."""
        return self._along.rangeBetween(1 - months, 0)

    def calendar_lag(self, value: ColumnOrName, months: int) -> Column:
        """Return the value exactly `months` months earlier, or null if that month is missing."""
        return F.first(value).over(self._along.rangeBetween(-months, -months))

    def period_change(self, value: ColumnOrName, months: int = 1) -> Column:
        """Return the percent change from `months` months earlier."""
        return percent_change(value, self.calendar_lag(value, months))

    def point_change(self, value: ColumnOrName, months: int = 1) -> Column:
        """Return the difference from `months` months earlier."""
        return to_column(value) - self.calendar_lag(value, months)

    def moving_average(self, value: ColumnOrName, months: int) -> Column:
        """Return the trailing mean, ignoring missing values."""
        return F.avg(value).over(self.trailing(months))

    def moving_stddev(self, value: ColumnOrName, months: int) -> Column:
        """Return the trailing sample standard deviation, ignoring missing values."""
        return F.stddev_samp(value).over(self.trailing(months))

    def rolling_mean(self, value: ColumnOrName, months: int) -> Column:
        """Return the trailing mean, or null if any month has no value."""
        return self._if_full(value, months, self.moving_average(value, months))

    def rolling_stddev(self, value: ColumnOrName, months: int) -> Column:
        """Return the trailing sample standard deviation, or null if any month has no value."""
        return self._if_full(value, months, self.moving_stddev(value, months))

    def rolling_sum(self, value: ColumnOrName, months: int) -> Column:
        """Return the trailing sum, or null if any month has no value."""
        return self._if_full(value, months, F.sum(value).over(self.trailing(months)))

    def rolling_compound(self, pct_change: ColumnOrName, months: int = 12) -> Column:
        """Compound monthly percent changes over the trailing window; null if any month has no value."""
        factor = F.product(growth_factor(pct_change)).over(self.trailing(months))
        return self._if_full(pct_change, months, growth_pct(factor))

    def shock_score(self, value: ColumnOrName, months: int = 12) -> Column:
        """Return the value's z-score relative to the preceding `months` months."""
        baseline_window = self._along.rangeBetween(-months, -1)
        return safe_divide(
            to_column(value) - F.avg(value).over(baseline_window),
            F.stddev_samp(value).over(baseline_window),
        )

    def seasonal_anomaly(
        self, value: ColumnOrName, prefix: str, min_years: int = 3
    ) -> dict[str, Column]:
        """Return the calendar month's mean over prior years, the year count and the deviation from that mean."""
        seasonal_mean = F.avg(value).over(self.earlier_years)
        year_count = F.count(value).over(self.earlier_years).cast("int")
        return {
            f"{prefix}_normal": seasonal_mean,
            f"{prefix}_years": year_count,
            f"{prefix}_anomaly": F.when(
                year_count >= min_years, to_column(value) - seasonal_mean
            ),
        }

    def chain_index(self, pct_change: ColumnOrName) -> Column:
        """Return a chain-linked index with base 100; null from the first missing monthly change onward."""
        month_no = month_index(self._month)
        is_contiguous = F.count(pct_change).over(self.so_far) > month_no - F.min(
            month_no
        ).over(self.so_far)
        return F.when(
            is_contiguous, F.product(growth_factor(pct_change)).over(self.so_far) * 100
        )

    def _if_full(self, value: ColumnOrName, months: int, result: Column) -> Column:
        return F.when(F.count(value).over(self.trailing(months)) == months, result)
