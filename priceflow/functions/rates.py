"""Percentage and interest rate calculations in double precision. A null operand or zero divisor yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from priceflow.functions.columns import ColumnOrName, to_column

BUSINESS_DAYS_PER_YEAR = 252


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return F.try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )


def growth_factor(percent: ColumnOrName) -> Column:
    """Convert a percentage change to a growth factor, e.g. 2.5 to 1.025."""
    return to_column(percent).cast("double") / 100 + 1


def growth_pct(factor: ColumnOrName) -> Column:
    """Convert a growth factor to a percentage change, e.g. 1.025 to 2.5."""
    return (to_column(factor) - 1) * 100


def percent_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    return growth_pct(safe_divide(value, base))


def real_rate(nominal_pct: ColumnOrName, inflation_pct: ColumnOrName) -> Column:
    """Adjust a nominal rate for inflation over the same period (the Fisher equation)."""
    return percent_change(growth_factor(nominal_pct), growth_factor(inflation_pct))


def annualize_rate(
    period_pct: ColumnOrName, periods: int = BUSINESS_DAYS_PER_YEAR
) -> Column:
    """Compound a per-period rate into an annual rate."""
    return growth_pct(F.pow(growth_factor(period_pct), periods))


def is_within_tolerance(
    count: Column, expected: ColumnOrName, tolerance_pct: int
) -> Column:
    """Check whether `count` is within `tolerance_pct` percent of `expected`, using exact integer arithmetic."""
    expected_count = to_column(expected).cast("bigint")
    return F.abs(count - expected_count) * 100 <= expected_count * tolerance_pct
