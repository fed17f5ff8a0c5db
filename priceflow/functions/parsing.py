"""Strict parsers for numbers, currency amounts, dates and timestamps. Invalid input yields null, never zero."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from priceflow.functions.columns import ColumnOrName, to_column

_YEAR_PATTERN = r"(?!0000)\d{4}"
_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
_LOCAL_TIMESTAMP_PATTERN = rf"^{_YEAR_PATTERN}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite double that uses a dot as the decimal separator."""
    value = to_column(text)
    number = value.try_cast("double")
    return F.when(value.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_measurement(text: ColumnOrName, min_value: float, max_value: float) -> Column:
    """Parse a sensor reading with a decimal comma or point, returning null if it is out of range."""
    number = parse_number(F.translate(text, ",", "."))
    return F.when(number.between(min_value, max_value), number)


def read_cents(text: ColumnOrName) -> Column:
    """Parse an amount such as `R$ 1.234,56` or `7.95` into integer cents.

    If the text contains a comma, dots are thousands separators. More than two decimal places yield null,
    because `1.250` is ambiguous and could also mean 1250.
    """
    stripped = F.regexp_replace(text, r"(?U)R\$|\s", "")
    amount = F.when(stripped.contains(","), F.translate(stripped, ",.", ".")).otherwise(
        stripped
    )
    cents = (amount.try_cast("decimal(19,2)") * 100).try_cast("bigint")
    return F.when(stripped.rlike(r"^\+?([\d.]*,|\d*\.?)\d{0,2}\z"), cents)


def parse_date(text: ColumnOrName, *formats: str) -> Column:
    """Parse a valid date that exactly matches one of the formats. Supported tokens are `yyyy`, `MM` and `dd`."""
    value = to_column(text)
    return F.coalesce(
        *[
            F.when(value.rlike(_date_format_to_regex(fmt)), F.try_to_date(value, fmt))
            for fmt in formats
        ]
    )


def _date_format_to_regex(fmt: str) -> str:
    return (
        "^"
        + re.sub(
            "yyyy|MM|dd",
            lambda match: _YEAR_PATTERN if match[0] == "yyyy" else r"\d\d",
            fmt,
        )
        + r"\z"
    )


def read_year(text: ColumnOrName) -> Column:
    value = to_column(text)
    return F.when(value.rlike(rf"^{_YEAR_PATTERN}\z"), value.try_cast("int"))


def read_quarter(text: Column) -> Column:
    """Parse a year followed by a quarter number (01 to 04) into the first day of that quarter."""
    year = read_year(F.regexp_extract(text, r"^(\d{4})0[1-4]\z", 1))
    quarter = F.regexp_extract(text, r"0([1-4])\z", 1).try_cast("int")
    return F.make_date(year, quarter * 3 - 2, F.lit(1))


def read_instant(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset."""
    value = to_column(text)
    with_offset = F.when(
        value.rlike(rf"{_LOCAL_TIMESTAMP_PATTERN}{_UTC_OFFSET_PATTERN}\z"), value
    ).when(value.rlike(rf"{_LOCAL_TIMESTAMP_PATTERN}\z"), F.concat(value, F.lit("Z")))
    return with_offset.try_cast("timestamp")
