"""Decoder for HTML pages listing a region's monthly minimum wage and living wage."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.functions.columns import evaluate_once, has_duplicates, named_struct
from priceflow.functions.dates import month_count
from priceflow.functions.parsing import read_year
from priceflow.functions.text import html_text
from priceflow.sources.responses import MALFORMED, validate

# Portuguese month names, as used on the source pages.
MONTH_NAMES = "janeiro fevereiro março abril maio junho julho agosto setembro outubro novembro dezembro".split()
YEAR_ROW_CLASS = "subtitulo"

FIRST_MONTH = date(1994, 7, 1)
MIN_MONTHS = 387

_WAGE_TYPE = "decimal(12,2)"


def decode_wage_pages(responses: DataFrame) -> DataFrame:
    """Decode the first table of each page, where monthly rows are grouped under year header rows.

    Each page must contain the full monthly series from `FIRST_MONTH`, with no gaps or duplicates.
    """
    region_id = F.col("subject").try_cast("bigint")
    table_html = F.regexp_extract("body", r"(?is)<table\b[^>]*>(.*?)</table\s*>", 1)
    raw_rows = F.regexp_extract_all(
        table_html, F.lit(r"(?is)<tr\b[^>]*>.*?</tr\s*>"), 0
    )
    header_positions = F.transform(
        "rows", lambda row, position: F.when(row["year"].isNotNull(), position)
    )

    def extract_months(header_position: Column, year_index: Column) -> Column:
        end = F.coalesce(F.get("headings", year_index + 1), F.size("rows"))
        month_rows = F.filter(
            F.slice("rows", header_position + 2, end - header_position - 1),
            lambda row: row["month"] > 0,
        )
        year = F.get("rows", header_position)["year"]
        return F.transform(
            month_rows,
            lambda row: named_struct(
                ref_month=F.make_date(year, row["month"], F.lit(1)),
                amounts=row["amounts"],
            ),
        )

    def parse_wages(entry: Column) -> Column:
        nominal, living = (
            F.get(entry["amounts"], index).try_cast(_WAGE_TYPE) for index in (0, 1)
        )
        return named_struct(
            ref_month=entry["ref_month"], nominal_wage=nominal, living_wage=living
        )

    typed_df = (
        responses.withColumn("rows", F.transform(raw_rows, _parse_row))
        .withColumn("headings", F.array_compact(header_positions))
        .withColumn("entries", F.flatten(F.transform("headings", extract_months)))
        .withColumn("records", F.transform("entries", parse_wages))
    )
    first_month = F.array_min("entries.ref_month")
    last_month = F.array_max("entries.ref_month")
    rejection_rules = {
        MALFORMED: region_id.isNull() | (F.size("entries") == 0),
        "unreadable_amount": F.exists(
            F.flatten("entries.amounts"),
            lambda amount: (amount != "") & amount.try_cast(_WAGE_TYPE).isNull(),
        ),
        "too_short": F.size("entries") < MIN_MONTHS,
        "wrong_start": first_month != FIRST_MONTH,
        "broken_series": has_duplicates("entries", "ref_month")
        | (month_count(first_month, last_month) != F.size("entries")),
    }
    return validate(typed_df, rejection_rules, region_id=region_id)


def _parse_row(row: Column) -> Column:
    """Extract the year from a header row, or the month number and normalized wage strings from a data row."""

    def parse_cells(cells: Column) -> Column:
        has_year_class = row.rlike(f"(?i)^<tr[^>]*{YEAR_ROW_CLASS}")
        year = F.when(
            has_year_class, F.regexp_extract(html_text(row), r"(?<!\d)\d{4}(?!\d)", 0)
        ).when(F.size(cells) == 1, F.get(cells, 0))
        month = F.array_position(F.lit(MONTH_NAMES), F.lower(F.get(cells, 0))).cast(
            "int"
        )
        return named_struct(
            year=evaluate_once(year, read_year),
            month=F.when(~has_year_class & (F.size(cells) >= 3), month),
            amounts=F.transform(
                F.slice(cells, 2, 2),
                lambda cell: F.translate(
                    F.regexp_replace(cell, r"[^\d,]", ""), ",", "."
                ),
            ),
        )

    raw_cells = F.regexp_extract_all(row, F.lit(r"(?is)<td\b[^>]*>(.*?)</td\s*>"), 1)
    return evaluate_once(F.transform(raw_cells, html_text), parse_cells)
