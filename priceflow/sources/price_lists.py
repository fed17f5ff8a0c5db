"""Parser for wholesalers' CSV price lists exported from spreadsheets.

Each file has its own delimiter and column order and is accepted or rejected as a whole. Spark's
CSV source does not support this, so files are read as strings and parsed with column expressions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceflow.functions.columns import (
    any_of,
    first_matching_key,
    alias_columns,
    named_struct,
)
from priceflow.functions.parsing import read_cents, parse_date
from priceflow.functions.text import null_if_empty, trim_whitespace

# Maps each field to its CSV header name.
HEADERS = {
    "product_name": "produto",
    "pack": "unidade",
    "price": "preco",
    "item_code": "codigo_subitem",
    "valid_from": "vigente_desde",
}
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")

PRICE_COLUMNS = (
    "file_id",
    "product_name",
    "valid_from",
    "line_no",
    "pack",
    "price_cents",
    "item_code",
)

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'


def read_price_lists(files_df: DataFrame) -> DataFrame:
    """Parse each data line into a typed row, with the file's first validation error, if any, in `fault`.

    Lines are numbered from 1 after the header. A file without data lines yields one row, so that it
    can be reported. `is_repeat` flags duplicates of an earlier product and date in the same file.
    """
    price_cents = read_cents("texts.price")
    valid_from = parse_date("texts.valid_from", *DATE_FORMATS)
    extra_fields = F.slice("fields", F.size("header") + 1, F.size("fields"))
    parse_error = first_matching_key(
        {
            "missing_column": ~F.array_size(
                F.array_except(F.lit(list(HEADERS.values())), "header")
            ).eqNullSafe(0),
            "no_lines": F.col("fields").isNull(),
            "extra_field": F.array_join(extra_fields, "") != "",
            "blank_value": any_of(F.col("texts")[name].isNull() for name in HEADERS),
            "bad_price": F.coalesce("price_cents", F.lit(0)) == 0,
            "bad_date": F.col("valid_from").isNull(),
        }
    )
    raw_values = {
        name: null_if_empty(
            F.get("fields", F.array_position("header", header).cast("int") - 1)
        )
        for name, header in HEADERS.items()
    }
    lines_df = (
        _split_lines(files_df)
        .withColumn("texts", named_struct(**raw_values))
        .select("*", "texts.product_name", "texts.pack", "texts.item_code")
        .withColumns({"price_cents": price_cents, "valid_from": valid_from})
        .select(*PRICE_COLUMNS, parse_error.alias("problem"))
    )

    # Each file was read as a single value, so its lines fit in one task. Both windows reuse the shuffle on file_id.
    price_attributes = F.struct("pack", "price_cents", "item_code")
    entry_window = Window.partitionBy("file_id", "product_name", "valid_from").orderBy(
        "line_no"
    )
    conflict_error = F.when(
        price_attributes != F.first(price_attributes).over(entry_window),
        "conflicting_lines",
    )
    line_error = F.when(F.col("reason").isNotNull(), F.struct("line_no", "reason"))
    validated_df = lines_df.repartition("file_id").select(
        *PRICE_COLUMNS,
        *alias_columns(
            {
                "reason": F.coalesce("problem", conflict_error),
                "is_repeat": F.row_number().over(entry_window) > 1,
            }
        ),
    )
    return validated_df.withColumn(
        "fault", F.min(line_error).over(Window.partitionBy("file_id"))
    ).drop("reason")


def get_accepted_prices(lines_df: DataFrame) -> DataFrame:
    """Return one row per product and date for each valid file."""
    return lines_df.filter("fault is null and not is_repeat").select(*PRICE_COLUMNS)


def rejected_files(lines_df: DataFrame) -> DataFrame:
    """Return each rejected file with its first invalid line number, if any, and the rejection reason."""
    return lines_df.filter("fault is not null and fault.line_no <=> line_no").select(
        "file_id", "fault.*"
    )


def _split_lines(files_df: DataFrame) -> DataFrame:
    text = F.regexp_replace("file_text", r"^[\ufeff\r\n]+", "")
    lines = F.array_remove(
        _branch_on_delimiter(
            lambda delimiter: _split_records(F.col("text"), delimiter)
        ),
        "",
    )
    header = _branch_on_delimiter(
        lambda delimiter: _fields(F.get("lines", 0), delimiter)
    )
    return (
        files_df.select("file_id", text.alias("text"))
        .withColumn("has_semicolon", F.col("text").rlike(r"^[^;\n]*;"))
        .withColumn("lines", lines)
        .withColumn("header", F.transform(header, lambda name: F.lower(name)))
        .select(
            "*",
            F.posexplode_outer(F.slice("lines", 2, F.size("lines"))).alias(
                "position", "line"
            ),
        )
        .select(
            "file_id",
            "header",
            (F.col("position") + 1).alias("line_no"),
            _branch_on_delimiter(
                lambda delimiter: _fields(F.col("line"), delimiter)
            ).alias("fields"),
        )
    )


def _branch_on_delimiter(split_fn: Callable[[str], Column]) -> Column:
    """Build one branch per delimiter, so that each regex is a constant and is compiled only once."""
    return F.when(F.col("has_semicolon"), split_fn(";")).otherwise(split_fn(","))


def _field_pattern(delimiter: str) -> str:
    """Return the regex for a CSV field. Delimiters and line breaks are literal within a leading quoted section."""
    return rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^{delimiter}\r\n]*+'


def _split_records(text: Column, delimiter: str) -> Column:
    field_pattern = _field_pattern(delimiter)
    return F.regexp_extract_all(
        text, F.lit(f"{field_pattern}(?:{delimiter}{field_pattern})*+"), 0
    )


def _fields(line: Column, delimiter: str) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(field, f'^"({_QUOTED_CONTENT_PATTERN})"?', "$1"),
            F.lit('""'),
            F.lit('"'),
        )
        return trim_whitespace(
            F.when(field.startswith('"'), unescaped).otherwise(field)
        )

    pattern = F.lit(f"{delimiter}({_field_pattern(delimiter)})")
    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(delimiter), line), pattern, 1), unquote
    )
