"""Decoders for statistics office responses: price indices, basket categories and quarterly accounts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.codes import (
    HEADLINE,
    LONG_SERIES_SOURCE,
    MISSING_MARKERS,
    SOURCE_VARIABLES,
)
from priceflow.functions.columns import (
    all_fields_non_null,
    count_distinct_structs,
    first_matching_key,
    has_duplicates,
    named_struct,
)
from priceflow.functions.documents import infer_json_schema, parse_json_strict
from priceflow.functions.parsing import parse_date, read_quarter, read_year
from priceflow.functions.rates import is_within_tolerance
from priceflow.functions.text import null_if_empty, trim_whitespace
from priceflow.sources.responses import MALFORMED, validate

UNPUBLISHED = "unpublished"
CATEGORY_TOLERANCE_PCT = 5

# Fields of a response cell: region, variable, period, category, unit, territory level and value.
CELL_FIELDS = ("D1C", "D2C", "D3C", "D4C", "MC", "NC", "V")

BASKET_CLASSIFICATION = 315
# Maps category code length to (hierarchy level, parent code length).
BASKET_LEVELS = {1: ("group", None), 2: ("subgroup", 1), 4: ("item", 2), 7: ("leaf", 4)}

GDP_VARIABLE = 585
GDP_UNIT = 1550
GDP_SECTOR_COUNT = 23

_CELLS_SCHEMA = f"array<struct<{', '.join(f'{name}: string' for name in CELL_FIELDS)}>>"
_BASKET_SCHEMA = """struct<
    periodicidade: struct<inicio: string, fim: string>,
    classificacoes: array<struct<id: bigint, categorias: string>>>"""


def decode_price_observations(
    responses: DataFrame, check_request: bool = True
) -> DataFrame:
    """Decode price-index responses and validate that each contains a complete month.

    A complete month has exactly the source's variables and one record per region, variable and category.
    With `check_request`, the region count must also match the request and the category count must be
    within tolerance. An empty response is marked `unpublished`, as the month has not been released yet.
    """
    source_id = F.col("subject").try_cast("int")
    requested_month = parse_date("asked_period", "yyyyMM")
    records = F.col("records")
    typed_records = F.transform(
        "cells",
        lambda cell: named_struct(
            ref_month=parse_date(cell["D3C"], "yyyyMM"),
            territory_level=cell["NC"].try_cast("int"),
            region_id=cell["D1C"].try_cast("bigint"),
            variable_id=cell["D2C"].try_cast("int"),
            category_id=cell["D4C"].try_cast("bigint"),
            unit_code=null_if_empty(cell["MC"]).try_cast("int"),
            obs_value=_parse_cell_value(cell, "decimal(28,13)"),
            raw_value=cell["V"],
        ),
    )

    # The long headline series has no categories.
    schema_check = F.when(
        source_id == LONG_SERIES_SOURCE,
        _has_only_string_fields([f for f in CELL_FIELDS if f != "D4C"]),
    )
    is_well_formed = (
        source_id.isin(*SOURCE_VARIABLES)
        & requested_month.isNotNull()
        & all_fields_non_null(
            records, "ref_month", "territory_level", "region_id", "variable_id"
        )
        & _are_values_parseable("obs_value")
        & schema_check.otherwise(
            all_fields_non_null(records, "category_id")
            & _has_only_string_fields(CELL_FIELDS)
        )
    )

    region_count = count_distinct_structs(records, "region_id")
    category_count = count_distinct_structs(records, "category_id")
    variables = F.sort_array(F.array_distinct(records["variable_id"]))
    expected_variables = F.coalesce(
        *[
            F.when(source_id == key, F.lit(list(ids)))
            for key, ids in SOURCE_VARIABLES.items()
        ]
    )
    is_complete = (
        (variables == expected_variables)
        & (
            F.size(records)
            == region_count.cast("bigint") * F.size(variables) * category_count
        )
        & ~has_duplicates(records, "region_id", "variable_id", "category_id")
    )
    if check_request:
        is_well_formed &= (
            F.col("asked_keys").isNotNull() & F.col("expected_count").isNotNull()
        )
        is_complete &= region_count == F.size("asked_keys")
        is_complete &= is_within_tolerance(
            category_count, "expected_count", CATEGORY_TOLERANCE_PCT
        )

    rejection_rules = {
        MALFORMED: ~is_well_formed,
        UNPUBLISHED: F.size(records) == 0,
        "wrong_month": F.array_distinct(records["ref_month"])
        != F.array(requested_month),
        "wrong_shape": ~is_complete,
    }
    return validate(
        _parse_cells(responses).withColumn("records", typed_records),
        rejection_rules,
        source_id=source_id,
    )


def get_price_validation_results(decoded_df: DataFrame) -> DataFrame:
    """Return the validation result and record count (null if malformed) of each price-index response."""
    verdict = F.coalesce("reason", F.lit("accepted"))
    record_count = F.when(verdict != MALFORMED, F.size("records").cast("bigint"))
    return decoded_df.select(
        "response_id", verdict.alias("verdict"), record_count.alias("record_count")
    )


def decode_quarterly_accounts(responses: DataFrame, current_year: int) -> DataFrame:
    """Decode a region's GDP by sector for one year.

    Quarters must be consecutive from Q1, and each must include all sectors. Trailing quarters may
    be missing only for the current and previous year.
    """
    region_id = F.col("subject").try_cast("bigint")
    year = read_year("asked_period")
    records = F.col("records")
    typed_records = F.transform(
        "cells",
        lambda cell: named_struct(
            quarter_start=read_quarter(cell["D3C"]),
            sector_code=cell["D4C"],
            raw_value=cell["V"],
            amount=_parse_cell_value(cell, "decimal(20,4)"),
        ),
    )

    def has_numeric_codes(cell: Column) -> Column:
        codes = F.array(
            *[cell[name].try_cast("bigint") for name in ("NC", "D1C", "D2C", "D4C")]
        )
        return F.forall(codes, lambda code: code.isNotNull())

    def is_gdp(cell: Column) -> Column:
        has_valid_unit = cell["V"].isin(*MISSING_MARKERS) | (
            cell["MC"].try_cast("int") == GDP_UNIT
        )
        return has_valid_unit & (cell["D2C"].try_cast("int") == GDP_VARIABLE)

    quarters = records["quarter_start"]
    last_quarter = F.quarter(F.array_max(quarters))
    has_all_sectors = F.forall(
        F.array_distinct(quarters),
        lambda quarter: F.size(quarters) - F.size(F.array_remove(quarters, quarter))
        == GDP_SECTOR_COUNT,
    )
    is_well_formed = (
        region_id.isNotNull()
        & year.isNotNull()
        & all_fields_non_null(records, "quarter_start")
        & F.forall("cells", has_numeric_codes)
        & _are_values_parseable("amount")
        & _has_only_string_fields(CELL_FIELDS)
    )
    rejection_rules = {
        MALFORMED: ~is_well_formed,
        UNPUBLISHED: F.size(records) == 0,
        "wrong_year": (F.year(F.array_min(quarters)) != year)
        | (F.year(F.array_max(quarters)) != year),
        "wrong_measure": ~F.forall("cells", is_gdp),
        "wrong_sectors": ~has_all_sectors
        | has_duplicates(records, "quarter_start", "sector_code"),
        "missing_quarter": (
            count_distinct_structs(records, "quarter_start") < last_quarter
        )
        | ((year < current_year - 1) & (last_quarter < 4)),
    }
    return validate(
        _parse_cells(responses).withColumn("records", typed_records),
        rejection_rules,
        region_id=region_id,
    )


def _parse_cells(responses: DataFrame) -> DataFrame:
    return responses.withColumn("cells", parse_json_strict("body", _CELLS_SCHEMA))


def _parse_cell_value(cell: Column, numeric_type: str) -> Column:
    return F.when(~cell["V"].isin(*MISSING_MARKERS), cell["V"].try_cast(numeric_type))


def _has_only_string_fields(fields: Sequence[str]) -> Column:
    """Check that the inferred cell schema has exactly these fields, all strings. Empty responses pass."""
    expected_schema = (
        f"ARRAY<OBJECT<{', '.join(f'{name}: STRING' for name in sorted(fields))}>>"
    )
    return (F.size("cells") == 0) | (infer_json_schema("body") == expected_schema)


def _are_values_parseable(value_field: str) -> Column:
    """Check that every value is numeric or a missing-value marker, and every unit code is an integer or empty."""
    has_valid_values = F.forall(
        "records",
        lambda row: row[value_field].isNotNull()
        | row["raw_value"].isin(*MISSING_MARKERS),
    )
    has_valid_units = F.forall(
        F.array_distinct("cells.MC"),
        lambda unit: (unit == "") | unit.try_cast("int").isNotNull(),
    )
    return has_valid_values & has_valid_units


def decode_category_tree(responses: DataFrame) -> DataFrame:
    """Decode a source's basket categories and its first and last published months.

    Labels have the format `code.name`. The code's length determines the hierarchy level, and its prefix
    identifies the parent. A label without a code is the headline index.
    """
    source_id = F.col("subject").try_cast("int")
    basket_classifications = F.filter(
        "basket.classificacoes", lambda entry: entry["id"] == BASKET_CLASSIFICATION
    )
    raw_categories = F.flatten(
        F.transform(
            basket_classifications,
            lambda entry: parse_json_strict(
                entry["categorias"], "array<struct<id: bigint, nome: string>>"
            ),
        )
    )
    first_month = parse_date("basket.periodicidade.inicio", "yyyyMM")
    last_month = parse_date("basket.periodicidade.fim", "yyyyMM")
    is_well_formed = (
        source_id.isNotNull()
        & first_month.isNotNull()
        & last_month.isNotNull()
        & all_fields_non_null("records", "category_id", "category_name")
    )
    rejection_rules = {
        MALFORMED: ~is_well_formed,
        "wrong_count": ~is_within_tolerance(
            F.size("records"), "expected_count", CATEGORY_TOLERANCE_PCT
        ),
    }
    parsed_df = responses.withColumn(
        "basket", parse_json_strict("body", _BASKET_SCHEMA)
    )
    typed_df = parsed_df.withColumn(
        "records", F.transform(raw_categories, _parse_category)
    )
    return validate(
        typed_df,
        rejection_rules,
        source_id=source_id,
        first_month=first_month,
        last_month=last_month,
    )


def _parse_category(entry: Column, position: Column) -> Column:
    parts = F.split(entry["nome"], r"\.", 2)
    code = F.when(F.size(parts) == 2, trim_whitespace(F.get(parts, 0))).otherwise(
        HEADLINE
    )
    code_len = F.when(code != HEADLINE, F.length(code))
    parent_codes = [
        F.when(code_len == level_len, F.substring(code, 1, parent_len))
        for level_len, (_, parent_len) in BASKET_LEVELS.items()
        if parent_len
    ]
    return named_struct(
        category_id=entry["id"],
        category_code=code,
        category_name=trim_whitespace(F.element_at(parts, -1)),
        parent_code=F.coalesce(*parent_codes),
        category_level=first_matching_key(
            {
                level: code_len == level_len
                for level_len, (level, _) in BASKET_LEVELS.items()
            }
        ).otherwise("headline"),
        position=position,
    )
