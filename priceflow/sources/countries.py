"""Decoder for annual country indicator responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.functions.columns import (
    all_fields_non_null,
    has_duplicates,
    named_struct,
)
from priceflow.functions.documents import (
    is_json_array,
    is_json_string_field,
    parse_json_strict,
)
from priceflow.functions.parsing import read_year
from priceflow.functions.text import null_if_empty
from priceflow.sources.responses import MALFORMED, validate

MIN_OBSERVATIONS = 55
LATEST_FIRST_YEAR = 1965

_OBSERVATIONS_SCHEMA = """array<struct<
    indicator: struct<id: string>, date: string, value: double, country: struct<value: string>,
    unit: string, obs_status: string>>"""


def decode_country_indicators(responses: DataFrame) -> DataFrame:
    """Decode a country's indicators, with or without a leading pagination header.

    A response must contain the full history. Years without a value are kept with a null `obs_value`.
    """

    def parse_observation(entry: Column) -> Column:
        return named_struct(
            indicator=entry["indicator"]["id"],
            ref_year=read_year(entry["date"]),
            obs_value=entry["value"],
            country_name=entry["country"]["value"],
            unit=null_if_empty(entry["unit"]),
            obs_status=null_if_empty(entry["obs_status"]),
        )

    page_data = F.when(F.size("parts") == 2, F.get("parts", 1))
    observations_json = F.when(is_json_array(page_data), page_data).otherwise(
        F.col("body")
    )
    parsed_df = responses.withColumn(
        "parts", parse_json_strict("body", "array<string>")
    ).withColumn(
        "records",
        F.transform(
            parse_json_strict(observations_json, _OBSERVATIONS_SCHEMA),
            parse_observation,
        ),
    )
    rejection_rules = {
        MALFORMED: ~(
            all_fields_non_null("records", "indicator", "ref_year")
            & is_json_string_field(observations_json, "date")
        ),
        "too_short": F.size("records") < MIN_OBSERVATIONS,
        "late_start": F.array_min("records.ref_year") > LATEST_FIRST_YEAR,
        "repeated_year": has_duplicates("records", "indicator", "ref_year"),
    }
    return validate(parsed_df, rejection_rules, country_code=F.col("subject"))
