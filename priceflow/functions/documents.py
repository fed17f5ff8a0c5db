"""Strict JSON parsing and canonical JSON serialization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from priceflow.functions.columns import (
    ColumnOrName,
    evaluate_once,
    to_column,
    named_struct,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_ARRAY_START_PATTERN = r"^\s*\["


def parse_json_strict(text: ColumnOrName, schema: str) -> Column:
    """Parse a JSON document, returning null if any part is malformed or does not match the schema's types.

    By default, `from_json` ignores trailing text, accepts an object as a single-element array and returns
    partial results. Wrapping the document in an envelope makes these cases detectable. The envelope is parsed
    as a map whose last key is the hash of the input, so input that closes it early changes the map's keys.
    """
    text_hash = F.xxhash64(text).cast("string")
    envelope = F.concat(
        F.lit('{"envelope":{"documents":['),
        text,
        F.lit('],"'),
        text_hash,
        F.lit('":[]}}'),
    )
    parsed = F.from_json(
        envelope,
        f"envelope map<string, array<{schema}>>, fault string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(result: Column) -> Column:
        payload = result["parsed"]["envelope"]
        error = result["parsed"]["fault"]
        keys_match = F.map_keys(payload) == F.array(F.lit("documents"), result["seal"])
        return F.when(
            keys_match & error.isNull() & (F.size(payload["documents"]) == 1),
            F.get(payload["documents"], 0),
        )

    return evaluate_once(named_struct(parsed=parsed, seal=text_hash), unwrap)


def is_json_array(text: ColumnOrName) -> Column:
    return to_column(text).rlike(_ARRAY_START_PATTERN)


def parse_json_array(text: ColumnOrName, element_type: str, field: str) -> Column:
    """Parse a JSON array that is either at the top level or nested under `field` in an object."""
    nested_array = parse_json_strict(text, f"struct<{field}: array<{element_type}>>")[
        field
    ]
    return F.when(
        is_json_array(text), parse_json_strict(text, f"array<{element_type}>")
    ).otherwise(nested_array)


def infer_json_schema(text: ColumnOrName) -> Column:
    """Infer the schema of a JSON document, such as `ARRAY<OBJECT<a: STRING>>`."""
    return F.schema_of_variant(F.try_parse_json(text))


def is_json_string_field(text: ColumnOrName, field: str) -> Column:
    """Check whether a field is a JSON string wherever present. `parse_json_strict` accepts any value as a string."""
    return evaluate_once(
        infer_json_schema(text),
        lambda schema: schema.rlike(f"[< ]{field}: STRING")
        | ~schema.rlike(f"[< ]{field}: "),
    )


def canonical_json(map_col: ColumnOrName) -> Column:
    """Serialize a map as compact JSON, sorting keys by code point and preserving nulls."""
    return F.to_json(F.map_from_entries(F.sort_array(F.map_entries(map_col))))
