"""Whitespace trimming, case and accent normalization, and HTML text extraction."""

import json
import sys
import unicodedata
from html.entities import name2codepoint

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from priceflow.functions.columns import ColumnOrName, evaluate_once, to_column

# All Unicode whitespace characters; the ideographic space (U+3000) has the highest code point.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_COMBINING_MARKS = "[\u0300-\u036f]"
_LATIN_1_SIZE = 256
_UNACCENTED_UPPERCASE = {
    letter: base.upper()
    for letter in map(chr, range(_LATIN_1_SIZE))
    if (base := unicodedata.normalize("NFD", letter)[0]).isascii() and base.isalpha()
}
_HTML_ENTITIES_JSON = json.dumps(
    {f"&{name};": chr(code) for name, code in name2codepoint.items()}
)


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(_WHITESPACE))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    value = to_column(text)
    return F.when(value != "", value)


def fold_label(text: ColumnOrName) -> Column:
    """Normalize a Latin-1 label: uppercase it, strip accents, and trim and collapse whitespace."""
    folded = F.translate(
        trim_whitespace(text),
        "".join(_UNACCENTED_UPPERCASE),
        "".join(_UNACCENTED_UPPERCASE.values()),
    )
    return F.regexp_replace(folded, r"(?U)\s+", " ")


@F.pandas_udf(StringType())
def fold_text(texts: pd.Series) -> pd.Series:
    """Lowercase text and strip accents. Uses a UDF because Spark has no built-in Unicode decomposition."""
    return (
        texts.str.normalize("NFD")
        .str.replace(_COMBINING_MARKS, "", regex=True)
        .str.lower()
    )


def html_text(fragment: Column) -> Column:
    """Extract text from an HTML fragment: strip tags, decode named and numeric entities, and trim whitespace."""

    def decode_entities(text: Column) -> Column:
        tokens = F.regexp_extract_all(text, F.lit(r"&#?\w+;|[^&]+|&"), 0)
        decoded = F.array_join(F.transform(tokens, _decode_entity), "")
        return F.when(text.contains("&"), decoded).otherwise(text)

    return trim_whitespace(
        evaluate_once(F.regexp_replace(fragment, "<[^>]*>", ""), decode_entities)
    )


def _decode_entity(piece: Column) -> Column:
    """Decode an HTML entity. Invalid code points become the replacement character (U+FFFD)."""
    code = F.coalesce(
        F.regexp_extract(piece, r"^&#(\d+);", 1).try_cast("int"),
        F.conv(
            F.regexp_extract(piece, r"^&#[xX]0*(\p{XDigit}{1,6});", 1), 16, 10
        ).try_cast("int"),
    )
    is_valid = code.between(1, sys.maxunicode) & ~code.between(0xD800, 0xDFFF)
    numeric_char = F.when(
        is_valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
    ).otherwise("\ufffd")
    named_char = F.try_element_at(
        F.from_json(F.lit(_HTML_ENTITIES_JSON), "map<string, string>"), piece
    )
    return F.when(piece.rlike(r"^&#(\d+|[xX]\p{XDigit}+);"), numeric_char).otherwise(
        F.coalesce(named_char, piece)
    )
