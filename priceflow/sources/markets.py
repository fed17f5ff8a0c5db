"""Decoders for market data responses: commodity quotes, exchange-rate bulletins and policy rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.functions.columns import (
    all_fields_non_null,
    all_of,
    evaluate_once,
    has_duplicates,
    named_struct,
)
from priceflow.functions.dates import utc_date
from priceflow.functions.documents import (
    is_json_string_field,
    parse_json_strict,
    parse_json_array,
)
from priceflow.functions.parsing import parse_date, read_instant
from priceflow.functions.rates import annualize_rate
from priceflow.functions.text import trim_whitespace
from priceflow.operators.sequences import keep_changes
from priceflow.operators.versions import get_latest_records
from priceflow.sources.responses import INGESTION_ORDER, MALFORMED, validate

# Fields in which the quote provider reports an error despite returning HTTP 200.
API_ERROR_FIELDS = ("Information", "Note", "Error Message")
MISSING_QUOTE_MARKER = "."
UNKNOWN_BULLETIN = "Desconhecido"

FX_YEARS = (1994, 2100)
POLICY_RATE_YEARS = (1986, 2100)
MAX_DAILY_RATE_PCT = 1

_SERIES_SCHEMA = "struct<name: string, `interval`: string, unit: string, data: array<struct<date: string, value: string>>>"
_BULLETIN_SCHEMA = "struct<cotacaoCompra: double, cotacaoVenda: double, dataHoraCotacao: string, tipoBoletim: string>"
_DAILY_RATE_SCHEMA = "struct<data: string, valor: string>"


def decode_commodity_quotes(responses: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Decode full price series and validate each against its symbol's catalog entry.

    Non-trading days are kept with `is_observed` set to false. Prices may be negative.
    """

    def parse_quote(entry: Column) -> Column:
        is_observed = entry["value"] != MISSING_QUOTE_MARKER
        return named_struct(
            quote_date=parse_date(entry["date"], "yyyy-MM-dd"),
            price=F.when(is_observed, entry["value"].try_cast("decimal(28,14)")),
            is_observed=is_observed,
        )

    is_well_formed = (
        all_of(
            F.col("series")[name].isNotNull() for name in ("name", "interval", "unit")
        )
        & all_fields_non_null("records", "quote_date")
        & F.forall(
            "records", lambda row: row["is_observed"] == row["price"].isNotNull()
        )
        & is_json_string_field("body", "value")
    )
    rejection_rules = {
        "unknown_symbol": F.col("frequency").isNull(),
        "refused": F.arrays_overlap(
            F.json_object_keys("body"), F.lit(list(API_ERROR_FIELDS))
        ).eqNullSafe(True),
        MALFORMED: ~is_well_formed,
        "wrong_interval": F.col("series")["interval"] != F.col("frequency"),
        "too_short": F.size("records") < F.col("min_rows"),
        "repeated_date": has_duplicates("records", "quote_date"),
        "no_price": ~F.array_contains("records.is_observed", True),
    }
    parsed_df = (
        responses.join(
            catalog_df.select(
                F.col("symbol").alias("subject"), "frequency", "min_rows"
            ),
            "subject",
            "left",
        )
        .withColumn("series", parse_json_strict("body", _SERIES_SCHEMA))
        .withColumn("records", F.transform("series.data", parse_quote))
    )
    shared_cols = {
        "symbol": F.col("subject"),
        "quote_unit": F.col("series.unit"),
        "body_hash": F.sha2("body", 256),
    }
    return validate(parsed_df, rejection_rules, **shared_cols)


def select_current_series(
    decoded_df: DataFrame, stored_df: DataFrame | None = None
) -> DataFrame:
    """Select the decoded commodity response that holds each symbol's current series.

    In ingestion order, each accepted response replaces the series unless its body is unchanged. If
    `stored_df` is given, symbols whose stored quotes are still current are omitted from the result.
    """
    columns = ["symbol", "body_hash", *INGESTION_ORDER]
    versions_df = decoded_df.filter("reason is null").select(
        *columns, F.lit(True).alias("is_new")
    )
    if stored_df is not None:
        versions_df = versions_df.unionByName(
            stored_df.select(*columns, F.lit(False).alias("is_new")).distinct()
        )
    order_by = [*INGESTION_ORDER, "is_new"]
    latest_df = get_latest_records(
        keep_changes(versions_df, ["symbol"], order_by, ["body_hash"]),
        ["symbol"],
        order_by,
    )
    return decoded_df.join(
        latest_df.filter("is_new").select("response_id"), "response_id", "left_semi"
    )


def decode_fx_bulletins(responses: DataFrame) -> DataFrame:
    """Decode intraday exchange-rate bulletins; every one must have 0 < bid <= ask."""

    def parse_bulletin(entry: Column) -> Column:
        return evaluate_once(
            read_instant(entry["dataHoraCotacao"]),
            lambda quoted_at: named_struct(
                quoted_at=quoted_at,
                quote_date=utc_date(quoted_at),
                bulletin_type=F.coalesce(entry["tipoBoletim"], F.lit(UNKNOWN_BULLETIN)),
                bid=entry["cotacaoCompra"].try_cast("decimal(10,4)"),
                ask=entry["cotacaoVenda"].try_cast("decimal(10,4)"),
            ),
        )

    rejection_rules = {
        MALFORMED: ~all_fields_non_null("records", "quoted_at", "bid", "ask"),
        "empty": F.size("records") == 0,
        "implausible_quote": F.exists(
            "records", lambda row: (row["bid"] <= 0) | (row["bid"] > row["ask"])
        ),
        "implausible_date": _is_outside_year_range("records.quote_date", *FX_YEARS),
    }
    parsed_df = responses.withColumn(
        "records",
        F.transform(
            parse_json_array("body", _BULLETIN_SCHEMA, "value"), parse_bulletin
        ),
    )
    return validate(parsed_df, rejection_rules, market=F.col("subject"))


def decode_daily_rates(responses: DataFrame) -> DataFrame:
    """Decode daily policy rates and compute the compounded annual rate for each."""

    def parse_rate(entry: Column) -> Column:
        daily_pct = entry["valor"].try_cast("decimal(10,6)")
        rate_date = parse_date(trim_whitespace(entry["data"]), "dd/MM/yyyy")
        return named_struct(
            rate_date=rate_date,
            daily_pct=daily_pct,
            annual_pct=annualize_rate(daily_pct),
        )

    rejection_rules = {
        MALFORMED: ~(
            all_fields_non_null("records", "rate_date", "daily_pct")
            & is_json_string_field("body", "valor")
        ),
        "empty": F.size("records") == 0,
        "implausible_rate": F.exists(
            "records.daily_pct", lambda pct: (pct <= 0) | (pct > MAX_DAILY_RATE_PCT)
        ),
        "implausible_date": _is_outside_year_range(
            "records.rate_date", *POLICY_RATE_YEARS
        ),
    }
    parsed_df = responses.withColumn(
        "records",
        F.transform(
            parse_json_array("body", _DAILY_RATE_SCHEMA, "conteudo"), parse_rate
        ),
    )
    return validate(parsed_df, rejection_rules, market=F.col("subject"))


def _is_outside_year_range(dates_col: str, min_year: int, max_year: int) -> Column:
    return (F.year(F.array_min(dates_col)) < min_year) | (
        F.year(F.array_max(dates_col)) > max_year
    )
