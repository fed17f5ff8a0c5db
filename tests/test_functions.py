import hmac
import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from priceflow.functions import dates, documents, parsing, rates, text
from priceflow.functions.distributions import gamma_cdf
from priceflow.functions.privacy import pseudonymize
from tests.building import utc_timestamp
from tests.comparing import get_physical_plan, collect_records


@pytest.fixture
def check(frame):
    """Return a helper that asserts a column expression maps each input to its expected output."""

    def assert_results(expression, cases, input_type="string"):
        df = frame(f"value {input_type}", [(value,) for value in cases])
        actual = collect_records(
            df.select("value", expression(F.col("value")).alias("result"))
        )
        assert {row["value"]: row["result"] for row in actual} == cases

    return assert_results


def test_money_parsing_accepts_both_locales_and_rejects_ambiguous_values(check):
    valid = {
        "R$ 1.234,56": 123456,
        "12,5": 1250,
        "7.95": 795,
        "10": 1000,
        ",5": 50,
        "R$\u00a00,00": 0,
    }
    invalid = [
        "7,950",
        "1.250",
        "-1,00",
        "1,2,3",
        "1,2.3",
        "",
        ",",
        "1e3",
        "9" * 20,
        None,
    ]
    check(parsing.read_cents, valid | dict.fromkeys(invalid))


def test_date_parsing_requires_valid_date_and_matching_format(check):
    valid = {"2024-02-29": date(2024, 2, 29), "01/11/2026": date(2026, 11, 1)}
    invalid = [
        "31/02/2026",
        "2026-1-5",
        "2026-11-01 10:00",
        "0000-01-01",
        "2026-11-01\n",
        "",
        None,
    ]
    check(
        lambda value: parsing.parse_date(value, "yyyy-MM-dd", "dd/MM/yyyy"),
        valid | dict.fromkeys(invalid),
    )


def test_quarter_parsing_returns_start_date(check):
    check(
        parsing.read_quarter,
        {
            "202601": date(2026, 1, 1),
            "202604": date(2026, 10, 1),
            "202605": None,
            "1": None,
        },
    )


def test_timestamps_without_offset_default_to_utc(check):
    noon = utc_timestamp("2026-01-02T12:00")
    valid = [
        "2026-01-02 12:00:00",
        "2026-01-02T09:00:00-03",
        "2026-01-02T17:30:00+05:30",
        "2026-01-02 09:00:00.0-0300",
    ]
    check(
        parsing.read_instant,
        dict.fromkeys(valid, noon)
        | dict.fromkeys(["2026-01-02", "2026-01-02 25:00:00", "now"]),
    )


def test_measurement_parsing_keeps_zero_and_rejects_invalid_values(check):
    valid = {"0": 0.0, ",8": 0.8, " 12,5 ": 12.5, "200": 200.0}
    invalid = ["200,1", "-9999", "", "NaN", "1d", "0x1p3", "1,2,3"]
    check(
        lambda value: parsing.parse_measurement(value, 0, 200),
        valid | dict.fromkeys(invalid),
    )


def test_strict_json_parsing_returns_no_partial_results(check):
    valid = {'[{"a": 1, "b": "x"}]': [{"a": 1.0}], " [ ] ": []}
    invalid = [
        '[{"a": 1}] x',
        '[{"a": 1}',
        '{"a": 1}',
        "[{'a': 1}]",
        '[{"a": 1}, {"a": "1"}]',
        "[],[]",
        "[]]}",
        "",
    ]
    check(
        lambda value: documents.parse_json_strict(value, "array<struct<a: double>>"),
        valid | dict.fromkeys(invalid),
    )


def test_strict_json_parsing_rejects_unmatched_closing_brackets(check):
    # Synthetic malformed inputs: each has trailing content after a complete document.
    malformed = [
        '[1]],"x":[1',
        '[1]],"documents":[[2]',
        '[1]]},"x":{"y":[1',
        '[1]],"x":[]}} rest',
    ]
    check(
        lambda value: documents.parse_json_strict(value, "array<int>"),
        {"[1]": [1], **dict.fromkeys(malformed)},
    )


def test_html_text_fully_decodes_numeric_entities(check):
    decoded = {
        "&#8211;": "\u2013",
        "R$&#8239;1.070,00": "R$\u202f1.070,00",
        "&#8195;Maio": "Maio",
        "&#x1F33E;": "🌾",
    }
    check(
        text.html_text,
        decoded
        | dict.fromkeys(["&#55296;", "&#1114112;", "&#99999999999;", "&#0;"], "\ufffd"),
    )


def test_html_text_strips_tags_and_decodes_entities(check):
    variants = [
        " <b>Mar&ccedil;o</b>&nbsp;",
        "Mar&#231;o",
        "Mar&#xE7;o",
        "<a\nhref='x'>Março</a>",
    ]
    check(
        text.html_text,
        dict.fromkeys(variants, "Março")
        | {"a &amp; b &unknown; &": "a & b &unknown; &"},
    )


def test_folding_normalizes_case_accents_and_unicode_form(check):
    check(text.fold_label, {" Precipitação   total ": "PRECIPITACAO TOTAL"})
    check(
        text.fold_text, {"PÃO": "pao", "Pa\u0303o": "pao", "Ψάρι": "ψαρι", None: None}
    )


def test_local_month_starts_at_local_midnight(check):
    months = {
        utc_timestamp("2025-07-01T02:59:59"): date(2025, 6, 1),
        utc_timestamp("2025-07-01T03:00"): date(2025, 7, 1),
    }
    check(
        lambda value: dates.local_month(value, "America/Sao_Paulo"), months, "timestamp"
    )
    check(
        dates.utc_date,
        {utc_timestamp("1969-12-31T23:59:59.5"): date(1969, 12, 31)},
        "timestamp",
    )


def test_rates_return_null_on_division_by_zero(check):
    check(
        lambda value: rates.percent_change(F.lit(3), value),
        {2.0: 50.0, 0.0: None, None: None},
        "double",
    )
    check(
        lambda value: rates.real_rate(F.lit(50), value),
        {50.0: 0.0, -100.0: None},
        "double",
    )
    check(
        rates.annualize_rate, {0.05: pytest.approx(100 * (1.0005**252 - 1))}, "double"
    )


def test_pseudonymize_uses_hmac_without_exposing_secret_in_plan(check, frame):
    # Dummy key, longer than one SHA-256 block.
    secret = "a-long-test-key-" * 5
    check(
        lambda value: pseudonymize(value, secret),
        {"é1": hmac.digest(secret.encode(), "é1".encode(), "sha256").hex(), None: None},
    )
    hashed_df = frame("value string", [("1",)]).select(
        pseudonymize(F.col("value"), secret)
    )
    assert "a-long-test-key" not in get_physical_plan(hashed_df)
    with pytest.raises(ValueError, match="empty"):
        pseudonymize(F.col("value"), "")


def test_gamma_cdf_matches_closed_forms():
    x = np.array([1e-9, 0.3, 2.0, 9.0, 60.0, 1e7])
    assert gamma_cdf(x, np.full(6, 1.0)) == pytest.approx(1 - np.exp(-x), abs=1e-12)
    assert gamma_cdf(x, np.full(6, 0.5)) == pytest.approx(
        [math.erf(math.sqrt(value)) for value in x], abs=1e-12
    )
    assert gamma_cdf(x, np.full(6, 3.0)) == pytest.approx(
        1 - np.exp(-x) * (1 + x + x * x / 2), abs=1e-12
    )


def test_gamma_cdf_is_continuous_at_approximation_threshold():
    shape = np.array([1e6 - 1e-3, 1e6])
    below, above = gamma_cdf(shape + 1500, shape)
    assert below == pytest.approx(above, abs=1e-7)
