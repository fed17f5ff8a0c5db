"""Tests for each feed's validation rules, using synthetic responses that violate one rule at a time."""

import json
from datetime import date
from decimal import Decimal

import pytest

from priceflow.functions.dates import shift_month
from priceflow.sources.feeds import decode_feed
from priceflow.sources.inputs import SCHEMAS
from priceflow.sources.ocean import SEASONS
from priceflow.sources.wages import MONTH_NAMES
from priceflow.sources.weather import GRID_ARRAYS
from tests.building import (
    utc_timestamp,
    month,
    make_price_cells,
    make_price_response,
    make_response,
)
from tests.comparing import collect_records


@pytest.fixture
def validate(inputs, frame):
    """Provide a helper that asserts each response's rejection reason and returns the first response's records."""

    def run_cases(cases):
        responses = [response for _, response in cases]
        decoded_df = decode_feed(
            inputs, responses[0]["feed"], frame(SCHEMAS["source_responses"], responses)
        )
        decoded_rows = sorted(
            collect_records(decoded_df), key=lambda row: row["response_id"]
        )
        assert [row["reason"] for row in decoded_rows] == [
            reason for reason, _ in cases
        ]
        return decoded_rows[0]["records"]

    return run_cases


def test_price_index(validate):
    cells = make_price_cells("202610", "-0.67")
    long_series = [
        {**cells[0], "D2C": str(variable)}
        for variable in (63, 69, 2263, 2264, 2265, 2266)
    ]
    for cell in long_series:
        del cell["D4C"]

    def override_first_cell(**overrides):
        return make_price_response([cells[0] | overrides, *cells[1:]])

    records = validate(
        [
            (None, override_first_cell(V="-", MC="")),
            (None, make_price_response(long_series, subject="1737")),
            (
                None,
                make_price_response(
                    make_price_cells("202610", categories=range(19)), expected_count=20
                ),
            ),
            (
                "wrong_shape",
                make_price_response(
                    make_price_cells("202610", categories=range(18)), expected_count=20
                ),
            ),
            ("wrong_shape", make_price_response(cells[1:])),
            ("wrong_shape", make_price_response(cells + cells[:1])),
            ("wrong_shape", make_price_response(cells, asked_keys=["1", "2"])),
            ("wrong_month", override_first_cell(D3C="202609")),
            ("unpublished", make_price_response([])),
            *[
                ("malformed", override_first_cell(V=value))
                for value in (0.5, None, "", "0,5", "1" * 16)
            ],
            ("malformed", override_first_cell(D5C=None)),
            ("malformed", override_first_cell(D3C="202613")),
            ("malformed", override_first_cell(MC="%")),
            ("malformed", make_price_response([None, *cells])),
            ("malformed", make_price_response(cells, subject="1737")),
            ("malformed", make_price_response(cells, subject="42")),
            ("malformed", make_price_response([], expected_count=None)),
            ("malformed", make_price_response(json.dumps(cells)[:-1])),
        ]
    )
    values = [
        (row["obs_value"], row["raw_value"], row["unit_code"]) for row in records[:2]
    ]
    assert values == [(None, "-", None), (Decimal("-0.67"), "-0.67", 2)]


def test_basket(validate):
    def make_basket_response(*labels, expected_count=5):
        classification = {
            "id": 315,
            "categorias": [{"id": i, "nome": label} for i, label in enumerate(labels)],
        }
        body = {
            "periodicidade": {"inicio": 202001, "fim": 202609},
            "classificacoes": [{"id": 1, "categorias": 0}, classification],
        }
        return make_response("basket", "7060", body, expected_count=expected_count)

    labels = (" General ", "1.Food", "11 . At home ", "1101002.Rice no. 1", "123.Odd")
    records = validate(
        [
            (None, make_basket_response(*labels)),
            ("wrong_count", make_basket_response(*labels[1:])),
            ("malformed", make_basket_response(*labels[1:], None)),
        ]
    )
    assert [
        (
            row["category_code"],
            row["category_name"],
            row["parent_code"],
            row["category_level"],
        )
        for row in records
    ] == [
        ("7169", "General", None, "headline"),
        ("1", "Food", None, "group"),
        ("11", "At home", "1", "subgroup"),
        ("1101002", "Rice no. 1", "1101", "leaf"),
        ("123", "Odd", None, "headline"),
    ]


def test_quarterly_accounts(validate):
    def make_accounts_response(year, quarters, sectors=range(23), **overrides):
        cell = {"NC": "1", "MC": "1550", "V": "10", "D1C": "1", "D2C": "585"}
        body = [
            cell | {"D3C": f"{year}0{quarter}", "D4C": str(sector)} | overrides
            for quarter in quarters
            for sector in sectors
        ]
        return make_response("accounts", "1", body, asked_period=str(year))

    records = validate(
        [
            (None, make_accounts_response(2025, [2, 1])),
            (None, make_accounts_response(2024, [1, 2, 3, 4], V="...", MC="")),
            ("missing_quarter", make_accounts_response(2024, [1, 2, 3])),
            ("missing_quarter", make_accounts_response(2026, [2])),
            ("wrong_sectors", make_accounts_response(2026, [1], [0, *range(22)])),
            ("wrong_measure", make_accounts_response(2026, [1], MC="")),
            ("wrong_year", make_accounts_response(2026, [1], D3C="202501")),
            ("malformed", make_accounts_response(2026, [5])),
        ]
    )
    assert records[0]["quarter_start"] == month("2025-04")


def test_commodity_quotes(validate, deliver):
    def make_commodity_response(*values, symbol="OIL", days=(1, 2, 3), **overrides):
        data = [
            {"date": f"2026-01-0{day}", "value": value}
            for day, value in zip(days, values)
        ]
        return make_response(
            "commodity",
            symbol,
            {"name": "Oil", "interval": "daily", "unit": "usd", "data": data}
            | overrides,
        )

    deliver(commodity_catalog=[{"symbol": "OIL", "frequency": "daily", "min_rows": 2}])
    records = validate(
        [
            (None, make_commodity_response("-36.98", ".")),
            ("unknown_symbol", make_commodity_response("1", "2", symbol="GAS")),
            ("refused", make_commodity_response("1", "2", Note=None)),
            ("wrong_interval", make_commodity_response("1", "2", interval="monthly")),
            ("too_short", make_commodity_response("1")),
            ("repeated_date", make_commodity_response("1", "2", days=(1, 1))),
            ("no_price", make_commodity_response(".", ".")),
            *[
                ("malformed", make_commodity_response("1", value))
                for value in ("n/a", 2, None)
            ],
        ]
    )
    assert [(row["price"], row["is_observed"]) for row in records] == [
        (Decimal("-36.98"), True),
        (None, False),
    ]


def test_fx_bulletins(validate):
    quote = {
        "cotacaoCompra": 5.12345,
        "cotacaoVenda": 5.2,
        "dataHoraCotacao": "2026-01-02T22:30:00-03:00",
    }
    records = validate(
        [
            (None, make_response("fx", "HOME", {"value": [quote]})),
            (None, make_response("fx", "HOME", [quote])),
            ("empty", make_response("fx", "HOME", {"value": []})),
            (
                "implausible_quote",
                make_response("fx", "HOME", [quote, quote | {"cotacaoVenda": 5}]),
            ),
            (
                "implausible_date",
                make_response(
                    "fx", "HOME", [quote | {"dataHoraCotacao": "1993-01-02 10:00:00"}]
                ),
            ),
            (
                "malformed",
                make_response("fx", "HOME", [quote | {"cotacaoVenda": "5.2"}]),
            ),
            ("malformed", make_response("fx", "HOME", quote)),
        ]
    )
    time_fields = {
        "quoted_at": utc_timestamp("2026-01-03T01:30"),
        "quote_date": date(2026, 1, 3),
    }
    assert records == [
        time_fields
        | {
            "bulletin_type": "Desconhecido",
            "bid": Decimal("5.1235"),
            "ask": Decimal("5.2"),
        }
    ]


def test_policy_rates(validate):
    def make_rate_response(rate_date="02/01/2026 ", value="0.05"):
        return make_response(
            "policy_rate", "HOME", {"conteudo": [{"data": rate_date, "valor": value}]}
        )

    records = validate(
        [
            (None, make_rate_response()),
            ("implausible_rate", make_rate_response(value="0")),
            ("implausible_date", make_rate_response("02/01/1985")),
            ("malformed", make_rate_response(value="0,05")),
        ]
    )
    assert records[0]["rate_date"] == date(2026, 1, 2)


def test_country_indicators(validate):
    def make_entries(*years):
        return [
            {"indicator": {"id": "GDP"}, "date": str(year), "value": None, "unit": ""}
            for year in years
        ]

    int_year_entries = [
        entry | {"date": int(entry["date"])}
        for entry in make_entries(*range(1960, 2020))
    ]
    records = validate(
        [
            (
                None,
                make_response(
                    "country", "BRA", [{"page": 1}, make_entries(*range(1965, 2020))]
                ),
            ),
            (None, make_response("country", "BRA", make_entries(*range(1960, 2020)))),
            (
                "too_short",
                make_response("country", "BRA", make_entries(*range(1965, 2019))),
            ),
            (
                "late_start",
                make_response("country", "BRA", make_entries(*range(1966, 2025))),
            ),
            (
                "repeated_year",
                make_response("country", "BRA", make_entries(2000, *range(1960, 2020))),
            ),
            ("malformed", make_response("country", "BRA", [{"page": 1}, None])),
            ("malformed", make_response("country", "BRA", int_year_entries)),
            (
                "malformed",
                make_response("country", "BRA", [{"page": 1}, int_year_entries]),
            ),
        ]
    )
    assert (records[0]["ref_year"], records[0]["obs_value"], records[0]["unit"]) == (
        1965,
        None,
        None,
    )


def test_wage_pages(validate):
    headings = (
        "<TR><TD> {} </TD></TR>",
        "<tr class='subtitulo'><td width=1000>Ano {}</td></tr>",
    )

    def make_wage_response(
        month_offsets=range(387), living_wage="<i>R$&#160;7.565,86</i>"
    ):
        rows = ["<tr><td>Maio</td><td>1</td><td>2</td></tr>"]
        for ref_month in (
            shift_month(month("1994-07"), offset) for offset in month_offsets
        ):
            rows += [
                headings[ref_month.year % 2].format(ref_month.year),
                "<tr><td>Revised in 2011</td></tr>",
            ]
            rows.append(
                f"<tr><td>{MONTH_NAMES[ref_month.month - 1].upper()}</td><td>-</td><td>{living_wage}</td></tr>"
            )
        return make_response(
            "wage", "1", f"<table>{''.join(rows)}</table><table>{rows[0]}</table>"
        )

    records = validate(
        [
            (None, make_wage_response()),
            ("too_short", make_wage_response(range(386))),
            ("wrong_start", make_wage_response(range(1, 388))),
            ("broken_series", make_wage_response([0, 0, *range(2, 387)])),
            ("unreadable_amount", make_wage_response(living_wage="1,2,3")),
            ("malformed", make_response("wage", "1", "<html>Busy</html>")),
        ]
    )
    assert records[0] == {
        "ref_month": month("1994-07"),
        "nominal_wage": None,
        "living_wage": Decimal("7565.86"),
    }


def test_ocean_index(validate):
    lines = [
        f" {SEASONS[offset % 12]}\t{1950 + offset // 12} -0.5" for offset in range(900)
    ]

    def make_ocean_response(*data_lines, header="seas yr anom"):
        return make_response(
            "ocean", "MAIN", "\r\n".join(["", header, *data_lines, " "])
        )

    records = validate(
        [
            (None, make_ocean_response(*lines)),
            ("too_short", make_ocean_response(*lines[1:])),
            ("broken_series", make_ocean_response(*lines[1:], lines[0])),
            ("implausible_anomaly", make_ocean_response(*lines, "DJF 2025 4.01")),
            *[
                ("malformed", make_ocean_response(*lines, bad_line))
                for bad_line in ("djf 2025 1", "DJF 2025 1 x", "DJF 2025")
            ],
            ("malformed", make_ocean_response(*lines, header="YR SEAS ANOM")),
            ("malformed", make_response("ocean", "MAIN", "")),
        ]
    )
    assert records[11] == {
        "ref_month": month("1950-12"),
        "season": "NDJ",
        "anomaly": Decimal("-0.5"),
    }


def test_station_lists(validate):
    station = {
        "CD_ESTACAO": "",
        "estacao_id": " A1 ",
        "nome": "Hill",
        "estado": "ZA",
        "latitude": -10,
        "altitude_m": "n/d",
    }

    def make_station_list_response(*entries):
        return make_response("station_list", "net", entries, expected_count=1)

    records = validate(
        [
            (None, make_station_list_response(station, {"nome": "Unnamed"})),
            (
                "repeated_station",
                make_station_list_response(station, station | {"estacao_id": "A1"}),
            ),
            ("wrong_count", make_station_list_response()),
            (
                "implausible_position",
                make_station_list_response(station | {"longitude": "10"}),
            ),
            ("malformed", make_station_list_response(station, None)),
        ]
    )
    assert [
        (row["station_id"], row["latitude"], row["altitude_m"]) for row in records
    ] == [("A1", -10.0, None)]


def test_daily_readings(validate):
    reading = {
        "STATION_ID": "A1",
        "DATETIME": "2026-01-02T03:00",
        "TEM_MIN": "1.00",
        "MAX_TEMP": 1.01,
        "TEMP": 9999.9,
    }
    entries = [
        reading | {"CHUVA": "junk", "RAIN": 3, "HUMI": 0, "MIN_RH": "NaN"},
        {"STATION_ID": "A1", "DATE": "soon"},
    ]
    (row,) = validate(
        [
            (None, make_response("station_daily", "A1", entries)),
            ("malformed", make_response("station_daily", "A1", reading)),
        ]
    )
    assert (
        row["temp_mean"],
        row["rain_mm"],
        row["humidity_mean"],
        row["humidity_min"],
    ) == (1.01, None, 0.0, None)


def test_gridded_weather(validate):
    daily = {
        "time": ["2026-11-05", "2026-11-06"],
        **{name: [None, 1] for name in GRID_ARRAYS.values()},
    }

    def make_grid_response(body, *station_ids):
        return make_response("grid_weather", "grid", body, asked_keys=station_ids)

    records = validate(
        [
            (
                None,
                make_grid_response(
                    [{"daily": daily}, {"daily": daily, "latitude": -5}], "A", "B"
                ),
            ),
            (None, make_grid_response({"daily": daily}, "A")),
            ("wrong_count", make_grid_response({"daily": daily}, "A", "B")),
            ("malformed", make_grid_response([{"daily": daily}] * 2, "A", "A")),
            (
                "malformed",
                make_grid_response({"daily": daily | {"precipitation_sum": [1]}}, "A"),
            ),
            (
                "malformed",
                make_grid_response(
                    {"daily": daily | {"time": ["2026-11-05"] * 2}}, "A"
                ),
            ),
            ("malformed", make_grid_response({"error": True}, "A")),
        ]
    )
    assert [
        (row["station_id"], row["obs_date"].day, row["grid_latitude"])
        for row in records
    ] == [("A", 6, None), ("B", 6, -5)]
