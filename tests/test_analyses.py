"""Test the analyses and market fact tables against hand-computed results, covering gaps and division by zero."""

from datetime import date
from decimal import Decimal

from pytest import approx

from priceflow.forecast.panel import (
    join_exogenous_features,
    build_hub_features,
    build_ocean_features,
)
from priceflow.functions.dates import shift_month
from priceflow.plans import markets
from priceflow.plans.climate import ocean_phase_fact
from priceflow.quality.audits import find_spliced_gaps
from priceflow.reports import influences, sales
from tests.building import utc_timestamp, month

MONTHLY_SCHEMA = """index_name string, category_code string, region_id bigint, ref_month date, change_pct double,
    rate_12m_pct double"""
INTEREST_SCHEMA = "market string, ref_month date, month_pct double, end_annual_pct double, compound_12m_pct double"
QUOTES_SCHEMA = "symbol string, quote_date date, price decimal(28,14), quote_unit string, ingested_at timestamp"
BULLETINS_SCHEMA = """market string, quote_date date, quoted_at timestamp, bid decimal(10,4), ask decimal(10,4),
    ingested_at timestamp"""
HUBS_SCHEMA = "station_id string, ref_month date, is_closed boolean, spi double, temp_anomaly double"
OCEAN_SCHEMA = "ocean_zone string, ref_month date, anomaly decimal(5,2), ingested_at timestamp, response_id bigint"


def month_at_offset(offset):
    return shift_month(month("2025-01"), offset)


def series(category_code, region_id, changes, rate=None):
    return [
        ("broad", category_code, region_id, month_at_offset(offset), change, rate)
        for offset, change in changes.items()
    ]


def make_bulletin(day, ask, hour=12, market="HOME"):
    return (
        market,
        date.fromisoformat(day),
        utc_timestamp(f"{day} {hour}:00"),
        Decimal(ask),
        Decimal(ask),
        utc_timestamp("2026-01-01"),
    )


def collect_sorted_approx(df, *columns):
    """Sort by the given columns and collect them as tuples, wrapping floats in `pytest.approx`."""
    rows = df.orderBy(*columns).select(*columns).collect()
    return [
        tuple(approx(value) if isinstance(value, float) else value for value in row)
        for row in rows
    ]


def test_fx_pass_through_joins_on_calendar_month_and_requires_variance_in_both_series(
    frame,
):
    fx_changes = {0: 1.0, 1: 2.0, 2: 4.0, 3: None, 5: 3.0}
    fx = [
        ("HOME", month_at_offset(offset), change)
        for offset, change in fx_changes.items()
    ] + [("AWAY", month_at_offset(4), 9.0)]
    prices = series("1", 1, {1: 1.5, 2: 2.0, 3: 3.0, 6: 2.5}) + series(
        "2", 1, dict.fromkeys(range(4), 0.1)
    )
    result_df = influences.fx_pass_through(
        frame(MONTHLY_SCHEMA, prices),
        frame("market string, ref_month date, change_pct double", fx),
        max_lag=1,
    )
    assert collect_sorted_approx(
        result_df,
        "category_code",
        "lag_months",
        "pair_count",
        "correlation",
        "slope",
        "is_peak_lag",
    ) == [
        ("1", 0, 2, None, None, False),
        ("1", 1, 4, 1.0, 0.5, True),
        ("2", 0, 3, None, None, False),
        ("2", 1, 3, None, None, False),
    ]


def test_incomplete_quarter_falls_back_to_national_inflation(frame):
    gdp_df = frame(
        "region_id bigint, sector_code string, ref_month date, quarter_start date, amount double, yoy_pct double",
        [
            (
                2,
                sector,
                month_at_offset(offset),
                month_at_offset(offset // 3 * 3),
                1.0,
                10.0,
            )
            for offset in range(12)
            for sector in ("90707", "1")
        ],
    )
    local = series("7169", 2, dict.fromkeys((0, 1, 2, 3, 5), 10.0), rate=25.0)
    national = series("7169", 1, dict.fromkeys(range(6), 0.0), rate=10.0)
    total_deflation = series("7169", 1, dict.fromkeys((6, 7, 8), -100.0), rate=-100.0)
    result_df = influences.inflation_vs_growth(
        gdp_df, frame(MONTHLY_SCHEMA, local + national + total_deflation)
    )
    assert collect_sorted_approx(
        result_df,
        "quarter_start",
        "quarter_inflation_pct",
        "inflation_origin",
        "real_growth_pct",
        "phase",
    ) == [
        (month_at_offset(0), 33.1, "local", -12.0, "contraction"),
        (month_at_offset(3), 0.0, "national", 0.0, "expansion"),
        (month_at_offset(6), -100.0, "national", None, None),
        (month_at_offset(9), None, None, None, None),
    ]


def test_drought_impact_excludes_unknown_class_from_baseline_and_deduplicates_stations(
    frame,
):
    hubs = [
        ("A", month_at_offset(0), True, -3.0),
        ("B", month_at_offset(0), True, -1.0),
        ("A", month_at_offset(1), True, -1.0),
        ("A", month_at_offset(2), False, 0.0),
    ]
    stations_df = frame(
        "station_id string, item_codes array<string>", [("A", ["7", "7"]), ("B", ["7"])]
    )
    prices_df = frame(MONTHLY_SCHEMA, series("7", 1, {0: 5.0, 1: 2.0, 3: 9.0}))
    result_df = influences.drought_price_impact(
        prices_df, frame(HUBS_SCHEMA, hubs), stations_df, max_lag=1
    )
    assert collect_sorted_approx(
        result_df, "lag_months", "drought_class", "mean_change_pct", "excess_points"
    ) == [
        (0, "none", 2.0, 0.0),
        (0, "severe", 5.0, 3.0),
        (1, "severe", 2.0, None),
    ]


def test_sector_sales_compare_only_products_that_sold_three_months_before(frame):
    sales_rows = [
        (1, 0, 100),
        (1, 3, 150),
        (2, 3, 999),
        (3, 1, 0),
        (3, 4, 50),
        (4, 0, None),
        (4, 3, 1),
    ]
    monthly_sales_df = frame(
        "product_id bigint, ref_month date, revenue_cents bigint, region_id bigint, item_code string",
        [
            (product_id, month_at_offset(offset), cents, 2, "1101")
            for product_id, offset, cents in sales_rows
        ],
    )
    prices = series("1", 2, {1: 0.0, 2: 0.0, 3: 20.0}) + series(
        "1", 1, dict.fromkeys(range(1, 5), 10.0)
    )
    rates = [
        ("HOME", month_at_offset(offset), None, rate, None)
        for offset, rate in {0: 10.0, 3: 12.5, 4: 13.0}.items()
    ]
    result_df = sales.sector_sales_vs_interest(
        monthly_sales_df, frame(MONTHLY_SCHEMA, prices), frame(INTEREST_SCHEMA, rates)
    )
    assert collect_sorted_approx(result_df, *result_df.columns[2:])[2:] == [
        (month_at_offset(3), 3, 1150, 50.0, 20.0, "local", 25.0, 2.5),
        (month_at_offset(4), 1, 50, None, 33.1, "national", None, None),
    ]


def test_shop_inflation_is_weighted_by_positive_revenue(frame):
    rows = [
        (0, 300, 10.0),
        (0, 100, 50.0),
        (0, -5, 99.0),
        (0, 100, None),
        (1, 1, 0.0),
        (2, 1, 0.0),
        (3, 1, -100.0),
    ]
    repricing_df = frame(
        "shop_id bigint, ref_month date, revenue_cents bigint, inflation_pct double, min_repricing_pct double",
        [
            (1, month_at_offset(offset), cents, change, 2.0)
            for offset, cents, change in [*rows, (5, 0, 1.0)]
        ]
        + [(None, month_at_offset(0))],
    )
    result_df = sales.shop_basket_inflation(
        repricing_df,
        frame(
            INTEREST_SCHEMA,
            [("HOME", month_at_offset(offset), 20.0) for offset in range(6)],
        ),
    )
    metric_cols = [
        "revenue_cents",
        "inflation_pct",
        "min_repricing_pct",
        "inflation_3m_pct",
        "real_interest_3m_pct",
    ]
    assert collect_sorted_approx(result_df, "ref_month", *metric_cols) == [
        (month_at_offset(0), 495, 20.0, 2.0, None, None),
        (month_at_offset(1), 1, 0.0, 2.0, None, None),
        (month_at_offset(2), 1, 0.0, 2.0, 20.0, 44.0),
        (month_at_offset(3), 1, -100.0, 2.0, -100.0, None),
        (month_at_offset(5), 0, None, None, None, None),
    ]


def test_gaps_include_only_missing_months_between_observations(frame):
    observations = [
        ("7169", 0, 1737),
        ("7169", 1, 1737),
        ("7169", 4, 7060),
        ("1", 2, 7060),
        ("1", 4, 7060),
        ("2", 3, 7060),
    ]
    monthly_df = frame(
        "index_name string, region_id bigint, category_code string, ref_month date, source_id int",
        [
            ("broad", 1, code, month_at_offset(offset), source_id)
            for code, offset, source_id in observations
        ],
    )
    gaps_df = find_spliced_gaps(monthly_df)
    assert collect_sorted_approx(gaps_df, *gaps_df.columns[3:]) == [
        (month_at_offset(2), month_at_offset(3), 2, 1737, 7060, True),
        (month_at_offset(3), month_at_offset(3), 1, 7060, 7060, False),
    ]


def test_commodity_prices_are_forward_filled_without_lookahead(frame):
    quote_rows = [
        ("OIL", 3, Decimal(-2)),
        ("OIL", 6, None),
        ("OIL", 7, Decimal(0)),
        ("OIL", 20, Decimal(9)),
    ]
    quotes_df = frame(
        QUOTES_SCHEMA,
        [
            (symbol, date(2025, 1, day), price, "usd")
            for symbol, day, price in quote_rows
        ],
    )
    bulletins = [
        make_bulletin("2025-01-02", 5),
        make_bulletin("2025-01-06", 4),
        make_bulletin("2025-01-07", 5),
    ]
    bulletins.append(make_bulletin("2025-01-06", 9, hour=10))
    assert collect_sorted_approx(
        markets.local_prices(quotes_df, frame(BULLETINS_SCHEMA, bulletins)),
        "fx_date",
        "price_date",
        "local_price",
    ) == [
        (date(2025, 1, 2), None, None),
        (date(2025, 1, 6), date(2025, 1, 3), -8.0),
        (date(2025, 1, 7), date(2025, 1, 7), 0.0),
    ]
    assert markets.local_prices(
        quotes_df, frame(BULLETINS_SCHEMA, bulletins), "AWAY"
    ).isEmpty()


def test_commodity_fact_fills_missing_months_and_returns_null_change_from_zero(frame):
    prices = {
        "01-02": 10,
        "01-20": 30,
        "01-21": None,
        "02-03": 0,
        "03-03": 5,
        "05-02": 10,
        "06-02": None,
    }
    quotes = [
        (
            "OIL",
            date.fromisoformat(f"2025-{day}"),
            price and Decimal(price),
            "usd",
            utc_timestamp("2025-05-31 23:00"),
        )
        for day, price in prices.items()
    ]
    result_df = markets.commodity_fact(frame(QUOTES_SCHEMA, quotes))
    assert collect_sorted_approx(
        result_df,
        "ref_month",
        "quote_count",
        "close_price",
        "change_pct",
        "mean_3m",
        "is_closed",
    ) == [
        (month_at_offset(0), 3, 30, None, 20.0, True),
        (month_at_offset(1), 1, 0, -100.0, 10.0, True),
        (month_at_offset(2), 1, 5, None, 25 / 3, True),
        (month_at_offset(3), 0, None, None, 2.5, True),
        (month_at_offset(4), 1, 10, None, 7.5, False),
    ]


def test_macro_fact_joins_fx_and_interest_and_returns_null_real_rate_at_total_deflation(
    frame,
):
    fx_df = markets.fx_monthly(
        frame(
            BULLETINS_SCHEMA,
            [make_bulletin("2025-01-02", 4), make_bulletin("2025-02-03", 5)],
        )
    )
    interest_df = frame(
        INTEREST_SCHEMA,
        [("HOME", month_at_offset(offset), 1.0, 12.0, 21.0) for offset in (1, 3)],
    )
    national_df = frame(
        MONTHLY_SCHEMA,
        series("7169", 1, {1: 0.0}, rate=10.0)
        + series("7169", 1, {3: 0.0}, rate=-100.0),
    )
    result_df = markets.macro_fact(fx_df, interest_df, national_df, date(2025, 4, 30))
    assert collect_sorted_approx(
        result_df,
        "ref_month",
        "fx_change_pct",
        "interest_12m_pct",
        "real_interest_pct",
        "is_closed",
    ) == [
        (month_at_offset(0), None, None, None, True),
        (month_at_offset(1), 25.0, 21.0, 10.0, True),
        (month_at_offset(2), None, None, None, True),
        (month_at_offset(3), None, 21.0, None, False),
    ]


def test_ocean_phases_use_strict_thresholds_and_features_respect_publication_lag(frame):
    anomalies = [(0, "9.00"), (0, "0.75"), (1, "0.50"), (3, "-1.00"), (5, "0.00")]
    index_rows = [
        (
            "MAIN",
            month_at_offset(offset),
            Decimal(value),
            utc_timestamp("2026-01-01"),
            n,
        )
        for n, (offset, value) in enumerate(anomalies)
    ]
    ocean_df = ocean_phase_fact(frame(OCEAN_SCHEMA, index_rows), date(2026, 1, 1))
    assert collect_sorted_approx(
        ocean_df, "ref_month", "phase", "cold", "warm_lag_3"
    ) == [
        (month_at_offset(0), "warm", 0, None),
        (month_at_offset(1), "neutral", 0, None),
        (month_at_offset(3), "cold", 0.5, 0.25),
        (month_at_offset(5), "neutral", 0, None),
    ]

    panel_df = frame(
        "item_code string, ref_month date",
        [("7", month_at_offset(offset)) for offset in (1, 2, 4, 5)],
    )
    hubs_df = frame(
        HUBS_SCHEMA,
        [("A", month_at_offset(0), True, -2.0), ("A", month_at_offset(1), False, -3.0)],
    )
    hub_features_df = build_hub_features(
        hubs_df, frame("station_id string, item_codes array<string>", [("A", ["7"])])
    )
    features_df = join_exogenous_features(
        panel_df, build_ocean_features(panel_df, ocean_df), by_item=hub_features_df
    )
    assert collect_sorted_approx(
        features_df, "ref_month", "warm", "cold", "hub_spi"
    ) == [
        (month_at_offset(1), None, None, -2.0),
        (month_at_offset(2), 0.25, 0.0, None),
        (month_at_offset(4), 0.0, 0.0, None),
        (month_at_offset(5), 0.0, 0.5, None),
    ]
