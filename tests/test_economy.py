"""Tests for the GDP and wage facts against hand-computed values, each covering a gap, a revision and a zero divisor."""

import pytest

from priceflow.codes import TOTAL_GDP_SECTOR
from priceflow.plans import economy
from tests.building import utc_timestamp, month
from tests.comparing import collect_records

INGESTION_SCHEMA = "ingested_at timestamp, response_id bigint"


def with_ingestion_order(rows):
    """Append a fixed ingestion timestamp and an increasing response ID, so later rows count as newer."""
    return [
        (*row, utc_timestamp("2026-11-01"), response_id)
        for response_id, row in enumerate(rows)
    ]


def collect_by_month(df, *columns):
    return {
        f"{row['ref_month']:%Y-%m}": pytest.approx([row[name] for name in columns])
        for row in collect_records(df)
    }


def test_wage_fact_compares_by_calendar_month_and_deflates_to_latest_index_level(frame):
    wage_rows = [
        ("2025-01", 1000, 5000),
        ("2026-01", 1050, 5500),
        ("2026-01", 1100, 5500),
        ("2026-02", 0, 6000),
    ]
    wages_df = frame(
        f"region_id bigint, ref_month date, nominal_wage double, living_wage double, {INGESTION_SCHEMA}",
        with_ingestion_order(
            (1, month(year_month), nominal, living)
            for year_month, nominal, living in [*wage_rows, ("2026-03", 1200, 6000)]
        ),
    )
    national_index_df = frame(
        "ref_month date, index_level double, rate_12m_pct double",
        [
            (month("2025-01"), 100, None),
            (month("2026-01"), 125, 25),
            (month("2026-02"), 150, None),
        ],
    )
    fact_df = economy.wage_fact(wages_df, national_index_df)
    assert collect_by_month(
        fact_df,
        "living_multiple",
        "nominal_change_pct",
        "real_gain_pct",
        "real_nominal_wage",
    ) == {
        "2025-01": [5, None, None, 1500],
        "2026-01": [5, None, -12, 1320],
        "2026-02": [None, -100, None, 0],
        "2026-03": [5, None, None, None],
    }


def test_gdp_is_published_five_months_after_quarter_start(frame):
    total_rows = [
        (TOTAL_GDP_SECTOR, "2024-01", 200),
        (TOTAL_GDP_SECTOR, "2024-04", 0),
        (TOTAL_GDP_SECTOR, "2025-01", 300),
    ]
    sector_rows = [
        ("2024-01", 50),
        ("2024-04", 0),
        ("2025-01", 55),
        ("2025-01", 60),
        ("2025-04", 70),
    ]
    accounts_df = frame(
        f"region_id bigint, sector_code string, quarter_start date, amount double, {INGESTION_SCHEMA}",
        with_ingestion_order(
            (1, code, month(year_month), amount)
            for code, year_month, amount in total_rows
            + [("1", *row) for row in sector_rows]
        ),
    )
    fact_df = economy.gdp_fact(accounts_df, month("2025-06")).filter(
        "sector_code = '1'"
    )
    actual = collect_by_month(
        fact_df,
        "amount",
        "share_pct",
        "yoy_pct",
        "published_amount",
        "published_yoy_pct",
    )
    assert len(actual) == 18
    assert actual["2024-03"] == [50, 25, None, None, None]
    assert actual["2024-05"] == [0, None, None, None, None]
    assert actual["2024-06"] == [0, None, None, 50, None]
    assert actual["2024-09"] == [None, None, None, 0, None]
    assert actual["2025-02"] == [60, 20, 20, None, None]
    assert actual["2025-06"] == [70, None, None, 60, 20]
