from calendar import monthrange
from datetime import date
from statistics import NormalDist

import pytest

from priceflow.plans.climate import with_drought_index
from priceflow.plans.warehouse import Warehouse
from tests.building import utc_timestamp, month
from tests.comparing import collect_records

TOTALS = [120, 80, 150, 95, 60, 200, 110, 130, 70, 140]


def make_station_days(year_month, temperature, only=None, without=(), is_official=True):
    month_start = month(year_month)
    days = only or range(1, monthrange(month_start.year, month_start.month)[1] + 1)
    reading = {
        "station_id": "A",
        "temp_mean": temperature,
        "temp_min": temperature - 0.5,
        "rain_mm": 2.4,
    }
    metadata = {"is_official": is_official, "ingested_at": utc_timestamp("2024-03-01")}
    return [
        reading | metadata | {"obs_date": month_start.replace(day=day)}
        for day in days
        if day not in without
    ]


def test_climate_region_fact_handles_gaps_normals_and_provisional_readings(
    inputs, deliver
):
    readings = [
        *make_station_days("2021-01", 20)
        + make_station_days("2022-01", 21)
        + make_station_days("2023-01", 22)
        + make_station_days("2023-12", 30)
        + make_station_days("2024-01", 25),
        *make_station_days("2023-03", 15, without=range(10, 14)),
        *make_station_days("2023-04", 15, without=range(5, 26, 5)),
        *make_station_days("2024-02", 18, only=range(1, 11)),
        *make_station_days("2024-02", 30, only=range(8, 16), is_official=False),
    ]
    deliver(
        station_days=[
            row | {"reading_id": reading_id} for reading_id, row in enumerate(readings)
        ],
        weather_stations=[{"station_id": "A", "region_id": 7}],
    )
    rows_by_month = {
        f"{row['ref_month']:%Y-%m}": row
        for row in collect_records(Warehouse(inputs).climate_region_fact)
    }

    def assert_month(year_month, **expected):
        assert {
            name: rows_by_month[year_month][name] for name in expected
        } == pytest.approx(expected)

    assert len(rows_by_month) == 38
    assert_month("2022-06", coverage=0, stations_with_data=0, temp_mean=None)
    assert_month("2023-01", temp_mean=22, temp_anomaly=None)
    assert_month("2023-03", temp_mean=None, rain_mm=None)
    assert_month("2023-04", temp_mean=15, rain_mm=60)
    assert_month(
        "2024-01",
        temp_min=24.5,
        rain_mm=74.4,
        temp_anomaly=4,
        temp_mean_lag_1=30,
        temp_mean_lag_2=None,
        is_closed=True,
    )
    assert_month(
        "2024-02",
        recorded_days=15,
        provisional_days=5,
        temp_mean=22,
        rain_mm=None,
        is_closed=False,
    )


def test_drought_index_compares_season_with_prior_years_only(frame):
    rainfall_by_station = {
        "dry": [*TOTALS, 50],
        "flood": [*TOTALS, 5000],
        "none": [*TOTALS, 0],
        "often_none": [0, 0, *TOTALS, 0],
        "young": [*TOTALS[1:], 50],
        "constant": [100] * 11,
        "dry_then_flood": [*TOTALS, 50, 9000],
    }
    rows = [
        (station, date(2000 + year_offset, month_number, 1), total / 3)
        for station, totals in rainfall_by_station.items()
        for year_offset, total in enumerate(totals)
        for month_number in (1, 2, 3)
    ]
    spi_df = with_drought_index(
        frame("station_id string, ref_month date, rain_mm double", rows)
    )
    spi = {station: [] for station in rainfall_by_station}
    for row in collect_records(
        spi_df.filter("rain_3m_mm is not null").orderBy("ref_month")
    ):
        spi[row["station_id"]].append(row["spi"])
    assert -3 < spi["dry"][-1] < -1
    assert [spi[station][-1] for station in ("flood", "none", "young", "constant")] == [
        3,
        -3,
        None,
        None,
    ]
    assert spi["often_none"][-1] == pytest.approx(NormalDist().inv_cdf(2 / 12))
    assert spi["dry_then_flood"][:-1] == spi["dry"]
