from datetime import timedelta
from decimal import Decimal
from random import Random

import pytest
from priceflow.quality import audits, checks, queries
from priceflow.quality.profiles import estimate_distinct
from tests.building import utc_timestamp, make_category, month, make_observation
from tests.comparing import (
    assert_same_rows,
    collect_column,
    open_duckdb,
    query_arrow,
    collect_records,
)


@pytest.mark.parametrize("hot_key_rows", [1000, 10], ids=["plain", "sliced"])
def test_overlap_counts_match_brute_force(frame, hot_key_rows):
    rng = Random(5)
    versions = []
    for version_no in range(60):
        start = utc_timestamp("2026-01-01") + timedelta(minutes=30 * rng.randint(0, 12))
        duration = rng.choices((None, -1, 0, 1, 3), (1, 2, 2, 9, 4))[0]
        end = None if duration is None else start + timedelta(minutes=30 * duration)
        versions.append((rng.choice("aab"), start, f"v{version_no}", end))

    def build_expected_row(key, start, version_id, _):
        prior_versions = [
            other
            for other in versions
            if other[0] == key and other[1:3] < (start, version_id)
        ]
        return {
            "key": key,
            "version_id": version_id,
            "overlap_count": sum(
                end is None or end > start for *_, end in prior_versions
            ),
        }

    df = frame(
        "key string, valid_from timestamp, version_id string, valid_to timestamp",
        versions,
    )
    expected = [
        row
        for version in versions
        if (row := build_expected_row(*version))["overlap_count"]
    ]
    assert_same_rows(checks.check_no_overlap(df, ["key"], hot_key_rows), expected)


def test_column_checks_report_counts_even_for_empty_table(frame):
    def count_violations(rows):
        return collect_column(
            checks.check_columns(frame("op string", rows), ["op"], {"op": ["I"]}),
            "violations",
        )

    assert count_violations([(None,), ("",), ("I ",), ("I",)]) == [1, 2]
    assert count_violations([]) == [0, 0]


def test_forecasts_must_be_finite_and_target_next_month(frame):
    base, target = month("2026-09"), month("2026-10")
    rows = [
        (base, target, 1.0, 0.0),
        (base, base, float("nan"), -1.0),
        (base, target, None, None),
    ]
    forecasts_df = frame(
        "base_month date, target_month date, predicted_pct double, typical_error_pct double",
        rows,
    )
    violated_rules = sorted(
        collect_column(audits.find_invalid_forecasts(forecasts_df), "rule")
    )
    assert violated_rules == [
        "finite_prediction",
        "finite_prediction",
        "negative_error",
        "target_month",
    ]


def test_detects_out_of_range_climate_values(frame):
    schema = """region_id bigint, station_id string, ocean_zone string, ref_month date, temp_min double,
        temp_max double, rain_mm double, humidity_mean double, coverage double, recorded_days int,
        provisional_days int, spi double, anomaly double"""
    valid_row = {
        "region_id": 1,
        "station_id": "A",
        "ocean_zone": "MAIN",
        "ref_month": month("2026-01"),
        "spi": -3.0,
    }
    fact_dfs = [
        frame(schema, [valid_row, valid_row | override])
        for override in ({"rain_mm": -1.0}, {"coverage": 1.5}, {"anomaly": 4.5})
    ]
    assert sorted(
        collect_column(audits.find_implausible_climate(*fact_dfs), "rule")
    ) == ["anomaly_range", "coverage_range", "rain_negative"]


def test_rejects_private_shop_columns_in_public_table():
    with pytest.raises(audits.PrivateDataExposedError, match="Shop_id"):
        audits.require_no_private_columns("inflation_fact", ["region_id", "Shop_id"])


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, data_dir
):
    exact_sql = """
        select source_id, coalesce(year(ref_month)::varchar, 'all') as year_label, count(*) as row_count,
            count(distinct region_id) as approx_regions,
            count(distinct (region_id, variable_id, category_id)) as approx_series,
            count(distinct (ref_month, region_id, variable_id, category_id)) as approx_cells
        from index_observations group by source_id, rollup (year(ref_month)) order by all"""
    estimates = collect_records(
        queries.profile_distinct_approx(spark, data_dir).orderBy(
            "source_id", "year_label"
        )
    )
    exact_counts = collect_records(query_arrow(open_duckdb(data_dir), exact_sql))
    assert collect_column(estimates, "row_count") == collect_column(
        exact_counts, "row_count"
    )
    for column in ("approx_regions", "approx_series", "approx_cells"):
        assert collect_column(estimates, column) == pytest.approx(
            collect_column(exact_counts, column), rel=0.05
        )

    observations_df = spark.read.parquet(f"{data_dir}/index_observations.parquet")
    result_df = estimate_distinct(observations_df.union(observations_df).repartition(5))
    assert_same_rows(
        result_df, [row | {"row_count": 2 * row["row_count"]} for row in estimates]
    )


def test_detects_gap_between_national_series_sources(spark, inputs, deliver):
    source_by_month = {
        "2019-09": 1419,
        "2019-10": 1419,
        "2020-01": 7060,
        "2020-02": 7060,
    }
    deliver(
        basket_categories=[
            make_category(10, "7169", "General", "headline", source_id=source)
            for source in (1419, 7060)
        ],
        index_observations=[
            make_observation(month(period), Decimal(1), source_id=source)
            for period, source in source_by_month.items()
        ],
    )
    gaps_df = queries.check_long_series(spark, inputs.folder).select(
        "first_missing", "month_count"
    )
    assert collect_records(gaps_df) == [
        {"first_missing": month("2019-11"), "month_count": 2}
    ]
