"""Reports built on the climate fact tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.codes import BROAD, FOOD, MAIN_OCEAN_ZONE
from priceflow.operators.resample import pivot_aggregates
from priceflow.operators.versions import get_latest_records

FOOD_CHART_START = date(2016, 8, 1)
SERIES_CHART_START = date(2006, 1, 1)


def climate_coverage(region_climate: DataFrame, regions: DataFrame) -> DataFrame:
    """Summarize weather data freshness, completeness and provisional (modelled) days per region."""
    month = F.col("ref_month")
    current_month = F.col("current_month")
    is_current_month = month == current_month
    coverage = (
        region_climate.withColumn(
            "current_month", region_climate.select(F.max(month)).scalar()
        )
        .groupBy("region_id")
        .agg(
            F.max(F.when(F.col("recorded_days") > 0, month)).alias("last_data_month"),
            F.max(F.when(F.col("is_closed"), month)).alias("last_closed_month"),
            F.max(
                F.when(
                    is_current_month, F.col("recorded_days") - F.col("provisional_days")
                )
            ).alias("official_days"),
            F.max(F.when(is_current_month, F.col("provisional_days"))).alias(
                "provisional_days"
            ),
            F.avg(
                F.when(month > F.add_months(current_month, -12), F.col("coverage"))
            ).alias("coverage_12m"),
        )
    )
    return regions.select("region_id", "region_name").join(coverage, "region_id")


def get_last_closed_month(hub_climate: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each hub's metrics for its latest closed month (measured through month end)."""
    report_cols = [
        "ref_month",
        "temp_mean",
        "temp_anomaly",
        "rain_mm",
        "rain_anomaly",
        "spi",
        "coverage",
    ]
    closed_months = hub_climate.filter("is_closed").select("station_id", *report_cols)
    latest = get_latest_records(closed_months, ["station_id"], ["ref_month"])
    return stations.select("station_id", "hub_name", "state_code").join(
        latest, "station_id"
    )


def inflation_vs_climate(
    monthly: DataFrame,
    region_climate: DataFrame,
    category: str = FOOD,
    since: date = FOOD_CHART_START,
) -> DataFrame:
    """Inner join a category's monthly change with the region's temperature anomaly and drought index (SPI)."""
    join_keys = ["region_id", "ref_month"]
    changes = monthly.filter(
        (F.col("index_name") == BROAD) & (F.col("category_code") == category)
    )
    return (
        changes.select(*join_keys, "change_pct")
        .join(region_climate.select(*join_keys, "temp_anomaly", "spi"), join_keys)
        .filter(F.col("ref_month") >= since)
    )


def food_vs_climate(monthly: DataFrame, region_climate: DataFrame) -> DataFrame:
    return inflation_vs_climate(monthly, region_climate).withColumnRenamed(
        "change_pct", "food_change_pct"
    )


def build_series_comparison(
    region_climate: DataFrame,
    hub_climate: DataFrame,
    ocean: DataFrame,
    region_ids: Sequence[int | None],
    station_ids: Sequence[str | None],
    zone: str,
    since: date = SERIES_CHART_START,
) -> DataFrame:
    """Pivot to one row per month, with a numbered column for each region's temperature and each hub's SPI.

    The ocean's cold-phase value is negated so it plots below the axis. An ID of None produces a null column.
    """

    def pivot_series(
        fact: DataFrame, id_col: str, value_col: str, prefix: str, ids: Sequence
    ) -> DataFrame:
        ids_by_alias = {
            f"{prefix}_{position}": key for position, key in enumerate(ids, 1)
        }
        return (
            fact.filter(F.col(id_col).isin(*ids))
            .groupBy("ref_month")
            .agg(*pivot_aggregates(id_col, value_col, ids_by_alias))
        )

    phases = ocean.filter(F.col("ocean_zone") == zone).selectExpr(
        "ref_month",
        "anomaly as ocean_anomaly",
        "warm as ocean_warm",
        "-cold as ocean_cold",
    )
    return (
        pivot_series(region_climate, "region_id", "temp_mean", "temp", region_ids)
        .join(
            pivot_series(hub_climate, "station_id", "spi", "spi", station_ids),
            "ref_month",
            "full",
        )
        .join(phases, "ref_month", "full")
        .filter(F.col("ref_month") >= since)
    )


def build_default_series_comparison(
    region_climate: DataFrame, hub_climate: DataFrame, ocean: DataFrame
) -> DataFrame:
    """Run `build_series_comparison` for the first four regions, the first five hubs and the main ocean zone."""
    default_ids = get_lowest_ids(region_climate, "region_id", 4), get_lowest_ids(
        hub_climate, "station_id", 5
    )
    return build_series_comparison(
        region_climate, hub_climate, ocean, *default_ids, MAIN_OCEAN_ZONE
    )


def get_lowest_ids(fact: DataFrame, id_col: str, count: int) -> list:
    """Return the `count` lowest distinct IDs, padded with None if the table has too few."""
    ids = [
        value for (value,) in fact.select(id_col).distinct().orderBy(id_col).take(count)
    ]
    return ids + [None] * (count - len(ids))
