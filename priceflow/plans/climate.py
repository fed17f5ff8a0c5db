"""Monthly climate metrics, anomalies and drought index from daily weather, plus ocean phase facts."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.functions.columns import (
    first_matching_key,
    is_true,
    alias_columns,
    named_struct,
)
from priceflow.functions.dates import truncate_to_month
from priceflow.functions.distributions import gamma_normal_score
from priceflow.operators.grids import fill_missing_months
from priceflow.operators.resample import days_present_bitmask, missing_day_stats
from priceflow.operators.versions import get_latest_records, overlay_provisional
from priceflow.operators.windows import MonthlySeries
from priceflow.plans.inflation import FIRST_CALENDAR_MONTH
from priceflow.sources.responses import INGESTION_ORDER
from priceflow.sources.weather import DAILY_MEASURES

STATION_MONTH_KEY = ("station_id", "ref_month")

# Completeness thresholds for monthly values, from the World Meteorological Organization's "3/5 rule".
MAX_MISSING_DAYS = 5
MAX_MISSING_RUN = 3
RAINY_DAY_MM = 1

# Maps each variable to its required daily measure and the monthly metrics that depend on it.
VARIABLES = {
    "temperature": ("temp_mean", ("temp_mean", "temp_stddev", "temp_min", "temp_max")),
    "rain": ("rain_mm", ("rain_mm", "rain_stddev", "rainy_days")),
    "humidity": ("humidity_mean", ("humidity_mean",)),
}

DROUGHT_MONTHS = 3
DROUGHT_MIN_YEARS = 10
DROUGHT_MIN_WET_YEARS = 3

OCEAN_THRESHOLD = Decimal("0.5")
OCEAN_PUBLICATION_LAG = 2
OCEAN_LAGS = (3, 6, 9, 12)

_DAY_COUNT_COLUMNS = ("recorded_days", "provisional_days")
_METRIC_COLUMNS = (
    *("temp_mean", "temp_min", "temp_max", "temp_anomaly", "rain_mm", "rain_anomaly"),
    *("rainy_days", "humidity_mean", "rain_3m_mm", "spi"),
)
_LAGGED_COLUMNS = ("temp_mean", "temp_anomaly", "rain_mm", "rain_anomaly", "spi")


def weather_daily(station_days: DataFrame) -> DataFrame:
    """Return one row per station and day, using modelled data after the official measurements end."""
    measures = [
        F.when(~F.isnan(name), F.col(name)).alias(name) for name in DAILY_MEASURES
    ]
    order_by = ["ingested_at", "reading_id"]
    readings = station_days.select(
        "station_id", "obs_date", "is_official", *measures, *order_by
    )
    return overlay_provisional(
        readings, ["station_id"], "obs_date", "is_official", order_by
    ).drop(*order_by)


def _aggregate_station_months(station_days: DataFrame) -> DataFrame:
    """Compute unvalidated metrics per station and month, with a completeness struct for each variable."""
    aggregates = {
        "recorded_days": F.count("*").cast("int"),
        "provisional_days": F.count_if(~F.col("is_official")).cast("int"),
        "last_official_day": F.max(F.when(F.col("is_official"), F.col("obs_date"))),
        "temp_mean": F.avg("temp_mean"),
        "temp_stddev": F.stddev_samp("temp_mean"),
        "temp_min": F.min("temp_min"),
        "temp_max": F.max("temp_max"),
        "rain_mm": F.sum("rain_mm"),
        "rain_stddev": F.stddev_samp("rain_mm"),
        "rainy_days": F.count_if(F.col("rain_mm") >= RAINY_DAY_MM).cast("int"),
        "humidity_mean": F.avg("humidity_mean"),
        **{
            variable: days_present_bitmask("obs_date", measure)
            for variable, (measure, _) in VARIABLES.items()
        },
    }
    by_month = weather_daily(station_days).groupBy(
        "station_id", truncate_to_month("obs_date").alias("ref_month")
    )

    def check_completeness(variable: str) -> Column:
        # A month-to-date mean is representative of an in-progress month, but a month-to-date total is not.
        month_end = F.last_day("ref_month")
        last_expected_day = (
            month_end if variable == "rain" else F.least(month_end, "latest_day")
        )
        missing_days, longest_run = missing_day_stats(
            variable, F.day(last_expected_day)
        )
        is_valid = (missing_days <= MAX_MISSING_DAYS) & (longest_run <= MAX_MISSING_RUN)
        return named_struct(
            variable=F.lit(variable),
            missing_days=missing_days,
            longest_run=longest_run,
            is_valid=is_valid,
        )

    return (
        fill_missing_months(
            by_month.agg(*alias_columns(aggregates)),
            ["station_id"],
            counts=_DAY_COUNT_COLUMNS,
        )
        .withColumn("latest_day", station_days.select(F.max("obs_date")).scalar())
        .withColumns({variable: check_completeness(variable) for variable in VARIABLES})
    )


def weather_missing_runs(station_days: DataFrame) -> DataFrame:
    """Return the missing-day count, longest gap and validity flag per station, month and variable."""
    return _aggregate_station_months(station_days).select(
        *STATION_MONTH_KEY, F.inline(F.array(*VARIABLES))
    )


def station_month_climate(station_days: DataFrame) -> DataFrame:
    """Compute monthly metrics per station, set to null where a variable has too many missing days.

    `last_official_day` is the month's last measured day. Downstream steps use it to identify closed months.
    """
    validated_metrics = [
        F.when(F.col(variable)["is_valid"], F.col(metric)).alias(metric)
        for variable, (_, metrics) in VARIABLES.items()
        for metric in metrics
    ]
    return _aggregate_station_months(station_days).select(
        *STATION_MONTH_KEY, *_DAY_COUNT_COLUMNS, *validated_metrics, "last_official_day"
    )


def with_anomalies(monthly: DataFrame) -> DataFrame:
    """Add temperature and rainfall anomalies relative to the station's same calendar month in prior years."""
    series = MonthlySeries("station_id")
    return monthly.withColumns(
        {
            **series.seasonal_anomaly("temp_mean", "temp"),
            **series.seasonal_anomaly("rain_mm", "rain"),
        }
    )


def with_drought_index(
    monthly: DataFrame, min_years: int = DROUGHT_MIN_YEARS
) -> DataFrame:
    """Add the three-month standardized precipitation index (SPI; McKee et al., 1993).

    A gamma distribution is fitted by Thom's estimator to the same season's totals in prior years, so later
    data never changes a month's index. The fit needs only running means, computed with window functions.
    """
    series = MonthlySeries("station_id")
    rain_total = F.col("rain_3m_mm")
    wet_total = F.when(rain_total > 0, rain_total)
    history_aggregates = {
        "history_years": F.count(rain_total),
        "wet_years": F.count(wet_total),
        "wet_mean": F.avg(wet_total),
        "wet_log_mean": F.avg(F.ln(wet_total)),
        "driest": F.min(wet_total),
        "wettest": F.max(wet_total),
    }
    skew = F.ln("wet_mean") - F.col("wet_log_mean")
    can_fit = (
        (F.col("history_years") >= min_years)
        & (F.col("wet_years") >= DROUGHT_MIN_WET_YEARS)
        & (F.col("driest") < F.col("wettest"))
        & (skew > 0)
    )
    zero_probability = 1 - F.try_divide("wet_years", "history_years")
    spi = gamma_normal_score(
        rain_total * F.col("shape") / F.col("wet_mean"), "shape", zero_probability
    )
    return (
        monthly.withColumn(
            "rain_3m_mm", F.round(series.rolling_sum("rain_mm", DROUGHT_MONTHS), 3)
        )
        .withColumns(
            {
                name: agg.over(series.earlier_years)
                for name, agg in history_aggregates.items()
            }
        )
        .withColumn(
            "shape", F.when(can_fit, (1 + F.sqrt(1 + skew * 4 / 3)) / (skew * 4))
        )
        .select(
            *monthly.columns,
            "rain_3m_mm",
            F.col("history_years").cast("int"),
            spi.alias("spi"),
        )
    )


def climate_region_fact(station_climate: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate station climate by region and month, using unweighted means and min/max for temperature extremes."""
    agg_overrides = {"temp_min": F.min, "temp_max": F.max}
    with_region = station_climate.join(
        stations.select("station_id", "region_id").dropna(), "station_id"
    )
    region_months = with_region.groupBy("region_id", "ref_month").agg(
        F.count_if(F.col("recorded_days") > 0).cast("int").alias("stations_with_data"),
        *[
            F.max(name).alias(name)
            for name in (*_DAY_COUNT_COLUMNS, "last_official_day")
        ],
        *[agg_overrides.get(name, F.avg)(name).alias(name) for name in _METRIC_COLUMNS],
    )
    grid = fill_missing_months(
        region_months, ["region_id"], counts=["stations_with_data", *_DAY_COUNT_COLUMNS]
    )
    is_closed, *metrics = _fact_columns(MonthlySeries("region_id"))
    return grid.select(
        "region_id", "ref_month", is_closed, "stations_with_data", *metrics
    )


def climate_hub_fact(station_climate: DataFrame, stations: DataFrame) -> DataFrame:
    """Return monthly climate metrics for each station that represents an agricultural hub."""
    hubs = station_climate.join(
        stations.select("station_id", "hub_name").dropna(), "station_id"
    )
    return hubs.select(
        "station_id",
        "hub_name",
        "ref_month",
        *_fact_columns(MonthlySeries("station_id")),
    )


def _fact_columns(series: MonthlySeries) -> list[Column]:
    month_end = F.last_day("ref_month")
    return alias_columns(
        {
            "is_closed": is_true(
                month_end <= F.max("last_official_day").over(series.whole)
            ),
            **{name: F.col(name) for name in _DAY_COUNT_COLUMNS},
            "coverage": F.col("recorded_days") / F.day(month_end),
            **{name: F.col(name).cast("double") for name in _METRIC_COLUMNS},
            "temp_mean_3m": series.moving_average("temp_mean", 3),
            **{
                f"{name}_lag_{lag}": series.calendar_lag(name, lag)
                for name in _LAGGED_COLUMNS
                for lag in (1, 2, 3)
            },
        }
    )


def ocean_phase_fact(ocean_index: DataFrame, as_of: date) -> DataFrame:
    """Compute each zone's phase (warm, cold or neutral) and its strength per month, with quarterly lags.

    Each season is centred on its reference month, so its value is only available two months later.
    """
    anomaly = F.col("anomaly")
    strength = {"warm": anomaly - OCEAN_THRESHOLD, "cold": -anomaly - OCEAN_THRESHOLD}
    series = MonthlySeries("ocean_zone")
    lags = {
        f"{name}_lag_{lag}": series.calendar_lag(name, lag)
        for lag in OCEAN_LAGS
        for name in ("anomaly", *strength)
    }
    return (
        get_latest_records(
            ocean_index.drop("season"), ["ocean_zone", "ref_month"], INGESTION_ORDER
        )
        .select(
            "ocean_zone",
            "ref_month",
            F.add_months("ref_month", OCEAN_PUBLICATION_LAG).alias("published_month"),
            first_matching_key(
                {phase: excess > 0 for phase, excess in strength.items()}
            )
            .otherwise("neutral")
            .alias("phase"),
            "anomaly",
            *[
                F.greatest(excess, F.lit(0)).cast("decimal(5,2)").alias(phase)
                for phase, excess in strength.items()
            ],
        )
        .withColumns(lags)
        .filter(
            F.col("ref_month").between(
                FIRST_CALENDAR_MONTH, date(as_of.year + 1, 12, 1)
            )
        )
    )
