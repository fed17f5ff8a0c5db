"""Feature panel for forecasting: point-in-time features and next-month targets for each series."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priceflow.codes import BROAD, HOME_MARKET, MAIN_OCEAN_ZONE
from priceflow.operators.grids import fill_missing_months
from priceflow.operators.joins import asof_join
from priceflow.operators.windows import MonthlySeries
from priceflow.plans.climate import OCEAN_LAGS
from priceflow.plans.markets import is_month_complete

SERIES_KEYS = ("region_id", "item_code")
SERIES_MONTH_KEYS = (*SERIES_KEYS, "ref_month")

CATEGORICAL_FEATURES = (*SERIES_KEYS, "subgroup")
HISTORY_FEATURES = (
    "y",
    "y_lag_1",
    "y_lag_2",
    "mean_3m",
    "mean_6m",
    "mean_12m",
    "stddev_12m",
    "target_month_no",
)
MARKET_FEATURES = ("fx_change_pct", "interest_month_pct")
OCEAN_FEATURES = (
    "warm",
    "cold",
    *[f"{phase}_lag_{lag}" for lag in OCEAN_LAGS for phase in ("warm", "cold")],
)
HUB_FEATURES = ("hub_temp_anomaly", "hub_spi")


def build_feature_panel(named_inflation: DataFrame) -> DataFrame:
    """Build one row per item, region and month with the price change `y` and its lag and rolling features.

    `target` is the next month's change and is the only column that uses future data. Missing months
    are kept as null rows, without imputation.
    """
    changes = named_inflation.filter(
        f"index_name = '{BROAD}' and category_level = 'leaf'"
    ).selectExpr(
        "region_id", "category_code as item_code", "ref_month", "change_pct as y"
    )
    series = MonthlySeries(*SERIES_KEYS)
    target_month = F.add_months("ref_month", 1)
    return (
        fill_missing_months(changes, SERIES_KEYS)
        .select(
            *SERIES_MONTH_KEYS, F.substring("item_code", 1, 2).alias("subgroup"), "y"
        )
        .withColumns(
            {
                **{
                    f"y_lag_{months}": series.calendar_lag("y", months)
                    for months in (1, 2)
                },
                **{
                    f"mean_{months}m": series.rolling_mean("y", months)
                    for months in (3, 6, 12)
                },
                "stddev_12m": series.rolling_stddev("y", 12),
                "target": F.lead("y").over(
                    Window.partitionBy(*SERIES_KEYS).orderBy("ref_month")
                ),
                "target_month": target_month,
                "target_month_no": F.month(target_month),
            }
        )
    )


def chain_index(panel: DataFrame) -> DataFrame:
    """Compute each series' chained price index up to its first gap, with base 100 before its first month."""
    return panel.select(
        *SERIES_MONTH_KEYS,
        MonthlySeries(*SERIES_KEYS).chain_index("y").alias("chained_level"),
    )


def get_latest_months(panel: DataFrame, value_col: str, count: int) -> list[date]:
    """Return the latest `count` months in which any series has a non-null `value_col`, oldest first."""
    months = (
        panel.dropna(subset=value_col)
        .select("ref_month")
        .distinct()
        .orderBy(F.desc("ref_month"))
    )
    return sorted(month for (month,) in months.take(count))


def build_market_features(fx: DataFrame, interest: DataFrame, as_of: date) -> DataFrame:
    """Return the home market's exchange-rate change and interest rate for each complete month."""
    is_home_market = F.col("market") == HOME_MARKET
    fx_changes = fx.filter(is_home_market).selectExpr(
        "ref_month", "change_pct as fx_change_pct"
    )
    interest_rates = interest.filter(is_home_market).selectExpr(
        "ref_month", "month_pct as interest_month_pct"
    )
    return fx_changes.join(interest_rates, "ref_month", "full").filter(
        is_month_complete(F.col("ref_month"), as_of)
    )


def build_ocean_features(panel: DataFrame, ocean: DataFrame) -> DataFrame:
    """Return the main ocean zone's latest published phase features as of each panel month."""
    months = panel.select(
        F.lit(MAIN_OCEAN_ZONE).alias("ocean_zone"), "ref_month"
    ).distinct()
    published = ocean.filter(F.col("ocean_zone") == MAIN_OCEAN_ZONE).select(
        "ocean_zone",
        "published_month",
        *[F.col(name).cast("double") for name in OCEAN_FEATURES],
    )
    matched = asof_join(
        months, published, ["ocean_zone"], "ref_month", "published_month"
    )
    return matched.select("ref_month", *OCEAN_FEATURES)


def build_hub_features(hub_climate: DataFrame, stations: DataFrame) -> DataFrame:
    """Average the temperature anomaly and drought index (SPI) over each item's growing hubs, lagged one month."""
    station_items = stations.select(
        "station_id", F.explode(F.array_distinct("item_codes")).alias("item_code")
    )
    return (
        hub_climate.filter("is_closed")
        .join(station_items, "station_id")
        .groupBy("item_code", F.add_months("ref_month", 1).alias("ref_month"))
        .agg(
            F.avg("temp_anomaly").alias("hub_temp_anomaly"),
            F.avg("spi").alias("hub_spi"),
        )
    )


def join_exogenous_features(
    panel: DataFrame, *monthly_dfs: DataFrame, by_item: DataFrame | None = None
) -> DataFrame:
    """Left-join exogenous features: `monthly_dfs` have one row per month, `by_item` one per item and month."""
    joined = panel
    for features in monthly_dfs:
        joined = joined.join(F.broadcast(features), "ref_month", "left")
    return (
        joined
        if by_item is None
        else joined.join(by_item, ["item_code", "ref_month"], "left")
    )
