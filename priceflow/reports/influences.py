"""Reports on inflation drivers: exchange rates, GDP growth and droughts in agricultural hubs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priceflow.codes import BROAD, HOME_MARKET, TOTAL_GDP_SECTOR
from priceflow.functions.columns import first_matching_key
from priceflow.functions.rates import growth_factor, growth_pct, safe_divide, real_rate
from priceflow.plans.inflation import join_with_national_fallback

MIN_PAIRS = 3
# Exclusive upper bounds on the standardized precipitation index (SPI). The first matching class applies.
DROUGHT_CLASSES = {"extreme": -2.0, "severe": -1.5, "moderate": -1.0}
NO_DROUGHT = "none"


def fx_pass_through(
    changes: DataFrame, fx: DataFrame, market: str = HOME_MARKET, max_lag: int = 6
) -> DataFrame:
    """Regress each series' monthly inflation on the exchange rate change at each lag from 0 to `max_lag` months.

    `slope` is in percentage points of inflation per 1% FX change. `slope` and `correlation` are null if there are too
    few pairs or either variable is constant. `is_peak_lag` flags each series' highest correlation, with ties broken by
    the shorter lag.
    """
    fx_changes = (
        fx.filter(F.col("market") == market)
        .selectExpr("ref_month", "change_pct as fx_pct")
        .dropna()
    )
    # The FX side has only one row per month and lag, so it is small enough to broadcast.
    pairs = _filter_broad_index_changes(changes).join(
        F.broadcast(_explode_lags(fx_changes, max_lag)), "ref_month"
    )
    has_variance = (F.min("change_pct") < F.max("change_pct")) & (
        F.min("fx_pct") < F.max("fx_pct")
    )
    covariance = F.when(
        has_variance & (F.count("*") >= MIN_PAIRS), F.covar_pop("change_pct", "fx_pct")
    )
    series_cols = ["category_code", "region_id"]
    lag_stats = pairs.groupBy(*series_cols, "lag_months").agg(
        F.count("*").alias("pair_count"),
        safe_divide(
            covariance, F.stddev_pop("change_pct") * F.stddev_pop("fx_pct")
        ).alias("correlation"),
        safe_divide(covariance, F.var_pop("fx_pct")).alias("slope"),
    )
    # Round so that floating-point noise does not break ties between lags that fit equally well.
    rank_window = Window.partitionBy(*series_cols).orderBy(
        F.round("correlation", 9).desc_nulls_last(), "lag_months"
    )
    return lag_stats.withColumn(
        "is_peak_lag",
        (F.row_number().over(rank_window) == 1) & F.col("correlation").isNotNull(),
    )


def inflation_vs_growth(gdp: DataFrame, headline: DataFrame) -> DataFrame:
    """Return inflation, real year-over-year GDP growth and the business cycle phase per region and quarter.

    Falls back to national inflation when a region does not have all three months of a quarter.
    """
    key_cols = ["region_id", "quarter_start"]
    total_gdp = gdp.filter(
        (F.col("sector_code") == TOTAL_GDP_SECTOR)
        & (F.col("ref_month") == F.col("quarter_start"))
    )
    growth = total_gdp.dropna(subset="amount").selectExpr(
        *key_cols, "yoy_pct as nominal_growth_pct"
    )
    inflation = (
        _filter_broad_index_changes(headline)
        .groupBy("region_id", F.trunc("ref_month", "quarter").alias("quarter_start"))
        .agg(
            F.count("*").alias("months"),
            growth_pct(F.product(growth_factor("change_pct"))).alias(
                "quarter_inflation_pct"
            ),
            F.when(F.count("rate_12m_pct") == 3, F.avg("rate_12m_pct")).alias(
                "inflation_12m_pct"
            ),
        )
    )
    real_growth = real_rate("nominal_growth_pct", "inflation_12m_pct")
    return join_with_national_fallback(
        growth, inflation.filter("months = 3").drop("months"), ["quarter_start"]
    ).withColumns(
        {
            "real_growth_pct": real_growth,
            "phase": first_matching_key(
                {"contraction": real_growth < 0, "expansion": real_growth >= 0}
            ),
        }
    )


def drought_price_impact(
    changes: DataFrame, hubs: DataFrame, stations: DataFrame, max_lag: int = 3
) -> DataFrame:
    """Aggregate each farm item's monthly price changes by region and its hubs' drought class, at lags up to `max_lag`.

    `excess_points` is the mean change for a drought class minus the mean for months without a drought. Months with no
    drought data are excluded from both.
    """
    station_items = stations.select(
        "station_id", F.explode(F.array_distinct("item_codes")).alias("item_code")
    )
    item_spi = hubs.filter("is_closed and spi is not null").join(
        station_items, "station_id"
    )
    severity = first_matching_key(
        {name: F.avg("spi") < threshold for name, threshold in DROUGHT_CLASSES.items()}
    )
    item_drought = item_spi.groupBy("item_code", "ref_month").agg(
        severity.otherwise(NO_DROUGHT).alias("drought_class")
    )
    price_changes = _filter_broad_index_changes(changes).withColumnRenamed(
        "category_code", "item_code"
    )

    group_cols = ["item_code", "region_id", "lag_months"]
    baseline = F.max(
        F.when(F.col("drought_class") == NO_DROUGHT, F.col("mean_change_pct"))
    )
    return (
        price_changes.join(
            _explode_lags(item_drought, max_lag), ["item_code", "ref_month"]
        )
        .groupBy(*group_cols, "drought_class")
        .agg(
            F.count("*").alias("month_count"),
            F.avg("change_pct").alias("mean_change_pct"),
            F.max("change_pct").alias("max_change_pct"),
        )
        .withColumn(
            "baseline_change_pct", baseline.over(Window.partitionBy(*group_cols))
        )
        .withColumn(
            "excess_points", F.col("mean_change_pct") - F.col("baseline_change_pct")
        )
    )


def _filter_broad_index_changes(df: DataFrame) -> DataFrame:
    return df.filter(F.col("index_name") == BROAD).dropna(subset="change_pct")


def _explode_lags(df: DataFrame, max_lag: int) -> DataFrame:
    """Replicate each row per lag and shift `ref_month` forward, so a single equi-join covers all `lag_months`."""
    lagged = df.withColumn(
        "lag_months", F.explode(F.sequence(F.lit(0), F.lit(max_lag)))
    )
    return lagged.withColumn("ref_month", F.add_months("ref_month", "lag_months"))
