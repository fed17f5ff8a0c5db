"""Entry points for building fact and dimension tables from an input directory.

Functions that accept `output_dir` build marts: they publish to that directory (a scratch directory
by default) and return the published table.
"""

from pyspark.sql import DataFrame, SparkSession

from priceflow.codes import HOME_MARKET
from priceflow.loads.queries import create_store
from priceflow.plans import climate, markets, shops
from priceflow.plans.increment import refresh_inflation, update_monthly_table
from priceflow.plans.inflation import SERIES_MONTH_KEY
from priceflow.plans.warehouse import Warehouse
from priceflow.settings import DEMO, Settings
from priceflow.sinks.publish import publish_table
from priceflow.sources.feeds import COMMODITY_QUOTES, FX
from priceflow.sources.inputs import Inputs


def open_warehouse(spark: SparkSession, data_dir: str, settings: Settings) -> Warehouse:
    return Warehouse(Inputs(spark, data_dir, settings))


def current_observations(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return the latest version of each price-index observation, with its stable category code."""
    return open_warehouse(spark, data_dir, settings).current_observations


def inflation_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return one continuous monthly series per index, category and region across all baskets."""
    return open_warehouse(spark, data_dir, settings).inflation_monthly


def refresh_inflation_increment(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Store monthly inflation, load the fetched responses, and recompute only the affected months."""
    store = create_store(spark, data_dir, settings)
    update_monthly_table(store)
    return refresh_inflation(store)


def month_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return the month dimension shared by all fact tables."""
    return open_warehouse(spark, data_dir, settings).month_calendar


def basket_dimension(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each category's names and parents with their validity periods."""
    return publish_table(
        open_warehouse(spark, data_dir, settings).basket_dimension,
        "basket_dimension",
        output_dir,
    )


def inflation_fact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish monthly inflation with rolling statistics, lags and basket version, enforcing key uniqueness."""
    fact = open_warehouse(spark, data_dir, settings).inflation_fact
    return publish_table(fact, "inflation_fact", output_dir, key=SERIES_MONTH_KEY)


def product_timeline(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return each shop product's state after every event, applying events in effective-time order."""
    return open_warehouse(spark, data_dir, settings).product_timeline


def product_price_history(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the SCD Type 2 product dimension, rebuilt from the full change log."""
    history = open_warehouse(spark, data_dir, settings).product_price_history
    return publish_table(history, "product_price_history", output_dir)


def current_shop_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return the current price of each active product in the shops' database."""
    return shops.current_shop_prices(
        open_warehouse(spark, data_dir, settings).change_log
    )


def product_month_state(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return each product's month-end price, cost, margin and sales for every month it was active."""
    return open_warehouse(spark, data_dir, settings).product_month_state


def repricing_fact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each product's monthly inflation gap and the price increase to close it, enforcing key uniqueness."""
    fact = open_warehouse(spark, data_dir, settings).repricing_fact
    return publish_table(
        fact, "repricing_fact", output_dir, key=shops.PRODUCT_MONTH_KEY
    )


def shop_repricing(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return each product's monthly inflation gap with its shop, region, cost, price version and sales."""
    return open_warehouse(spark, data_dir, settings).shop_repricing


def commodity_fact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish monthly commodity prices with their trend, volatility and shocks."""
    return publish_table(
        open_warehouse(spark, data_dir, settings).commodity_fact,
        "commodity_fact",
        output_dir,
    )


def commodity_local_prices(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO,
    market: str = HOME_MARKET,
) -> DataFrame:
    """Return commodity prices in local currency, using the latest quote as of each exchange-rate date."""
    warehouse = open_warehouse(spark, data_dir, settings)
    return markets.local_prices(
        warehouse.source(COMMODITY_QUOTES), warehouse.source(FX.table), market
    )


def fx_daily_closes(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return each market's daily closing bid, ask and spread."""
    return markets.fx_daily_closes(
        open_warehouse(spark, data_dir, settings).source(FX.table)
    )


def fx_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return each market's monthly exchange rate with its trend and volatility."""
    return open_warehouse(spark, data_dir, settings).fx_monthly


def policy_rate_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return the monthly and 12-month interest accrued at each market's daily policy rate."""
    return open_warehouse(spark, data_dir, settings).policy_rate_monthly


def macro_fact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish exchange rate, interest, inflation and real interest per market and month."""
    return publish_table(
        open_warehouse(spark, data_dir, settings).macro_fact, "macro_fact", output_dir
    )


def gdp_fact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish GDP by month, for both the month's own quarter and the latest quarter published as of that month."""
    return publish_table(
        open_warehouse(spark, data_dir, settings).gdp_fact, "gdp_fact", output_dir
    )


def country_gdp_fact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish growth and nominal GDP per country and year."""
    return publish_table(
        open_warehouse(spark, data_dir, settings).country_gdp_fact,
        "country_gdp_fact",
        output_dir,
    )


def wage_fact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish minimum and living wages per region and month, both nominal and adjusted to today's prices."""
    return publish_table(
        open_warehouse(spark, data_dir, settings).wage_fact, "wage_fact", output_dir
    )


def ocean_phase_fact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each ocean zone's warm and cold phases, with lags and the month each became known."""
    return publish_table(
        open_warehouse(spark, data_dir, settings).ocean_phase_fact,
        "ocean_phase_fact",
        output_dir,
    )


def weather_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return one weather row per station and day, using modelled values only where measurements are pending."""
    return open_warehouse(spark, data_dir, settings).weather_daily


def weather_missing_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return each station's data gaps per month and variable, and whether they invalidate the month."""
    return climate.weather_missing_runs(
        open_warehouse(spark, data_dir, settings).source("station_days")
    )


def station_month_climate(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return each station's monthly temperature, rainfall and humidity, where enough days were recorded."""
    return open_warehouse(spark, data_dir, settings).station_months.drop(
        "last_official_day"
    )


def station_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return each station's monthly temperature and rainfall anomalies relative to prior years."""
    anomalies = climate.with_anomalies(
        open_warehouse(spark, data_dir, settings).station_months
    )
    metrics = [
        f"{variable}_{stat}"
        for variable in ("temp", "rain")
        for stat in ("normal", "years", "anomaly")
    ]
    return anomalies.select(*climate.STATION_MONTH_KEY, *metrics)


def drought_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return each station's three-month standardized precipitation index (SPI), in standard deviations."""
    scored = climate.with_drought_index(
        open_warehouse(spark, data_dir, settings).station_months
    )
    return scored.select(
        *climate.STATION_MONTH_KEY, "rain_3m_mm", "history_years", "spi"
    )


def climate_region_fact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish monthly climate, anomalies and drought for each price-index region."""
    fact = open_warehouse(spark, data_dir, settings).climate_region_fact
    return publish_table(fact, "climate_region_fact", output_dir)


def climate_hub_fact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish monthly climate, anomalies and drought for each farming hub."""
    return publish_table(
        open_warehouse(spark, data_dir, settings).climate_hub_fact,
        "climate_hub_fact",
        output_dir,
    )
