"""Predefined report queries that run against an input directory."""

from pyspark.sql import DataFrame, SparkSession

from priceflow.plans.queries import open_warehouse
from priceflow.plans.warehouse import Warehouse
from priceflow.reports import catalog, climate, influences, sales, shops
from priceflow.settings import DEMO, Settings


def repricing_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO,
    with_deleted: bool = True,
) -> DataFrame:
    """List every shop product with the minimum price increase needed to offset 12-month inflation."""
    warehouse = open_warehouse(spark, data_dir, settings)
    warehouse.keep("inflation_monthly", "product_instants", "shop_regions")
    repricing, history, basket = warehouse.get(
        "repricing", "product_price_history", "basket_dimension"
    )
    return shops.repricing_report(
        repricing, history, basket, settings.time_zone, with_deleted
    )


def climate_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Report the freshness and completeness of each region's weather data."""
    warehouse = open_warehouse(spark, data_dir, settings)
    return climate.climate_coverage(
        warehouse.climate_region_fact, warehouse.survey_regions
    )


def hub_last_closed_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return climate metrics for each agricultural hub's latest complete month."""
    warehouse = open_warehouse(spark, data_dir, settings)
    return climate.get_last_closed_month(
        warehouse.climate_hub_fact, warehouse.source("weather_stations")
    )


def food_inflation_vs_climate(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Compare each region's food inflation with its heat and drought metrics for the same month."""
    warehouse = open_warehouse(spark, data_dir, settings)
    return climate.food_vs_climate(
        warehouse.inflation_monthly, warehouse.climate_region_fact
    )


def compare_climate_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Compare the first four regions' temperature series and five hubs' drought series with the main ocean zone."""
    warehouse = open_warehouse(spark, data_dir, settings)
    warehouse.kept("station_climate")
    return climate.build_default_series_comparison(
        *warehouse.get("climate_region_fact", "climate_hub_fact", "ocean_phase_fact")
    )


def fx_pass_through(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Measure the strength and lag of exchange rate pass-through for every inflation series."""
    warehouse = open_warehouse(spark, data_dir, settings)
    return influences.fx_pass_through(warehouse.monthly_changes, warehouse.fx_monthly)


def inflation_vs_growth(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Report inflation per region and quarter, and whether the economy expanded or contracted."""
    return influences.inflation_vs_growth(
        *open_warehouse(spark, data_dir, settings).get("gdp_fact", "headline")
    )


def drought_price_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Report each farm item's excess price increase during and after droughts in its growing areas."""
    warehouse = open_warehouse(spark, data_dir, settings)
    changes, hubs = warehouse.get("monthly_changes", "climate_hub_fact")
    return influences.drought_price_impact(
        changes, hubs, warehouse.source("weather_stations")
    )


def sector_sales_vs_interest(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Compare the three-month change in real sales per region and sector with the change in the policy rate."""
    warehouse = open_warehouse(spark, data_dir, settings)
    return sales.sector_sales_vs_interest(
        *warehouse.get("product_sales", "monthly_changes", "policy_rate_monthly")
    )


def shop_basket_inflation(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Report each shop's basket inflation and required price increase alongside the interest rate."""
    warehouse = open_warehouse(spark, data_dir, settings)
    return sales.shop_basket_inflation(
        *warehouse.get("repriced_sales", "policy_rate_monthly")
    )


def _build_catalog(warehouse: Warehouse) -> DataFrame:
    return catalog.build_item_catalog(
        warehouse.named_inflation, warehouse.kept("basket_dimension")
    )


def item_catalog(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """List the items that have a forecast, with disambiguated names."""
    return _build_catalog(open_warehouse(spark, data_dir, settings))


def search_catalog(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return the top ten matching items for each search request."""
    warehouse = open_warehouse(spark, data_dir, settings)
    return catalog.search_catalog(
        _build_catalog(warehouse), warehouse.source("price_requests")
    )


def suggest_items(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return the top ten autocomplete suggestions for each input text."""
    warehouse = open_warehouse(spark, data_dir, settings)
    return catalog.suggest_items(
        _build_catalog(warehouse), warehouse.source("price_requests")
    )
