"""Entry points for loads. Each reads an input directory and loads it into a new scratch store."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from priceflow.loads import basket_history, feeds, wholesale
from priceflow.loads.backfill import plan_refetch
from priceflow.loads.store import Store
from priceflow.runtime import create_scratch_dir, spread
from priceflow.settings import DEMO, Settings
from priceflow.sources import price_lists
from priceflow.sources.feeds import (
    COUNTRY,
    DECODERS,
    FX,
    OCEAN,
    POLICY_RATE,
    PRICE_INDEX,
    WAGE,
    decode_feed,
)
from priceflow.sources.inputs import Inputs
from priceflow.sources.responses import get_rejected_responses
from priceflow.sources.statistics import get_price_validation_results


def create_store(spark: SparkSession, data_dir: str, settings: Settings) -> Store:
    return Store(Inputs(spark, data_dir, settings), create_scratch_dir(spark, "store"))


def validate_price_responses(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return the validation result of each price-index response, including any rejection reason."""
    return get_price_validation_results(
        decode_feed(Inputs(spark, data_dir, settings), PRICE_INDEX.name)
    )


def ingest_price_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Load price-index responses and return the values that were not already in the observations table."""
    return feeds.load_price_index(create_store(spark, data_dir, settings))


def ingest_price_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Load price-index responses, recording every change so that a reverted value becomes current again."""
    store = Store(
        Inputs(spark, data_dir, settings),
        create_scratch_dir(spark, "store"),
        keep_returns=True,
    )
    return feeds.load_price_index(store)


def ingest_basket_metadata(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Load basket responses and return the new category versions."""
    return feeds.load_basket_metadata(create_store(spark, data_dir, settings)).drop(
        "response_id"
    )


def sync_basket_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Build a monthly SCD Type 2 history of category names and parents from basket snapshots."""
    return basket_history.sync_basket_history(create_store(spark, data_dir, settings))


def archive_responses(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Archive the payloads of all feeds by content hash and return their metadata."""
    store = create_store(spark, data_dir, settings)
    feeds.archive_payloads(store, store.inputs.table("source_responses"))
    return feeds.read_archived_payloads(store).drop("body")


def rejected_responses(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return the responses from all feeds that a load would quarantine, with their rejection reasons."""
    inputs = Inputs(spark, data_dir, settings)
    return reduce(
        DataFrame.unionByName,
        [get_rejected_responses(decode_feed(inputs, feed)) for feed in DECODERS],
    )


def plan_index_refetch(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return the ranges to refetch from the statistics office: each region's missing and most recent months."""
    return plan_refetch(
        Inputs(spark, data_dir, settings).table("index_observations"), settings.as_of
    )


def ingest_quarterly_accounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Load every published version of quarterly GDP per region and sector."""
    return feeds.load_quarterly_accounts(create_store(spark, data_dir, settings))


def ingest_commodity_quotes(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Load the latest valid price series for each commodity."""
    return feeds.load_commodity_quotes(create_store(spark, data_dir, settings))


def ingest_fx_bulletins(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Load each distinct exchange-rate bulletin, including corrections."""
    return feeds.load_series(create_store(spark, data_dir, settings), FX)


def ingest_policy_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Load every published version of the daily policy rates."""
    return feeds.load_series(create_store(spark, data_dir, settings), POLICY_RATE)


def ingest_country_indicators(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Load every published version of all countries' yearly indicators."""
    return feeds.load_series(create_store(spark, data_dir, settings), COUNTRY)


def ingest_wage_pages(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Load every published version of the monthly minimum and living wages."""
    return feeds.load_series(create_store(spark, data_dir, settings), WAGE)


def ingest_ocean_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Load every published version of the ocean zones' temperature anomalies."""
    return feeds.load_series(create_store(spark, data_dir, settings), OCEAN)


def ingest_station_catalog(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Load station lists and return the latest record for each station."""
    return feeds.load_station_catalog(create_store(spark, data_dir, settings))


def upsert_daily_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Upsert daily readings and return the latest reading for each station and day."""
    return feeds.load_daily_readings(create_store(spark, data_dir, settings))


def ingest_provisional_weather(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Load daily readings from the weather model and return those that are new or revised."""
    return feeds.load_provisional_weather(create_store(spark, data_dir, settings))


def parse_price_lists(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Parse the uploaded price lists and return the prices from files with no invalid lines."""
    files = spread(Inputs(spark, data_dir, settings).table("price_list_files"))
    return price_lists.get_accepted_prices(price_lists.read_price_lists(files))


def import_price_lists(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Apply the uploaded price lists in order and return the wholesale price history."""
    return wholesale.price_history(
        wholesale.import_price_lists(create_store(spark, data_dir, settings))
    )


def price_list_import_log(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Apply the uploaded price lists and return a log of what each added, or where and why it failed."""
    return wholesale.import_price_lists(create_store(spark, data_dir, settings))[
        "imports"
    ]


def current_wholesale_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return each wholesale product's effective price on the as-of date."""
    inputs = Inputs(spark, data_dir, settings)
    tables = wholesale.merge_price_lists(
        spread(inputs.table("price_list_files")), inputs.table("basket_categories")
    )
    return wholesale.get_effective_prices(tables, settings.as_of)
