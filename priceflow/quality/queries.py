"""Entry points for running data quality checks and profiles on an input directory."""

from pyspark.sql import DataFrame, SparkSession

from priceflow.plans.queries import open_warehouse
from priceflow.quality import audits, profiles
from priceflow.settings import DEMO, Settings
from priceflow.sources.feeds import ACCOUNTS, COMMODITY_QUOTES


def check_unique_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """List duplicate keys in the source tables and the two main fact tables."""
    return audits.find_duplicate_keys(open_warehouse(spark, data_dir, settings))


def check_column_contracts(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Count not-null and accepted-values violations for each column contract."""
    return audits.count_column_violations(open_warehouse(spark, data_dir, settings))


def check_references(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """List orphaned foreign keys, and stations assigned to both a region and a hub."""
    return audits.find_orphan_ids(open_warehouse(spark, data_dir, settings))


def check_value_rules(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """List invalid or implausible inflation, weather and market values."""
    return audits.find_implausible_values(open_warehouse(spark, data_dir, settings))


def check_climate_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """List invalid monthly climate values for regions, hubs and ocean zones."""
    tables = open_warehouse(spark, data_dir, settings)
    tables.kept("station_climate")
    return audits.find_implausible_climate(
        tables.climate_region_fact, tables.climate_hub_fact, tables.ocean_phase_fact
    )


def check_series_continuity(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """List the months that are missing from each region's headline inflation."""
    return audits.find_headline_gaps(open_warehouse(spark, data_dir, settings).headline)


def check_long_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """List the months that are missing from the national headline after splicing all its sources."""
    return audits.find_long_series_gaps(
        open_warehouse(spark, data_dir, settings).national_headline
    )


def check_spliced_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """List the gaps that remain in any series after splicing all its sources."""
    return audits.find_spliced_gaps(
        open_warehouse(spark, data_dir, settings).inflation_monthly
    )


def check_complete_panels(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """List the regions and months with missing price-index cells."""
    return audits.find_incomplete_panels(
        open_warehouse(spark, data_dir, settings).source("index_observations")
    )


def check_group_weights(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """List the regions and months whose total group weight differs from 100 by more than 0.5 percentage points."""
    return audits.find_unbalanced_weights(
        open_warehouse(spark, data_dir, settings).named_inflation
    )


def check_rate_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """List the published 12-month rates that do not match the compounded monthly changes."""
    return audits.find_unreconciled_rates(
        open_warehouse(spark, data_dir, settings).inflation_monthly
    )


def check_version_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """List the basket and product versions that overlap an earlier one."""
    tables = open_warehouse(spark, data_dir, settings)
    return audits.find_overlapping_versions(
        *tables.keep("basket_dimension", "product_price_history")
    )


def check_publication_leakage(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Count the GDP values each view exposes before publication. The model view must have none."""
    return audits.count_gdp_leakage(open_warehouse(spark, data_dir, settings).gdp_fact)


def check_sensitive_data(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """List the change records that contain PII, before and after pseudonymization."""
    return audits.audit_sensitive_changes(
        open_warehouse(spark, data_dir, settings).change_log, settings.secret
    )


def profile_index_store(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Profile the stored observations of each price-index source using exact counts."""
    return profiles.profile_observations(
        open_warehouse(spark, data_dir, settings).source("index_observations")
    )


def profile_distinct_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Estimate distinct regions, series and cells per source and year in a single pass."""
    return profiles.estimate_distinct(
        open_warehouse(spark, data_dir, settings).source("index_observations")
    )


def profile_accounts_store(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Profile each region's loaded quarterly accounts."""
    return profiles.profile_accounts(
        open_warehouse(spark, data_dir, settings).source(ACCOUNTS.table)
    )


def profile_commodity_store(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Profile the loaded price series of each commodity in the catalog."""
    tables = open_warehouse(spark, data_dir, settings)
    return profiles.profile_commodities(
        tables.source(COMMODITY_QUOTES), tables.source("commodity_catalog")
    )
