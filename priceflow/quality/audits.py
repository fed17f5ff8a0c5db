"""Data quality checks specific to the warehouse tables."""

from collections.abc import Mapping
from functools import partial
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceflow.codes import (
    BROAD,
    CATEGORY_LEVELS,
    FIRST_BASKET_MONTH,
    HEADLINE,
    LONG_SERIES_SOURCE,
    LOW_INCOME,
)
from priceflow.functions.columns import named_struct
from priceflow.functions.dates import month_count
from priceflow.functions.distributions import SCORE_LIMIT
from priceflow.operators.matching import union_sources
from priceflow.plans.economy import GDP_PUBLICATION_LAG
from priceflow.plans.inflation import (
    CELL_KEY,
    FACT_COLUMNS,
    IS_NATIONAL_HEADLINE,
    SERIES_KEY,
    SERIES_MONTH_KEY,
    national_headline,
)
from priceflow.plans.shops import PRODUCT_MONTH_KEY, STATE_COLUMNS
from priceflow.plans.warehouse import Warehouse
from priceflow.quality import checks
from priceflow.runtime import run_concurrently
from priceflow.sinks.table_set import ROW_COUNT
from priceflow.sources.change_log import (
    CHANGE_KEY,
    OPERATIONS,
    SHOP_TABLES,
    pseudonymize_changes,
)
from priceflow.sources.inputs import SCHEMAS
from priceflow.sources.ocean import MAX_ANOMALY

WEIGHT_TOLERANCE = 0.5
RATE_TOLERANCE = 0.05
RECONCILED_SINCE = "2013-01-01"

# Rule name -> SQL condition that matches violating rows. A month has at most 23 trading days.
INFLATION_RULES = {
    "change_floor": "change_pct <= -100",
    "change_size": "abs(change_pct) > 500",
    "headline_size": f"category_code = '{HEADLINE}' and abs(change_pct) > 5",
}
WEATHER_RULES = {
    "temp_order": "temp_min > temp_max",
    "rain_negative": "rain_mm < 0",
    "humidity_range": "humidity_mean not between 0 and 100",
}
COMMODITY_RULES = {
    "price_not_positive": "mean_price <= 0",
    "quote_days": "observed_count > case frequency when 'daily' then 23 when 'monthly' then 1 end",
}
FX_RULES = {
    "fx_range": "least(mean_ask, close_ask) <= 1 or greatest(mean_ask, close_ask) > 20",
    "fx_days": "fx_days not between 1 and 23",
}
INTEREST_RULES = {
    "rate_range": "end_annual_pct not between 0 and 100",
    "rate_days": "rate_days not between 1 and 23",
}
CLIMATE_RULES = {
    **WEATHER_RULES,
    "coverage_range": "coverage not between 0 and 1",
    "provisional_days": "provisional_days > recorded_days",
    "spi_range": f"abs(spi) > {SCORE_LIMIT}",
}
OCEAN_RULES = {"anomaly_range": f"abs(anomaly) > {MAX_ANOMALY}"}
FORECAST_RULES = {
    "target_month": "target_month != add_months(base_month, 1)",
    "finite_prediction": "(abs(predicted_pct) < double('inf')) is not true",
    "negative_error": "typical_error_pct < 0",
}

# Table name -> (non-nullable columns, accepted values by column).
COLUMN_CONTRACTS = {
    "current_observations": (["category_code"], {}),
    "inflation_fact": (
        ["version_id", "change_pct"],
        {"index_name": (BROAD, LOW_INCOME), "rate_origin": ("published", "computed")},
    ),
    "shop_changes": (["record_id"], {"op": OPERATIONS, "table_name": SHOP_TABLES}),
    "product_price_history": (STATE_COLUMNS, {}),
    "basket_categories": ([], {"category_level": CATEGORY_LEVELS}),
}
ViolationCounts = Mapping[str, Mapping[str, int]]

PRIVATE_COLUMN_PATTERN = "shop|product|tax"
SENSITIVE_PATTERNS = {
    "banned_field": '"tax_id"|trade_name',
    "tax_number": r"(?<!\w)\d{14}(?!\w)",
}


class PrivateDataExposedError(RuntimeError):
    """Raised when a public table has columns containing private shop data."""


def find_duplicate_keys(tables: Warehouse) -> DataFrame:
    """Find duplicate business keys, which indicate revisions or replays in source tables and errors in fact tables."""
    source_keys = {
        "index_observations": CELL_KEY,
        "basket_categories": ("source_id", "category_id"),
        "station_days": ("station_id", "obs_date"),
        "shop_changes": CHANGE_KEY,
    }
    tables.keep("inflation_monthly", "product_instants", "shop_regions")
    duplicates = {
        name: checks.check_unique(tables.source(name), key)
        for name, key in source_keys.items()
    }
    return union_sources(duplicates, "dataset").union(find_duplicate_fact_keys(tables))


def find_duplicate_fact_keys(tables: Warehouse) -> DataFrame:
    keys = {"inflation_fact": SERIES_MONTH_KEY, "repricing_fact": PRODUCT_MONTH_KEY}
    duplicates = {
        name: checks.check_unique(fact, keys[name])
        for name, fact in zip(keys, tables.get(*keys))
    }
    return union_sources(duplicates, "dataset")


def count_column_violations(
    tables: Warehouse, write_metrics: ViolationCounts = MappingProxyType({})
) -> DataFrame:
    """Count not-null and accepted-values violations in each column the marts depend on.

    Tables in `write_metrics` are not rescanned, as their `contract_violation_conditions` were counted on write.
    """

    def check_table(name: str) -> DataFrame:
        if name in write_metrics:
            violations = {
                label: write_metrics[name][label]
                for label in contract_violation_conditions(name)
            }
            return checks.check_columns_from_counts(
                tables.spark, write_metrics[name][ROW_COUNT], violations
            )
        df = tables.source(name) if name in SCHEMAS else getattr(tables, name)
        return checks.check_columns(df, *COLUMN_CONTRACTS[name])

    summaries = run_concurrently(
        tables.spark, {name: partial(check_table, name) for name in COLUMN_CONTRACTS}
    )
    return union_sources(summaries, "dataset")


def contract_violation_conditions(name: str) -> dict[str, Column]:
    return checks.column_violation_conditions(*COLUMN_CONTRACTS.get(name, ()))


def find_orphan_ids(tables: Warehouse) -> DataFrame:
    """Find foreign keys missing from their lookup table, and stations assigned to both a region and a hub."""
    observations = tables.source("index_observations")
    stations = tables.source("weather_stations")
    symbols = (
        tables.source("source_responses")
        .filter("feed = 'commodity'")
        .selectExpr("subject as symbol")
    )
    foreign_keys = {
        "observation_region": (observations, "survey_regions", ["region_id"]),
        "observation_category": (
            observations,
            "basket_categories",
            ["source_id", "category_id"],
        ),
        "reading_station": (
            tables.source("station_days"),
            "weather_stations",
            ["station_id"],
        ),
        "station_region": (stations, "survey_regions", ["region_id"]),
        "commodity_symbol": (symbols, "commodity_catalog", ["symbol"]),
    }
    orphans = {
        rule: checks.check_references(df, tables.source(lookup), key)
        for rule, (df, lookup, key) in foreign_keys.items()
    }
    dual_role_stations = stations.dropna(subset=["region_id", "hub_name"]).selectExpr(
        "station_id as key_text", "1L as row_count"
    )
    return union_sources({**orphans, "station_in_both": dual_role_stations}, "rule")


def find_rule_violations(
    df: DataFrame,
    rules: dict[str, str],
    series_keys: list[str],
    date_col: str = "ref_month",
) -> DataFrame:
    """Return one row per rule violation, with its series key and date."""
    violations = checks.check_rules(
        df, {name: F.expr(condition) for name, condition in rules.items()}
    )
    return violations.select(
        "rule",
        checks.concat_key(series_keys).alias("series_key"),
        F.col(date_col).alias("ref_date"),
    )


def find_implausible_inflation(monthly: DataFrame) -> DataFrame:
    """Find out-of-range monthly changes, skipping the years before the first basket, which include real hyperinflation."""
    return find_rule_violations(
        monthly.filter(F.col("ref_month") >= FIRST_BASKET_MONTH),
        INFLATION_RULES,
        list(SERIES_KEY),
    )


def find_implausible_values(tables: Warehouse) -> DataFrame:
    """Find rule violations in the inflation, daily weather and market tables."""
    frequencies = tables.source("commodity_catalog").select("symbol", "frequency")
    return (
        find_implausible_inflation(tables.inflation_monthly)
        .unionByName(
            find_rule_violations(
                tables.weather_daily, WEATHER_RULES, ["station_id"], "obs_date"
            )
        )
        .unionByName(
            find_rule_violations(
                tables.commodity_fact.join(frequencies, "symbol"),
                COMMODITY_RULES,
                ["symbol"],
            )
        )
        .unionByName(find_rule_violations(tables.fx_monthly, FX_RULES, ["market"]))
        .unionByName(
            find_rule_violations(tables.policy_rate_monthly, INTEREST_RULES, ["market"])
        )
    )


def find_implausible_climate(
    regions: DataFrame, hubs: DataFrame, ocean: DataFrame
) -> DataFrame:
    """Find rule violations in the monthly climate fact tables."""
    violations = {
        "climate_region_fact": find_rule_violations(
            regions, CLIMATE_RULES, ["region_id"]
        ),
        "climate_hub_fact": find_rule_violations(hubs, CLIMATE_RULES, ["station_id"]),
        "ocean_phase_fact": find_rule_violations(ocean, OCEAN_RULES, ["ocean_zone"]),
    }
    return union_sources(violations, "dataset")


def find_headline_gaps(monthly: DataFrame) -> DataFrame:
    """Find months missing from each region's headline series in the basket sources."""
    headline = monthly.filter(
        f"category_code = '{HEADLINE}' and source_id != {LONG_SERIES_SOURCE}"
    )
    return checks.check_continuity(headline, ["index_name"], ["region_id"])


def find_long_series_gaps(monthly: DataFrame) -> DataFrame:
    """Find months with no `change_pct` in the spliced national headline, which inflation-adjusted values depend on."""
    headline = national_headline(monthly).filter("change_pct is not null")
    return checks.check_continuity(headline, ["index_name"], ["region_id"]).drop(
        "problem"
    )


def find_spliced_gaps(monthly: DataFrame) -> DataFrame:
    """Find missing month ranges within each spliced series, with the source before and after each gap."""
    next_row = F.lead(F.struct("ref_month", "source_id")).over(
        Window.partitionBy(*SERIES_KEY).orderBy("ref_month")
    )
    gap_start = F.add_months("ref_month", 1)
    gap_end = F.add_months("following.ref_month", -1)
    return (
        monthly.withColumn("following", next_row)
        .filter(gap_start <= gap_end)
        .select(
            *SERIES_KEY,
            gap_start.alias("first_missing"),
            gap_end.alias("last_missing"),
            month_count(gap_start, gap_end).alias("month_count"),
            F.col("source_id").alias("source_before"),
            F.col("following.source_id").alias("source_after"),
            F.expr(IS_NATIONAL_HEADLINE).alias("is_national_headline"),
        )
    )


def find_incomplete_panels(observations: DataFrame) -> DataFrame:
    """Find source, month and region groups in which a variable is missing for some categories."""
    return checks.check_complete_panel(
        observations,
        ["source_id", "ref_month", "region_id"],
        "variable_id",
        "category_id",
    )


def find_unbalanced_weights(fact: DataFrame) -> DataFrame:
    """Find months in which a region's group weights do not sum to 100 within `WEIGHT_TOLERANCE`."""
    groups = fact.filter("category_level = 'group'")
    sums = checks.check_sums(
        groups,
        ["index_name", "region_id", "ref_month"],
        "weight_pct",
        100,
        WEIGHT_TOLERANCE,
    )
    return sums.withColumnsRenamed(
        {"part_count": "group_count", "part_sum": "weight_sum"}
    )


def find_unreconciled_rates(monthly: DataFrame) -> DataFrame:
    """Find headline and group rows whose published 12-month rate differs from the compounded monthly changes."""
    rates = monthly.filter(
        f"""ref_month >= date '{RECONCILED_SINCE}' and rate_origin = 'published'
            and (category_code = '{HEADLINE}' or length(category_code) = 1)"""
    ).selectExpr(
        *SERIES_MONTH_KEY,
        "rate_12m_pct as published_pct",
        "computed_12m_pct as computed_pct",
    )
    return checks.check_reconciled(
        rates, "published_pct", "computed_pct", RATE_TOLERANCE
    )


def find_overlapping_versions(basket: DataFrame, products: DataFrame) -> DataFrame:
    """Find category and product versions whose validity interval overlaps an earlier version."""
    dimensions = {
        "basket": basket.withColumn(
            "entity", F.concat_ws("-", "index_name", "category_code")
        ),
        "product": products.withColumn("entity", F.col("product_id").cast("string")),
    }
    return union_sources(
        {
            name: checks.check_no_overlap(df, ["entity"])
            for name, df in dimensions.items()
        },
        "dimension",
    )


def count_gdp_leakage(gdp: DataFrame) -> DataFrame:
    """Count GDP values that appear before their publication month, per region and view."""
    views = {
        "dashboard": ("amount", "quarter_start"),
        "model": ("published_amount", "published_quarter"),
    }
    view_metrics = [
        named_struct(
            view_name=F.lit(name),
            **checks.leakage_aggregates(value_col, period_col, GDP_PUBLICATION_LAG),
        )
        for name, (value_col, period_col) in views.items()
    ]
    return (
        gdp.groupBy("region_id")
        .agg(F.array(*view_metrics).alias("views"))
        .select("region_id", F.inline("views"))
    )


def find_invalid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Find forecasts with a target other than the next month, a null or non-finite prediction, or a negative error."""
    return checks.check_rules(
        forecasts,
        {name: F.expr(condition) for name, condition in FORECAST_RULES.items()},
    )


def require_no_private_columns(name: str, columns: list[str] | tuple[str, ...]) -> None:
    if private_cols := checks.find_banned_columns(columns, PRIVATE_COLUMN_PATTERN):
        raise PrivateDataExposedError(
            f"{name} is public but has the columns {', '.join(private_cols)}"
        )


def audit_sensitive_changes(change_log: DataFrame, secret: str) -> DataFrame:
    """Find changes exposing a tax ID or shop name before and after pseudonymization, without returning the PII."""
    require_no_private_columns("inflation_fact", FACT_COLUMNS)
    stages = {"raw": change_log, "stored": pseudonymize_changes(change_log, secret)}
    return union_sources(
        {stage: find_pii_changes(changes) for stage, changes in stages.items()}, "stage"
    )


def find_pii_changes(change_log: DataFrame) -> DataFrame:
    def matches_either_image(pattern: str) -> Column:
        return F.col("before_image").rlike(pattern) | F.col("after_image").rlike(
            pattern
        )

    conditions = {
        rule: matches_either_image(pattern)
        for rule, pattern in SENSITIVE_PATTERNS.items()
    }
    return (
        checks.check_rules(change_log, conditions)
        .select(*CHANGE_KEY, "rule")
        .distinct()
    )
