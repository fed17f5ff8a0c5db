"""Monthly inflation, the basket dimension and the main fact table, built from stored price-index values."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceflow.codes import (
    BROAD,
    HEADLINE,
    LONG_SERIES_SOURCE,
    LOW_INCOME,
    LOW_INCOME_SOURCE,
    MEASURE_VARIABLES,
    NATIONAL,
    SOURCE_VARIABLES,
)
from priceflow.functions.columns import alias_columns
from priceflow.functions.dates import local_month, month_sequence, utc_date
from priceflow.functions.text import trim_whitespace
from priceflow.operators.history import scd2_from_coverage
from priceflow.operators.joins import fallback_join, interval_join
from priceflow.operators.skew import colocate, range_partition
from priceflow.operators.versions import get_latest_records, number_versions
from priceflow.operators.windows import MonthlySeries
from priceflow.sources.responses import INGESTION_ORDER

CELL_KEY = ("source_id", "ref_month", "region_id", "variable_id", "category_id")
INDEX_CATEGORY_KEY = ("index_name", "category_code")
SERIES_KEY = (*INDEX_CATEGORY_KEY, "region_id")
SERIES_MONTH_KEY = (*SERIES_KEY, "ref_month")

FACT_COLUMNS = (
    *SERIES_MONTH_KEY,
    *(
        "version_id",
        "category_level",
        "source_id",
        "change_pct",
        "ytd_pct",
        "rate_12m_pct",
        "rate_origin",
    ),
    *(
        "weight_pct",
        "index_level",
        "mean_3m_pct",
        "mean_6m_pct",
        "mean_12m_pct",
        "stddev_12m_pct",
    ),
    *("lag_1_pct", "lag_2_pct", "lag_3_pct"),
)

# Sort order of the fact table, both across and within files.
FACT_SORT_COLUMNS = ("category_code", "region_id", "index_name")

IS_NATIONAL_HEADLINE = f"index_name = '{BROAD}' and category_code = '{HEADLINE}' and region_id = {NATIONAL}"
YEARLY_RATE_EXPRS = (
    "coalesce(published_12m_pct, computed_12m_pct) as rate_12m_pct",
    """case when published_12m_pct is not null then 'published'
            when computed_12m_pct is not null then 'computed' end as rate_origin""",
)
_SPLICED_COLUMNS = (
    *SERIES_MONTH_KEY,
    "source_id",
    "change_pct",
    "ytd_pct",
    "weight_pct",
    "index_level",
)
_COVERAGE_KEY = (*INDEX_CATEGORY_KEY, "source_id")

FIRST_CALENDAR_MONTH = date(1979, 1, 1)
UNLISTED_HEADLINE = {
    "category_name": "General index",
    "category_level": "headline",
    "version_no": 1,
}


def get_current_codes(categories: DataFrame) -> DataFrame:
    """Return the current mapping from source-specific category ids to stable category codes."""
    latest_code = F.max(F.struct("ingested_at", "category_name", "category_code"))[
        "category_code"
    ]
    return categories.groupBy("source_id", "category_id").agg(
        latest_code.alias("category_code")
    )


def resolve_codes(cells: DataFrame, categories: DataFrame) -> DataFrame:
    """Add `index_name` and `category_code`. Rows with an unmatched category are kept with a null code."""
    source = F.col("source_id")
    return cells.join(
        get_current_codes(categories), ["source_id", "category_id"], "left"
    ).withColumns(
        {
            "index_name": F.when(source == LOW_INCOME_SOURCE, LOW_INCOME).otherwise(
                BROAD
            ),
            "category_code": F.when(source == LONG_SERIES_SOURCE, HEADLINE).otherwise(
                F.col("category_code")
            ),
        }
    )


def get_latest_cells(observations: DataFrame) -> DataFrame:
    """Return each cell's latest version and `version_count`, even if that version retracts the value."""
    versions = observations.select(
        *CELL_KEY, "obs_value", "raw_value", *INGESTION_ORDER
    )
    return get_latest_records(
        colocate(versions, CELL_KEY),
        CELL_KEY,
        INGESTION_ORDER,
        count_as="version_count",
    )


def enrich_cells(cells: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the category code and an `is_observed` flag to the latest cells for downstream consumers."""
    is_observed = F.col("obs_value").isNotNull().alias("is_observed")
    return resolve_codes(cells, categories).select(
        *CELL_KEY,
        "category_code",
        "obs_value",
        "raw_value",
        is_observed,
        "version_count",
        "ingested_at",
    )


def splice_sources(
    resolved: DataFrame, measures: Sequence[str] | None = None
) -> DataFrame:
    """Pivot the latest values from all sources into one row per series and month, with a column per measure.

    Rates of change come from a basket source when available, falling back to the long headline series.
    If `measures` is given, only their variables are read, so months with none of them are omitted.
    """
    # Cast to double before the shuffle, since high-precision decimals are slow to copy.
    versions = filter_spliceable(resolved, measures).withColumn(
        "value", F.col("obs_value").cast("double")
    )
    latest_values = (
        colocate(versions, SERIES_KEY)
        .groupBy(
            "region_id",
            "category_id",
            "ref_month",
            "variable_id",
            "source_id",
            *INDEX_CATEGORY_KEY,
        )
        .agg(F.max_by("value", F.struct(*INGESTION_ORDER)).alias("value"))
        .filter("value is not null")
    )
    return latest_values.groupBy(*SERIES_MONTH_KEY).agg(
        *alias_columns(splice_aggregates(measures or MEASURE_VARIABLES))
    )


def filter_spliceable(
    resolved: DataFrame, measures: Sequence[str] | None = None
) -> DataFrame:
    """Keep observations with a known source, category and variable, restricted to `measures` if given."""
    variable_groups = (
        [MEASURE_VARIABLES[name] for name in measures]
        if measures
        else SOURCE_VARIABLES.values()
    )
    variables = sorted({variable for ids in variable_groups for variable in ids})
    filtered = resolved.filter(
        F.col("source_id").isin(*SOURCE_VARIABLES)
        & F.col("variable_id").isin(*variables)
    )
    return filtered.filter("category_code is not null")


def splice_aggregates(measures: Iterable[str]) -> dict[str, Column]:
    """Build the aggregates that pick a series-month's `source_id` and pivot its `value` into each measure."""
    source = F.col("source_id")
    is_basket_source = source != LONG_SERIES_SOURCE

    def aggregate_measure(name: str) -> Column:
        value = F.when(
            F.col("variable_id").isin(*MEASURE_VARIABLES[name]), F.col("value")
        )
        if name in ("weight_pct", "index_level"):
            return F.max(value)
        return F.coalesce(F.max(F.when(is_basket_source, value)), F.max(value))

    preferred_source = F.coalesce(
        F.min(F.when(is_basket_source, source)), F.lit(LONG_SERIES_SOURCE)
    )
    return {
        "source_id": preferred_source,
        **{name: aggregate_measure(name) for name in measures},
    }


def inflation_monthly(resolved: DataFrame) -> DataFrame:
    """Splice the sources and add a 12-month rate, compounding monthly changes where no rate is published."""
    return with_yearly_rate(splice_sources(resolved))


def with_yearly_rate(spliced: DataFrame) -> DataFrame:
    computed = spliced.withColumn(
        "computed_12m_pct", MonthlySeries(*SERIES_KEY).rolling_compound("change_pct")
    )
    return computed.selectExpr(
        *_SPLICED_COLUMNS, "computed_12m_pct", *YEARLY_RATE_EXPRS
    )


def select_spliced_columns(monthly: DataFrame) -> DataFrame:
    """Restore the input schema of `with_yearly_rate`, dropping values derived from other months."""
    return monthly.selectExpr(
        *_SPLICED_COLUMNS,
        "if(rate_origin = 'published', rate_12m_pct, null) as published_12m_pct",
    )


def source_coverage(monthly: DataFrame) -> DataFrame:
    """Return the first and last month with data per source and category, across all regions."""
    grouped = monthly.groupBy(*_COVERAGE_KEY)
    return grouped.agg(
        F.min("ref_month").alias("first_month"), F.max("ref_month").alias("last_month")
    )


def build_basket_versions(
    coverage: DataFrame, categories: DataFrame, time_zone: str
) -> DataFrame:
    """Build SCD Type 2 versions per category and source, valid over the months that the source covers.

    A rename takes effect in the local month in which it was first seen. `index_end` is the index's last month.
    """
    category_versions = number_versions(
        categories,
        ["source_id", "category_code"],
        ["ingested_at", "category_name", "category_id", "parent_code"],
    )
    joined = (
        coverage.withColumn(
            "index_end", F.max("last_month").over(Window.partitionBy("index_name"))
        )
        .join(category_versions, ["source_id", "category_code"], "left")
        .fillna(UNLISTED_HEADLINE)
    )
    versions = scd2_from_coverage(
        joined.withColumn("seen_month", local_month("ingested_at", time_zone)),
        _COVERAGE_KEY,
    )
    return versions.withColumns(
        {
            "version_id": F.concat_ws("-", *_COVERAGE_KEY, "version_no"),
            "category_name": trim_whitespace("category_name"),
        }
    )


def basket_dimension(
    monthly: DataFrame, categories: DataFrame, time_zone: str
) -> DataFrame:
    """Return basket versions with their first and last national weights. Current versions have a null `valid_to`."""
    versions = build_basket_versions(source_coverage(monthly), categories, time_zone)
    weights = (
        monthly.filter(F.col("region_id") == NATIONAL)
        .groupBy(*INDEX_CATEGORY_KEY)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("ref_month", "weight_pct"))
            ).alias("weights")
        )
    )
    return versions.join(weights, list(INDEX_CATEGORY_KEY), "left").selectExpr(
        *(
            "version_id",
            *_COVERAGE_KEY,
            "version_no",
            "category_name",
            "parent_code",
            "category_level",
            "valid_from",
        ),
        "if(valid_to > index_end, null, valid_to) as valid_to",
        "try_element_at(weights, valid_from) as first_weight_pct",
        "try_element_at(weights, add_months(valid_to, -1)) as last_weight_pct",
    )


def get_labelled_month(
    resolved: DataFrame, versions: DataFrame, month: date | None
) -> DataFrame:
    """Return one month's inflation with category names and levels, reading only the trailing 12 months."""
    end_month = F.lit(month).cast("date")
    trailing_year = inflation_monthly(
        resolved.filter(
            F.col("ref_month").between(F.add_months(end_month, -11), end_month)
        )
    )
    return with_basket_version(
        trailing_year.filter(F.col("ref_month") == end_month), versions
    )


def with_basket_version(monthly: DataFrame, basket: DataFrame) -> DataFrame:
    """Add the id, level and name of the category version in effect in each row's month."""
    versions = basket.select(
        *INDEX_CATEGORY_KEY,
        "valid_from",
        "valid_to",
        "version_id",
        "category_level",
        "category_name",
    )
    return interval_join(monthly, versions, INDEX_CATEGORY_KEY, "ref_month")


def inflation_fact(monthly: DataFrame, basket: DataFrame) -> DataFrame:
    """Build the inflation fact table with full-window rolling statistics, lags and each month's basket version.

    The windows share one shuffle, range-partitioned by `FACT_SORT_COLUMNS`. Output files are therefore sorted at no
    extra cost, and Parquet statistics let queries for a single series or category skip nearly all of them.
    """
    series = MonthlySeries(*FACT_SORT_COLUMNS)
    window_columns = {
        **{
            f"mean_{months}m_pct": series.rolling_mean("change_pct", months)
            for months in (3, 6, 12)
        },
        "stddev_12m_pct": series.rolling_stddev("change_pct", 12),
        **{
            f"lag_{months}_pct": series.calendar_lag("change_pct", months)
            for months in (1, 2, 3)
        },
    }
    # Range partitioning evaluates its input twice, so join the small basket dimension afterwards.
    partitioned = range_partition(monthly, FACT_SORT_COLUMNS).withColumns(
        window_columns
    )
    return (
        with_basket_version(partitioned, basket)
        .select(*FACT_COLUMNS)
        .sortWithinPartitions(*FACT_SORT_COLUMNS)
    )


def join_with_national_fallback(
    rows: DataFrame, metrics: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join regional metrics, falling back to national ones, and record which was used in `inflation_origin`."""
    matched_region = F.col("inflation_origin")
    origin = F.when(matched_region == F.col("region_id"), "local").when(
        matched_region.isNotNull(), "national"
    )
    joined = fallback_join(
        rows, metrics, keys, "region_id", NATIONAL, "inflation_origin"
    )
    return joined.withColumn("inflation_origin", origin)


def national_headline(monthly: DataFrame) -> DataFrame:
    """Return the broad index's national headline series, with at most one row per month."""
    return monthly.filter(IS_NATIONAL_HEADLINE)


def month_calendar(observations: DataFrame) -> DataFrame:
    """Build a monthly calendar from 1979 through the year after the latest load, to leave room for forecasts."""
    last_month = F.make_date(
        F.year(utc_date(F.max("ingested_at"))) + 1, F.lit(12), F.lit(1)
    )
    months = F.explode(month_sequence(F.lit(FIRST_CALENDAR_MONTH), "last_month"))
    return (
        observations.select(last_month.alias("last_month"))
        .select(months.alias("ref_month"))
        .selectExpr(
            "ref_month",
            "year(ref_month) as cal_year",
            "month(ref_month) as month_no",
            "quarter(ref_month) as quarter_no",
            "if(month(ref_month) <= 6, 1, 2) as half_no",
            "left(string(ref_month), 7) as year_month",
            "trunc(ref_month, 'quarter') as quarter_start",
            "last_day(ref_month) as month_end",
        )
    )
