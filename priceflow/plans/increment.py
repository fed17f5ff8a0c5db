"""Incremental updates to the stored monthly inflation table.

The table is partitioned by month. Observations are read only for months with new data. A changed month also affects
the compounded rate of the next eleven months, which are recomputed from the table's existing rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.functions.dates import month_index, month_sequence
from priceflow.loads.feeds import load_basket_metadata, load_price_index
from priceflow.loads.store import Store
from priceflow.plans import inflation
from priceflow.plans.inflation import (
    SERIES_KEY,
    SERIES_MONTH_KEY,
    get_current_codes,
    resolve_codes,
)
from priceflow.runtime import materialize, run_concurrently

_LOOKBACK_MONTHS = 11


def refresh_inflation(store: Store) -> DataFrame:
    """Load new price-index and basket responses, merge them into the monthly table and return it."""
    load_tasks = {
        "values": lambda: load_price_index(store),
        "basket": lambda: load_basket_metadata(store),
    }
    run_concurrently(store.spark, load_tasks)
    return update_monthly_table(store)


def update_monthly_table(store: Store) -> DataFrame:
    """Merge all pending loads into the monthly table, building it if it does not exist.

    The table tracks which loads have been merged. Data appended by an interrupted run is therefore
    merged by the next run, even if that run appends nothing itself.
    """
    table = store.inflation_monthly
    sources = {
        "observations": store.index_observations,
        "categories": store.basket_categories,
    }
    latest_loads = {name: source.last_load() for name, source in sources.items()}
    merged_loads = table.progress()
    if merged_loads == latest_loads:
        return table.read()

    observations, categories = (
        source.read(latest_loads[name]) for name, source in sources.items()
    )
    resolved = resolve_codes(observations, categories)
    if merged_loads is None:
        table.replace_groups(
            inflation.inflation_monthly(resolved),
            resolved.select(*SERIES_MONTH_KEY),
            progress=latest_loads,
        )
        return table.read()

    changed_keys = _find_recoded_months(
        observations,
        store.basket_categories.read(merged_loads["categories"]),
        categories,
    )
    if latest_loads["observations"] > merged_loads["observations"]:
        new_observations = store.index_observations.appended(
            merged_loads["observations"], latest_loads["observations"]
        )
        changed_keys = changed_keys.unionByName(
            resolve_codes(new_observations, categories).select(*SERIES_MONTH_KEY)
        )
    changed_keys = materialize(changed_keys.dropna().distinct(), "touched-months")
    changed_months = [
        month for (month,) in changed_keys.select("ref_month").distinct().collect()
    ]
    revised = resolved.filter(F.col("ref_month").isin(changed_months)).join(
        changed_keys, list(SERIES_MONTH_KEY), "left_semi"
    )

    existing = table.read_near(
        _expand_affected_months(
            changed_keys.select("ref_month").distinct(), before=_LOOKBACK_MONTHS
        )
    )
    unchanged = _filter_to_affected_window(existing, changed_keys).join(
        changed_keys, list(SERIES_MONTH_KEY), "left_anti"
    )
    spliced = inflation.splice_sources(materialize(revised, "revised")).unionByName(
        inflation.select_spliced_columns(unchanged)
    )
    affected_keys = materialize(
        _expand_affected_months(changed_keys), "affected-months"
    )
    updates = inflation.with_yearly_rate(spliced).join(
        affected_keys, list(SERIES_MONTH_KEY), "left_semi"
    )
    table.replace_groups(updates, affected_keys, progress=latest_loads)
    return table.read()


def _expand_affected_months(months: DataFrame, before: int = 0) -> DataFrame:
    """Expand each row to every month whose compounded rate it affects, plus `before` preceding months."""
    month_range = month_sequence(
        F.add_months("ref_month", -before), F.add_months("ref_month", _LOOKBACK_MONTHS)
    )
    return months.withColumn("ref_month", F.explode(month_range)).distinct()


def _filter_to_affected_window(
    monthly: DataFrame, changed_keys: DataFrame
) -> DataFrame:
    """Filter to each changed series' range of changed months, extended on both sides by the compounding lookback."""
    month_idx = month_index("ref_month")
    bounds = changed_keys.groupBy(*SERIES_KEY).agg(
        F.min(month_idx).alias("_first"), F.max(month_idx).alias("_last")
    )
    in_window = month_idx.between(
        F.col("_first") - _LOOKBACK_MONTHS, F.col("_last") + _LOOKBACK_MONTHS
    )
    return (
        monthly.join(bounds, list(SERIES_KEY))
        .filter(in_window)
        .select(*monthly.columns)
    )


def _find_recoded_months(
    observations: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return the series-month keys that gain or lose observations because a category id maps to a new code."""
    changed_codes = materialize(
        get_current_codes(after).subtract(get_current_codes(before)), "recoded"
    )
    keys = observations.select("source_id", "category_id", "region_id", "ref_month")
    recoded_keys = (
        keys.limit(0)
        if changed_codes.isEmpty()
        else keys.join(changed_codes, ["source_id", "category_id"], "left_semi")
    )
    recoded_keys = materialize(recoded_keys.distinct(), "moved")
    return (
        resolve_codes(recoded_keys, before)
        .unionByName(resolve_codes(recoded_keys, after))
        .select(*SERIES_MONTH_KEY)
    )
