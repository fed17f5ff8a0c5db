"""Quality gate: define and evaluate the checks a newly built warehouse must pass before it is published."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.plans.warehouse import Warehouse
from priceflow.quality import audits, checks
from priceflow.quality.service_levels import freshness_and_volume
from priceflow.runtime import run_concurrently
from priceflow.sinks.table_set import ROW_COUNT, Conditions
from priceflow.sources.feeds import (
    ACCOUNTS,
    COMMODITY_QUOTES,
    FX,
    OCEAN,
    POLICY_RATE,
    WAGE,
)

# Non-blocking: a late or low-volume source is an upstream issue, and the previous marts would be no fresher.
FRESHNESS_CHECK = "check_freshness_volume"

# Feeds read by more than one mart or check.
SHARED_FEEDS = (
    ACCOUNTS.table,
    COMMODITY_QUOTES,
    FX.table,
    OCEAN.table,
    POLICY_RATE.table,
    WAGE.table,
)

_MONTHLY_FACTS = (
    "inflation repricing macro wage climate_region climate_hub ocean_phase".split()
)
# (mart, foreign key column) -> referenced dimension table.
FOREIGN_KEYS = {
    **{(f"{fact}_fact", "ref_month"): "month_calendar" for fact in _MONTHLY_FACTS},
    **{
        (f"{fact}_fact", "region_id"): "survey_regions"
        for fact in ("inflation", "wage", "climate_region")
    },
    ("inflation_fact", "version_id"): "basket_dimension",
}

CHECK_RESULT_SCHEMA = (
    "test_name string, findings bigint, status string, blocks_publication boolean"
)
_WARNINGS = "warnings"


class CheckResult(NamedTuple):
    test_name: str
    findings: int
    status: str
    blocks_publication: bool


def find_offending_rows(
    tables: Warehouse, write_metrics: audits.ViolationCounts
) -> dict[str, DataFrame]:
    """Return each check's failing rows. `write_metrics` holds contract violation counts from writing the marts."""

    def check_foreign_key(mart: str, column: str) -> DataFrame:
        return checks.find_orphan_rows(
            getattr(tables, mart), getattr(tables, FOREIGN_KEYS[mart, column]), [column]
        )

    monthly = tables.inflation_monthly
    check_functions: dict[str, Callable[[], DataFrame]] = {
        "check_unique_keys": lambda: audits.find_duplicate_fact_keys(tables),
        "check_column_contracts": lambda: audits.count_column_violations(
            tables, write_metrics
        ).filter("violations > 0"),
        "check_references": lambda: audits.find_orphan_ids(tables),
        "check_value_rules": lambda: audits.find_implausible_values(tables),
        "check_series_continuity": lambda: audits.find_headline_gaps(
            tables.inflation_fact
        ),
        "check_spliced_series": lambda: audits.find_spliced_gaps(
            tables.inflation_fact
        ).filter("is_national_headline"),
        "check_complete_panels": lambda: audits.find_incomplete_panels(
            tables.source("index_observations")
        ),
        "check_group_weights": lambda: audits.find_unbalanced_weights(
            tables.inflation_fact
        ),
        "check_rate_reconciliation": lambda: audits.find_unreconciled_rates(monthly),
        "check_version_overlap": lambda: audits.find_overlapping_versions(
            tables.basket_dimension, tables.product_price_history
        ),
        "check_publication_leakage": lambda: audits.count_gdp_leakage(
            tables.gdp_fact
        ).filter("view_name = 'model' and leaking_rows > 0"),
        "check_sensitive_data": lambda: audits.find_pii_changes(
            tables.captured_changes
        ),
        FRESHNESS_CHECK: lambda: freshness_and_volume(tables).filter("status != 'OK'"),
        **{
            f"{mart}.{column}": partial(check_foreign_key, mart, column)
            for mart, column in FOREIGN_KEYS
        },
    }
    return run_concurrently(tables.spark, check_functions)


def warnings() -> Conditions:
    """Return the conditions used to count warning-level findings on write."""
    return {FRESHNESS_CHECK: {_WARNINGS: F.col("status") == "WARN"}}


def verdicts(counts: Mapping[str, Mapping[str, int]]) -> list[CheckResult]:
    """Build a `CheckResult` for each check from the counts collected while writing its findings."""

    def evaluate_check(
        name: str, finding_count: int, warning_count: int
    ) -> CheckResult:
        status = (
            "OK"
            if not finding_count
            else "WARN" if warning_count == finding_count else "ERROR"
        )
        return CheckResult(
            name, finding_count, status, status == "ERROR" and name != FRESHNESS_CHECK
        )

    return [
        evaluate_check(name, metrics[ROW_COUNT], metrics.get(_WARNINGS, 0))
        for name, metrics in counts.items()
    ]
