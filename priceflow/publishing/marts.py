"""Daily refresh: build the marts, record data-quality findings, and publish all marts in one release."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from priceflow.operators.matching import union_sources
from priceflow.plans.climate import STATION_MONTH_KEY
from priceflow.plans.inflation import SERIES_MONTH_KEY
from priceflow.plans.shops import PRODUCT_MONTH_KEY
from priceflow.plans.warehouse import Warehouse
from priceflow.quality import audits, checks, gate
from priceflow.sinks.publish import TableExpectations, Publication
from priceflow.sinks.table_set import NO_CONDITIONS, Conditions, StagedTables, TableSet

MARTS = {
    "survey_regions": TableExpectations(["region_id"]),
    "month_calendar": TableExpectations(["ref_month"]),
    "basket_dimension": TableExpectations(["version_id"]),
    "inflation_fact": TableExpectations(SERIES_MONTH_KEY),
    "product_price_history": TableExpectations(["product_id", "version_no"]),
    "repricing_fact": TableExpectations(PRODUCT_MONTH_KEY),
    "macro_fact": TableExpectations(["market", "ref_month"]),
    "wage_fact": TableExpectations(["region_id", "ref_month"]),
    "climate_region_fact": TableExpectations(["region_id", "ref_month"]),
    "climate_hub_fact": TableExpectations(STATION_MONTH_KEY),
    "ocean_phase_fact": TableExpectations(["ocean_zone", "ref_month"]),
}
SHOP_MART = {"shop_repricing_mart": TableExpectations(PRODUCT_MONTH_KEY)}


def refresh_warehouse(
    warehouse: Warehouse, output_dir: str, with_shop_mart: bool = False
) -> Mapping[str, DataFrame]:
    """Publish all marts under `<output_dir>/marts` and return the published tables.

    Findings are written to `<output_dir>/findings` first, so they are available even if the release is rejected.
    They report source data issues and are non-blocking; duplicate keys or schema changes do block the release.
    """
    publication, staged = _stage_marts(warehouse, output_dir, with_shop_mart)
    findings = _collect_findings(staged.tables, warehouse.inflation_monthly)
    Publication(
        warehouse.spark,
        f"{output_dir}/findings",
        dict.fromkeys(findings, TableExpectations()),
    ).publish(findings)
    return publication.release(staged)


def audit_warehouse(
    warehouse: Warehouse, output_dir: str, with_shop_mart: bool = False
) -> Mapping[str, DataFrame]:
    """Like `refresh_warehouse`, but release the staged marts only if all blocking `quality.gate` checks pass.

    Every check runs regardless of other failures. Failing rows and a `summary` are published together under
    `<output_dir>/audit`. If any blocking checks fail, a `PublishValidationError` then lists them and readers
    continue to see the previous marts. Findings and column contract violations are counted during the write
    to avoid extra queries.
    """
    warehouse.keep_sources(*gate.SHARED_FEEDS)
    publication, staged = _stage_marts(
        warehouse,
        output_dir,
        with_shop_mart,
        {name: audits.contract_violation_conditions(name) for name in MARTS},
    )
    warehouse.adopt(staged.tables)
    audit = TableSet(warehouse.spark, f"{output_dir}/audit")
    findings = audit.stage(
        gate.find_offending_rows(warehouse, staged.counts), counting=gate.warnings()
    )
    results = gate.verdicts(findings.counts)
    audit.commit(
        audit.stage(
            {
                "summary": warehouse.spark.createDataFrame(
                    results, gate.CHECK_RESULT_SCHEMA
                )
            },
            beside=findings,
        )
    )
    return publication.release(
        staged, [result.test_name for result in results if result.blocks_publication]
    )


def publish_shop_mart(warehouse: Warehouse, path: str) -> DataFrame:
    """Publish the shop repricing mart and price history together, enforcing referential integrity on `version_id`."""
    expectations = SHOP_MART | {"product_price_history": MARTS["product_price_history"]}
    warehouse.together(
        lambda: warehouse.kept("product_price_history"),
        lambda: warehouse.monthly_changes,
    )
    publication = Publication(warehouse.spark, path, expectations)
    staged = publication.stage(dict(zip(expectations, warehouse.get(*expectations))))
    mart, history = (staged.tables[name] for name in expectations)
    has_no_orphans = checks.find_orphan_rows(mart, history, ["version_id"]).isEmpty()
    publication.release(
        staged, [] if has_no_orphans else ["shop_repricing_mart.version_id"]
    )
    return mart


def describe_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each mart's row count, latest month with data, and number of provisional (modelled) weather days."""

    def summarize(df: DataFrame) -> DataFrame:
        month_expr = next(
            (name for name in ("inflation_month", "ref_month") if name in df.columns),
            "date(null)",
        )
        provisional_expr = (
            "provisional_days" if "provisional_days" in df.columns else "int(null)"
        )
        return df.selectExpr(
            "count(*) as row_count",
            f"max({month_expr}) as last_month",
            f"sum({provisional_expr}) as provisional_days",
        )

    return union_sources(
        {name: summarize(df) for name, df in marts.items()}, "table_name"
    )


def _stage_marts(
    warehouse: Warehouse,
    output_dir: str,
    with_shop_mart: bool,
    count_conditions: Conditions = NO_CONDITIONS,
) -> tuple[Publication, StagedTables]:
    expectations = MARTS | SHOP_MART if with_shop_mart else MARTS
    warehouse.keep(
        "inflation_monthly", "product_instants", "shop_regions", "station_climate"
    )
    marts = dict(zip(expectations, warehouse.get(*expectations)))
    audits.require_no_private_columns("inflation_fact", marts["inflation_fact"].columns)
    publication = Publication(warehouse.spark, f"{output_dir}/marts", expectations)
    return publication, publication.stage(marts, count_conditions)


def _collect_findings(
    marts: Mapping[str, DataFrame], monthly_inflation: DataFrame
) -> dict[str, DataFrame]:
    fact = marts["inflation_fact"]
    return {
        "implausible_inflation": audits.find_implausible_inflation(fact),
        "headline_holes": audits.find_headline_gaps(fact),
        "long_series_holes": audits.find_long_series_gaps(monthly_inflation),
        "unbalanced_weights": audits.find_unbalanced_weights(fact),
        "unreconciled_rates": audits.find_unreconciled_rates(monthly_inflation),
        "overlapping_versions": audits.find_overlapping_versions(
            marts["basket_dimension"], marts["product_price_history"]
        ),
        "implausible_climate": audits.find_implausible_climate(
            marts["climate_region_fact"],
            marts["climate_hub_fact"],
            marts["ocean_phase_fact"],
        ),
    }
