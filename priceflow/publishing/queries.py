"""Entry points for publishing jobs. Each reads an input directory and writes to `output_dir` or a scratch directory."""

from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from priceflow.forecast.queries import open_forecaster
from priceflow.loads.store import Store
from priceflow.plans.queries import open_warehouse
from priceflow.publishing import marts
from priceflow.settings import DEMO, Settings
from priceflow.sinks.publish import (
    PublishBlockedByTestsError,
    resolve_output_path,
    read_published,
    row_counts,
)
from priceflow.sources.inputs import Inputs


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO,
    output_dir: str | None = None,
) -> DataFrame:
    """Build, validate and publish all marts in one release, and return their row counts."""
    warehouse = open_warehouse(spark, data_dir, settings)
    return row_counts(
        marts.refresh_warehouse(
            warehouse, resolve_output_path(spark, output_dir, "warehouse")
        )
    )


def audit_warehouse(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the marts, publish them only if all blocking checks pass, and return the check results either way."""
    output_path = resolve_output_path(spark, output_dir, "warehouse")
    with suppress(PublishBlockedByTestsError):
        marts.audit_warehouse(open_warehouse(spark, data_dir, settings), output_path)
    return read_published(spark, f"{output_path}/audit", "summary")


def shop_repricing_mart(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each product's monthly repricing metrics with its shop, item, cost, sales and price version."""
    warehouse = open_warehouse(spark, data_dir, settings)
    return marts.publish_shop_mart(
        warehouse, resolve_output_path(spark, output_dir, "shop_repricing_mart")
    )
