"""Repricing report for shop owners: which prices to raise and the minimum increase for each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.codes import BROAD
from priceflow.operators.versions import get_latest_records
from priceflow.plans.shops import with_price_version

_METRIC_COLUMNS = (
    *(
        "ref_month",
        "price_cents",
        "price_change_12m_pct",
        "inflation_12m_pct",
        "inflation_origin",
    ),
    *("inflation_month", "gap_pct", "min_repricing_pct"),
)


def repricing_report(
    repricing: DataFrame,
    history: DataFrame,
    basket: DataFrame,
    time_zone: str,
    with_deleted: bool = True,
) -> DataFrame:
    """Return each product's latest month, sorted by required price increase in descending order.

    Deleted products are reported as of their last month.
    """
    if not with_deleted:
        repricing = repricing.join(
            history.filter("is_current"), "product_id", "left_semi"
        )
    return _format_report(
        with_price_version(
            _get_latest_product_months(repricing), history, time_zone, "product_name"
        ),
        basket,
    )


def repricing_report_from_mart(
    mart: DataFrame, history: DataFrame, basket: DataFrame
) -> DataFrame:
    """Build the repricing report from the shop data mart, whose rows already reference their price version."""
    product_names = history.select("version_id", "product_name")
    return _format_report(
        _get_latest_product_months(mart, "version_id").join(
            product_names, "version_id", "left"
        ),
        basket,
    )


def _get_latest_product_months(repricing: DataFrame, *extra_cols: str) -> DataFrame:
    product_months = repricing.select(
        "product_id", "shop_id", "item_code", *_METRIC_COLUMNS, *extra_cols
    )
    return get_latest_records(product_months, ["product_id"], ["ref_month"])


def _format_report(latest_months: DataFrame, basket: DataFrame) -> DataFrame:
    item_names = (
        basket.filter(F.col("index_name") == BROAD)
        .groupBy(F.col("category_code").alias("item_code"))
        .agg(
            F.max_by("category_name", F.struct("valid_from", "version_id")).alias(
                "item_name"
            )
        )
    )
    return (
        latest_months.join(item_names, "item_code", "left")
        .select(
            "product_id",
            "shop_id",
            "product_name",
            "item_code",
            "item_name",
            *_METRIC_COLUMNS
        )
        .orderBy(
            F.desc("min_repricing_pct"), F.asc_nulls_last("product_name"), "product_id"
        )
    )
