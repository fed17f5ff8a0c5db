"""Compute the gap between each product's price growth and its item's inflation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.codes import BROAD, NATIONAL
from priceflow.functions.rates import growth_factor, growth_pct, percent_change
from priceflow.operators.joins import fallback_join
from priceflow.operators.windows import MonthlySeries
from priceflow.plans.shops import PRODUCT_MONTH_KEY, with_price_version

FACT_COLUMNS = (
    *(
        "product_id",
        "ref_month",
        "price_cents",
        "margin_pct",
        "inflation_pct",
        "inflation_origin",
    ),
    *(
        "inflation_month",
        "inflation_12m_pct",
        "inflation_total_pct",
        "price_change_12m_pct",
    ),
    *("cost_change_12m_pct", "gap_pct", "min_repricing_pct"),
)
MART_COLUMNS = (
    *(
        "product_id",
        "ref_month",
        "version_id",
        "shop_id",
        "tax_hash",
        "region_id",
        "item_code",
        "price_cents",
    ),
    *("cost_cents", "quantity", "revenue_cents", "margin_pct", "price_change_pct"),
    *FACT_COLUMNS[FACT_COLUMNS.index("inflation_pct") :],
)


def repricing(product_months: DataFrame, monthly_changes: DataFrame) -> DataFrame:
    """Add the 12-month inflation gap and the price increase needed to close it to month-end snapshots.

    Uses the item's inflation in the shop's region, falling back to the national rate. Inflation is
    published weeks late, so the comparison is anchored at the latest published month: unpublished
    months forward-fill its 12-month inflation and base price but use their own price. A product's
    first month sets its baseline price, so that month's inflation is excluded from compounding.
    """
    item_inflation = monthly_changes.filter(F.col("index_name") == BROAD).selectExpr(
        "category_code as item_code",
        "ref_month",
        "region_id",
        "change_pct as inflation_pct",
    )
    with_inflation = fallback_join(
        product_months,
        item_inflation,
        ["item_code", "ref_month"],
        "region_id",
        NATIONAL,
        "inflation_region",
    )

    series = MonthlySeries("product_id")
    is_first = F.col("is_first")
    is_published = F.col("inflation_pct").isNotNull()
    factor = F.when(is_published & ~is_first, growth_factor("inflation_pct")).otherwise(
        1.0
    )
    rolling_cols = {
        "year_factor": F.product(factor).over(series.trailing(12)),
        "base_price": F.first("price_cents").over(series.trailing(13)),
        "base_cost": F.first("cost_cents").over(series.trailing(13)),
    }
    anchor_cols = {
        **{name: F.when(is_published | is_first, F.col(name)) for name in rolling_cols},
        "inflation_month": F.when(is_published, F.col("ref_month")),
    }
    gap = percent_change(F.col("year_factor") * F.col("base_price"), "price_cents")
    origin = F.when(F.col("inflation_region") == F.col("region_id"), "local").when(
        is_published, "national"
    )
    return (
        with_inflation.withColumn("is_first", F.count("*").over(series.so_far) == 1)
        .withColumns(
            {
                **rolling_cols,
                "inflation_total_pct": growth_pct(
                    F.product(factor).over(series.so_far)
                ),
            }
        )
        .withColumns(
            {
                name: F.last(value, ignorenulls=True).over(series.so_far)
                for name, value in anchor_cols.items()
            }
        )
        .withColumns(
            {
                "inflation_origin": origin,
                "inflation_12m_pct": growth_pct("year_factor"),
                "price_change_12m_pct": percent_change("price_cents", "base_price"),
                "cost_change_12m_pct": percent_change("cost_cents", "base_cost"),
                "gap_pct": gap,
                "min_repricing_pct": F.greatest(gap, F.lit(0.0)),
            }
        )
        .drop("is_first", "inflation_region", *rolling_cols)
    )


def build_repricing_mart(
    repriced: DataFrame, history: DataFrame, sales: DataFrame, time_zone: str
) -> DataFrame:
    """Return monthly repricing rows with shop, region, item, cost, price version and sales (null if unreported)."""
    versioned = with_price_version(repriced, history, time_zone, "version_id")
    return versioned.join(sales, list(PRODUCT_MONTH_KEY), "left").select(*MART_COLUMNS)
