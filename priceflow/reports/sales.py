"""Reports comparing shop sales with inflation and interest rates. Products are aggregated before any sort by shop."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.codes import BROAD, HOME_MARKET
from priceflow.functions.columns import alias_columns
from priceflow.functions.rates import percent_change, safe_divide, real_rate
from priceflow.operators.windows import MonthlySeries
from priceflow.plans.inflation import join_with_national_fallback


def sector_sales_vs_interest(
    product_sales: DataFrame,
    changes: DataFrame,
    policy_rates: DataFrame,
    market: str = HOME_MARKET,
) -> DataFrame:
    """Compute three-month changes in nominal sales, real sales and the policy rate per region, sector and month.

    The sales change is like-for-like: it only includes products that sold in both months.
    """
    sales = product_sales.dropna(
        subset=["revenue_cents", "region_id", "item_code"]
    ).withColumn(
        "earlier_cents", MonthlySeries("product_id").calendar_lag("revenue_cents", 3)
    )
    comparable_revenue = F.try_sum(
        F.when(F.col("earlier_cents").isNotNull(), F.col("revenue_cents"))
    )
    sector_sales = sales.groupBy(
        "region_id", F.substring("item_code", 1, 1).alias("group_code"), "ref_month"
    ).agg(
        *_total_aggregates(),
        percent_change(comparable_revenue, F.try_sum("earlier_cents")).alias(
            "sales_change_pct"
        ),
    )
    inflation_3m = MonthlySeries("category_code", "region_id").rolling_compound(
        "change_pct", 3
    )
    inflation = changes.filter(
        (F.col("index_name") == BROAD) & (F.length("category_code") <= 1)
    ).select(
        F.col("category_code").alias("group_code"),
        "region_id",
        "ref_month",
        inflation_3m.alias("inflation_3m_pct"),
    )
    real_sales = join_with_national_fallback(
        sector_sales, inflation, ["group_code", "ref_month"]
    ).withColumn(
        "real_sales_change_pct", real_rate("sales_change_pct", "inflation_3m_pct")
    )
    rate_change = MonthlySeries("market").point_change("end_annual_pct", 3)
    return _join_interest_rates(
        real_sales, policy_rates, market, rate_change_points=rate_change
    )


def shop_basket_inflation(
    repriced_sales: DataFrame, policy_rates: DataFrame, market: str = HOME_MARKET
) -> DataFrame:
    """Compute basket inflation and the required price increase per shop and month, both weighted by revenue.

    `real_interest_3m_pct` is negative when basket inflation exceeds the interest rate.
    """

    def revenue_weighted_avg(metric: str) -> Column:
        weight = F.when(
            F.col(metric).isNotNull() & (F.col("revenue_cents") > 0),
            F.col("revenue_cents").cast("double"),
        )
        return safe_divide(F.sum(weight * F.col(metric)), F.sum(weight)).alias(metric)

    by_shop_month = repriced_sales.dropna(subset="shop_id").groupBy(
        "shop_id", "ref_month"
    )
    shop_series = MonthlySeries("shop_id")
    baskets = by_shop_month.agg(
        *_total_aggregates(),
        revenue_weighted_avg("inflation_pct"),
        revenue_weighted_avg("min_repricing_pct"),
    ).withColumns(
        {
            f"inflation_{months}m_pct": shop_series.rolling_compound(
                "inflation_pct", months
            )
            for months in (3, 12)
        }
    )
    interest_3m = MonthlySeries("market").rolling_compound("month_pct", 3)
    with_interest = _join_interest_rates(
        baskets, policy_rates, market, interest_3m_pct=interest_3m
    )
    return with_interest.withColumn(
        "real_interest_3m_pct", real_rate("interest_3m_pct", "inflation_3m_pct")
    )


def _total_aggregates() -> list[Column]:
    return alias_columns(
        {"product_count": F.count("*"), "revenue_cents": F.try_sum("revenue_cents")}
    )


def _join_interest_rates(
    df: DataFrame, policy_rates: DataFrame, market: str, **metrics: Column
) -> DataFrame:
    # A single market has only one row per month, so it is small enough to broadcast.
    rates = F.broadcast(
        policy_rates.filter(F.col("market") == market).select(
            "ref_month", *alias_columns(metrics)
        )
    )
    return df.join(rates, "ref_month", "left").select(*df.columns, *metrics)
