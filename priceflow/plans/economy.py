"""GDP and wage fact tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priceflow.codes import TOTAL_GDP_SECTOR
from priceflow.functions.rates import percent_change, safe_divide, real_rate
from priceflow.operators.grids import fill_missing_months
from priceflow.operators.resample import pivot_aggregates
from priceflow.operators.versions import get_latest_records
from priceflow.operators.windows import MonthlySeries
from priceflow.sources.responses import INGESTION_ORDER

# Months between the start of a quarter and the publication of its GDP.
GDP_PUBLICATION_LAG = 5

# International indicator codes for annual real growth and GDP in current dollars.
COUNTRY_INDICATORS = {
    "growth_pct": "NY.GDP.MKTP.KD.ZG",
    "nominal_gdp": "NY.GDP.MKTP.CD",
}


def gdp_fact(accounts: DataFrame, current_month: date) -> DataFrame:
    """Compute actual and point-in-time GDP per region, sector and month.

    The unprefixed columns describe the month's own quarter and are meant for dashboards. The `published`
    and `prior` columns use only quarters published by that month, so models should use them to avoid
    look-ahead bias. Months are generated for as long as a region's last quarter is the latest published.
    """
    keys = ["region_id", "sector_code"]
    versions = accounts.select(
        *keys, F.col("quarter_start").alias("ref_month"), "amount", *INGESTION_ORDER
    )
    # A region has a fixed set of sectors per quarter, so all of its windows can share one shuffle.
    quarters = (
        get_latest_records(versions, [*keys, "ref_month"], INGESTION_ORDER)
        .drop(*INGESTION_ORDER)
        .repartition("region_id")
    )

    region_window = Window.partitionBy("region_id")
    last_month = F.least(
        F.add_months(F.max("ref_month").over(region_window), GDP_PUBLICATION_LAG + 2),
        F.lit(current_month),
    )
    total_gdp = F.max(F.when(F.col("sector_code") == TOTAL_GDP_SECTOR, F.col("amount")))
    series = MonthlySeries(*keys)
    published, prior, second_prior, prior_year = (
        series.calendar_lag("amount", GDP_PUBLICATION_LAG + months)
        for months in (0, 3, 6, 12)
    )
    return (
        fill_missing_months(
            quarters,
            keys,
            since=F.min("ref_month").over(region_window),
            until=last_month,
        )
        .select(
            *keys,
            "ref_month",
            F.trunc("ref_month", "quarter").alias("quarter_start"),
            "amount",
        )
        .withColumn(
            "amount", F.max("amount").over(Window.partitionBy(*keys, "quarter_start"))
        )
        .withColumns(
            {
                "yoy_pct": series.period_change("amount", 12),
                "share_pct": safe_divide(
                    "amount",
                    total_gdp.over(Window.partitionBy("region_id", "ref_month")),
                )
                * 100,
                "published_quarter": F.trunc(
                    F.add_months("ref_month", -GDP_PUBLICATION_LAG), "quarter"
                ),
                "published_amount": published,
                "published_yoy_pct": percent_change(published, prior_year),
                "prior_amount": prior,
                "second_prior_amount": second_prior,
            }
        )
    )


def country_gdp_fact(indicators: DataFrame) -> DataFrame:
    """Return the latest revision of GDP growth and nominal GDP per country and year."""
    latest = get_latest_records(
        indicators.drop("unit", "obs_status"),
        ["country_code", "indicator", "ref_year"],
        INGESTION_ORDER,
    )
    return latest.groupBy("country_code", "ref_year").agg(
        F.max("country_name").alias("country_name"),
        *pivot_aggregates("indicator", "obs_value", COUNTRY_INDICATORS),
    )


def deflate(
    df: DataFrame, national: DataFrame, amount_columns: Sequence[str]
) -> DataFrame:
    """Add each month's national inflation and an inflation-adjusted `real_<name>` column per amount.

    Real amounts are in constant prices of `base_month`, the latest month with an index level.
    """
    base = (
        national.filter("index_level is not null")
        .select(F.max(F.struct("ref_month", "index_level")))
        .scalar()
    )
    # The national series has one row per month, so it is small enough to broadcast.
    inflation = F.broadcast(
        national.selectExpr(
            "ref_month", "index_level", "rate_12m_pct as inflation_12m_pct"
        )
    )
    real_amounts = {
        f"real_{name}": F.col(name) * safe_divide("base.index_level", "index_level")
        for name in amount_columns
    }
    return (
        df.join(inflation, "ref_month", "left")
        .withColumn("base", base)
        .withColumns({"base_month": F.col("base.ref_month"), **real_amounts})
        .drop("base", "index_level")
    )


def wage_fact(wages: DataFrame, national: DataFrame) -> DataFrame:
    """Compare the minimum wage with the living wage and inflation per region and month."""
    amount_columns = ["nominal_wage", "living_wage"]
    series = MonthlySeries("region_id")
    latest = get_latest_records(
        wages, ["region_id", "ref_month"], INGESTION_ORDER
    ).select("region_id", "ref_month", *amount_columns)
    with_trends = latest.withColumns(
        {
            "living_multiple": safe_divide("living_wage", "nominal_wage"),
            "nominal_change_pct": series.period_change("nominal_wage"),
            "living_change_pct": series.period_change("living_wage"),
            "nominal_change_12m_pct": series.period_change("nominal_wage", 12),
            "nominal_mean_3m": series.moving_average(
                F.col("nominal_wage").cast("double"), 3
            ),
        }
    )
    return deflate(with_trends, national, amount_columns).select(
        *with_trends.columns,
        "inflation_12m_pct",
        real_rate("nominal_change_12m_pct", "inflation_12m_pct").alias("real_gain_pct"),
        "base_month",
        *[f"real_{name}" for name in amount_columns],
    )
