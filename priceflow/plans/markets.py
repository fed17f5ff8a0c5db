"""Monthly commodity prices, exchange rates and interest rates."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceflow.codes import HOME_MARKET
from priceflow.functions.columns import is_true
from priceflow.functions.dates import utc_date
from priceflow.functions.rates import real_rate
from priceflow.operators.grids import fill_missing_months
from priceflow.operators.resample import compound_by_month, exact_mean, resample_monthly
from priceflow.operators.versions import get_latest_records
from priceflow.operators.windows import MonthlySeries
from priceflow.runtime import materialize
from priceflow.sources.responses import INGESTION_ORDER

SHOCK_DEVIATIONS = 2


def commodity_fact(quotes: DataFrame) -> DataFrame:
    """Compute monthly prices, trend and volatility per commodity, flagging upward price shocks.

    A month is closed once its series has been fetched after the month's last day.
    """
    series = MonthlySeries("symbol")
    observed_month = F.when(F.col("observed_count") > 0, F.col("ref_month"))
    monthly = resample_monthly(
        quotes,
        ["symbol"],
        "quote_date",
        "price",
        fetched_on=F.max(utc_date("ingested_at")),
    )
    grid = fill_missing_months(
        monthly,
        ["symbol"],
        since=F.min(observed_month).over(series.whole),
        until=F.max(observed_month).over(series.whole),
        counts=["quote_count", "observed_count"],
        carried=["fetched_on"],
    )
    price_columns = [
        f"{stat}_price" for stat in ("mean", "close", "min", "max", "stddev")
    ]
    price_stats = grid.selectExpr(
        "symbol",
        "ref_month",
        "last_day(ref_month) < fetched_on as is_closed",
        "quote_count",
        "observed_count",
        *price_columns,
    )
    return (
        _with_price_trend(price_stats, series, "mean_price")
        .withColumn("z_score", series.shock_score("change_pct"))
        .withColumn("is_shock", is_true(F.col("z_score") >= SHOCK_DEVIATIONS))
    )


def fx_daily_closes(bulletins: DataFrame) -> DataFrame:
    """Return the latest revision of the closing bulletin per market and day, with its bid-ask spread."""
    quotes = bulletins.select(
        "market", "quote_date", "quoted_at", "bid", "ask", "ingested_at"
    )
    closes = get_latest_records(
        quotes, ["market", "quote_date"], ["quoted_at", "ingested_at", "ask", "bid"]
    )
    return closes.drop("ingested_at").withColumn(
        "spread", (F.col("ask") - F.col("bid")).cast("decimal(10,4)")
    )


def local_prices(
    quotes: DataFrame, bulletins: DataFrame, market: str = HOME_MARKET
) -> DataFrame:
    """Convert each commodity's latest price as of each trading day to local currency, with no staleness limit.

    Prices are forward-filled until the next price, and are null before a symbol's first. The daily rows are then
    equi-joined to the exchange rates, which drops only the days on which the market was closed.
    """
    market_closes = fx_daily_closes(bulletins.filter(F.col("market") == market))
    closes = materialize(
        market_closes.selectExpr("quote_date as fx_date", "ask as close_ask"), "closes"
    )
    min_date, max_date = (
        F.lit(day).cast("date")
        for day in closes.agg(F.min("fx_date"), F.max("fx_date")).first()
    )

    prices = quotes.dropna(subset="price").selectExpr(
        "symbol", "quote_date as price_date", "price", "quote_unit"
    )
    placeholders = quotes.groupBy("symbol").agg(F.max("quote_unit").alias("quote_unit"))
    start_date = F.greatest("price_date", min_date)
    next_date = F.lead("price_date").over(
        Window.partitionBy("symbol").orderBy("price_date")
    )
    return (
        prices.unionByName(placeholders, allowMissingColumns=True)
        .withColumn("last_day", F.least(F.date_sub(next_date, 1), max_date))
        .withColumn(
            "fx_date",
            F.explode(
                F.when(
                    start_date <= F.col("last_day"), F.sequence(start_date, "last_day")
                )
            ),
        )
        # A single market has one close per day, so the table is small enough to broadcast.
        .join(F.broadcast(closes), "fx_date")
        .select("symbol", "fx_date", "close_ask", "price_date", "price", "quote_unit")
        .withColumn(
            "local_price",
            F.col("price").cast("double") * F.col("close_ask").cast("double"),
        )
    )


def fx_monthly(bulletins: DataFrame) -> DataFrame:
    """Resample daily closes to monthly ask rates per market, with trend and volatility."""
    monthly = resample_monthly(
        fx_daily_closes(bulletins),
        ["market"],
        "quote_date",
        "ask",
        mean_spread=exact_mean("spread"),
    )
    with_day_counts = monthly.drop("observed_count").withColumnRenamed(
        "quote_count", "fx_days"
    )
    grid = fill_missing_months(with_day_counts, ["market"], counts=["fx_days"])
    return _with_price_trend(grid, MonthlySeries("market"), "mean_ask")


def policy_rate_monthly(rates: DataFrame) -> DataFrame:
    """Compute monthly and 12-month interest per market, deduplicating revised days before compounding."""
    daily = get_latest_records(
        rates, ["market", "rate_date"], [*INGESTION_ORDER, "daily_pct"]
    )
    monthly = compound_by_month(
        daily,
        ["market"],
        "rate_date",
        "daily_pct",
        end_annual_pct=F.max_by("annual_pct", "rate_date"),
    )
    series = MonthlySeries("market")
    return fill_missing_months(monthly, ["market"], counts=["rate_days"]).withColumns(
        {
            "change_points": series.point_change("end_annual_pct"),
            "change_12m_points": series.point_change("end_annual_pct", 12),
            **_moving_averages(series, "end_annual_pct"),
            "compound_12m_pct": series.rolling_compound("month_pct"),
        }
    )


def macro_fact(
    fx: DataFrame, interest: DataFrame, national: DataFrame, as_of: date
) -> DataFrame:
    """Join exchange rates, interest rates and national inflation, and add the real interest rate."""
    join_keys = ["market", "ref_month"]
    fx_rates = fx.selectExpr(
        *join_keys,
        "mean_ask as fx_mean",
        "close_ask as fx_close",
        *[
            f"{name} as fx_{name}"
            for name in ("change_pct", "change_12m_pct", "volatility_pct")
        ],
    )
    interest_rates = interest.selectExpr(
        *join_keys,
        "end_annual_pct as interest_annual_pct",
        "month_pct as interest_month_pct",
        "compound_12m_pct as interest_12m_pct",
    )
    joined = fill_missing_months(
        fx_rates.join(interest_rates, join_keys, "full"), ["market"]
    )
    # The national series has one row per month, so it is small enough to broadcast.
    inflation = F.broadcast(
        national.selectExpr("ref_month", "rate_12m_pct as inflation_12m_pct")
    )
    return joined.join(inflation, "ref_month", "left").select(
        *join_keys,
        is_month_complete(F.col("ref_month"), as_of).alias("is_closed"),
        *joined.columns[len(join_keys) :],
        "inflation_12m_pct",
        real_rate("interest_12m_pct", "inflation_12m_pct").alias("real_interest_pct"),
    )


def is_month_complete(month: Column, as_of: date) -> Column:
    return F.last_day(month) < as_of


def _moving_averages(series: MonthlySeries, value_column: str) -> dict[str, Column]:
    return {
        f"mean_{months}m": series.moving_average(value_column, months)
        for months in (3, 6, 12)
    }


def _with_price_trend(
    monthly: DataFrame, series: MonthlySeries, price_column: str
) -> DataFrame:
    changes = {
        "change_pct": series.period_change(price_column),
        "change_12m_pct": series.period_change(price_column, 12),
    }
    with_trends = monthly.withColumns(
        {**changes, **_moving_averages(series, price_column)}
    )
    return with_trends.withColumn(
        "volatility_pct", series.moving_stddev("change_pct", 12)
    )
