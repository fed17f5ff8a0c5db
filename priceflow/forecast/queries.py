"""Forecasting and model evaluation queries over an input directory.

Queries that take an `output_dir` publish their tables there, defaulting to scratch space.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from priceflow.forecast import baselines, evaluation, panel
from priceflow.forecast.baselines import BASELINES
from priceflow.forecast.forecaster import ERROR_ORIGINS, FEATURES, Forecaster
from priceflow.loads.wholesale import merge_price_lists
from priceflow.runtime import materialize, spread
from priceflow.settings import DEMO, Settings
from priceflow.sinks.publish import resolve_output_path, publish_table
from priceflow.sources.inputs import Inputs


def open_forecaster(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Forecaster:
    return Forecaster(Inputs(spark, data_dir, settings))


def forecast_panel(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return price history features and the next-month target for each item, region and month."""
    return open_forecaster(spark, data_dir, settings).panel


def forecast_drivers(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return point-in-time market, ocean phase and hub climate features for each panel row."""
    df = open_forecaster(spark, data_dir, settings).climate_panel
    return df.select(
        *panel.SERIES_MONTH_KEYS,
        *panel.MARKET_FEATURES,
        *panel.OCEAN_FEATURES,
        *panel.HUB_FEATURES
    )


def chain_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Compound monthly changes into a chained price index per item and region."""
    return panel.chain_index(open_forecaster(spark, data_dir, settings).panel)


def baseline_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Backtest the six baseline models over the last 36 months."""
    return baselines.unpivot_predictions(
        open_forecaster(spark, data_dir, settings).baseline_backtest, BASELINES
    )


def boosted_backtest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO,
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest the boosted model over the last 36 months and publish its predictions."""
    forecaster = open_forecaster(spark, data_dir, settings)
    backtest = forecaster.boosted_backtest(
        forecaster.model_panel, forecaster.origins(), {"predicted_pct": FEATURES}
    )
    return publish_table(backtest, "boosted_backtest", output_dir)


def forecast_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Compare the baseline models' accuracy overall and by group, item and region."""
    return evaluation.forecast_metrics(
        open_forecaster(spark, data_dir, settings).baseline_backtest, BASELINES
    )


def select_item_models(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Select each item's best baseline over two years and apply it to the holdout months that follow."""
    selection, holdout = evaluation.split_holdout(
        open_forecaster(spark, data_dir, settings).kept("baseline_backtest")
    )
    result = evaluation.apply_selected_models(
        holdout, evaluation.select_models(selection, BASELINES), BASELINES
    )
    return result.select(
        *panel.SERIES_KEYS,
        "target_month",
        "chosen_model",
        "used_model",
        "predicted_pct",
        "actual_pct"
    )


def forecast_typical_error(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO
) -> DataFrame:
    """Return each baseline model's mean absolute error per item over the last year."""
    forecaster = open_forecaster(spark, data_dir, settings)
    panel_df = forecaster.kept("panel")
    backtest = baselines.baseline_backtest(panel_df, forecaster.origins(ERROR_ORIGINS))
    return evaluation.compute_item_mae(backtest, BASELINES, panel_df)
