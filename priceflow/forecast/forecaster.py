"""Forecasting tables derived from the warehouse tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.forecast import baselines, evaluation, panel
from priceflow.forecast.boosting import Variants, walk_forward_variants
from priceflow.forecast.trees import TreeSettings
from priceflow.loads.store import Store
from priceflow.plans.warehouse import Warehouse
from priceflow.reports import catalog
from priceflow.runtime import materialize
from priceflow.sources.inputs import Inputs
from priceflow.tables import table

BOOSTED = "boosted"
BACKTEST_ORIGINS = 36
ERROR_ORIGINS = 12
FEATURES = (*panel.HISTORY_FEATURES, *panel.MARKET_FEATURES)
PRODUCTION_MODEL = {BOOSTED: FEATURES}


class Forecaster(Warehouse):
    """Warehouse extended with the feature panel, backtests and next-month forecast."""

    def __init__(
        self,
        inputs: Inputs,
        store: Store | None = None,
        trees: TreeSettings = TreeSettings(),
    ):
        super().__init__(inputs, store)
        self.trees = trees

    @table
    def panel(self) -> DataFrame:
        return panel.build_feature_panel(self.named_inflation)

    @table
    def market_features(self) -> DataFrame:
        return panel.build_market_features(
            self.fx_monthly, self.policy_rate_monthly, self.settings.as_of
        )

    @table
    def hub_features(self) -> DataFrame:
        return panel.build_hub_features(
            self.climate_hub_fact, self.source("weather_stations")
        )

    @table
    def model_panel(self) -> DataFrame:
        """Return the panel with all features used by the production model."""
        return panel.join_exogenous_features(*self.keep("panel", "market_features"))

    @table
    def climate_panel(self) -> DataFrame:
        """Join the model panel with ocean phase features and climate features for each item's growing area."""
        panel_df, hub_features_df = self.together(
            lambda: self.model_panel, lambda: self.kept("hub_features")
        )
        return panel.join_exogenous_features(
            panel_df,
            panel.build_ocean_features(self.panel, self.ocean_phase_fact),
            by_item=hub_features_df,
        )

    @table
    def item_catalog(self) -> DataFrame:
        return catalog.build_item_catalog(
            self.named_inflation, self.kept("basket_dimension")
        )

    def origins(self, count: int = BACKTEST_ORIGINS) -> list[date]:
        """Return the latest `count` forecast origins that have actuals to evaluate against."""
        return panel.get_latest_months(self.kept("panel"), "target", count)

    @table
    def baseline_backtest(self) -> DataFrame:
        return baselines.baseline_backtest(self.kept("panel"), self.origins())

    def boosted_backtest(
        self,
        panel_df: DataFrame,
        origins: Sequence[date],
        variants: Variants = PRODUCTION_MODEL,
    ) -> DataFrame:
        """Return a wide backtest of the boosted model, with one prediction column per named feature set."""
        return self._scored(
            panel_df, origins, self._predict(panel_df, origins, variants)
        )

    @table
    def next_month_forecast(self) -> DataFrame:
        """Forecast next month's change for each series with a value in the latest published month.

        The typical error is the MAE from backtesting the same model over the last twelve origins.
        """
        panel_df = self.model_panel
        origins = self.origins(ERROR_ORIGINS)
        base_months = panel.get_latest_months(self.panel, "y", 1)
        return self._forecast(
            self._predict(panel_df, [*origins, *base_months], PRODUCTION_MODEL),
            BOOSTED,
            origins,
            base_months,
        )

    @table
    def naive_forecast(self) -> DataFrame:
        """Carry each series' latest change forward, as an alternative to `next_month_forecast` that needs no training."""
        predictions = self.kept("panel").select(
            *panel.SERIES_MONTH_KEYS, F.col("y").alias(baselines.NAIVE)
        )
        origins = self.origins(ERROR_ORIGINS)
        base_months = panel.get_latest_months(self.panel, "y", 1)
        return self._forecast(predictions, baselines.NAIVE, origins, base_months)

    def _forecast(
        self,
        predictions: DataFrame,
        model: str,
        origins: Sequence[date],
        base_months: Sequence[date],
    ) -> DataFrame:
        latest_df = self.panel.filter(
            F.col("ref_month").isin(*base_months) & F.col("y").isNotNull()
        )
        mae_df = evaluation.compute_item_mae(
            self._scored(self.panel, origins, predictions), [model], latest_df
        )
        return (
            latest_df.join(predictions, list(panel.SERIES_MONTH_KEYS))
            .join(mae_df, "item_code")
            .withColumnsRenamed({"ref_month": "base_month", model: "predicted_pct"})
            .select(
                *panel.SERIES_KEYS,
                "base_month",
                "target_month",
                "predicted_pct",
                "typical_error_pct"
            )
        )

    def _predict(
        self, panel_df: DataFrame, origins: Sequence[date], variants: Variants
    ) -> DataFrame:
        return materialize(
            walk_forward_variants(panel_df, origins, variants, self.trees),
            "predictions",
        )

    @staticmethod
    def _scored(
        panel_df: DataFrame, origins: Sequence[date], predictions: DataFrame
    ) -> DataFrame:
        backtest = baselines.select_backtest_rows(
            panel_df.join(predictions, list(panel.SERIES_MONTH_KEYS)), origins
        )
        return backtest.select(
            *baselines.BACKTEST_KEYS,
            *predictions.drop(*panel.SERIES_MONTH_KEYS).columns,
            "actual_pct"
        )
