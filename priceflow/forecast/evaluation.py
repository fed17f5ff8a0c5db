"""Model evaluation and selection on wide-format backtests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceflow.forecast.baselines import NAIVE, unpivot_predictions
from priceflow.functions.columns import first_matching_key, named_struct
from priceflow.functions.rates import safe_divide

SELECTION_MONTHS = 24

# SQL expression for the grouping key of each scope over which errors are averaged.
SCOPES = {
    "all": "'all'",
    "group": "left(item_code, 1)",
    "item": "item_code",
    "region": "string(region_id)",
}


def _absolute_error(model: str) -> Column:
    return F.abs(F.col(model) - F.col("actual_pct"))


def forecast_metrics(
    backtest: DataFrame, models: Sequence[str], scopes: Sequence[str] = tuple(SCOPES)
) -> DataFrame:
    """Compute each model's MAE, RMSE and relative MAE improvement over the naive baseline, per scope.

    Only rows with predictions from every model are included, so a model cannot benefit from skipping hard months.
    """
    scope_keys = F.array(
        *[
            named_struct(scope=F.lit(scope), scope_key=F.expr(SCOPES[scope]))
            for scope in scopes
        ]
    )
    metric_structs = [
        named_struct(
            model_name=F.lit(model),
            row_count=F.count("*"),
            mae=F.avg(_absolute_error(model)),
            rmse=F.sqrt(F.avg(_absolute_error(model) ** 2)),
            gain=1
            - safe_divide(F.avg(_absolute_error(model)), F.avg(_absolute_error(NAIVE))),
        )
        for model in models
    ]
    return (
        backtest.dropna(subset=list(models))
        .select("*", F.inline(scope_keys))
        .groupBy("scope", "scope_key")
        .agg(F.array(*metric_structs).alias("scores"))
        .select("scope", "scope_key", F.inline("scores"))
    )


def flag_best_model(metrics: DataFrame) -> DataFrame:
    """Add an `is_best` flag for the model with the lowest MAE in each scope, breaking ties by model name."""
    rank_window = Window.partitionBy("scope", "scope_key").orderBy("mae", "model_name")
    return metrics.withColumn("is_best", F.row_number().over(rank_window) == 1)


def compute_overall_metrics(backtest: DataFrame, models: Sequence[str]) -> DataFrame:
    return forecast_metrics(backtest, models, ["all"]).drop("scope", "scope_key")


def split_holdout(
    backtest: DataFrame, selection_months: int = SELECTION_MONTHS
) -> tuple[DataFrame, DataFrame]:
    """Split a backtest into a model selection set (the first `selection_months` target months) and a holdout set."""
    months = (
        backtest.select("target_month")
        .distinct()
        .orderBy("target_month")
        .take(selection_months + 1)
    )
    if len(months) <= selection_months:
        raise ValueError(
            f"choosing on {selection_months} months leaves none of the {len(months)} for scoring"
        )
    is_holdout = F.col("target_month") >= months[-1].target_month
    return backtest.filter(~is_holdout), backtest.filter(is_holdout)


def select_models(backtest: DataFrame, models: Sequence[str]) -> DataFrame:
    """Select the model with the lowest MAE across all regions for each item, breaking ties by model name."""
    # Round the MAE so floating-point noise does not break ties between equally accurate models.
    candidates = [
        named_struct(
            chosen_mae=F.round(F.avg(_absolute_error(model)), 10),
            chosen_model=F.lit(model),
        )
        for model in models
    ]
    complete_df = backtest.dropna(subset=list(models))
    best_models = complete_df.groupBy("item_code").agg(
        F.array_min(F.array(*candidates)).alias("best")
    )
    return best_models.select("item_code", "best.chosen_model", "best.chosen_mae")


def apply_selected_models(
    backtest: DataFrame, selected_models: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Add the prediction of each item's selected model, falling back to the naive baseline when it is null."""
    selected_prediction = F.coalesce(
        *[F.when(F.col("chosen_model") == model, F.col(model)) for model in models]
    )
    return backtest.join(selected_models, "item_code", "left").withColumns(
        {
            "used_model": F.when(
                selected_prediction.isNotNull(), F.col("chosen_model")
            ).otherwise(NAIVE),
            "predicted_pct": F.coalesce(selected_prediction, NAIVE),
        }
    )


def compute_item_mae(
    backtest: DataFrame, models: Sequence[str], items: DataFrame
) -> DataFrame:
    """Compute MAE per item and model. Items without predictions fall back to the group MAE, then the overall MAE."""
    group_code = F.expr(SCOPES["group"]).alias("group_code")
    error_totals = (
        unpivot_predictions(backtest, models)
        .dropna(subset="predicted_pct")
        .groupBy("model_name", group_code, "item_code")
        .agg(
            F.sum(_absolute_error("predicted_pct")).alias("missed"),
            F.count("*").alias("rows"),
        )
    )
    mae_df = (
        items.select("item_code")
        .distinct()
        .select("*", group_code, F.explode(F.lit(list(models))).alias("model_name"))
    )
    keys_by_scope = {
        "item": ["model_name", "item_code"],
        "group": ["model_name", "group_code"],
        "all": ["model_name"],
    }
    for scope, keys in keys_by_scope.items():
        mae_df = mae_df.join(
            error_totals.groupBy(*keys).agg(
                (F.sum("missed") / F.sum("rows")).alias(scope)
            ),
            keys,
            "left",
        )
    return mae_df.select(
        "item_code",
        "model_name",
        F.coalesce(*keys_by_scope).alias("typical_error_pct"),
        first_matching_key(
            {scope: F.col(scope).isNotNull() for scope in keys_by_scope}
        ).alias("basis"),
    )
