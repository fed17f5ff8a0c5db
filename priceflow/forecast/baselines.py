"""Naive and trend forecasts, for all series and origins in one pass.

Backtests are kept wide, as one row per series and origin with `actual_pct` and a column per model.
Comparing models on the same rows is then a filter and not a join.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.forecast.panel import SERIES_KEYS
from priceflow.functions.columns import alias_columns, named_struct
from priceflow.functions.dates import shift_month
from priceflow.functions.rates import growth_factor, percent_change
from priceflow.operators.windows import MonthlySeries

NAIVE = "naive"
BASELINES = (
    NAIVE,
    "seasonal_naive",
    "linear_level",
    "linear_trend",
    "log_level",
    "log_trend",
)
BACKTEST_KEYS = (*SERIES_KEYS, "origin_month", "target_month")
TREND_MONTHS = 24

_TIME_SCALES = {"linear": np.asarray, "log": np.log}


def select_backtest_rows(panel: DataFrame, origins: Sequence[date]) -> DataFrame:
    """The panel rows that can be scored at the origins."""
    scored = panel.filter(
        F.col("ref_month").isin(*origins) & F.col("target").isNotNull()
    )
    return scored.withColumnsRenamed(
        {"ref_month": "origin_month", "target": "actual_pct"}
    )


def baseline_backtest(
    panel: DataFrame, origins: Sequence[date], window: int = TREND_MONTHS
) -> DataFrame:
    """What six simple models would have predicted at each origin.

    The naive ones repeat the last month, or the target's month a year earlier. The others fit a line
    to the price level of the last `window` months, against time or its logarithm, and compare its next
    point with the true last level (`_level`) or with the line's own last point (`_trend`).
    """
    series = MonthlySeries(*SERIES_KEYS)
    if origins:
        panel = panel.filter(
            F.col("ref_month") > shift_month(min(origins), -max(window, 12))
        )
    known = panel.withColumns(
        {
            "seasonal_naive": series.calendar_lag("y", 11),
            "factors": F.collect_list(growth_factor("y")).over(series.trailing(window)),
        }
    )
    fits = {"last_level": _weighted_level_sum(np.eye(window)[-1])}
    trends = {}
    for scale, time in _TIME_SCALES.items():
        times = time(np.arange(1.0, window + 2))
        fits[f"{scale}_last"] = _weighted_level_sum(
            _least_squares_weights(times[:-1], at=times[-2])
        )
        fits[f"{scale}_next"] = _weighted_level_sum(
            _least_squares_weights(times[:-1], at=times[-1])
        )
        trends[f"{scale}_level"] = percent_change(f"{scale}_next", "last_level")
        trends[f"{scale}_trend"] = percent_change(f"{scale}_next", f"{scale}_last")
    # As the output of a generator, the fits are not computed again for each filter on a prediction.
    fitted = F.inline_outer(
        F.when(F.size("factors") == window, F.array(named_struct(**fits)))
    )
    return (
        select_backtest_rows(known, origins)
        .select("*", fitted)
        .select(
            *BACKTEST_KEYS,
            "actual_pct",
            F.col("y").alias(NAIVE),
            "seasonal_naive",
            *alias_columns(trends),
        )
    )


def _least_squares_weights(times: np.ndarray, at: float) -> np.ndarray:
    """A least-squares line's value at a time is a weighted sum of its points. These are the weights."""
    centred = times - times.mean()
    return 1 / len(times) + centred * (at - times.mean()) / (centred @ centred)


def _weighted_level_sum(weights: np.ndarray) -> Column:
    """The weighted sum of the running products of `factors`, folded from the last (Horner's rule)."""
    listed = ", ".join(f"{weight!r}D" for weight in weights.tolist())
    terms = f"reverse(arrays_zip(factors, array({listed})))"
    return F.expr(
        f"aggregate({terms}, 0D, (later, term) -> term.factors * (term.`1` + later))"
    )


def unpivot_predictions(backtest: DataFrame, models: Sequence[str]) -> DataFrame:
    """A wide backtest in long form, null predictions included."""
    long = backtest.unpivot(
        [*BACKTEST_KEYS, "actual_pct"], list(models), "model_name", "predicted_pct"
    )
    return long.select(*BACKTEST_KEYS, "model_name", "predicted_pct", "actual_pct")
