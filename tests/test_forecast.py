import math
from random import Random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from priceflow.definitions import expand_with_ctes
from priceflow.forecast import evaluation
from priceflow.forecast.baselines import baseline_backtest
from priceflow.forecast.boosting import walk_forward
from priceflow.forecast.trees import TreeSettings
from priceflow.functions.dates import shift_month
from tests.building import utc_timestamp, month, read_table
from tests.comparing import (
    assert_same_rows,
    collect_column,
    open_duckdb,
    query_arrow,
    collect_records,
)

PANEL_SCHEMA = """region_id bigint, item_code string, subgroup string, ref_month date, target_month date,
    y double, target double"""
BACKTEST_SCHEMA = """region_id bigint, item_code string, origin_month date, target_month date,
    actual_pct double, naive double, trend double"""
START = month("2020-01")


def make_panel_row(item_code, offset, y, target):
    return (
        1,
        item_code,
        item_code[:2],
        shift_month(START, offset),
        shift_month(START, offset + 1),
        y,
        target,
    )


def make_backtest_row(item_code, offset, actual, naive, trend):
    return (
        1,
        item_code,
        shift_month(START, offset),
        shift_month(START, offset + 1),
        actual,
        naive,
        trend,
    )


def test_trend_baselines_extrapolate_exactly_and_require_full_window(frame):
    def compute_pct_changes(level_fn):
        return [5.0] + [100 * (level_fn(t + 1) / level_fn(t) - 1) for t in range(1, 24)]

    series = {
        "line": compute_pct_changes(lambda t: 10 + 2 * t),
        "curve": compute_pct_changes(lambda t: 5 + 3 * math.log(t)),
    }
    series |= {
        "hole": [None, *series["line"][1:]],
        "collapse": [*series["line"][:23], -100.0],
    }
    rows = [
        make_panel_row(item, offset, y, 1.0)
        for item, values in series.items()
        for offset, y in enumerate(values)
    ]
    actual = {
        row["item_code"]: row
        for row in collect_records(
            baseline_backtest(frame(PANEL_SCHEMA, rows), [shift_month(START, 23)])
        )
    }
    assert (
        actual["line"]["linear_level"],
        actual["line"]["linear_trend"],
    ) == pytest.approx([100 * (60 / 58 - 1)] * 2)
    assert actual["curve"]["log_trend"] == pytest.approx(
        100 * ((5 + 3 * math.log(25)) / (5 + 3 * math.log(24)) - 1)
    )
    assert (actual["hole"]["linear_trend"], actual["hole"]["seasonal_naive"]) == (
        None,
        series["line"][12],
    )
    assert (
        actual["collapse"]["linear_level"] is None
        and actual["collapse"]["linear_trend"] is not None
    )


def test_metrics_only_include_rows_predicted_by_all_models(frame):
    rows = [
        make_backtest_row("11", offset, 1.0, naive, 1.0)
        for offset, naive in enumerate((1.0, 2.0, 3.0))
    ] + [make_backtest_row("11", 3, 1.0, 99.0, None)]
    assert_same_rows(
        evaluation.compute_overall_metrics(
            frame(BACKTEST_SCHEMA, rows), ["naive", "trend"]
        ),
        [
            {
                "model_name": "naive",
                "row_count": 3,
                "mae": 1.0,
                "rmse": math.sqrt(5 / 3),
                "gain": 0.0,
            },
            {
                "model_name": "trend",
                "row_count": 3,
                "mae": 0.0,
                "rmse": 0.0,
                "gain": 1.0,
            },
        ],
    )


def test_model_selection_ignores_holdout_and_falls_back_to_naive(frame):
    rows = [
        make_backtest_row("11", 0, 1.0, 5.0, 1.0),
        make_backtest_row("11", 1, 1.0, 1.0, 90.0),
        make_backtest_row("11", 2, 1.0, 2.0, None),
        make_backtest_row("12", 1, 1.0, 3.0, 1.0),
    ]
    backtest_df = frame(BACKTEST_SCHEMA, rows)
    models = ["naive", "trend"]
    selection_df, holdout_df = evaluation.split_holdout(backtest_df, 1)
    predictions_df = evaluation.apply_selected_models(
        holdout_df, evaluation.select_models(selection_df, models), models
    )
    actual = [
        (row["used_model"], row["predicted_pct"])
        for row in collect_records(predictions_df.orderBy("item_code", "target_month"))
    ]
    assert actual == [("trend", 90.0), ("naive", 2.0), ("naive", 3.0)]
    with pytest.raises(ValueError, match="leaves none"):
        evaluation.split_holdout(backtest_df, 3)


def test_model_selection_ignores_float_noise_and_breaks_ties_by_name(frame):
    backtest_df = frame(
        BACKTEST_SCHEMA, [make_backtest_row("11", 0, 0.3, 0.1 + 0.2, 0.3)]
    )
    assert collect_column(
        evaluation.select_models(backtest_df, ["trend", "naive"]), "chosen_model"
    ) == ["naive"]


def test_item_mae_falls_back_to_group_then_overall(frame):
    rows = [
        make_backtest_row("11", 0, 0.0, 1.0, None),
        make_backtest_row("11", 1, 0.0, 3.0, None),
        make_backtest_row("21", 0, 0.0, 8.0, None),
    ]
    items_df = frame("item_code string", [("11",), ("12",), ("31",)])
    mae_df = evaluation.compute_item_mae(
        frame(BACKTEST_SCHEMA, rows), ["naive", "trend"], items_df
    ).orderBy("model_name", "item_code")
    actual = [
        (row["typical_error_pct"], row["basis"]) for row in collect_records(mae_df)
    ]
    assert actual == [(2.0, "item"), (2.0, "group"), (4.0, "all")] + [(None, None)] * 3


def test_boosting_learns_without_future_data_leakage(frame):
    """The target is twice the feature plus a per-item effect, with a large offset where the feature is null."""
    rng = Random(3)
    rows = []
    for offset in range(40):
        for i in range(20):
            y = rng.uniform(-1, 1) if rng.random() < 0.85 else None
            rows.append(
                make_panel_row(f"11{i}", offset, y, (5 if y is None else 2 * y) + i % 2)
            )
    origin = shift_month(START, 36)
    panel_df = frame(PANEL_SCHEMA, [*rows, make_panel_row("99 unseen", 36, None, None)])
    settings = TreeSettings(trees=8, learning_rate=0.4)

    def predict(df):
        return walk_forward(df, [origin], ["y"], settings)

    predictions = collect_records(predict(panel_df))
    targets = {row[1]: row[6] for row in rows if row[3] == origin}
    assert len(predictions) == 21 and all(
        math.isfinite(row["predicted_pct"]) for row in predictions
    )
    assert (
        mean(
            abs(row["predicted_pct"] - targets[row["item_code"]])
            for row in predictions
            if row["item_code"] in targets
        )
        < 0.35
    )

    future_overrides = {
        "target": F.when(F.col("ref_month") < origin, F.col("target")).otherwise(99.0),
        "y": F.when(F.col("ref_month") <= origin, F.col("y")).otherwise(99.0),
    }
    assert_same_rows(
        predict(panel_df.withColumns(future_overrides).repartition(3)), predictions
    )


def test_distributed_fit_is_independent_of_partitioning(frame):
    rng = Random(4)
    samples = [
        (offset, i, rng.gauss(0, 1)) for offset in range(301) for i in range(100)
    ]
    panel_df = frame(
        PANEL_SCHEMA,
        [
            make_panel_row(f"11{i}", offset, y, 2 * y + i % 3)
            for offset, i, y in samples
        ],
    )
    first_df, second_df = (
        walk_forward(
            panel_df.repartition(num_partitions),
            [shift_month(START, 300)],
            ["y"],
            TreeSettings(trees=3),
        )
        for num_partitions in (3, 4)
    )
    assert_same_rows(first_df, collect_records(second_df))


def test_first_origin_predicts_zero_without_training_rows(frame):
    predictions_df = walk_forward(
        frame(PANEL_SCHEMA, [make_panel_row("11", 0, 1.0, 2.0)]), [START], ["y"]
    )
    assert collect_column(predictions_df, "predicted_pct") == [0.0]


@pytest.mark.parametrize("items", [1, 3])
def test_fits_with_one_training_row_per_item(frame, items):
    rows = [
        make_panel_row(f"11{i}", offset, 1.0, 2.0)
        for offset in (0, 1)
        for i in range(items + offset)
    ]
    panel_df = frame(PANEL_SCHEMA, rows).withColumn(
        "subgroup", F.lit(None).cast("string")
    )
    predictions_df = walk_forward(
        panel_df, [shift_month(START, 1)], ["y"], TreeSettings(trees=2)
    )
    assert collect_column(predictions_df, "predicted_pct") == [2.0] * (items + 1)


def test_panel_is_computed_once_for_all_origins(spark, frame):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def count_calls(value):
        call_count.add(1)
        return value

    panel_df = frame(
        PANEL_SCHEMA, [make_panel_row("11", offset, 1.0, 2.0) for offset in range(10)]
    ).withColumn("y", count_calls("y"))
    predictions_df = walk_forward(
        panel_df,
        [shift_month(START, offset) for offset in (8, 9)],
        ["y"],
        TreeSettings(trees=2),
    )
    assert collect_column(predictions_df, "predicted_pct") == [2.0, 2.0]
    assert call_count.value == 10
    assert (
        "InPandas" not in predictions_df._jdf.queryExecution().executedPlan().toString()
    )


def baseline_scores(data_dir, scopes):
    """Query metrics excluding level models. They cover the trend models' rows here, so other scores are unchanged."""
    query = f"from forecast_metrics where scope in ({scopes}) and model_name not like '%_level'"
    return query_arrow(open_duckdb(data_dir), expand_with_ctes(query))


def test_best_model_ties_break_by_name_and_gain_is_null_for_zero_naive_error(frame):
    rows = [
        make_backtest_row("11", 0, 1.0, 1.0, 1.0),
        make_backtest_row("11", 2, 1.0, 1.0, None),
        make_backtest_row("21", 0, 1.0, 5.0, 2.0),
    ]
    metrics_df = evaluation.flag_best_model(
        evaluation.forecast_metrics(
            frame(BACKTEST_SCHEMA, rows), ["trend", "naive"], ["item"]
        )
    )
    actual_df = metrics_df.orderBy("scope_key", "model_name").select(
        "row_count", "gain", "is_best"
    )
    assert [*map(tuple, actual_df.collect())] == [
        (1, None, True),
        (1, None, False),
        (1, 0, False),
        (1, 0.75, True),
    ]
