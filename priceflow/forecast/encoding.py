"""Binning of numeric and categorical features, fitted for each origin on earlier rows only.

Each row is aggregated once, under the first origin that can train on it. Only those aggregates are propagated to later
origins, and the driver collects only a bounded number of bins per origin and feature.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceflow.forecast.trees import TreeSettings
from priceflow.operators.ranking import top_n_per_group
from priceflow.runtime import run_concurrently

# Numeric values are pre-aggregated on a fixed, data-independent logarithmic grid with steps of about 1%.
_STEPS_PER_DOUBLING = 64


@dataclass(frozen=True)
class Encoding:
    """Target statistics and feature bins fitted on one origin's training rows."""

    rows: int
    mean_target: float
    target_spread: float
    borders: dict[str, list[float]]
    labels: dict[str, list[str]]

    def using(self, numeric_cols: Sequence[str]) -> "Encoding":
        return replace(
            self, borders={name: self.borders[name] for name in numeric_cols}
        )

    @property
    def starts(self) -> np.ndarray:
        """Each feature's start offset in the flattened bin index, followed by the total bin count."""
        numeric_bin_counts = [len(edges) + 2 for edges in self.borders.values()]
        return np.cumsum(
            [
                0,
                *numeric_bin_counts,
                *[len(categories) + 1 for categories in self.labels.values()],
            ]
        )

    def bins(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        """Return one array of bin indices per feature. Bin 0 holds missing values and unknown categories."""
        columns = []
        for name, edges in self.borders.items():
            values = batch[name].to_numpy(zero_copy_only=False)
            columns.append(
                np.where(np.isnan(values), 0, np.searchsorted(edges, values) + 1)
            )
        for name, categories in self.labels.items():
            columns.append(
                pc.index_in(batch[name], pa.array(categories, batch[name].type))
                .fill_null(-1)
                .to_numpy()
                + 1
            )
        return [
            column.astype(np.min_scalar_type(num_bins))
            for column, num_bins in zip(columns, np.diff(self.starts))
        ]


def fit_encodings(
    training: DataFrame,
    origins: Sequence[date],
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    settings: TreeSettings,
) -> dict[date, Encoding]:
    """Fit an encoding for every origin with earlier rows. Sums are exact, so results do not depend on row order."""
    later_origins = F.filter(
        F.lit(sorted(origins)), lambda origin: origin > F.col("ref_month")
    )
    first_origin_df = training.withColumn(
        "first_origin", F.explode(F.slice(later_origins, 1, 1))
    )
    eligible_origins = F.explode(
        F.filter(F.lit(sorted(origins)), lambda origin: origin >= F.col("first_origin"))
    )
    results = run_concurrently(
        training.sparkSession,
        {
            "targets": _compute_target_stats(first_origin_df, eligible_origins).collect,
            "tops": (
                _compute_bin_upper_bounds(
                    first_origin_df, eligible_origins, numeric_cols, settings.bins
                ).collect
                if numeric_cols
                else list
            ),
            "labels": _select_frequent_categories(
                first_origin_df, eligible_origins, categorical_cols, settings.categories
            ).collect,
        },
    )
    bin_values = defaultdict(list)
    for origin, feature, value in sorted(results["tops"]) + sorted(results["labels"]):
        bin_values[origin, feature].append(value)
    return {
        origin: Encoding(
            row_count,
            float(target_sum / row_count),
            target_range,
            {name: bin_values[origin, name][:-1] for name in numeric_cols},
            {name: bin_values[origin, name] for name in categorical_cols},
        )
        for origin, row_count, target_sum, target_range in results["targets"]
    }


def _compute_target_stats(df: DataFrame, eligible_origins: Column) -> DataFrame:
    partial_stats = df.groupBy("first_origin").agg(
        F.count("*").alias("rows"),
        F.sum(F.col("target").cast("decimal(38,12)")).alias("total"),
        F.min("target").alias("low"),
        F.max("target").alias("high"),
    )
    by_origin = partial_stats.withColumn("origin", eligible_origins).groupBy("origin")
    return by_origin.agg(F.sum("rows"), F.sum("total"), F.max("high") - F.min("low"))


def _compute_bin_upper_bounds(
    df: DataFrame, eligible_origins: Column, numeric_cols: Sequence[str], max_bins: int
) -> DataFrame:
    """Return the upper bounds of approximately equal-frequency bins for each origin and numeric feature."""
    log_bucket = F.struct(
        F.signum("value"), F.rint(F.log2(F.abs("value")) * _STEPS_PER_DOUBLING)
    ).alias("step")
    bucket_stats = (
        df.unpivot("first_origin", list(numeric_cols), "feature", "value")
        .dropna(subset="value")
        .groupBy("first_origin", "feature", log_bucket)
        .agg(F.count("*").alias("rows"), F.max("value").alias("top"))
        .withColumn("origin", eligible_origins)
        .groupBy("origin", "feature", "step")
        .agg(F.sum("rows").alias("rows"), F.max("top").alias("top"))
    )
    feature_window = Window.partitionBy("origin", "feature")
    ordered_window = feature_window.orderBy("top")
    quantile_bin = F.floor(
        (F.sum("rows").over(ordered_window) - F.col("rows"))
        * max_bins
        / F.sum("rows").over(feature_window)
    )
    bin_idx = F.when(
        F.count("*").over(feature_window) <= max_bins,
        F.row_number().over(ordered_window),
    ).otherwise(quantile_bin)
    return (
        bucket_stats.withColumn("bin", bin_idx)
        .groupBy("origin", "feature", "bin")
        .agg(F.max("top"))
        .drop("bin")
    )


def _select_frequent_categories(
    df: DataFrame,
    eligible_origins: Column,
    categorical_cols: Sequence[str],
    max_categories: int,
) -> DataFrame:
    category_counts = (
        df.unpivot("first_origin", list(categorical_cols), "feature", "label")
        .dropna(subset="label")
        .groupBy("first_origin", "feature", "label")
        .count()
        .withColumn("origin", eligible_origins)
        .groupBy("origin", "feature", "label")
        .agg(F.sum("count").alias("rows"))
    )
    top_categories = top_n_per_group(
        category_counts,
        ["origin", "feature"],
        [F.desc("rows"), "label"],
        max_categories,
    )
    return top_categories.select("origin", "feature", "label")
