"""A global gradient-boosted tree model for all series, retrained at each origin on the data available at that time.

The panel is shuffled and then binned within each partition. In every pass, each task aggregates its residuals by tree
node and bin, for many origins and feature sets at once. Each model's histograms are merged in a single task that
selects the splits, and only the splits are collected to the driver. Large runs train models in groups, two groups at a
time. This overlaps one group's histogram computation with the other's split search, and limits stored residuals to
those two groups. Histograms hold integers, so a model is independent of both the partitioning and the other models.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.forecast.bundles import (
    Bundles,
    add_unbundled_histogram,
    bundle_features,
    bundle_leaf_masks,
    bundle_offsets,
)
from priceflow.forecast.encoding import Encoding, fit_encodings
from priceflow.forecast.packing import (
    PackedHistogram,
    RunLengthEncoded,
    pack_histogram,
    run_length_encode,
    sum_packed_histograms,
    run_length_decode,
)
from priceflow.forecast.panel import CATEGORICAL_FEATURES, SERIES_MONTH_KEYS
from priceflow.forecast.trees import (
    MAX_BLOCK_ROWS,
    GrowingForest,
    Splits,
    SplitSearch,
    TreeSettings,
    add_leaf_values,
    find_leftmost_leaves,
    compute_node_histograms,
)
from priceflow.iteration import (
    CheckpointManager,
    to_block_rdd,
    broadcast_model,
    reduce_partials_by_key,
)
from priceflow.runtime import materialize, run_concurrently

# Rows needed to justify the histogram overhead of a shard, and models needed to justify a separate job.
_ROWS_PER_SHARD = 2**18
_TEAM_MODELS = 16
# Each model stores bins and a residual per training row. This is a model group's approximate row budget per core.
_TEAM_ROWS_PER_CORE = 2**22
_RESIDUAL_BITS = 32
# Residual checkpoint interval. Each pass applies the trees completed since the last checkpoint.
_TREES_PER_SAVE = 13
# Maximum number of partial histograms buffered per model before they are summed and repacked.
_MAX_PARTS = 4
# Number of split searches that take about as long as launching a task.
_SEARCHES_PER_TASK = 4

Variants = Mapping[str, Sequence[str]]
# Model key: (feature set name, origin).
_Model = tuple[str, date]
# One block of training rows: (model index, bundled bins, residuals).
_TrainingBlock = tuple[int, Bundles, np.ndarray]
# A model's bin offsets, the leaf masks and leaf values of its trees since the last checkpoint, and its residual scale.
_BoostingUpdate = tuple[np.ndarray, RunLengthEncoded, np.ndarray, float]
_Histograms = dict[int, list[PackedHistogram]]


class _SplitSearchParams(NamedTuple):
    """Split search inputs for one model: bin offsets, numeric feature count, residual scale and tree settings."""

    starts: np.ndarray
    numbers: int
    unit: float
    settings: TreeSettings


def walk_forward(
    panel: DataFrame,
    origins: Sequence[date],
    features: Sequence[str],
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return `predicted_pct` for every panel row at each origin, using a model trained on earlier rows."""
    return walk_forward_variants(panel, origins, {"predicted_pct": features}, settings)


def walk_forward_variants(
    panel: DataFrame,
    origins: Sequence[date],
    variants: Variants,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return predictions for every panel row at each origin, with one column per named numeric feature set.

    Region, item and subgroup are always included as categorical features. Bins and categories are also refitted at
    each origin to prevent look-ahead leakage. Each split learns a default direction for missing values. Origins with
    no earlier targets predict zero change.
    """
    numeric_cols = list(
        dict.fromkeys(name for features in variants.values() for name in features)
    )
    categorical_cols = [f"{name}_label" for name in CATEGORICAL_FEATURES]
    features_df = panel.select(
        *SERIES_MONTH_KEYS,
        *[F.col(name).cast("double") for name in ("target", *numeric_cols)],
        *[
            F.col(name).cast("string").alias(alias)
            for name, alias in zip(CATEGORICAL_FEATURES, categorical_cols)
        ],
    )
    output_template = features_df.select(
        *SERIES_MONTH_KEYS, *[F.lit(0.0).alias(name) for name in variants]
    )
    if not origins:
        return output_template.limit(0)

    features_df = materialize(
        features_df.filter(F.col("ref_month") <= max(origins)), "training-rows"
    )
    training = features_df.filter(
        (F.abs("target") < math.inf) & (F.col("ref_month") < max(origins))
    )
    origin_encodings = fit_encodings(
        training, sorted(set(origins)), numeric_cols, categorical_cols, settings
    )
    encodings = {
        (name, origin): origin_encodings[origin].using(variants[name])
        for name in variants
        for origin in sorted(origin_encodings)
    }
    forests = _fit_forests_distributed(training, encodings, settings)
    fitted_models = {
        key: (encodings[key], forest.reach, forest.values)
        for key, forest in forests.items()
    }
    # The broadcast size is determined by the settings: models x trees x bins.
    models = broadcast_model(panel.sparkSession, fitted_models)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_predict(batch, list(variants), models.value) for batch in batches)

    return features_df.filter(F.col("ref_month").isin(*origins)).mapInArrow(
        predict, output_template.schema
    )


def _fit_forests_distributed(
    training: DataFrame, encodings: Mapping[_Model, Encoding], settings: TreeSettings
) -> dict[_Model, GrowingForest]:
    spark = training.sparkSession
    row_budget = spark.sparkContext.defaultParallelism * _TEAM_ROWS_PER_CORE
    total_rows = sum(encoding.rows for encoding in encodings.values())
    fit_concurrently = len(encodings) >= 2 * _TEAM_MODELS or total_rows > row_budget
    num_groups = min(
        len(encodings),
        2 * math.ceil(total_rows / row_budget / 2) if fit_concurrently else 1,
    )
    model_groups = [tuple(encodings)[i::num_groups] for i in range(num_groups)]

    def fit_groups(groups: Sequence[Sequence[_Model]]) -> dict[_Model, GrowingForest]:
        forests = {}
        for group in groups:
            forests.update(
                zip(
                    group,
                    _fit(
                        training,
                        [(origin, encodings[name, origin]) for name, origin in group],
                        settings,
                    ),
                )
            )
        return forests

    results = run_concurrently(
        spark,
        {i: partial(fit_groups, model_groups[i::2]) for i in range(min(num_groups, 2))},
    )
    return {
        key: forest for forests in results.values() for key, forest in forests.items()
    }


def _fit(
    training: DataFrame, models: Sequence[tuple[date, Encoding]], settings: TreeSettings
) -> list[GrowingForest]:
    searches = [
        _SplitSearchParams(
            encoding.starts,
            len(encoding.borders),
            _compute_residual_scale(encoding),
            settings,
        )
        for _, encoding in models
    ]
    forests = [GrowingForest(search.starts, settings) for search in searches]

    def build_updates(
        num_saved: int, num_finished: int, num_started: int
    ) -> list[_BoostingUpdate]:
        return [
            (
                search.starts,
                run_length_encode(forest.reach[:, num_saved:num_started]),
                forest.values[num_saved:num_finished],
                search.unit,
            )
            for search, forest in zip(searches, forests)
        ]

    with CheckpointManager(training.sparkSession) as checkpoints:
        blocks, num_saved = checkpoints.save(_build_binned_blocks(training, models)), 0
        for levels in settings.passes():
            num_finished = min(levels)
            if num_finished - num_saved == _TREES_PER_SAVE:
                blocks = checkpoints.save(
                    blocks.map(
                        partial(
                            _update_residuals,
                            build_updates(num_saved, num_finished, num_finished),
                        )
                    )
                )
                num_saved = num_finished
            compute_partials = partial(
                _compute_histograms,
                build_updates(num_saved, num_finished, max(levels) + 1),
                [*levels.values()],
                settings.depth,
            )
            for model_idx, splits in add_up(
                blocks.mapPartitions(compute_partials), searches
            ).items():
                forests[model_idx].split(levels, splits)
    return forests


def add_up(partials: RDD, searches: Sequence[_SplitSearchParams]) -> dict[int, Splits]:
    """Aggregate each model's partial histograms on an executor and collect the best splits to the driver."""

    def find_best_splits(
        records: Iterable[tuple[int, list[PackedHistogram]]],
    ) -> Iterator[tuple[int, Splits]]:
        for model_idx, packed in reduce(
            _merge_histograms, (dict([record]) for record in records), {}
        ).items():
            bin_offsets, num_numeric, residual_scale, settings = searches[model_idx]
            yield model_idx, SplitSearch(
                bin_offsets, num_numeric, settings
            ).best_splits(sum_packed_histograms(packed), residual_scale)

    num_tasks = min(
        partials.context.defaultParallelism,
        math.ceil(len(searches) / _SEARCHES_PER_TASK),
    )
    return reduce_partials_by_key(
        partials.flatMap(dict.items), find_best_splits, num_tasks
    )


def _compute_residual_scale(encoding: Encoding) -> float:
    """Return a power-of-two quantization step for residuals, with negligible rounding error and sums that fit int64."""
    return 2.0 ** (
        math.frexp(encoding.target_spread)[1]
        - min(_RESIDUAL_BITS, 62 - encoding.rows.bit_length())
    )


def _build_binned_blocks(
    training: DataFrame, models: Sequence[tuple[date, Encoding]]
) -> RDD:
    """Hash-partition the training rows evenly into at least two shards and bin them for each model.

    A shard's histogram size does not depend on its row count. When there are too few rows to use every core,
    each shard is therefore replicated, and each replica handles a subset of the models.
    """
    num_tasks = max(
        training.sparkSession.sparkContext.defaultParallelism,
        training.rdd.getNumPartitions(),
    )
    num_shards = max(
        2,
        min(
            num_tasks,
            math.ceil(max(encoding.rows for _, encoding in models) / _ROWS_PER_SHARD),
        ),
    )
    num_replicas = max(1, min(len(models), num_tasks // num_shards))
    num_shards = (
        max(num_shards, num_tasks // num_replicas) if num_shards > 2 else num_shards
    )

    def bin_rows(batch: pa.RecordBatch) -> Iterator[_TrainingBlock]:
        for model_idx in range(batch["lane"][0].as_py(), len(models), num_replicas):
            origin, encoding = models[model_idx]
            if len(train_batch := batch.filter(pc.less(batch["ref_month"], origin))):
                bundles = bundle_features(encoding.bins(train_batch), encoding.starts)
                yield model_idx, bundles, train_batch[
                    "target"
                ].to_numpy() - encoding.mean_target

    partition_id = F.pmod(
        F.hash(*SERIES_MONTH_KEYS), F.lit(num_shards)
    ) * num_replicas + F.col("lane")
    partitioned_df = training.withColumn(
        "lane", F.explode(F.lit(list(range(num_replicas))))
    ).repartitionById(num_shards * num_replicas, partition_id)
    return to_block_rdd(partitioned_df, bin_rows, MAX_BLOCK_ROWS, fill=True)


def _find_bundled_leaves(bundles: Bundles, reach: RunLengthEncoded) -> np.ndarray:
    columns, bin_maps = bundles
    return find_leftmost_leaves(
        columns,
        bundle_offsets(bin_maps),
        bundle_leaf_masks(bin_maps, run_length_decode(reach)),
    )


def _update_residuals(
    progress: Sequence[_BoostingUpdate], block: _TrainingBlock
) -> _TrainingBlock:
    model_idx, bundles, residuals = block
    _, leaf_masks, leaf_values, _ = progress[model_idx]
    return (
        model_idx,
        bundles,
        add_leaf_values(
            residuals, _find_bundled_leaves(bundles, leaf_masks), -leaf_values
        ),
    )


def _compute_histograms(
    progress: Sequence[_BoostingUpdate],
    levels: Sequence[int],
    depth: int,
    blocks: Iterable[_TrainingBlock],
) -> Iterator[_Histograms]:
    histograms: dict[int, np.ndarray] = {}
    for model_idx, (columns, bin_maps), residuals in blocks:
        bin_offsets, leaf_masks, leaf_values, residual_scale = progress[model_idx]
        leaves = _find_bundled_leaves((columns, bin_maps), leaf_masks)
        nodes = [
            leaf >> (depth - level)
            for leaf, level in zip(leaves[len(leaf_values) :], levels)
        ]
        quantized_residuals = np.rint(
            add_leaf_values(residuals, leaves, -leaf_values) / residual_scale
        ).astype(np.int64)
        histogram = compute_node_histograms(
            columns, bundle_offsets(bin_maps), quantized_residuals, nodes, levels
        )
        if model_idx not in histograms:
            histograms[model_idx] = np.zeros(
                (*histogram.shape[:2], bin_offsets[-1]), np.int64
            )
        add_unbundled_histogram(histograms[model_idx], bin_maps, histogram)
    yield {
        model_idx: [pack_histogram(*histogram)]
        for model_idx, histogram in histograms.items()
    }


def _merge_histograms(some: _Histograms, more: _Histograms) -> _Histograms:
    merged = some | more
    for model_idx in some.keys() & more.keys():
        partials = some[model_idx] + more[model_idx]
        merged[model_idx] = (
            partials
            if len(partials) <= _MAX_PARTS
            else [pack_histogram(*sum_packed_histograms(partials))]
        )
    return merged


def _predict(
    batch: pa.RecordBatch, variants: Sequence[str], models: Mapping[tuple, tuple]
) -> pa.RecordBatch:
    predictions = {name: np.zeros(len(batch)) for name in variants}
    for (name, origin), (encoding, leaf_masks, leaf_values) in models.items():
        if len(
            row_indices := pc.indices_nonzero(
                pc.equal(batch["ref_month"], origin)
            ).to_numpy()
        ):
            leaves = find_leftmost_leaves(
                encoding.bins(batch.take(row_indices)), encoding.starts, leaf_masks
            )
            predictions[name][row_indices] = add_leaf_values(
                np.full(len(row_indices), encoding.mean_target), leaves, leaf_values
            )
    return pa.record_batch(
        {**{name: batch[name] for name in SERIES_MONTH_KEYS}, **predictions}
    )
