"""Tests for distributed gradient boosting: parity with a row-by-row reference, and resource usage on a cluster."""

import pickle
import subprocess
import sys
from collections import defaultdict
from functools import cache, reduce
from pathlib import Path
from random import Random
from statistics import fmean as mean

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from priceflow.forecast import boosting
from priceflow.forecast.boosting import walk_forward, walk_forward_variants
from priceflow.forecast.encoding import Encoding, fit_encodings
from priceflow.forecast.packing import (
    pack_histogram,
    run_length_encode,
    sum_packed_histograms,
    run_length_decode,
)
from priceflow.forecast.trees import (
    MAX_BLOCK_ROWS,
    TreeSettings,
    find_leftmost_leaves,
    compute_node_histograms,
)
from priceflow.functions.dates import shift_month
from priceflow.iteration import broadcast_model
from tests.building import month
from tests.comparing import collect_records

PANEL_SCHEMA = "region_id bigint, item_code string, subgroup string, ref_month date, y double, z double, target double"
START = month("2020-01")


def generate_noisy_rows(num_months):
    """Generate rows with low-cardinality features, so each value gets its own bin and every threshold is tried."""
    rng = Random(5)
    rows = []
    for offset in range(num_months):
        for region in (1, 2, 3):
            for item in "abcd":
                y = rng.choice([None, *range(-3, 4)])
                z = rng.randrange(5)
                target = (
                    (2 if y is None else y * z)
                    + 3 * (item in "ad")
                    - (region == 2)
                    + rng.gauss(0, 1)
                )
                keys = {
                    "region_id": region,
                    "item_code": item,
                    "subgroup": "1",
                    "ref_month": shift_month(START, offset),
                }
                rows.append({**keys, "y": y, "z": z, "target": target})
    return rows


def reference_boosting(train_rows, test_rows, settings):
    """Fit and predict, trying every threshold (nulls on either side) and every category split by mean residual."""
    numeric_splits = [
        lambda row, name=name, threshold=threshold, nulls_left=nulls_left: (
            nulls_left if row[name] is None else row[name] <= threshold
        )
        for name in ("y", "z")
        for threshold in range(-4, 5)
        for nulls_left in (True, False)
    ]
    base_score = mean(row["target"] for row in train_rows)

    @cache
    def residual(i, num_trees):
        return train_rows[i]["target"] - predict(train_rows[i], num_trees)

    def predict(row, num_trees):
        leaf_values = [
            value
            for tree in ensemble[:num_trees]
            for path, value in tree
            if all(split(row) == is_left for split, is_left in path)
        ]
        return base_score + sum(leaf_values)

    def grow_tree(row_indices, path, tree_index):
        if len(path) == settings.depth:
            total = sum(residual(i, tree_index) for i in row_indices)
            return [
                (
                    path,
                    settings.learning_rate
                    * total
                    / (len(row_indices) + settings.leaf_penalty),
                )
            ]
        completed_trees = (
            max(0, tree_index - (settings.depth - 1 - len(path)))
            if settings.overlap
            else tree_index
        )

        def apply_split(split):
            return [
                [i for i in row_indices if split(train_rows[i]) == is_left]
                for is_left in (True, False)
            ]

        def score_split(split):
            child_stats = [
                (sum(residual(i, completed_trees) for i in child), len(child))
                for child in apply_split(split)
            ]
            return sum(
                total**2 / (count + settings.leaf_penalty)
                for total, count in child_stats
            )

        splits = list(numeric_splits)
        for name in ("region_id", "item_code"):
            residuals_by_category = defaultdict(list)
            for i in row_indices:
                residuals_by_category[train_rows[i][name]].append(
                    residual(i, completed_trees)
                )
            ranked = sorted(
                residuals_by_category,
                key=lambda category: mean(residuals_by_category[category]),
            )
            splits += [
                lambda row, name=name, left_categories=ranked[:cut]: row[name]
                in left_categories
                for cut in range(1, len(ranked))
            ]
        valid_splits = [
            split
            for split in splits
            if min(map(len, apply_split(split))) >= settings.min_leaf_rows
        ]
        best_split = max([lambda row: True, *valid_splits], key=score_split)
        return [
            leaf
            for child, is_left in zip(apply_split(best_split), (True, False))
            for leaf in grow_tree(child, [*path, (best_split, is_left)], tree_index)
        ]

    ensemble = []
    for tree_index in range(settings.trees):
        ensemble.append(grow_tree(range(len(train_rows)), [], tree_index))
    return [predict(row, settings.trees) for row in test_rows]


def collect_sorted_column(predictions_df, column="predicted_pct"):
    return [
        row[column]
        for row in collect_records(
            predictions_df.orderBy("ref_month", "region_id", "item_code")
        )
    ]


@pytest.mark.parametrize(
    ("depth", "trees", "overlap"), [(4, 15, True), (3, 3, False), (5, 5, True)]
)
def test_predictions_match_reference_implementation(frame, depth, trees, overlap):
    """Test rows repeat training rows, since splits that agree on the training set may differ on unseen rows."""
    settings = TreeSettings(
        trees=trees, depth=depth, learning_rate=0.2, min_leaf_rows=8, overlap=overlap
    )
    train_rows = generate_noisy_rows(30)
    origin = shift_month(START, 30)
    test_rows = [row | {"ref_month": origin, "target": 1e6} for row in train_rows[:12]]
    predictions_df = walk_forward(
        frame(PANEL_SCHEMA, train_rows + test_rows), [origin], ["y", "z"], settings
    )
    assert collect_sorted_column(predictions_df) == pytest.approx(
        reference_boosting(train_rows, test_rows, settings), abs=1e-6
    )


def test_predictions_are_identical_when_trained_alone_or_batched(frame):
    panel_df = frame(PANEL_SCHEMA, generate_noisy_rows(30))
    settings = TreeSettings(trees=4, bins=3)
    origins = [shift_month(START, offset) for offset in (0, 9, 20, 29)]
    batched_df = walk_forward_variants(
        panel_df, origins, {"one": ["y"], "both": ["z", "y"]}, settings
    )
    single_df = walk_forward(panel_df.repartition(5), [origins[2]], ["y"], settings)
    assert collect_sorted_column(
        batched_df.filter(batched_df.ref_month == origins[2]), "one"
    ) == collect_sorted_column(single_df)
    assert (
        collect_sorted_column(batched_df, "one")[12:]
        != collect_sorted_column(batched_df, "both")[12:]
    )


def test_large_backtest_runs_two_jobs_per_pass_and_matches_single_batch(
    frame, monkeypatch
):
    panel_df = frame(PANEL_SCHEMA, generate_noisy_rows(30))
    origins = [shift_month(START, offset) for offset in range(1, 30)]

    def run_backtest():
        predictions_df = walk_forward_variants(
            panel_df,
            origins,
            {"y": ["y"], "z": ["z"], "both": ["z", "y"]},
            TreeSettings(2),
        )
        return sorted(predictions_df.collect())

    jobs, original_add_up = [], boosting.add_up
    monkeypatch.setattr(
        boosting, "add_up", lambda *args: jobs.append(1) or original_add_up(*args)
    )
    multi_batch_rows = run_backtest()
    assert len(jobs) == 2 * (2 + 3)
    monkeypatch.setattr(boosting, "_TEAM_MODELS", 3 * len(origins))
    assert run_backtest() == multi_batch_rows and len(jobs) == 3 * (2 + 3)


@pytest.mark.parametrize("levels", [[0], [3, 2, 1, 0], [5, 4, 3, 2, 1, 0]])
@pytest.mark.parametrize("sign", [1, -1])
def test_histograms_are_exact_for_full_block_of_max_residuals(levels, sign):
    rng = np.random.default_rng(0)
    bin_offsets = np.array([0, 1, 8])
    bins = np.array([np.zeros(MAX_BLOCK_ROWS, int), rng.integers(0, 7, MAX_BLOCK_ROWS)])
    residuals = sign * (2**34 - rng.integers(1, 9, MAX_BLOCK_ROWS))
    nodes = [rng.integers(0, 2**level, MAX_BLOCK_ROWS) for level in levels]
    in_node = np.concatenate(
        [node == np.arange(2**level)[:, None] for node, level in zip(nodes, levels)]
    ).astype(int)
    in_bin = np.concatenate(
        [
            column == np.arange(num_bins)[:, None]
            for column, num_bins in zip(bins, np.diff(bin_offsets))
        ]
    )
    expected = [(in_node * residuals) @ in_bin.T, in_node @ in_bin.T]
    assert (
        compute_node_histograms(bins, bin_offsets, residuals, nodes, levels) == expected
    ).all()


def test_origins_share_passes_and_each_model_is_distributed_across_tasks(
    frame, monkeypatch
):
    counts_by_pass = []
    original_add_up = boosting.add_up

    def record_task_counts(partials, merge):
        task_results = partials.collect()
        counts_by_pass.append(
            [
                {
                    model: sum_packed_histograms(task[model])[1, -1].sum()
                    for model in task
                }
                for task in task_results
            ]
        )
        return original_add_up(partials, merge)

    monkeypatch.setattr(boosting, "add_up", record_task_counts)
    origins = [shift_month(START, offset) for offset in range(18, 30)]
    walk_forward(
        frame(PANEL_SCHEMA, generate_noisy_rows(30)),
        origins,
        ["y"],
        TreeSettings(trees=2),
    )
    assert len(counts_by_pass) == 2 + 3
    for model in range(len(origins)):
        task_counts = [task[model] for task in counts_by_pass[0] if model in task]
        assert max(task_counts) < 0.7 * sum(task_counts)


def test_fit_recovers_from_cache_eviction_and_cleans_up_checkpoints(
    spark, frame, monkeypatch
):
    def fit_predict():
        return collect_sorted_column(
            walk_forward(
                frame(PANEL_SCHEMA, generate_noisy_rows(20)),
                [shift_month(START, 19)],
                ["y"],
                TreeSettings(6),
            )
        )

    def unpersist_and_aggregate(partials, merge):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return original_add_up(partials, merge)

    expected = fit_predict()
    original_add_up = boosting.add_up
    monkeypatch.setattr(boosting, "_TREES_PER_SAVE", 2)
    monkeypatch.setattr(boosting, "add_up", unpersist_and_aggregate)
    assert fit_predict() == expected
    assert not list(
        Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob("rdd-*")
    )


def test_broadcast_model_unpickles_without_package_installed(spark, tmp_path):
    broadcast_path = broadcast_model(spark, TreeSettings(trees=7))._path
    script = "import pickle, sys; sys.modules['priceflow'] = None; print(pickle.load(open(sys.argv[1], 'rb')).trees)"
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script, broadcast_path], cwd=tmp_path
        ).strip()
        == b"7"
    )


def test_encodings_use_quantile_bins_of_prior_rows_and_drop_rare_categories(frame):
    rows = [
        (offset % 7 // 3, "a", "1", shift_month(START, offset), offset + 1, None, 1.0)
        for offset in range(20)
    ]
    origins = [shift_month(START, offset) for offset in (0, 8, 16)]
    encodings = fit_encodings(
        frame(PANEL_SCHEMA, rows),
        origins,
        ["y", "z"],
        ["region_id"],
        TreeSettings(bins=4, categories=2),
    )
    assert [
        (encodings[origin].rows, encodings[origin].borders)
        for origin in sorted(encodings)
    ] == [
        (8, {"y": [2, 4, 6], "z": []}),
        (16, {"y": [4, 8, 12], "z": []}),
    ]
    assert encodings[origins[2]].labels == {"region_id": [0, 1]}


def random_histogram(seed, max_count, max_residual):
    """Generate a histogram with about half of its cells empty and one extreme outlier."""
    rng = np.random.default_rng(seed)
    counts = rng.integers(0, max_count + 1, (15, 400)) * rng.integers(0, 2, (15, 400))
    sums = counts * rng.integers(-max_residual, max_residual + 1, counts.shape)
    sums[3, 7], counts[3, 7] = -(2**55) - 1, 2**40
    return np.array([sums, counts])


@pytest.mark.parametrize(
    ("most_rows", "largest_residual"),
    [(0, 0), (9, 0), (9, 2**27), (300, 2**24), (2**20, 2**32)],
)
def test_packed_histograms_merge_exactly_with_bounded_part_count(
    most_rows, largest_residual
):
    histograms = [
        random_histogram(seed, most_rows, largest_residual) for seed in range(23)
    ]
    parts = reduce(
        boosting._merge_histograms,
        [{0: [pack_histogram(*histogram)]} for histogram in histograms],
    )[0]
    assert (
        len(parts) <= boosting._MAX_PARTS
        and (sum_packed_histograms(parts) == sum(histograms)).all()
    )


def test_sparse_histogram_with_outlier_packs_below_quarter_size():
    histogram = random_histogram(1, 9, 2**27)
    assert len(pickle.dumps(pack_histogram(*histogram))) < histogram.nbytes / 4


@pytest.mark.parametrize(
    "matrix", [[[], []], [[7]], [[1, 2], [1, 2], [1, 3], [1, 2], [1, 2]]]
)
def test_run_length_encoding_round_trips(matrix):
    assert (
        run_length_decode(run_length_encode(np.array(matrix, np.uint16))).tolist()
        == matrix
    )


def test_block_combines_multiple_record_batches(spark):
    df = spark.range(0, 60_000, 1, 1).selectExpr(
        "id as region_id", "'a' as item_code", "1d as y", "1d as target"
    )
    encoding = Encoding(60_000, 0.0, 1.0, {"y": [0.5]}, {})
    blocks = boosting._build_binned_blocks(
        df.withColumn("ref_month", F.lit(START)), [(shift_month(START, 1), encoding)]
    )
    sizes = [len(residuals) for _, _, residuals in blocks.collect()]
    assert len(sizes) == 2 and sum(sizes) == 60_000


def test_only_splits_are_collected_to_driver(frame, monkeypatch):
    def fail_on_tree_reduce(*_):
        raise AssertionError("histograms were collected")

    sizes, original_add_up = [], boosting.add_up

    def record_result_sizes(*args):
        splits_by_model = original_add_up(*args)
        sizes.extend(
            sum(part.nbytes for part in splits) for splits in splits_by_model.values()
        )
        return splits_by_model

    monkeypatch.setattr(RDD, "treeReduce", fail_on_tree_reduce)
    monkeypatch.setattr(boosting, "add_up", record_result_sizes)
    walk_forward(
        frame(PANEL_SCHEMA, generate_noisy_rows(20)),
        [shift_month(START, 19)],
        ["y", "z"],
        TreeSettings(4),
    )
    assert len(sizes) == 4 + 3 and max(sizes) < 500


def test_row_limit_splits_models_into_batches_without_changing_predictions(
    spark, frame, monkeypatch
):
    panel_df = frame(PANEL_SCHEMA, generate_noisy_rows(30))
    origins = [shift_month(START, offset) for offset in range(26, 30)]
    expected = collect_sorted_column(
        walk_forward(panel_df, origins, ["y"], TreeSettings(1))
    )
    batch_sizes, original_fit = [], boosting._fit
    monkeypatch.setattr(
        boosting,
        "_fit",
        lambda df, batch, settings: batch_sizes.append(len(batch))
        or original_fit(df, batch, settings),
    )
    monkeypatch.setattr(
        boosting, "_TEAM_ROWS_PER_CORE", 400 / spark.sparkContext.defaultParallelism
    )
    assert (
        collect_sorted_column(walk_forward(panel_df, origins, ["y"], TreeSettings(1)))
        == expected
        and batch_sizes == [1] * 4
    )


def test_correlated_features_are_bundled_without_changing_histograms():
    rng, num_rows = np.random.default_rng(0), 40_000
    months = rng.integers(0, 100, num_rows)
    items = rng.integers(0, 300, num_rows)
    bins = [
        *rng.integers(0, 40, (2, num_rows)),
        months % 12,
        months * 7 % 50,
        items,
        items // 20,
    ]
    bin_offsets = np.cumsum([0, 40, 40, 12, 50, 300, 15])
    bundles = boosting.bundle_features(bins, bin_offsets)
    assert [len(features) for features in bundles[1]] == [1, 1, 2, 2]

    # Set the top bit so the last leaf is reachable for every row.
    bin_masks = (
        np.bitwise_or.reduce(rng.integers(0, 2**16, (2, bin_offsets[-1], 3), np.uint16))
        | 2**15
    )
    row_masks = np.bitwise_and.reduce(
        [bin_masks[offset + column] for offset, column in zip(bin_offsets, bins)]
    )
    leaves = np.bitwise_count((row_masks & -row_masks) - 1).T
    assert (find_leftmost_leaves(bins, bin_offsets, bin_masks) == leaves).all()

    residuals = rng.normal(size=num_rows)
    leaf_values = rng.normal(size=(1, 16))
    model_states = [(bin_offsets, run_length_encode(bin_masks), leaf_values, 2.0**-20)]
    (histograms,) = boosting._compute_histograms(
        model_states, [2, 1], 4, [(0, bundles, residuals)]
    )
    quantized_residuals = np.rint(
        (residuals - leaf_values[0][leaves[0]]) * 2**20
    ).astype(np.int64)
    expected = np.zeros((2, 6, bin_offsets[-1]), np.int64)
    for node in (leaves[1] >> 2, 4 + (leaves[2] >> 3)):
        for offset, column in zip(bin_offsets, bins):
            np.add.at(expected[0], (node, offset + column), quantized_residuals)
            np.add.at(expected[1], (node, offset + column), 1)
    assert (sum_packed_histograms(histograms[0]) == expected).all()
