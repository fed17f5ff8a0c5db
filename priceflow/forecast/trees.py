"""Histogram-based regression trees: per-task histograms and split search on their aggregate.

The bins of all features share one global index. A tree is stored as one bitmask per bin (`reach`), marking the
leaves reachable by a row in that bin. ANDing the masks of a row's bins yields exactly its leaf, so many trees are
evaluated with one lookup per feature (Lucchese et al., 2015).
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

MAX_DEPTH = 6
# Growing trees share one scan of the rows as long as their nodes form at most 2**6 combinations.
_SHARED_LEVELS = 6
# Each block's histogram has a fixed cost regardless of row count, so use large blocks.
MAX_BLOCK_ROWS = 2**17
# Chunk sizes for leaf lookups and accumulation, chosen so that the arrays fit in the CPU cache.
_LOOKUP_ROWS = 2**13
_HISTOGRAM_CHUNK_ROWS = 2**14

# One array per feature, holding each row's bin index.
Bins = Sequence[np.ndarray]
# Per node: the split feature, a bitset of the bins that go left, and the left and right child values.
Splits = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for squared-error boosting. Training is deterministic, so there is no seed.

    Numeric features have at most `bins` bins and categorical features at most `categories` values; rarer
    categories are treated as missing. With `overlap`, training is pipelined: a tree's root is split while earlier
    trees are still growing, so each pass over the data completes a tree instead of a level. A tree's final splits
    and leaf values always account for all earlier trees.
    """

    trees: int = 300
    depth: int = 4
    learning_rate: float = 0.05
    bins: int = 64
    categories: int = 1024
    min_leaf_rows: int = 20
    leaf_penalty: float = 1.0
    overlap: bool = True

    def __post_init__(self) -> None:
        if not 1 <= self.depth <= MAX_DEPTH or self.leaf_penalty <= 0:
            raise ValueError(
                f"depth must be from 1 to {MAX_DEPTH}, and leaf_penalty positive"
            )

    def passes(self) -> Iterator[dict[int, int]]:
        """Yield, for each training pass, a mapping from each growing tree to the level it splits."""
        stride = 1 if self.overlap else self.depth
        for step in range((self.trees - 1) * stride + self.depth if self.trees else 0):
            active_trees = range(
                max(0, (step - self.depth) // stride + 1),
                min(self.trees, step // stride + 1),
            )
            yield {tree: step - tree * stride for tree in active_trees}


def find_leftmost_leaves(
    bins: Bins, offsets: np.ndarray, leaf_masks: np.ndarray
) -> np.ndarray:
    """Return the leftmost reachable leaf per tree and row. In a fully grown tree, only one leaf is reachable."""
    num_trees = leaf_masks.shape[1]
    # Pad the mask rows to a power-of-two length, which makes gathering them several times faster.
    padded_masks = np.zeros(
        (len(leaf_masks), 1 << (num_trees - 1).bit_length()), leaf_masks.dtype
    )
    padded_masks[:, :num_trees] = leaf_masks
    (first_table, first_indices), *rest = _build_mask_lookups(
        bins, np.split(padded_masks, offsets[1:-1])
    )
    leaves = np.empty((num_trees, len(bins[0])), np.uint8)
    for start in range(0, len(bins[0]), _LOOKUP_ROWS):
        chunk = slice(start, start + _LOOKUP_ROWS)
        reachable = first_table.take(first_indices[chunk], axis=0, mode="clip")
        for table, indices in rest:
            reachable &= table.take(indices[chunk], axis=0, mode="clip")
        reachable = np.ascontiguousarray(reachable.T[:num_trees])
        # Read the index of the lowest set bit from its float exponent, which is faster than counting bits.
        leaves[:, chunk] = (
            (reachable & -reachable).astype(np.float32).view(np.int32) >> 23
        ) - 127
    return leaves


def _build_mask_lookups(
    bins: Bins, tables: Sequence[np.ndarray]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build mask lookup tables and each row's index into them.

    Adjacent features are merged into one table as long as it stays small relative to the row count.
    """
    lookups: list[tuple[np.ndarray, np.ndarray]] = []
    for table, indices in zip(tables, bins):
        if lookups and len(lookups[-1][0]) * len(table) <= min(
            len(indices) // 16, _LOOKUP_ROWS
        ):
            prev_table, prev_indices = lookups.pop()
            indices = prev_indices.astype(np.uint16) * len(table) + indices
            table = (prev_table[:, None] & table).reshape(-1, table.shape[1])
        lookups.append((table, indices))
    return lookups


def add_leaf_values(
    totals: np.ndarray, leaves: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Add leaf values one tree at a time, so that a row's rounding is independent of the other rows."""
    totals = totals.copy()
    for start in range(0, len(totals), _HISTOGRAM_CHUNK_ROWS):
        chunk = slice(start, start + _HISTOGRAM_CHUNK_ROWS)
        for leaf_ids, leaf_values in zip(leaves, values):
            totals[chunk] += leaf_values.take(leaf_ids[chunk], mode="clip")
    return totals


def compute_node_histograms(
    bins: Bins,
    offsets: np.ndarray,
    residuals: np.ndarray,
    nodes: Sequence[np.ndarray],
    levels: Sequence[int],
) -> np.ndarray:
    """Compute the residual sum and row count per bin for each node of the growing trees.

    Accepts at most `MAX_BLOCK_ROWS` rows with integer residuals below 2**34 in magnitude. Each 64-bit accumulator
    packs the row count into its low bits and the residual sum into its high bits. Input that could overflow it is
    split in half recursively.
    """
    count_bits = len(residuals).bit_length()
    if int(np.abs(residuals).sum()).bit_length() + count_bits > 62:
        return sum(
            compute_node_histograms(
                [col[half] for col in bins],
                offsets,
                residuals[half],
                [n[half] for n in nodes],
                levels,
            )
            for half in (slice(len(residuals) // 2), slice(len(residuals) // 2, None))
        )
    num_trees = int(np.searchsorted(np.cumsum(levels), _SHARED_LEVELS, "right"))
    joint_node = np.zeros(len(residuals), np.uint8)
    for node, level in zip(nodes[:num_trees], levels):
        joint_node = joint_node * 2**level + node

    joint_hist = np.zeros(offsets[-1] << sum(levels[:num_trees]), np.int64)
    for start in range(0, len(residuals), _HISTOGRAM_CHUNK_ROWS):
        chunk = slice(start, start + _HISTOGRAM_CHUNK_ROWS)
        node_offsets = joint_node[chunk].astype(
            np.min_scalar_type(len(joint_hist))
        ) * int(offsets[-1])
        packed_stats = (residuals[chunk] << count_bits) + 1
        for offset, col in zip(offsets, bins):
            np.add.at(
                joint_hist[offset:],
                (node_offsets + col[chunk]).astype(np.intp),
                packed_stats,
            )
    tree_hists = []
    for level in levels[:num_trees]:
        joint_hist = joint_hist.reshape(2**level, -1, offsets[-1])
        tree_hists.append(joint_hist.sum(axis=1))
        joint_hist = joint_hist.sum(axis=0)
    packed_hists = np.concatenate(tree_hists)
    hists = np.stack([packed_hists >> count_bits, packed_hists & (2**count_bits - 1)])
    if num_trees == len(levels):
        return hists
    return np.concatenate(
        [
            hists,
            compute_node_histograms(
                bins, offsets, residuals, nodes[num_trees:], levels[num_trees:]
            ),
        ],
        axis=1,
    )


class SplitSearch:
    """Finds the best splits for one model.

    `offsets` holds each feature's first bin index. The first `num_numeric` features are numeric, the rest categorical.
    """

    def __init__(self, offsets: np.ndarray, num_numeric: int, settings: TreeSettings):
        self._settings = settings
        self._starts, self._numbers = offsets, num_numeric
        self._feature = _bin_to_feature_index(offsets)

    def best_splits(self, histogram: np.ndarray, residual_scale: float) -> Splits:
        """Find the best split for each node of the growing trees from the output of `compute_node_histograms`.

        `residual_scale` is the real value of a quantized residual of 1. A split sends a prefix of one feature's bins
        left. For numeric features, missing values go left unless sending them right is strictly better.
        """
        settings = self._settings
        offsets = self._starts
        cat_start = self._starts[self._numbers]
        order = self._label_order(histogram)
        sorted_hist = np.concatenate(
            [histogram[..., :cat_start], np.take_along_axis(histogram, order[None], 2)],
            axis=2,
        )
        is_empty = sorted_hist[1] == 0
        node_totals = sorted_hist[..., : offsets[1]].sum(axis=2, keepdims=True)
        # Each feature's bins sum to the node total, so subtracting it resets the cumulative sum between features.
        sorted_hist[..., offsets[1:-1]] -= node_totals
        prefix_sums = sorted_hist.cumsum(axis=2, out=sorted_hist)
        split_bin, missing_right = self._best_cuts(prefix_sums, node_totals)

        nodes = np.arange(len(split_bin))
        feature = self._feature[split_bin]
        left = (
            prefix_sums[:, nodes, split_bin]
            - missing_right * prefix_sums[:, nodes, offsets[feature]]
        )
        child_sums, child_counts = np.stack([left, node_totals[..., 0] - left], axis=2)
        child_values = (
            settings.learning_rate
            * residual_scale
            * child_sums
            / (child_counts + settings.leaf_penalty)
        )

        node, bin_idx = np.divmod(
            np.flatnonzero(self._feature == feature[:, None]), len(self._feature)
        )
        is_categorical = bin_idx >= cat_start
        is_first = bin_idx == offsets[feature[node]]
        in_prefix = (bin_idx <= split_bin[node]) & ~(is_first & missing_right[node])
        # Categories and missing values unseen at this node default to the child with more rows.
        is_unseen = (is_categorical | is_first) & is_empty[node, bin_idx]
        goes_left = np.where(
            is_unseen, child_counts[node, 0] >= child_counts[node, 1], in_prefix
        )
        bin_idx[is_categorical] = order[
            node[is_categorical], bin_idx[is_categorical] - cat_start
        ]
        return (
            feature,
            np.packbits(goes_left[np.argsort(node * len(self._feature) + bin_idx)]),
            child_values,
        )

    def _label_order(self, histogram: np.ndarray) -> np.ndarray:
        """Order each node's categorical bins by mean residual, so similar categories are adjacent (Fisher, 1958)."""
        start = self._starts[self._numbers]
        sums, counts = histogram[..., start:]
        return start + np.lexsort(
            [
                sums / np.maximum(counts, 1),
                np.broadcast_to(self._feature[start:], sums.shape),
            ]
        )

    def _best_cuts(
        self, prefix_sums: np.ndarray, node_totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's last left bin and whether missing values go right.

        If no split improves the score, all rows go left.
        """
        offsets = self._starts[: self._numbers + 1]
        num_bins = len(self._feature)
        missing = np.repeat(prefix_sums[..., offsets[:-1]], np.diff(offsets), axis=2)
        non_missing = np.subtract(prefix_sums[..., : offsets[-1]], missing, out=missing)
        scores = np.concatenate(
            [
                self._merit_of_cuts(left, node_totals)
                for left in (prefix_sums, non_missing)
            ],
            axis=1,
        )
        has_gain = scores.max(axis=1) > self._merit(node_totals.astype(float))[:, 0]
        missing_right, split_bin = np.divmod(
            np.where(has_gain, scores.argmax(axis=1), num_bins - 1), num_bins
        )
        return split_bin, missing_right == 1

    def _merit_of_cuts(
        self, prefix_sums: np.ndarray, node_totals: np.ndarray
    ) -> np.ndarray:
        left = prefix_sums.astype(float)
        right = node_totals.astype(float) - left
        has_min_rows = np.minimum(left[1], right[1]) >= max(
            self._settings.min_leaf_rows, 1
        )
        return (self._merit(left) + self._merit(right)) * has_min_rows

    def _merit(self, stats: np.ndarray) -> np.ndarray:
        """Compute the score `sum**2 / (count + leaf_penalty)`, in place because this is the search's hot path."""
        sums, counts = stats
        sums *= sums
        counts += self._settings.leaf_penalty
        sums /= counts
        return sums


class GrowingForest:
    """One model's tree ensemble. `offsets` holds each feature's first bin, which is reserved for missing values."""

    def __init__(self, offsets: np.ndarray, settings: TreeSettings):
        num_leaves = 2**settings.depth
        self.reach = np.full(
            (offsets[-1], settings.trees),
            2**num_leaves - 1,
            np.min_scalar_type(2**num_leaves - 1),
        )
        self.values = np.zeros((settings.trees, num_leaves))
        self._settings = settings
        self._feature = _bin_to_feature_index(offsets)

    def split(self, levels: Mapping[int, int], splits: Splits) -> None:
        """Apply the splits to the growing trees, and set the oldest tree's leaf values if it is now complete."""
        feature, left_bits, child_values = splits
        node, bin_idx = np.divmod(
            np.flatnonzero(self._feature == feature[:, None]), len(self._feature)
        )
        trees, masks = self._leaves_below(levels)
        np.bitwise_and.at(
            self.reach,
            (bin_idx, trees[node]),
            ~masks[node, np.unpackbits(left_bits, count=len(node))],
        )
        oldest_tree, level = next(iter(levels.items()))
        if level == self._settings.depth - 1:
            self.values[oldest_tree] = child_values[trees == oldest_tree].ravel()

    def _leaves_below(self, levels: Mapping[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the tree index and the left and right subtree leaf masks of each node being split."""
        trees, masks = [], []
        for tree, level in levels.items():
            width = 2 ** (self._settings.depth - level - 1)
            trees += [tree] * 2**level
            masks += [
                (2**width - 1) << child * width for child in range(2 ** (level + 1))
            ]
        return np.array(trees), np.array(masks, self.reach.dtype).reshape(-1, 2)


def _bin_to_feature_index(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
