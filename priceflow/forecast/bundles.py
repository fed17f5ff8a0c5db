"""Feature bundling: store correlated features in one column to reduce per-row lookups and histogram updates.

Some features, such as all month-level features or an item and its subgroup, have few distinct combinations. Each row
block detects these independently and dictionary-encodes their combinations. Masks and histograms convert losslessly,
so bundling does not affect the model. Bundles are plain tuples of arrays, picklable on executors without this package.
"""

import numpy as np

from priceflow.forecast.trees import Bins

# Rows needed for the savings from bundling to offset the cost of one extra combination.
_ROWS_PER_COMBINATION = 256

# Per bundle: each row's combination code, and a map from combinations to bins with shape (features, combinations).
Bundles = tuple[Bins, list[np.ndarray]]


def bundle_features(bins: Bins, bin_offsets: np.ndarray) -> Bundles:
    """Greedily assign each feature to the bundle where it adds the fewest combinations, or to a new one if too many."""
    columns, bin_maps = [], []
    for column, offset, num_bins in zip(bins, bin_offsets, np.diff(bin_offsets)):
        candidates = []
        for bundle_idx, (codes, bin_map) in enumerate(zip(columns, bin_maps)):
            if bin_map.shape[1] * num_bins <= len(column):
                pair_codes = codes.astype(np.intp) * num_bins + column
                distinct_codes = np.flatnonzero(np.bincount(pair_codes))
                if (
                    num_added := len(distinct_codes) - max(bin_map.shape[1], num_bins)
                ) * _ROWS_PER_COMBINATION <= len(column):
                    candidates.append(
                        (num_added, bundle_idx, distinct_codes, pair_codes)
                    )
        if candidates:
            _, bundle_idx, distinct_codes, pair_codes = min(
                candidates, key=lambda candidate: candidate[:2]
            )
            columns[bundle_idx] = np.searchsorted(distinct_codes, pair_codes).astype(
                np.min_scalar_type(len(distinct_codes))
            )
            bin_maps[bundle_idx] = np.vstack(
                [
                    bin_maps[bundle_idx][:, distinct_codes // num_bins],
                    offset + distinct_codes % num_bins,
                ]
            )
        else:
            columns.append(column)
            bin_maps.append(np.arange(offset, offset + num_bins)[None])
    return columns, [
        bin_map.astype(np.min_scalar_type(bin_offsets[-1])) for bin_map in bin_maps
    ]


def bundle_offsets(bin_maps: list[np.ndarray]) -> np.ndarray:
    """Return each bundle's start offset in the flattened combination index, followed by the total count."""
    return np.cumsum([0, *[bin_map.shape[1] for bin_map in bin_maps]])


def bundle_leaf_masks(bin_maps: list[np.ndarray], leaf_masks: np.ndarray) -> np.ndarray:
    """Return each combination's mask of reachable leaves: the bitwise AND of its bins' masks."""
    return np.concatenate(
        [
            np.bitwise_and.reduce(leaf_masks.take(bin_map, axis=0))
            for bin_map in bin_maps
        ]
    )


def add_unbundled_histogram(
    total: np.ndarray, bin_maps: list[np.ndarray], histogram: np.ndarray
) -> None:
    """Map a histogram over combinations back to the original feature bins and add it to `total` in place."""
    for bin_map, bundle_histogram in zip(
        bin_maps, np.split(histogram, bundle_offsets(bin_maps)[1:-1], axis=2)
    ):
        if len(bin_map) == 1:
            total[..., bin_map[0, 0] : int(bin_map[0, -1]) + 1] += bundle_histogram
            continue
        for feature_bins in bin_map:
            flat_indices = (
                np.arange(0, total.size, total.shape[2])[:, None] + feature_bins
            )
            np.add.at(total.reshape(-1), flat_indices.ravel(), bundle_histogram.ravel())
