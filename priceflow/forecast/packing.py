"""Lossless compression of the data sent to and from tasks in a boosting pass.

Every task returns one histogram per model, and transferring them takes longer than summing them. The compressed
formats are plain tuples of arrays, so they can be pickled on executors without this package installed.
"""

from collections.abc import Sequence

import numpy as np

# Maximum fraction of values allowed to overflow a dtype when downcasting.
_OUTLIER_SHARE = 1 / 16

# (downcast values, indices of the values that overflow, their original values).
_DowncastArray = tuple[np.ndarray, np.ndarray, np.ndarray]
# (row counts of all histogram cells, sums of the non-empty cells).
PackedHistogram = tuple[_DowncastArray, _DowncastArray]
# (first row of each run of identical rows, run lengths).
RunLengthEncoded = tuple[np.ndarray, np.ndarray]


def pack_histogram(sums: np.ndarray, counts: np.ndarray) -> PackedHistogram:
    """Compress a histogram by dropping the sums of empty cells and downcasting to dtypes that fit nearly all values."""
    return _downcast(counts, "u1", "u2", "u4"), _downcast(
        sums.take(np.flatnonzero(counts > 0)), "i4"
    )


def sum_packed_histograms(histograms: Sequence[PackedHistogram]) -> np.ndarray:
    """Unpack one or more histograms and return their element-wise total sums and counts."""
    total = np.zeros((2, *histograms[0][0][0].shape), np.int64)
    for packed_counts, packed_sums in histograms:
        counts = _upcast(packed_counts)
        total[0].ravel()[np.flatnonzero(counts > 0)] += _upcast(packed_sums)
        total[1] += counts
    return total


def run_length_encode(matrix: np.ndarray) -> RunLengthEncoded:
    """Run-length encode the rows of a matrix. Adjacent bins have identical leaf masks unless a split separates them."""
    run_starts = np.flatnonzero(
        np.append(True, (matrix[1:] != matrix[:-1]).any(axis=1))
    )
    return matrix[run_starts], np.diff(run_starts, append=len(matrix)).astype(np.int32)


def run_length_decode(runs: RunLengthEncoded) -> np.ndarray:
    return np.repeat(*runs, axis=0)


def _downcast(values: np.ndarray, *dtypes: str) -> _DowncastArray:
    for dtype in (*dtypes, values.dtype):
        downcast_values = values.astype(dtype)
        overflow_indices = np.flatnonzero(downcast_values != values)
        if len(overflow_indices) <= values.size * _OUTLIER_SHARE:
            break
    return (
        downcast_values,
        overflow_indices.astype(np.int32),
        values.take(overflow_indices),
    )


def _upcast(packed: _DowncastArray) -> np.ndarray:
    downcast_values, overflow_indices, overflow_values = packed
    values = downcast_values.astype(np.int64)
    values.put(overflow_indices, overflow_values)
    return values
