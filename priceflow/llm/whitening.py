"""PCA whitening of embeddings using Golub-Kahan-Lanczos bidiagonalisation.

For the centred data matrix X, alternating products `X v` and `X^T u` build orthonormal bases with `X V = U B`, where B
is small and bidiagonal. Its singular values give the standard deviations, and its right singular vectors, multiplied
by V, give the components. No covariance matrix is formed. Both bases are fully reorthogonalised at every step.

V is held on the driver. U has one row per embedding and is never stored: each task recomputes its rows of U from the
recurrence, so a pass depends only on the vectors and can be retried after an executor failure.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.functions.columns import ColumnOrName, to_column, explode_non_null
from priceflow.iteration import add_up, to_block_rdd, cached
from priceflow.llm import arrays, vectors

# Limit on entry magnitude that keeps sums of squares from overflowing.
MAX_ENTRY = 1e100
# Relative to the matrix norm: the rounding error left by cancellation, and the noise floor for singular values.
_ROUNDING_TOLERANCE = 1e-13
_MIN_SPREAD = 1e-10
# Vectors of V multiplied with a block at once. A fixed shape gives identical rounding each time U is recomputed.
_PANEL_SIZE = 8


@dataclass(frozen=True)
class WhiteningModel:
    """Fitted row count, column `sums` and unit-norm `components` (one per row, by descending population variance)."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / (self.total_variance or 1)

    def project(self, matrix: np.ndarray) -> np.ndarray:
        return (
            (matrix - self.sums / max(self.rows, 1))
            @ self.components.T
            / np.sqrt(self.variances)
        )


def fit_whitening(
    rows: DataFrame, n_components: int, vector: ColumnOrName = "embedding"
) -> WhiteningModel:
    """Fit the leading principal components of all valid vectors in double precision, without shuffling the vectors.

    A vector is valid if it is non-null and non-empty, all entries are below `MAX_ENTRY` in magnitude (which excludes
    null and NaN), and it has the most common length among such vectors, with ties going to the longest. Duplicate rows
    are all counted. Zero-variance directions cannot be whitened, so too few or identical vectors yield fewer
    components, and empty input yields none. Each component's largest-magnitude entry is positive. Components with
    equal variance form an arbitrary orthonormal basis of their subspace.
    """
    sizes = rows.select(
        explode_non_null(
            F.array_size(vectors.valid_vector_or_null(vector, None, MAX_ENTRY))
        ).alias("size")
    )
    most_common_size = (
        sizes.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    )
    if most_common_size is None:
        return WhiteningModel(0, np.zeros(1), np.zeros((0, 1)), np.zeros(0), 0.0)

    dimensions, count = most_common_size
    valid_vector = explode_non_null(
        vectors.valid_vector_or_null(vector, dimensions, MAX_ENTRY).cast(
            "array<double>"
        )
    )
    valid_rows = vectors.coalesce_small_partitions(rows.select(valid_vector))
    with cached(
        to_block_rdd(
            valid_rows,
            partial(_pack_blocks, dimensions),
            vectors.rows_per_block(dimensions),
        )
    ) as blocks:
        sums = add_up(blocks.map(lambda block: block.sum(axis=0, dtype=float)), np.add)
        mean = sums / count
        centred = blocks.map(lambda block: block - mean)
        norm = math.sqrt(
            add_up(centred.map(lambda block: np.vdot(block, block)), np.add)
        )
        # Rounding error in the mean can leave a nonzero norm even when all vectors are identical.
        is_constant = norm <= _ROUNDING_TOLERANCE * np.linalg.norm(mean) * math.sqrt(
            count
        )
        singular_values, components = _truncated_svd(
            centred, dimensions, 0 if is_constant else n_components, norm
        )
    signs = np.sign(
        np.take_along_axis(
            components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
        )
    )
    return WhiteningModel(
        count, sums, components * signs, singular_values**2 / count, norm**2 / count
    )


def whiten(
    rows: DataFrame,
    model: WhiteningModel,
    vector: ColumnOrName = "embedding",
    output: str = "whitened",
) -> DataFrame:
    """Add each centred vector's projection onto the components, scaled to unit variance; null for invalid vectors."""
    dimensions = len(model.sums)

    def project(matrix: np.ndarray) -> pa.Array:
        return arrays.matrix_to_list_array(model.project(matrix))

    valid_vector = vectors.valid_vector_or_null(vector, dimensions, MAX_ENTRY).cast(
        "array<double>"
    )
    return rows.withColumn(
        output, vectors.vector_udf(project, dimensions, "array<double>")(valid_vector)
    )


def identity_error(
    rows: DataFrame, n_components: int, whitened: ColumnOrName = "whitened"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity; 0 if no components."""
    entries = to_column(whitened)
    errors = [
        F.abs(F.covar_pop(entries[i], entries[j]) - int(i == j))
        for i in range(n_components)
        for j in range(i + 1)
    ]
    return max(rows.agg(*errors).first()) if errors else 0.0


def _pack_blocks(dimensions: int, part: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the batch as a matrix, downcast to float32 when lossless to halve cache size and reads per pass."""
    matrix = np.asfortranarray(vectors.as_matrix(part[0], dimensions))
    with np.errstate(over="ignore"):
        matrix_f32 = matrix.astype(np.float32)
    yield matrix_f32 if np.array_equal(matrix_f32, matrix) else matrix


def _truncated_svd(
    centred: RDD, dimensions: int, n_components: int, norm: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and right vectors (as rows) of a distributed matrix with Frobenius norm `norm`."""
    if not n_components:
        return np.zeros(0), np.zeros((0, dimensions))
    convergence_step = 0
    for bidiagonal, right in _bidiagonalize(
        centred, dimensions, _ROUNDING_TOLERANCE * norm
    ):
        n_steps = len(bidiagonal)
        u, singular_values, vt = np.linalg.svd(bidiagonal[:, :n_steps])
        residuals = np.abs(bidiagonal[-1, -1] * u[-1, :n_components])
        if n_steps < n_components or residuals.max() > np.finfo(float).eps * norm:
            convergence_step = n_steps + 1
        # Further copies of a repeated singular value emerge only through rounding error, which takes as many extra
        # steps as the first took to converge. After a Lanczos breakdown, they are found by the restarts instead.
        has_restarted = not np.diagonal(bidiagonal, 1).all()
        is_exhausted = n_steps > 1 and not bidiagonal[:, -2].any()
        if is_exhausted or (n_steps >= 2 * convergence_step and not has_restarted):
            break
    rank = min(n_components, np.count_nonzero(singular_values > _MIN_SPREAD * norm))
    return singular_values[:rank], vt[:rank] @ right


def _bidiagonalize(
    centred: RDD, dimensions: int, tolerance: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """After each pass over the data, yield B (with the next step's partial column) and the vectors of V as rows."""
    rng = np.random.default_rng(0)
    right = np.zeros((0, dimensions))
    overlaps = []
    diagonal = []
    superdiagonal = []
    next_v, beta = None, 0.0
    for step in range(dimensions):
        if not beta:
            next_v = _orthogonalize(right, rng.standard_normal(dimensions))
        right = np.vstack([right, next_v / np.linalg.norm(next_v)])

        # In exact arithmetic the new u is orthogonal to all but the previous one. The pass measures the rounding error.
        expected_overlap = np.append(np.zeros(step), beta)[1:]
        totals = add_up(
            centred.mapPartitions(
                partial(
                    _partial_products, right, [*overlaps, expected_overlap], diagonal[:]
                )
            ),
            np.add,
        )
        product = totals[:dimensions]
        overlap_error = totals[dimensions:-1]
        squared_norm = totals[-1]
        alpha = math.sqrt(max(squared_norm - overlap_error @ overlap_error, 0))
        alpha = alpha if alpha > tolerance else 0.0
        next_v = (
            _orthogonalize(right, product / alpha) if alpha else np.zeros(dimensions)
        )
        beta = np.linalg.norm(next_v)
        beta = beta if beta > tolerance else 0.0

        overlaps.append(expected_overlap + overlap_error)
        diagonal.append(alpha)
        superdiagonal.append(beta)
        yield (np.diag([*diagonal, 0]) + np.diag(superdiagonal, 1))[:-1], right


def _partial_products(
    right: np.ndarray,
    overlaps: list[np.ndarray],
    lengths: list[float],
    blocks: Iterable[np.ndarray],
) -> Iterator[np.ndarray]:
    """Yield per-block partial sums of `X^T u`, u's inner products with earlier left vectors, and u's squared norm."""
    scales = [1 / norm if norm else 0.0 for norm in lengths]
    panels = np.pad(right, [(0, -len(right) % _PANEL_SIZE), (0, 0)]).reshape(
        -1, _PANEL_SIZE, right.shape[1]
    )
    for block in blocks:
        left = (panels @ block.T).reshape(-1, len(block))[: len(right)]
        for step, (overlap, scale) in enumerate(zip(overlaps, [*scales, 1.0])):
            left[step] = (left[step] - overlap @ left[:step]) * scale
        yield np.concatenate([left[-1] @ block, left @ left[-1]])


def _orthogonalize(basis: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Apply Gram-Schmidt twice, giving orthogonality up to rounding error even after severe cancellation."""
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector
