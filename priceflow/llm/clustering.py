"""k-means over integer vectors, using lookup tables to compute distances.

Each block of vectors is dictionary-encoded per dimension. Every iteration precomputes the squared difference
between each distinct value and each centroid, so a distance is the sum of one lookup per dimension.
All arithmetic is exact, so the result does not depend on row order or partitioning.
Vectors are never shuffled; the driver receives one sum per cluster.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.functions.columns import ColumnOrName, explode_non_null
from priceflow.iteration import add_up, to_block_rdd, cached
from priceflow.llm import arrays, vectors

# For each dimension of a block: the distinct values, and each vector's index into them.
_EncodedColumns = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class KMeansModel:
    """Fitted `centroids`, one per row, with each cluster's size and inertia (sum of squared distances)."""

    centroids: np.ndarray
    sizes: list[int]
    inertias: list[int]


def fit_kmeans(
    df: DataFrame,
    dimensions: int,
    clusters: int,
    rounds: int,
    seed: int = 0,
    vector: ColumnOrName = "embedding",
) -> KMeansModel:
    """Run Lloyd's algorithm over all valid vectors. `vector` must hold integers, e.g. from `vectors.quantize`.

    The initial centroids are the vectors with the smallest SHA-256 of `<seed>:<vec_id>`, in that order; null ids
    sort last, and ties are broken by vector. With fewer vectors than `clusters`, there is one centroid per vector
    (none for empty input). Each iteration updates every centroid to the floor of its cluster's mean; an empty
    cluster keeps its centroid. Rows are not deduplicated.

    A vector is valid if it has `dimensions` entries, none null, and none so large that a squared distance could
    overflow 64 bits. The limit is 2**27 for 64 dimensions.
    """
    valid_vector = explode_non_null(_valid_vector_or_null(vector, dimensions)).alias(
        "vector"
    )
    sample_hash = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    ).alias("draw")
    initial_rows = (
        df.select(sample_hash, valid_vector)
        .orderBy(F.asc_nulls_last("draw"), "vector")
        .take(clusters)
    )
    centroids = np.array([row.vector for row in initial_rows], np.int64).reshape(
        -1, dimensions
    )
    if not initial_rows:
        return KMeansModel(centroids, [], [])

    def encode_batch(batch: pa.RecordBatch) -> list[_EncodedColumns]:
        return [_dictionary_encode(vectors.as_matrix(batch[0], dimensions))]

    training_df = vectors.coalesce_small_partitions(df.select(valid_vector))
    with cached(
        to_block_rdd(training_df, encode_batch, vectors.rows_per_block(dimensions))
    ) as blocks:
        for _ in range(rounds):
            totals = add_up(
                blocks.map(partial(_compute_cluster_stats, centroids)), np.add
            )
            sizes, sums = totals[:, :1], totals[:, 2:]
            centroids = np.where(
                sizes > 0, sums // np.maximum(sizes, 1), centroids
            ).astype(np.int64)
        totals = add_up(blocks.map(partial(_compute_cluster_stats, centroids)), np.add)
    return KMeansModel(centroids, totals[:, 0].tolist(), totals[:, 1].tolist())


def assign_clusters(
    df: DataFrame,
    model: KMeansModel,
    vector: ColumnOrName = "embedding",
    output: str = "nearest",
) -> DataFrame:
    """Add a struct with each vector's nearest `cluster` and squared `distance`. Ties go to the lowest cluster index.

    The struct is null for invalid vectors, and for every row if the model has no centroids.
    """
    return_type, (n_clusters, dimensions) = (
        "struct<cluster int, distance long>",
        model.centroids.shape,
    )

    def assign(matrix: np.ndarray) -> pa.Array:
        cluster, distance = _find_nearest_centroids(
            model.centroids, _dictionary_encode(matrix)
        )
        return arrays.to_struct_array(
            cluster=cluster.astype(np.int32), distance=distance
        )

    assignment = vectors.vector_udf(assign, dimensions, return_type)(
        _valid_vector_or_null(vector, dimensions)
    )
    return df.withColumn(
        output, assignment if n_clusters else F.lit(None).cast(return_type)
    )


def _valid_vector_or_null(vector: ColumnOrName, dimensions: int) -> Column:
    return vectors.valid_vector_or_null(
        vector, dimensions, 2 ** ((61 - dimensions.bit_length()) // 2)
    ).cast("array<long>")


def _dictionary_encode(matrix: np.ndarray) -> _EncodedColumns:
    encoded = (np.unique_inverse(column) for column in matrix.T)
    return [
        (values, codes.astype(np.min_scalar_type(len(values))))
        for values, codes in encoded
    ]


def _find_nearest_centroids(
    centroids: np.ndarray, block: _EncodedColumns
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.zeros((len(block[0][1]), len(centroids)), np.int64)
    for (values, codes), coordinates in zip(block, centroids.T):
        lookup_table = (values[:, None] - coordinates) ** 2
        distances += lookup_table.take(codes, axis=0)
    return distances.argmin(axis=1), distances.min(axis=1)


def _compute_cluster_stats(centroids: np.ndarray, block: _EncodedColumns) -> np.ndarray:
    """Compute each cluster's size, inertia and vector sum, returned as Python integers to avoid overflow."""
    cluster, distance = _find_nearest_centroids(centroids, block)
    sums = np.zeros_like(centroids)
    inertias = np.zeros(len(centroids), object)
    for (values, codes), dimension_sums in zip(block, sums.T):
        np.add.at(dimension_sums, cluster, values.take(codes))
    np.add.at(inertias, cluster, distance.astype(object))
    return np.column_stack(
        [np.bincount(cluster, minlength=len(centroids)), inertias, sums]
    )
