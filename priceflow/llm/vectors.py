"""Helpers for embedding columns: validation, integer quantization and conversion to matrices."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.functions.columns import ColumnOrName, evaluate_once, to_column
from priceflow.llm import arrays
from priceflow.runtime import estimate_input_bytes

# Sized so that a block's working arrays fit in the CPU cache.
BLOCK_ENTRIES = 2**17
_BYTES_PER_TASK = 64 * 2**20


def quantize(vector: ColumnOrName, scale: int, offset: int = 0) -> Column:
    """Map each entry, cast to double, to `floor(scale * entry) + offset`; null unless `abs(scale * entry) < 2**62`."""

    def quantize_entry(entry: Column) -> Column:
        scaled = entry.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled) + offset)

    return F.transform(vector, quantize_entry)


def valid_vector_or_null(
    vector: ColumnOrName, dimensions: int | None, limit: float
) -> Column:
    """Return the vector if it has `dimensions` entries (at least one if None), all in (-limit, limit); else null."""

    def validate(entries: Column) -> Column:
        size = F.array_size(entries)
        is_in_range = F.forall(
            entries, lambda entry: (entry > -limit) & (entry < limit)
        )
        return F.when(
            (size > 0 if dimensions is None else size == dimensions) & is_in_range,
            entries,
        )

    return evaluate_once(to_column(vector), validate)


def coalesce_small_partitions(df: DataFrame) -> DataFrame:
    """Coalesce small partitions, without a shuffle, so that task overhead does not dominate each pass."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(
        max(parallelism, min(estimate_input_bytes(df) // _BYTES_PER_TASK, 2**30))
    )


def as_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Return a matrix with one row per non-null vector."""
    return vectors.flatten().to_numpy().reshape(-1, dimensions)


def rows_per_block(dimensions: int) -> int:
    return max(BLOCK_ENTRIES // dimensions, 1)


def vector_udf(
    block_fn: Callable[[np.ndarray], pa.Array], dimensions: int, return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `block_fn` to one block of vectors at a time. Null vectors map to null."""

    def apply_in_blocks(vectors: pa.Array) -> pa.Array:
        matrix = as_matrix(vectors, dimensions)
        block_rows = rows_per_block(dimensions)
        results = pa.concat_arrays(
            [
                block_fn(matrix[i : i + block_rows])
                for i in range(0, max(len(matrix), 1), block_rows)
            ]
        )
        is_null = vectors.is_null().to_numpy(zero_copy_only=False)
        return results.take(
            pa.array(arrays.lengths_to_offsets(~is_null)[:-1], mask=is_null)
        )

    return F.arrow_udf(apply_in_blocks, return_type)
