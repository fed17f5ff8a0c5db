"""Data skew handling: estimate partition counts and detect hot keys that are too large for a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.runtime import estimate_input_bytes

# Row counts above which splitting a key saves more time than the extra shuffles cost.
HOT_KEY_ROWS = 100_000
MAX_COLOCATED_ROWS = 500_000
# Number of narrow rows a task can sort or group in memory. Compressed size is a poor proxy for this.
ROWS_PER_TASK = 500_000

# Expected number of sampled rows for a key whose row count is exactly at the limit.
_SAMPLE_ROWS_AT_LIMIT = 100
# Assumed row size. Sampling is skipped if the whole input would fit within one key's row limit.
_BYTES_PER_ROW = 12


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], limit: int = HOT_KEY_ROWS
) -> DataFrame | None:
    """Return the keys estimated to exceed `limit` rows, or None. This affects only the plan, never the results."""
    if estimate_input_bytes(rows) <= limit * _BYTES_PER_ROW:
        return None
    key_counts, fraction = _sample_key_counts(rows, keys, limit)
    hot_keys = key_counts.filter(F.col("count") > limit * fraction).select(*keys)
    return None if hot_keys.isEmpty() else hot_keys


def estimate_num_partitions(
    rows: DataFrame, keys: Sequence[str], limit: int = MAX_COLOCATED_ROWS
) -> int | None:
    """Estimate the partition count for at most about `ROWS_PER_TASK` rows each, or return None if a key is hot."""
    if estimate_input_bytes(rows) <= limit * _BYTES_PER_ROW:
        return 1
    key_counts, fraction = _sample_key_counts(rows, keys, limit)
    sample_size, max_key_count = key_counts.agg(F.sum("count"), F.max("count")).first()
    if not sample_size:
        return 1
    return (
        None
        if max_key_count > limit * fraction
        else math.ceil(sample_size / fraction / ROWS_PER_TASK)
    )


def _sample_key_counts(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, float]:
    fraction = min(1.0, _SAMPLE_ROWS_AT_LIMIT / max(limit, 1))
    return rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count(), fraction


def colocate(
    rows: DataFrame, keys: Sequence[str], limit: int = MAX_COLOCATED_ROWS
) -> DataFrame:
    """Repartition once by a coarse key, so later aggregations and windows within that key need no shuffle.

    When nearly every row is its own group, partial aggregation saves nothing and doubles the
    runtime. If a key is hot, the input is returned unchanged: each later step then partially
    aggregates and shuffles by its own finer key, which splits the hot key.

    Spark sizes partitions by compressed bytes, which can put millions of these rows in one task. Large tables are
    therefore sized by row count, rounded up to a multiple of the core count, to keep per-task memory bounded.
    """
    num_partitions = estimate_num_partitions(rows, keys, limit)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if num_partitions is None:
        return rows
    return (
        rows.repartition(*keys)
        if num_partitions <= num_cores
        else rows.repartition(math.ceil(num_partitions / num_cores) * num_cores, *keys)
    )


def range_partition(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by keys with few rows each. As in `colocate`, large tables are sized by row count."""
    num_partitions = estimate_num_partitions(rows, keys) or 1
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if num_partitions <= num_cores:
        return rows.repartitionByRange(*keys)
    return rows.repartitionByRange(
        math.ceil(num_partitions / num_cores) * num_cores, *keys
    )


def skew_join_aggregate(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate over the same keys so that AQE's skew join optimization can apply.

    Spark only splits a skewed join if both sides come directly from a shuffle, but an aggregate is already
    partitioned by its keys. Passing a join key through `explode` forces the aggregate to be shuffled again.
    """
    return rows.join(
        aggregated.withColumn(keys[0], F.explode(F.array(keys[0]))), list(keys), how
    )
