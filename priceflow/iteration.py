"""Utilities for iterative training: array blocks, fault-tolerant checkpoints and aggregation across tasks.

Training makes dozens or hundreds of passes over the same arrays and needs no query planning, so these use RDDs.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Self, TypeVar

import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from priceflow.paths import delete_checkpoint
from priceflow.runtime import get_scratch_root

# Maximum number of partial results merged by the driver or by any one task.
_FAN_IN = 16
# The GC tracks more objects than this once a worker has imported the array libraries.
_GC_FREEZE_THRESHOLD = 30_000

Partial = TypeVar("Partial")
Result = TypeVar("Result")


def to_block_rdd(
    df: DataFrame,
    to_blocks: Callable[[pa.RecordBatch], Iterable[object]],
    max_rows: int,
    fill: bool = False,
) -> RDD:
    """Convert a DataFrame to an RDD of blocks by applying `to_blocks` to batches of at most `max_rows` rows.

    With `fill`, small Arrow batches are coalesced to approach that size.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, max_rows)
            for batch in batches
            for start in range(0, len(batch), max_rows)
        )
        chunks = _coalesce_batches(chunks, max_rows) if fill else chunks
        return (
            pa.record_batch({"block": [pickle.dumps(block)]})
            for chunk in chunks
            for block in to_blocks(chunk)
        )

    return df.mapInArrow(serialize_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if sum(map(len, buffer)) + len(batch) > max_rows:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer = []
        buffer.append(batch)
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


@contextmanager
def cached(blocks: RDD) -> Iterator[RDD]:
    """Persist read-only blocks for the duration of a fit. Lost partitions are recomputed from lineage."""
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


class CheckpointManager:
    """Caches successive training states and checkpoints them to shared storage, retaining the latest two."""

    def __init__(self, spark: SparkSession):
        get_scratch_root(spark)
        self._spark = spark
        self._states: list[RDD] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._keep(0)

    def save(self, state: RDD) -> RDD:
        """Mark `state` for checkpointing on its next action. The previous state must already be materialized."""
        self._keep(1)
        # Blocks are already pickled. A serialized storage level would deserialize and copy them again on every pass.
        state.persist(StorageLevel.MEMORY_AND_DISK_DESER).checkpoint()
        self._states.append(state)
        return state

    def _keep(self, count: int) -> None:
        while len(self._states) > count:
            delete_checkpoint(self._spark, self._states.pop(0).unpersist())


def add_up(partials: RDD, add: Callable[[Partial, Partial], Partial]) -> Partial:
    """Merge partial results with `treeReduce`, deriving the depth from the number of partitions."""
    depth = max(1, math.ceil(math.log(max(partials.getNumPartitions(), 1), _FAN_IN)))
    return partials.mapPartitions(_freeze_gc_after_task).treeReduce(add, depth)


def reduce_partials_by_key(
    partials: RDD,
    reducer: Callable[[Iterable[tuple[int, Partial]]], Iterable[tuple[int, Result]]],
    num_partitions: int,
) -> dict[int, Result]:
    """Partition partial results by integer key, apply `reducer` to each partition and collect only its output."""
    partitioned = partials.mapPartitions(_freeze_gc_after_task).partitionBy(
        num_partitions, int
    )
    results = partitioned.mapPartitions(reducer).mapPartitions(_freeze_gc_after_task)
    results_by_key = dict(results.collect())
    # Without this, shuffle files from hundreds of passes stay on disk until the driver runs garbage collection.
    results.cleanShuffleDependencies()
    return results_by_key


def _freeze_gc_after_task(results: Iterable[Partial]) -> Iterator[Partial]:
    """Yield a task's results, then call `gc.freeze` once per worker to exclude imported objects from GC.

    A reused worker runs a full collection after every task. With NumPy, pandas and Arrow loaded, this takes about
    25 ms, longer than the computation in a short pass. Objects created by later tasks are collected as usual.
    """
    yield from results
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD > gc.get_freeze_count():
        gc.collect()
        gc.freeze()


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model with its class definitions, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


class _PickledByValue:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
