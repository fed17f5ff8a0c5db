"""Find the positions of hashed values that occur in more than one context across a corpus.

There is one occurrence every few words, so shuffling a row per occurrence would cost far more than the text.
Occurrences are instead packed into binary buffers, one per shard of values. To avoid skew, a value that is hot
within a batch sends only two delegate records to its shard. If the batch already contains several contexts for
it, its occurrences are marked as settled; otherwise they are marked as waiting, bundled into arbitrary shards
and resolved by a semi join against the delegates.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.llm import arrays
from priceflow.llm.corpus import save_step

_MAX_BATCH_RECORDS = 500_000
_HOT_VALUE_THRESHOLD = 32
_RECORDS_PER_BUNDLE = 1024

_ORDINARY, _DELEGATE, _WAITING, _SETTLED = range(4)
_RECORD_DTYPE = np.dtype(
    [(name, "<i8") for name in ("value", "context", "id", "tag")]
    + [("place", "<i4"), ("role", "i1")]
)
_SHARD_RESULT_SCHEMA = (
    "role byte, value long, texts array<struct<id long, tag long, places array<int>>>"
)


class Occurrences(NamedTuple):
    """Parallel arrays for a block of texts: text index, position in the text, and 64-bit value and context hashes."""

    text: np.ndarray
    place: np.ndarray
    value: np.ndarray
    context: np.ndarray


OccurrenceFinder = Callable[[pa.RecordBatch], Occurrences]


def find_multi_context_positions(
    texts_df: DataFrame, find: OccurrenceFinder, shards: int
) -> DataFrame:
    """Return, per row `key`, the positions (`places`) of values that `find` reports in multiple contexts.

    Rows with no such value are omitted. `texts_df` must contain the row key fields `id` and `tag`, the `text`
    column, and any other columns that `find` reads.
    """
    packed_df = texts_df.mapInArrow(
        partial(_pack_occurrences, find, shards), "shard long, records binary"
    )
    evaluated_df = save_step(
        packed_df.groupBy("shard").applyInArrow(_evaluate_shard, _SHARD_RESULT_SCHEMA),
        "judged-places",
    )
    delegates_df, waiting_df = (
        evaluated_df.filter(F.col("role") == role) for role in (_DELEGATE, _WAITING)
    )
    confirmed_df = waiting_df.join(delegates_df.select("value"), "value", "left_semi")
    matches_df = (
        evaluated_df.filter(F.col("role").isin(_ORDINARY, _SETTLED))
        .unionByName(confirmed_df)
        .select(F.inline("texts"))
    )
    # Duplicate rows share a key, so deduplicate their positions during the aggregation rather than afterwards.
    positions_df = matches_df.groupBy("id", "tag").agg(
        F.array_distinct(F.flatten(F.collect_set("places"))).alias("places")
    )
    return save_step(
        positions_df.select(F.struct("id", "tag").alias("key"), "places"),
        "varying-places",
    )


def _pack_occurrences(
    find: OccurrenceFinder, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[np.ndarray] = []
    salts = count(TaskContext.get().partitionId())
    for batch in batches:
        for row_slice in arrays.blocks(arrays.to_text_buffer(batch["text"]).bounds):
            if len(records := _build_records(batch[row_slice], find(batch[row_slice]))):
                buffer.append(records)
            if sum(map(len, buffer)) >= _MAX_BATCH_RECORDS:
                yield _partition_records(np.concatenate(buffer), shards, next(salts))
                buffer = []
    if buffer:
        yield _partition_records(np.concatenate(buffer), shards, next(salts))


def _build_records(block: pa.RecordBatch, occurrences: Occurrences) -> np.ndarray:
    records = np.zeros(len(occurrences.text), _RECORD_DTYPE)
    records["value"], records["context"] = occurrences.value.view(
        np.int64
    ), occurrences.context.view(np.int64)
    records["id"], records["tag"] = (
        block[name].to_numpy()[occurrences.text] for name in ("id", "tag")
    )
    records["place"] = occurrences.place
    return records


def _group_by_value(
    records: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the indices that sort records by value, the group offsets, and each group's min and max context."""
    order = np.argsort(records["value"])
    offsets = arrays.run_offsets(records["value"][order])
    contexts = records["context"][order]
    return (
        order,
        offsets,
        [ufunc.reduceat(contexts, offsets[:-1]) for ufunc in (np.minimum, np.maximum)],
    )


def _partition_records(records: np.ndarray, shards: int, salt: int) -> pa.RecordBatch:
    order, runs, context_bounds = _group_by_value(records)
    is_hot = np.diff(runs) > _HOT_VALUE_THRESHOLD
    delegates = np.tile(records.take(order[runs[:-1][is_hot]]), 2)
    delegates["context"], delegates["role"] = (
        np.concatenate([context[is_hot] for context in context_bounds]),
        _DELEGATE,
    )
    role = is_hot * np.where(context_bounds[0] == context_bounds[1], _WAITING, _SETTLED)
    records["role"][order] = np.repeat(role, np.diff(runs))

    # Hot-value records can go to any shard, so spread them in salted bundles: waiting by value, settled by text.
    rank = np.arange(len(records))
    rank_by_value = np.empty_like(rank)
    rank_by_value[order] = rank
    bundle_id = (
        np.where(records["role"] == _WAITING, rank_by_value, rank)
        // _RECORDS_PER_BUNDLE
    )
    partition_key = np.where(
        records["role"] == _ORDINARY, records["value"], bundle_id + (salt << 32)
    )
    records = np.concatenate([records, delegates])
    shard = (
        arrays.mix(np.append(partition_key, delegates["value"])).view(np.int64) % shards
    )
    # A stable sort keeps each text's records contiguous, so their keys compress well.
    order = np.argsort(shard, kind="stable")
    shard_offsets = arrays.run_offsets(shard[order])
    runs = arrays.TextBuffer(
        records.take(order).view(np.uint8), shard_offsets * _RECORD_DTYPE.itemsize
    )
    return pa.record_batch(
        {"shard": shard[order[shard_offsets[:-1]]], "records": runs.to_arrow()}
    )


def _evaluate_shard(shard: pa.Table) -> pa.Table:
    """Keep records whose value has multiple contexts in the shard, and pass through waiting and settled records."""
    records = arrays.to_text_buffer(shard["records"].combine_chunks()).data.view(
        _RECORD_DTYPE
    )
    keep_mask = (records["role"] == _WAITING) | (records["role"] == _SETTLED)
    order, offsets, (min_context, max_context) = _group_by_value(records)
    keep_mask[order[np.repeat(min_context != max_context, np.diff(offsets))]] = True
    return _bundle_records(records.compress(keep_mask))


def _bundle_records(records: np.ndarray) -> pa.Table:
    """Pack records into bounded-size rows with positions grouped by text, zeroing values not needed as join keys."""
    value = records["value"] * (
        (records["role"] == _WAITING) | (records["role"] == _DELEGATE)
    )
    order = np.lexsort(
        [records["place"], records["tag"], records["id"], value, records["role"]]
    )
    columns = [
        value[order],
        *(records[name][order] for name in ("role", "id", "tag", "place")),
    ]
    distinct_mask = arrays.run_start_mask(*columns)
    value, role, ids, tags, positions = (column[distinct_mask] for column in columns)
    bundle_keys = (role, value, np.arange(len(role)) // _RECORDS_PER_BUNDLE)
    bundle_offsets = arrays.run_offsets(*bundle_keys)
    text_offsets = arrays.run_offsets(*bundle_keys, ids, tags)
    by_text = arrays.to_struct_array(
        id=ids[text_offsets[:-1]],
        tag=tags[text_offsets[:-1]],
        places=arrays.to_list_array(text_offsets, positions),
    )
    bundles = arrays.to_list_array(
        np.searchsorted(text_offsets, bundle_offsets), by_text
    )
    return pa.table(
        {
            "role": role[bundle_offsets[:-1]],
            "value": value[bundle_offsets[:-1]],
            "texts": bundles,
        }
    )
