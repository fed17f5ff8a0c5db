"""Exact deduplication by a tree merge of sorted digest runs.

Each partition sorts its text digests into a run. Each round merges groups of `fan_in` runs (the `team` column)
as in a binomial tree, keeping one record per distinct text. A merge group is range-partitioned by digest, with
one range per input partition it covers and one task per range, so no task holds more than about one partition's
digests, even at the root. A heavily duplicated text costs only one record per run.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.llm import arrays
from priceflow.llm.corpus import join_results, doc_id, text_or_empty

# A key is the text's digest followed by a checksum to guard against collisions: its length and an independent hash.
_DIGEST_BYTES, _KEY_BYTES = 32, 44
_RECORD_DTYPE = np.dtype(
    [("key", f"S{_KEY_BYTES}"), ("rank", "<i8"), ("has_id", "?"), ("copies", "<i8")]
)
_RUN_PARTITION_SCHEMA = "team long, part long, records binary"
_GROUP_SCHEMA = "key binary, rank long, copies long"
_MAX_RUN_RECORDS = 500_000


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def mark_exact_copies(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    fan_in: int = 16,
    digest: Callable[[Column], Column] = sha256,
    output: str = "copies",
) -> DataFrame:
    """Group identical texts and mark the row to keep: the one with the smallest or largest id.

    The output struct has `keep_id`, `group_size`, `kept` and `digest` (the 32 bytes from `digest`, hex-encoded).
    At every level, two records merge only if their digests, text lengths and secondary hashes all match.

    Null and empty texts form one group. Null ids rank last; `keep_id` is null only if every id in the group
    is null. Rows with the same id and text as the retained row are all counted and all marked `kept`.
    Texts are only hashed, so a very long text takes no more space in the merge than a short one.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    # The merge retains the smallest rank. Bitwise NOT reverses the order and cannot overflow.
    apply_ordering = F.bitwise_not if keep == "largest" else lambda column: column
    text = text_or_empty()
    checksum = F.concat(
        F.lpad(F.hex(F.octet_length(text)), 8, "0"),
        F.lpad(F.hex(F.xxhash64(text)), 16, "0"),
    )
    key = F.concat(digest(text), F.unhex(checksum))
    groups_df = _tree_merge(
        docs.select(key.alias("key"), apply_ordering(doc_id()).alias("rank")), fan_in
    )
    results_df = groups_df.withColumn("digest", F.substring("key", 1, _DIGEST_BYTES))

    def build_output(group: Column) -> Column:
        keep_id = apply_ordering(group["rank"])
        return F.struct(
            keep_id.alias("keep_id"),
            group["copies"].alias("group_size"),
            doc_id().eqNullSafe(keep_id).alias("kept"),
            F.lower(F.hex(group["digest"])).alias("digest"),
        )

    return join_results(docs, key, results_df, output, build_output)


def _tree_merge(keyed_df: DataFrame, fan_in: int) -> DataFrame:
    """Aggregate to one row per key, with its minimum rank and row count."""
    n_runs = max(keyed_df.rdd.getNumPartitions(), 1)
    parts = min(fan_in, n_runs)
    runs_df = keyed_df.mapInArrow(
        partial(_build_initial_runs, fan_in, parts), _RUN_PARTITION_SCHEMA
    )
    while parts < n_runs:
        parts = min(parts * fan_in, n_runs)
        runs_df = runs_df.groupBy("team", "part").applyInArrow(
            _make_merge_round(fan_in, parts), _RUN_PARTITION_SCHEMA
        )
    return runs_df.groupBy("part").applyInArrow(_merge_to_rows, _GROUP_SCHEMA)


def _build_initial_runs(
    fan_in: int, parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    merge_group = TaskContext.get().partitionId() // fan_in
    buffer: list[np.ndarray] = []
    for batch in batches:
        records = np.empty(batch.num_rows, _RECORD_DTYPE)
        records["key"] = arrays.to_text_buffer(batch["key"]).data.view(
            _RECORD_DTYPE["key"]
        )
        records["rank"] = batch["rank"].fill_null(np.iinfo(np.int64).max)
        records["has_id"] = batch["rank"].is_valid()
        records["copies"] = 1
        buffer.append(records)
        if sum(map(len, buffer)) >= _MAX_RUN_RECORDS:
            yield _partition_run(
                _merge_sorted_runs(np.concatenate(buffer)), merge_group, parts
            )
            buffer = []
    if buffer:
        yield _partition_run(
            _merge_sorted_runs(np.concatenate(buffer)), merge_group, parts
        )


def _make_merge_round(fan_in: int, parts: int) -> Callable[[pa.Table], pa.Table]:
    def merge_round(pieces: pa.Table) -> pa.Table:
        parent_group = pieces["team"][0].as_py() // fan_in
        return pa.Table.from_batches(
            [
                _partition_run(
                    _merge_sorted_runs(_deserialize_records(pieces)),
                    parent_group,
                    parts,
                )
            ]
        )

    return merge_round


def _merge_to_rows(pieces: pa.Table) -> pa.Table:
    run = _merge_sorted_runs(_deserialize_records(pieces))
    keys = arrays.TextBuffer(
        np.ascontiguousarray(run["key"]).view(np.uint8),
        np.arange(len(run) + 1) * _KEY_BYTES,
    )
    ranks = pa.array(run["rank"].copy(), mask=~run["has_id"])
    return pa.table(
        {"key": keys.to_arrow(), "rank": ranks, "copies": run["copies"].copy()}
    )


def _deserialize_records(pieces: pa.Table) -> np.ndarray:
    return arrays.to_text_buffer(pieces["records"].combine_chunks()).data.view(
        _RECORD_DTYPE
    )


def _merge_sorted_runs(runs: np.ndarray) -> np.ndarray:
    """Merge concatenated runs into a single sorted run with one record per key."""
    # NumPy's stable sort of byte strings is Timsort, which finds the sorted runs and merges them.
    merged = runs[np.argsort(runs["key"], kind="stable")]
    group_starts = np.flatnonzero(arrays.run_start_mask(merged["key"]))
    run = merged[group_starts]
    for name, ufunc in (
        ("rank", np.minimum),
        ("has_id", np.logical_or),
        ("copies", np.add),
    ):
        run[name] = ufunc.reduceat(merged[name], group_starts)
    return run


def _partition_run(run: np.ndarray, merge_group: int, parts: int) -> pa.RecordBatch:
    """Partition a sorted run into `parts` equal-width digest ranges, tagged with the target merge group."""
    digest_prefix = run["key"].astype("S4").view(">u4").astype(np.int64)
    partition_ids = digest_prefix * parts >> 32
    offsets = arrays.run_offsets(partition_ids)
    records = arrays.TextBuffer(
        run.view(np.uint8), offsets * _RECORD_DTYPE.itemsize
    ).to_arrow()
    return pa.record_batch(
        {
            "team": np.full(len(records), merge_group),
            "part": partition_ids[offsets[:-1]],
            "records": records,
        }
    )
