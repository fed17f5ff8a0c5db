"""Remove long repeated byte strings using sharded suffix arrays.

Equal strings must be assigned to the same shard. Each window of `min_length` bytes therefore selects a
content-defined anchor (a minimizer), and adjacent windows with the same anchor form a segment. Segments are
deduplicated, counted and partitioned into shards by anchor, skipping anchors that occur only once in the
corpus. Each shard's suffix array then identifies the windows that occur more than once.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.functions.columns import named_struct
from priceflow.llm import arrays
from priceflow.llm.corpus import join_results, row_key, save_step, text_or_empty
from priceflow.llm.suffix_arrays import permuted_lcp_array, build_suffix_array
from priceflow.operators.skew import skew_join_aggregate

SHARD_BYTES = 256 * 2**10

_SEGMENT_SCHEMA = """
    key struct<id long, tag long>, start long, size int, anchor long, anchor_at int, digest binary,
    copies long, reach long"""
_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start long, end long>>, remaining binary"
_PIECES_PER_SPLIT = 8


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 400,
    max_anchor_segments: int = 2048,
    output: str = "repeats",
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `min_length` bytes that occurs more than once.

    All occurrences are removed, within or across documents, even if they overlap. Matches never cross document
    boundaries. The output struct contains `n_bytes`, `n_removed`, the maximal removed `spans` (end exclusive)
    and the `remaining` bytes, which are binary because a span may split a character. An anchor with more than
    `max_anchor_segments` distinct segments is split across shards without affecting the result.

    Nothing is removed from null, empty or short texts. Ids do not affect matching and may be null or duplicated.
    A duplicate row is another occurrence of its text. Texts are read whole, so memory usage grows with the longest.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    texts = docs.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("bytes")
    )
    segments = save_step(
        texts.mapInArrow(partial(_extract_segments, min_length), _SEGMENT_SCHEMA),
        "segments",
    )
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 1")
    )
    candidates = save_step(
        skew_join_aggregate(segments, repeated_anchors, ["anchor"], "left_semi"),
        "shared-segments",
    )

    windows_per_piece = _PIECES_PER_SPLIT ** int(
        math.log(min_length / 2, _PIECES_PER_SPLIT)
    )
    repeated_ranges = _find_repeated_ranges(
        _deduplicate_segments(texts, candidates),
        min_length,
        max_anchor_segments,
        windows_per_piece,
    )
    span = named_struct(
        start=F.col("start") + F.col("first"),
        end=F.col("start") + F.col("reach") + F.col("last"),
    )
    matches = skew_join_aggregate(candidates, repeated_ranges, ["digest"])
    spans = save_step(
        matches.groupBy("key").agg(F.collect_set(span).alias("spans")), "spans"
    )
    remove_udf = arrays.text_udf(_remove_spans, _RESULT_SCHEMA)
    return join_results(
        docs,
        row_key(),
        spans,
        output,
        lambda result: remove_udf(text_or_empty(), result["spans"]),
    )


def _extract_segments(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the segments of all texts, processing fixed-size byte blocks regardless of text length.

    Periodic text produces runs of identical segments. Each run is collapsed into one row, with the
    distance from its first segment to its last stored in `reach`.
    """
    anchor_bytes = max(min_length // 6, 1)
    byte_hashes = arrays.mix(np.arange(1, 257))
    for batch in batches:
        batch_data, bounds = arrays.to_text_buffer(batch["bytes"])
        for offset in range(0, len(batch_data) - min_length + 1, arrays.BLOCK_BYTES):
            data = batch_data[offset : offset + arrays.BLOCK_BYTES + min_length - 1]
            windows = arrays.window_starts(
                np.unique((bounds - offset).clip(0, len(data))), min_length
            )
            hashes = arrays.RollingHash(byte_hashes.take(data)).windows(anchor_bytes)
            anchors = arrays.minimizers(hashes, min_length - anchor_bytes + 1)[windows]
            segment_bounds = arrays.run_offsets(anchors)
            start = windows[segment_bounds[:-1]]
            end = windows[segment_bounds[1:] - 1] + min_length
            anchor_pos = anchors[segment_bounds[:-1]]
            digest = arrays.digest_ranges(data, start, end)
            doc_idx = np.searchsorted(bounds, offset + start, "right") - 1

            run_bounds = arrays.run_offsets(
                doc_idx, arrays.to_text_buffer(digest).data.view("S16")
            )
            run_starts = run_bounds[:-1]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(doc_idx[run_starts]),
                    "start": (offset + start - bounds[doc_idx])[run_starts],
                    "size": (end - start)[run_starts].astype(np.int32),
                    "anchor": hashes[anchor_pos[run_starts]].view(np.int64),
                    "anchor_at": (anchor_pos - start)[run_starts].astype(np.int32),
                    "digest": digest.take(run_starts),
                    "copies": np.diff(run_bounds),
                    "reach": start[run_bounds[1:] - 1] - start[run_starts],
                }
            )


def _deduplicate_segments(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each distinct segment with its occurrence count and its bytes, read from one occurrence."""
    location = F.first(F.struct("key", "start", "size", "anchor", "anchor_at"))
    distinct_segments = segments.groupBy("digest").agg(
        F.sum("copies").alias("copies"), location.alias("place")
    )
    segment_struct = F.struct(
        "place.start",
        "place.size",
        "place.anchor",
        "place.anchor_at",
        "digest",
        "copies",
    )
    doc_segments = distinct_segments.groupBy("place.key").agg(
        F.sort_array(F.collect_list(segment_struct)).alias("wanted")
    )
    excerpts = arrays.text_udf(_extract_excerpts, "array<binary>")("bytes", "wanted")
    doc_excerpts = texts.join(doc_segments, "key").select(
        "wanted", excerpts.alias("bytes")
    )
    exploded = doc_excerpts.select(F.inline(F.arrays_zip("wanted", "bytes")))
    return exploded.select(
        "wanted.digest", "wanted.anchor", "wanted.anchor_at", "wanted.copies", "bytes"
    )


def _extract_excerpts(column: pa.Array, wanted: pa.ListArray) -> pa.Array:
    data, bounds = arrays.to_text_buffer(column)
    offsets = arrays.list_offsets(wanted)
    segments = wanted.flatten()
    start = segments.field("start").to_numpy() + bounds[arrays.owners(offsets)]
    size = segments.field("size").to_numpy()
    content = data.tobytes()
    excerpts = [
        content[pos : pos + length]
        for pos, length in zip(start.tolist(), size.tolist())
    ]
    return arrays.to_list_array(offsets, pa.array(excerpts, pa.binary()))


def _find_repeated_ranges(
    segments: DataFrame,
    min_length: int,
    max_anchor_segments: int,
    windows_per_piece: int,
) -> DataFrame:
    """Return the byte range [`first`, `last`) covered by repeated windows for each distinct segment `digest`.

    All windows in a segment overlap at its anchor, so the repeated ones always form one contiguous range.
    """

    def search_shard(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, min_length)

    segments = save_step(segments, "distinct-segments")
    is_skewed = (F.col("count") > max_anchor_segments) & F.lit(windows_per_piece > 0)
    skewed_anchors = save_step(
        segments.groupBy("anchor").count().filter(is_skewed).select("anchor"),
        "crowded-anchors",
    )
    n_shards = segments.count() * min_length // SHARD_BYTES + 1
    unskewed_segments = segments.join(skewed_anchors, "anchor", "left_anti").withColumn(
        "shard", F.pmod(F.xxhash64("anchor"), n_shards)
    )
    ranges = unskewed_segments.groupBy("shard").applyInArrow(
        search_shard, "digest binary, first long, last long"
    )

    if not skewed_anchors.isEmpty():
        pieces = _split_segments(
            segments.join(skewed_anchors, "anchor", "left_semi"),
            min_length,
            windows_per_piece,
        )
        first_aggs = [
            F.first(name).alias(name) for name in ("anchor", "anchor_at", "bytes")
        ]
        distinct_pieces = pieces.groupBy("digest").agg(
            F.sum("copies").alias("copies"), *first_aggs
        )
        piece_ranges = _find_repeated_ranges(
            distinct_pieces,
            min_length,
            max_anchor_segments,
            windows_per_piece // _PIECES_PER_SPLIT,
        )
        parent_range_cols = [
            "whole",
            F.col("first") + F.col("shift"),
            F.col("last") + F.col("shift"),
        ]
        ranges = ranges.union(
            skew_join_aggregate(pieces, piece_ranges, ["digest"]).select(
                *parent_range_cols
            )
        )
    return ranges.groupBy("digest").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


def _split_segments(segments: DataFrame, min_length: int, n_windows: int) -> DataFrame:
    """Split segments into anchor-aligned pieces of up to `n_windows` windows and assign each a longer anchor.

    The new anchor hashes all bytes common to such a group of windows. Equal windows still share an anchor,
    but texts with only a short line in common no longer do. A single window is its own anchor.
    """
    anchor_pos = F.col("anchor_at")
    last_window = F.octet_length("bytes") - min_length
    steps = F.sequence(
        F.floor((anchor_pos - last_window) / n_windows), F.floor(anchor_pos / n_windows)
    )
    last_start = anchor_pos - F.col("step").cast("int") * n_windows
    first_start = last_start - n_windows + 1
    piece_offset = F.greatest(first_start, F.lit(0))
    piece = _slice_bytes(piece_offset, F.least(last_start, last_window) + min_length)
    return segments.withColumn("step", F.explode(steps)).select(
        F.col("digest").alias("whole"),
        piece_offset.alias("shift"),
        F.unhex(F.sha2(piece, 224)).alias("digest"),
        F.xxhash64("step", _slice_bytes(last_start, first_start + min_length)).alias(
            "anchor"
        ),
        (anchor_pos - piece_offset).alias("anchor_at"),
        "copies",
        piece.alias("bytes"),
    )


def _slice_bytes(start: Column, end: Column) -> Column:
    return F.substring("bytes", start + 1, end - start)


def _search_shard(shard: pa.Table, min_length: int) -> pa.Table:
    """Find the repeated windows among a shard's segments.

    Equal windows have the same anchor offset, so segments can be packed into anchor-aligned symbols of
    up to eight bytes. Each window then consists of whole symbols, which are compared using the suffix
    array, plus leading and trailing bytes that add up to one symbol's width.
    """
    _, anchor_idx = np.unique(shard["anchor"].to_numpy(), return_inverse=True)
    shard = shard.filter(
        np.bincount(anchor_idx, shard["copies"].to_numpy())[anchor_idx] > 1
    )
    data, bounds = arrays.to_text_buffer(shard["bytes"].combine_chunks())
    width = max(size for size in range(1, min(9, min_length)) if min_length % size == 0)
    align_offset = shard["anchor_at"].to_numpy() % width
    n_symbols = (np.diff(bounds) - align_offset) // width
    segment_idx = arrays.owners(arrays.lengths_to_offsets(n_symbols))
    pos = (bounds[:-1] + align_offset)[segment_idx] + width * arrays.ranges(
        np.zeros_like(n_symbols), n_symbols
    )

    _, symbols = np.unique(arrays.load_uint64_le(data, pos, width), return_inverse=True)
    order = build_suffix_array(symbols)
    lcp_interval = np.cumsum(
        permuted_lcp_array(symbols, order)[order] < min_length // width - 1
    )
    pos, segment_idx = pos[order], segment_idx[order]
    copies = shard["copies"].to_numpy()[segment_idx]
    candidates = np.flatnonzero(np.bincount(lcp_interval, copies)[lcp_interval] > 1)
    pos = pos[candidates]
    segment_idx = segment_idx[candidates]
    copies = copies[candidates]
    lcp_interval = lcp_interval[candidates]

    range_start = np.diff(bounds)
    range_end = np.zeros(len(shard), np.int64)
    for n_leading in range(width):
        start = pos - n_leading
        window_idx = np.flatnonzero(
            (start >= bounds[segment_idx])
            & (start + min_length <= bounds[segment_idx + 1])
        )
        trailing_bytes = arrays.load_uint64_le(
            data, pos[window_idx] + min_length - width, width - n_leading
        )
        boundary_bytes = arrays.load_uint64_le(
            data, start[window_idx], n_leading
        ) | trailing_bytes << np.uint64(8 * n_leading)
        content_order = np.lexsort([boundary_bytes, lcp_interval[window_idx]])
        window_idx = window_idx[content_order]
        run_bounds = arrays.run_offsets(
            lcp_interval[window_idx], boundary_bytes[content_order]
        )
        repeated_idx = window_idx[
            np.repeat(
                arrays.segment_sums(copies[window_idx], run_bounds) > 1,
                np.diff(run_bounds),
            )
        ]
        relative_start = start[repeated_idx] - bounds[segment_idx[repeated_idx]]
        np.minimum.at(range_start, segment_idx[repeated_idx], relative_start)
        np.maximum.at(range_end, segment_idx[repeated_idx], relative_start + min_length)
    return pa.table(
        {"digest": shard["digest"], "first": range_start, "last": range_end}
    ).filter(range_end > 0)


def _remove_spans(column: pa.Array, spans: pa.ListArray) -> pa.Array:
    data, bounds = arrays.to_text_buffer(column)
    merged_spans, is_removed = arrays.merge_span_lists(spans, bounds)
    n_bytes = np.diff(bounds)
    n_removed = arrays.sum_span_lengths(merged_spans)
    remaining = arrays.TextBuffer(
        data[~is_removed], arrays.lengths_to_offsets(n_bytes - n_removed)
    )
    return arrays.to_struct_array(
        n_bytes=n_bytes,
        n_removed=n_removed,
        spans=merged_spans,
        remaining=remaining.to_arrow(),
    )
