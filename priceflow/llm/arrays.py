"""NumPy utilities for Arrow text columns: byte buffers, word spans and rolling hashes, without per-word objects."""

import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays are many times larger than the input text; this block size keeps them in the CPU cache.
BLOCK_BYTES = 256 * 2**10

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


class TextBuffer(NamedTuple):
    """Concatenated text bytes with offsets: text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(np.ascontiguousarray(self.data)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)


class WordSpans(NamedTuple):
    """Byte ranges of all words; the words of text `i` have indices `bounds[i]` to `bounds[i + 1] - 1`."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


def to_text_buffer(column: pa.Array) -> TextBuffer:
    """Return a zero-copy view of the bytes of a string or binary column. The column must not contain nulls."""
    if not len(column):
        return TextBuffer(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    dtype = (
        np.int64 if column.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    bounds = np.frombuffer(offsets, dtype, column.offset + len(column) + 1)[
        column.offset :
    ].astype(np.int64)
    return TextBuffer(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of whole segments with total length at most `size`; a longer segment gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Build an Arrow UDF that applies `func` to each block of texts and the matching rows of any other columns."""

    def apply_in_blocks(*columns: pa.Array) -> pa.Array:
        row_slices = blocks(to_text_buffer(columns[0]).bounds)
        return pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in row_slices]
        )

    return F.arrow_udf(apply_in_blocks, return_type)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def list_offsets(column: pa.ListArray) -> np.ndarray:
    """Return the offsets of the lists in `column.flatten()`, treating null lists as empty."""
    return lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment; an empty segment sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of every window of `width` elements that fits within a single segment."""
    return ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def merge_spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them sorted by start."""
    order = np.argsort(start, kind="stable")
    start = start[order]
    max_end = np.maximum.accumulate(end[order])
    is_new_span = np.ones(len(start), bool)
    is_new_span[1:] = start[1:] > max_end[:-1]
    return start[is_new_span], max_end[np.roll(is_new_span, -1)]


def span_coverage_mask(size: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` that is True at positions covered by any of the half-open spans."""
    edges = np.concatenate(
        [[0], np.column_stack(merge_spans(start, end)).ravel(), [size]]
    )
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def merge_span_lists(
    spans: pa.ListArray, offsets: np.ndarray
) -> tuple[pa.ListArray, np.ndarray]:
    """Merge each segment's `(start, end)` spans; return the merged spans and a coverage mask over all elements."""
    segment, flat = owners(list_offsets(spans)), spans.flatten()
    # Pad each segment by one position so that spans from adjacent segments are not merged.
    padded = offsets + np.arange(len(offsets))
    start, end = merge_spans(
        *(flat.field(name).to_numpy() + padded[segment] for name in ("start", "end"))
    )
    span_offsets = np.searchsorted(start, padded)
    segment = owners(span_offsets)
    merged = to_list_array(
        span_offsets,
        to_struct_array(start=start - padded[segment], end=end - padded[segment]),
    )
    return merged, span_coverage_mask(offsets[-1], start - segment, end - segment)


def sum_span_lengths(spans: pa.ListArray) -> np.ndarray:
    flat = spans.flatten()
    return segment_sums(
        flat.field("end").to_numpy() - flat.field("start").to_numpy(),
        list_offsets(spans),
    )


def split_words(texts: TextBuffer) -> WordSpans:
    """Split texts into words on ASCII whitespace (space, and tab through carriage return)."""
    data, offsets = texts
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 32) & (data - np.uint8(9) > 4)
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    start = np.flatnonzero(in_word[1:] & ~continues_word)
    return WordSpans(
        start,
        np.flatnonzero(in_word[:-1] & ~continues_word),
        np.searchsorted(start, offsets),
    )


def extract_space_terminated_words(
    data: np.ndarray, start: np.ndarray, end: np.ndarray
) -> TextBuffer:
    """Return each given word as a separate text with one trailing space."""
    offsets = lengths_to_offsets(end - start + 1)
    word_bytes = data.take(ranges(start, end - start + 1), mode="clip")
    word_bytes[offsets[1:] - 1] = 32
    return TextBuffer(word_bytes, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def load_uint64_le(
    data: np.ndarray, at: np.ndarray, count: np.ndarray | int
) -> np.ndarray:
    """Read `count` bytes (at most eight) from each offset in `at` as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    masks = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[at] & masks[count]


def generate_hash_key() -> int:
    """Generate a random `hash_ranges` key to guard against crafted collisions. Call once per job, on the driver."""
    return int.from_bytes(os.urandom(8))


def hash_ranges(
    data: np.ndarray, start: np.ndarray, end: np.ndarray, key: int = 0
) -> np.ndarray:
    """Hash each byte range to 64 bits, in 8-byte chunks. Anyone who knows the key can craft collisions."""
    size, salt = end - start, np.uint64(key)
    hashes = mix(
        load_uint64_le(data, start, np.minimum(size, 8))
        + size.astype(np.uint64) * np.uint64(_HASH_BASE ^ key | 1)
    )
    long_idx = np.flatnonzero(size > 8)
    if len(long_idx):
        n_tail_chunks = (size[long_idx] - 1) // 8
        chunk_idx = ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
        range_idx = np.repeat(long_idx, n_tail_chunks)
        pos = start[range_idx] + 8 * chunk_idx
        chunk_hashes = mix(
            load_uint64_le(data, pos, np.minimum(end[range_idx] - pos, 8))
            + mix(mix(chunk_idx) ^ salt)
        )
        hashes[long_idx] = mix(
            hashes[long_idx]
            + np.add.reduceat(chunk_hashes, lengths_to_offsets(n_tail_chunks)[:-1])
        )
    return hashes


def factorize_ranges(
    data: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Assign integer codes to sorted, disjoint byte ranges; codes are equal if and only if the bytes are equal."""
    # Even elements of this view are the ranges; odd elements are the gaps between them.
    segments = TextBuffer(
        data, np.append(np.column_stack([start, end]), len(data))
    ).to_arrow()
    return (
        segments.take(2 * np.arange(len(start))).dictionary_encode().indices.to_numpy()
    )


def digest_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Return a 128-bit digest of each array range, wide enough to serve as a corpus-wide fingerprint."""
    view = memoryview(data)
    return pa.array(
        [
            xxhash.xxh3_128_digest(view[a:b])
            for a, b in zip(start.tolist(), end.tolist())
        ],
        pa.binary(),
    )


class RollingHash:
    """Polynomial rolling hash over any slice of a sequence, backed by prefix sums. Values must be well mixed."""

    def __init__(self, values: np.ndarray):
        self._unscale = np.full(
            len(values) + 1, _HASH_BASE_INVERSE, np.uint64
        ).cumprod()
        self._prefix = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.full(len(values), _HASH_BASE, np.uint64).cumprod(),
            out=self._prefix[1:],
        )

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._prefix[end] - self._prefix[start]) * self._unscale[start]

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every full sliding window of `width` values."""
        return (self._prefix[width:] - self._prefix[:-width]) * self._unscale[:-width]


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window of `width` hashes, return the index of the leftmost hash with the smallest upper 32 bits.

    The selection depends only on the window's contents, so identical windows select the same relative position.
    """
    low_mask = np.uint64(2**32 - 1)
    minima = hashes & ~low_mask | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & low_mask).view(np.int64)
