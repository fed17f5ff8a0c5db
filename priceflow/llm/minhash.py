"""Word shingling, MinHash signatures and odd sketches (Mitzenmacher, Pagh and Pham, 2014)."""

import hashlib
import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from priceflow.llm import arrays

NUM_PERMUTATIONS = 512
SKETCH_BITS = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH parameters for near-duplicate detection.

    Two texts are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of
    at least `min_percent` percent. Texts are split on ASCII whitespace, and only A to Z are lowercased.
    A text with fewer than `shingle_words` words produces a single shingle containing all of them.

    `miss_rate` bounds the false negative rate of LSH banding and, separately, of the sketch filter for a pair
    exactly at the threshold; the rate drops quickly above it. `hash_key` fixes the key used to hash words.
    By default each run generates a new key, which prevents crafted hash collisions.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_rows: int = 5
    miss_rate: float = 1e-6
    hash_key: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "a shingle needs a word, and min_percent must be from 1 to 100"
            )
        if self.bands * self.band_rows > NUM_PERMUTATIONS:
            raise ValueError(
                f"{self.bands} bands of {self.band_rows} rows exceed {NUM_PERMUTATIONS} samples; take fewer rows"
            )

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.min_percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    @property
    def max_sketch_distance(self) -> int:
        """Upper bound, at `miss_rate`, on the Hamming distance between sketches of two texts at the threshold."""
        threshold = self.min_percent / 100
        flips = 2 * NUM_PERMUTATIONS * (1 - threshold)
        flip_variance = 4 * NUM_PERMUTATIONS * threshold * (1 - threshold)
        # Probability that one more flip sets a bit, minus the probability that it clears one.
        slope = math.exp(-2 * flips / SKETCH_BITS)
        variance = SKETCH_BITS / 4 * (1 - slope**2) + (flip_variance - flips) * slope**2
        return math.ceil(
            SKETCH_BITS / 2 * (1 - slope)
            - NormalDist().inv_cdf(self.miss_rate) * math.sqrt(variance)
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def holds(self, left: set, right: set) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.min_percent * (
            len(left) + len(right) - overlap
        )


def signature(text: Column, similarity: SimilarityConfig) -> Column:
    """Return a struct of `n_shingles`, the lowercased text's `digest`, the LSH `bands` keys and the odd `sketch`."""
    schema = "n_shingles long, digest binary, bands array<long>, sketch array<long>"
    return arrays.text_udf(partial(_compute_signatures, similarity), schema)(text)


def shingle_hashes(text: Column, similarity: SimilarityConfig) -> Column:
    def hash_batch(column: pa.Array) -> pa.Array:
        hashes, offsets = _shingle_sets(similarity, _lowercase_ascii(column))
        return arrays.to_list_array(offsets, hashes.view(np.int64))

    return arrays.text_udf(hash_batch, "array<long>")(text)


def sketch_distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two sketches. Shared MinHash values cancel out in the XOR."""
    return sum(
        F.bit_count(left[i].bitwiseXOR(right[i])) for i in range(SKETCH_BITS // 64)
    )


def estimated_similarity(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity from two sketches. The error is about 0.02 at 0.8 and smaller above that."""
    estimate = 1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * F.log(
        1 - 2 * sketch_distance(left, right) / SKETCH_BITS
    )
    return F.greatest(estimate, F.lit(0.0))


def is_near_duplicate(
    left: Column, right: Column, similarity: SimilarityConfig
) -> Column:
    """Return whether two texts meet the similarity threshold, comparing their full, unhashed shingle sets."""

    def compare_batch(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        pairs = list(zip(left_texts.to_pylist(), right_texts.to_pylist()))
        shingles = {text: similarity.shingles(text) for text in set().union(*pairs)}
        return pa.array(
            [similarity.holds(shingles[a], shingles[b]) for a, b in pairs], pa.bool_()
        )

    return arrays.text_udf(compare_batch, "boolean")(
        left.cast("binary"), right.cast("binary")
    )


def _lowercase_ascii(column: pa.Array) -> arrays.TextBuffer:
    data, offsets = arrays.to_text_buffer(column)
    return arrays.TextBuffer(
        data | (data - np.uint8(ord("A")) < 26) * np.uint8(32), offsets
    )


def _shingle_sets(
    similarity: SimilarityConfig, texts: arrays.TextBuffer
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    width, (start, end, word_offsets) = similarity.shingle_words, arrays.split_words(
        texts
    )
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    first_word = arrays.ranges(word_offsets[:-1], n_shingles)
    rolling = arrays.RollingHash(
        arrays.hash_ranges(texts.data, start, end, similarity.hash_key)
    )
    hashes = arrays.mix(
        rolling.between(
            first_word, first_word + np.repeat(np.minimum(n_words, width), n_shingles)
        )
    )
    offsets = arrays.lengths_to_offsets(n_shingles)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    distinct_idx = np.flatnonzero(arrays.run_start_mask(hashes, arrays.owners(offsets)))
    return hashes[distinct_idx], np.searchsorted(distinct_idx, offsets)


def _compute_signatures(similarity: SimilarityConfig, column: pa.Array) -> pa.Array:
    texts = _lowercase_ascii(column)
    hashes, offsets = _shingle_sets(similarity, texts)
    # Short texts have more MinHash values than shingles, so limit chunks by row count as well as by bytes.
    chunks = [
        offsets[rows.start : rows.stop + 1]
        for rows in arrays.blocks(np.arange(len(offsets)), 512)
    ]
    results = [
        _compute_bands_and_sketch(
            similarity,
            _compute_minhashes(hashes[chunk[0] : chunk[-1]], chunk - chunk[0]),
        )
        for chunk in chunks
    ]
    bands, sketches = map(np.concatenate, zip(*results))
    return arrays.to_struct_array(
        n_shingles=np.diff(offsets),
        digest=pa.array(
            [
                hashlib.sha256(texts.data[start:end]).digest()[:16]
                for start, end in pairwise(texts.bounds)
            ]
        ),
        bands=arrays.matrix_to_list_array(bands.view(np.int64)),
        sketch=arrays.matrix_to_list_array(sketches.view(np.int64)),
    )


def _compute_minhashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each set's minimum under every permutation, hashed together with the permutation index."""
    non_empty = np.flatnonzero(np.diff(offsets))
    hashes32 = hashes.astype(np.uint32)
    starts = offsets[non_empty]
    permuted = np.empty_like(hashes32)
    minima = np.empty((NUM_PERMUTATIONS, len(non_empty)), np.uint32)
    for minima_row, multiplier in zip(
        minima, arrays.mix(np.arange(1, NUM_PERMUTATIONS + 1)).astype(np.uint32) | 1
    ):
        np.minimum.reduceat(
            np.multiply(hashes32, multiplier, out=permuted), starts, out=minima_row
        )
    minhashes = np.zeros((len(offsets) - 1, NUM_PERMUTATIONS), np.uint64)
    minhashes[non_empty] = minima.T
    return arrays.mix(
        minhashes | np.arange(NUM_PERMUTATIONS, dtype=np.uint64) << np.uint64(32)
    )


def _compute_bands_and_sketch(
    similarity: SimilarityConfig, minhashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return LSH band keys from the leading MinHash values, and the odd sketch (parity bitmap) of all values."""
    n_rows = len(minhashes)
    banded = minhashes[:, : similarity.bands * similarity.band_rows].reshape(
        n_rows, similarity.bands, -1
    )
    bit_idx = (minhashes % np.uint64(SKETCH_BITS)).view(np.int64) + np.arange(n_rows)[
        :, None
    ] * SKETCH_BITS
    parity = (
        np.bincount(bit_idx.ravel(), minlength=n_rows * SKETCH_BITS).astype(np.uint8)
        & 1
    )
    return banded.sum(axis=2), np.packbits(parity.reshape(n_rows, SKETCH_BITS), axis=1)
