"""Vectorize texts as sparse TF-IDF vectors of hashed character n-grams."""

import unicodedata
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from priceflow.llm import arrays

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class SparseRows(NamedTuple):
    """Sparse matrix in CSR layout. Row `i` holds entries `bounds[i]` through `bounds[i + 1] - 1`."""

    bounds: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum each row independently so that floating-point rounding does not depend on other rows."""
        non_empty = np.flatnonzero(np.diff(self.bounds))
        sums = np.zeros(len(self.bounds) - 1)
        sums[non_empty] = np.add.reduceat(entry_values, self.bounds[non_empty])
        return sums

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        return np.repeat(row_values, np.diff(self.bounds))


@dataclass(frozen=True)
class CharacterNgrams:
    """Hashing vectorizer that maps character n-grams of length 1 to `longest` into `2**bits` features.

    Texts are lowercased and NFC-normalized first. Each run of characters other than letters and combining marks
    is a word separator and collapses to one space. A text with no letters has no n-grams.
    """

    longest: int = 4
    bits: int = 18

    @property
    def features(self) -> int:
        return 2**self.bits

    def counts(self, texts: pa.Array) -> SparseRows:
        """Return the feature counts of each text in a batch."""
        code_points, row_idx = _to_normalized_code_points(texts)
        row_keys = (
            row_idx.astype(np.uint32 if len(texts) << self.bits < 2**32 else np.uint64)
            << self.bits
        )
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        keys = []
        for shift in range(self.longest):
            hashes = (hashes ^ hashes >> 15)[:-1] + code_points[shift:]
            hashes *= _HASH_MULTIPLIER
            start_row_keys = row_keys[: len(hashes)]
            keys.append(
                (start_row_keys | hashes >> 32 - self.bits)[
                    start_row_keys == row_keys[shift:]
                ]
            )
        keys = np.concatenate(keys)
        keys.sort()
        run_offsets = arrays.run_offsets(keys)
        distinct_keys = keys[run_offsets[:-1]].astype(np.int64)
        row_offsets = np.searchsorted(
            distinct_keys, np.arange(len(texts) + 1) << self.bits
        )
        return SparseRows(
            row_offsets, distinct_keys & self.features - 1, np.diff(run_offsets)
        )

    def tf_idf(self, texts: pa.Array, idf: np.ndarray) -> SparseRows:
        """Return L2-normalized TF-IDF vectors with sublinear term frequency: `(1 + ln count) * idf`."""
        counts = self.counts(texts)
        weights = (1 + np.log(counts.value)) * idf.take(counts.feature)
        return counts._replace(
            value=weights / counts.per_entry(np.sqrt(counts.row_sums(weights**2)))
        )


def _to_normalized_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return normalized code points, with single spaces around words, and the row index of each code point."""
    decoded = (
        raw.decode(errors="replace")
        for raw in arrays.to_text_buffer(texts).to_arrow().to_pylist()
    )
    padded = [f" {unicodedata.normalize('NFC', text.lower())} " for text in decoded]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    offsets = arrays.lengths_to_offsets([len(text) for text in padded])

    counts = np.bincount(code_points)
    category_lookup = np.zeros(len(counts), np.uint8)
    category_lookup[counts > 0] = [
        ord(unicodedata.category(chr(code_point))[0])
        for code_point in np.flatnonzero(counts)
    ]
    categories = category_lookup.take(code_points)
    is_letter = categories == ord("L")
    in_word = is_letter | (categories == ord("M"))
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[offsets[:-1]] = True
    keep_mask &= np.repeat(
        np.logical_or.reduceat(is_letter, offsets[:-1]), np.diff(offsets)
    )
    row_idx = np.repeat(np.arange(len(texts), dtype=np.uint32), np.diff(offsets))
    return np.where(in_word, code_points, _SPACE)[keep_mask], row_idx[keep_mask]
