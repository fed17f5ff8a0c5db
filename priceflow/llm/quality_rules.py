"""Heuristic quality filters based on repetition coverage: the fraction of characters that repeat earlier content."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from priceflow.llm import arrays
from priceflow.llm.corpus import text_or_empty

SYMBOLS = b"#*$%&|<>"

_RESULT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, reason string, line_coverage double, ngram_coverage array<double>"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. The default fractions follow Rae et al. (2021), appendix A."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.1
    max_duplicate_lines: float = 0.3
    max_line_coverage: float = 0.2
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityThresholds = QualityThresholds(),
    output: str = "quality",
) -> DataFrame:
    """Compute repetition metrics and evaluate the quality rules for each text in one pass, without a shuffle.

    Words are split on ASCII whitespace and lines on line feeds; lines with no words are ignored.
    The output struct contains:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `SYMBOLS`);
    - `n_dup_lines`: lines that duplicate an earlier line;
    - `n_repeat_words`: words in any repeated window of `repeat_window` words, including its first occurrence;
    - `line_coverage` and `ngram_coverage` (ordered by n-gram length): the fraction of `word_chars` in
      lines or n-grams that already occurred earlier in the text;
    - `base_failed`: whether the text has too few words or too many repeated words;
    - `kept` (whether all rules passed) and `reason` (the first failed rule).

    Only the text is evaluated, so null ids and duplicate rows have no effect. Null or empty text scores 0
    on every metric and fails as too short. Memory scales only with the longest text.
    """
    return docs.withColumn(
        output,
        arrays.text_udf(partial(_evaluate_rules, rules), _RESULT_SCHEMA)(
            text_or_empty()
        ),
    )


def _evaluate_rules(rules: QualityThresholds, column: pa.Array) -> pa.Array:
    texts = arrays.to_text_buffer(column)
    stats = RepetitionStats(texts)
    n_words = np.diff(stats.words.bounds)
    word_chars = stats.per_text(stats.chars)
    n_symbols = count_bytes(texts, SYMBOLS)
    n_lines, n_dup_lines, dup_line_chars = stats.lines()
    lengths = sorted(rules.max_ngram_coverage)
    ngram_stats = dict(stats.ngrams(sorted({*lengths, rules.repeat_window})))
    n_repeat_words = ngram_stats[rules.repeat_window][0]

    line_coverage = dup_line_chars / np.maximum(word_chars, 1)
    ngram_chars = np.array([ngram_stats[length][1] for length in lengths]).reshape(
        len(lengths), len(column)
    )
    ngram_coverage = (ngram_chars / np.maximum(word_chars, 1)).T
    failures_by_rule = {
        "too_short": n_words < rules.min_words,
        "repeated_words": 100 * n_repeat_words > rules.max_repeat_percent * n_words,
        "repeated_lines": (n_dup_lines > rules.max_duplicate_lines * n_lines)
        | (line_coverage > rules.max_line_coverage),
        "repeated_ngrams": (
            ngram_coverage > [rules.max_ngram_coverage[length] for length in lengths]
        ).any(axis=1),
        "symbols": n_symbols > rules.max_symbols_per_word * n_words,
    }
    failures = np.array(list(failures_by_rule.values()))
    passed = ~failures.any(axis=0)
    return arrays.to_struct_array(
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=n_symbols,
        n_dup_lines=n_dup_lines,
        n_repeat_words=n_repeat_words,
        base_failed=failures_by_rule["too_short"] | failures_by_rule["repeated_words"],
        kept=passed,
        reason=pa.array(list(failures_by_rule)).take(
            pa.array(failures.argmax(axis=0), mask=passed)
        ),
        line_coverage=line_coverage,
        ngram_coverage=arrays.matrix_to_list_array(ngram_coverage),
    )


def count_bytes(texts: arrays.TextBuffer, byte_values: bytes) -> np.ndarray:
    """Count the bytes in each text that match any of `byte_values`."""
    lookup = np.zeros(256, bool)
    lookup[list(byte_values)] = True
    return np.diff(
        np.searchsorted(np.flatnonzero(lookup.take(texts.data)), texts.bounds)
    )


class RepetitionStats:
    """Splits a batch of texts into words and measures the repetition within each text."""

    def __init__(self, texts: arrays.TextBuffer):
        self.texts = texts
        self.words = words = arrays.split_words(texts)
        self.owner = arrays.owners(words.bounds)
        continuations = np.flatnonzero(texts.data & 0xC0 == 0x80)
        extra_bytes = np.bincount(
            np.searchsorted(words.end, continuations, "right"),
            minlength=len(words.start),
        )
        self.chars = words.end - words.start - extra_bytes

    def per_text(self, word_values: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(word_values, self.words.bounds)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text counts of non-blank lines, duplicate lines and word characters in duplicate lines."""
        data, offsets = self.texts
        newlines = np.flatnonzero(data == 10)
        start = np.sort(np.concatenate([offsets[:-1], newlines + 1]))
        end = np.sort(np.concatenate([offsets[1:], newlines]))
        first_word = np.searchsorted(self.words.start, start)
        non_blank = np.searchsorted(self.words.start, end) > first_word
        first_word = first_word[non_blank]
        first_idx = _first_occurrence_indices(
            self.owner[first_word] << 32
            | arrays.factorize_ranges(data, start[non_blank], end[non_blank])
        )
        is_duplicate = first_idx < np.arange(len(first_idx))
        line_chars = arrays.segment_sums(
            self.chars, np.append(first_word, len(self.chars))
        )
        line_offsets = np.searchsorted(first_word, self.words.bounds)
        duplicate_chars = arrays.segment_sums(line_chars * is_duplicate, line_offsets)
        return (
            np.diff(line_offsets),
            arrays.segment_sums(is_duplicate, line_offsets),
            duplicate_chars,
        )

    def ngrams(
        self, lengths: list[int]
    ) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
        """Yield each length with the per-text word and character counts covered by repeated n-grams.

        `lengths` must be ascending. Word counts include an n-gram's first occurrence; character counts exclude it.
        """
        # Equal words share an id only within the same text.
        word_ids = self.owner << 32 | arrays.factorize_ranges(
            self.texts.data, self.words.start, self.words.end
        )
        rolling = arrays.RollingHash(arrays.mix(word_ids))
        char_offsets = arrays.lengths_to_offsets(self.chars)
        word_offsets = np.arange(len(self.chars) + 1)
        starts = word_offsets[:-1]
        for length in lengths:
            starts = starts[
                starts + length <= self.words.bounds[self.owner[starts] + 1]
            ]
            first_idx = _find_first_matching_windows(
                word_ids, starts, length, rolling.between(starts, starts + length)
            )
            duplicate_chars = self._covered(
                starts[starts[first_idx] < starts], length, char_offsets
            )
            # Prune unique n-grams: a longer n-gram can only repeat if its prefix does.
            starts = starts[np.bincount(first_idx)[first_idx] > 1]
            yield length, (self._covered(starts, length, word_offsets), duplicate_chars)

    def _covered(
        self, starts: np.ndarray, length: int, prefix_sums: np.ndarray
    ) -> np.ndarray:
        """Return the per-text total covered by the windows at ascending `starts`, counting overlaps once."""
        ends = starts + length
        ends[:-1] = np.minimum(ends[:-1], starts[1:])
        return arrays.segment_sums(
            prefix_sums[ends] - prefix_sums[starts],
            np.searchsorted(starts, self.words.bounds),
        )


def _find_first_matching_windows(
    word_ids: np.ndarray, starts: np.ndarray, length: int, hashes: np.ndarray
) -> np.ndarray:
    """Return the index of each window's first occurrence, falling back to exact matching on a hash collision."""
    first_idx = _first_occurrence_indices(hashes)
    duplicate_idx = np.flatnonzero(starts[first_idx] < starts)
    duplicate_starts = starts[duplicate_idx]
    first_starts = starts[first_idx[duplicate_idx]]
    if all(
        np.array_equal(
            word_ids[shift:][duplicate_starts], word_ids[shift:][first_starts]
        )
        for shift in range(length)
    ):
        return first_idx
    _, unique_idx, inverse = np.unique(
        word_ids[starts[:, None] + np.arange(length)], True, True, axis=0
    )
    return unique_idx[inverse]


def _first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of each key's first occurrence."""
    order = np.argsort(keys)
    run_offsets = arrays.run_offsets(keys[order])
    counts = np.diff(run_offsets)
    repeated_idx = order[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    first_idx = np.arange(len(keys))
    first_idx[repeated_idx] = np.repeat(
        np.minimum.reduceat(repeated_idx, arrays.lengths_to_offsets(counts)[:-1]),
        counts,
    )
    return first_idx
