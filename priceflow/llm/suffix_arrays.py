"""Suffix array construction by induced sorting (SA-IS; Nong, Zhang and Chan, 2009) and permuted LCP arrays."""

import numpy as np

from priceflow.llm import arrays


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. Symbols must be small non-negative integers."""
    return _sort_suffixes(np.append(symbols + 1, 0))[1:]


def permuted_lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its sorted predecessor, in text order.

    Advancing one position reduces the LCP by at most one, so the scan runs in linear time
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    predecessors = np.empty_like(order)
    predecessors[order] = np.append(len(order), order)[:-1]
    text, plcp, lcp = [*symbols.tolist(), -1], [], 0
    for suffix, predecessor in enumerate(predecessors.tolist()):
        while text[suffix + lcp] == text[predecessor + lcp]:
            lcp += 1
        plcp.append(lcp)
        if lcp:
            lcp -= 1
    return np.array(plcp, np.int64)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text terminated by a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    ranks = _rank_lms_substrings(
        text, lms_positions, _induced_sort(text, is_s_type, lms_positions)
    )
    order = (
        np.argsort(ranks) if ranks.max() == len(ranks) - 1 else _sort_suffixes(ranks)
    )
    return _induced_sort(text, is_s_type, lms_positions[order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. Within a run of equal symbols, the next distinct symbol sets the type."""
    run_bounds = arrays.run_offsets(text)
    symbols = text[run_bounds[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), np.diff(run_bounds))


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Place the LMS suffixes at their bucket tails, then induce the order of the L-type and S-type suffixes."""
    bucket_bounds = arrays.lengths_to_offsets(np.bincount(text))
    lms_positions = lms_positions[np.argsort(text[lms_positions], kind="stable")]
    lms_counts = np.bincount(text[lms_positions], minlength=len(bucket_bounds) - 1)
    # 0 can mark empty slots because suffix 0 has no preceding suffix to induce.
    slots = np.zeros(len(text), np.int64)
    slots[arrays.ranges(bucket_bounds[1:] - lms_counts, lms_counts)] = lms_positions
    order = slots.tolist()
    heads = bucket_bounds[:-1].tolist()
    tails = bucket_bounds[1:].tolist()

    prev_l_bucket = [0, *(text * ~is_s_type).tolist()]
    for suffix in order:
        if bucket := prev_l_bucket[suffix]:
            order[heads[bucket]] = suffix - 1
            heads[bucket] += 1
    prev_s_bucket = [0, *(text * is_s_type).tolist()]
    for suffix in reversed(order):
        if bucket := prev_s_bucket[suffix]:
            tails[bucket] -= 1
            order[tails[bucket]] = suffix - 1
    return np.array(order, np.int64)


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each leftmost S-type (LMS) substring. Equal substrings share a rank."""
    lms_idx = np.full(len(text), -1)
    lms_idx[lms_positions] = np.arange(len(lms_positions))
    lms_order = lms_idx[order]
    lms_order = lms_order[lms_order >= 0]
    start = lms_positions[lms_order]
    size = np.diff(lms_positions, append=len(text) - 1)[lms_order] + 1
    size_differs = size[1:] != size[:-1]
    compare_sizes = np.where(size_differs, 0, size[1:])
    mismatches = (
        text[arrays.ranges(start[1:], compare_sizes)]
        != text[arrays.ranges(start[:-1], compare_sizes)]
    )
    ranks = np.empty_like(lms_order)
    ranks[lms_order] = arrays.lengths_to_offsets(
        size_differs
        | (
            arrays.segment_sums(mismatches, arrays.lengths_to_offsets(compare_sizes))
            > 0
        )
    )
    return ranks
