import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from priceflow.llm import queries
from priceflow.llm.suffix_arrays import permuted_lcp_array, build_suffix_array
from priceflow.llm.suffix_dedup import remove_repeated_bytes
from tests.building import read_table
from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, assign_ids, generate_text, sha256


def reference_suffix_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[i : i + length])
        for text in texts
        for i in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if window_counts[hash(text[i : i + length])] > 1:
                duplicate_mask[i : i + length] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        yield {
            "doc_id": doc_id,
            "n_bytes": len(text),
            "n_removed": int(duplicate_mask.sum()),
            "spans": [
                {"start": start, "end": end}
                for start, end in zip(boundaries[::2], boundaries[1::2])
            ],
            "remaining": np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes(),
        }


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 5))
def test_suffix_and_lcp_arrays_match_naive_sort(pattern, repeats):
    text = pattern * repeats
    symbols = np.array(text, np.int64)
    suffix_array = build_suffix_array(symbols)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [[], *(text[start:] for start in suffix_array)]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert (
        permuted_lcp_array(symbols, suffix_array)[suffix_array].tolist() == expected_lcp
    )


def test_query_matches_brute_force_reference(spark, folder_of, tiny_dir):
    letters = "".join(random.Random(1).choices("abcdefgh", k=2000))
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"<{letters[:400]}>",
            f"({letters[:400]})",
            f"<{letters[500:899]}>",
            f"({letters[500:899]})",
        ],
        # The first two texts concatenate to the third, but matches must not cross document boundaries.
        *[letters[1000:1300], letters[1300:1600], letters[1000:1600]],
        *[
            "a" * 400,
            "b" * 401,
            "ab" * 201,
            "é" * 3000,
            f"é{letters[1601:]}é",
            f"ĩ{letters[1601:]}è",
        ],
        f"{generate_text(1, 40_000)} {generate_text(1, 200)}",
        *(row["text"] for row in read_table(tiny_dir, "documents")),
    ]
    rows = [
        *assign_ids(texts),
        (None, generate_text(2, 80)),
        (None, generate_text(2, 90)),
    ]
    rows += [
        (900, generate_text(3, 80)),
        (900, generate_text(3, 80)),
        (900, generate_text(4, 80)),
    ]
    expected = list(reference_suffix_dedup(rows, 400))
    for row in expected:
        row.update(
            n_spans=len(row.pop("spans")), kept_sha256=sha256(row.pop("remaining"))
        )
    assert_same_rows(queries.suffix_array_dedup(spark, folder_of(rows)), expected)


@pytest.mark.parametrize("length", [2, 13, 18])
def test_short_windows_over_binary_alphabet_match_reference(documents, length):
    rng = random.Random(length)
    rows = assign_ids(
        [
            "".join(rng.choices("ab", k=rng.randrange(6 * length)))
            for _ in range(3 * length)
        ]
    )
    result_df = remove_repeated_bytes(documents(rows), length, max_anchor_segments=20)
    assert_same_rows(
        result_df.select("doc_id", "repeats.*"), reference_suffix_dedup(rows, length)
    )


def test_splitting_skewed_anchors_preserves_all_matches(documents):
    line = generate_text("line", 25)
    passage = generate_text("passage", 70)
    rows = [
        (
            i,
            f"{generate_text(i % 31, 20)} {line} {generate_text(i % 29, 20)} {i} {passage} {i}",
        )
        for i in range(45)
    ]
    result_df = remove_repeated_bytes(documents(rows), max_anchor_segments=3)
    assert_same_rows(
        result_df.select("doc_id", "repeats.*"), reference_suffix_dedup(rows, 400)
    )
