import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from priceflow.llm import arrays
from tests.llm.texts import split_words

hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(
    st.lists(st.text("ab é\n\t\x08\x0e", max_size=12)),
    st.sampled_from([pa.string(), pa.large_string()]),
)
def test_split_words_splits_on_whitespace_and_text_boundaries(texts, arrow_type):
    buffer = arrays.to_text_buffer(pa.array(["sliced off", *texts], arrow_type)[1:])
    starts, ends, offsets = arrays.split_words(buffer)
    words = [buffer.data[a:b].tobytes().decode() for a, b in zip(starts, ends)]
    assert [words[a:b] for a, b in zip(offsets, offsets[1:])] == [
        split_words(text) for text in texts
    ]


@hypothesis_settings
@given(st.lists(st.text("a\x00", max_size=26), min_size=1, max_size=40))
def test_range_hashes_match_only_for_equal_content(texts):
    data, offsets = arrays.to_text_buffer(pa.array(texts))
    hashes = arrays.hash_ranges(data, offsets[:-1], offsets[1:]).tolist()
    assert len(set(zip(texts, hashes))) == len(set(texts)) == len(set(hashes))


@hypothesis_settings
@given(st.lists(st.integers(0, 3), max_size=30), st.integers(1, 9))
def test_minimizers_select_leftmost_minimum_per_window(values, width):
    positions = arrays.minimizers(np.array(values, np.uint64) << np.uint64(32), width)
    starts = range(len(values) - width + 1)
    assert positions.tolist() == [
        min(range(start, start + width), key=values.__getitem__) for start in starts
    ]


def test_merges_adjacent_spans_only_within_each_text():
    spans = [
        [{"start": 2, "end": 4}, {"start": 0, "end": 2}],
        None,
        [{"start": 0, "end": 1}, {"start": 2, "end": 3}],
    ]
    merged_spans, coverage_mask = arrays.merge_span_lists(
        pa.array(spans), np.array([0, 4, 4, 8])
    )
    assert merged_spans.to_pylist() == [[{"start": 0, "end": 4}], [], spans[2]]
    assert coverage_mask.tolist() == [True] * 5 + [False, True, False]
