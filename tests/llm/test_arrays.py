import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm.arrays import to_list_array, lengths_to_offsets, slice_by_size
from farelake.llm.gaps import decode_gaps, encode_gaps
from farelake.llm.words import sequence_hashes, split_words
from tests.llm.texts import words_of

relaxed_settings = settings(deadline=None, database=None)


@relaxed_settings
@given(st.lists(st.text(" \t\n\r\x0b\x0c\x08\x0e\x1c aé🚕")))
def test_split_words_splits_on_ascii_whitespace_and_text_boundaries(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    actual = to_list_array(words.distinct.take(words.codes), words.offsets).to_pylist()
    assert actual == [words_of(text) for text in texts]


@relaxed_settings
@given(st.lists(st.sampled_from(["a", "b", "ab"]), min_size=3))
def test_sequence_hashes_match_iff_words_match(words):
    starts = np.arange(len(words) - 2)
    sequences = [tuple(words[start : start + 3]) for start in starts]
    for lane in sequence_hashes(
        split_words(pa.array([" ".join(words)])), starts, 3, lanes=2
    ):
        assert len(set(zip(sequences, lane))) == len(set(sequences)) == len(set(lane))


@relaxed_settings
@given(st.lists(st.lists(st.integers(0, 2**56)).map(sorted)))
def test_gap_encoding_round_trips_sorted_lists(sorted_lists):
    values = np.array(
        [value for sublist in sorted_lists for value in sublist], np.int64
    )
    encoded = encode_gaps(
        values, lengths_to_offsets(np.array([*map(len, sorted_lists)], np.int64))
    )
    assert to_list_array(*decode_gaps(encoded)).to_pylist() == sorted_lists


@relaxed_settings
@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_rows_and_exceed_limit_by_at_most_one_row(sizes):
    chunks = [
        sizes[row_slice] for row_slice in slice_by_size(np.array(sizes, np.int64), 10)
    ]
    assert sum(chunks, []) == sizes
    assert all(chunk and sum(chunk[:-1]) <= 10 for chunk in chunks)
