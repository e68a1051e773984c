"""Property-based tests of the array helpers against pure Python equivalents."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import varints
from rowtide.llm.arrays import WordHasher, slice_by_size, sizes_to_offsets

WORD_HASHER = WordHasher()


@settings(deadline=None)
@given(
    st.lists(
        st.text("abAB1éÉ漢\U00010400\U00010428 _-\n\0\U0001f600", max_size=30),
        max_size=5,
    )
)
def test_word_hashes_match_iff_words_match_ignoring_case(texts):
    words = WORD_HASHER(texts)
    matches_by_text = [list(re.finditer(r"[^\W_]+", text)) for text in texts]
    all_matches = [match for matches in matches_by_text for match in matches]
    assert (
        words.bounds.tolist()
        == sizes_to_offsets([len(matches) for matches in matches_by_text]).tolist()
    )
    assert list(zip(words.starts, words.starts + words.lengths)) == [
        match.span() for match in all_matches
    ]
    lowercase_words = [match[0].lower() for match in all_matches]
    assert (
        len(set(zip(lowercase_words, words.hashes)))
        == len(set(lowercase_words))
        == len(set(words.hashes))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 20)), st.integers(1, 30))
def test_slice_by_size_preserves_items_and_respects_size_limit(sizes, max_size):
    chunks = [
        sizes[row_slice]
        for row_slice in slice_by_size(np.array(sizes, np.int64), max_size)
    ]
    assert sum(chunks, []) == sizes
    assert all(len(chunk) == 1 or sum(chunk) <= max_size for chunk in chunks)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.integers(0, 2**63 - 1) | st.sampled_from([0, 127, 128, 16_383, 16_384])
        )
    )
)
def test_varint_encoding_round_trips_each_list(count_lists):
    packed = varints.pack(
        np.array(sum(count_lists, []), np.int64),
        sizes_to_offsets([len(counts) for counts in count_lists]),
    )
    assert [
        varints.unpack(packed[row : row + 1]).tolist()
        for row in range(len(count_lists))
    ] == count_lists
