"""Test the array helpers against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from paysieve.llm.arrays import (
    Groups,
    lengths_to_offsets,
    pack,
    row_chunks,
    unpack,
    window_hashes,
    window_starts,
)
from paysieve.llm.words import normalize_whitespace, split_words
from tests.llm.corpora import EDGE_CASE_TEXTS, words_of

HYPOTHESIS_SETTINGS = settings(
    max_examples=100, deadline=None, database=None, derandomize=True
)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)),
        min_size=1,
        max_size=4,
    )
)
def test_pack_unpack_round_trip(columns):
    assert [
        column.tolist()
        for column in unpack(pack([np.array(column, np.int64) for column in columns]))
    ] == columns


@HYPOTHESIS_SETTINGS
@given(st.lists(st.sampled_from(EDGE_CASE_TEXTS) | st.text("ab \n\0é"), min_size=1))
def test_words_are_split_and_hashed_by_their_bytes(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert words.strings() == normalize_whitespace(words).strings() == expected
    assert np.diff(words.offsets).tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_window_hashes_depend_on_content_not_position():
    values = np.random.default_rng(0).integers(0, 2, 5000)
    starts = window_starts(lengths_to_offsets([3000, 5, 1995]), 9)
    windows = [tuple(values[start : start + 9]) for start in starts]
    hashes = window_hashes(values, starts, 9)
    assert len(starts) == 2992 + 1987
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


def test_group_aggregates_map_back_to_rows():
    groups = Groups(np.array([2, -1, 2, 2]), np.array([0, 0, 1, 0]))
    assert groups.spread(
        groups.reduce(np.add, np.array([1, 10, 100, 1000]))
    ).tolist() == [1001, 10, 100, 1001]


def test_oversized_row_gets_its_own_chunk():
    assert list(row_chunks(lengths_to_offsets([2, 0, 3, 99, 1]), 5)) == [
        (0, 3),
        (3, 4),
        (4, 5),
    ]
