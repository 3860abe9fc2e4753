"""Test Karmarkar-Karp differencing against a reference, and that packing stores every token exactly once."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from tokenizers import Tokenizer

from paysieve.llm import jobs
from paysieve.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    difference,
    fill_windows,
    pack_pieces,
)
from paysieve.llm.tokenizing import TokenEncoder, tokenizer_file
from tests.llm.corpora import (
    create_documents_df,
    drop_null_ids,
    build_edge_case_rows,
    load_document_rows,
)
from tests.support import assert_rows, create_df, scale_dir


def reference_bin_loads(lengths, num_bins):
    partitions = [[0] * (num_bins - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        *partitions, first, second = sorted(
            partitions, key=lambda loads: loads[-1] - loads[0]
        )
        partitions.append(sorted(a + b for a, b in zip(first, reversed(second))))
    return [load for load in partitions[0] if load]


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(jobs.PACKING_TOKENIZER)))
    for doc_id, text in drop_null_ids(rows):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), capacity):
            yield doc_id, start, len(ids[start : start + capacity]), len(ids), ids[
                start : start + capacity
            ].tobytes()


def get_sequence_lengths(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return lengths


def test_differencing_matches_reference_bin_loads():
    assert [load for load, _ in difference([8, 7, 6, 5, 4], 2)] == [14, 16]
    assert [load for load, _ in difference([8, 7, 6, 5, 4], 3)] == [8, 11, 11]
    rng = random.Random(1)
    for _ in range(200):
        lengths, num_bins = rng.sample(
            range(1, 10**12), rng.randrange(1, 40)
        ), rng.randrange(1, 12)
        bins = difference(lengths, num_bins)
        assert [load for load, _ in bins] == reference_bin_loads(lengths, num_bins)
        assert all(
            load == sum(lengths[index] for index in indices) for load, indices in bins
        )


def test_window_count_increases_until_all_pieces_fit():
    assert sorted(map(len, fill_windows([4] * 5, 10))) == [1, 2, 2]
    assert fill_windows([], 10) == []
    with pytest.raises(ValueError, match="longer"):
        fill_windows([11], 10)


def test_sequences_preserve_token_ids_of_edge_case_rows(spark):
    rows = build_edge_case_rows()
    encoder = TokenEncoder.from_file(tokenizer_file(jobs.PACKING_TOKENIZER), 0)
    packed_df = pack_pieces(
        tokenize_and_split(create_documents_df(spark, rows), encoder, 100),
        100,
        group_pieces=2000,
    )
    pieces = packed_df.collect()
    sequences = {row[0]: row for row in assemble_sequences(packed_df, 9, 100).collect()}
    assert {
        sequence_id: row.n_tokens for sequence_id, row in sequences.items()
    } == get_sequence_lengths(pieces)
    assert max(row.n_tokens for row in sequences.values()) == 100
    actual = [
        (*row[:4], sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length])
        for row in pieces
    ]
    assert_rows(actual, expected_pieces(rows, 100))


def test_power_of_two_lengths_are_not_padded(spark):
    pieces = [
        (n, 0, length, b"\1\0\0\0" * length) for n, length in enumerate([4, 5, 8])
    ]
    packed_df = pack_pieces(
        create_df(spark, "doc_id long, start long, length long, ids binary", pieces), 8
    )
    actual = [
        np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df, 9, 8).collect()
    ]
    assert sorted(actual) == [[1] * 4, [1] * 8, [1] * 5 + [9] * 3]


def test_tie_breaking_is_independent_of_input_order(spark):
    pieces = [(n, 0, 1 + n % 3) for n in range(200)]
    schema = "doc_id long, start long, length long"
    forward_df, reversed_df = (
        pack_pieces(create_df(spark, schema, rows), 8, 50)
        for rows in (pieces, pieces[::-1])
    )
    assert_rows(forward_df, reversed_df.collect())


def test_hot_key_does_not_skew_group_sizes(spark):
    rows = [(n if n % 3 else 0, 0, 1 + n % 3) for n in range(3000)]
    pieces = pack_pieces(
        create_df(spark, "doc_id long, start long, length long", rows),
        8,
        group_pieces=100,
    ).collect()
    assert_rows([piece[:3] for piece in pieces], rows)
    assert max(get_sequence_lengths(pieces).values()) == 8
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 150


def test_training_sequences_follow_plan_and_reject_modified_documents(spark):
    rows = build_edge_case_rows(long_words=3000)
    plan_df = jobs.packing_plan(create_documents_df(spark, rows))
    ids = dict(
        jobs.training_sequences(plan_df, create_documents_df(spark, rows))
        .select("sequence_id", "ids")
        .collect()
    )
    pieces = plan_df.collect()
    actual = [
        (
            *row[:3],
            row.doc_tokens,
            ids[row.sequence_id][4 * row.offset :][: 4 * row.length],
        )
        for row in pieces
    ]
    assert_rows(actual, expected_pieces(rows, 1024))
    modified_rows = [
        (doc_id, "edited" if doc_id == 2000 else text) for doc_id, text in rows
    ]
    with pytest.raises(SparkRuntimeException, match="Document 2000 no longer holds"):
        jobs.training_sequences(
            plan_df, create_documents_df(spark, modified_rows)
        ).collect()


def test_sample_corpus_packs_with_little_padding(spark):
    pieces = jobs.packed_sequences(spark, scale_dir("sf0.01")).collect()
    expected = expected_pieces(load_document_rows("sf0.01"), 1024)
    assert_rows(
        [piece[:5] for piece in pieces],
        [(*piece[:3], zlib.crc32(piece[4]), piece[3]) for piece in expected],
    )
    lengths = get_sequence_lengths(pieces).values()
    assert max(lengths) == 1024 and sum(lengths) > 0.975 * 1024 * len(lengths)
