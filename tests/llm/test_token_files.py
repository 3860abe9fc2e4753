"""Token files round-trip losslessly, and their byte layout matches the format specification."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paysieve.llm import jobs, pfor
from paysieve.llm.token_files import TokenFile, read_token_files, write_token_files
from paysieve.llm.tokenizing import TokenEncoder, tokenizer_file
from tests.llm.corpora import (
    create_documents_df,
    drop_null_ids,
    build_edge_case_rows,
    load_document_rows,
)
from tests.support import assert_rows, scale_dir


def expected_documents(rows):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(jobs.EXPORT_TOKENIZER)))
    start = 0
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in drop_null_ids(rows)
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        yield doc_id, start, len(ids), ids.tobytes()
        start += len(ids)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.integers(0, 32),
    st.floats(0, 0.3),
    st.integers(0, 100),
)
def test_pfor_round_trip(count, base_bits, outlier_bits, outlier_fraction, percentile):
    rng = np.random.default_rng(count)
    bits = np.where(rng.random(count) < outlier_fraction, outlier_bits, base_bits)
    values = rng.integers(0, 2**bits).astype(np.uint32)
    data, offsets = pfor.encode(values, percentile)
    np.testing.assert_array_equal(pfor.decode(data, offsets[:-1])[:count], values)


def test_pfor_stores_outlier_in_exception_list():
    values = np.array([1000, 1001] * 64, np.uint32)
    values[5] = 1001 + 2 * 300
    header = [232, 3, 0, 0, 1, 1, 2]
    bit_plane = [0b10101010] * 16
    exception = [5, 44, 1]
    assert pfor.encode(values)[0].tolist() == header + bit_plane + exception


def test_edge_case_rows_are_written_in_order_across_files(spark, many_tasks, tmp_path):
    rows = build_edge_case_rows()
    output_dir = tmp_path / "token files é"
    encoder = TokenEncoder.from_file(tokenizer_file(jobs.EXPORT_TOKENIZER), 2)
    write_token_files(
        create_documents_df(spark, [(1, "an earlier corpus")]), encoder, str(output_dir)
    )
    manifest = (
        write_token_files(
            create_documents_df(spark, rows), encoder, str(output_dir), file_tokens=10
        )
        .sort("start")
        .collect()
    )
    expected = list(expected_documents(rows))
    assert len(manifest) > 4 and all(
        (output_dir / row.file).stat().st_size == row.n_bytes for row in manifest
    )
    assert_rows(read_token_files(spark, str(output_dir)), expected)

    corpus = np.frombuffer(b"".join(row[3] for row in expected), "<u4")
    largest = max(manifest, key=lambda row: row.n_tokens)
    content = (output_dir / largest.file).read_bytes()
    for start, end in [
        (0, 1),
        (127, 129),
        (256, 256),
        (100_001, 100_700),
        (largest.n_tokens - 3, largest.n_tokens),
    ]:
        actual = TokenFile(pa.BufferReader(content)).ids(start, end)
        np.testing.assert_array_equal(actual, corpus[largest.start :][start:end])
    with pytest.raises(ValueError, match="whole"):
        TokenFile(pa.BufferReader(content[:-1]))


def test_export_token_ids_job_matches_reference_tokenizer(spark):
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in expected_documents(load_document_rows())
    ]
    assert_rows(jobs.export_token_ids(spark, scale_dir("sf0.001")), expected)
