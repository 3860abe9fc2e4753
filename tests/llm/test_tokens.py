"""Token ids and counts match the reference tokenizers' output for full texts."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from paysieve.llm import jobs
from paysieve.llm.token_counts import WholeTokens, count_tokens
from paysieve.llm.tokenizing import TokenCache, TokenEncoder, tokenizer_file
from paysieve.llm.words import split_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    drop_null_ids,
    build_edge_case_rows,
    load_document_rows,
)
from tests.support import assert_rows, scale_dir


def generate_fuzz_texts(count):
    """Generate texts by concatenating random fragments of the edge-case texts."""
    rng = random.Random(1)
    source = "".join(EDGE_CASE_TEXTS[1:-1])
    starts_per_text = (
        rng.choices(range(len(source)), k=rng.randrange(12)) for _ in range(count)
    )
    return [
        "".join(
            source[start : start + rng.choice([1, 1, 2, 5, 16])] for start in starts
        )
        for starts in starts_per_text
    ]


def assert_encoding_matches(tokenizer, texts):
    ids, offsets = TokenEncoder(tokenizer.to_str(), 7).encode(
        pa.array(texts, pa.string())
    )
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        assert ids[start:end].tolist() == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            7,
        ], repr(text)


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, jobs.EXPORT_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    for texts in ([None, ""], EDGE_CASE_TEXTS, generate_fuzz_texts(5000)):
        assert_encoding_matches(tokenizer, texts)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(str(tokenizer_file(jobs.PACKING_TOKENIZER)))
    tokenizer.normalizer = normalizers.Strip()
    assert_encoding_matches(tokenizer, EDGE_CASE_TEXTS)


def test_token_cache_resets_when_full():
    cache = TokenCache(
        lambda words: [list(word.encode()) for word in words], capacity=50
    )
    rng = random.Random(2)
    for _ in range(30):
        words = [str(rng.randrange(40) ** 3) for _ in range(rng.randrange(30))]
        spans = zip(*cache.find(split_words(pa.array([" ".join(words)]))))
        assert [
            bytes(cache.ids[start : start + length].tolist()).decode()
            for start, length in spans
        ] == words
    assert len(cache.ids) < 200


def test_count_tokens_matches_sentencepiece(spark):
    path = tokenizer_file(jobs.COUNTING_TOKENIZER)
    whole_tokens = WholeTokens.prove(path)
    tokenizer = SentencePieceProcessor(model_file=str(path))
    vocabulary = [
        tokenizer.id_to_piece(n).removeprefix("▁")
        for n in range(tokenizer.get_piece_size())
    ]
    rows = [
        *build_edge_case_rows(),
        *enumerate(generate_fuzz_texts(3000) + vocabulary, start=10_000),
        (1, "the cat qzxqzx"),
    ]
    counts = count_tokens(create_documents_df(spark, rows), whole_tokens).collect()
    expected = [
        (n, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for n, text in drop_null_ids(rows)
    ]
    assert_rows([row[:3] for row in counts], expected)
    assert [row.n_whole for row in counts if row.doc_id == 1] == [2]


def test_token_counts_job_matches_sentencepiece(spark):
    tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_file(jobs.COUNTING_TOKENIZER))
    )
    counts = [
        (n, len(text.encode()), len(tokenizer.encode(text)))
        for n, text in load_document_rows("sf0.01")
    ]
    actual_df = jobs.token_counts(spark, scale_dir("sf0.01")).drop("n_whole")
    assert_rows(actual_df, [(*row, row[2] > 4096) for row in counts])
