"""Test Stupid Backoff scores against a dictionary-based reference implementation."""

import math
import random
from collections import Counter

import pytest

from paysieve.llm import jobs, jobs_sql
from paysieve.llm.backoff import backoff_scores, count_ngrams
from paysieve.llm.blocks import Layout
from paysieve.sources.outputs import write_table
from tests.llm.corpora import (
    SMALL_LAYOUT,
    create_documents_df,
    drop_null_ids,
    build_edge_case_rows,
    generate_words,
    words_of,
)
from tests.support import assert_matches_sql, assert_rows, scale_dir


def ngram_counts(texts):
    counts = Counter()
    for words in map(words_of, texts):
        padded = ["", "", *words]
        counts.update([("",), ("", "")])
        counts.update(
            tuple(padded[end - n : end])
            for end in range(3, len(padded) + 1)
            for n in range(4)
        )
    return counts


def expected_score_row(doc_id, text, corpus_counts, excluded_counts):
    padded = ["", "", *words_of(text)]
    log_score = 0.0
    orders = []

    def count(ngram):
        return corpus_counts[tuple(ngram)] - excluded_counts[tuple(ngram)]

    for end in range(3, len(padded) + 1):
        n = next((n for n in (3, 2, 1) if count(padded[end - n : end])), 0)
        rel_freq = (
            count(padded[end - n : end]) / count(padded[end - n : end - 1])
            if n
            else 1 / max(count([]), 1)
        )
        log_score += math.log10(0.4 ** (3 - n) * rel_freq)
        orders.append(n)
    return (
        doc_id,
        len(orders),
        orders.count(3),
        orders.count(0),
        log_score,
        log_score / len(orders) if orders else None,
    )


def test_leave_one_out_scores_match_reference(spark, many_tasks):
    rng = random.Random(1)
    rows = [
        (n, " ".join(generate_words(rng, rng.randrange(90), 40))) for n in range(60)
    ]
    rows += [
        (n, "one very common passage") for n in range(100, 140)
    ] + build_edge_case_rows()
    counts = ngram_counts(text for _, text in drop_null_ids(rows))
    expected = [
        expected_score_row(doc_id, text, counts, ngram_counts([text]))
        for doc_id, text in drop_null_ids(rows)
    ]
    assert_rows(
        backoff_scores(create_documents_df(spark, rows), layout=SMALL_LAYOUT), expected
    )


def test_scores_new_corpus_with_saved_counts(spark, tmp_path):
    train_texts = ["a b c a b d", "a b c", None]
    test_texts = ["a b c d", "b a never", ""]
    # There are more shards than n-grams, so some shards are empty.
    counts_df = write_table(
        count_ngrams(
            create_documents_df(spark, enumerate(train_texts)),
            layout=Layout(shard_words=1),
        ),
        str(tmp_path),
    )
    expected = [
        expected_score_row(doc_id, text, ngram_counts(train_texts), Counter())
        for doc_id, text in enumerate(test_texts)
    ]
    assert expected[0][4] == pytest.approx(
        math.log10((2 / 3) * 1 * (2 / 3) * (0.16 / 9))
    )
    assert_rows(
        backoff_scores(create_documents_df(spark, enumerate(test_texts)), counts_df),
        expected,
    )
    with pytest.raises(ValueError, match="order 4"):
        backoff_scores(
            create_documents_df(spark, enumerate(test_texts)), counts_df, order=4
        )


def test_sample_corpus_scores_match_sql(spark):
    data_dir = scale_dir("sf0.001")
    assert_matches_sql(
        jobs.language_model_scores(spark, data_dir).toArrow(),
        data_dir,
        jobs_sql.BACKOFF_SCORES,
    )
