"""Recompression misses no duplicate windows, and deduplicated texts match a brute-force window comparison."""

import random

import numpy as np
import pytest

from paysieve.llm import jobs, jobs_sql
from paysieve.llm.arrays import mix64
from paysieve.llm.recompression import recompress, window_anchors
from paysieve.llm.substrings import (
    strip_duplicate_spans,
    deduplicate_substrings,
    find_duplicate_spans,
)
from tests.llm.corpora import (
    SMALL_LAYOUT,
    create_documents_df,
    drop_null_ids,
    build_edge_case_rows,
    generate_words,
    words_of,
)
from tests.support import assert_matches_sql, assert_rows, scale_dir


def generate_repetitive_text(rng, vocab_size, num_segments):
    """Generate word ids from slices of a shared passage or of periodic text, separated by random words."""
    passage = random.Random(vocab_size).choices(range(vocab_size), k=200)
    words = []
    for _ in range(num_segments):
        start = rng.randrange(200)
        period = rng.choice([1, 2, 3, 7, 200, 200, 200])
        words += (passage[:period] * 300)[start : start + rng.randrange(100)]
        words += rng.choices(range(vocab_size), k=rng.randrange(9))
    return words


def brute_force_deduplicate(rows, width=50):
    first_doc_by_window = {}
    for doc_id, text in sorted(drop_null_ids(rows), key=lambda row: row[0]):
        words, removed = words_of(text), set()
        for start in range(len(words) - width + 1):
            if (
                first_doc_by_window.setdefault(
                    " ".join(words[start : start + width]), doc_id
                )
                < doc_id
            ):
                removed.update(range(start, start + width))
        yield doc_id, " ".join(
            word for n, word in enumerate(words) if n not in removed
        ), len(words), len(removed)


@pytest.mark.parametrize("vocabulary", [2, 3, 10, 1000])
@pytest.mark.parametrize("width", [4, 20, 50])
def test_identical_windows_share_an_anchor_regardless_of_context(vocabulary, width):
    rng, anchor_by_window = random.Random(width), {}
    for num_segments in [300, *[1, 2, 3] * 25]:
        words = generate_repetitive_text(rng, vocabulary, num_segments)
        starts = np.arange(max(len(words) - width + 1, 0))
        for start, anchor in enumerate(
            window_anchors(mix64(np.array(words, np.int64) + 1), starts, width)
        ):
            assert (
                anchor_by_window.setdefault(tuple(words[start : start + width]), anchor)
                == anchor
            )


def test_symbol_names_do_not_collide_and_anchors_are_sparse():
    words = generate_repetitive_text(random.Random(1), 3, 200)
    passages = {}
    for symbols in recompress(mix64(np.array(words) + 1)):
        for name, start, end in zip(symbols.name, symbols.start, symbols.end):
            assert passages.setdefault(name, words[start:end]) == words[start:end]
    anchors = window_anchors(mix64(np.arange(1, 20_050)), np.arange(20_000), 50)
    assert len(set(anchors)) < len(anchors) / 15


def test_strip_duplicate_spans_matches_brute_force(spark, many_tasks):
    rng = random.Random(2)
    separators = [" ", "\n", " \t"]
    texts = (
        generate_repetitive_text(rng, rng.choice([2, 1000]), rng.randrange(5))
        for _ in range(90)
    )
    rows = [
        (n, "".join(str(word) + rng.choice(separators) for word in text))
        for n, text in enumerate(texts)
    ]
    rows += build_edge_case_rows()
    rows += [(n, dict(rows)[2000][-900:]) for n in range(3000, 3050)]
    rng.shuffle(rows)
    stripped_rows = strip_duplicate_spans(
        create_documents_df(spark, rows), layout=SMALL_LAYOUT
    ).collect()
    actual = [
        (row.document.doc_id, " ".join(words_of(row.text)), row.n_words, row.n_removed)
        for row in stripped_rows
    ]
    assert_rows(actual, brute_force_deduplicate(rows))


def test_removes_only_duplicate_spans_of_at_least_fifty_words(spark):
    passage = generate_words(random.Random(3), 50)
    full = " ".join(passage)
    short = " ".join(passage[:49])
    rows = [
        (1, f"{full} {full}"),
        (2, f"Kept\n\n{full}\tas  it is "),
        (3, short),
        (4, full),
        (5, None),
        (6, ""),
    ]
    docs = create_documents_df(spark, rows)
    assert_rows(
        find_duplicate_spans(docs).drop("text_hash"), [(2, [(1, 51)]), (4, [(0, 50)])]
    )
    deduplicated_df = deduplicate_substrings(docs)
    assert deduplicated_df.columns == docs.columns
    extra_values = ["mine"] * (len(docs.columns) - 2)
    assert_rows(
        deduplicated_df,
        [
            (*row, *extra_values)
            for row in [rows[0], (2, "Kept\n\nas  it is "), rows[2], *rows[4:]]
        ],
    )


def test_repeated_passages_job_matches_sql(spark):
    data_dir = scale_dir("sf0.01")
    assert_matches_sql(
        jobs.repeated_passages(spark, data_dir).toArrow(),
        data_dir,
        jobs_sql.WORDS_WITHOUT_REPEATS,
    )
