"""Test that spaced seeds find exactly the same overlaps as a brute-force alignment search."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from paysieve.llm import decontamination, jobs
from paysieve.llm.decontamination import (
    SeedFamily,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.corpora import (
    create_documents_df,
    drop_null_ids,
    build_edge_case_rows,
    generate_words,
    load_document_rows,
)
from tests.support import assert_rows, create_df, run_sql, scale_dir

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_matches(rows, items):
    """Return the highest match count in a 13-word window for each (document, item) pair that meets the threshold."""
    inverted_index = defaultdict(list)
    item_lengths = {}
    matches = {}
    for item_id, text in set(items):
        words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
        item_lengths[item_id] = len(words)
        for item_pos, word in enumerate(words):
            inverted_index[word].append((item_id, item_pos))
    for doc_id, text in drop_null_ids(rows):
        diagonals = defaultdict(list)
        for doc_pos, word in enumerate(
            re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
        ):
            for item_id, item_pos in inverted_index[word]:
                diagonals[item_id, doc_pos - item_pos].append(doc_pos)
        for (item_id, _), positions in diagonals.items():
            match_count = max(
                sum(start <= pos < start + 13 for pos in positions)
                for start in positions
            )
            if match_count >= max(6, min(10, item_lengths[item_id])):
                matches[doc_id, item_id] = max(
                    match_count, matches.get((doc_id, item_id), 0)
                )
    return [(*pair, match_count) for pair, match_count in matches.items()]


def test_tolerates_three_substitutions_but_not_four(spark):
    item = [f"q{pos}" for pos in range(13)]
    patterns = [*combinations(range(13), 3), *combinations(range(13), 4)]
    rows = [
        (n, " ".join("x" if p in changed else item[p] for p in range(13)))
        for n, changed in enumerate(patterns)
    ]
    flags_df = flag_contaminated(
        create_documents_df(spark, rows),
        create_df(spark, ITEMS_SCHEMA, [(1, " ".join(item))]),
    )
    assert_rows(
        flags_df,
        [
            (n, len(changed) == 3, int(len(changed) == 3))
            for n, changed in enumerate(patterns)
        ],
    )


@pytest.mark.parametrize("large_benchmark", [False, True])
def test_overlaps_match_brute_force(spark, monkeypatch, large_benchmark):
    if large_benchmark:
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", 0)
        monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 2**14)
    rng = random.Random(1)
    items = [
        (n, " ".join(rng.choices("abc", k=length)))
        for n, length in enumerate([5, 6, 9, 10, 13, 25, 40])
    ]
    rows = [
        (n, " ".join(rng.choices("abc", k=rng.randrange(60)))) for n in range(200)
    ] + build_edge_case_rows()
    items += [(None, dict(rows)[2000][-150:]), (20, None), (21, ""), items[5]]
    overlaps_df = find_overlaps(
        create_documents_df(spark, rows), create_df(spark, ITEMS_SCHEMA, items)
    )
    expected = brute_force_matches(rows, items)
    assert (2000, None, 13) in expected and 50 < len(expected) < 400
    assert_rows(overlaps_df.select("doc_id", "item_id", "matched_words"), expected)


def test_locates_overlap_ignoring_case_and_punctuation(spark):
    item = [f"é{pos}" for pos in range(20)]
    text = " ".join(
        [*generate_words(random.Random(2), 30), ",\n".join(item).upper() + "!", "after"]
    )
    docs_df = create_documents_df(spark, [(1, text), (2, None), (None, "x")])
    benchmark_df = create_df(spark, ITEMS_SCHEMA, [(7, " ".join(item))])
    assert_rows(find_overlaps(docs_df, benchmark_df), [(1, 7, 13, 30, 49)])
    assert_rows(
        drop_contaminated(docs_df, benchmark_df), docs_df.filter("doc_id = 2").collect()
    )
    assert_rows(
        flag_contaminated(docs_df, benchmark_df.limit(0)),
        [(1, False, 0), (2, False, 0)],
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask fits"):
        SeedFamily(masks=("111111",))


def test_sample_corpus_contamination_matches_brute_force(spark):
    data_dir = scale_dir("sf0.001")
    rows = load_document_rows()
    items = [
        tuple(item.values())
        for item in run_sql(data_dir, "SELECT item_id, text FROM benchmark").to_pylist()
    ]
    contaminated_ids = [doc_id for doc_id, _, _ in brute_force_matches(rows, items)]
    assert contaminated_ids
    assert_rows(
        jobs.benchmark_contamination(spark, data_dir),
        [(n, n in contaminated_ids, contaminated_ids.count(n)) for n, _ in rows],
    )
