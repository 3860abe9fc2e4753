"""Test that anchor-based blocking misses no pairs and yields the same components as brute force."""

import random
from functools import reduce
from operator import xor

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from paysieve.llm import components, jobs, simhash
from paysieve.llm.components import connected_components
from paysieve.llm.simhash import (
    anchor_flip_masks,
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from paysieve.sources.workspace import landed
from tests.llm.corpora import (
    create_documents_df,
    drop_null_ids,
    build_edge_case_rows,
    load_document_rows,
)
from tests.support import assert_rows, create_df, scale_dir


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[start : start + 3] for start in range(len(words) - 2)] or [
        words
    ] * bool(words)
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        2**bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def brute_force_components(fingerprints, max_distance=3):
    ids, values = np.array([n for n, _ in fingerprints]), np.array(
        [bits for _, bits in fingerprints], np.uint64
    )
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    while not np.array_equal(
        min_neighbor_ids := np.where(adjacency, ids, ids[:, None]).min(axis=1), ids
    ):
        ids = min_neighbor_ids
    return [(*row, component) for row, component in zip(fingerprints, ids.tolist())]


def test_anchor_flip_masks_cover_every_word_within_one_bit():
    assert anchor_flip_masks(1) == [
        [0, 1],
        *([2**position] for position in range(1, 32)),
    ]
    assert [masks[0] for masks in anchor_flip_masks(2)] == [
        masks[0] for masks in anchor_flip_masks(1)
    ]


@pytest.mark.parametrize(("distance", "tile_side"), [(3, 7), (4, 512)])
def test_group_fingerprints_matches_brute_force(spark, distance, tile_side):
    rng = random.Random(distance)

    def flip_random_bits(bits, count, positions=range(64)):
        return reduce(
            xor, (2**position for position in rng.sample(positions, count)), bits
        )

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(600))]
    values = centres + [
        flip_random_bits(centre, rng.choice([0, 1, 2, 3, 3, 3, 4, 4, 5]))
        for centre in centres
    ]
    values += [flip_random_bits(centres[2], 6, range(0, 64, 3)) for _ in range(300)]
    values += [flip_random_bits(centres[3], 4, range(32)) for _ in range(200)]
    fingerprints = list(enumerate(rng.sample(values, len(values))))
    fingerprints_df = create_df(
        spark,
        "doc_id long, fingerprint long",
        [(n, to_signed_int64(bits)) for n, bits in fingerprints],
    )
    expected = [
        (n, to_signed_int64(bits), component)
        for n, bits, component in brute_force_components(fingerprints, distance)
    ]
    assert_rows(group_fingerprints(fingerprints_df, distance, tile_side), expected)


def test_connected_components_resolves_long_chain_and_large_star_across_tasks(
    spark, many_tasks
):
    chain = random.Random(1).sample(range(-300, 300), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, n) for n in range(1000, 2000)),
        (9000, 9000),
    ]
    expected = [
        *((n, -300) for n in range(-299, 300)),
        *((n, 1000) for n in [*range(1001, 2000), 5000]),
    ]
    assert_rows(
        connected_components(create_df(spark, "node long, parent long", edges)),
        expected,
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = [
        *build_edge_case_rows(),
        (1, "ONE"),
        (2, "É"),
        (3, "é"),
        *((n, "a third are copies") for n in range(10, 25)),
    ]
    docs_df = create_documents_df(spark, rows)
    expected = brute_force_components(
        [(n, fingerprint(text)) for n, text in drop_null_ids(rows)]
    )
    assert_rows(
        near_duplicate_groups(docs_df),
        [(n, to_signed_int64(bits), component) for n, bits, component in expected],
    )
    assert spark.range(1).select(F.xxhash64(F.lit("one"))).first()[
        0
    ] == to_signed_int64(fingerprint("ONE"))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    sorted_rows = sorted(drop_null_ids(rows), key=lambda row: row[0])
    groups = brute_force_components(
        [(index, fingerprint(text)) for index, (_, text) in enumerate(sorted_rows)]
    )
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [sorted_rows[index] for index, _, component in groups if index == component],
    )


def test_texts_sharing_a_doc_id_are_deduplicated_independently(spark):
    duplicate = "a text that comes twice"
    unique = "this one is like no other"
    other = "yet more words in a row"
    docs_df = create_documents_df(
        spark,
        [(1, duplicate), (2, duplicate), (2, unique), (2, other), *[(2, other)] * 20],
    )
    assert_rows(
        drop_near_duplicates(docs_df).select("doc_id", "text"),
        [(1, duplicate), (2, unique), (2, other)],
    )


def test_near_duplicates_job_matches_brute_force_on_sample_data(spark):
    expected = brute_force_components(
        [(n, fingerprint(text)) for n, text in load_document_rows("sf0.01")]
    )
    actual_df = jobs.near_duplicates(spark, scale_dir("sf0.01"))
    assert_rows(
        actual_df, [(n, f"{bits:016x}", component) for n, bits, component in expected]
    )


@pytest.fixture
def stored_tables(monkeypatch, configure):
    """Enable automatic broadcast joins and capture the intermediate DataFrames the search materializes."""
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    tables = []
    for module in (components, simhash):
        monkeypatch.setattr(
            module, "landed", lambda df: tables.append(df) or landed(df)
        )
    return tables


def broadcasts(table):
    return "BroadcastExchange" in table._jdf.queryExecution().executedPlan().toString()


def test_drop_near_duplicates_does_not_broadcast(spark, stored_tables):
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, [(1, "one text"), (2, "one text"), (3, "another")])
    )
    assert not any(map(broadcasts, [*stored_tables, deduplicated_df]))


def test_near_duplicate_groups_does_not_broadcast(spark, stored_tables):
    groups_df = near_duplicate_groups(
        create_documents_df(spark, [(1, "one text"), (2, "one text"), (3, "another")])
    )
    assert not any(map(broadcasts, [*stored_tables, groups_df]))
