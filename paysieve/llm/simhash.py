"""Cluster near-duplicate documents with an anchor-point similarity join on SimHash fingerprints (Afrati et al., 2014).

The anchors are the codewords of a covering code. A fingerprint's *home* is the anchor that covers it, and it is
replicated as a *visitor* to every anchor within the covering radius plus the distance threshold. Two fingerprints
within the threshold each reach the other's home anchor, so comparing homes with visitors per anchor finds every edge.

Over all 64 bits, that radius would contain thousands of anchors. However, fingerprints within Hamming distance three
differ by at most one bit in one of their halves. Each half is therefore covered separately, using the radius-one
Hamming code with one free bit, which replicates a fingerprint to about 33 anchors in total.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from paysieve.functions.columns import literal_array
from paysieve.llm.arrays import lengths_to_offsets, concat_ranges, row_chunks, rows_of
from paysieve.llm.batches import Columns, select_id_and_text, map_partitions, map_texts
from paysieve.llm.components import (
    EDGES_SCHEMA,
    Edges,
    connected_components,
    contract_edges,
)
from paysieve.llm.whole_rows import (
    TEXT_KEY,
    key_by_text,
    text_hash,
    deduplicate_by_text_key,
)
from paysieve.llm.words import normalize_whitespace, split_words
from paysieve.operators.skew import SALT, with_salt, salted_join
from paysieve.sources.workspace import landed

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

HALF_BITS = 32
COVERING_RADIUS = 1
# Skewed anchors are split into tiles of about this many homes by this many visitors to spread them across tasks.
TILE_SIZE = 512

_COMPARISONS_PER_BATCH = 2**19
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and the SimHash ``fingerprint``, a signed 64-bit integer, for every row.

    Text is ASCII-lowercased and split on ASCII whitespace, and each word shingle is joined with spaces and hashed with
    XXH64. A bit is set if it is set in more than half of the hashes, so a tie gives 0. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    return map_texts(
        select_id_and_text(docs),
        partial(_fingerprint_batch, shingle_words),
        "doc_id long, fingerprint long",
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicate rows.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    minimum ``doc_id`` in the connected component. Texts with no words are matched like any others.
    """
    return group_fingerprints(
        landed(compute_fingerprints(docs, shingle_words)), max_distance
    )


def group_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``.

    Fingerprints are deduplicated before the similarity join.
    """
    components = landed(
        _find_component_roots(df, F.col("doc_id"), max_distance, tile_size)
    )
    min_ids = components.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = salted_join(components, min_ids, "root", ["node"]).select(
        F.col("node").alias("fingerprint"), "component_id"
    )
    return salted_join(df, labels, "fingerprint", ["doc_id"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the lowest ``doc_id``, preserving all columns.

    Different texts that share an id are treated as separate documents. Ties within a group are broken by the lowest
    text hash, then by the remaining columns.
    """
    schema = "doc_id long, text_hash long, fingerprint long"
    fingerprints = map_texts(
        select_id_and_text(docs, text_hash()),
        partial(_fingerprint_batch, shingle_words),
        schema,
    )
    components = _find_component_roots(
        fingerprints, F.struct(*TEXT_KEY), max_distance, TILE_SIZE
    )
    min_keys = (
        components.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    )
    deduped = deduplicate_by_text_key(key_by_text(docs)).join(
        min_keys.hint("shuffle_hash"), list(TEXT_KEY), "left_semi"
    )
    return deduped.select("document.*")


def anchor_flip_masks(radius: int) -> list[list[int]]:
    """Return, for each syndrome, the XOR masks with at most ``radius`` set bits that produce a codeword.

    The syndrome of a word is the XOR of the positions of its set bits. Codewords have syndrome 0.
    """
    masks = [[] for _ in range(HALF_BITS)]
    for weight in range(radius + 1):
        for positions in combinations(range(HALF_BITS), weight):
            masks[reduce(xor, positions, 0)].append(
                sum(2**position for position in positions)
            )
    return masks


def _fingerprint_batch(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    words = normalize_whitespace(split_words(pc.ascii_lower(batch["text"])))
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    first = concat_ranges(words.offsets[:-1], n_shingles)
    row_indices = rows_of(lengths_to_offsets(n_shingles))
    last = first + np.minimum(n_words, shingle_words)[row_indices] - 1
    data = words.data.tobytes()
    spans = zip(memoryview(words.starts[first]), memoryview(words.ends[last]))
    hashes = np.fromiter(
        (xxh64_intdigest(data[start:end], HASH_SEED) for start, end in spans),
        "<u8",
        len(first),
    )
    bit_counts = [
        np.bincount(row_indices * 256 + byte, minlength=len(batch) * 256).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = np.packbits(
        2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
    )
    return *batch.drop_columns("text").columns, bits.view("<i8").ravel()


def _find_component_roots(
    fingerprints: DataFrame, doc_key: Column, max_distance: int, tile_size: int
) -> DataFrame:
    """Return each distinct fingerprint (``node``), its minimum ``doc_key`` (``first``) and its component ``root``."""
    nodes = landed(
        fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min(doc_key).alias("first")
        )
    )
    tiles = _build_tiles(_assign_anchors(nodes, max_distance), tile_size)
    edges = map_partitions(
        tiles,
        lambda batches: contract_edges(_compare_tiles(max_distance, batches)),
        EDGES_SCHEMA,
    )
    joined = nodes.join(connected_components(edges).hint("merge"), "node", "left")
    return joined.select("node", "first", F.coalesce("parent", "node").alias("root"))


def _syndrome(half: Column) -> Column:
    bits = range((HALF_BITS - 1).bit_length())
    parity_masks = (
        sum(2**position for position in range(HALF_BITS) if position >> bit & 1)
        for bit in bits
    )
    return sum(
        F.bit_count(half.bitwiseAND(mask)) % 2 * 2**bit
        for bit, mask in zip(bits, parity_masks)
    )


def _assign_anchors(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Explode each fingerprint into one row per nearby anchor.

    The first mask of a syndrome flips the fewest bits and gives the home anchor.
    """
    # Set an extra high bit on the upper half so that anchors from the two halves cannot collide.
    halves = F.array(
        F.col("node").bitwiseAND(2**HALF_BITS - 1),
        F.shiftrightunsigned("node", HALF_BITS) + 2**HALF_BITS,
    )
    masks = literal_array(
        anchor_flip_masks(COVERING_RADIUS + max_distance // 2), "array<long>"
    )
    return (
        nodes.select("node", F.explode(halves).alias("half"))
        .select(
            "node",
            "half",
            F.posexplode(masks[_syndrome(F.col("half"))]).alias("rank", "step"),
        )
        .select(
            "node",
            F.col("half").bitwiseXOR(F.col("step")).alias("anchor"),
            (F.col("rank") == 0).alias("is_home"),
        )
    )


def _build_tiles(assignments: DataFrame, tile_size: int) -> DataFrame:
    """Build bounded-size lists of ``homes`` and ``visitors`` that cover every home-visitor pair of each anchor."""
    assignments = with_salt(assignments, ["node"])
    anchor_window = Window.partitionBy("anchor")
    anchor_counts = (
        assignments.groupBy("anchor", SALT)
        .agg(F.count_if("is_home").alias("homes"), F.count("*").alias("visitors"))
        .withColumns(
            {name: F.sum(name).over(anchor_window) for name in ("homes", "visitors")}
        )
        .filter((F.col("homes") > 0) & (F.col("visitors") > 1))
    )
    n_rows, n_columns = (
        F.ceil(F.col(name) / tile_size) for name in ("homes", "visitors")
    )
    tile_row, tile_column = (
        F.pmod(F.xxhash64("node", "anchor"), count) for count in (n_rows, n_columns)
    )

    def make_entry(row: Column, column: Column, as_home: bool) -> Column:
        return F.struct(
            (row * n_columns + column).alias("tile"), F.lit(as_home).alias("as_home")
        )

    visitor_entries = F.transform(
        F.sequence(F.lit(0), n_rows - 1),
        lambda row: make_entry(row, tile_column, False),
    )
    home_entries = F.transform(
        F.sequence(F.lit(0), n_columns - 1),
        lambda column: make_entry(tile_row, column, True),
    )
    tile_entries = F.when(
        F.col("is_home"), F.concat(visitor_entries, home_entries)
    ).otherwise(visitor_entries)
    # Prevent a broadcast join: Spark estimates both sides from the fingerprint file, far below their exploded size.
    return (
        assignments.join(anchor_counts.hint("merge"), ["anchor", SALT])
        .select("anchor", "node", F.inline(tile_entries))
        .groupBy("anchor", "tile")
        .agg(
            F.collect_list(F.when(F.col("as_home"), F.col("node"))).alias("homes"),
            F.collect_list(F.when(~F.col("as_home"), F.col("node"))).alias("visitors"),
        )
        .select("homes", "visitors")
    )


def _compare_tiles(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Edges]:
    for batch in batches:
        homes, visitors = (
            batch[name].flatten().to_numpy() for name in ("homes", "visitors")
        )
        tile_indices = rows_of(
            lengths_to_offsets(batch["homes"].value_lengths().to_numpy())
        )
        visitor_counts = batch["visitors"].value_lengths().to_numpy()
        starts = lengths_to_offsets(visitor_counts)[tile_indices]
        lengths = visitor_counts[tile_indices]
        for start, end in row_chunks(
            lengths_to_offsets(lengths), _COMPARISONS_PER_BATCH
        ):
            chunk = slice(start, end)
            left = np.repeat(homes[chunk], lengths[chunk])
            right = visitors[concat_ranges(starts[chunk], lengths[chunk])]
            # Every matching pair appears in both orders, so keep only one.
            is_match = (left < right) & (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            )
            yield left[is_match], right[is_match]
