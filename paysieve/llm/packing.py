"""Pack tokenized documents into training sequences by multiway differencing (Karmarkar and Karp, 1982).

Documents are split into pieces, which are hash-partitioned into groups of bounded size. Within a group, differencing
assigns the pieces to windows of nearly equal load. Packing starts from a lower bound on the number of windows and adds
more whenever a window exceeds the capacity.
"""

from __future__ import annotations

import heapq
import math
from bisect import insort
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.llm.arrays import lengths_to_offsets, concat_ranges, rows_of, run_offsets
from paysieve.llm.batches import Columns, select_id_and_text, map_groups, map_texts
from paysieve.llm.tokenizing import TokenEncoder
from paysieve.llm.words import to_arrow_strings
from paysieve.sources.workspace import landed

CAPACITY = 1024
# Average number of pieces packed together. Larger groups would barely reduce padding.
PIECES_PER_GROUP = 8192
# After an attempt overflows, windows at least this full are closed, and the remaining window count grows at this rate.
CLOSING_FILL_RATIO = 0.9
WINDOW_GROWTH_RATE = 0.01

ID_BYTES = 4

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def tokenize_and_split(
    docs: DataFrame, encoder: TokenEncoder, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each row, append the EOS token, and split only where a piece would exceed ``capacity``.

    Each piece has ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, and its token
    ``ids`` as little-endian uint32. Empty text yields only the EOS token. Input rows are not deduplicated.
    """
    return map_texts(
        select_id_and_text(docs),
        partial(_tokenize_and_split_batch, encoder, capacity),
        _PIECES_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = PIECES_PER_GROUP
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and ``length``.

    Pieces in a sequence are contiguous from offset 0. Sequence ids are unique but not consecutive. Ties are broken by
    ``doc_id`` and ``start``, so the result is independent of partitioning when document ids are unique. Skewed ids with
    more than ``group_pieces`` duplicate rows are spread across all groups.
    """
    grouped = _assign_groups(pieces.drop("sequence_id", "offset"), group_pieces)
    schema = StructType(list(grouped.schema)).add("offset", "long")
    return map_groups(grouped, "sequence_id", partial(_pack_group, capacity), schema)


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, per-piece ``doc_ids`` and ``offsets``, and ``ids``.

    Token ids are padded to ``capacity`` unless the token count is a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.rpad(
            token_ids,
            padded_length * ID_BYTES,
            F.lit(pad_id.to_bytes(ID_BYTES, "little")),
        ).alias("ids"),
    )


def difference(lengths: list[int], n_windows: int) -> list[tuple[int, list[int]]]:
    """Partition items into at most ``n_windows`` windows, returned as (load, item indices) in ascending load order.

    Each item starts as its own partition, with all other windows empty. The two partitions with the largest spread
    between maximum and minimum load are merged, pairing the fullest window of one with the emptiest of the other,
    until one partition remains. Empty windows are not stored, and the smaller partition is merged into the larger.
    """
    heap = [(-length, item, [(length, [item])]) for item, length in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        large, small = (first, second) if len(first) >= len(second) else (second, first)
        overlap = max(0, len(large) + len(small) - n_windows)
        merged = [
            (load_a + load_b, items_a + items_b)
            for (load_a, items_a), (load_b, items_b) in zip(
                large[:overlap], reversed(small[:overlap])
            )
        ]
        del large[:overlap]
        for window in (*merged, *small[overlap:]):
            insort(large, window)
        min_load = large[0][0] if len(large) == n_windows else 0
        heapq.heappush(heap, (min_load - large[-1][0], tiebreaker, large))
    return heap[0][2] if heap else []


def fill_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """Return the item indices in each window, adding windows until none exceeds ``capacity``.

    Nearly full windows are closed after each attempt, and only the remaining items are repacked.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(f"A piece is longer than the capacity of {capacity}.")
    n_windows = max(
        math.ceil(sum(lengths) / capacity),
        sum(2 * length > capacity for length in lengths),
        1,
    )
    closed, remaining = [], list(range(len(lengths)))
    while remaining:
        windows = difference([lengths[item] for item in remaining], n_windows)
        min_load = CLOSING_FILL_RATIO * capacity if windows[-1][0] > capacity else 0
        accepted = [
            [remaining[i] for i in indices]
            for load, indices in windows
            if min_load <= load <= capacity
        ]
        closed += accepted
        remaining = sorted(set(remaining).difference(*accepted))
        n_windows = (
            math.floor((n_windows - len(accepted)) * (1 + WINDOW_GROWTH_RATE)) + 1
        )
    return closed


def _tokenize_and_split_batch(
    encoder: TokenEncoder, capacity: int, batch: pa.RecordBatch
) -> Columns:
    token_ids, offsets = encoder.encode(batch["text"])
    doc_tokens = np.diff(offsets)
    n_pieces = -(-doc_tokens // capacity)
    rows = rows_of(lengths_to_offsets(n_pieces))
    starts = concat_ranges(0, n_pieces) * capacity
    piece_offsets = np.append(offsets[rows] + starts, len(token_ids))
    piece_bytes = to_arrow_strings(
        token_ids.astype("<u4", copy=False).view(np.uint8),
        piece_offsets * ID_BYTES,
        pa.binary(),
    )
    return (
        batch["doc_id"].take(rows),
        starts,
        np.diff(piece_offsets),
        doc_tokens[rows],
        piece_bytes,
    )


def _assign_groups(pieces: DataFrame, group_pieces: int) -> DataFrame:
    """Hash-partition pieces into groups, each identified by its first ``sequence_id``."""
    key = F.xxhash64("doc_id", "start").alias("key")
    row_id = F.monotonically_increasing_id().alias("place")
    # Only the row id distinguishes duplicate pieces. Materialize it so that it stays stable across task retries.
    materialized = landed(pieces.select(F.struct("*").alias("piece"), key, row_id))
    skewed_keys = landed(
        materialized.groupBy("key").count().filter(F.col("count") > group_pieces)
    )
    partition_key = F.when(F.col("count").isNull(), F.col("key")).otherwise(
        F.xxhash64("place")
    )
    group_id = F.pmod(
        partition_key, F.lit(max(1, math.ceil(materialized.count() / group_pieces)))
    )
    return materialized.join(skewed_keys, "key", "left").select(
        "piece.*", F.shiftleft(group_id, 32).alias("sequence_id")
    )


def _pack_group(capacity: int, pieces: pa.Table) -> Columns:
    pieces = pieces.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
    )
    lengths = pieces["length"].to_numpy()
    window_ids = np.arange(len(pieces))
    # Full-length pieces sort first, and each gets its own window.
    n_full = np.count_nonzero(lengths == capacity)
    for window_id, items in enumerate(
        fill_windows(lengths[lengths != capacity].tolist(), capacity), n_full
    ):
        window_ids[n_full:][items] = window_id
    order = np.argsort(window_ids, kind="stable")
    token_offsets = lengths_to_offsets(lengths[order])
    window_bounds = run_offsets(window_ids[order])
    *columns, base_sequence_ids = pieces.take(order).columns
    return (
        *columns,
        base_sequence_ids.to_numpy() + window_ids[order],
        token_offsets[:-1]
        - np.repeat(token_offsets[window_bounds[:-1]], np.diff(window_bounds)),
    )
