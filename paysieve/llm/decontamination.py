"""Detect benchmark contamination in training documents using spaced seeds, which tolerate word substitutions.

A mask such as ``11100111`` hashes the words at its 1 positions and ignores the rest. Each mask is applied at every
position of the benchmark items and documents, the two sides are joined on the hash, and the words around each hit are
compared. The masks are chosen so that at least one avoids any allowed set of substitutions, so no overlap is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.arrays import odd_multipliers, positions_to_rows
from paysieve.llm.batches import (
    Columns,
    select_id_and_text,
    map_partitions,
    text_batches,
    text_or_empty,
)
from paysieve.llm.whole_rows import skew_join, key_by_text
from paysieve.llm.words import Spans, split_normalized_words
from paysieve.operators.skew import salted_join
from paysieve.sources.workspace import landed

# Broadcast up to this many benchmark seeds (about 300 bytes each). Above this, use a salted shuffle join.
MAX_BROADCAST_SEEDS = 100_000
# Cap the Bloom filter at 32 MiB. A fuller filter sends more false positives to the join, but has no false negatives.
MAX_FILTER_BITS = 2**28
FILTER_BITS_PER_SEED = 256

_SEEDS_SCHEMA = "id long, n_words long, position long, seed long, around array<long>"
_SEEDS_PER_BATCH = 2**15


@dataclass(frozen=True)
class SeedFamily:
    """Spaced seed masks that detect any ``window`` of aligned words with at most ``substitutions`` mismatches."""

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = (
        "111111",
        "11100111",
        "101101101",
        "110101011",
        "1110000000111",
    )

    def __post_init__(self) -> None:
        if self.window > 32 or any(
            mask[0] != "1" or mask[-1] != "1" for mask in self.masks
        ):
            raise ValueError(
                "A window has at most 32 words, and a mask begins and ends with 1."
            )
        placements = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            pattern = sum(2**position for position in mismatches)
            if all(placement & pattern for placement in placements):
                raise ValueError(
                    f"No mask fits between the substitutions {pattern:0{self.window}b}."
                )


@dataclass(frozen=True)
class _BloomFilter:
    """Bloom filter that sets two bits per benchmark seed, used to drop nearly all document seeds before the join."""

    cells: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame, count: int) -> _BloomFilter:
        n_bits = min(
            MAX_FILTER_BITS, 2 ** (FILTER_BITS_PER_SEED * (count + 1)).bit_length()
        )
        bit_indices = F.array(
            *(F.shiftright("seed", shift).bitwiseAND(n_bits - 1) for shift in (0, 32))
        )
        nonzero_cells = (
            seeds.select(F.explode(bit_indices).alias("place"))
            .groupBy(F.shiftright("place", 6).alias("cell"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(place & 63))")).alias("bits"))
            .toArrow()
        )
        cells = np.zeros(n_bits // 64, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(cells)

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(self._is_set(seeds))
        return candidates[self._is_set(seeds[candidates] >> 32)]

    def _is_set(self, hashes: np.ndarray) -> np.ndarray:
        return (
            self.cells[(hashes >> 6) & (len(self.cells) - 1)] >> (hashes & 63) & 1 == 1
        )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Return one row per overlapping pair of document (``doc_id``) and benchmark item (``item_id``).

    With the default family, a pair overlaps if some alignment has 10 matching words within 13 positions, ignoring case
    and ASCII punctuation. Items of 6 to 9 words must match in full. Shorter items are insufficient evidence and never
    match. Items without an id are reported with a null ``item_id``. Rows with the same id are treated as one.

    ``matched_words`` is the maximum number of matching words in any window. ``first_word`` and ``last_word`` are the
    zero-based document positions of the outermost matching words around the hits.
    """
    item_texts = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty()
    ).distinct()
    item_seeds = landed(
        map_partitions(
            item_texts, partial(_generate_seed_rows, family, None), _SEEDS_SCHEMA
        )
    )
    seed_count = item_seeds.count()
    doc_seeds = map_partitions(
        select_id_and_text(docs),
        partial(_generate_seed_rows, family, _BloomFilter.of(item_seeds, seed_count)),
        _SEEDS_SCHEMA,
    )

    item_seeds = item_seeds.selectExpr(
        "seed", "id AS item_id", "n_words AS item_words", "around AS item_around"
    )
    if seed_count <= MAX_BROADCAST_SEEDS:
        pairs = doc_seeds.join(F.broadcast(item_seeds), "seed")
    else:
        pairs = salted_join(landed(doc_seeds), item_seeds, "seed", ["id"])

    radius = family.window - 1
    match_bits = F.expr(
        " + ".join(
            f"if(around[{n}] = item_around[{n}], {2**n}L, 0L)"
            for n in range(2 * radius + 1)
        )
    )
    pairs = pairs.select(
        F.col("id").alias("doc_id"),
        "item_id",
        "item_words",
        "position",
        match_bits.alias("equal"),
    )
    match_bits = F.col("equal")
    # Count matches in each window that contains the seed start, then explode to one row per window.
    match_counts = F.array(
        *(
            F.bit_count(match_bits.bitwiseAND(2**family.window - 1 << n))
            for n in range(family.window)
        )
    )
    return (
        pairs.withColumn("matched", F.explode(match_counts))
        .filter(
            F.col("matched")
            >= F.least(F.lit(family.window - family.substitutions), "item_words")
        )
        .groupBy("doc_id", "item_id")
        .agg(
            F.max("matched").alias("matched_words"),
            F.min(F.col("position") - radius + _lowest_set_bit(match_bits)).alias(
                "first_word"
            ),
            F.max(F.col("position") - radius + _highest_set_bit(match_bits)).alias(
                "last_word"
            ),
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and the number of overlapping items, ``n_items``."""
    overlap_counts = find_overlaps(docs, benchmark, family).groupBy("doc_id").count()
    joined = skew_join(
        select_id_and_text(docs).select("doc_id"), overlap_counts, ["doc_id"], "left"
    )
    return joined.selectExpr(
        "doc_id", "count IS NOT NULL AS contaminated", "coalesce(count, 0) AS n_items"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Drop documents that overlap a benchmark item, preserving all columns. Rows sharing an id are dropped together."""
    # Materialize so that Spark knows the table size and can broadcast it if it is small.
    contaminated_ids = landed(
        find_overlaps(docs, benchmark, family).select("doc_id").distinct()
    )
    return skew_join(
        key_by_text(docs), contaminated_ids, ["doc_id"], "left_anti"
    ).select("document.*")


def _lowest_set_bit(bits: Column) -> Column:
    return F.bit_count(bits.bitwiseAND(-bits) - 1)


def _highest_set_bit(bits: Column) -> Column:
    return F.length(F.bin(bits)) - 1


def _generate_seed_rows(
    family: SeedFamily, wanted: _BloomFilter | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each seed with the word hashes around its start, applying the ``wanted`` Bloom filter if given."""
    for batch in text_batches(batches):
        words = split_normalized_words(batch["text"])
        starts_and_seeds = np.concatenate(
            [_hash_seeds(mask, words, wanted) for mask in family.masks], axis=1
        )
        for offset in range(0, starts_and_seeds.shape[1], _SEEDS_PER_BATCH):
            starts, seeds = starts_and_seeds[:, offset : offset + _SEEDS_PER_BATCH]
            rows = positions_to_rows(words.offsets, starts)
            text_starts = words.offsets[rows]
            text_ends = words.offsets[rows + 1]
            context_positions = starts[:, None] + np.arange(
                1 - family.window, family.window
            )
            # Pad items with 0 and documents with 1 so that out-of-bounds positions never match.
            in_bounds = (context_positions >= text_starts[:, None]) & (
                context_positions < text_ends[:, None]
            )
            context = np.where(
                in_bounds,
                words.hashes.take(context_positions, mode="clip"),
                int(wanted is not None),
            )
            context_lists = pa.ListArray.from_arrays(
                np.arange(len(starts) + 1) * context.shape[1], context.ravel()
            )
            yield batch[0].take(
                rows
            ), text_ends - text_starts, starts - text_starts, seeds, context_lists


def _hash_seeds(
    mask: str, words: Spans, wanted: _BloomFilter | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions where the mask fits within a single text, and the seed hash at each one."""
    shifts = [shift for shift, bit in enumerate(mask) if bit == "1"]
    factors = odd_multipliers(len(shifts), seed=int(mask, 2))
    count = max(len(words) - len(mask) + 1, 0)
    seeds = sum(
        words.hashes[shift : shift + count] * factor
        for shift, factor in zip(shifts, factors)
    )
    starts = np.arange(count) if wanted is None else wanted.passing(seeds)
    starts = starts[
        starts + len(mask)
        <= words.offsets[positions_to_rows(words.offsets, starts) + 1]
    ]
    return starts, seeds[starts]
