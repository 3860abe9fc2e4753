"""Recompression (Jeż, 2016): parse word sequences so that identical passages get identical interior symbols.

Each round has two steps. Block compression replaces each run of a repeated symbol with a new symbol. Pair compression
then classifies symbols as left or right by a hash bit, and merges each adjacent left-right pair. A new symbol's
``name`` is the hash of the symbols it replaces, so it is consistent across tasks without shuffling a dictionary.

Near its boundaries, the parse of a passage depends on the surrounding text. Each symbol therefore tracks its *context*:
the span of words inspected to build it. Wherever those words recur, the symbol recurs with the same context.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from paysieve.llm.arrays import (
    combine_hashes,
    mix64,
    odd_multipliers,
    run_offsets,
    window_hashes,
)

ROUNDS = 8
# Symbols spanning at least this many words rarely match by chance.
MIN_ANCHOR_WORDS = 6

_SIDE_MULTIPLIERS = odd_multipliers(ROUNDS, seed=3)
_NO_SYMBOL = np.iinfo(np.int64).max


class Symbols(NamedTuple):
    """Symbol hashes with their word spans (``start`` to ``end``) and context spans (``low`` to ``high``)."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, positions: np.ndarray) -> Symbols:
        """Return the symbols at the given positions."""
        return Symbols(*(column[positions] for column in self))


def recompress(word_hashes: np.ndarray) -> Iterator[Symbols]:
    """Parse a sequence of word hashes, yielding the symbols created at each step."""
    start = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, start, start + 1, start, start + 1)
    for multiplier in _SIDE_MULTIPLIERS if len(word_hashes) else ():
        symbols, new_indices = _merge_runs(symbols, word_hashes)
        yield symbols.take(new_indices)
        symbols, new_indices = _merge_pairs(symbols, multiplier)
        yield symbols.take(new_indices)


def window_anchors(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return an anchor hash per window of ``width`` words. Identical windows share it, and adjacent ones usually do.

    The anchor is the high-level symbol with the shortest context contained in the window. A window without one, such
    as a window within a long run, falls back to a hash of its own words.
    """
    min_ranks = np.full(len(word_hashes), _NO_SYMBOL)
    if len(starts):
        symbols = Symbols(*map(np.concatenate, zip(*recompress(word_hashes))))
        long_enough = symbols.end - symbols.start >= MIN_ANCHOR_WORDS
        fits_window = (
            (symbols.high - symbols.low <= width)
            & (symbols.low >= 0)
            & (symbols.high <= len(word_hashes))
        )
        symbols = symbols.take(np.flatnonzero(long_enough & fits_window))
        hash_bits = 62 - width.bit_length()
        ranks = (symbols.high - symbols.low).astype(
            np.int64
        ) << hash_bits | symbols.name & (2**hash_bits - 1)
        _apply_range_minimum(
            min_ranks, np.maximum(symbols.high - width, 0), symbols.low + 1, ranks
        )
    anchors = min_ranks[starts]
    is_missing = anchors == _NO_SYMBOL
    anchors[is_missing] = window_hashes(word_hashes, starts[is_missing], width)
    return mix64(anchors)


def _extend_context(
    symbols: Symbols, needs_left: np.ndarray, needs_right: np.ndarray
) -> Symbols:
    """Extend the context of symbols that depend on a neighbor. At either end, it may exceed the sequence bounds."""
    low = symbols.low.copy()
    high = symbols.high.copy()
    for current, neighbor, mask in (
        (np.s_[1:], np.s_[:-1], needs_left),
        (np.s_[:-1], np.s_[1:], needs_right),
    ):
        low[current] -= (
            np.maximum(low[current] - symbols.low[neighbor], 0) * mask[current]
        )
        high[current] += (
            np.maximum(symbols.high[neighbor] - high[current], 0) * mask[current]
        )
    low[0] -= needs_left[0]
    high[-1] += needs_right[-1]
    return symbols._replace(low=low, high=high)


def _merge_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    # Comparing one word is usually enough to show that a neighboring symbol differs, which keeps the context short.
    first = word_hashes.take(symbols.start)
    last = word_hashes.take(symbols.end - 1)
    name, start, end, low, high = _extend_context(
        symbols, last == np.roll(last, 1), first == np.roll(first, -1)
    )
    offsets = run_offsets(name)
    run_starts = offsets[:-1]
    run_lengths = np.diff(offsets)
    merged = Symbols(
        name, start, end, np.minimum(low, start - 1), np.maximum(high, end + 1)
    ).take(run_starts)
    new_indices = np.flatnonzero(run_lengths > 1)
    repeat_indices = np.flatnonzero(name[1:] == name[:-1]) + 1
    run_indices = np.repeat(new_indices, run_lengths[new_indices] - 1)
    merged.name[new_indices] = combine_hashes(
        ~merged.name[new_indices], run_lengths[new_indices]
    )
    np.maximum.at(merged.end, run_indices, end[repeat_indices])
    np.minimum.at(merged.low, run_indices, low[repeat_indices])
    np.maximum.at(
        merged.high,
        run_indices,
        np.maximum(high[repeat_indices], end[repeat_indices] + 1),
    )
    return merged, new_indices


def _merge_pairs(symbols: Symbols, multiplier: np.int64) -> tuple[Symbols, np.ndarray]:
    is_left = symbols.name * multiplier < 0
    symbols = _extend_context(symbols, ~is_left, is_left)
    is_pair_end = np.concatenate([[False], is_left[:-1] & ~is_left[1:]])
    merged = symbols.take(np.flatnonzero(~is_pair_end))
    right_indices = np.flatnonzero(is_pair_end)
    new_indices = right_indices - np.arange(1, len(right_indices) + 1)
    merged.name[new_indices] = combine_hashes(
        merged.name[new_indices], symbols.name[right_indices]
    )
    merged.end[new_indices] = symbols.end[right_indices]
    return merged, new_indices


def _apply_range_minimum(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, limits: np.ndarray
) -> None:
    """Cap the values in each range at its limit, in place.

    Uses a reverse sparse table: each range is covered by two power-of-two spans, which are halved at each level.
    """
    levels = np.frexp(ends - starts)[1] - 1
    for level in range(levels.max(initial=0), -1, -1):
        range_indices = np.flatnonzero(levels == level)
        np.minimum.at(values, starts[range_indices], limits[range_indices])
        np.minimum.at(values, ends[range_indices] - 2**level, limits[range_indices])
        if half := 2**level // 2:
            values[half:] = np.minimum(values[half:], values[:-half])
