"""NumPy helpers for ragged arrays and 64-bit hashes.

A ragged array is stored as a flat array plus ``offsets``: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``. Hashes are
signed 64-bit integers, as in Spark, and hash arithmetic wraps on overflow.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import zstandard

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15).view(np.int64)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_COMPRESSOR = zstandard.ZstdCompressor(level=1)
_DECOMPRESSOR = zstandard.ZstdDecompressor()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * _MULTIPLIERS[0]
    bits ^= bits >> 27
    bits *= _MULTIPLIERS[1]
    bits ^= bits >> 31
    return bits.view(np.int64)


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine two hashes element-wise into an order-sensitive hash."""
    return mix64(left * _INCREMENT + right)


def odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom odd multipliers that are deterministic across processes."""
    return combine_hashes(np.arange(1, count + 1), seed) | 1


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, width: int, seed: int = 0
) -> np.ndarray:
    """Compute a rolling hash of the ``width`` elements at each start index, in time independent of ``width``."""
    base = int(odd_multipliers(1, seed)[0])
    inverse = np.uint64(pow(base, -1, 2**64)).view(np.int64)
    prefix_sums = lengths_to_offsets(
        combine_hashes(hashes, seed) * np.cumprod(np.full(len(hashes), base))
    )
    return mix64(
        (prefix_sums[starts + width] - prefix_sums[starts])
        * np.cumprod(np.full(len(hashes), inverse))[starts]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def rows_of(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of every element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_to_rows(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Map flat positions in a ragged array to row indices."""
    return np.searchsorted(offsets, positions, "right") - 1


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array of integers or booleans."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into a single index array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start of every sliding window of ``width`` elements that fits within one row of a ragged array."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any ``[start, end)`` range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def row_chunks(offsets: np.ndarray, max_elements: int) -> Iterator[tuple[int, int]]:
    """Split a ragged array into row ranges of at most ``max_elements`` elements. An oversized row gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield start, end
        start = end


class Groups:
    """Sort-based grouping of rows by one or more key columns. Groups are in ascending key order."""

    def __init__(self, *keys: np.ndarray) -> None:
        self._order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
        self._offsets = run_offsets(*(key[self._order] for key in keys))

    def sizes(self) -> np.ndarray:
        """Return the number of rows in each group."""
        return np.diff(self._offsets)

    def any_row(self) -> np.ndarray:
        """Return the index of an arbitrary row from each group."""
        return self._order[self._offsets[:-1]]

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-row values into one value per group using ``ufunc``."""
        return ufunc.reduceat(values[self._order], self._offsets[:-1], dtype=np.int64)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Broadcast each group's value to its rows, in the original row order."""
        result = np.empty(len(self._order), values.dtype)
        result[self._order] = np.repeat(values, self.sizes())
        return result


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress integer columns. The first column is delta-encoded, which is compact when it is sorted.

    Each column is compressed by byte plane: the first byte of every value, then the second byte, and so on.
    """
    stream = _COMPRESSOR.compressobj()
    header, chunks = [len(columns)], []
    for column in (np.diff(columns[0], prepend=0), *columns[1:]):
        values = np.ascontiguousarray(column, "<i8").view("<u8")
        byte_width = (int(values.max(initial=0)).bit_length() + 7) // 8
        header += [len(values), byte_width]
        for plane in values.view(np.uint8).reshape(-1, 8).T[:byte_width]:
            chunks += [
                stream.compress(plane.copy()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([np.array(header, "<u4").tobytes(), *chunks, stream.flush()])


def unpack(packed: bytes) -> list[np.ndarray]:
    """Decompress the output of ``pack`` into 64-bit integer columns."""
    shapes = np.frombuffer(
        packed, "<u4", 2 * int.from_bytes(packed[:4], "little"), 4
    ).reshape(-1, 2)
    planes = np.frombuffer(
        _DECOMPRESSOR.decompressobj().decompress(packed[4 + shapes.nbytes :]), np.uint8
    )
    columns = []
    for length, byte_width in shapes.tolist():
        value_bytes = np.zeros((length, 8), np.uint8)
        for byte_index in range(byte_width):
            value_bytes[:, byte_index], planes = planes[:length], planes[length:]
        columns.append(value_bytes.view("<i8").ravel())
    return [np.cumsum(columns[0]), *columns[1:]]
