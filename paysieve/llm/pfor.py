"""Patched frame-of-reference (PFOR) encoding of uint32 values (Zukowski et al., 2006), in blocks of 128.

Each block stores its minimum and each value's offset from it, bit-packed at a width that fits 90% of the offsets. The
high bits of the rest are stored in an exception list. The block layout in bytes, with all integers little-endian:

    4                minimum value
    1, 1, 1          bit width, exception count, and bytes per exception for the high bits
    16 per bit       bit planes of all 128 offsets, least significant first, up to the bit width
    1 per exception  position of the exception in the block
    remainder        high bits of each exception
"""

from __future__ import annotations

import math

import numpy as np

from paysieve.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128
PERCENTILE = 90

_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
_PLANE_BYTES = BLOCK_SIZE // 8


def encode(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode values and return the bytes and block offsets. The last block is padded with the last value."""
    blocks = np.concatenate(
        [values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE)], dtype="<u4"
    ).reshape(-1, BLOCK_SIZE)
    header = np.zeros(len(blocks), _HEADER)
    header["minimum"] = blocks.min(axis=1)
    blocks -= header["minimum"][:, None].copy()
    rank = max(1, math.ceil(BLOCK_SIZE * percentile / 100)) - 1
    header["width"] = _bit_length(np.sort(blocks, axis=1)[:, rank])
    high_bits = blocks >> header["width"][:, None].astype(np.uint32)
    rows, cols = np.divmod(np.flatnonzero(high_bits != 0), BLOCK_SIZE)
    header["exceptions"] = np.bincount(rows, minlength=len(blocks))
    header["high_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    used_mask, (header_bytes, planes, positions, patches), buffer = _block_layout(
        header
    )
    header_bytes[:] = header.view(np.uint8).reshape(header_bytes.shape)
    byte_planes = np.ascontiguousarray(
        blocks.view(np.uint8).reshape(-1, 4).T[: -(-_max_bit_width(header) // 8)]
    )
    for bit in range(_max_bit_width(header)):
        packed = np.packbits(byte_planes[bit // 8] & 2 ** (bit % 8), bitorder="little")
        planes[:, bit * _PLANE_BYTES : (bit + 1) * _PLANE_BYTES] = packed.reshape(
            -1, _PLANE_BYTES
        )
    exception_indices = concat_ranges(0, header["exceptions"])
    positions[rows, exception_indices] = cols
    patches[rows[:, None], 4 * exception_indices[:, None] + np.arange(4)] = (
        high_bits[rows, cols].view(np.uint8).reshape(-1, 4)
    )
    return buffer[used_mask], lengths_to_offsets(np.count_nonzero(used_mask, axis=1))


def decode(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode all values in consecutive blocks, given their bytes and each block's start offset."""
    header = data[starts[:, None] + np.arange(_HEADER.itemsize)].view(_HEADER).ravel()
    used_mask, (_, planes, positions, patches), buffer = _block_layout(header)
    buffer[used_mask] = data
    byte_planes = np.zeros((4, len(header), BLOCK_SIZE), np.uint8)
    for bit in range(_max_bit_width(header)):
        packed = planes[:, bit * _PLANE_BYTES : (bit + 1) * _PLANE_BYTES]
        byte_planes[bit // 8] |= np.unpackbits(packed, bitorder="little").reshape(
            -1, BLOCK_SIZE
        ) * np.uint8(2 ** (bit % 8))
    blocks = np.stack(byte_planes, axis=2).view("<u4").reshape(-1, BLOCK_SIZE)
    rows = np.repeat(np.arange(len(header)), header["exceptions"])
    exception_indices = concat_ranges(0, header["exceptions"])
    high_bits = (
        patches[rows[:, None], 4 * exception_indices[:, None] + np.arange(4)]
        .view("<u4")
        .ravel()
    )
    blocks[rows, positions[rows, exception_indices]] |= (
        high_bits << header["width"][rows]
    )
    return (blocks + header["minimum"][:, None].copy()).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _max_bit_width(header: np.ndarray) -> int:
    return int(header["width"].max(initial=0))


def _block_layout(
    header: np.ndarray,
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Allocate a padded buffer with one row per block. Return the used-byte mask, four section views and the buffer."""
    width, exceptions, high_bytes = (
        header[name][:, None] for name in _HEADER.names[1:]
    )
    exception_mask = np.arange(int(exceptions.max(initial=0))) < exceptions
    section_masks = [
        np.ones((len(header), _HEADER.itemsize), bool),
        np.repeat(np.arange(_max_bit_width(header)) < width, _PLANE_BYTES, axis=1),
        exception_mask,
        np.repeat(exception_mask, 4, axis=1)
        & np.tile(np.arange(4) < high_bytes, exception_mask.shape[1]),
    ]
    used_mask = np.hstack(section_masks)
    buffer = np.zeros(used_mask.shape, np.uint8)
    return (
        used_mask,
        np.hsplit(buffer, np.cumsum([mask.shape[1] for mask in section_masks[:-1]])),
        buffer,
    )
