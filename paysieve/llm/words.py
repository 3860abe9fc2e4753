"""Split batches of text into words, represented as UTF-8 byte spans to avoid creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from paysieve.llm.arrays import combine_hashes, mix64, lengths_to_offsets

SPACE = ord(" ")

# Spans up to this many bytes use vectorized hashing, eight bytes at a time. Longer ones are rare and hashed in a loop.
_SHORT_SPAN = 48
_PREFIX_BYTE_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
).view(np.int64)


def text_bytes(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a ragged byte array, each wrapped in ``before`` and ``after``. Nulls are treated as empty."""
    wrapped = pc.binary_join_element_wise(
        before, texts.cast(pa.string()), after, "", null_handling="replace"
    )
    offsets = np.frombuffer(wrapped.buffers()[1], np.int32, len(wrapped) + 1).astype(
        np.int64
    )
    return np.frombuffer(wrapped.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def to_arrow_strings(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Convert a ragged byte array to an Arrow string or binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | (data - np.uint8(9) < 5)


def disjoint_range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside the given ranges, which must be sorted and disjoint."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) & 1 == 1, np.diff(boundaries))


@dataclass(frozen=True)
class Spans:
    """Byte ranges into the concatenated texts in ``data``. Text ``i`` has spans ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of the first span of each text."""
        return np.searchsorted(self.starts, self.text_offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of the bytes of each span."""
        lengths = self.ends - self.starts
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        int64_view = np.ndarray(len(self.data), "<i8", padded, strides=(1,))
        hashes = combine_hashes(
            lengths,
            int64_view[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)],
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_SPAN, 8):
            remaining = lengths[pending] - offset
            chunk = (
                int64_view[self.starts[pending] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for span in pending:
            hashes.view(np.uint64)[span] = xxh64_intdigest(
                self.data[self.starts[span] : self.ends[span]]
            )
        return hashes

    def take(self, selection: np.ndarray) -> Spans:
        """Select spans by boolean mask or by index."""
        return Spans(
            self.data, self.text_offsets, self.starts[selection], self.ends[selection]
        )

    def strings(self) -> list[str]:
        """Decode each span to a string."""
        data = self.data.tobytes()
        ranges = zip(self.starts.tolist(), self.ends.tolist())
        return [data[start:end].decode(errors="replace") for start, end in ranges]


def split_words(texts: pa.Array) -> Spans:
    """Split texts on ASCII whitespace. A space is appended to each text in the returned ``data``."""
    data, offsets = text_bytes(texts, after=" ")
    return _runs(data, offsets, ~is_space(data))


def split_normalized_words(texts: pa.Array) -> Spans:
    """Lowercase the texts and split them on non-alphanumeric ASCII characters."""
    data, offsets = text_bytes(pc.utf8_lower(texts), after=" ")
    letters = data - np.uint8(ord("a")) < 26
    digits = data - np.uint8(ord("0")) < 10
    return _runs(data, offsets, letters | digits | (data > 127))


def _runs(data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray) -> Spans:
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    return Spans(data, offsets, boundaries[0::2].copy(), boundaries[1::2].copy())


def split_after(data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray) -> Spans:
    """Split the texts after each byte where ``split_mask`` is true."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(split_mask) + 1] = split_mask
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Spans(data, offsets, boundaries[:-1], boundaries[1:])


def normalize_whitespace(words: Spans) -> Spans:
    """Rebuild the texts so that they contain only the words, each followed by a single space."""
    data = words.data[
        disjoint_range_mask(words.starts, words.ends + 1, len(words.data))
    ]
    boundaries = lengths_to_offsets(words.ends - words.starts + 1)
    data[boundaries[1:] - 1] = SPACE
    return Spans(data, boundaries[words.offsets], boundaries[:-1], boundaries[1:] - 1)
