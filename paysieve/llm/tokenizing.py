"""Tokenize text with the ``tokenizers`` library, caching token ids per distinct word to avoid re-encoding repeats."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from paysieve.llm.arrays import Groups, lengths_to_offsets, concat_ranges
from paysieve.llm.words import Spans, split_after, is_space, text_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Per-worker limits on cached words and token ids (about 100 MB in total).
CACHE_SLOTS = 2**22
CACHE_MAX_IDS = 2**23

_WORDS_PER_CALL = 100
# Used to check that word-by-word encoding produces the same token ids as encoding the full text.
_PROBE_TEXT = " It's  a\ttest,\n\n of 12 345   woŕds;\r\n  ΣΣ ( 中文 ).\n　 'll e.g. www.example.com,the end.  "


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


class TokenCache:
    """A fixed-size, direct-mapped cache of token ids for recently seen text spans."""

    def __init__(
        self,
        encode: Callable[[list[str]], Sequence[list[int]]],
        capacity: int = CACHE_MAX_IDS,
    ) -> None:
        self._encode = encode
        self._hashes = np.zeros(CACHE_SLOTS, np.int64)
        self._ranges = np.zeros((CACHE_SLOTS, 2), np.int32)
        self._capacity = capacity
        self._used = 0
        self.ids = np.empty(capacity, np.uint32)

    def find(self, spans: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return each span's offset and length in ``ids``, encoding cache misses. Valid only until the next call."""
        if self._used > self._capacity:
            self._hashes[:], self._used = 0, 0
        slots = spans.hashes & (CACHE_SLOTS - 1)
        ranges = self._ranges.take(slots, axis=0)
        misses = np.flatnonzero(self._hashes[slots] != spans.hashes)
        groups = Groups(spans.hashes[misses])
        unique_misses = misses[groups.any_row()]
        new_ranges = self._add(spans.take(unique_misses).strings())
        ranges[misses] = new_ranges[groups.spread(np.arange(len(unique_misses)))]
        # When new spans collide on a slot, cache only one of them.
        new_slots, indices = np.unique(slots[unique_misses], return_index=True)
        self._hashes[new_slots], self._ranges[new_slots] = (
            spans.hashes[unique_misses[indices]],
            new_ranges[indices],
        )
        return ranges[:, 0], ranges[:, 1]

    def _add(self, texts: list[str]) -> np.ndarray:
        encoded = [
            ids
            for chunk in batched(texts, _WORDS_PER_CALL)
            for ids in self._encode(list(chunk))
        ]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        offsets = self._used + lengths_to_offsets(lengths)
        if offsets[-1] > len(self.ids):
            self.ids = np.pad(self.ids, (0, offsets[-1] - len(self.ids)))
        self.ids[self._used : offsets[-1]] = np.fromiter(
            chain.from_iterable(encoded), np.uint32
        )
        self._used = offsets[-1]
        return np.column_stack([offsets[:-1], lengths])


@dataclass(frozen=True)
class TokenEncoder:
    """A tokenizer and its end-of-document token id. Serialized with the job, so executors do not need the file."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str | Path, end_id: int) -> TokenEncoder:
        """Read a ``tokenizers`` JSON file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids followed by ``end_id``, as a ragged array. No other special token is added."""
        cache, split = _get_worker_state(self.definition)
        spans = split(texts)
        starts, lengths = cache.find(spans)
        offsets = lengths_to_offsets(lengths)[spans.offsets]
        ids = np.insert(
            cache.ids[concat_ranges(starts, lengths)], offsets[1:], self.end_id
        )
        return ids, offsets + np.arange(len(offsets))


def _pre_tokenize(texts: pa.Array) -> Spans:
    """Split before ASCII whitespace that starts a whitespace run, and before a period or comma that follows a-z."""
    data, offsets = text_bytes(texts)
    spaces = is_space(data)
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1 to E3.
    maybe_spaces = (np.roll(data, 1) == 0xC2) | (np.roll(data, 2) - np.uint8(0xE1) < 3)
    letters = data - np.uint8(ord("a")) < 26
    punctuation = (data == ord(".")) | (data == ord(","))
    return split_after(
        data,
        offsets,
        spaces[1:] & ~(spaces | maybe_spaces)[:-1] | punctuation[1:] & letters[:-1],
    )


def _whole_text_spans(texts: pa.Array) -> Spans:
    return split_after(*text_bytes(texts), np.empty(0, bool))


@lru_cache(maxsize=1)
def _get_worker_state(
    definition: str,
) -> tuple[TokenCache, Callable[[pa.Array], Spans]]:
    """Return the token cache that a Python worker reuses across tasks, and a splitter compatible with the tokenizer."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    probe = "  ".join(
        [
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
            _PROBE_TEXT,
        ]
    )
    per_word_ids = chain.from_iterable(
        encode(_pre_tokenize(pa.array([probe])).strings())
    )
    return TokenCache(encode), (
        _pre_tokenize if [list(per_word_ids)] == encode([probe]) else _whole_text_spans
    )
