"""Compute exact SentencePiece token counts, skipping the merge step for single-token words.

A pre-token is a run of spaces plus the non-space characters that follow. If no vocabulary piece has a space after a
non-space character, merges never cross pre-token boundaries, so a text's token count is the sum over its pre-tokens.
Before the job starts, each vocabulary string is encoded on its own to verify which ones produce a single token, since
vocabulary membership does not guarantee it. Those pre-tokens count as 1, and only the rest are encoded.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from paysieve.llm.arrays import row_sums
from paysieve.llm.batches import Columns, select_id_and_text, map_texts
from paysieve.llm.tokenizing import TokenCache
from paysieve.llm.words import SPACE, to_arrow_strings, split_after, text_bytes

# SentencePiece represents a space with this character, and treats it as a space in the input.
SPACE_MARKER = "▁"

# Detects normalizers that fold characters or trim whitespace.
_PROBE_TEXT = " A  ﬁ é\tＡ\n "


@dataclass(frozen=True)
class WholeTokens:
    """A SentencePiece model and the pre-tokens verified to encode as a single token."""

    model: bytes
    strings: tuple[str, ...]

    @classmethod
    def prove(cls, path: str | Path) -> WholeTokens:
        """Load a model and find its single-token words. Raise ``ValueError`` if it cannot be counted word by word."""
        model = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        vocabulary = [
            processor.id_to_piece(i).replace(SPACE_MARKER, " ")
            for i in range(processor.get_piece_size())
        ]
        if processor.normalize(_PROBE_TEXT) != f" {_PROBE_TEXT}".replace(
            " ", SPACE_MARKER
        ):
            raise ValueError(
                "The model must leave text as it is, but for one blank before it."
            )
        if any(" " in piece.lstrip(" ") for piece in vocabulary):
            raise ValueError(
                "The model has pieces that reach from one word into the next."
            )
        words = [piece for piece in vocabulary if piece.startswith(" ")]
        return cls(
            model,
            tuple(
                word
                for word, ids in zip(words, _encode_pre_tokens(processor, words))
                if len(ids) == 1
            ),
        )


def count_tokens(docs: DataFrame, whole_tokens: WholeTokens) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_whole`` (tokens counted by the fast path) for every row.

    Counts match SentencePiece, excluding BOS and EOS tokens. An empty text has zero tokens.
    """
    count_fn = partial(
        _count_batch_tokens,
        whole_tokens.model,
        pa.array(whole_tokens.strings, pa.string()),
    )
    return map_texts(
        select_id_and_text(docs),
        count_fn,
        "doc_id long, n_bytes long, n_tokens long, n_whole long",
    )


def _encode_pre_tokens(
    processor: SentencePieceProcessor, pre_tokens: list[str]
) -> list[list[int]]:
    """Encode pre-tokens without their leading space, which SentencePiece adds back unless the input is empty."""
    encoded = processor.encode(
        [pre_token[1:] for pre_token in pre_tokens], num_threads=1
    )
    return [ids or [processor.piece_to_id(SPACE_MARKER)] for ids in encoded]


@lru_cache(maxsize=1)
def _get_worker_cache(model: bytes) -> TokenCache:
    return TokenCache(
        partial(_encode_pre_tokens, SentencePieceProcessor(model_proto=model))
    )


def _count_batch_tokens(
    model: bytes, whole_tokens: pa.Array, batch: pa.RecordBatch
) -> Columns:
    n_bytes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
    data, offsets = text_bytes(
        pc.replace_substring(batch["text"], SPACE_MARKER, " "), before=" "
    )
    space_mask = data == SPACE
    pre_tokens = split_after(data, offsets, space_mask[1:] & ~space_mask[:-1])
    strings = to_arrow_strings(data, np.append(pre_tokens.starts, len(data)))
    is_single_token = pc.is_in(strings, whole_tokens).to_numpy(zero_copy_only=False)
    to_encode = pre_tokens.take(~is_single_token)
    n_whole = row_sums(is_single_token, pre_tokens.offsets) * (n_bytes > 0)
    n_merged = row_sums(
        _get_worker_cache(model).find(to_encode)[1], to_encode.offsets
    ) * (n_bytes > 0)
    return batch["doc_id"], n_bytes, n_whole + n_merged, n_whole
