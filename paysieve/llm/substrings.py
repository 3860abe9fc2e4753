"""Find and remove long substrings that also appear in an earlier document.

Recompression assigns every word window an anchor, an interior symbol that identical windows share. Two passes over the
corpus follow. The first finds anchors that occur in more than one document, which prunes most windows while shuffling
only one key for many of them. The second verifies the remaining candidates with 128-bit fingerprints and finds the
earliest document containing each.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import quoted
from paysieve.llm.arrays import (
    Groups,
    lengths_to_offsets,
    row_sums,
    positions_to_rows,
    run_offsets,
    window_hashes,
    window_starts,
)
from paysieve.llm.batches import (
    Columns,
    select_id_and_text,
    ship_package_to_executors,
    text_slices,
)
from paysieve.llm.blocks import Block, Layout, word_blocks
from paysieve.llm.recompression import window_anchors
from paysieve.llm.shards import Arrays, Reply
from paysieve.llm.whole_rows import TEXT_KEY, skew_join, key_by_text, text_hash
from paysieve.llm.words import Spans, to_arrow_strings, split_words, disjoint_range_mask

WINDOW = 50
LAYOUT = Layout(block_words=1_000_000)

_SPAN_TYPE = "struct<start: long, end: long>"
_DEDUPED_TEXT_SCHEMA = "text string, n_words long, n_removed long"


def find_duplicate_spans(
    docs: DataFrame, window: int = WINDOW, layout: Layout = LAYOUT
) -> DataFrame:
    """Find the word spans covered by windows that also occur in a document with a lower ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Repeats within one ``doc_id`` are ignored,
    and a text shorter than the window has no spans. Returns one row per distinct affected document: ``doc_id``,
    ``text_hash`` (to distinguish texts that share an id) and ``spans``, the half-open ranges of word positions.
    """
    with word_blocks(
        select_id_and_text(docs, text_hash()), layout, partial(_anchor_runs, window)
    ) as blocks:
        shared = blocks.exchange(
            partial(_anchor_doc_id_ranges, window), _flag_shared_anchors
        )
        earliest = blocks.exchange(
            partial(_window_min_doc_ids, window), _reduce_min_doc_ids, [shared]
        )
        schema = f"doc_id long, text_hash long, spans array<{_SPAN_TYPE}>"
        return blocks.results(
            partial(_find_block_spans, window), schema, [shared, earliest]
        ).distinct()


def strip_duplicate_spans(
    docs: DataFrame, window: int = WINDOW, layout: Layout = LAYOUT
) -> DataFrame:
    """Return every row as a ``document`` struct, with its deduplicated ``text``, ``n_words`` and ``n_removed``.

    Words are removed together with their trailing whitespace. The rest of the text is unchanged, and nulls stay null.
    """
    ship_package_to_executors(docs.sparkSession)
    # A partition of spans is far smaller than its texts, so use a hash join to stream the texts without sorting them.
    spans = find_duplicate_spans(docs, window, layout).hint("shuffle_hash")
    stripped = F.arrow_udf(_strip_spans_in_batches, _DEDUPED_TEXT_SCHEMA)(
        F.col("document.text").cast("string"), "spans"
    )
    joined = skew_join(key_by_text(docs), spans, TEXT_KEY, "left")
    return joined.select("document", stripped.alias("cut")).select("document", "cut.*")


def deduplicate_substrings(
    docs: DataFrame, window: int = WINDOW, layout: Layout = LAYOUT
) -> DataFrame:
    """Remove duplicate substrings, preserving all columns. Documents that lose every word are dropped."""
    should_keep = (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    # Use explode because a filter would be pushed down and evaluate the UDF a second time for every text.
    filtered_text = F.explode(F.when(should_keep, F.array("text"))).alias("text")
    deduped = strip_duplicate_spans(docs, window, layout).select(
        "document", filtered_text
    )
    return deduped.select(
        *(
            name if name == "text" else f"document.{quoted(name)}"
            for name in docs.columns
        )
    )


def _anchor_runs(window: int, words: Spans) -> dict[str, np.ndarray]:
    """Run-length encode the anchors of all windows in order. Runs never cross text boundaries."""
    starts = window_starts(words.offsets, window)
    anchors = window_anchors(words.hashes, starts, window)
    runs = run_offsets(anchors, positions_to_rows(words.offsets, starts))
    return {"anchors": anchors[runs[:-1]], "anchor_windows": np.diff(runs)}


def _anchor_doc_id_ranges(window: int, block: Block) -> Arrays:
    anchors = block.columns["anchors"]
    run_starts = window_starts(block.offsets, window)[
        lengths_to_offsets(block.columns["anchor_windows"])[:-1]
    ]
    doc_ids = block.columns["doc_id"][positions_to_rows(block.offsets, run_starts)]
    groups = Groups(anchors)
    return (
        anchors[groups.any_row()],
        groups.reduce(np.minimum, doc_ids),
        groups.reduce(np.maximum, doc_ids),
    )


def _flag_shared_anchors(
    anchors: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[Arrays, Sequence[int]]:
    groups = Groups(anchors)
    return [
        groups.spread(
            groups.reduce(np.minimum, first) < groups.reduce(np.maximum, last)
        )
    ], ()


def _candidate_windows(
    window: int, block: Block, shared: Reply
) -> tuple[np.ndarray, np.ndarray, Arrays]:
    """Return the start positions, block row indices and fingerprints of the windows with a shared anchor."""
    is_shared = Groups(block.columns["anchors"]).spread(shared.columns()[0] > 0)
    starts = window_starts(block.offsets, window)[
        np.repeat(is_shared, block.columns["anchor_windows"])
    ]
    return (
        starts,
        positions_to_rows(block.offsets, starts),
        [window_hashes(block.words, starts, window, seed) for seed in (1, 2)],
    )


def _window_min_doc_ids(window: int, block: Block, shared: Reply) -> Arrays:
    _, rows, fingerprint = _candidate_windows(window, block, shared)
    groups = Groups(*fingerprint)
    return *(half[groups.any_row()] for half in fingerprint), groups.reduce(
        np.minimum, block.columns["doc_id"][rows]
    )


def _reduce_min_doc_ids(
    high: np.ndarray, low: np.ndarray, first: np.ndarray
) -> tuple[Arrays, Sequence[int]]:
    groups = Groups(high, low)
    return [groups.spread(groups.reduce(np.minimum, first))], ()


def _find_block_spans(
    window: int, block: Block, shared: Reply, earliest: Reply
) -> Columns:
    starts, rows, fingerprint = _candidate_windows(window, block, shared)
    is_duplicate = (
        Groups(*fingerprint).spread(earliest.columns()[0])
        < block.columns["doc_id"][rows]
    )
    rows = rows[is_duplicate]
    starts = starts[is_duplicate] - block.offsets[rows]
    merged_offsets = run_offsets(rows, np.cumsum(np.diff(starts, prepend=0) > window))
    first = merged_offsets[:-1]
    last = merged_offsets[1:] - 1
    spans = pa.StructArray.from_arrays(
        [starts[first], starts[last] + window], ["start", "end"]
    )
    row_offsets = run_offsets(rows[first])
    affected_rows = rows[first][row_offsets[:-1]]
    keys = (block.columns[name][affected_rows] for name in ("doc_id", "text_hash"))
    return *keys, pa.ListArray.from_arrays(row_offsets, spans)


def _strip_spans_in_batches(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_strip_spans(texts[chunk], spans[chunk]) for chunk in text_slices(texts)]
    )


def _strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = split_words(texts)
    span_counts = spans.value_lengths().fill_null(0).to_numpy()
    span_offsets = lengths_to_offsets(span_counts)
    base_offsets = np.repeat(words.offsets[:-1], span_counts)
    start_words, end_words = (
        base_offsets + spans.flatten().field(name).to_numpy()
        for name in ("start", "end")
    )
    # Exclude the separator space that split_words appends to each text.
    text_ends = words.text_offsets[1:] - 1
    starts = words.starts[start_words]
    ends = np.minimum(
        np.append(words.starts, len(words.data))[end_words],
        np.repeat(text_ends, span_counts),
    )
    drop_mask = disjoint_range_mask(starts, ends, len(words.data))
    drop_mask[text_ends] = True
    lengths = np.diff(words.text_offsets) - 1 - row_sums(ends - starts, span_offsets)
    stripped = pc.if_else(
        texts.is_valid(),
        to_arrow_strings(words.data[~drop_mask], lengths_to_offsets(lengths)),
        None,
    )
    columns = [
        stripped,
        np.diff(words.offsets),
        row_sums(end_words - start_words, span_offsets),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
