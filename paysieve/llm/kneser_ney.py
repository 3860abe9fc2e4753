"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), trained on a full corpus.

Each order is a table of sorted hash arrays, one row per shard. An n-gram stores its count and its context statistics:
the total count of its extensions, and how many of them have a count of 1, 2 and 3+. Lower orders use continuation
counts, the number of distinct words preceding the n-gram. Orders are therefore counted from highest to lowest: each
n-gram is owned by exactly one of the blocks containing it, and only that block counts it toward the next lower order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import literal_array, union_all
from paysieve.llm.arrays import Groups, row_chunks, rows_of
from paysieve.llm.batches import Columns, select_id_and_text
from paysieve.llm.blocks import Block, Layout, WordBlocks, word_blocks
from paysieve.llm.shards import Arrays, Reply, sum_reply_summaries

ORDER = 2
# Scratch space is dominated by per-block vocabularies, and larger blocks have proportionally fewer distinct words.
LAYOUT = Layout(block_words=3_000_000, passes=4)

# Block column that flags the training documents.
COUNTED = "counted"
# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

_POSITIONS_PER_BATCH = 2**17


@dataclass(frozen=True)
class CountsOfCounts:
    """Summary of one order: the number of n-grams with counts 1 to 4, the distinct count, and the total count."""

    ones: int = 0
    twos: int = 0
    threes: int = 0
    fours: int = 0
    distinct: int = 0
    total: int = 0

    def discounts(self) -> np.ndarray:
        """Estimate the discounts for counts of 0, 1, 2 and 3+."""
        frequencies = np.array([self.ones, self.twos, self.threes, self.fours], float)
        if frequencies.all():
            counts = np.arange(1, 4)
            scale = self.ones / (self.ones + 2 * self.twos)
            estimates = (
                counts - (counts + 1) * scale * frequencies[1:] / frequencies[:-1]
            )
            if (estimates > 0).all():
                return np.concatenate([[0], estimates])
        return np.array(FALLBACK_DISCOUNTS)

    def as_context(self) -> np.ndarray:
        """Return the statistics of the empty context, treating all these n-grams as its extensions."""
        return np.array(
            [
                [self.total],
                [self.ones],
                [self.twos],
                [self.distinct - self.ones - self.twos],
            ]
        )


def fit_model(
    docs: DataFrame, order: int = ORDER, layout: Layout = LAYOUT
) -> DataFrame:
    """Train a model on all of ``docs``. The result can be saved like any table and used to score other corpora."""
    with word_blocks(
        select_id_and_text(docs, F.lit(1).alias(COUNTED)), layout
    ) as blocks:
        replies = _count_ngrams(blocks, order)
        return union_all(
            blocks.count_table(
                partial(_block_ngram_stats, order - step), replies[:step][-1:]
            ).withColumns(
                {
                    "order": F.lit(order - step),
                    "summary": literal_array(sum_reply_summaries(reply), "long"),
                }
            )
            for step, reply in enumerate(replies)
        )


def log_perplexities(
    blocks: WordBlocks,
    columns: Sequence[str],
    order: int = ORDER,
    model: DataFrame | None = None,
) -> DataFrame:
    """Return each document's block ``columns`` and ``log_perplexity`` (mean natural log loss, null if it has no words).

    If no ``model`` is given, one is trained on the documents flagged ``COUNTED``. Their words are then scored with
    leave-one-out counts, so that their scores are comparable to those of unseen documents.
    """
    if model is None:
        replies = _count_ngrams(blocks, order)
        summaries = [sum_reply_summaries(reply) for reply in replies]
    else:
        metadata = sorted(
            model.select("order", "summary").distinct().collect(), reverse=True
        )
        if not metadata:
            raise ValueError("The model is empty.")
        replies = [
            blocks.join_counts(
                partial(_distinct_ngrams, n), model.filter(F.col("order") == n)
            )
            for n, _ in metadata
        ]
        summaries = [summary for _, summary in metadata]
    score_block = partial(
        _mean_log_losses,
        columns,
        [CountsOfCounts(*summary) for summary in summaries],
        model is None,
    )
    schema = ", ".join([*(f"{name} long" for name in columns), "log_perplexity double"])
    return blocks.results(score_block, schema, replies)


def _count_ngrams(blocks: WordBlocks, order: int) -> list[DataFrame]:
    """Return corpus-wide statistics for each block's n-grams, from the highest order to the lowest."""
    replies = []
    for n in range(order, 0, -1):
        replies.append(
            blocks.exchange(
                partial(_block_ngram_stats, n), _sum_ngram_stats, replies[-1:]
            )
        )
    return replies


def _distinct_ngrams(order: int, block: Block) -> Arrays:
    return np.unique(block.ngrams(order), return_counts=True)[:1]


def _counted_positions(block: Block) -> np.ndarray:
    is_counted = np.repeat(block.columns[COUNTED] > 0, block.columns["n_words"] + 1)
    is_counted[block.ngram_offsets[:-1]] = False
    return is_counted


def _places(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in ascending order, and the inverse indices that map each position to them."""
    groups = Groups(ngrams)
    keys = ngrams[groups.any_row()]
    return keys, groups.spread(np.arange(len(keys), dtype=np.int32))


def _block_ngram_stats(order: int, block: Block, above: Reply | None = None) -> Arrays:
    """Return the block's distinct n-grams of one order, with their partial counts and context statistics."""
    if above is None:
        ngrams = block.ngrams(order)
        keys, counts = np.unique(ngrams, return_counts=True)
        excluded_keys, excluded_counts = np.unique(
            ngrams[~_counted_positions(block)], return_counts=True
        )
        counts[np.searchsorted(keys, excluded_keys)] -= excluded_counts
        return keys, counts
    counts, *_, is_owner = above.columns()
    positions, counts = (
        Groups(block.ngrams(order + 1)).any_row()[is_owner > 0],
        counts[is_owner > 0],
    )
    keys, key_indices = _places(block.ngrams(order))
    bincount = partial(np.bincount, minlength=len(keys))
    contexts = key_indices[positions - 1]
    extension_counts = (
        bincount(contexts[mask]) for mask in (counts == 1, counts == 2, counts > 2)
    )
    return (
        keys,
        bincount(key_indices[positions]),
        bincount(contexts, counts).astype(np.int64),
        *extension_counts,
    )


def _sum_ngram_stats(
    keys: np.ndarray, *figures: np.ndarray
) -> tuple[Arrays, Sequence[int]]:
    """Sum the statistics of each n-gram, and assign its ownership to the first requesting block."""
    groups = Groups(keys)
    sums = [groups.reduce(np.add, column) for column in figures]
    counts = sums[0]
    is_owner = np.zeros(len(keys), bool)
    is_owner[groups.reduce(np.minimum, np.arange(len(keys)))[counts > 0]] = True
    summary = [
        *(np.count_nonzero(counts == count) for count in range(1, 5)),
        np.count_nonzero(counts),
        counts.sum(),
    ]
    return [*map(groups.spread, sums), is_owner], summary


def _mean_log_losses(
    columns: Sequence[str],
    summaries: Sequence[CountsOfCounts],
    leave_out: bool,
    block: Block,
    *replies: Reply,
) -> Columns:
    key_indices = [
        _places(block.ngrams(order))[1] for order in range(len(replies), 0, -1)
    ]
    stats = [reply.columns(5 if step else 1) for step, reply in enumerate(replies)]
    n_words = block.columns["n_words"]
    left_out = (
        _counted_positions(block)
        if leave_out
        else np.zeros(block.ngram_offsets[-1], bool)
    )
    losses = np.zeros(len(n_words))
    for start, end in row_chunks(block.offsets, _POSITIONS_PER_BATCH):
        doc_indices = rows_of(block.offsets[start : end + 1])
        positions = (
            np.arange(block.offsets[start], block.offsets[end])
            + doc_indices
            + start
            + 1
        )
        counts = [
            table[0, indices[positions]] for table, indices in zip(stats, key_indices)
        ]
        contexts = [
            table[1:, indices[positions - 1]]
            for table, indices in zip(stats[1:], key_indices[1:])
        ]
        probs = _interpolate_probabilities(
            summaries,
            counts,
            [*contexts, summaries[-1].as_context()],
            left_out[positions],
        )
        losses[start:end] = np.bincount(doc_indices, -np.log(probs), end - start)
    means = np.ma.masked_array(losses / np.maximum(n_words, 1), n_words == 0)
    return *(block.columns[name] for name in columns), means


def _interpolate_probabilities(
    summaries: Sequence[CountsOfCounts],
    counts: Arrays,
    contexts: Arrays,
    left_out: np.ndarray,
) -> np.ndarray:
    """Interpolate from the highest order down to a uniform distribution over the vocabulary plus one unknown word."""
    probability, weight = 0.0, 1.0
    for summary, count, (total, ones, twos, three_plus) in zip(
        summaries, counts, contexts
    ):
        discounts = summary.discounts()
        remaining = count - left_out
        total = total - left_out
        discount = discounts[np.minimum(remaining, 3)]
        backoff_mass = (
            discounts[1] * ones + discounts[2] * twos + discounts[3] * three_plus
        )
        backoff_mass = backoff_mass - discounts[np.minimum(count, 3)] + discount
        probability = probability + weight * (remaining - discount) / np.maximum(
            total, 1
        )
        weight = weight * np.where(total > 0, backoff_mass / np.maximum(total, 1), 1)
        # Decrement the lower-order continuation count only if the n-gram's sole occurrence was left out.
        left_out = left_out & (remaining == 0)
    return probability + weight / (summaries[-1].distinct + 1)
