"""Score documents with a stupid-backoff language model (Brants et al., 2007).

The model consists of hash-partitioned n-gram count tables. The n-grams of all documents are exploded and
joined to these tables shard by shard, and their log scores are summed per document. No n-gram is pruned, and no task
loads more than one shard of the model.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import union_all
from paysieve.llm.arrays import Groups, rows_of
from paysieve.llm.batches import Columns, select_id_and_text
from paysieve.llm.blocks import Block, Layout, word_blocks
from paysieve.llm.shards import Arrays, Reply

ORDER = 3
BACKOFF = 0.4
LAYOUT = Layout(passes=2)

_SCORE_SUMS_SCHEMA = (
    "doc_id long, n_words long, n_matched long, n_unknown long, log_score double"
)


def count_ngrams(
    docs: DataFrame, order: int = ORDER, layout: Layout = LAYOUT
) -> DataFrame:
    """Count all n-grams up to ``order``. The result can be saved as a regular table and passed to ``backoff_scores``."""
    orders = range(1, order + 1)
    with word_blocks(select_id_and_text(docs), layout) as blocks:
        counts = union_all(
            blocks.count_table(partial(_count_block_ngrams, n)).withColumn(
                "order", F.lit(n)
            )
            for n in orders
        )
        return counts.withColumn("n_words", F.lit(blocks.n_words).cast("long"))


def backoff_scores(
    docs: DataFrame,
    counts: DataFrame | None = None,
    order: int = ORDER,
    layout: Layout = LAYOUT,
) -> DataFrame:
    """Compute the stupid-backoff score of each document.

    A word's score is the count of the longest known n-gram ending in it, divided by the count of that n-gram's context,
    times 0.4 per backoff step. An out-of-vocabulary word takes one extra step and is scored with a count of 1.
    Text is split on ASCII whitespace, and a start-of-document marker serves as the initial context.

    If ``counts`` is None, the model is built from ``docs`` and scoring is leave-one-out, since a document would always
    match its own n-grams. Duplicate rows count as separate documents, and each gets its own result row.

    Returns ``doc_id``, ``n_words``, ``n_matched`` (words matched at the highest order), ``n_unknown``, ``log_score``
    (the sum of the log10 scores) and ``mean_log_score``. A text with no words has a sum of 0 and a null mean.
    """
    orders = range(1, order + 1)
    count_tables = [
        None if counts is None else counts.filter(F.col("order") == n) for n in orders
    ]
    if counts is not None and count_tables[-1].isEmpty():
        raise ValueError(f"The count tables hold no n-grams of order {order}.")
    with word_blocks(select_id_and_text(docs), layout) as blocks:
        corpus_words = (
            blocks.n_words if counts is None else counts.select("n_words").first()[0]
        )
        joined = [
            blocks.join_counts(partial(_count_block_ngrams, n), table)
            for n, table in zip(orders, count_tables)
        ]
        scores_df = blocks.results(
            partial(_sum_scores, corpus_words, counts is None),
            _SCORE_SUMS_SCHEMA,
            joined,
        )
    return scores_df.withColumn("mean_log_score", F.try_divide("log_score", "n_words"))


def _count_block_ngrams(order: int, block: Block) -> Arrays:
    return np.unique(block.ngrams(order), return_counts=True)


def _counts_by_position(
    block: Block, order: int, reply: Reply, doc_indices: np.ndarray | None
) -> np.ndarray:
    """Return the n-gram count at each position, excluding same-document occurrences if ``doc_indices`` is given."""
    ngrams = block.ngrams(order)
    counts = Groups(ngrams).spread(reply.columns(1)[0])
    if doc_indices is not None:
        ngrams += doc_indices
        doc_ngram_groups = Groups(ngrams)
        counts -= doc_ngram_groups.spread(doc_ngram_groups.sizes())
    return counts


def _sum_scores(
    corpus_words: int, without_own: bool, block: Block, *replies: Reply
) -> Columns:
    n_words = block.columns["n_words"]
    doc_indices = rows_of(block.ngram_offsets)

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        values[block.ngram_offsets[:-1]] = 0
        return np.bincount(doc_indices, values)

    context_counts = np.maximum(corpus_words - n_words * without_own, 1)[doc_indices]
    scores = 1 / context_counts
    match_counts = []
    for order, reply in enumerate(replies, 1):
        counts = _counts_by_position(
            block, order, reply, doc_indices if without_own else None
        )
        scores *= BACKOFF
        # The start marker is not scored, and the preceding position belongs to another document.
        context_counts[block.ngram_offsets[:-1]] = 1
        np.divide(counts, context_counts, out=scores, where=counts > 0)
        match_counts.append(sum_by_document(counts > 0).astype(np.int64))
        context_counts = np.roll(counts, 1)
    return (
        block.columns["doc_id"],
        n_words,
        match_counts[-1],
        n_words - match_counts[0],
        sum_by_document(np.log10(scores)),
    )
