"""Join every word position in a corpus to corpus-wide statistics.

One row per position would make shuffles many times larger than the corpus. Instead, documents are grouped into
bounded-size blocks, and the 64-bit key space is range-partitioned into bounded-size shards. A block sends each shard
one request row: its *distinct* keys in that shard, sorted and compressed. The shard's task aggregates the requests and
replies to each block. A hot key thus costs only one entry per block, and nothing is broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import union_all
from paysieve.llm.arrays import combine_hashes, lengths_to_offsets, pack, unpack
from paysieve.llm.batches import (
    BATCH_BYTES,
    Columns,
    map_cogroups,
    map_partitions,
    text_batches,
)
from paysieve.llm.shards import (
    REQUESTS_SCHEMA,
    RequestHandler,
    Arrays,
    Reply,
    ShardRouter,
)
from paysieve.llm.words import Spans, split_words
from paysieve.session import configured
from paysieve.sources.workspace import landed, scratch_dir

AnnotateFn = Callable[[Spans], dict[str, np.ndarray]]
# Maps a block and its earlier replies to keys in ascending order, followed by their value columns.
RequestFn = Callable[..., Arrays]

_BLOCKS_SCHEMA = "n_words long, names array<string>, arrays binary"

# These rows are large and already compressed, so disable Parquet compression and keep row groups small.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "64",
}
_START_OF_TEXT = np.int64(1)


@dataclass(frozen=True)
class Layout:
    """Partitioning settings. They affect memory and scratch space usage, but never the results.

    A task holds one block or one shard, at about 100 bytes per word. A block sends at most ``fan_out`` rows, and uses
    relays when there are more shards than that. Each shuffle is split into ``passes`` sequential passes, and only one
    pass has shuffle data on disk at a time.
    """

    block_words: int = 2_000_000
    shard_words: int = 1_500_000
    fan_out: int = 1024
    passes: int = 1


@dataclass(frozen=True)
class Block:
    """Word hashes for a group of documents, with named ``columns`` that include ``doc_id`` and ``n_words``."""

    words: np.ndarray
    columns: dict[str, np.ndarray]

    @cached_property
    def offsets(self) -> np.ndarray:
        """Start offset of each document in ``words``."""
        return lengths_to_offsets(self.columns["n_words"])

    @cached_property
    def ngram_offsets(self) -> np.ndarray:
        """Start offset of each document in the output of ``ngrams``."""
        return self.offsets + np.arange(len(self.offsets))

    def ngrams(self, order: int) -> np.ndarray:
        """Return, for each document, a start marker followed by the hash of the n-gram ending at each word.

        N-grams are left-padded with the start marker, so the context of an n-gram is the n-gram of the next lower
        order at the previous position.
        """
        ngrams = words = np.insert(self.words, self.offsets[:-1], _START_OF_TEXT)
        for _ in range(order - 1):
            ngrams = combine_hashes(np.roll(ngrams, 1), words)
            ngrams[self.ngram_offsets[:-1]] = _START_OF_TEXT
        return ngrams


class WordBlocks:
    """A corpus materialized as a table of blocks, with request/reply exchanges between blocks and shards."""

    def __init__(self, table: DataFrame, scratch_path: str, layout: Layout) -> None:
        self.n_words = table.agg(F.sum("n_words")).first()[0] or 0
        self._table = table
        self._scratch = scratch_path
        self._fan_out = layout.fan_out
        self._route = ShardRouter.to(
            max(1, math.ceil(self.n_words / layout.shard_words)), layout.fan_out
        )
        self._passes = min(layout.passes, self._route.shards)

    def count_table(
        self, ask: RequestFn, replies: Sequence[DataFrame] = ()
    ) -> DataFrame:
        """Sum values by key across the corpus, returning one row of sorted arrays per shard."""
        parts = map(self._route.counted, self._questions(ask, replies, self._route))
        return union_all(
            _materialize_pass(part, None, _LARGE_ROW_WRITE_OPTIONS) for part in parts
        )

    def join_counts(self, ask: RequestFn, counts: DataFrame | None = None) -> DataFrame:
        """Look up each key in a count table, with zeros for missing keys. Defaults to the counts of this corpus."""
        route = (
            self._route
            if counts is None
            else ShardRouter.to(counts.select("shards").first()[0], self._fan_out)
        )
        parts = []
        for pass_index, requests in enumerate(self._questions(ask, (), route)):
            pass_counts = (
                None
                if counts is None
                else counts.filter(route.in_part(pass_index, self._passes))
            )
            parts.append(self._keep(route.joined(requests, pass_counts)))
        return union_all(parts)

    def exchange(
        self, ask: RequestFn, handler: RequestHandler, replies: Sequence[DataFrame] = ()
    ) -> DataFrame:
        """Compute the reply for each key by applying ``handler`` to the entries sent by all blocks."""
        parts = self._questions(ask, replies, self._route)
        return union_all(
            self._keep(self._route.answered(requests, handler)) for requests in parts
        )

    def results(
        self, work: Callable[..., Columns], schema: str, replies: Sequence[DataFrame]
    ) -> DataFrame:
        """Apply ``work`` to each block and its replies. The results remain valid after the blocks are deleted."""
        return union_all(
            map(
                _materialize_pass,
                self._with_replies(lambda _, *args: work(*args), schema, replies),
            )
        )

    def _keep(self, rows: DataFrame) -> DataFrame:
        return _materialize_pass(rows, self._scratch, _LARGE_ROW_WRITE_OPTIONS)

    def _with_replies(
        self, work: Callable, schema: str, replies: Sequence[DataFrame]
    ) -> Iterator[DataFrame]:
        all_replies = union_all(
            reply.drop("summary").withColumn("step", F.lit(n))
            for n, reply in enumerate(replies)
        )
        for pass_index in range(self._passes):
            in_pass = F.pmod(F.xxhash64("sender"), F.lit(self._passes)) == pass_index
            blocks = self._table.filter(in_pass)
            yield map_cogroups(
                blocks,
                all_replies.filter(in_pass),
                "sender",
                partial(_apply_replies, work),
                schema,
            )

    def _questions(
        self, ask: RequestFn, replies: Sequence[DataFrame], route: ShardRouter
    ) -> Iterator[DataFrame]:
        """Yield one DataFrame per pass, containing the requests from all blocks to the shards in that pass."""
        passes = self._passes
        if not replies:
            for pass_index in range(passes):
                yield map_partitions(
                    self._table,
                    partial(_build_block_requests, ask, route, pass_index, passes),
                    REQUESTS_SCHEMA,
                )
            return
        with scratch_dir(self._table.sparkSession) as scratch_path:
            parts = self._with_replies(
                lambda sender, *args: route.questions(sender, ask(*args)),
                REQUESTS_SCHEMA,
                replies,
            )
            requests = union_all(
                _materialize_pass(part, scratch_path, _LARGE_ROW_WRITE_OPTIONS)
                for part in parts
            )
            for pass_index in range(passes):
                yield requests.filter(route.in_part(pass_index, passes))


@contextmanager
def word_blocks(
    rows: DataFrame, layout: Layout, annotate: AnnotateFn | None = None
) -> Iterator[WordBlocks]:
    """Scan the corpus once into blocks, which are kept in shared scratch storage until the context exits.

    ``rows`` must contain ``text`` and non-null integer columns, including ``doc_id``. The integer columns become block
    columns, along with the arrays that ``annotate`` derives from the words.
    """
    with scratch_dir(rows.sparkSession) as scratch_path:
        blocks = map_partitions(
            rows, partial(_build_blocks, layout.block_words, annotate), _BLOCKS_SCHEMA
        )
        # Blocks depend on row order. Materialize them so their contents and ids are stable across task retries.
        blocks_with_ids = blocks.withColumn("sender", F.monotonically_increasing_id())
        yield WordBlocks(
            landed(blocks_with_ids, scratch_path, _LARGE_ROW_WRITE_OPTIONS),
            scratch_path,
            layout,
        )


def _materialize_pass(
    rows: DataFrame, folder: str | None = None, options: dict[str, str] | None = None
) -> DataFrame:
    """Materialize one pass and have Spark clean up its shuffle files immediately, since no task needs them again."""
    with configured(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return landed(rows, folder, options)


def _build_blocks(
    block_words: int, annotate: AnnotateFn | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    pending, size = [], 0
    for batch in text_batches(batches, min(BATCH_BYTES, 4 * block_words)):
        words = split_words(batch["text"])
        columns = {
            name: batch[name].to_numpy().copy()
            for name in batch.schema.names
            if name != "text"
        }
        columns |= {"words": words.hashes, "n_words": np.diff(words.offsets)} | (
            annotate(words) if annotate else {}
        )
        pending.append(columns)
        size += len(words) + len(batch)
        if size >= block_words:
            yield _serialize_block(pending)
            pending, size = [], 0
    if pending:
        yield _serialize_block(pending)


def _serialize_block(parts: Sequence[dict[str, np.ndarray]]) -> Columns:
    """Serialize a block to one row. Words are dictionary-encoded by frequency rank, averaging under two bytes each."""
    columns = {
        name: np.concatenate([part[name] for part in parts]) for name in parts[0]
    }
    encoded = pa.array(columns.pop("words")).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    by_frequency = np.lexsort((vocabulary, -np.bincount(codes)))
    packed = pack(
        [vocabulary[by_frequency], np.argsort(by_frequency)[codes], *columns.values()]
    )
    return [len(codes)], [list(columns)], [packed]


def _deserialize_block(row: dict) -> Block:
    vocabulary, ranks, *columns = unpack(row["arrays"])
    return Block(vocabulary[ranks], dict(zip(row["names"], columns)))


def _build_block_requests(
    ask: RequestFn,
    route: ShardRouter,
    part: int,
    parts: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Columns]:
    for batch in batches:
        for row_index in range(len(batch)):
            [row] = batch.slice(row_index, 1).to_pylist()
            yield route.questions(
                row["sender"], ask(_deserialize_block(row)), part, parts
            )


def _apply_replies(work: Callable, blocks: pa.Table, replies: pa.Table) -> Columns:
    [row] = blocks.to_pylist()
    steps = replies["step"].to_numpy()
    return work(
        row["sender"],
        _deserialize_block(row),
        *(Reply(replies.filter(steps == step)) for step in np.unique(steps)),
    )
