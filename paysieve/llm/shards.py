"""Route sorted 64-bit keys to the shards that own them, and route the replies back.

A *request* (a row of ``questions``) goes from a sender to a range of shards. It holds the sender's keys in that range
and their value columns, compressed. Its *reply* is a single row with columns in the same key order. Each sender's
fan-out is bounded, so requests stay large regardless of the shard count. A range of several shards is served by
relays, each of which merges the requests from a subset of senders and forwards them to narrower ranges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.arrays import Groups, lengths_to_offsets, pack, run_offsets, unpack
from paysieve.llm.batches import Columns, map_cogroups, map_groups

Arrays = Sequence[np.ndarray]
# Maps a shard's concatenated request columns to reply columns of the same length, plus metrics to sum across shards.
RequestHandler = Callable[..., tuple[Arrays, Sequence[int]]]

REQUESTS_SCHEMA = "sender long, shard long, arrays binary"
_REPLIES_SCHEMA = f"{REQUESTS_SCHEMA}, summary array<long>"
_COUNT_TABLE_SCHEMA = "shards long, shard long, arrays binary"


class Reply:
    """The combined shard replies for one sender, with columns in the order of the requested keys."""

    def __init__(self, rows: pa.Table) -> None:
        self._packed = rows.sort_by("shard")["arrays"]

    def columns(self, width: int | None = None) -> np.ndarray:
        """Return the first ``width`` columns (default: all). Shards without counts send none and are zero-filled."""
        parts = [unpack(packed.as_py()) for packed in self._packed]
        offsets = lengths_to_offsets([part[0][0] for part in parts])
        result = np.zeros((width or max(map(len, parts)) - 1, offsets[-1]), np.int64)
        for start, (_, *values) in zip(offsets, parts):
            for column, part in zip(result, values):
                column[start : start + len(part)] = part
        return result


@dataclass(frozen=True)
class ShardRouter:
    """Routes keys to ``shards`` equal key ranges. A request targets ``stride`` shards, identified by the first one."""

    shards: int
    fan_out: int
    stride: int

    @classmethod
    def to(cls, shards: int, max_fan_out: int) -> ShardRouter:
        """Create a router with the fewest hops such that no hop's fan-out exceeds ``max_fan_out``."""
        hops = next(hops for hops in count(1) if max(max_fan_out, 2) ** hops >= shards)
        fan_out = math.ceil(shards ** (1 / hops))
        return cls(shards, fan_out, fan_out ** (hops - 1))

    def questions(
        self, sender: int, columns: Arrays, partition_id: int = 0, n_partitions: int = 1
    ) -> Columns:
        """Build requests for the keys in the first column, optionally limited to one partition of the shard ranges.

        A sender with no keys sends one empty request so that it still receives a reply.
        """
        range_ids = (((columns[0] >> 32) + 2**31) * self.shards >> 32) // self.stride
        runs = [
            (range_ids[start], start, end)
            for start, end in pairwise(run_offsets(range_ids))
        ]
        runs = [
            run
            for run in runs or [(sender % self.shards // self.stride, 0, 0)]
            if run[0] % n_partitions == partition_id
        ]
        packed = [
            pack([column[start:end] for column in columns]) for _, start, end in runs
        ]
        return (
            [sender] * len(runs),
            [range_id * self.stride for range_id, _, _ in runs],
            packed,
        )

    def in_part(self, partition_id: int, n_partitions: int) -> Column:
        """Return a predicate matching rows whose ``shard`` is in the given partition of the shard ranges."""
        return F.expr(f"shard div {self.stride} % {n_partitions} = {partition_id}")

    def answered(self, questions: DataFrame, answer: RequestHandler) -> DataFrame:
        """Apply the ``answer`` handler to each shard's requests from all senders, and return the replies."""
        build_replies = partial(_build_replies, answer)
        return self._there_and_back(
            questions,
            lambda rows: map_groups(rows, "shard", build_replies, _REPLIES_SCHEMA),
        )

    def counted(self, questions: DataFrame) -> DataFrame:
        """Aggregate requests into a count table: one row per shard, with its sorted keys and their summed values."""
        if self.stride > 1:
            return self._next().counted(self._forwarded(self._at_relays(questions)))
        return _build_count_table(questions, self.shards)

    def joined(self, questions: DataFrame, count_table: DataFrame | None) -> DataFrame:
        """Look up each key in ``count_table``, which is built from the requests if None. Missing keys get zeros."""

        def look_up(rows: DataFrame) -> DataFrame:
            counts = (
                _build_count_table(rows, self.shards)
                if count_table is None
                else count_table
            )
            return map_cogroups(rows, counts, "shard", _look_up_counts, _REPLIES_SCHEMA)

        return self._there_and_back(questions, look_up)

    def _next(self) -> ShardRouter:
        return replace(self, stride=self.stride // self.fan_out)

    def _at_relays(self, questions: DataFrame) -> DataFrame:
        """Assign requests to relays. A range has one relay per shard, so relays and shards hold similar key counts."""
        return questions.withColumn(
            "relay", F.col("shard") + F.pmod(F.xxhash64("sender"), F.lit(self.stride))
        )

    def _forwarded(self, relay_requests: DataFrame) -> DataFrame:
        return map_groups(
            relay_requests,
            "relay",
            partial(_forward_requests, self._next()),
            REQUESTS_SCHEMA,
        )

    def _there_and_back(
        self, questions: DataFrame, serve: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if self.stride == 1:
            return serve(questions)
        relay_requests = self._at_relays(questions)
        replies = self._next()._there_and_back(self._forwarded(relay_requests), serve)
        return map_cogroups(
            relay_requests,
            replies.withColumnRenamed("sender", "relay"),
            "relay",
            _relay_replies,
            _REPLIES_SCHEMA,
        )


def sum_reply_summaries(replies: DataFrame) -> list[int]:
    """Sum the replies' summary metrics element-wise across shards."""
    sums = replies.select(F.posexplode("summary")).groupBy("pos").agg(F.sum("col"))
    return [total for _, total in sorted(sums.collect())]


def _unpack_rows(rows: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Unpack rows and return their concatenated columns along with each row's offset."""
    parts = [unpack(packed.as_py()) for packed in rows["arrays"]]
    return [np.concatenate(column) for column in zip(*parts)], lengths_to_offsets(
        [len(part[0]) for part in parts]
    )


def _build_replies(answer: RequestHandler, questions: pa.Table) -> Columns:
    questions = questions.sort_by("sender")
    columns, offsets = _unpack_rows(questions)
    values, summary = answer(*columns)
    # A reply holds its length followed by its value columns. Keys are omitted because the sender already has them.
    packed = [
        pack([[end - start], *(column[start:end] for column in values)])
        for start, end in pairwise(offsets)
    ]
    return (
        questions["sender"],
        questions["shard"],
        packed,
        [list(summary), *[None] * (len(packed) - 1)],
    )


def _sum_by_key(shards: int, questions: pa.Table) -> Columns:
    (keys, *values), _ = _unpack_rows(questions)
    groups = Groups(keys)
    sums = [groups.reduce(np.add, column) for column in values]
    return [shards], questions["shard"][:1], [pack([keys[groups.any_row()], *sums])]


def _build_count_table(questions: DataFrame, shards: int) -> DataFrame:
    return map_groups(
        questions, "shard", partial(_sum_by_key, shards), _COUNT_TABLE_SCHEMA
    )


def _look_up_counts(questions: pa.Table, counts: pa.Table) -> Columns:
    table_keys, *values = _unpack_rows(counts)[0] or [np.empty(0, np.int64)]

    def look_up(keys: np.ndarray, *_: np.ndarray) -> tuple[Arrays, Sequence[int]]:
        indices = np.searchsorted(table_keys, keys)
        indices[np.append(table_keys, 0)[indices] != keys] = len(table_keys)
        return [np.append(column, 0)[indices] for column in values], ()

    return _build_replies(look_up, questions)


def _forward_requests(onward: ShardRouter, questions: pa.Table) -> Columns:
    columns, _ = _unpack_rows(questions.sort_by("sender"))
    order = np.argsort(columns[0], kind="stable")
    return onward.questions(
        questions["relay"][0].as_py(), [column[order] for column in columns]
    )


def _relay_replies(questions: pa.Table, returned: pa.Table) -> Columns:
    def restore_request_order(
        keys: np.ndarray, *_: np.ndarray
    ) -> tuple[Arrays, Sequence[int]]:
        key_ordered_values = Reply(returned).columns()
        values = np.empty_like(key_ordered_values)
        values[:, np.argsort(keys, kind="stable")] = key_ordered_values
        return values, list(
            map(sum, zip(*filter(None, returned["summary"].to_pylist())))
        )

    return _build_replies(restore_request_order, questions)
