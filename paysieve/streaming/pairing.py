"""Join payment and identity streams whose records may arrive out of order or more than once.

A stream-stream join without a watermark would keep every full row in the state store indefinitely. Instead, unmatched
rows are buffered in a Parquet table, and the merged table itself tracks which keys have already been joined.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysieve.functions.columns import quoted
from paysieve.layout import KEY
from paysieve.sources.outputs import (
    append_batch,
    create_table,
    read_table,
    replace_ranges,
)
from paysieve.sources.workspace import checkpoint_dataframe
from paysieve.streaming.key_ranges import KeyRanges
from paysieve.streaming.sinks import process_batches

_JOIN_SIDES = ("transaction", "identity")


def _packed(rows: DataFrame, key: str, side: str) -> DataFrame:
    non_key_cols = ", ".join(quoted(name) for name in rows.columns if name != key)
    return rows.selectExpr(quoted(key), f"struct({non_key_cols}) AS {side}")


def _flatten_pairs(pairs_df: DataFrame, key: str) -> DataFrame:
    return pairs_df.select(key, *(f"{side}.*" for side in _JOIN_SIDES))


def merge_arrivals(
    arrivals: DataFrame,
    batch_id: int,
    merged_table: str,
    waiting_table: str,
    ranges: KeyRanges = KeyRanges(KEY),
) -> None:
    """Match a micro-batch of one-sided ``(key, transaction, identity)`` rows with each other and with buffered rows.

    Only the batch's key ranges are read, and those partitions of the waiting table are rewritten without matched rows.
    Replays are safe: both writes are idempotent per batch, and a row stays buffered until its match is committed.
    """
    spark = arrivals.sparkSession
    key = ranges.key
    range_bounds = ranges.touched_by(arrivals)
    merged_keys_df = read_table(spark, merged_table, range_bounds).select(key)
    pairs_df = checkpoint_dataframe(
        arrivals.unionByName(read_table(spark, waiting_table, range_bounds))
        .groupBy(key)
        .agg(*(F.any_value(side, True).alias(side) for side in _JOIN_SIDES))
        .join(merged_keys_df.hint("merge"), key, "left_anti")
    )
    is_matched = F.col("transaction").isNotNull() & F.col("identity").isNotNull()
    append_batch(
        ranges.mark(_flatten_pairs(pairs_df.filter(is_matched), key)),
        merged_table,
        batch_id,
    )
    replace_ranges(
        ranges.mark(pairs_df.filter(~is_matched)), waiting_table, range_bounds, batch_id
    )


def merge_streams(
    transactions_df: DataFrame,
    identities_df: DataFrame,
    merged_table: str,
    waiting_table: str,
    ranges: KeyRanges = KeyRanges(KEY),
    every: str | None = None,
) -> StreamingQuery:
    """Inner-join the two streams into a table with one row per key and all columns from both sides."""
    arrivals_df = _packed(transactions_df, ranges.key, "transaction").unionByName(
        _packed(identities_df, ranges.key, "identity"), allowMissingColumns=True
    )
    create_table(
        arrivals_df.sparkSession,
        merged_table,
        _flatten_pairs(arrivals_df, ranges.key).schema,
    )
    create_table(arrivals_df.sparkSession, waiting_table, arrivals_df.schema)
    merge_batch = partial(
        merge_arrivals,
        merged_table=merged_table,
        waiting_table=waiting_table,
        ranges=ranges,
    )
    return process_batches(arrivals_df, merge_batch, merged_table, every)
