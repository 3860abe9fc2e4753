"""Running totals and ranks within groups of any size.

A window partitioned by the group would put a whole group into one task. Here the rows are shuffled once into
ranges, the blocks. Each block is summed up on its own, and only the sums of the blocks are brought together.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.columns import literal_array
from paysieve.session import get_shuffle_partitions
from paysieve.sources.workspace import checkpoint_dataframe

# Fewer rows than this are not worth a task of their own.
MIN_ROWS_PER_BLOCK = 50_000
# The bounds of the blocks are picked from this many sampled rows per block, which evens them out to about 10%.
SAMPLES_PER_BLOCK = 100

_BLOCK_ID = "_block"


def running_totals(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column], amounts: Sequence[str]
) -> DataFrame:
    """Add ``<amount>_so_far`` and ``<amount>_total`` for each of the non-null ``amounts``, within each ``by`` group.

    Rows enter in ascending ``order``, nulls first; negate a number to go downwards. Rows that tie enter together and
    share a task, so heavy ties should be aggregated first.
    """
    key = F.struct(
        *(part.alias(f"part_{no}") for no, part in enumerate([*map(F.col, by), *order]))
    )
    stored = checkpoint_dataframe(rows.withColumn("_key", key))
    bounds = _compute_block_bounds(stored)
    literal = literal_array(bounds, stored.schema["_key"].dataType.simpleString())
    blocks = with_bucket_index(
        stored, literal, len(bounds), F.col("_key"), _BLOCK_ID
    ).drop("_key")

    in_block = Window.partitionBy(_BLOCK_ID, *by).orderBy(*order)
    whole_block = in_block.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {f"{amount}_so_far": F.sum(amount).over(in_block) for amount in amounts}
    sums |= {f"{amount}_total": F.sum(amount).over(whole_block) for amount in amounts}
    if not bounds:
        return blocks.coalesce(1).withColumns(sums).drop(_BLOCK_ID)
    return (
        # Hashing the block numbers would give some tasks several blocks and others none.
        blocks.repartitionById(len(bounds) + 1, _BLOCK_ID)
        .withColumns(sums)
        .withColumn("_piece", F.struct(_BLOCK_ID, *by))
        .join(
            F.broadcast(_compute_block_offsets(blocks, by, amounts)), "_piece", "left"
        )
        .withColumns(
            {
                name: F.col(name) + F.coalesce(F.col("_elsewhere")[name], F.lit(0))
                for name in sums
            }
        )
        .drop(_BLOCK_ID, "_piece", "_elsewhere")
    )


def with_bucket_index(
    rows: DataFrame, bounds: Column, size: int, value: Column, name: str
) -> DataFrame:
    """Add ``name``: how many of the ascending ``bounds``, of which there are at most ``size``, lie below the value.

    This is a binary search, with one projection per step so that it stays compiled.
    """
    rows = rows.withColumn(name, F.lit(0))
    below = F.col(name)
    for step in (2**power for power in reversed(range(size.bit_length()))):
        rows = rows.withColumn(
            name,
            below
            + F.when(F.get(bounds, below + (step - 1)) < value, step).otherwise(0),
        )
    return rows


def _compute_block_bounds(stored: DataFrame) -> list[dict]:
    """The keys at which one block ends and the next begins. They decide the balance of the tasks, never a result."""
    row_count = stored.count()
    blocks = min(
        get_shuffle_partitions(stored.sparkSession), row_count // MIN_ROWS_PER_BLOCK
    )
    if blocks < 2:
        return []
    sample = stored.filter(
        F.pmod(F.xxhash64("_key"), F.lit(row_count)) < blocks * SAMPLES_PER_BLOCK
    )
    picks = f"transform(sequence(1L, {blocks - 1}L), n -> get(keys, int(n * size(keys) div {blocks})))"
    ordered = sample.agg(F.sort_array(F.collect_set("_key")).alias("keys"))
    return json.loads(ordered.selectExpr(f"to_json(array_compact({picks}))").first()[0])


def _compute_block_offsets(
    blocks: DataFrame, by: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """What a group holds in earlier blocks and in all other blocks.

    Only a block's first and last group can reach into other blocks, so this has at most two rows per block.
    """
    group = Window.partitionBy(*by)
    earlier = group.orderBy(_BLOCK_ID).rowsBetween(Window.unboundedPreceding, -1)
    elsewhere = F.struct(
        *(F.sum(amount).over(earlier).alias(f"{amount}_so_far") for amount in amounts),
        *(
            (F.sum(amount).over(group) - F.col(amount)).alias(f"{amount}_total")
            for amount in amounts
        ),
    )
    return (
        blocks.groupBy(_BLOCK_ID, *by)
        .agg(*(F.sum(amount).alias(amount) for amount in amounts))
        .select(
            F.struct(_BLOCK_ID, *by).alias("_piece"),
            elsewhere.alias("_elsewhere"),
            F.count("*").over(group).alias("_blocks"),
        )
        .filter(F.col("_blocks") > 1)
        .drop("_blocks")
    )


def with_position(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Add ``position``, the rows of the group up to and including this one and its ties, and ``group_size``."""
    counted = running_totals(rows.withColumn("_one", F.lit(1)), by, order, ["_one"])
    return counted.withColumnsRenamed(
        {"_one_so_far": "position", "_one_total": "group_size"}
    ).drop("_one")
