"""Represent duplicate rows as a single row with a frequency weight.

The optional ``_copies`` column holds each row's weight. Operators honour it and default to a weight of 1 when it is
absent. A payment ingested a million times is then a single row and does not cause data skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIES = "_copies"

# A row's copies are expanded in chunks of this size to distribute them across tasks.
COPIES_PER_CHUNK = 10_000


def copies_column(df: DataFrame) -> list[str]:
    """Return ``[_copies]`` for use in a select if the column exists, otherwise an empty list."""
    return [COPIES] if COPIES in df.columns else []


def row_weight(df: DataFrame) -> Column:
    """Return each row's frequency weight, defaulting to 1."""
    return F.col(COPIES) if copies_column(df) else F.lit(1).cast("bigint")


def count_rows(df: DataFrame, condition: Column | None = None) -> Column:
    """Return a weighted row count aggregate, optionally restricted to rows matching ``condition``."""
    weight = row_weight(df) if condition is None else F.when(condition, row_weight(df))
    return F.coalesce(F.sum(weight), F.lit(0))


def expand_copies(df: DataFrame, copies_per_chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Repeat each row ``_copies`` times, for outputs that must include every duplicate."""
    if not copies_column(df):
        return df
    chunks_df = df.withColumn(
        "_start", F.expr(f"explode(sequence(0L, {COPIES} - 1, {copies_per_chunk}L))")
    )
    # The chunks are small but explode into many rows, so Spark must not coalesce this shuffle based on its input size.
    repartitioned_df = chunks_df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    repeats = F.expr(
        f"explode(sequence(1L, least({COPIES} - _start, {copies_per_chunk}L)))"
    )
    return repartitioned_df.withColumn("_repeat", repeats).drop(
        COPIES, "_start", "_repeat"
    )
