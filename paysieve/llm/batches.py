"""Apply vectorized functions to a DataFrame in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysieve.llm.arrays import lengths_to_offsets, row_chunks
from paysieve.sources.workspace import ship_package_to_executors

Columns = Sequence[np.ndarray | pa.Array | pa.ChunkedArray | list]

# Bytes of text per batch, sized so that the derived arrays fit in the CPU cache.
BATCH_BYTES = 2**20


def drop_null_doc_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.where(F.col("doc_id").isNotNull())


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, dropping null IDs and replacing null text with empty strings."""
    return drop_null_doc_ids(docs).select(
        F.col("doc_id").cast("long"), text_or_empty(), *extra_cols
    )


def text_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split an array of texts into slices of at most ``max_bytes`` bytes. An oversized text gets its own slice."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return (
        slice(start, end)
        for start, end in row_chunks(lengths_to_offsets(lengths), max_bytes)
    )


def text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so each has at most ``max_bytes`` bytes of ``text``, or a single oversized row."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], max_bytes)
    )


def _make_table_builder(
    spark: SparkSession, schema: str | StructType
) -> Callable[[Columns], pa.Table]:
    ship_package_to_executors(spark)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return lambda columns: pa.Table.from_arrays(list(columns), schema=arrow_schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's record batches to produce batches of output columns."""
    build_table = _make_table_builder(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from build_table(columns).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each size-bounded batch of a DataFrame with a ``text`` column."""
    return map_partitions(df, lambda batches: map(func, text_batches(batches)), schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must choose a key with bounded group sizes."""
    build_table = _make_table_builder(df.sparkSession, schema)
    return df.groupBy(key).applyInArrow(lambda group: build_table(func(group)), schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames and apply ``func`` for each key present in ``left_df``. Group sizes must be bounded."""
    build_table = _make_table_builder(left_df.sparkSession, schema)
    empty_columns = [[] for _ in StructType.fromDDL(schema)]
    cogrouped = left_df.groupBy(key).cogroup(right_df.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left, right: build_table(
            func(left, right) if len(left) else empty_columns
        ),
        schema,
    )
