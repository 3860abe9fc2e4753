"""Store a design matrix as columnar blocks, so many model fits can share one pass over the data."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.copies import COPIES, row_weight
from paysieve.functions.vectors import vector_size
from paysieve.operators.encoding import FEATURES
from paysieve.operators.splits import FOLD
from paysieve.sources.workspace import ship_package_to_executors

TARGET = "label"

# Sentinel fold ID: holding it out trains on every row.
NO_FOLD = -1

# Approximate block size, which keeps a task's memory use independent of its row count.
VALUES_PER_BLOCK = 2**23
MAX_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Block:
    """A batch of rows, with one array per feature in ``columns``, each in the narrowest lossless dtype."""

    labels: np.ndarray
    weights: np.ndarray
    folds: np.ndarray
    columns: list[np.ndarray]

    def __getstate__(self) -> dict:
        """Bit-pack the binary columns, often the majority, because cached blocks are deserialised on every pass."""
        columns = [
            None if is_binary_column(column) else column for column in self.columns
        ]
        bits = [
            np.packbits(column)
            for column, non_binary in zip(self.columns, columns)
            if non_binary is None
        ]
        return vars(self) | {"columns": columns, "bits": np.array(bits, np.uint8)}

    def __setstate__(self, state: dict) -> None:
        unpacked = (
            np.unpackbits(bits, count=len(state["labels"]))
            for bits in state.pop("bits")
        )
        vars(self).update(
            state,
            columns=[
                next(unpacked) if column is None else column
                for column in state["columns"]
            ],
        )


def is_binary_column(column: np.ndarray) -> bool:
    """Return whether a block column contains only 0 and 1."""
    return column.dtype == np.uint8 and column.max(initial=0) <= 1


def matrix_width(matrix: DataFrame) -> int:
    """Return the number of features in a non-empty design matrix."""
    num_attrs = matrix.schema[FEATURES].metadata.get("ml_attr", {}).get("num_attrs")
    return num_attrs or matrix.select(vector_size(F.col(FEATURES))).first()[0]


def slots_of_kind(matrix: DataFrame, attr_type: str) -> set[int]:
    """Return the indices of features with the given ML attribute type, ``binary`` or ``nominal``."""
    return {
        attr["idx"]
        for attr in matrix.schema[FEATURES]
        .metadata.get("ml_attr", {})
        .get("attrs", {})
        .get(attr_type, ())
    }


def balanced_task_count(
    spark: SparkSession, row_count: int, max_rows: int = MAX_ROWS_PER_TASK
) -> int:
    """Return the smallest multiple of the core count that gives each task at most ``max_rows`` rows."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(row_count / (cores * max_rows)), 1)


def as_blocks(matrix: DataFrame, row_count: int) -> RDD[Block]:
    """Convert rows to blocks, partitioned so a pass runs in as few full task waves as the row count allows."""
    spark = matrix.sparkSession
    ship_package_to_executors(spark)
    fold = F.col(FOLD) if FOLD in matrix.columns else F.lit(0)
    vector = F.unwrap_udt(F.col(FEATURES))
    vector_fields = (vector[name].alias(name) for name in ("indices", "values"))
    rows_df = matrix.select(
        TARGET,
        row_weight(matrix).cast("double").alias(COPIES),
        fold.alias(FOLD),
        *vector_fields,
    )
    packed_df = rows_df.mapInArrow(
        partial(_pack_blocks, matrix_width(matrix)), "block_no int, block binary"
    )
    num_partitions = balanced_task_count(spark, row_count)
    assigned_df = packed_df.withColumn(
        "task", (F.spark_partition_id() + F.col("block_no")) % num_partitions
    )
    return assigned_df.repartitionById(num_partitions, "task").rdd.map(
        lambda row: pickle.loads(row.block)
    )


@contextmanager
def cached(parts: RDD) -> Iterator[RDD]:
    """Persist an RDD for the duration of the ``with`` block."""
    try:
        yield parts.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        parts.unpersist()


def _pack_blocks(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_no, chunks in enumerate(
        _group_batches(batches, max(VALUES_PER_BLOCK // width, 1))
    ):
        labels, weights, folds, *columns = map(
            np.concatenate, zip(*(_batch_to_arrays(chunk, width) for chunk in chunks))
        )
        block = pickle.dumps(Block(labels.astype(np.int8), weights, folds, columns))
        yield pa.record_batch(
            {
                "block_no": pa.array([block_no], pa.int32()),
                "block": pa.array([block], pa.binary()),
            }
        )


def _group_batches(
    batches: Iterable[pa.RecordBatch], group_size: int, chunk_size: int = 2048
) -> Iterator[list[pa.RecordBatch]]:
    chunks, buffered_rows = [], 0
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunks.append(batch.slice(start, chunk_size))
            buffered_rows += len(chunks[-1])
            if buffered_rows >= group_size:
                yield chunks
                chunks, buffered_rows = [], 0
    if chunks:
        yield chunks


def _batch_to_arrays(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    lengths = batch["values"].value_lengths().to_numpy()
    values = batch["values"].flatten().to_numpy()
    sparse = batch["indices"].is_valid().to_numpy(zero_copy_only=False)
    dense = np.zeros((len(batch), width))
    from_sparse = np.repeat(sparse, lengths)
    dense[~sparse] = values[~from_sparse].reshape(-1, width)
    dense[
        np.repeat(np.flatnonzero(sparse), lengths[sparse]),
        batch["indices"].flatten().to_numpy(),
    ] = values[from_sparse]
    labels, weights, folds = (
        batch[name].to_numpy(zero_copy_only=False) for name in (TARGET, COPIES, FOLD)
    )
    if not (np.isfinite(values).all() and np.isin(labels, (0, 1)).all()):
        raise ValueError("Features must be finite, and labels must be 0 or 1.")
    with np.errstate(invalid="ignore", over="ignore"):
        casts = [dense.astype(np.uint8), dense.astype(np.float32), dense]
    narrowest = np.argmax([(cast == dense).all(axis=0) for cast in casts], axis=0)
    return [
        labels,
        weights,
        folds,
        *(casts[cast_idx][:, i].copy() for i, cast_idx in enumerate(narrowest)),
    ]
