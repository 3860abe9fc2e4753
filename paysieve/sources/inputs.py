"""Batch and streaming readers for Parquet input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.columns import literal_array

# Process a backlog in micro-batches of roughly this size to limit the work lost on a restart.
BYTES_PER_BATCH = 64 * 2**30

# By default, Spark silently skips files more than a week older than the newest file it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "365000d"}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream an input table, reading its existing files and then new files as they arrive."""
    # The file source requires a directory or a glob, and this glob also matches a single file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.options(**NO_FILE_AGE_LIMIT_OPTIONS).schema(
        read_input(spark, data_dir, name).schema
    )
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, such as one per column or candidate. ``schema`` is a DDL string."""
    return spark.range(1, numPartitions=1).select(
        F.inline(literal_array(rows, f"struct<{schema}>"))
    )
