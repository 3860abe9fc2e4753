"""Deduplicate streams, regardless of how late the duplicates arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spread each key's duplicates across this many salt buckets before the final deduplication.
NUM_SALT_BUCKETS = 64


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key. The state store holds only keys.

    Spark does no map-side aggregation before streaming deduplication, so all duplicates of a hot key would go to one
    task. A salted first pass limits this skew by leaving at most one row per key and salt bucket.
    """
    salted_df = df.withColumn("_lane", F.spark_partition_id() % NUM_SALT_BUCKETS)
    return (
        salted_df.dropDuplicates([*keys, "_lane"])
        .drop("_lane")
        .dropDuplicates(list(keys))
    )
