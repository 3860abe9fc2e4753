"""Join per-document results back to the full rows, even when duplicates of one row make up most of the table.

Hash partitioning on content cannot separate identical rows. They are either deduplicated before the shuffle or salted
by source partition id, which is stable across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.llm.batches import drop_null_doc_ids, text_or_empty
from paysieve.operators.skew import SALT
from paysieve.session import get_shuffle_partitions

# Composite key that identifies a document, since different texts may share an id.
TEXT_KEY = ("doc_id", "text_hash")


def text_hash() -> Column:
    """Return the ``text_hash`` column of ``TEXT_KEY``. Null text is hashed as an empty string."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def key_by_text(docs: DataFrame) -> DataFrame:
    """Return the ``TEXT_KEY`` columns and the full row, nested in a ``document`` struct to avoid name collisions."""
    return drop_null_doc_ids(docs).select(
        F.col("doc_id").cast("long"), text_hash(), F.struct("*").alias("document")
    )


def deduplicate_by_text_key(df: DataFrame) -> DataFrame:
    """Deduplicate ``key_by_text`` output on ``TEXT_KEY``, keeping the row whose other columns sort first as a string.

    Each task drops its own duplicates before the shuffle, and the result is partitioned for a join on the key.
    """
    sort_key = (
        F.col("document")
        .withField("text", F.col("document.text").isNull())
        .cast("string")
    )
    row_number = F.row_number().over(Window.partitionBy(*TEXT_KEY).orderBy(sort_key))
    return df.withColumn("copy", row_number).filter(F.col("copy") == 1).drop("copy")


def skew_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has at most one row per key. The join key must include ``doc_id``.

    A hot key, one with more rows than the average partition, is salted across all partitions and its lookup row is
    replicated to each. There are fewer hot keys than partitions. Detection scans only ``doc_id`` first, and reads the
    rest of the key only for hot ids.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    # A hot key must also have more rows than there are partitions, so its lookup replicas never outnumber its rows.
    threshold = max(df.count() / n_partitions, n_partitions)
    doc_id = F.col("doc_id")
    key_hash = F.xxhash64(*on)
    candidates = df.filter(doc_id.isin(_find_hot_keys(df, doc_id, threshold)))
    n_salts = F.when(
        key_hash.isin(_find_hot_keys(candidates, key_hash, threshold)), n_partitions
    ).otherwise(1)
    replicated = lookup_df.withColumn(
        SALT, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        df.withColumn(SALT, F.spark_partition_id() % n_salts)
        .join(replicated, [*on, SALT], how)
        .drop(SALT)
    )


def _find_hot_keys(df: DataFrame, key: Column, threshold: float) -> list[int]:
    counts = df.groupBy(key.alias("value")).count()
    return [row.value for row in counts.filter(F.col("count") > threshold).collect()]
