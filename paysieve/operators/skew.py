"""A salted join for arbitrarily skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.session import get_shuffle_partitions

SALT = "_salt"


def with_salt(df: DataFrame, salt_columns: Sequence[Column | str]) -> DataFrame:
    """Add ``SALT``, a hash modulo the number of shuffle partitions. Hashing keeps it deterministic on task retries."""
    return df.withColumn(
        SALT,
        F.pmod(
            F.xxhash64(*salt_columns), F.lit(get_shuffle_partitions(df.sparkSession))
        ),
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    salt_columns: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, distributing each key's rows across tasks by a hash of ``salt_columns``.

    A lookup row is replicated only for the salts that occur with its key: once for a rare key, and once per partition
    for a hot key. ``df`` is scanned twice; the second scan reads only the join key and ``salt_columns``.
    No input is broadcast, because each grows with the data and file sizes greatly underestimate in-memory size.
    """
    df = with_salt(df, salt_columns)
    replicated_df = df.select(on, SALT).distinct().join(lookup_df.hint("merge"), on)
    return df.join(replicated_df.hint("merge"), [on, SALT], how).drop(SALT)
