"""Profile the levels (distinct values) of categorical columns. Strings are compared exactly, and null is a level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.copies import count_rows
from paysieve.functions.long_form import (
    COLUMN_NO,
    VALUE,
    column_name,
    melt,
    join_column_names,
)

LEVEL = "level_value"


def unpivot_levels(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and column, with ``column_no`` and the value as a string in ``level_value``."""
    return melt(df, columns, "string", keep).withColumnRenamed(VALUE, LEVEL)


def level_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``row_count`` per ``column_no`` and ``level_value``, using a single scan for all columns."""
    long_df = unpivot_levels(df, columns)
    return long_df.groupBy(COLUMN_NO, LEVEL).agg(count_rows(long_df).alias("row_count"))


def count_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact cardinality, as ``levels``, per ``column_name``."""
    counts_df = (
        level_frequencies(df, columns)
        .groupBy(COLUMN_NO)
        .agg(F.count("*").alias("levels"))
    )
    return join_column_names(counts_df, columns).fillna(0).drop(COLUMN_NO)


def unseen_levels(
    df: DataFrame, reference_df: DataFrame, columns: Sequence[str], time_col: str
) -> DataFrame:
    """Return the non-null levels in ``df`` but not in ``reference_df``, with their ``row_count`` and ``first_dt``."""
    long_df = unpivot_levels(df, columns, keep=[time_col]).filter(
        F.col(LEVEL).isNotNull()
    )
    levels_df = long_df.groupBy(COLUMN_NO, LEVEL).agg(
        count_rows(long_df).alias("row_count"), F.min(time_col).alias("first_dt")
    )
    unseen_df = levels_df.join(
        level_frequencies(reference_df, columns), [COLUMN_NO, LEVEL], "left_anti"
    )
    return unseen_df.select(column_name(columns), LEVEL, "row_count", "first_dt")
