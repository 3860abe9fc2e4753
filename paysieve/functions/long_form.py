"""Reshape a wide DataFrame to long format so that one small aggregation covers every column.

At this width, Spark's code generation cannot handle one aggregate per column, or ``unpivot``. Exploding a single
array avoids the problem, and the exploded rows are aggregated in the task that produces them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.columns import literal_array, quoted
from paysieve.functions.copies import copies_column

COLUMN_NO = "column_no"
COLUMN_NAME = "column_name"
VALUE = "value"


def melt(
    df: DataFrame, columns: Sequence[str], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into 1-based ``column_no`` and ``value``, retaining ``keep`` and ``_copies`` if present."""
    passthrough_cols = [quoted(name) for name in (*keep, *copies_column(df))]
    values_sql = ", ".join(f"CAST({quoted(name)} AS {value_type})" for name in columns)
    # The outer variant stops Spark from building each array a second time to check whether it is empty.
    generator = "posexplode_outer" if columns else "posexplode"
    return (
        df.selectExpr(
            *passthrough_cols,
            f"CAST(array({values_sql}) AS array<{value_type}>) AS _cells",
        )
        .selectExpr(*passthrough_cols, f"{generator}(_cells) AS (_position, {VALUE})")
        .selectExpr(*passthrough_cols, f"_position + 1 AS {COLUMN_NO}", VALUE)
    )


def column_name(columns: Sequence[str]) -> Column:
    """Map ``column_no`` to its column name."""
    return F.element_at(literal_array(columns, "string"), F.col(COLUMN_NO)).alias(
        COLUMN_NAME
    )


def build_column_lookup(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Build a lookup table from ``column_no`` to ``column_name``."""
    index_df = spark.range(1, len(columns) + 1, numPartitions=1).selectExpr(
        f"int(id) AS {COLUMN_NO}"
    )
    return index_df.select(COLUMN_NO, column_name(columns))


def join_column_names(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Join column names to statistics with at most one row per ``column_no``; unmatched columns get null statistics."""
    return build_column_lookup(stats_df.sparkSession, columns).join(
        F.broadcast(stats_df), COLUMN_NO, "left"
    )
