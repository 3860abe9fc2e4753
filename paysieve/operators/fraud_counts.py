"""Fraud counts, overall and by category. Each report is one aggregation, with partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.copies import count_rows
from paysieve.functions.long_form import COLUMN_NO, column_name
from paysieve.layout import LABEL
from paysieve.operators.levels import LEVEL, unpivot_levels
from paysieve.sources.workspace import checkpoint_dataframe


def filter_fraud_rows(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Return only the fraudulent rows."""
    return df.filter(F.col(label) == 1)


def class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Return the ``count`` and ``share`` of each class present in the data."""
    class_counts = [
        F.struct(
            F.lit(value).alias(label),
            count_rows(df, F.col(label) == value).alias("count"),
        )
        for value in (0, 1)
    ]
    return (
        df.agg(
            F.array(*class_counts).alias("classes"), count_rows(df).alias("all_rows")
        )
        .select(F.inline("classes"), "all_rows")
        .filter(F.col("count") > 0)
        .select(label, "count", (F.col("count") / F.col("all_rows")).alias("share"))
    )


def fraud_counts(df: DataFrame, by: Sequence[str], label: str = LABEL) -> DataFrame:
    """Return ``count_fraud`` and ``count`` for each group. Supports streaming DataFrames."""
    fraud_count = count_rows(df, F.col(label) == 1)
    return df.groupBy(*by).agg(
        fraud_count.alias("count_fraud"), count_rows(df).alias("count")
    )


def with_fraud_rate(counts_df: DataFrame) -> DataFrame:
    """Add ``fraud_rate`` to the output of ``fraud_counts``."""
    return counts_df.withColumn("fraud_rate", F.col("count_fraud") / F.col("count"))


def groups_with_fraud(df: DataFrame, by: str, label: str = LABEL) -> DataFrame:
    """Return ``count_fraud`` and ``count`` for each non-null value of ``by`` with at least one fraudulent row."""
    return fraud_counts(df.filter(F.col(by).isNotNull()), [by], label).filter(
        F.col("count_fraud") > 0
    )


def fraud_overview(
    df: DataFrame, categorical_columns: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Return the class counts and each column's ``groups_with_fraud``, keyed by ``report`` and ``group_value``."""
    columns = [label, *categorical_columns]
    counts_df = fraud_counts(
        unpivot_levels(df, columns, keep=[label]), [COLUMN_NO, LEVEL], label
    )
    is_reported = (column_name(columns) == label) | (
        F.col(LEVEL).isNotNull() & (F.col("count_fraud") > 0)
    )
    return counts_df.filter(is_reported).select(
        column_name(columns).alias("report"),
        F.col(LEVEL).alias("group_value"),
        "count_fraud",
        "count",
    )


def fraud_rates(df: DataFrame, columns: Sequence[str], label: str = LABEL) -> DataFrame:
    """Return the counts, ``fraud_rate`` and share of total fraud for each level of each column, including null."""
    counts_df = checkpoint_dataframe(
        fraud_counts(
            unpivot_levels(df, columns, keep=[label]), [COLUMN_NO, LEVEL], label
        )
    )
    # Safe to broadcast: one row per column, regardless of cardinality.
    totals_df = counts_df.groupBy(COLUMN_NO).agg(
        F.sum("count_fraud").alias("all_fraud")
    )
    return with_fraud_rate(counts_df.join(F.broadcast(totals_df), COLUMN_NO)).select(
        column_name(columns),
        LEVEL,
        "count_fraud",
        "count",
        "fraud_rate",
        F.try_divide("count_fraud", "all_fraud").alias("fraud_share"),
    )
