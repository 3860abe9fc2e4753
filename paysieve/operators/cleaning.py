"""Drop sparse columns, then incomplete rows, and report the resulting data loss. Missing values are not imputed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from paysieve.functions.columns import (
    is_missing_sql,
    has_no_missing_values,
    select_columns,
)
from paysieve.functions.copies import COPIES, copies_column, count_rows
from paysieve.functions.long_form import COLUMN_NAME, COLUMN_NO, join_column_names
from paysieve.operators.completeness import (
    MIN_NON_NULL_RATIO,
    RATIO_DIGITS,
    profile_completeness,
    non_null_ratio,
    is_dense,
)
from paysieve.operators.merge import IDENTITY_SUMMARY, TRANSACTION_SUMMARY, Payments
from paysieve.sources import filesystem
from paysieve.sources.versions import current_version, new_version

# Maximum cardinality of a categorical feature in a tree with Spark's default maxBins.
MAX_LEVELS = 32


@dataclass(frozen=True)
class ColumnSelection:
    """Columns selected from one table, stored so that the same projection can be applied to other tables."""

    columns: tuple[str, ...]

    def apply(self, df: DataFrame, optional: Sequence[str] = ()) -> DataFrame:
        """Select the stored columns. Only those in ``optional``, such as the label, may be missing."""
        missing_optional = set(optional) - set(df.columns)
        return select_columns(
            df,
            [
                *(name for name in self.columns if name not in missing_optional),
                *copies_column(df),
            ],
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save this selection as the current version in ``folder``."""
        with new_version(spark, folder) as path:
            filesystem.write_json(spark, f"{path}/columns.json", self.columns)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ColumnSelection:
        """Load the selection most recently saved to ``folder``."""
        return cls(
            tuple(
                filesystem.read_json(
                    spark, f"{current_version(spark, folder)}/columns.json"
                )
            )
        )


def select_dense_columns(
    profile: DataFrame,
    min_ratio: float = MIN_NON_NULL_RATIO,
    digits: int | None = RATIO_DIGITS,
) -> ColumnSelection:
    """Select the columns of a completeness profile whose non-null ratio meets ``min_ratio``, in table order."""
    dense_df = profile.filter(is_dense(min_ratio, digits)).select(
        COLUMN_NO, COLUMN_NAME
    )
    return ColumnSelection(tuple(name for _, name in sorted(dense_df.collect())))


def select_low_cardinality_columns(
    columns: Sequence[str], cardinality_df: DataFrame, max_levels: int = MAX_LEVELS
) -> ColumnSelection:
    """Select ``columns``, excluding those above ``max_levels`` in ``cardinality_df``, a ``count_levels`` result."""
    high_cardinality = {
        row[COLUMN_NAME]
        for row in cardinality_df.filter(F.col("levels") > max_levels).collect()
    }
    return ColumnSelection(
        tuple(name for name in columns if name not in high_cardinality)
    )


def drop_incomplete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (all columns by default)."""
    schema = df.schema
    return df.filter(
        has_no_missing_values(
            schema if columns is None else (schema[name] for name in columns)
        )
    )


def clean(payments: Payments, selection: ColumnSelection | None = None) -> Payments:
    """Select the dense columns, or those in ``selection`` if given, then drop rows with missing values."""
    selection = selection or select_dense_columns(profile_completeness(payments))
    return payments.with_columns(selection.columns).without_gaps()


def _max_missing_rank_sql(
    get_rank: Callable[[str], int],
) -> Callable[[list[StructField]], str]:
    """Return a SQL builder for the highest rank among a row's columns with missing values, or -1 if there are none."""

    def summary_sql(fields: list[StructField]) -> str:
        rank_exprs = [
            f"if({is_missing_sql(field)}, {get_rank(field.name)}, -1)"
            for field in fields
        ]
        return f"array_max(array({', '.join(['-1', *rank_exprs])}))"

    return summary_sql


def sweep_completeness_thresholds(
    payments: Payments, min_percents: Sequence[int]
) -> DataFrame:
    """Count the columns, rows and fraud rows that cleaning would retain at each completeness threshold.

    A row is retained exactly when the threshold drops the most complete column in which it has a missing value, so one
    value per row is enough to evaluate all thresholds in a single pass.
    """
    ratios = (
        profile_completeness(payments).select(COLUMN_NAME, non_null_ratio()).collect()
    )
    percent_by_column = {
        name: -1 if ratio is None else round(ratio * 100) for name, ratio in ratios
    }
    summary_df = payments.summarised(
        _max_missing_rank_sql(percent_by_column.__getitem__)
    )
    max_missing_rank = F.greatest(TRANSACTION_SUMMARY, IDENTITY_SUMMARY)
    outcomes = [
        F.struct(
            F.lit(threshold).alias("min_percent"),
            F.lit(
                sum(percent >= threshold for percent in percent_by_column.values())
            ).alias("columns_kept"),
            count_rows(summary_df, max_missing_rank < threshold).alias("rows_kept"),
            count_rows(
                summary_df,
                (max_missing_rank < threshold) & (F.col(payments.label) == 1),
            ).alias("fraud_kept"),
        )
        for threshold in min_percents
    ]
    return summary_df.agg(F.array(*outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )


def dropped_rows_by_column(payments: Payments) -> DataFrame:
    """For each column, count the rows missing it, the rows missing only it, and the fraud rows among the latter."""
    positions = {
        name: position for position, name in enumerate(payments.columns, start=1)
    }

    def missing_columns_sql(fields: list[StructField]) -> str:
        position_exprs = [
            f"if({is_missing_sql(field)}, {positions[field.name]}, 0)"
            for field in fields
        ]
        return f"array_remove(array({', '.join(['0', *position_exprs])}), 0)"

    missing_columns = F.concat(TRANSACTION_SUMMARY, IDENTITY_SUMMARY)
    missing_df = payments.summarised(missing_columns_sql).select(
        COPIES,
        payments.label,
        (F.size(missing_columns) == 1).alias("sole"),
        F.explode(missing_columns).alias(COLUMN_NO),
    )
    counts_df = missing_df.groupBy(COLUMN_NO).agg(
        count_rows(missing_df).alias("gap_rows"),
        count_rows(missing_df, F.col("sole")).alias("sole_gap_rows"),
        count_rows(missing_df, F.col("sole") & (F.col(payments.label) == 1)).alias(
            "sole_gap_fraud"
        ),
    )
    return join_column_names(counts_df, payments.columns).fillna(0).drop(COLUMN_NO)


def retention_by_stage(payments: Payments, by: str) -> DataFrame:
    """Count the distinct payments and fraud cases retained at each stage, grouped by the transaction column ``by``.

    The stages are ``transaction`` (all payments), ``merged`` (matched to an identity) and ``clean`` (no missing values
    in the selected columns). A single left join determines which stages each payment reaches.
    """
    summary_df = payments.summarised(
        _max_missing_rank_sql(lambda name: 0), keep=[by], how="left"
    )
    stage_conditions = {
        "transaction": F.lit(True),
        "merged": F.col(IDENTITY_SUMMARY).isNotNull(),
        "clean": (F.col(TRANSACTION_SUMMARY) < 0) & (F.col(IDENTITY_SUMMARY) < 0),
    }
    stage_counts = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.count_if(condition).alias("payments"),
            F.count_if(condition & (F.col(payments.label) == 1)).alias(
                "fraud_payments"
            ),
        )
        for stage, condition in stage_conditions.items()
    ]
    return (
        summary_df.groupBy(by)
        .agg(F.array(*stage_counts).alias("stages"), F.count("*").alias("all_payments"))
        .select(by, "all_payments", F.inline("stages"))
        .withColumn("fraud_rate", F.try_divide("fraud_payments", "payments"))
        .withColumn("retained_share", F.col("payments") / F.col("all_payments"))
        .drop("all_payments")
    )
