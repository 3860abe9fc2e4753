"""Profile the merged table: shape, summary statistics, completeness and cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.columns import numeric_columns, union_all
from paysieve.functions.long_form import COLUMN_NAME
from paysieve.layout import LABEL
from paysieve.models.candidates import TREE_BINS
from paysieve.operators import completeness as profiles
from paysieve.operators import describe
from paysieve.operators.cleaning import MAX_LEVELS, clean
from paysieve.operators.comparison import auc_by_feature
from paysieve.operators.levels import count_levels
from paysieve.operators.selection import select_features
from paysieve.operators.sketches import approx_distinct_counts, compute_quantile_cuts
from paysieve.plans.stages import (
    get_categorical_counts,
    clean_payments,
    merged_payments,
    unlabelled_payments,
)
from paysieve.sources.inputs import read_input


def _load_clean_numeric_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, tuple[str, ...]]:
    """Return the cleaned rows projected to their numeric features, along with the feature names."""
    payments = clean_payments(spark, data_dir)
    columns = select_features(payments.schema).numeric
    return payments.with_columns(columns).counted(), columns


def stage_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and columns of both inputs and of the merged, pruned and cleaned tables."""
    merged = merged_payments(spark, data_dir)
    cleaned = clean(merged)
    merged_keys_df = merged.with_columns([]).counted()
    return union_all(
        [
            describe.table_shape("transaction", merged.transactions),
            describe.table_shape("identity", merged.identities),
            describe.table_shape("merged", merged_keys_df, merged.columns),
            describe.table_shape("pruned", merged_keys_df, cleaned.columns),
            describe.table_shape(
                "clean", cleaned.with_columns([]).counted(), cleaned.columns
            ),
        ]
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of each numeric column in the merged table."""
    payments = merged_payments(spark, data_dir)
    columns = numeric_columns(payments.schema)
    return describe.describe_numbers(payments.with_columns(columns).counted(), columns)


def describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min and max of each string column in the merged table.

    Also includes the mean and standard deviation of the values that parse as numbers.
    """
    return describe.describe_text(
        *get_categorical_counts(merged_payments(spark, data_dir))
    )


def describe_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics by class for each cleaned numeric feature, to compare fraud with non-fraud."""
    return describe.describe_by_group(
        *_load_clean_numeric_features(spark, data_dir), by=LABEL
    )


def non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row of non-null counts per transaction column, before the join drops unmatched rows."""
    return profiles.non_null_counts(
        read_input(spark, data_dir, "train_transaction")
    ).drop(profiles.ROW_COUNT)


def completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merged column's non-null count and rounded non-null ratio, which cleaning uses to select columns."""
    profile = profiles.with_non_null_ratio(
        profiles.profile_completeness(merged_payments(spark, data_dir))
    )
    return profile.select(
        F.col(COLUMN_NAME).alias("variable"), "not_null_count", "not_null_proportion"
    )


def complete_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged columns whose non-null ratio rounds to 100%, with their remaining null counts."""
    profile = profiles.profile_completeness(merged_payments(spark, data_dir))
    return profiles.complete_columns(profile).withColumnRenamed(COLUMN_NAME, "variable")


def unlabelled_profile_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare non-null ratios in labelled and unlabelled payments, to check that the column selection still applies."""
    return profiles.compare_profiles(
        profiles.profile_completeness(merged_payments(spark, data_dir)),
        profiles.profile_completeness(unlabelled_payments(spark, data_dir)),
    )


def categorical_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each string column's exact cardinality before and after cleaning (null if the column is dropped)."""
    merged = merged_payments(spark, data_dir)
    merged_levels_df = count_levels(*get_categorical_counts(merged)).withColumnRenamed(
        "levels", "merged_levels"
    )
    clean_levels_df = count_levels(
        *get_categorical_counts(clean(merged))
    ).withColumnRenamed("levels", "clean_levels")
    return merged_levels_df.join(clean_levels_df, COLUMN_NAME, "left")


def high_cardinality_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned categorical columns with 32 or more levels, which determine how many bins a tree needs."""
    return count_levels(
        *get_categorical_counts(clean_payments(spark, data_dir))
    ).filter(F.col("levels") >= MAX_LEVELS)


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each merged column's distinct count, to identify code columns and high-cardinality categoricals."""
    payments = merged_payments(spark, data_dir)
    return approx_distinct_counts(payments.counted(), payments.columns)


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quantile bin boundaries of each cleaned numeric feature, using the decision trees' bin count."""
    return compute_quantile_cuts(
        *_load_clean_numeric_features(spark, data_dir), bins=TREE_BINS
    )


def feature_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC AUC of each cleaned numeric feature, to select features for a small model."""
    return auc_by_feature(*_load_clean_numeric_features(spark, data_dir))
