"""Feature encoding and data splitting jobs for the cleaned payments table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.columns import quoted
from paysieve.functions.copies import expand_copies
from paysieve.functions.long_form import COLUMN_NAME
from paysieve.functions.vectors import nonzero_indices, nonzero_values, vector_size
from paysieve.layout import KEY, LABEL, TIME
from paysieve.models.training import TARGET, design_matrix
from paysieve.operators import levels, splits
from paysieve.operators.cleaning import ColumnSelection
from paysieve.operators.encoding import FEATURES, FeatureEncoder
from paysieve.operators.merge import Payments
from paysieve.operators.selection import select_features
from paysieve.operators.vocabulary import LEVEL_INDEX, Vocabulary, index_column
from paysieve.plans.stages import (
    get_categorical_counts,
    clean_payments,
    unlabelled_payments,
)
from paysieve.sources.csv_checkpoint import read_csv_checkpoint, write_csv_checkpoint
from paysieve.sources.outputs import write_table
from paysieve.sources.versions import has_finished_version
from paysieve.sources.workspace import resolve_output_dir, landed


def _fit_encoder(payments: Payments, drop_last: bool) -> FeatureEncoder:
    counts_df, _ = get_categorical_counts(payments)
    return FeatureEncoder.fit(counts_df, select_features(payments.schema), drop_last)


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary of each cleaned categorical column, with levels indexed by descending frequency."""
    return Vocabulary.fit(
        *get_categorical_counts(clean_payments(spark, data_dir))
    ).table


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the cleaned categorical columns. Each column's least frequent level maps to the zero vector."""
    payments = clean_payments(spark, data_dir)
    encoder = _fit_encoder(payments, drop_last=True)
    return encoder.one_hot_cells(
        payments.with_columns(encoder.features.categorical).rows(), KEY
    ).drop(LEVEL_INDEX)


def encode_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode unlabelled payments with vocabularies fitted on labelled data.

    Unseen and null levels map to the zero vector.
    """
    encoder = _fit_encoder(clean_payments(spark, data_dir), drop_last=False)
    unlabelled_df = (
        unlabelled_payments(spark, data_dir)
        .with_columns(encoder.features.categorical)
        .rows()
    )
    return encoder.one_hot_cells(unlabelled_df, KEY).select(
        KEY, COLUMN_NAME, LEVEL_INDEX, "width", "hot_slot"
    )


def unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and first-seen time of levels present in unlabelled payments but not in cleaned payments."""
    known_df, columns = get_categorical_counts(clean_payments(spark, data_dir))
    unlabelled_df = (
        unlabelled_payments(spark, data_dir).with_columns([TIME, *columns]).counted()
    )
    return levels.unseen_levels(unlabelled_df, known_df, columns, TIME)


def feature_slot_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each design matrix index to its feature and its non-zero row count in the cleaned data."""
    payments = clean_payments(spark, data_dir)
    encoder = _fit_encoder(payments, drop_last=True)
    return encoder.slot_usage(payments.with_columns(encoder.features.numeric).counted())


def build_design_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    column_choice: str | None = None,
) -> DataFrame:
    """Write each cleaned payment's key, label and feature vector to ``design_matrix``.

    Also saves ``column_choice`` and ``encoder`` so that new payments can be encoded consistently. Returns the written
    rows with each vector as arrays of its non-zero indices and values.
    """
    output_path = resolve_output_dir(spark, "build_design_matrix", output_dir)
    payments = clean_payments(spark, data_dir, column_choice)
    clean_df = landed(payments.counted())
    encoder = FeatureEncoder.fit(
        clean_df, select_features(payments.schema), drop_last=True
    )
    ColumnSelection(tuple(payments.columns)).save(spark, f"{output_path}/column_choice")
    encoder.save(f"{output_path}/encoder")
    vector = F.col(FEATURES)
    return write_table(
        expand_copies(design_matrix(clean_df, encoder)), f"{output_path}/design_matrix"
    ).select(
        KEY,
        TARGET,
        vector_size(vector).alias("width"),
        nonzero_indices(vector).alias("slots"),
        nonzero_values(vector).alias("slot_values"),
    )


def encode_checkpoint(
    spark: SparkSession, checkpoint: str, encoded_table: str
) -> DataFrame:
    """Index and one-hot encode a cleaned CSV checkpoint's string columns, write the result and return the indexes."""
    clean_df = read_csv_checkpoint(spark, checkpoint)
    encoder = FeatureEncoder.fit(
        clean_df, select_features(clean_df.schema), drop_last=True
    )
    indexes = F.array(
        *(quoted(index_column(name)) for name in encoder.features.categorical)
    ).cast("array<int>")
    return write_table(encoder.with_one_hot(clean_df), encoded_table).select(
        KEY, LABEL, indexes.alias("level_indexes")
    )


def resume_from_checkpoint(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the CSV checkpoint ``clean`` into the table ``encoded``, and return each row's level indexes.

    The source tables are read only if no previous run of this job or ``clean_and_checkpoint`` has completed the
    checkpoint.
    """
    output_path = resolve_output_dir(spark, "resume_from_checkpoint", output_dir)
    if not has_finished_version(spark, f"{output_path}/clean"):
        write_csv_checkpoint(
            clean_payments(spark, data_dir).rows(), f"{output_path}/clean"
        )
    return encode_checkpoint(spark, f"{output_path}/clean", f"{output_path}/encoded")


def train_holdout_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deterministically split the cleaned payments into training (about 70%) and holdout sets.

    Writes the split assignments to ``sides`` and the row count of each split to ``side_counts``.
    """
    output_path = resolve_output_dir(spark, "train_holdout_split", output_dir)
    clean_df = clean_payments(spark, data_dir).with_columns([]).rows()
    splits_df = write_table(
        clean_df.select(KEY, LABEL, splits.side()), f"{output_path}/sides"
    )
    write_table(
        splits_df.groupBy(splits.SPLIT).agg(F.count("*").alias("row_count")),
        f"{output_path}/side_counts",
    )
    return splits_df


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned training payment to a cross-validation fold (0 to 3). Holdout rows get null."""
    clean_df = clean_payments(spark, data_dir).with_columns([]).rows()
    return clean_df.select(
        KEY, LABEL, F.when(splits.is_training(), splits.fold()).alias(splits.FOLD)
    )
