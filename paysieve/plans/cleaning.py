"""Jobs that join the payment tables, prune columns and clean the result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.long_form import COLUMN_NAME, COLUMN_NO, build_column_lookup
from paysieve.layout import CORE_COLUMNS, KEY, LABEL, PROVIDER_FEATURES
from paysieve.operators import selection
from paysieve.operators.cleaning import (
    clean,
    select_dense_columns,
    dropped_rows_by_column,
    select_low_cardinality_columns,
    sweep_completeness_thresholds,
)
from paysieve.operators.completeness import profile_completeness, with_non_null_ratio
from paysieve.operators.describe import control_totals
from paysieve.operators.levels import count_levels
from paysieve.plans.stages import (
    get_categorical_counts,
    clean_payments,
    merged_payments,
)
from paysieve.sources.csv_checkpoint import read_csv_checkpoint, write_csv_checkpoint
from paysieve.sources.inputs import read_input, create_small_dataframe
from paysieve.sources.outputs import write_table
from paysieve.sources.workspace import checkpoint_dataframe, resolve_output_dir

SWEEP_PERCENTS = (50, 60, 70, 80, 90, 95, 99, 100)


def _places(names: Sequence[str]) -> dict[str, int]:
    return {name: position for position, name in enumerate(names, start=1)}


def join_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined table with all columns. Payments with no identity are dropped, and duplicate keys fan out."""
    return merged_payments(spark, data_dir).rows()


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments without the provider's v features, and with ``isfraud`` renamed to ``label``."""
    transactions = read_input(spark, data_dir, "train_transaction")
    return selection.project_columns(
        transactions, drop=PROVIDER_FEATURES, rename={LABEL: "label"}
    )


def prune_sparse_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop joined columns that are too sparse for training, and report whether each was kept and its new position.

    Writes all joined rows to ``pruned``, and the column selection to ``column_choice`` for reuse on other tables.
    """
    job_dir = resolve_output_dir(spark, "prune_sparse_columns", output_dir)
    payments = merged_payments(spark, data_dir)
    column_selection = select_dense_columns(profile_completeness(payments))
    write_table(
        payments.with_columns(column_selection.columns).rows(), f"{job_dir}/pruned"
    )
    column_selection.save(spark, f"{job_dir}/column_choice")

    new_positions = _places(column_selection.columns)
    report_rows = (
        {
            COLUMN_NAME: name,
            COLUMN_NO: pos,
            "kept": name in new_positions,
            "new_column_no": new_positions.get(name),
        }
        for name, pos in _places(payments.columns).items()
    )
    return create_small_dataframe(
        spark,
        report_rows,
        "column_name string, column_no int, kept boolean, new_column_no int",
    )


def drop_incomplete_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the payments with no missing values in the dense columns to ``clean``, and return their core columns."""
    job_dir = resolve_output_dir(spark, "drop_incomplete_rows", output_dir)
    payments = clean_payments(spark, data_dir)
    clean_df = payments.with_columns([*CORE_COLUMNS, *payments.columns]).rows()
    return write_table(clean_df, f"{job_dir}/clean").select(*CORE_COLUMNS)


def drop_high_cardinality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop categorical columns with more than 32 levels from the clean table, and write the result to ``clean``.

    Returns the remaining columns, with the cardinality of each categorical one.
    """
    job_dir = resolve_output_dir(spark, "drop_high_cardinality", output_dir)
    payments = clean_payments(spark, data_dir)
    cardinality_df = checkpoint_dataframe(
        count_levels(*get_categorical_counts(payments))
    )
    retained_columns = select_low_cardinality_columns(
        payments.columns, cardinality_df
    ).columns
    write_table(payments.with_columns(retained_columns).rows(), f"{job_dir}/clean")
    return build_column_lookup(spark, retained_columns).join(
        cardinality_df, COLUMN_NAME, "left"
    )


def select_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and the categorical columns (those that need encoding) of each clean payment."""
    return selection.select_categorical(
        clean_payments(spark, data_dir).rows(), keep=[KEY]
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean column's role and its position among the model features, with and without the v features."""
    schema = clean_payments(spark, data_dir).schema
    features = selection.select_features(schema)
    roles = {KEY: "key", LABEL: "label"}
    roles |= dict.fromkeys(features.numeric, "numeric") | dict.fromkeys(
        features.categorical, "categorical"
    )
    positions = _places(features.terms)
    reduced_positions = _places(
        selection.select_features(schema, without=PROVIDER_FEATURES).terms
    )
    report_rows = (
        {COLUMN_NAME: name, "column_role": roles[name]}
        | {
            "term_no": positions.get(name),
            "reduced_term_no": reduced_positions.get(name),
        }
        for name in schema.names
    )
    return create_small_dataframe(
        spark,
        report_rows,
        "column_name string, column_role string, term_no int, reduced_term_no int",
    )


def preview_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the 25 clean payments with the lowest IDs."""
    return selection.preview(
        clean_payments(spark, data_dir).with_columns(CORE_COLUMNS).counted()
    )


def clean_and_checkpoint(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the completeness profile to ``completeness``, and the clean table to the CSV checkpoint ``clean``.

    Returns control totals for each column, computed by reading the checkpoint back.
    """
    job_dir = resolve_output_dir(spark, "clean_and_checkpoint", output_dir)
    payments = merged_payments(spark, data_dir)
    column_selection = select_dense_columns(
        write_table(
            with_non_null_ratio(profile_completeness(payments)),
            f"{job_dir}/completeness",
        )
    )
    write_csv_checkpoint(clean(payments, column_selection).rows(), f"{job_dir}/clean")
    return control_totals(
        column_selection.apply(read_csv_checkpoint(spark, f"{job_dir}/clean"))
    )


def completeness_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the columns, payments and fraud cases that cleaning would retain at thresholds from 50% to 100%."""
    return sweep_completeness_thresholds(
        merged_payments(spark, data_dir), SWEEP_PERCENTS
    )


def cleaning_loss_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each dense column, count the payments lost to its missing values and those recovered by dropping it."""
    payments = merged_payments(spark, data_dir)
    return dropped_rows_by_column(
        payments.with_columns(
            select_dense_columns(profile_completeness(payments)).columns
        )
    )
