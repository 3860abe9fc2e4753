"""Shared pipeline stages for loading merged payments, clean payments and source CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paysieve.functions.columns import string_columns
from paysieve.layout import CARD_COMPANY, IDENTITY_SCHEMA, PRODUCT, TRANSACTION_SCHEMA
from paysieve.operators.cleaning import ColumnSelection, clean
from paysieve.operators.merge import Payments
from paysieve.session import WIDE_SCAN_SETTINGS, configured
from paysieve.sources.csv_files import (
    InferredTable,
    read_with_schema,
    read_with_inferred_schema,
)
from paysieve.sources.inputs import read_input
from paysieve.sources.line_archive import write_files
from paysieve.sources.versions import new_version
from paysieve.sources.workspace import landed

# Maps each CSV archive table to the declared schema of its files.
CSV_SOURCE_SCHEMAS = {
    "transaction_csv": TRANSACTION_SCHEMA,
    "identity_csv": IDENTITY_SCHEMA,
}

# Product, card company, browser and device must stay strings, even when all their values look numeric.
NAME_COLUMNS = (PRODUCT, CARD_COMPANY, "id_31", "deviceinfo")


def merged_payments(spark: SparkSession, data_dir: str) -> Payments:
    """Return the labelled payments that have a matching identity record."""
    return Payments(
        read_input(spark, data_dir, "train_transaction"),
        read_input(spark, data_dir, "train_identity"),
    )


def unlabelled_payments(spark: SparkSession, data_dir: str) -> Payments:
    """Return the unlabelled payments from the later test period that have a matching identity record."""
    return Payments(
        read_input(spark, data_dir, "test_transaction"),
        read_input(spark, data_dir, "test_identity"),
    )


def clean_payments(
    spark: SparkSession, data_dir: str, column_choice: str | None = None
) -> Payments:
    """Select the dense columns of the merged payments and drop rows with a missing value in any of them.

    Pass the directory of a saved column selection as ``column_choice`` to use those columns and skip profiling.
    """
    return clean(
        merged_payments(spark, data_dir),
        ColumnSelection.load(spark, column_choice) if column_choice else None,
    )


def materialise_clean_payments(
    spark: SparkSession, data_dir: str, column_choice: str | None = None
) -> DataFrame:
    """Materialise the clean payments in columnar format so repeated training passes do not recompute the join."""
    with configured(spark, WIDE_SCAN_SETTINGS):
        return landed(clean_payments(spark, data_dir, column_choice).counted())


def get_categorical_counts(payments: Payments) -> tuple[DataFrame, list[str]]:
    """Return a DataFrame of the string columns with duplicate counts, and the names of those columns."""
    columns = string_columns(payments.schema)
    return payments.with_columns(columns).counted(), columns


def restore_csv_source(
    spark: SparkSession, data_dir: str, table: str, folder: str
) -> str:
    """Restore an archive table to CSV files under ``folder`` and return their directory."""
    with new_version(spark, f"{folder}/{table}") as csv_dir:
        write_files(read_input(spark, data_dir, table), csv_dir)
    return csv_dir


def read_csv_source(
    spark: SparkSession, files: str, declared: StructType
) -> InferredTable:
    """Read CSV files with schema inference and normalise the column names to lower case.

    Falls back to the ``declared`` schema when there are no files to read a header from.
    """
    df, row_count = read_with_inferred_schema(spark, files, keep_as_text=NAME_COLUMNS)
    if not df.columns:
        df = read_with_schema(spark, files, declared)
    return InferredTable(df.toDF(*map(str.lower, df.columns)), row_count)


def join_csv_sources(transactions: DataFrame, identities: DataFrame) -> Payments:
    """Join CSV transactions and identities. Records with the same key can differ, since one may be corrupt."""
    return Payments(transactions, identities, repeats_are_copies=False)
