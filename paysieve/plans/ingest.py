"""Ingest, validate and export CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.columns import count_non_null_fields, union_all
from paysieve.functions.long_form import COLUMN_NAME, COLUMN_NO
from paysieve.layout import (
    AMOUNT,
    CARD_COMPANY,
    CORE_COLUMNS,
    KEY,
    LABEL,
    PRODUCT,
    TRANSACTION_SCHEMA,
)
from paysieve.operators.describe import describe_table
from paysieve.operators.fraud_counts import fraud_overview
from paysieve.plans.stages import (
    CSV_SOURCE_SCHEMAS,
    NAME_COLUMNS,
    join_csv_sources,
    read_csv_source,
    restore_csv_source,
)
from paysieve.sources.csv_checkpoint import read_csv_checkpoint, write_csv_checkpoint
from paysieve.sources.csv_files import (
    InferredTable,
    infer_types,
    read_with_schema,
    read_as_strings,
)
from paysieve.sources.inputs import read_input, create_small_dataframe
from paysieve.sources.line_archive import count_lines_by_outcome, find_malformed_lines
from paysieve.sources.outputs import write_table
from paysieve.sources.workspace import checkpoint_dataframe, resolve_output_dir


def _ingest(spark: SparkSession, data_dir: str, table: str, folder: str) -> DataFrame:
    files = restore_csv_source(spark, data_dir, table, folder)
    return write_table(
        read_with_schema(spark, files, CSV_SOURCE_SCHEMAS[table]), f"{folder}/records"
    )


def _read_inferred_sources(
    spark: SparkSession, data_dir: str, folder: str
) -> list[InferredTable]:
    return [
        read_csv_source(
            spark, restore_csv_source(spark, data_dir, table, folder), declared_schema
        )
        for table, declared_schema in CSV_SOURCE_SCHEMAS.items()
    ]


def _with_table_name(table: str, rows: DataFrame) -> DataFrame:
    return rows.select(F.lit(table).alias("table_name"), "*")


def ingest_transaction_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the transaction files into the typed table ``records``, dropping records with invalid or missing fields.

    Returns the main columns of each loaded record and its non-null field count across all columns.
    """
    records_df = _ingest(
        spark,
        data_dir,
        "transaction_csv",
        resolve_output_dir(spark, "ingest_transaction_csv", output_dir),
    )
    return records_df.select(
        *CORE_COLUMNS, CARD_COMPANY, count_non_null_fields(records_df.columns)
    )


def ingest_identity_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the identity files into the typed table ``records``, preserving device strings verbatim."""
    return _ingest(
        spark,
        data_dir,
        "identity_csv",
        resolve_output_dir(spark, "ingest_identity_csv", output_dir),
    )


def load_and_merge_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the transaction and identity files, with inferred schemas, into the wide table ``merged``.

    Writes the row and column counts of both inputs and the join result to ``shapes``. Returns the main columns of
    each merged row and its non-null field count across all columns.
    """
    output_path = resolve_output_dir(spark, "load_and_merge_csv", output_dir)
    transactions, identities = _read_inferred_sources(spark, data_dir, output_path)
    merged_df = write_table(
        join_csv_sources(transactions.rows, identities.rows).rows(),
        f"{output_path}/merged",
    )

    stages = {
        "transaction": transactions,
        "identity": identities,
        "merged": (merged_df, merged_df.count()),
    }
    shapes = (
        {"stage": stage, "row_count": row_count, "column_count": len(df.columns)}
        for stage, (df, row_count) in stages.items()
    )
    write_table(
        create_small_dataframe(
            spark, shapes, "stage string, row_count bigint, column_count int"
        ),
        f"{output_path}/shapes",
    )

    numeric_columns = [
        F.col(name).cast(TRANSACTION_SCHEMA[name].dataType)
        for name in (KEY, LABEL, AMOUNT)
    ]
    return merged_df.select(
        *numeric_columns, *NAME_COLUMNS, count_non_null_fields(merged_df.columns)
    )


def fraud_report_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report class counts and fraud counts by product and by card company from the source CSV files.

    Writes the report to ``fraud_report`` and summary statistics for every merged column to ``column_summary``.
    """
    output_path = resolve_output_dir(spark, "fraud_report_from_csv", output_dir)
    transactions, identities = _read_inferred_sources(spark, data_dir, output_path)
    merged_df = checkpoint_dataframe(
        join_csv_sources(transactions.rows, identities.rows).counted()
    )
    write_table(describe_table(merged_df), f"{output_path}/column_summary")
    return write_table(
        fraud_overview(merged_df, [PRODUCT, CARD_COMPANY]),
        f"{output_path}/fraud_report",
    )


def csv_infer_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer each CSV source's column names and types from the files alone, scanning all well-formed records."""
    output_path = resolve_output_dir(spark, "csv_infer_schema", output_dir)
    inferred_types_df = union_all(
        _with_table_name(
            table,
            infer_types(
                read_as_strings(
                    spark, restore_csv_source(spark, data_dir, table, output_path)
                )
            ),
        )
        for table in CSV_SOURCE_SCHEMAS
    )
    return inferred_types_df.select(
        "table_name", COLUMN_NO, COLUMN_NAME, "value_count", "data_type"
    )


def csv_malformed_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each source file's lines by parse outcome, so that no record is dropped silently.

    Writes malformed lines to ``quarantine`` with their file, line number and rejection reason.
    """
    archives = {
        table: read_input(spark, data_dir, table) for table in CSV_SOURCE_SCHEMAS
    }
    quarantine_df = write_table(
        union_all(
            _with_table_name(
                table, find_malformed_lines(lines_df, CSV_SOURCE_SCHEMAS[table])
            )
            for table, lines_df in archives.items()
        ),
        f"{resolve_output_dir(spark, 'csv_malformed_audit', output_dir)}/quarantine",
    )
    return union_all(
        _with_table_name(
            table,
            count_lines_by_outcome(
                lines_df, quarantine_df.filter(F.col("table_name") == table)
            ),
        )
        for table, lines_df in archives.items()
    )


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the identity table as CSV to ``identities`` and read it back. The returned rows match the input."""
    export_path = (
        f"{resolve_output_dir(spark, 'csv_round_trip', output_dir)}/identities"
    )
    write_csv_checkpoint(read_input(spark, data_dir, "train_identity"), export_path)
    return read_csv_checkpoint(spark, export_path)
