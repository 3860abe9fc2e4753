"""Streaming jobs that process all available input and return a snapshot of their output tables.

Rerunning a job with the same ``output_dir`` processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.layout import AMOUNT, CARD, CORE_COLUMNS, LABEL, TRANSACTION_SCHEMA
from paysieve.models.fraud_model import FraudModel
from paysieve.plans.training import save_scoring_model
from paysieve.sources.csv_files import stream_with_schema
from paysieve.sources.inputs import read_input, stream_input
from paysieve.sources.line_archive import extract_file_id, write_files_incrementally
from paysieve.sources.outputs import read_table
from paysieve.sources.workspace import resolve_output_dir
from paysieve.streaming import monitors
from paysieve.streaming.alerts import emit_alerts, summarise_alerts
from paysieve.streaming.pairing import merge_streams
from paysieve.streaming.sinks import append_stream
from paysieve.streaming.verdicts import score_stream


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid transactions from each file in ``inbox`` to ``records`` exactly once and return per-file totals."""
    folder = resolve_output_dir(spark, "stream_csv_ingest", output_dir)
    write_files_incrementally(
        read_input(spark, data_dir, "transaction_csv"), f"{folder}/inbox"
    )
    records = stream_with_schema(spark, f"{folder}/inbox", TRANSACTION_SCHEMA)
    records = records.withColumn("file_id", extract_file_id(F.col("file_path"))).drop(
        "file_path"
    )
    append_stream(records, f"{folder}/records").awaitTermination()
    return (
        spark.read.schema(records.schema)
        .parquet(f"{folder}/records")
        .groupBy("file_id")
        .agg(
            F.count("*").alias("kept"),
            F.count_if(F.col(LABEL) == 1).alias("count_fraud"),
            F.sum(AMOUNT).alias("amount"),
        )
    )


def stream_join_identity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the transaction and identity streams into ``merged``, buffering unmatched records in ``waiting``."""
    folder = resolve_output_dir(spark, "stream_join_identity", output_dir)
    transactions = stream_input(spark, data_dir, "train_transaction")
    identities = stream_input(spark, data_dir, "train_identity")
    merge_streams(
        transactions, identities, f"{folder}/merged", f"{folder}/waiting"
    ).awaitTermination()
    return read_table(spark, f"{folder}/merged").select(
        *CORE_COLUMNS, CARD, "id_31", "devicetype", "deviceinfo"
    )


def stream_daily_fraud_by_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ``daily_fraud`` with the fraud count and rate per day and product."""
    table_path = f"{resolve_output_dir(spark, 'stream_daily_fraud_by_product', output_dir)}/daily_fraud"
    monitors.monitor_daily_fraud(
        stream_input(spark, data_dir, "train_transaction"), table_path
    ).awaitTermination()
    return read_table(spark, table_path)


def stream_completeness_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ``completeness`` with each transaction column's non-null ratio, to spot columns no longer populated."""
    table_path = f"{resolve_output_dir(spark, 'stream_completeness_profile', output_dir)}/completeness"
    monitors.monitor_completeness(
        stream_input(spark, data_dir, "train_transaction"), table_path
    ).awaitTermination()
    return read_table(spark, table_path)


def stream_daily_confusion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ``daily_confusion`` with the confusion counts and fraud recall per model and day."""
    table_path = f"{resolve_output_dir(spark, 'stream_daily_confusion', output_dir)}/daily_confusion"
    monitors.monitor_daily_confusion(
        stream_input(spark, data_dir, "model_scores"), table_path
    ).awaitTermination()
    return read_table(spark, table_path)


def stream_score_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming unlabelled payments and write one row per payment to ``verdicts``.

    The ``model`` is trained once. If there were no clean payments to train on, the next run retries training.
    """
    folder = resolve_output_dir(spark, "stream_score_payments", output_dir)
    if not FraudModel.is_fitted_in(spark, f"{folder}/model"):
        save_scoring_model(spark, data_dir, f"{folder}/model")
    score_stream(
        FraudModel.load(spark, f"{folder}/model"),
        stream_input(spark, data_dir, "test_transaction"),
        lambda session: read_input(session, data_dir, "test_identity"),
        f"{folder}/verdicts",
    ).awaitTermination()
    return read_table(spark, f"{folder}/verdicts")


def stream_card_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append one alert per flagged payment to ``alerts`` and update the per-card totals in ``card_summary``."""
    folder = resolve_output_dir(spark, "stream_card_alerts", output_dir)
    emit_alerts(
        stream_input(spark, data_dir, "model_scores"), f"{folder}/alerts"
    ).awaitTermination()
    summarise_alerts(
        spark, f"{folder}/alerts", f"{folder}/card_summary"
    ).awaitTermination()
    return read_table(spark, f"{folder}/card_summary")
