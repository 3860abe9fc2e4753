"""Streaming monitors. State is one row per day and category, or a single row, regardless of payment volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysieve.functions import rates
from paysieve.functions.long_form import COLUMN_NAME
from paysieve.layout import MODEL, PRODUCT, TIME
from paysieve.operators.completeness import (
    profile_completeness,
    non_null_ratio,
    is_dense,
)
from paysieve.operators.confusion import confusion_counts, with_prediction
from paysieve.operators.fraud_counts import fraud_counts, with_fraud_rate
from paysieve.streaming.sinks import upsert_stream

DAY = "day_no"
SECONDS_PER_DAY = 86_400


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY, F.expr(f"{TIME} div {SECONDS_PER_DAY}"))


def monitor_daily_fraud(
    payments_df: DataFrame, table: str, by: str = PRODUCT, every: str | None = None
) -> StreamingQuery:
    """Upsert the fraud count and rate grouped by day and ``by``. Late payments count towards their event-time day."""
    keys = [DAY, by]
    return upsert_stream(
        with_fraud_rate(fraud_counts(_with_day(payments_df), keys)), table, keys, every
    )


def monitor_daily_confusion(
    scores_df: DataFrame, table: str, every: str | None = None
) -> StreamingQuery:
    """Upsert confusion matrix counts and fraud recall per model and day."""
    keys = [MODEL, DAY]
    counts_df = confusion_counts(_with_day(with_prediction(scores_df)), keys)
    return upsert_stream(
        counts_df.withColumn("fraud_recall", rates.recall()), table, keys, every
    )


def monitor_completeness(
    df: DataFrame, table: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each column's non-null ratio and whether it is dense enough to be retained during cleaning."""
    profile_df = (
        profile_completeness(df)
        .filter(F.col("row_count") > 0)
        .select(
            F.col(COLUMN_NAME).alias("variable"),
            "row_count",
            "not_null_count",
            non_null_ratio().alias("not_null_proportion"),
            is_dense().alias("dense"),
        )
    )
    return upsert_stream(profile_df, table, ["variable"], every)
