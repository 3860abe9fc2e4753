"""Alert cardholders to payments flagged by a model and maintain a per-card summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysieve.functions.rates import FRAUD_THRESHOLD
from paysieve.layout import AMOUNT, CARD, KEY, MODEL, PROBABILITY, TIME
from paysieve.sources.inputs import NO_FILE_AGE_LIMIT_OPTIONS
from paysieve.streaming.repeats import deduplicate_stream
from paysieve.streaming.sinks import append_stream, state_on_disk, upsert_stream

ALERT_TYPES = {
    MODEL: "string",
    KEY: "bigint",
    CARD: "bigint",
    TIME: "bigint",
    AMOUNT: "double",
    PROBABILITY: "double",
}


def emit_alerts(
    scores_df: DataFrame, alert_table: str, every: str | None = None
) -> StreamingQuery:
    """Append alerts for flagged payments with a non-null card, deduplicated by model and payment."""
    flagged_df = scores_df.filter(
        (F.col(PROBABILITY) > FRAUD_THRESHOLD) & F.col(CARD).isNotNull()
    )
    alerts_df = flagged_df.select(
        *(F.col(name).cast(data_type) for name, data_type in ALERT_TYPES.items())
    )
    with state_on_disk(scores_df.sparkSession):
        return append_stream(
            deduplicate_stream(alerts_df, [MODEL, KEY]), alert_table, every
        )


def summarise_alerts(
    spark: SparkSession, alert_table: str, summary_table: str, every: str | None = None
) -> StreamingQuery:
    """Stream the alert table and upsert the count, total amount and time span per model and card with new alerts."""
    schema = ", ".join(f"{name} {data_type}" for name, data_type in ALERT_TYPES.items())
    summary_df = (
        spark.readStream.options(**NO_FILE_AGE_LIMIT_OPTIONS)
        .schema(schema)
        .parquet(alert_table)
        .groupBy(MODEL, CARD)
        .agg(
            F.count("*").alias("alerts"),
            F.sum(AMOUNT).alias("amount"),
            F.min(TIME).alias("first_dt"),
            F.max(TIME).alias("last_dt"),
        )
    )
    with state_on_disk(spark):
        return upsert_stream(summary_df, summary_table, [MODEL, CARD], every)
