"""Score payments as they arrive, writing exactly one result per payment."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from paysieve.functions.columns import select_columns
from paysieve.functions.copies import COPIES
from paysieve.layout import KEY, PREDICTION, PROBABILITY
from paysieve.models.fraud_model import SCORABLE, FraudModel
from paysieve.operators.merge import count_copies
from paysieve.sources.outputs import append_batch, create_table, read_table
from paysieve.streaming.key_ranges import KeyRanges
from paysieve.streaming.sinks import process_batches


def score_payments(
    model: FraudModel,
    transactions_df: DataFrame,
    identities_df: DataFrame,
    key: str = KEY,
) -> DataFrame:
    """Return one result per distinct payment, with a ``status`` of ``no_identity``, ``incomplete`` or ``scored``."""
    required_cols = {key, *model.encoder.features.terms}
    payments_df, identity_lookup_df = (
        count_copies(
            select_columns(df, (name for name in df.columns if name in required_cols)),
            key,
        )
        for df in (transactions_df, identities_df)
    )
    joined_df = payments_df.drop(COPIES).join(
        identity_lookup_df.withColumnRenamed(COPIES, "_identity_rows").hint("merge"),
        key,
        "left",
    )
    matched_status = F.when(F.col(SCORABLE), "scored").otherwise("incomplete")
    status = F.when(F.col("_identity_rows").isNull(), "no_identity").otherwise(
        matched_status
    )
    score_cols = [
        F.when(F.col("status") == "scored", F.col(name)).alias(name)
        for name in (PROBABILITY, PREDICTION)
    ]
    return (
        model.score(joined_df)
        .withColumn("status", status)
        .select(key, "status", *score_cols)
    )


def score_stream(
    model: FraudModel,
    transactions_df: DataFrame,
    read_identities: Callable[[SparkSession], DataFrame],
    table: str,
    ranges: KeyRanges = KeyRanges(KEY),
    every: str | None = None,
) -> StreamingQuery:
    """Append a scoring result for each payment not already in ``table``. Identities are reloaded every micro-batch."""
    key = ranges.key
    result_fields = StructType.fromDDL(
        f"status string, {PROBABILITY} double, {PREDICTION} int"
    )
    create_table(
        transactions_df.sparkSession,
        table,
        StructType([transactions_df.schema[key], *result_fields]),
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        range_bounds = ranges.touched_by(batch_df)
        existing_keys_df = read_table(spark, table, range_bounds).select(key)
        results_df = score_payments(
            model,
            batch_df,
            read_identities(spark).filter(ranges.near(range_bounds)),
            key,
        )
        append_batch(
            ranges.mark(
                results_df.join(existing_keys_df.hint("merge"), key, "left_anti")
            ),
            table,
            batch_id,
        )

    return process_batches(transactions_df, score_batch, table, every)
