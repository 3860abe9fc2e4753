"""Compare the predictive performance of models or individual features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.long_form import (
    COLUMN_NAME,
    COLUMN_NO,
    VALUE,
    melt,
    join_column_names,
)
from paysieve.layout import LABEL, MODEL
from paysieve.operators.curves import compute_auc_metrics, scorecard
from paysieve.operators.splits import FOLD
from paysieve.operators.tracking import TIE_DIGITS


def compare_models(scored_df: DataFrame, model: str = MODEL) -> DataFrame:
    """Return each model's ``scorecard`` with a ``recall_rank``, as false negatives cost more than false positives."""
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("fraud_recall")))
    return scorecard(scored_df, [model]).withColumn(
        "recall_rank", F.when(F.col("fraud_recall").isNotNull(), rank)
    )


def cross_validated_auc(
    scored_df: DataFrame, model: str = MODEL, fold: str = FOLD
) -> DataFrame:
    """Compute the mean and population standard deviation of each model's ROC AUC over folds with both classes.

    ``is_best`` marks the highest mean; ties are broken by model name in ascending order.
    """
    auc_stats_df = (
        compute_auc_metrics(scored_df, [model, fold])
        .groupBy(model)
        .agg(
            F.count("roc_auc").cast("int").alias("folds"),
            F.avg("roc_auc").alias("mean_auc"),
            F.stddev_pop("roc_auc").alias("stddev_auc"),
        )
    )
    rank = F.row_number().over(
        Window.orderBy(F.round("mean_auc", TIE_DIGITS).desc_nulls_last(), model)
    )
    return auc_stats_df.withColumn(
        "is_best", (rank == 1) & F.col("mean_auc").isNotNull()
    )


def auc_by_feature(
    df: DataFrame, columns: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Compute each numeric column's ``distinct_values`` and its exact ROC AUC when used directly as the score."""
    auc_df = compute_auc_metrics(
        melt(df, columns, "double", keep=[label]), [COLUMN_NO], VALUE, label
    )
    distinct_values = F.coalesce("points", F.lit(0)).alias("distinct_values")
    return join_column_names(auc_df, columns).select(
        COLUMN_NAME, distinct_values, "roc_auc"
    )
