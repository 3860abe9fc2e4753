"""Evaluate binary predictions. All metrics derive from per-group confusion counts, computed in one aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions import rates
from paysieve.functions.copies import count_rows
from paysieve.layout import LABEL, PREDICTION, PROBABILITY


def with_prediction(
    scored_df: DataFrame,
    score: str = PROBABILITY,
    cutoff: float = rates.FRAUD_THRESHOLD,
) -> DataFrame:
    """Drop rows with a null score and add the ``prediction`` column."""
    return scored_df.filter(F.col(score).isNotNull()).withColumn(
        PREDICTION, rates.predicted_class(F.col(score), cutoff)
    )


def misclassified(predictions_df: DataFrame, label: str = LABEL) -> DataFrame:
    """Return the rows whose prediction differs from their label, keeping all columns."""
    return predictions_df.filter(F.col(PREDICTION) != F.col(label))


def confusion_counts(
    predictions_df: DataFrame, by: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group. Supports streaming."""
    return predictions_df.groupBy(*by).agg(
        *(
            count_rows(
                predictions_df,
                (F.col(label) == actual) & (F.col(PREDICTION) == predicted),
            ).alias(cell)
            for (actual, predicted), cell in rates.CONFUSION_CELLS.items()
        )
    )


def confusion_matrix(
    counts_df: DataFrame, by: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """Unpivot ``confusion_counts`` to four rows per group, one per (actual, predicted) pair, including zero counts."""
    cells = [
        F.struct(
            F.lit(actual).alias(label),
            F.lit(predicted).alias(PREDICTION),
            F.col(cell).alias("row_count"),
        )
        for (actual, predicted), cell in sorted(rates.CONFUSION_CELLS.items())
    ]
    return counts_df.select(*by, F.inline(F.array(*cells)))


def class_metrics(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return two rows per group of ``confusion_counts``, with the row counts, precision and recall of each class."""
    class_structs = [
        F.struct(
            F.lit(label).alias("class_label"),
            rates.actual_count(label).alias("actual_rows"),
            rates.predicted_count(label).alias("predicted_rows"),
            rates.precision(label).alias("class_precision"),
            rates.recall(label).alias("class_recall"),
        )
        for label in (0, 1)
    ]
    return counts_df.select(*by, F.inline(F.array(*class_structs)))


def with_metrics(counts_df: DataFrame) -> DataFrame:
    """Add all binary classification metrics to a DataFrame of confusion counts."""
    return counts_df.withColumns(
        {
            "row_count": rates.scored_count(),
            "correct": rates.correct_count(),
            "accuracy": rates.accuracy(),
            "weighted_recall": rates.weighted_recall(),
            "fraud_precision": rates.precision(1),
            "fraud_recall": rates.recall(1),
            "honest_precision": rates.precision(0),
            "honest_recall": rates.recall(0),
            "roc_auc_hard": rates.hard_roc_auc(),
            "pr_auc_hard": rates.hard_pr_auc(),
        }
    )
