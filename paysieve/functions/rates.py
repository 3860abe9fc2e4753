"""Ratios, predictions, and classification metrics based on the confusion matrix counts ``tp``, ``fp``, ``fn`` and ``tn``.

Class 1 is fraud and class 0 is a legitimate payment.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FRAUD_THRESHOLD = 0.5

# Maps each (actual, predicted) class pair to its count column.
CONFUSION_CELLS = {(1, 1): "tp", (0, 1): "fp", (1, 0): "fn", (0, 0): "tn"}


def rounded_ratio(numerator: Column, denominator: Column, digits: int | None) -> Column:
    """Return the ratio rounded half up, or unrounded if ``digits`` is None. Return null if ``denominator`` is 0.

    Rounding uses integer arithmetic to avoid floating-point error: 145 / 1000 as a double is just below 0.145.
    """
    if digits is None:
        return F.try_divide(numerator, denominator)
    scale = 10**digits
    return F.when(
        denominator > 0,
        F.call_function("div", numerator * (2 * scale) + denominator, denominator * 2)
        / scale,
    )


def predicted_class(probability: Column, threshold: float = FRAUD_THRESHOLD) -> Column:
    """Return 1 above the threshold, 0 at or below it, and null if the probability is null."""
    return (probability > threshold).cast("int")


def actual_count(label: int) -> Column:
    """Return the number of rows whose actual class is ``label``."""
    return F.col(CONFUSION_CELLS[label, 0]) + F.col(CONFUSION_CELLS[label, 1])


def predicted_count(label: int) -> Column:
    """Return the number of rows whose predicted class is ``label``."""
    return F.col(CONFUSION_CELLS[0, label]) + F.col(CONFUSION_CELLS[1, label])


def scored_count() -> Column:
    """Return the total number of scored rows across both classes."""
    return actual_count(0) + actual_count(1)


def correct_count() -> Column:
    """Return the number of correctly classified rows."""
    return F.col("tp") + F.col("tn")


def accuracy() -> Column:
    """Return the fraction of rows classified correctly."""
    return F.try_divide(correct_count(), scored_count())


def precision(label: int = 1) -> Column:
    """Return the precision for ``label``, or 0 if the class is never predicted."""
    return F.coalesce(
        F.try_divide(F.col(CONFUSION_CELLS[label, label]), predicted_count(label)),
        F.lit(0.0),
    )


def recall(label: int = 1) -> Column:
    """Return the recall for ``label``, or null if the class is absent."""
    return F.try_divide(F.col(CONFUSION_CELLS[label, label]), actual_count(label))


def weighted_recall() -> Column:
    """Return the support-weighted mean recall over the classes present."""
    legit_term, fraud_term = (
        F.coalesce(actual_count(label) * recall(label), F.lit(0.0)) for label in (0, 1)
    )
    return F.try_divide(legit_term + fraud_term, scored_count())


def has_both_classes() -> Column:
    """Return whether both classes are present. AUC metrics are undefined otherwise."""
    return (actual_count(0) > 0) & (actual_count(1) > 0)


def hard_roc_auc() -> Column:
    """Return the ROC AUC of hard 0/1 predictions, which equals the mean of the per-class recalls."""
    return (recall(0) + recall(1)) / 2


def hard_pr_auc() -> Column:
    """Return the precision-recall AUC of hard 0/1 predictions, or the fraud rate if only one class is predicted."""
    fraud_rate = F.try_divide(actual_count(1), scored_count())
    auc = recall() * precision() + (1 - recall()) * (precision() + fraud_rate) / 2
    predicts_one_class = (predicted_count(0) == 0) | (predicted_count(1) == 0)
    return F.when(
        has_both_classes(), F.when(predicts_one_class, fraud_rate).otherwise(auc)
    )
