"""Evaluate stored model scores. Rows with a null probability are excluded; duplicate rows are counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.layout import MODEL, PRODUCT
from paysieve.operators import comparison, confusion, curves
from paysieve.sources.inputs import read_input

RECALL_TARGET_PERCENTS = (50, 80, 90, 95)


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "model_scores")


def _compute_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion.confusion_counts(
        confusion.with_prediction(_read_scores(spark, data_dir)), [MODEL]
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC: the probability that a fraudulent payment scores above a legitimate one."""
    return curves.compute_auc_metrics(_read_scores(spark, data_dir), [MODEL]).select(
        MODEL, "positives", "negatives", "roc_auc"
    )


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact precision-recall AUC, which is more informative than ROC AUC when fraud is rare."""
    return curves.compute_auc_metrics(_read_scores(spark, data_dir), [MODEL]).select(
        MODEL, "points", "pr_auc"
    )


def approx_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC and PR AUC from about 1,000 score bins, for tables too large to sort."""
    auc_df = curves.approx_curve_areas(_read_scores(spark, data_dir), [MODEL]).drop(
        "points"
    )
    return auc_df.withColumnsRenamed(
        {"roc_auc": "approx_roc_auc", "pr_auc": "approx_pr_auc"}
    )


def hard_prediction_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and PR AUC from each model's 0/1 predictions, to evaluate classification rather than ranking."""
    return confusion.with_metrics(_compute_confusion_counts(spark, data_dir)).select(
        MODEL, "roc_auc_hard", "pr_auc_hard"
    )


def accuracy_and_weighted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and support-weighted recall."""
    metrics_df = confusion.with_metrics(_compute_confusion_counts(spark, data_dir))
    return metrics_df.select(
        MODEL, "row_count", "correct", "accuracy", "weighted_recall"
    )


def precision_recall_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall for the fraud and non-fraud classes."""
    return confusion.class_metrics(_compute_confusion_counts(spark, data_dir), [MODEL])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments by actual and predicted class for each model."""
    return confusion.confusion_matrix(
        _compute_confusion_counts(spark, data_dir), [MODEL]
    )


def misclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored payments that each model misclassified."""
    return confusion.misclassified(
        confusion.with_prediction(_read_scores(spark, data_dir))
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each model's ROC curve."""
    return curves.roc_curve(_read_scores(spark, data_dir), [MODEL])


def thinned_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each model's ROC curve to about 1,000 exact points for plotting."""
    return curves.thinned_roc_curve(_read_scores(spark, data_dir), [MODEL])


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each model's precision-recall curve."""
    return curves.pr_curve(_read_scores(spark, data_dir), [MODEL])


def cutoff_for_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score threshold and precision at which each model reaches 50%, 80%, 90% and 95% fraud recall."""
    return curves.cutoffs_for_recall(
        _read_scores(spark, data_dir), RECALL_TARGET_PERCENTS, [MODEL]
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a scorecard of all models, ranked by fraud recall."""
    return comparison.compare_models(_read_scores(spark, data_dir)).select(
        MODEL,
        "roc_auc",
        "pr_auc",
        "accuracy",
        "fraud_precision",
        "fraud_recall",
        "recall_rank",
    )


def cross_validated_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each model's ROC AUC across folds, and flag the best model."""
    return comparison.cross_validated_auc(_read_scores(spark, data_dir))


def scorecard_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and metrics by model and product category, to show where fraud goes undetected."""
    return curves.scorecard(_read_scores(spark, data_dir), [MODEL, PRODUCT]).select(
        MODEL,
        PRODUCT,
        "tp",
        "fp",
        "fn",
        "tn",
        "fraud_precision",
        "fraud_recall",
        "roc_auc",
    )
